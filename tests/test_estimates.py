"""Test that sketches and samples match exact results within their documented error bounds."""

import math

import pytest

from linkflow.reports import audits, estimates, queries
from linkflow.sources.datasets import read_table
from tests.compare import run_duckdb_query, collect_sorted_rows
from tests.samples import attendance, feed

LEVELS_SQL = """
    SELECT ['week', 'hospital', NULL, 'all'][grouping(hospital_name, week_start) + 1],
        hospital_name, week_start, {figures}
    FROM ({rows}) GROUP BY ROLLUP (hospital_name, week_start)
"""


@pytest.fixture(params=["odd_dir", "data_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_duckdb_query(folder, sql).to_pylist()]


def index_by_group(rows: list[tuple]) -> dict[tuple, tuple]:
    return {row[:3]: row[3:] for row in rows}


def test_approx_percentiles_are_within_one_percent_rank_error(spark, folder):
    waits_sql = """
        SELECT hospital_name, date_trunc('week', date_time_at_hospital)::DATE AS week_start,
            (epoch_us(date_time_of_handover) - epoch_us(date_time_at_hospital)) / 60e6 AS wait
        FROM handover_imports WHERE wait IS NOT NULL
    """
    expected = index_by_group(
        query_exact_rows(
            folder, LEVELS_SQL.format(figures="list_sort(list(wait))", rows=waits_sql)
        )
    )
    actual = index_by_group(
        collect_sorted_rows(queries.approx_wait_percentiles(spark, folder))
    )
    assert actual.keys() == expected.keys()
    for group, (sorted_waits,) in expected.items():
        wait_count, *percentiles = actual[group]
        assert wait_count == len(sorted_waits)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * wait_count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * wait_count), wait_count)
            assert sorted_waits[min_rank - 1] <= estimate <= sorted_waits[max_rank - 1]


def test_approx_distinct_patients_are_within_three_percent(spark, folder):
    visits_sql = """
        SELECT *, date_trunc('week', check_in_date_time)::DATE AS week_start FROM ed_attendances
        WHERE arrival_mode_mnemonic = 'Ambulance' AND hospital_name IS NOT NULL
            AND local_patient_identifier IS NOT NULL AND week_start IS NOT NULL
    """
    aggregates = "count(*), count(DISTINCT (hospital_name, local_patient_identifier))"
    expected = index_by_group(
        query_exact_rows(folder, LEVELS_SQL.format(figures=aggregates, rows=visits_sql))
    )
    actual = index_by_group(
        collect_sorted_rows(queries.approx_distinct_patients(spark, folder))
    )
    assert actual == {
        group: (row_count, pytest.approx(patient_count, rel=0.03, abs=1))
        for group, (row_count, patient_count) in expected.items()
    }


def test_frequent_identifiers_include_heavy_hitters_and_exclude_rare_values(
    spark, folder
):
    sql = "SELECT ambulance_call_identifier, count(*) FROM ed_attendances GROUP BY ALL"
    counts = {
        value: count
        for value, count in query_exact_rows(folder, sql)
        if value is not None
    }
    total = sum(counts.values())
    actual = collect_sorted_rows(queries.frequent_identifiers(spark, folder))
    assert {value for value in counts if counts[value] >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for value, estimated_rows, total_rows in actual:
        assert total_rows == total
        assert abs(estimated_rows - counts[value]) <= 0.001 * total <= counts[value]


def test_frequent_identifiers_is_empty_when_all_identifiers_are_null(spark):
    assert (
        collect_sorted_rows(
            estimates.frequent_identifiers(feed(spark, [attendance(1, None, None)]))
        )
        == []
    )


def test_review_sample_is_complete_unbiased_and_independent_of_partitioning(
    spark, folder
):
    sql = """
        SELECT primary_key, count(*) OVER stratum, row_number() OVER (stratum ORDER BY primary_key)
        FROM handover_imports WINDOW stratum AS (PARTITION BY hospital_name, match_type)
    """
    strata = {
        key: (size, (rank - 0.5) / size)
        for key, size, rank in query_exact_rows(folder, sql)
    }
    sample_df = queries.review_sample(spark, folder)
    sampled = collect_sorted_rows(sample_df, "primary_key", "stratum_rows", "weight")

    assert all(
        (size, weight) == (strata[key][0], max(size / 20, 1))
        for key, size, weight in sampled
    )
    assert sum(weight for *_, weight in sampled) == pytest.approx(len(strata))
    mean_relative_rank = sum(strata[key][1] for key, *_ in sampled) / len(sampled)
    assert abs(mean_relative_rank - 0.5) <= 1.2 / math.sqrt(len(sampled))
    repartitioned_df = read_table(spark, folder, "handover_imports").repartition(5)
    assert collect_sorted_rows(
        audits.review_sample(repartitioned_df)
    ) == collect_sorted_rows(sample_df)
