"""Tests that all mistyped call numbers are found and partition sizes stay bounded as inputs grow."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.linkage import leftovers
from linkflow.operators.timeline import pairs_within
from tests.brute_force import DAY_US, NEAR_US, Event, as_pool
from tests.compare import collect_sorted_rows


@pytest.fixture
def compared(monkeypatch) -> dict[str, DataFrame]:
    """Capture the call number variants passed to `pairs_within` and the pairs it returns."""
    captured = {}

    def spy_pairs_within(sent_df: DataFrame, typed_df: DataFrame, *args) -> DataFrame:
        captured.update(
            sent=sent_df, typed=typed_df, pairs=pairs_within(sent_df, typed_df, *args)
        )
        return captured["pairs"]

    monkeypatch.setattr(leftovers, "pairs_within", spy_pairs_within)
    return captured


def test_partition_size_stays_bounded_for_many_call_numbers(with_task_rows, compared):
    ids = range(1_200)
    arrivals = [Event("H", n, f"{1_230_000 + n}8", None, n * DAY_US) for n in ids]
    attendances = [
        Event("H", n, f"{1_230_000 + n}9", None, n * DAY_US + n) for n in ids
    ]
    result_df = leftovers.find_mistyped_calls(
        as_pool(with_task_rows(500), arrivals, attendances)
    )
    assert collect_sorted_rows(result_df, "row_id", "encntr_id", "gap_us") == [
        (n, n, n) for n in ids
    ]
    for name in ("sent", "typed", "pairs"):
        partition_ids_df = compared[name].select(F.spark_partition_id().alias("task"))
        assert (
            max(
                row_count
                for (row_count,) in collect_sorted_rows(
                    partition_ids_df.groupBy("task").count(), "count"
                )
            )
            <= 500
        )


@pytest.mark.parametrize("task_rows", [1_000_000, 30], ids=["whole", "in tiles"])
def test_prunes_only_attendances_without_nearby_arrivals(
    with_task_rows, compared, task_rows
):
    lags = (-NEAR_US - 1, -NEAR_US, 0, NEAR_US, NEAR_US + 1)
    cases = list(enumerate((offset, lag) for offset in (-1, 0, 1) for lag in lags))
    arrivals = [
        Event("H", n, "123", None, (n - 7) * DAY_US + offset)
        for n, (offset, _) in cases
    ]
    attendances = [
        Event("H", n, "132", None, arrivals[n].at_us + lag) for n, (_, lag) in cases
    ]
    attendances += [
        Event("H", 90, "124", None, 90 * DAY_US),
        Event("Far", 91, "124", None, 0),
    ]
    arrivals += [Event("Busy", 100 + n, f"77{n}", None, 0) for n in range(10)]
    attendances += [Event("Busy", 100 + n, f"77{n}", None, n) for n in range(10)]

    result_df = leftovers.find_mistyped_calls(
        as_pool(with_task_rows(task_rows), arrivals, attendances)
    )
    assert collect_sorted_rows(result_df, "row_id", "encntr_id", "gap_us") == [
        *((n, n, abs(lag)) for n, (_, lag) in cases if abs(lag) <= NEAR_US),
        (100, 101, 1),
        *((100 + n, 100, 0) for n in range(1, 10)),
    ]
    assert compared["typed"].where("typed = '124'").isEmpty()
