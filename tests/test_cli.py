"""End-to-end CLI tests, from the initial import to table export."""

import json
from datetime import datetime

import pytest

from linkflow.cli import main
from linkflow.sources.stored_table import StoredTable
from tests.compare import collect_sorted_rows
from tests.samples import attendance, extract_text, feed, record

NOON = datetime(2025, 11, 9, 12)


def test_initial_import_into_empty_store(spark, tmp_path, capsys):
    drop_dir = tmp_path / "drop"
    store_arg = f"--store={tmp_path}/store"
    drop_dir.mkdir()
    (drop_dir / "2025-11-09.csv").write_text(
        extract_text([record("1001", "A11", NOON)])
    )
    feed(spark, [attendance(901, "A11 1001", NOON)]).write.parquet(f"{tmp_path}/feed")
    daily_args = [
        "daily",
        store_arg,
        f"--folder={drop_dir}",
        f"--feed={tmp_path}/feed",
        "--run-time=2025-11-10",
    ]

    assert main(daily_args) == 1
    assert json.loads(capsys.readouterr().out)["outcome"] == "stale_feed"
    assert main([*daily_args, "--min-attendances=1"]) == 0
    assert json.loads(capsys.readouterr().out)["inserted"] == 1

    assert main(["restore", store_arg]) == 0
    assert (
        main(
            [
                "export",
                "target",
                store_arg,
                f"--output={tmp_path}/copy",
                "--format=json",
            ]
        )
        == 0
    )
    exported_df = spark.read.json(f"{tmp_path}/copy")
    assert collect_sorted_rows(exported_df, "primary_key", "encntr_id") == [
        ("1001 - A11", 901)
    ]
    assert main(["superseded", store_arg]) == 0
    assert f"{tmp_path}/store/target/data/" in capsys.readouterr().out


def test_import_fails_with_reason_when_all_hospitals_are_quarantined(
    spark, tmp_path, capsys
):
    drop_dir = tmp_path / "drop"
    store_args = [f"--store={tmp_path}/store", f"--quarantine={tmp_path}/aside"]
    drop_dir.mkdir()
    (drop_dir / "2025-11-09.csv").write_text(
        extract_text([record("1001", "A11", NOON)] * 2)
    )
    feed(spark, [attendance(901, None, NOON)]).write.parquet(f"{tmp_path}/feed")
    job_args = [
        *store_args,
        f"--folder={drop_dir}",
        f"--feed={tmp_path}/feed",
        "--run-time=2025-11-10",
    ]

    for command in ("alerts", "catch-up", "daily"):
        assert main([command, *job_args, "--min-attendances=1"]) == 1
        assert "nothing_loaded" in capsys.readouterr().out
    assert main(["export", "quarantine", *store_args]) == 0
    assert capsys.readouterr().out.count("repeated_key") == 4
    assert (tmp_path / "aside").exists()


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("read_extract_files", "rejected_files", ["file_name", "reason"]),
        (
            "link_optimal_assignment",
            "",
            ["hospital_name", "row_id", "encntr_id", "gap_us"],
        ),
        (
            "approx_distinct_patients",
            "",
            ["hospital_name", "week_start", "attendance_rows"],
        ),
    ],
)
def test_query_writes_tables_to_store_path(
    spark, odd_dir, tmp_path, name, table, columns
):
    assert main(["query", name, f"--data={odd_dir}", f"--store={tmp_path}"]) == 0
    assert collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/{table}").read(), *columns
    )


@pytest.mark.usefixtures("spark")
def test_queries_are_listed_and_run_by_name(odd_dir, capsys):
    assert main(["queries"]) == 0
    assert "match_rates" in capsys.readouterr().out
    assert main(["query", "match_rates", f"--data={odd_dir}"]) == 0
    assert "exact_rate" in capsys.readouterr().out
