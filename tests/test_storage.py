"""Tests for stored tables, scratch storage and the attendance feed."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkflow import schema
from linkflow.runtime import materialise, create_scratch_folder, scratch_scope
from linkflow.sources import warehouse
from linkflow.sources.stored_table import StoredTable
from tests.compare import collect_sorted_rows
from tests.samples import attendance, feed, create_df

COLUMNS = {"key": "string", "value": "int"}


@pytest.fixture
def rows(tuned_spark):
    return lambda *values: create_df(tuned_spark, values, **COLUMNS).coalesce(1)


@pytest.fixture
def table(tuned_spark, tmp_path):
    return StoredTable(tuned_spark, str(tmp_path / "a table"), COLUMNS)


def test_upsert_replaces_whole_rows_and_is_idempotent(table, rows):
    assert collect_sorted_rows(table.read()) == []
    table.overwrite(rows(("a", 1), ("b", 1), (None, 1)))
    updates_df = rows(("b", None), ("c", 2), (None, 2))
    assert [table.upsert(updates_df, ["key"]) for _ in range(2)] == [2, 3]
    assert collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("b", None),
        ("c", 2),
        (None, 2),
    ]


def test_upsert_rewrites_only_files_with_matching_keys(table, rows):
    table.append(rows(("a", 1)))
    unchanged_files = set(table.read().inputFiles())
    table.append(rows(("b", 1)))
    table.upsert(rows(("b", 2)), ["key"])
    assert unchanged_files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.spark.read.parquet(*table.superseded_files())) == [
        ("b", 1)
    ]


def test_writes_are_atomic_and_reads_are_snapshot_isolated(table, rows):
    table.overwrite(rows(("a", 1)))
    snapshot_df = table.read()
    failing_df = rows(("a", 2), ("b", 0)).withColumn("value", F.expr("int(2 / value)"))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df, ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 1)]

    table.upsert(rows(("a", 3)), ["key"])
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]


def test_writes_with_mismatched_schema_are_rejected(table, rows):
    with pytest.raises(ValueError, match="columns differ"):
        table.adopt(materialise(rows(("a", 1)).drop("value")))
    table.overwrite(rows(("a", 1)))
    with pytest.raises(ValueError, match="columns differ"):
        table.upsert(rows(("a", 2)).withColumn("value", F.lit("text")), ["key"])


def test_replayed_batch_is_ignored_even_after_compaction(table, rows):
    for batch_id in (0, 1, 1):
        table.append(rows(("a", batch_id)), batch_id)
    table.compact("key")
    assert len(table.read().inputFiles()) == 1
    table.upsert(rows(("a", 9)), ["key"], batch_id=1)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_published_table_reflects_all_writes_across_sessions(table, rows):
    reader_session = table.spark.newSession()
    table.publish_as("published_rows")
    assert collect_sorted_rows(reader_session.sql("SELECT * FROM published_rows")) == []
    table.append(rows(("a", 1)))
    table.append(rows(("b", 1)))

    StoredTable(table.spark, table.path).upsert(rows(("b", None)), ["key"])
    table.publish_as("published_rows")
    assert collect_sorted_rows(reader_session.sql("SELECT * FROM published_rows")) == [
        ("a", 1),
        ("b", None),
    ]
    assert dict(reader_session.table("published_rows").dtypes) == COLUMNS


def test_open_feed_reads_named_table(spark):
    source_df = feed(spark, [attendance(7, "0123 a12", None)])
    source_df.withColumnRenamed("encntr_id", "ENCNTR_ID").createOrReplaceTempView(
        "named_feed"
    )
    feed_df = warehouse.open_feed(spark, "named_feed", "table")
    assert collect_sorted_rows(feed_df) == collect_sorted_rows(
        source_df, *schema.ATTENDANCE
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialise(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert all(
            str(checkpoint_dir) in file for file in materialise(outer_df).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="every executor can reach"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )


def test_single_hospital_feed_columns_are_renamed_and_cast(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "ENCNTR_ID,LocalPatientIdentifier,CheckInDateTime,CheckOutDateTime,Arrival Mode Mnemonic,"
        "Ambulance Call Identifier,Conveying Ambulance Trust,Conveying Ambulance Trust Code,Ward\n"
        "7,P1,2025-11-09 10:00:00,,Ambulance,0123 a12,,,3\n"
    )
    feed_df = warehouse.open_feed(
        spark, str(tmp_path), "csv", {"header": "true"}, hospital="H"
    )
    assert dict(feed_df.dtypes) == schema.ATTENDANCE
    check_in = datetime(2025, 11, 9, 10)
    assert collect_sorted_rows(feed_df) == [
        (7, "P1", check_in, None, "Ambulance", "0123 a12", None, None, "H")
    ]


def test_attendance_window_includes_both_midnight_bounds(spark):
    start = datetime(2025, 11, 4)
    end = datetime(2025, 11, 7)
    microsecond = datetime.resolution
    check_ins = [start - microsecond, start, end, end + microsecond, None]
    feed_df = feed(
        spark, [attendance(n, None, check_in) for n, check_in in enumerate(check_ins)]
    )
    for window_filter in (warehouse.around_days, warehouse.around_each_day):
        assert collect_sorted_rows(
            window_filter(feed_df, [date(2025, 11, 5)]), "encntr_id"
        ) == [(1,), (2,)]
    assert warehouse.around_days(feed_df, []).isEmpty()
