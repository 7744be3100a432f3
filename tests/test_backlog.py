"""Tests for backlog linkage: input scan counts and edge cases."""

from datetime import datetime

import pytest

from linkflow import schema
from linkflow.operators.checks import DataQualityError
from linkflow.plans.backfill import link_backlog
from tests.compare import collect_sorted_rows
from tests.samples import attendance, feed, record, records, with_read_counter

RUN_TIME = datetime(2025, 11, 10, 9, 45)
NOON = datetime(2025, 11, 9, 12)

# These calls and patients are synthetic test data.
SENT_RECORDS = [
    record("1001", "A11", NOON),
    record("1002", "A12", NOON, hospital_name="Far"),
]
ATTENDANCES = [
    attendance(901, "1001 A11", NOON),
    attendance(902, "A12", NOON, hospital_name="Far"),
]


@pytest.mark.parametrize("task_rows", [100, 3], ids=["one task", "several tasks"])
def test_reads_feed_once_and_materialises_only_links(with_task_rows, task_rows):
    spark = with_task_rows(task_rows)
    attendances_df, read_counter = with_read_counter(feed(spark, ATTENDANCES))
    linked_df, _ = link_backlog(records(spark, SENT_RECORDS), attendances_df, RUN_TIME)
    assert collect_sorted_rows(linked_df, "encntr_id") == [(901,), (902,)]
    assert read_counter.value == len(ATTENDANCES)
    assert spark.read.parquet(*linked_df.inputFiles()).count() == len(SENT_RECORDS)


def test_empty_backlog_returns_no_rows(tuned_spark):
    linked_df, rejected_df = link_backlog(
        records(tuned_spark, []), feed(tuned_spark, []), RUN_TIME
    )
    assert linked_df.isEmpty() and rejected_df.isEmpty()


def test_links_or_rejects_rows_with_nulls_and_duplicates(spark):
    blank = record(None, None, None)
    arrivals_df = records(
        spark, [SENT_RECORDS[0], blank, blank, {**blank, "hospital_name": None}]
    )
    linked_df, rejected_df = link_backlog(
        arrivals_df, feed(spark, ATTENDANCES * 2), RUN_TIME
    )
    assert collect_sorted_rows(linked_df, "primary_key", "encntr_id", "match_type") == [
        ("1001 - A11", 901, schema.BY_VEHICLE),
        ("NA - NA", None, schema.UNMATCHED),
    ]
    assert collect_sorted_rows(rejected_df, "row_id", "reason") == [
        (2, "superseded"),
        (4, "no_hospital"),
    ]


def test_duplicate_record_with_same_row_id_raises(spark):
    duplicates_df = records(spark, [{**SENT_RECORDS[0], "row_id": 1}] * 2)
    with pytest.raises(DataQualityError, match="backlog keys must be unique"):
        link_backlog(duplicates_df, feed(spark, []), RUN_TIME)
