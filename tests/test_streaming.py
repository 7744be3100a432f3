"""Tests for streaming job state across micro-batches and for failure recovery."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from linkflow import schema
from linkflow.linkage import pool
from linkflow.linkage.incremental import CHANGELOG_SCHEMA, rebuild_cascade
from linkflow.operators.timeline import near_days_filter
from linkflow.runtime import materialise
from linkflow.sources.drop_folder import DropFolder
from linkflow.streaming import intake, links
from tests import brute_force
from tests.brute_force import DAY_US, Event, as_pool, random_events
from tests.compare import collect_sorted_rows
from tests.samples import attendance, extract_text, feed, create_df, record, records

NOON = datetime(2025, 10, 1, 12)
ARRIVAL = record("1001", "A11", NOON)


class StreamSources:
    """Two Parquet directories used as streaming sources of arrivals and attendances."""

    def __init__(self, spark, root) -> None:
        self.spark, self.root, self.sent = spark, root, 0
        self.send()

    def send(self, arrivals=(), attendances=()) -> None:
        tables = {
            "ambulance_arrivals": records(self.spark, arrivals, first_id=self.sent + 1),
            "ed_attendances": feed(self.spark, attendances),
        }
        for name, df in tables.items():
            df.write.parquet(f"{self.root}/{name}", mode="append")
        self.sent += len(arrivals)

    def streams(self) -> list:
        return [
            self.spark.readStream.schema(schema.to_ddl(schema.TABLES[name])).parquet(
                f"{self.root}/{name}"
            )
            for name in ("ambulance_arrivals", "ed_attendances")
        ]


@pytest.fixture
def feeds(spark, tmp_path) -> StreamSources:
    return StreamSources(spark, tmp_path)


def run_with_crash_and_restart(job, streams, monkeypatch) -> None:
    """Crash the job between writing a batch and committing its checkpoint, then restart it."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(job, "apply", apply_and_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.drain(*streams)
    job.drain(*streams)


def test_replayed_batch_is_counted_once(spark, tmp_path, feeds, monkeypatch):
    job = intake.LatestArrivals(spark, f"{tmp_path}/job")
    feeds.send([ARRIVAL, record("1001", "a11", None)])
    run_with_crash_and_restart(job, feeds.streams()[:1], monkeypatch)
    assert collect_sorted_rows(
        job.result.read(), "row_id", "date_at_hospital", "received"
    ) == [(2, None, 2)]


def test_attendance_deduplication_state_survives_batch_replay(
    spark, tmp_path, feeds, monkeypatch
):
    job = intake.AttendanceVersions(spark, f"{tmp_path}/job")
    original = attendance(901, None, NOON)
    feeds.send(attendances=[original])
    run_with_crash_and_restart(job, feeds.streams()[1:], monkeypatch)

    late_duplicate = {**original, "loaded_at": datetime(2030, 1, 1)}
    feeds.send(attendances=[late_duplicate, attendance(901, "", NOON)])
    job.drain(*feeds.streams()[1:])
    assert collect_sorted_rows(job.result.read(), "ambulance_call_identifier") == [
        ("",),
        (None,),
    ]


def test_exact_links_are_emitted_once_whichever_side_arrives_first(
    spark, tmp_path, feeds, monkeypatch
):
    job = links.ExactLinks(spark, f"{tmp_path}/job")
    feeds.send([ARRIVAL], [attendance(902, "1002 A12", NOON)])
    job.drain(*feeds.streams())
    assert job.result.read().isEmpty()

    feeds.send(
        [record("1002", "A12", NOON)],
        [attendance(901, "1001 A11", NOON + timedelta(1))],
    )
    run_with_crash_and_restart(job, feeds.streams(), monkeypatch)
    assert collect_sorted_rows(job.result.read(), "row_id", "encntr_id") == [
        (1, 901),
        (2, 902),
    ]


def test_late_check_in_removes_arrival_from_missing_check_ins(spark, tmp_path, feeds):
    job = links.MissingCheckIns(spark, f"{tmp_path}/job")
    feeds.send([ARRIVAL, record(None, None, NOON)], [attendance(900, None, NOON)])
    job.drain(*feeds.streams())
    assert collect_sorted_rows(job.result.read(), "row_id") == [(1,), (2,)]

    feeds.send(attendances=[attendance(901, "a11", NOON + timedelta(minutes=30))])
    job.drain(*feeds.streams())
    assert collect_sorted_rows(job.result.read(), "row_id") == [(2,)]


def test_late_duplicate_key_retracts_exact_link(spark, tmp_path, feeds):
    job = links.CascadeLinks(spark, f"{tmp_path}/job")
    feeds.send([ARRIVAL], [attendance(901, "1001 A11", NOON)])
    job.drain(*feeds.streams())
    assert collect_sorted_rows(job.result.read(), "encntr_id", "match_type") == [
        (901, schema.BY_KEY)
    ]

    feeds.send(attendances=[attendance(902, "1001 A11", NOON + timedelta(30))])
    job.drain(*feeds.streams())
    assert collect_sorted_rows(job.result.read(), "encntr_id", "match_type") == [
        (901, schema.BY_VEHICLE)
    ]


def test_incremental_links_match_full_cascade_after_every_batch(spark, tmp_path):
    job = links.CascadeLinks(spark, str(tmp_path))
    rng = random.Random(1)
    sides = [rng.sample(side, len(side)) for side in random_events(11, [3, 8, 20] * 12)]
    for batch_id in range(3):
        batch_df = as_pool(spark, *(side[batch_id::3] for side in sides)).events()
        job.apply(batch_df, batch_id)
        processed = (
            [row for n, row in enumerate(side) if n % 3 <= batch_id] for side in sides
        )
        actual = collect_sorted_rows(
            job.result.read(), "row_id", "encntr_id", "match_type", "gap_us"
        )
        assert Counter(actual) == brute_force.cascade(*processed, one_to_one=True)

    late_events = [Event("H2", 10_000, None, "Z9", -400 * DAY_US)]
    changelog_count = job.steps.read().count()
    job.apply(as_pool(spark, late_events, late_events).events(), 3)
    assert job.steps.read().count() - changelog_count == 2
    assert collect_sorted_rows(
        job.result.read().where("row_id = 10000"), "encntr_id"
    ) == [(10_000,)]


def get_net_steps(job) -> Counter:
    group_columns = [name for name in CHANGELOG_SCHEMA if name != "sign"]
    net_df = (
        job.steps.read().groupBy(*group_columns).sum("sign").where("`sum(sign)` <> 0")
    )
    return Counter(net_df.collect())


def test_rebuild_and_incremental_batches_produce_same_net_changelog(
    with_task_rows, tmp_path
):
    spark, rng = with_task_rows(60), random.Random(2)
    sides = [
        rng.sample(side, len(side)) for side in random_events(11, [3, 8, 20, 40] * 6)
    ]
    incremental_job = links.CascadeLinks(spark, f"{tmp_path}/revised", rebuild_share=1)
    for batch_id in range(3):
        incremental_job.apply(
            as_pool(spark, *(side[batch_id::3] for side in sides)).events(), batch_id
        )
        processed = (
            [row for n, row in enumerate(side) if n % 3 <= batch_id] for side in sides
        )
        actual = collect_sorted_rows(
            incremental_job.result.read(), "row_id", "encntr_id", "match_type", "gap_us"
        )
        assert Counter(actual) == brute_force.cascade(*processed, one_to_one=True)

    rebuild_job = links.CascadeLinks(spark, f"{tmp_path}/rebuilt")
    rebuild_job.apply(as_pool(spark, sides[0] + sides[0][::5], sides[1]).events(), 0)
    assert collect_sorted_rows(rebuild_job.result.read()) == collect_sorted_rows(
        incremental_job.result.read()
    )
    assert get_net_steps(rebuild_job) == get_net_steps(incremental_job)


def test_rebuild_overwrites_changelog_even_after_crash(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise RuntimeError("power cut")

    job = links.CascadeLinks(spark, str(tmp_path))
    initial_events = [Event("H1", 1, "1", "A1", 0)]
    job.apply(as_pool(spark, initial_events, initial_events).events(), 0)
    duplicate_key_df = as_pool(
        spark, [], [Event("H1", 2, "1", "A1", 9 * DAY_US)]
    ).events()
    with monkeypatch.context() as patch:
        patch.setattr(job.steps, "overwrite", simulate_crash)
        with pytest.raises(RuntimeError, match="power cut"):
            job.apply(duplicate_key_df, 1)
    job.apply(duplicate_key_df, 1)
    assert collect_sorted_rows(job.result.read(), "encntr_id", "match_type") == [
        (1, schema.BY_VEHICLE)
    ]
    assert job.steps.read().where("sign < 0").isEmpty()


def test_rebuild_does_not_copy_history_and_reads_all_candidates_in_one_scan(
    with_task_rows, monkeypatch, capsys
):
    def count_file_scans(df) -> int:
        df.explain()
        return capsys.readouterr().out.count("FileScan")

    history_df = materialise(
        as_pool(with_task_rows(60), *random_events(5, [10] * 8)).events()
    )
    monkeypatch.setattr(
        pool, "materialise", lambda _: pytest.fail("the history was copied")
    )
    links_df, changelog_df = rebuild_cascade(history_df)
    # The links scan the arrivals and the candidate matches. The changelog scans the key claims,
    # the candidate matches and the rows left unmatched by each of three tiers.
    assert (count_file_scans(links_df), count_file_scans(changelog_df)) == (2, 5)


def test_rebuild_handles_empty_batches_nulls_and_duplicate_ids(spark, tmp_path):
    job = links.CascadeLinks(spark, str(tmp_path))
    job.apply(as_pool(spark, [], []).events(), 0)
    assert job.result.read().isEmpty()

    duplicate_arrival = Event("H1", 1, "1", "A1", 0)
    duplicate_attendance = Event("H1", 901, "1", "A1", 5)
    same_id_arrivals = [
        Event("H1", 2, "2", "A2", DAY_US),
        Event("H2", 2, "2", "A2", DAY_US),
    ]
    arrivals_with_nulls = [
        Event(None, 3, "3", "A3", 0),
        Event("H1", 4, None, None, None),
    ]
    attendances = [
        duplicate_attendance,
        duplicate_attendance,
        Event("H1", 902, "2", "A2", DAY_US),
    ]
    job.apply(
        as_pool(
            spark,
            [
                duplicate_arrival,
                duplicate_arrival,
                *same_id_arrivals,
                *arrivals_with_nulls,
            ],
            attendances,
        ).events(),
        1,
    )
    assert collect_sorted_rows(
        job.result.read(), "row_id", "hospital_name", "encntr_id", "match_type"
    ) == [
        (1, "H1", 901, schema.BY_VEHICLE),
        (2, "H1", 902, schema.BY_KEY),
        (2, "H2", 902, schema.BY_KEY),
        (3, None, None, schema.UNMATCHED),
        (4, "H1", None, schema.UNMATCHED),
    ]
    assert job.steps.read().count() == len(get_net_steps(job))


def test_near_days_filter_adds_only_the_day_of_an_outlier_row(spark):
    batch_df = create_df(
        spark, [(5,), (300 * DAY_US,), (301 * DAY_US,), (None,)], at_us="bigint"
    )
    daily_df = spark.range(-9, 400).selectExpr(
        "id", f"id * {DAY_US} + {DAY_US // 2} AS at_us"
    )
    assert collect_sorted_rows(daily_df.where(near_days_filter(batch_df, 1)), "id") == [
        (0,),
        (300,),
        (301,),
    ]
    sparse_df = daily_df.where("id % 3 = 0")
    assert sparse_df.where(~near_days_filter(sparse_df, 0)).isEmpty()


def test_read_landed_reads_only_files_in_batch(spark, tmp_path):
    for name in ("old [1].csv", "new.csv"):
        (tmp_path / name).write_text(extract_text([ARRIVAL]))
    landed_df = create_df(spark, [(f"file:{tmp_path}/old [1].csv",)], path="string")
    records_df = DropFolder(spark, str(tmp_path)).read_landed(landed_df).records()
    assert len(records_df.inputFiles()) == 1
    assert collect_sorted_rows(records_df, "file_name") == [("old [1].csv",)]


def test_each_file_is_ingested_or_quarantined_exactly_once(
    spark, tmp_path, monkeypatch
):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    csv_text = extract_text([ARRIVAL])
    for name, content in {
        "2025-10-01.csv": csv_text,
        "copy.csv": csv_text,
        "2025-10-02.csv": "",
    }.items():
        (drop_dir / name).write_text(content)
    job = intake.ExtractPickup(
        spark, f"{tmp_path}/job", DropFolder(spark, str(drop_dir))
    )
    run_with_crash_and_restart(job, [], monkeypatch)

    backdated_file = drop_dir / "2025-10-01 (1).csv"
    backdated_file.write_text(csv_text)
    os.utime(backdated_file, (10**9, 10**9))
    job.drain()
    assert collect_sorted_rows(job.result.read(), "file_name") == [
        ("2025-10-01 (1).csv",),
        ("2025-10-01.csv",),
    ]
    quarantined = collect_sorted_rows(job.quarantine.read())
    assert quarantined == [("2025-10-02.csv", "no_header"), ("copy.csv", "no_date")]
