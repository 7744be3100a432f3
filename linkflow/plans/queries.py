"""Queries that run the import jobs against a dataset.

Each query unpacks the dataset's extract files into a drop folder, initialises a scratch store from
its target table, runs the job exactly as in production and returns the stored result. The dataset
itself is never modified. Queries that accept a ``store`` write their tables to that folder.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow import schema, settings
from linkflow.functions.times import wall_clock
from linkflow.operators.checks import require_same_rows
from linkflow.operators.joins import left_join_skip_nulls
from linkflow.plans.alerts import evaluate_daily_imports
from linkflow.plans.backfill import backfill, link_backlog, find_rejected_records
from linkflow.plans.catch_up import catch_up
from linkflow.plans.daily import preview_sites, run_import, stage_only
from linkflow.plans.history import HandoverHistory
from linkflow.plans.relink import relink
from linkflow.plans.store import ImportStore
from linkflow.reports.audits import daily_inventory
from linkflow.runtime import materialise, create_scratch_folder, run_concurrently
from linkflow.settings import HOME_HOSPITAL
from linkflow.sources import run_log
from linkflow.sources.archive import UnpackedFolder
from linkflow.sources.datasets import read_table
from linkflow.sources.drop_folder import pending_days
from linkflow.sources.extracts import Extracts, file_date
from linkflow.sources.queries import unpack_files
from linkflow.sources.stored_table import StoredTable
from linkflow.sources.views import create_or_replace_view
from linkflow.sources.warehouse import open_feed


def _scheduled_runs(day: date) -> list[datetime]:
    return [datetime.combine(day, time_of_day) for time_of_day in settings.SCHEDULE]


FIRST_RUN, SECOND_RUN = _scheduled_runs(date(2025, 11, 10))
EARLIER_RUNS = _scheduled_runs(date(2025, 10, 10))
REISSUED_DAY = date(2025, 9, 27)


class _SimulatedInterruption(Exception):
    """Raised to abort a simulated run before the merge step."""


def _create_store(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    with_stage: bool = False,
) -> ImportStore:
    store = ImportStore.under(spark, root or create_scratch_folder(spark, "store"))
    store.target.adopt(read_table(spark, data_dir, "handover_imports"))
    if with_stage:
        store.stage.adopt(read_table(spark, data_dir, "handover_stage"))
    return store


def _import_once(
    spark: SparkSession, data_dir: str, root: str | None = None, **options
) -> ImportStore:
    folder, store = run_concurrently(
        spark,
        lambda: unpack_files(spark, data_dir),
        lambda: _create_store(spark, data_dir, root),
    )
    run_import(
        folder,
        read_table(spark, data_dir, "ed_attendances"),
        store,
        SECOND_RUN,
        **options,
    )
    return store


def _import_as_of(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime]
) -> ImportStore:
    """Run the import at each run time, using only the files and attendances available by then."""
    store = _create_store(spark, data_dir)
    folder = UnpackedFolder(spark, create_scratch_folder(spark, "drop"))
    remaining_files = read_table(spark, data_dir, "extract_files")
    attendances = read_table(spark, data_dir, "ed_attendances")
    for run_time in run_times:
        cutoff = wall_clock(run_time)
        folder.land(remaining_files.where(F.col("landed_at") <= cutoff))
        remaining_files = remaining_files.where(F.col("landed_at") > cutoff)
        available_attendances = attendances.where(F.col("loaded_at") <= cutoff)
        run_import(folder, available_attendances, store, run_time, HOME_HOSPITAL)
    return store


def daily_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one daily import for the home hospital and return the target table."""
    return _import_once(spark, data_dir, hospital=HOME_HOSPITAL).target.read()


def daily_import_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after one daily import of all hospitals that pass the quality gates."""
    return _import_once(spark, data_dir).target.read()


def import_quarantine(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Import all hospitals and return the quarantined files and records with rejection reasons."""
    return _import_once(spark, data_dir, store).rejects().drop("run_id", "run_time")


def import_alerts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report whether each extract day's import would fail, and which files would cause it."""
    log = ImportStore.under(spark, store or create_scratch_folder(spark, "store")).log
    attendances = read_table(spark, data_dir, "ed_attendances")
    return evaluate_daily_imports(
        unpack_files(spark, data_dir), attendances, log, SECOND_RUN
    )


def reimport_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the reissued extracts for an already loaded day and return the target table."""
    return _import_once(
        spark, data_dir, hospital=HOME_HOSPITAL, day=REISSUED_DAY
    ).target.read()


def daily_import_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target after both morning runs; the second loads data that arrived in between."""
    return _import_as_of(spark, data_dir, [FIRST_RUN, SECOND_RUN]).target.read()


def import_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two mornings of scheduled imports and return their outcomes from the run log."""
    log = _import_as_of(
        spark, data_dir, [*EARLIER_RUNS, FIRST_RUN, SECOND_RUN]
    ).log.read()
    return log.where(F.col("event") == run_log.FINISHED).select(
        "run_time",
        "outcome",
        "attendances",
        "pending_files",
        "inserted",
        "updated",
        "target_rows",
    )


def daily_import_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run between staging and merge, complete the next run and return the target."""

    def interrupt() -> None:
        raise _SimulatedInterruption

    store = _create_store(spark, data_dir, with_stage=True)
    folder = unpack_files(spark, data_dir)
    attendances = read_table(spark, data_dir, "ed_attendances")
    with suppress(_SimulatedInterruption):
        run_import(
            folder, attendances, store, FIRST_RUN, HOME_HOSPITAL, before_merge=interrupt
        )
    run_import(folder, attendances, store, SECOND_RUN, HOME_HOSPITAL)
    return store.target.read()


def stage_daily_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the home hospital's pending batch without quality gates and return the staged rows."""
    store = _create_store(spark, data_dir)
    attendances = read_table(spark, data_dir, "ed_attendances")
    stage_only(
        unpack_files(spark, data_dir), attendances, store, SECOND_RUN, HOME_HOSPITAL
    )
    return store.stage.read()


def import_site_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an all-sites import: whether each hospital would be loaded and what would change."""
    files = read_table(spark, data_dir, "extract_files")
    target = read_table(spark, data_dir, "handover_imports")
    attendances = read_table(spark, data_dir, "ed_attendances")
    days = pending_days(files, target)
    extracts = Extracts.from_texts(files.where(file_date().isin(list(days))))
    return preview_sites(extracts, days, attendances, target, SECOND_RUN)


def catch_up_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each pending day as a separate batch and return the target table."""
    store = _create_store(spark, data_dir)
    attendances = read_table(spark, data_dir, "ed_attendances")
    catch_up(unpack_files(spark, data_dir), attendances, store, SECOND_RUN)
    return store.target.read()


def backfill_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full backlog of extract records and return the target table."""
    store = _create_store(spark, data_dir)
    records = read_table(spark, data_dir, "ambulance_arrivals")
    backfill(records, read_table(spark, data_dir, "ed_attendances"), store, SECOND_RUN)
    return store.target.read()


def backlog_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records a backfill would reject, each with the record that supersedes it."""
    return find_rejected_records(read_table(spark, data_dir, "ambulance_arrivals"))


def relink_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relink job and return the target rows that were previously unmatched."""
    store = _create_store(spark, data_dir)
    unmatched = store.target.read().where(F.col("match_type") == schema.UNMATCHED)
    relink(read_table(spark, data_dir, "ed_attendances"), store, SECOND_RUN)
    return (
        store.target.read()
        .join(unmatched.select("primary_key"), "primary_key", "left_semi")
        .select(
            "primary_key", "hospital_name", "encntr_id", "match_type", "import_datetime"
        )
    )


def merge_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dataset's staging table into the target and return the result."""
    store = _create_store(spark, data_dir, with_stage=True)
    store.merge_stage()
    return store.target.read()


def publish_target(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Publish the target under one name and query it with SQL before and after a merge."""
    name = name or f"handovers_{uuid4().hex}"
    import_store = _create_store(spark, data_dir, store, with_stage=True)
    import_store.publish(name, f"{name}_stage")
    create_or_replace_view(
        spark, f"{name}_feed", schema.ATTENDANCE, [f"{data_dir}/ed_attendances.parquet"]
    )

    def read_snapshot(label: str) -> DataFrame:
        return spark.sql(
            """SELECT :label AS reading, primary_key, hospital_name, date_at_hospital,
                date_time_of_handover, date_time_vehicle_clear, encntr_id, match_type,
                import_datetime
            FROM IDENTIFIER(:name)""",
            {"label": label, "name": name},
        )

    before = materialise(read_snapshot("before"))
    import_store.merge_stage()
    feed = open_feed(spark, f"{name}_feed", "table")
    counts = feed.groupBy("encntr_id").agg(F.count("*").alias("attendance_rows"))
    snapshots = left_join_skip_nulls(
        before.unionByName(read_snapshot("after")), counts, "encntr_id"
    )
    return snapshots.fillna(0, "attendance_rows")


def handover_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the full row version history after loading the target, staging table and backlog."""
    history = HandoverHistory(spark, store or create_scratch_folder(spark, "history"))
    history.apply(1, read_table(spark, data_dir, "handover_imports"))
    history.apply(2, read_table(spark, data_dir, "handover_stage"))
    records = read_table(spark, data_dir, "ambulance_arrivals")
    linked, _ = link_backlog(
        records, read_table(spark, data_dir, "ed_attendances"), SECOND_RUN
    )
    history.apply(3, linked)
    return history.read()


def backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and verify a post-merge backup, then summarise it per hospital and day."""
    store = _create_store(spark, data_dir, with_stage=True)
    store.back_up()
    store.merge_stage()
    store.back_up()

    restored = StoredTable(spark, create_scratch_folder(spark, "restored"))
    store.restore(restored)
    require_same_rows(restored.read(), store.target.read(), "restored copy and target")
    return daily_inventory(restored.read())
