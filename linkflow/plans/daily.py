"""The daily import: read, link, validate and upsert new extracts, then back up the target."""

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.operators.checks import require_equal_counts
from linkflow.plans import batch as gates
from linkflow.plans.batch import DEFAULT_RULES, Batch, ImportRules, build_handover_rows
from linkflow.plans.store import REJECTED_FILES, REJECTED_RECORDS, ImportStore
from linkflow.runtime import materialise, scratch_scope, run_concurrently
from linkflow.sources import run_log
from linkflow.sources.drop_folder import DropFolder, files_per_day, pending_days
from linkflow.sources.extracts import (
    NO_DATE,
    Extracts,
    Layout,
    file_date,
    compare_batch_headers,
)
from linkflow.sources.run_log import LoggedRun
from linkflow.sources.warehouse import count_yesterday

JOB = "daily_import"


@dataclass(frozen=True)
class RunReport:
    """The result of a run: the loaded row counts, or the first quality gate that failed.

    For ``wrong_width`` it includes the ``missing`` and ``extra`` columns and the first offending
    ``file_name``. The run log lists all offending files.
    """

    outcome: str
    attendances: int
    pending_files: int
    target_rows: int
    inserted: int = 0
    updated: int = 0
    missing: str | None = None
    extra: str | None = None
    file_name: str | None = None


def run_import(
    folder: DropFolder,
    attendances: DataFrame,
    store: ImportStore,
    run_time: datetime,
    hospital: str | None = None,
    day: date | None = None,
    rules: ImportRules = DEFAULT_RULES,
    before_merge: Callable[[], None] | None = None,
) -> RunReport:
    """Import the files for every day missing from the target, or reprocess the given ``day``.

    If ``hospital`` is set, any failing gate aborts the run and only the log is written. Otherwise
    all hospitals are imported, and those that fail a gate are quarantined, as are records with no
    hospital. The outcome is ``partly_loaded`` if some hospitals fail, ``nothing_loaded`` if all do.

    ``before_merge`` is a hook for custom validation, called once the batch is staged. If it raises,
    or the run fails at any point before the merge is committed, the target is unchanged and the
    next run starts from scratch.
    """
    spark = folder.spark
    files = folder.listing()
    target = store.target.read()
    run, yesterday_count, days = run_concurrently(
        spark,
        lambda: store.log.start(JOB, run_time),
        lambda: count_yesterday(attendances, run_time),
        lambda: _get_days_to_read(files, target, day),
    )

    def finish_run(
        outcome: str, target_rows: int, *merge_counts: int, **header_errors: str
    ) -> RunReport:
        report = RunReport(
            outcome,
            yesterday_count,
            sum(days.values()),
            target_rows,
            *merge_counts,
            **header_errors,
        )
        run.note(run_log.FINISHED, **asdict(report))
        return report

    if yesterday_count < rules.min_attendances:
        return finish_run(gates.STALE_FEED, target.count())
    if not days:
        return finish_run(gates.NO_NEW_FILES, target.count())

    with scratch_scope(spark):
        batch = Batch.link(folder.read(days), days, attendances, hospital, rules)
        has_full_width, site_results = run_concurrently(
            spark, batch.has_full_width, lambda: materialise(batch.verdicts())
        )
        if not has_full_width:
            header_errors = _log_bad_files(batch.extracts, folder.layout, run)
            return finish_run(gates.WRONG_WIDTH, target.count(), **header_errors)
        if (
            hospital is not None
            and (result := site_results.first())
            and result.outcome != gates.LOADED
        ):
            return finish_run(result.outcome, target.count())

        rejects = {REJECTED_FILES: find_unusable_files(files, batch.extracts, days)}
        if hospital is None:
            rejects[REJECTED_RECORDS] = batch.failing_records(site_results)
        handovers = build_handover_rows(
            batch.records, batch.passing_links(site_results), run_time
        )
        staged_count, reject_counts = store.stage_batch(handovers, rejects, run)
        processed_count = staged_count + reject_counts.get(REJECTED_RECORDS, 0)
        require_equal_counts(
            processed_count,
            batch.extracts.stored_records,
            "staged and set-aside records",
        )

        if before_merge:
            before_merge()
        merge_counts = store.merge_stage(staged_count)
        site_entries = site_results.withColumn("event", F.lit(run_log.SITE))
        target_rows, _ = run_concurrently(
            spark, store.back_up, lambda: run.append(site_entries)
        )
        outcome = (
            gates.LOADED
            if hospital
            else site_results.agg(gates.overall_outcome()).first()[0]
        )
    return finish_run(outcome, target_rows, *merge_counts)


def _log_bad_files(
    extracts: Extracts, layout: Layout, run: LoggedRun
) -> dict[str, str]:
    header_diff = compare_batch_headers(extracts.headers(), F.lit(0), layout)
    run.append(gates.build_bad_file_entries(header_diff))
    error_cols = (F.min(name).alias(name) for name in ("missing", "extra", "file_name"))
    return header_diff.where("is_bad").agg(*error_cols).first().asDict()


def _get_days_to_read(
    files: DataFrame, target: DataFrame, day: date | None
) -> dict[date, int]:
    if day is None:
        return pending_days(files, target)
    return files_per_day(files.where(file_date() == day))


def find_unusable_files(
    files: DataFrame, extracts: Extracts, days: Collection[date]
) -> DataFrame:
    """Return the ``file_name`` and ``reason`` of each rejected file.

    Covers undated files, and files for ``days`` that do not have exactly one header.
    """
    undated = files.where(file_date().isNull()).withColumn("reason", F.lit(NO_DATE))
    return undated.unionByName(extracts.rejected(files.where(file_date().isin(*days))))


def stage_only(
    folder: DropFolder,
    attendances: DataFrame,
    store: ImportStore,
    run_time: datetime,
    hospital: str | None = None,
    rules: ImportRules = DEFAULT_RULES,
) -> None:
    """Write the pending batch, including any conflicts, to the staging table for inspection."""
    days = pending_days(folder.listing(), store.target.read())
    with scratch_scope(folder.spark):
        batch = Batch.link(folder.read(days), days, attendances, hospital, rules)
        store.stage.overwrite(
            build_handover_rows(batch.records, batch.linkage.pairs(), run_time)
        )


def preview_sites(
    extracts: Extracts,
    days: Collection[date],
    attendances: DataFrame,
    target: DataFrame,
    run_time: datetime,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Dry-run an all-hospital import and return per-hospital results. No table is modified."""
    batch, yesterday_count = run_concurrently(
        target.sparkSession,
        lambda: Batch.link(extracts, days, attendances, rules=rules),
        lambda: count_yesterday(attendances, run_time),
    )
    batch_failure = None
    if yesterday_count < rules.min_attendances:
        batch_failure = F.lit(gates.STALE_FEED)
    elif not batch.has_full_width():
        batch_failure = F.lit(gates.WRONG_WIDTH)

    existing_counts = (
        batch.linkage.by_arrival()
        .join(target.select("primary_key"), "primary_key", "left_semi")
        .groupBy("hospital_name")
        .agg(F.count("*").alias("known"))
    )
    loaded_flag = (F.col("outcome") == gates.LOADED).cast("bigint")
    return (
        batch.verdicts(batch_failure)
        .join(existing_counts, "hospital_name", "left")
        .fillna(0, "known")
        .withColumn("inserted", loaded_flag * (F.col("records") - F.col("known")))
        .withColumn("updated", loaded_flag * F.col("known"))
        .drop("known")
    )
