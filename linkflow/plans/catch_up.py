"""Catch up after an outage, validating each pending day as a separate batch."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow import schema
from linkflow.operators.joins import union_by_name
from linkflow.plans import batch as gates
from linkflow.plans.batch import DEFAULT_RULES, Batch, ImportRules, build_handover_rows
from linkflow.plans.daily import find_unusable_files
from linkflow.plans.store import REJECTED_FILES, REJECTED_RECORDS, ImportStore
from linkflow.runtime import materialise, scratch_scope
from linkflow.sources import run_log
from linkflow.sources.drop_folder import DropFolder, pending_days
from linkflow.sources.extracts import file_date, compare_batch_headers
from linkflow.sources.run_log import LoggedRun, RunLog
from linkflow.sources.warehouse import count_yesterday

JOB = "catch_up"


def catch_up(
    folder: DropFolder,
    attendances: DataFrame,
    store: ImportStore,
    run_time: datetime,
    rules: ImportRules = DEFAULT_RULES,
    days_per_step: int = 14,
    before_merge: Callable[[], None] | None = None,
) -> dict[date, str]:
    """Import the pending days in date order for all hospitals, and return each day's outcome.

    Each day has its own attendance window and quality gates, so a failing day or hospital does not
    block the others. If a key appears on several days, the latest record is kept. Up to
    ``days_per_step`` days share their Spark jobs and a single merge.

    The planned days are written to the run log up front and marked as they finish, so an
    interrupted run resumes from the first unfinished day. A stale feed also interrupts the run:
    no files are read, and only the log is written.
    """
    run = store.log.start(JOB, run_time)
    days = _get_unfinished_days(store.log)
    if is_new_run := days is None:
        days = list(pending_days(folder.listing(), store.target.read()))
    if count_yesterday(attendances, run_time) < rules.min_attendances:
        run.note(run_log.FINISHED, outcome=gates.STALE_FEED)
        return dict.fromkeys(days, gates.STALE_FEED)
    if is_new_run:
        run.append(_build_day_entries(run, run_log.DAY_PLANNED, dict.fromkeys(days)))

    outcomes = {}
    for start in range(0, len(days), days_per_step):
        step_days = days[start : start + days_per_step]
        with scratch_scope(folder.spark):
            batch = Batch.link(
                folder.read(step_days),
                step_days,
                attendances,
                rules=rules,
                day_by_day=True,
            )
            header_diff = compare_batch_headers(
                batch.extracts.headers(), file_date(), folder.layout
            )
            if width_failures := _find_wrong_width_days(header_diff, step_days):
                run.append(gates.build_bad_file_entries(header_diff))
            site_results = materialise(
                batch.verdicts(_to_date_map(width_failures)[F.col("file_date")])
            )
            rejects = {
                REJECTED_RECORDS: batch.failing_records(site_results),
                REJECTED_FILES: find_unusable_files(
                    folder.listing(), batch.extracts, step_days
                ),
            }
            links = _get_latest_per_key(batch.passing_links(site_results))
            store.stage_batch(
                build_handover_rows(batch.records, links, run_time), rejects, run
            )
            if before_merge:
                before_merge()
            store.merge_stage()

            gate_outcomes = dict(
                site_results.groupBy("file_date").agg(gates.overall_outcome()).collect()
            )
            step_outcomes = (
                dict.fromkeys(step_days, gates.LOADED) | gate_outcomes | width_failures
            )
            site_entries = site_results.withColumn("event", F.lit(run_log.SITE))
            run.append(
                union_by_name(
                    [
                        site_entries,
                        _build_day_entries(run, run_log.DAY_FINISHED, step_outcomes),
                    ]
                )
            )
        outcomes.update(step_outcomes)

    run.note(
        run_log.FINISHED,
        outcome=_summarise_outcomes(outcomes),
        target_rows=store.back_up(),
    )
    return outcomes


def _summarise_outcomes(outcomes: Mapping[date, str]) -> str:
    distinct_outcomes = set(outcomes.values())
    if distinct_outcomes <= {gates.LOADED}:
        return gates.LOADED if distinct_outcomes else gates.NO_NEW_FILES
    return (
        gates.NOTHING_LOADED
        if distinct_outcomes.isdisjoint(gates.SUCCESSFUL)
        else gates.PARTLY_LOADED
    )


def _get_unfinished_days(log: RunLog) -> list[date] | None:
    """Return the remaining days of an interrupted catch-up, or None if the last one finished."""

    def last_logged_at(event: str) -> Column:
        return F.expr(f"max(IF(event = '{event}', unix_micros(logged_at), 0))").alias(
            event
        )

    # Collects one row per calendar day, plus one with a null date for run-level entries.
    event_times = map(
        last_logged_at, (run_log.DAY_PLANNED, run_log.DAY_FINISHED, run_log.FINISHED)
    )
    job_entries = log.read().where(
        (F.col("job") == JOB) & ~F.col("outcome").eqNullSafe(gates.STALE_FEED)
    )
    day_rows = job_entries.groupBy("file_date").agg(*event_times).collect()
    last_finished_at = max(row[run_log.FINISHED] for row in day_rows)
    planned = [row for row in day_rows if row[run_log.DAY_PLANNED] > last_finished_at]
    if not planned:
        return None
    return sorted(
        row.file_date
        for row in planned
        if row[run_log.DAY_FINISHED] < row[run_log.DAY_PLANNED]
    )


def _build_day_entries(
    run: LoggedRun, event: str, outcomes: Mapping[date, str | None]
) -> DataFrame:
    days = F.explode(_to_date_map(outcomes)).alias("file_date", "outcome")
    return run.log.spark.range(1, numPartitions=1).select(
        F.lit(event).alias("event"), days
    )


def _to_date_map(values: Mapping[date, str | None]) -> Column:
    literals = [F.lit(item) for pair in values.items() for item in pair]
    return F.create_map(*literals).cast("map<date, string>")


def _find_wrong_width_days(
    header_diff: DataFrame, days: Sequence[date]
) -> dict[date, str]:
    column_counts = dict(header_diff.select("batch", "width").distinct().collect())
    return {
        day: gates.WRONG_WIDTH
        for day in days
        if column_counts.get(day) != len(schema.EXTRACT)
    }


def _get_latest_per_key(links: DataFrame) -> DataFrame:
    latest_link = F.max_by(
        F.struct("row_id", "encntr_id", "match_type"), "file_date"
    ).alias("link")
    return links.groupBy("primary_key").agg(latest_link).select("link.*")
