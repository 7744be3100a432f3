"""Backfill extract records, quarantining invalid records instead of failing the run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.linkage.cascade import run_cascade
from linkflow.linkage.pool import Pool, StoredPool
from linkflow.operators.checks import require_equal_counts, require_unique
from linkflow.operators.joins import null_safe_join
from linkflow.plans.batch import (
    DEFAULT_RULES,
    LOADED,
    NO_HOSPITAL,
    ImportRules,
    build_handover_rows,
)
from linkflow.plans.store import REJECTED_BACKLOG, ImportStore, MergeCounts
from linkflow.records.arrivals import primary_key, parse_records
from linkflow.runtime import counting, materialise, scratch_scope, run_concurrently
from linkflow.sources import run_log

JOB = "backfill"

SUPERSEDED = "superseded"


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return the ``row_id``, key, ``reason`` and ``superseded_by`` of each rejected raw record.

    A record is rejected if it has no hospital or is superseded. Among records with the same key,
    only the latest (highest ``row_id``) is loaded.
    """
    record_keys = records.select("row_id", "hospital_name", primary_key())
    has_hospital = F.isnotnull("hospital_name")
    duplicate_keys = (
        record_keys.where(has_hospital)
        .groupBy("primary_key")
        .agg(F.count("*").alias("n"), F.max("row_id").alias("last_row_id"))
        .where("n > 1")
    )
    last_row_id = F.col("last_row_id")
    return (
        null_safe_join(record_keys, duplicate_keys, ["primary_key"])
        .where(~has_hospital | (F.col("row_id") < last_row_id))
        .select(
            *record_keys.columns,
            F.when(has_hospital, SUPERSEDED).otherwise(NO_HOSPITAL).alias("reason"),
            F.when(has_hospital, last_row_id).alias("superseded_by"),
        )
    )


def link_backlog(
    records: DataFrame,
    attendances: DataFrame,
    run_time: datetime,
    rules: ImportRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Split raw records into linked rows in the target schema and rejects with a ``reason``.

    The pool and links are read several times, so they are materialised and counted in one pass.
    """
    rejects, reject_count = counting(
        materialise, find_rejected_records(records).select("row_id", "reason")
    )
    parsed_records = parse_records(records)
    valid_records = parsed_records.join(rejects, "row_id", "left_anti")
    events = Pool.of(valid_records, attendances, service=rules.service).events()
    pool = StoredPool.over(*counting(materialise, events))
    links, link_count = counting(
        materialise, run_cascade(pool, rules.tiers, one_to_one=True).links()
    )
    _validate_backfill(records, links, link_count + reject_count)
    return build_handover_rows(parsed_records, links, run_time), records.join(
        rejects, "row_id"
    )


def backfill(
    records: DataFrame,
    attendances: DataFrame,
    store: ImportStore,
    run_time: datetime,
    rules: ImportRules = DEFAULT_RULES,
) -> MergeCounts:
    """Link raw records one-to-one and upsert them into the target. ``row_id`` must be unique."""
    run = store.log.start(JOB, run_time)
    with scratch_scope(records.sparkSession):
        handovers, rejects = link_backlog(records, attendances, run_time, rules)
        store.stage_batch(handovers, {REJECTED_BACKLOG: rejects}, run)
    merge_counts = store.merge_stage()
    run.note(
        run_log.FINISHED,
        outcome=LOADED,
        target_rows=store.back_up(),
        **merge_counts._asdict(),
    )
    return merge_counts


def _validate_backfill(
    records: DataFrame, links: DataFrame, processed_count: int
) -> None:
    matched = links.dropna(subset="encntr_id")
    input_count, *_ = run_concurrently(
        records.sparkSession,
        records.count,
        lambda: require_unique(links, ["primary_key"], "backlog keys"),
        lambda: require_unique(
            matched, ["hospital_name", "encntr_id"], "linked attendances"
        ),
    )
    require_equal_counts(processed_count, input_count, "kept and set-aside records")
