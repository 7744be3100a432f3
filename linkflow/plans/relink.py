"""Retry linkage of unmatched target rows against late-arriving attendances."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow import schema
from linkflow.functions.keys import DUPLICATE_MARKER, is_complete_key
from linkflow.linkage.cascade import run_cascade
from linkflow.linkage.pool import Pool
from linkflow.operators.joins import anti_join, null_safe_join
from linkflow.operators.ranking import find_duplicate_keys
from linkflow.plans.batch import DEFAULT_RULES, LOADED, ImportRules, build_handover_rows
from linkflow.plans.store import ImportStore
from linkflow.runtime import materialise, scratch_scope, run_concurrently
from linkflow.sources import run_log

JOB = "relink"


def _get_unlinked_attendances(pool: Pool, target: DataFrame) -> DataFrame:
    """Return attendances that are not linked to any target row.

    A duplicate key stays marked as ambiguous even if its other rows are already linked.
    """
    key_cols = [*pool.scope, "primary_key"]
    duplicates = find_duplicate_keys(
        pool.attendances.where(is_complete_key("primary_key")), key_cols
    )
    suffix = F.when(F.isnotnull("n"), DUPLICATE_MARKER).otherwise("")
    unlinked = null_safe_join(
        anti_join(pool.attendances, target, ["encntr_id"]), duplicates, key_cols
    )
    return unlinked.withColumn("primary_key", F.concat("primary_key", suffix)).drop("n")


def relink(
    attendances: DataFrame,
    store: ImportStore,
    run_time: datetime,
    rules: ImportRules = DEFAULT_RULES,
) -> int:
    """Link unmatched target rows one-to-one to unlinked attendances and return the number linked.

    Newly linked rows are updated with their link and the run time. All other rows and columns are
    unchanged.
    """
    spark = attendances.sparkSession
    target = store.target.read()
    unmatched = (
        target.where(F.col("match_type") == schema.UNMATCHED)
        .drop("encntr_id", "match_type")
        .withColumn("row_id", F.col("primary_key"))
    )
    with scratch_scope(spark):
        run, pool = run_concurrently(
            spark,
            lambda: store.log.start(JOB, run_time),
            Pool.of(unmatched, attendances, service=rules.service).stored,
        )
        pool = replace(
            pool, attendances=materialise(_get_unlinked_attendances(pool, target))
        )
        links = (
            run_cascade(pool, rules.tiers, one_to_one=True)
            .links()
            .dropna(subset="encntr_id")
        )
        store.stage.overwrite(build_handover_rows(unmatched, links, run_time))
    merge_counts = store.merge_stage()
    run.note(run_log.FINISHED, outcome=LOADED, **merge_counts._asdict())
    return merge_counts.updated
