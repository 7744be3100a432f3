"""Exact matching of arrivals to attendances on the call-and-callsign key.

Pairs have the arrival's columns, ``encntr_id``, ``lag_us`` (check-in minus arrival) and ``gap_us``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.functions.keys import is_complete_key
from linkflow.linkage.pool import Pool
from linkflow.linkage.tiers import KEY_TIER
from linkflow.operators.columns import with_column_computed_once
from linkflow.operators.joins import null_safe_join
from linkflow.operators.timeline import AT, pairs_within


def unique_key_attendances(pool: Pool) -> DataFrame:
    """Return scope, key, ``encntr_id`` and ``at_us`` for attendances with a unique complete key."""
    return (
        with_column_computed_once(pool.attendances, "primary_key")
        .where(is_complete_key("primary_key"))
        .groupBy(*pool.scope, "primary_key")
        .agg(
            F.count("*").alias("n"),
            F.min("encntr_id").alias("encntr_id"),
            F.min(AT).alias(AT),
        )
        .where("n = 1")
        .drop("n")
    )


def join_unique_key_attendances(pool: Pool) -> DataFrame:
    """Left join complete-key arrivals to unique-key attendances, regardless of the time gap."""
    arrivals = pool.arrivals.where(is_complete_key("primary_key"))
    attendances = unique_key_attendances(pool).withColumnRenamed(AT, "check_in_us")
    lag = F.col("check_in_us") - F.col(AT)
    joined = null_safe_join(arrivals, attendances, ["primary_key", *pool.scope])
    return joined.withColumns({"lag_us": lag, "gap_us": F.abs(lag)}).drop("check_in_us")


def complete_key_pairs(pool: Pool, window_us: int = KEY_TIER.window_us) -> DataFrame:
    """Return pairs matched on a complete key within the time window, at most one per arrival."""
    return join_unique_key_attendances(pool).where(F.col("gap_us") <= window_us)


def incomplete_key_pairs(pool: Pool, window_us: int = KEY_TIER.window_us) -> DataFrame:
    """Return pairs matched on an incomplete key within the time window.

    This join can fan out heavily, so use it only for final output.
    """
    pool = pool.with_incomplete_keys()
    keys = [*pool.scope, "primary_key"]
    return pairs_within(pool.arrivals, pool.attendances, keys, window_us, "encntr_id")
