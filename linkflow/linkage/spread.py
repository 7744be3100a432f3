"""Distributed cascade for sites of any size.

Every step is partitioned by key and time, or pre-aggregated. A tier's *result* contains its input
arrivals, each with the ``encntr_id`` and ``gap_us`` of its link, or nulls if unmatched.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.linkage.exact import complete_key_pairs, join_unique_key_attendances
from linkflow.linkage.pool import Pool
from linkflow.linkage.tiers import BEST_MATCH_ORDER, ExactTier, Tier, Tiers
from linkflow.operators.joins import anti_join, null_safe_join, union_by_name
from linkflow.operators.ranking import best_per
from linkflow.operators.timeline import AT, nearest, find_nearest_per_instant
from linkflow.runtime import materialise, run_concurrently


def link_distributed(pool: Pool, tiers: Tiers, one_to_one: bool) -> DataFrame:
    """Apply the tiers and return the pool's events with match results (see ``LinkageResult``).

    Each result is materialised, so the next tier reads and shuffles only unmatched arrivals.
    """
    encounter_keys = ["encntr_id", *pool.scope]
    pool = unmatched = pool.stored()
    matched_arrivals, matched_encounters = [], []
    for tier in tiers:
        if isinstance(tier, ExactTier) and not one_to_one:
            result, encounters = _all_exact_pairs(unmatched, tier)
        else:
            result = encounters = materialise(_best_pairs(unmatched, tier, one_to_one))
        label = F.lit(tier.label).alias("match_type")
        matched_arrivals.append(
            result.where("encntr_id IS NOT NULL").select("*", label)
        )
        matched_encounters.append(
            encounters.where("encntr_id IS NOT NULL").select(*encounter_keys, label)
        )
        unmatched = replace(
            pool,
            arrivals=result.where("encntr_id IS NULL").drop(
                "encntr_id", "gap_us", "pairs"
            ),
            attendances=anti_join(
                pool.attendances, union_by_name(matched_encounters), encounter_keys
            ),
        )

    attendances = null_safe_join(
        pool.attendances, union_by_name(matched_encounters).distinct(), encounter_keys
    )
    events = union_by_name(
        [
            *matched_arrivals,
            unmatched.arrivals,
            attendances.selectExpr("*", "1L AS pairs"),
        ]
    )
    return events.fillna(1, "pairs")


def nearest_links(pool: Pool, tier: Tier, one_to_one: bool = False) -> DataFrame:
    """Return one tier's links with the scope and ``on`` columns, both ids and ``gap_us``."""
    pool, keys = _filter_eligible(pool, tier), [*pool.scope, *tier.on]
    dedup_columns = tier.contests(one_to_one)
    if not dedup_columns:
        return _join_nearest(pool, keys, tier.window_us, "inner").select(
            *keys, *BEST_MATCH_ORDER
        )
    links = _candidate_pairs(pool, keys, tier.window_us)
    for column in dedup_columns:
        links = best_per(links, [column, *pool.scope], BEST_MATCH_ORDER)
    return links


def _best_pairs(pool: Pool, tier: Tier | ExactTier, one_to_one: bool) -> DataFrame:
    """Return the tier's result with at most one pair per arrival."""
    if isinstance(tier, ExactTier):
        keys = [*pool.scope, "primary_key"]
        incomplete = _candidate_pairs(pool.with_incomplete_keys(), keys, tier.window_us)
        candidates = union_by_name(
            [complete_key_pairs(pool, tier.window_us), incomplete]
        )
        links = best_per(
            candidates.select(*pool.scope, *BEST_MATCH_ORDER),
            ["encntr_id", *pool.scope],
            BEST_MATCH_ORDER,
        )
    elif tier.contests(one_to_one):
        links = nearest_links(pool, tier, one_to_one)
    else:
        keys = [*pool.scope, *tier.on]
        return _join_nearest(_filter_eligible(pool, tier), keys, tier.window_us).drop(
            "candidates"
        )
    return pool.arrivals.join(links.select(*BEST_MATCH_ORDER), "row_id", "left")


def _all_exact_pairs(pool: Pool, tier: ExactTier) -> tuple[DataFrame, DataFrame]:
    """Return the materialised result, with per-arrival ``pairs`` counts, and matched encounters."""
    in_window = F.col("gap_us") <= tier.window_us
    link_columns = {
        name: F.when(in_window, F.col(name)) for name in ("encntr_id", "gap_us")
    }
    complete = (
        join_unique_key_attendances(pool).drop("lag_us").withColumns(link_columns)
    )

    incomplete_pool = pool.with_incomplete_keys()
    keys = [*pool.scope, "primary_key"]
    incomplete = _join_nearest(incomplete_pool, keys, tier.window_us).withColumnRenamed(
        "candidates", "pairs"
    )
    matched = nearest(
        incomplete_pool.attendances,
        incomplete_pool.arrivals,
        keys,
        tier.window_us,
        AT,
        "left_semi",
    )
    result, incomplete_key_encounters = run_concurrently(
        pool.arrivals.sparkSession,
        lambda: materialise(union_by_name([complete, incomplete])),
        lambda: materialise(matched.select(*pool.scope, "encntr_id")),
    )
    return result, union_by_name([result, incomplete_key_encounters])


def _filter_eligible(pool: Pool, tier: Tier) -> Pool:
    if not tier.null_safe:
        pool = replace(pool, attendances=pool.attendances.dropna(subset=list(tier.on)))
    return pool.of_service() if tier.service_only else pool


def _join_nearest(
    pool: Pool, keys: Sequence[str], window_us: int, how: str = "left"
) -> DataFrame:
    return nearest(pool.arrivals, pool.attendances, keys, window_us, "encntr_id", how)


def _candidate_pairs(pool: Pool, keys: Sequence[str], window_us: int) -> DataFrame:
    """Return each arrival's best pair, keeping only the lowest ``row_id`` per key and timestamp.

    The other arrivals would always lose the tie-break, so they are pruned early.
    """
    id_cols = ("row_id", "encntr_id")
    pairs = find_nearest_per_instant(
        pool.arrivals, pool.attendances, keys, window_us, id_cols
    )
    return pairs.withColumnsRenamed(
        {"left_id": id_cols[0], "right_id": id_cols[1]}
    ).select(*keys, *BEST_MATCH_ORDER)
