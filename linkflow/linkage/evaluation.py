"""Linkage quality metrics: ambiguity, time lags, window sensitivity and clerical review."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkflow import settings
from linkflow.functions.times import MINUTE_US, floor_to
from linkflow.linkage.cascade import LinkageResult, run_cascade
from linkflow.linkage.exact import complete_key_pairs
from linkflow.linkage.pool import Pool
from linkflow.linkage.tiers import STANDARD_TIERS, TIME_TIER
from linkflow.operators.joins import null_safe_join, union_by_name
from linkflow.operators.timeline import AT, Timeline, count_distinct_within, nearest
from linkflow.runtime import materialise, run_concurrently


def measure_ambiguity(pool: Pool, window_us: int = TIME_TIER.window_us) -> DataFrame:
    """Count the service's attendances in each arrival's window and find the two smallest gaps."""
    timeline = Timeline(
        pool.arrivals, pool.of_service().attendances, pool.scope, window_us
    )
    neighbours = {
        f"near_{offset + 2}": timeline.neighbour("right", offset)
        for offset in range(-2, 3)
    }

    def build_gap_array(name: str) -> Column:
        gap = F.abs(F.col(f"{name}.{AT}") - F.col(AT))
        repeat_count = F.when(
            gap <= window_us, F.least(f"{name}.rows", F.lit(2))
        ).otherwise(0)
        return F.array_repeat(gap, repeat_count.cast("int"))

    candidate_count = timeline.rows_between("right", -window_us, window_us)
    timestamp_stats = (
        timeline.instants.withColumns({**neighbours, "candidates": candidate_count})
        .where("left_rows > 0")
        .withColumn("gaps", F.sort_array(F.concat(*map(build_gap_array, neighbours))))
        .select(*pool.scope, AT, "candidates", "gaps")
    )
    return null_safe_join(pool.arrivals, timestamp_stats, [AT, *pool.scope]).select(
        "row_id",
        *pool.scope,
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.get("gaps", 0).alias("nearest_gap_us"),
        F.get("gaps", 1).alias("second_gap_us"),
    )


def lag_histogram(pool: Pool, bucket_mins: int = 5) -> DataFrame:
    """Build a per-hospital histogram of arrival-to-check-in lag for complete-key pairs."""
    bucket = floor_to("lag_us", bucket_mins * MINUTE_US) / MINUTE_US
    histogram = (
        complete_key_pairs(pool)
        .groupBy(*pool.scope, bucket.cast("int").alias("lag_from_mins"))
        .agg(F.count("*").alias("pairs"))
    )
    # The exact tier's time window limits each hospital's partition to a few hundred buckets.
    hospital_window = Window.partitionBy(*pool.scope)
    share = F.sum("pairs").over(hospital_window.orderBy("lag_from_mins")) / F.sum(
        "pairs"
    ).over(hospital_window)
    return histogram.withColumn("cumulative_share", share)


def window_sensitivity(
    pool: Pool, windows_s: Sequence[int], baseline_s: int = settings.NEAR_WINDOW_S
) -> DataFrame:
    """Count links, and changes from the baseline, for each window size of the non-exact tiers.

    The exact tier does not depend on that window, so it is computed once.
    """
    exact_tier, *fallback_tiers = STANDARD_TIERS
    exact_result = run_cascade(pool, [exact_tier])
    exact_matches = exact_result.by_arrival().dropna(subset="encntr_id")
    unmatched_pool = exact_result.left_over().stored()

    def link_with_window(window_s: int) -> DataFrame:
        fallback_result = run_cascade(
            unmatched_pool,
            [replace(tier, window_s=window_s) for tier in fallback_tiers],
        )
        return union_by_name([exact_matches, fallback_result.by_arrival()]).withColumn(
            "window_s", F.lit(window_s)
        )

    windows = sorted({*windows_s, baseline_s})
    results = run_concurrently(
        pool.arrivals.sparkSession,
        *(partial(link_with_window, window) for window in windows),
    )
    baseline = results[windows.index(baseline_s)].select(
        "row_id", F.col("encntr_id").alias("usual_id")
    )
    return (
        union_by_name(results)
        .join(baseline, "row_id")
        .groupBy("window_s", "match_type")
        .agg(
            F.sum("pairs").alias("link_rows"),
            F.count("*").alias("arrivals"),
            F.count_if(~F.col("encntr_id").eqNullSafe(F.col("usual_id"))).alias(
                "changed"
            ),
        )
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_match`` verdict for each pair that has one."""
    latest_verdict = F.max_by("is_match", F.struct("reviewed_on", "review_id"))
    decided_reviews = reviews.dropna(subset="is_match")
    return decided_reviews.groupBy("row_id", "encntr_id").agg(
        latest_verdict.alias("is_match")
    )


def accuracy_by_tier(linkage: LinkageResult, reviews: DataFrame) -> DataFrame:
    """Count confirmed, refuted and missed links per match type, based on clerical review.

    For arrivals with multiple matches, pairs are counted and looked up without being enumerated.
    """
    pair_keys = ["row_id", "encntr_id"]
    arrivals = linkage.by_arrival()
    verdicts = materialise(get_latest_verdicts(reviews))
    single_pairs = arrivals.where("pairs = 1")
    multi_match_pool = linkage.fanned_out()
    keys = [*linkage.scope, "primary_key"]
    window_us = linkage.first_tier.window_us

    candidates = multi_match_pool.attendances
    match_counts = count_distinct_within(
        multi_match_pool.arrivals, candidates, keys, window_us, "encntr_id"
    )
    reviewed_pairs = verdicts.join(multi_match_pool.arrivals, "row_id")
    reviewed_matches = nearest(
        reviewed_pairs, candidates, [*keys, "encntr_id"], window_us, AT, "left_semi"
    )
    linked_pairs = union_by_name(
        df.select(*pair_keys, F.lit(True).alias("made"))
        for df in (single_pairs, reviewed_matches)
    )

    is_match = F.col("is_match")
    is_linked = F.isnotnull("made")
    outcomes = (
        verdicts.join(linked_pairs, pair_keys, "left")
        .groupBy("row_id")
        .agg(
            F.count_if(is_linked & is_match).alias("confirmed"),
            F.count_if(is_linked & ~is_match).alias("refuted"),
            F.bool_or(~is_linked & is_match).cast("bigint").alias("missed"),
        )
    )
    totals = (
        arrivals.join(match_counts.select("row_id", "partners"), "row_id", "left")
        .join(outcomes, "row_id", "left")
        .groupBy("match_type")
        .agg(
            F.sum(F.coalesce("partners", "pairs")).alias("links"),
            *(F.sum(name).alias(name) for name in ("confirmed", "refuted", "missed")),
        )
        .fillna(0)
    )
    precision = F.try_divide("confirmed", F.col("confirmed") + F.col("refuted"))
    return totals.select(
        "match_type",
        "links",
        "confirmed",
        "refuted",
        precision.alias("confirmed_share"),
        "missed",
    )
