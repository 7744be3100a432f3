"""Two stronger replacements for the time-only tier, which gives its losers no second choice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.linkage.pool import Pool
from linkflow.linkage.spread import nearest_links
from linkflow.linkage.tiers import TIME_TIER
from linkflow.operators.assignment import find_optimal_assignment
from linkflow.operators.bidding import match_by_bidding
from linkflow.operators.timeline import AT

_ID_COLUMNS = ("row_id", "encntr_id")


def linkable_by_time(pool: Pool) -> Pool:
    """Filter to arrivals and ambulance service attendances with a hospital and a timestamp."""
    required = [*pool.scope, AT]
    attendances = pool.of_service().attendances
    return Pool(
        pool.arrivals.dropna(subset=required),
        attendances.dropna(subset=required),
        pool.scope,
    )


def link_in_rounds(pool: Pool, window_us: int = TIME_TIER.window_us) -> DataFrame:
    """Repeat the time-only tier on unmatched records until it produces no new links."""
    pool = linkable_by_time(pool)
    links = match_by_bidding(
        pool.arrivals, pool.attendances, pool.scope, window_us, _ID_COLUMNS
    )
    return links.select("row_id", *pool.scope, "encntr_id", "gap_us", "round_no")


def link_optimally(pool: Pool, window_us: int = TIME_TIER.window_us) -> DataFrame:
    """Find a maximum one-to-one matching with the minimum total time gap.

    Encounters with multiple rows use their earliest check-in.
    """
    pool = linkable_by_time(pool)
    encounters = pool.attendances.groupBy(*pool.scope, "encntr_id").agg(
        F.min(AT).alias(AT)
    )
    return find_optimal_assignment(
        pool.arrivals, encounters, pool.scope, window_us, _ID_COLUMNS
    )


def compare_with_greedy(pool: Pool, assignment: DataFrame) -> DataFrame:
    """Report the assignment's pair count and total gap, and the greedy pair count, per hospital."""
    pool = linkable_by_time(pool)
    scope = list(pool.scope)
    row_count = F.count("*")
    total_gap = F.sum("gap_us")
    assignment_stats = assignment.groupBy(*scope).agg(
        row_count.alias("pairs"), total_gap.alias("total_gap_us")
    )
    greedy_counts = (
        nearest_links(pool, TIME_TIER)
        .groupBy(*scope)
        .agg(row_count.alias("greedy_pairs"))
    )
    arrival_counts = pool.arrivals.groupBy(*scope).agg(row_count.alias("arrivals"))
    return (
        arrival_counts.join(assignment_stats, scope, "left")
        .join(greedy_counts, scope, "left")
        .fillna(0)
    )
