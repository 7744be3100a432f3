"""Cascade for sites known to fit in a task, using one shuffle regardless of the tiers.

Arrivals and attendances are combined into one events DataFrame, partitioned by site. Every step is
a window function within a site, so Spark only re-sorts and never reshuffles. An arrival's ``bid``
column holds its candidate match in the current tier. Window specs list the site last, because
sorting is fastest when the leading column has high cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkflow.functions.keys import is_complete_key
from linkflow.linkage.pool import IS_ARRIVAL, IS_ATTENDANCE, Pool
from linkflow.linkage.tiers import ExactTier, Tier, Tiers
from linkflow.operators.sizes import repartition_by_group
from linkflow.operators.timeline import AT, sum_between
from linkflow.runtime import materialise

_IS_UNMATCHED_ARRIVAL = f"{IS_ARRIVAL} AND match_type IS NULL AND {AT} IS NOT NULL"
_IS_UNMATCHED_ATTENDANCE = (
    f"{IS_ATTENDANCE} AND match_type IS NULL AND {AT} IS NOT NULL"
)


def link_colocated(pool: Pool, tiers: Tiers, one_to_one: bool) -> DataFrame:
    """Return the pool's events with their match results, as described in ``LinkageResult``."""
    events = trace_colocated(pool, tiers, one_to_one)
    return materialise(
        events.select(*pool.events().columns, "match_type", "gap_us", "pairs")
    )


def trace_colocated(pool: Pool, tiers: Tiers, one_to_one: bool) -> DataFrame:
    """Return the events with match results and intermediate columns, without materialising them.

    ``bids_1``, ``bids_2`` and so on list an arrival's candidate match in each tier: the initial
    value, then the value after each conflict resolution step except the one on ``encntr_id``. With
    ``one_to_one``, an exact tier also flags the ``ambiguous`` keys.
    """
    events = repartition_by_group(pool.events(), pool.scope, pool.at_most)
    events = events.selectExpr(
        "*", "string(NULL) match_type", "bigint(NULL) gap_us", "1L pairs"
    )
    for tier_number, tier in enumerate(tiers, 1):
        apply_tier = (
            _apply_exact_tier if isinstance(tier, ExactTier) else _apply_nearest_tier
        )
        events = apply_tier(events, pool.scope, tier, one_to_one)
        events = events.withColumnRenamed("bids", f"bids_{tier_number}")
    return events


def _apply_nearest_tier(
    events: DataFrame, scope: Sequence[str], tier: Tier, one_to_one: bool
) -> DataFrame:
    conditions = [_IS_UNMATCHED_ATTENDANCE]
    if tier.service_only:
        conditions.append("by_service")
    if not tier.null_safe:
        conditions.extend(f"{name} IS NOT NULL" for name in tier.on)
    events = _with_bids(
        events, [*tier.on, *scope], " AND ".join(conditions), tier.window_us
    )

    conflict_keys = tier.contests(one_to_one)
    for name in conflict_keys:
        if name != "encntr_id":
            candidate = F.col("bid")
            best_candidate = F.min("bid").over(Window.partitionBy(name, *scope))
            events = events.withColumn(
                "bid", F.when(candidate == best_candidate, candidate)
            )
            events = events.withColumn("bids", F.concat("bids", F.array("bid")))
    return _resolve_bids(
        events, scope, tier.label, exclusive="encntr_id" in conflict_keys
    )


def _apply_exact_tier(
    events: DataFrame, scope: Sequence[str], tier: ExactTier, one_to_one: bool
) -> DataFrame:
    keys = ["primary_key", *scope]
    ordered_window = Window.partitionBy(*keys).orderBy(AT)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attendance_count = F.count_if(F.expr(IS_ATTENDANCE)).over(unbounded_window)
    is_ambiguous = is_complete_key("primary_key") & (attendance_count > 1)
    events = _with_bids(events, keys, _IS_UNMATCHED_ATTENDANCE, tier.window_us)
    if one_to_one:
        unambiguous_candidates = {
            name: F.when(~F.col("ambiguous"), F.col(name)) for name in ("bid", "bids")
        }
        events = events.withColumn("ambiguous", is_ambiguous).withColumns(
            unambiguous_candidates
        )
        return _resolve_bids(events, scope, tier.label, exclusive=True)

    # All pairs are kept, so an attendance with any arrival in its time window is matched.
    # Give it a self-referencing candidate so that it is marked as such.
    window_counts = {
        name: sum_between(
            F.expr(f"int({condition})"), ordered_window, -tier.window_us, tier.window_us
        )
        for name, condition in (
            ("offers", _IS_UNMATCHED_ATTENDANCE),
            ("seekers", _IS_UNMATCHED_ARRIVAL),
        )
    }
    candidate_sql = f"IF({_IS_UNMATCHED_ATTENDANCE} AND seekers > 0, struct(0L gap_us, encntr_id, row_id), bid)"
    events = events.withColumns(
        {"ambiguous": is_ambiguous, **window_counts}
    ).withColumns(
        {
            "bid": F.expr(f"IF(ambiguous, NULL, {candidate_sql})"),
            "pairs": F.expr("IF(ambiguous OR bid IS NULL, pairs, offers)"),
        }
    )
    return _resolve_bids(
        events.drop("ambiguous", *window_counts), scope, tier.label, exclusive=False
    )


def _with_bids(
    events: DataFrame, keys: Sequence[str], is_eligible: str, window_us: int
) -> DataFrame:
    """Set each unmatched arrival's ``bid`` to the nearest eligible row with the same keys."""
    ordered_window = Window.partitionBy(*keys).orderBy(AT, "encntr_id")
    # The bitwise complement makes max() pick the smallest ID at the latest timestamp.
    previous_row = F.expr(f"max(IF({is_eligible}, struct({AT}, ~encntr_id id), NULL))")
    next_row = F.expr(
        f"lead(IF({is_eligible}, struct({AT}, encntr_id id), NULL)) IGNORE NULLS"
    )
    neighbours = {
        "earlier": previous_row.over(
            ordered_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "later": next_row.over(ordered_window),
    }

    def build_candidate_sql(encounter_id: str, gap: str) -> str:
        pair = f"struct({gap} gap_us, {encounter_id} encntr_id, row_id)"
        return f"IF({_IS_UNMATCHED_ARRIVAL} AND {gap} <= {window_us}, {pair}, NULL)"

    backward = build_candidate_sql("~earlier.id", f"{AT} - earlier.{AT}")
    forward = build_candidate_sql("later.id", f"later.{AT} - {AT}")
    candidate = F.expr(f"least({backward}, {forward})")
    events = (
        events.withColumns(neighbours).withColumn("bid", candidate).drop(*neighbours)
    )
    return events.withColumn("bids", F.when(F.isnotnull("bid"), F.array("bid")))


def _resolve_bids(
    events: DataFrame, scope: Sequence[str], label: str, exclusive: bool
) -> DataFrame:
    """Convert candidate matches to links and mark all rows of the linked encounters.

    If ``exclusive`` is set, keep only the best candidate per encounter.
    """
    best_candidate = F.min("bid").over(
        Window.partitionBy(F.expr("nvl(bid.encntr_id, encntr_id)"), *scope)
    )
    is_accepted = "bid = best" if exclusive else "bid IS NOT NULL"
    is_matched_arrival = f"{IS_ARRIVAL} AND {is_accepted}"
    is_matched_attendance = f"{IS_ATTENDANCE} AND best IS NOT NULL"
    match_columns = {
        "match_type": F.when(
            F.expr(f"{is_matched_arrival} OR {is_matched_attendance}"), label
        ).otherwise(F.col("match_type")),
        "encntr_id": F.expr(f"IF({is_matched_arrival}, bid.encntr_id, encntr_id)"),
        "gap_us": F.expr(f"IF({is_matched_arrival}, bid.gap_us, gap_us)"),
    }
    return (
        events.withColumn("best", best_candidate)
        .withColumns(match_columns)
        .drop("bid", "best")
    )
