"""Incremental updates to the one-to-one cascade, without relinking all existing rows.

A tier is a sequence of steps, each of which processes small groups independently: unmatched rows
(per arrival or encounter), each arrival's candidate match, or *bid* (per key and time window), and
the best candidate (per call, then per encounter). Each step's output is stored as a changelog of
inserts and retractions. A step recomputes only the groups whose input changed and propagates only
the net changes. The changelog is scanned for those groups, but nothing else is shuffled or written.

A batch that makes up a large share of the data affects most groups, so identifying them costs more
than it saves. ``rebuild_cascade`` runs the same steps as a full refresh and starts a new changelog.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow import schema
from linkflow.functions.keys import is_complete_key
from linkflow.functions.times import floor_to
from linkflow.linkage.cascade import route_by_site_size
from linkflow.linkage.colocated import trace_colocated
from linkflow.linkage.pool import IS_ARRIVAL, IS_ATTENDANCE, Pool, StoredPool
from linkflow.linkage.tiers import (
    BEST_MATCH_ORDER,
    STANDARD_TIERS,
    ExactTier,
    Tier,
    Tiers,
)
from linkflow.operators.joins import null_safe_join, semi_join, union_by_name
from linkflow.operators.ranking import best_per
from linkflow.operators.timeline import AT, near_days_filter, nearest
from linkflow.runtime import materialise

# Each changelog row is an event or candidate that a ``step`` inserted (``sign`` 1) or retracted (-1).
CHANGELOG_SCHEMA = {
    "step": "string",
    "sign": "bigint",
    "hospital_name": "string",
    "row_id": "bigint",
    "encntr_id": "bigint",
    "primary_key": "string",
    "call": "string",
    "vehicle": "string",
    AT: "bigint",
    "by_service": "boolean",
    "gap_us": "bigint",
}

_ARRIVAL_COLUMNS = ["hospital_name", "row_id", "primary_key", "call", "vehicle", AT]
_EVENT_COLUMNS = [*_ARRIVAL_COLUMNS, "encntr_id", "by_service"]
_BID_COLUMNS = [*_ARRIVAL_COLUMNS, "encntr_id", "gap_us"]
_LINK_COLUMNS = ["row_id", "encntr_id", "match_type", "gap_us"]
# A link endpoint is either an arrival (null ``encntr_id``) or an encounter (null ``row_id``).
_ENDPOINT_COLUMNS = ["hospital_name", "row_id", "encntr_id"]

# Step names used in the changelog.
_CLAIMS_STEP = "claims"
_BIDS_STEP = "{0.label}: bids"
_BEST_BID_STEP = "{0.label}: best per {1}"
_UNMATCHED_STEP = "{0.label}: left free"


def _net_changes(changes: DataFrame) -> DataFrame:
    value_columns = [name for name in changes.columns if name != "sign"]
    return (
        changes.groupBy(*value_columns)
        .agg(F.sum("sign").alias("sign"))
        .where("sign <> 0")
    )


def _as_inserts(df: DataFrame) -> DataFrame:
    return df.withColumn("sign", F.lit(1).cast("bigint"))


def _is_complete_key_attendance() -> Column:
    return F.expr(IS_ATTENDANCE) & is_complete_key("primary_key")


def _filter_unique_keys(attendances: DataFrame) -> DataFrame:
    attendance = F.min(F.struct(*_EVENT_COLUMNS)).alias("claim")
    key_counts = attendances.groupBy("primary_key", "hospital_name").agg(
        F.count("*").alias("n"), attendance
    )
    return key_counts.where("n = 1").select("claim.*")


def _as_key_tier(tier: ExactTier) -> Tier:
    return Tier(tier.label, on=("primary_key",), window_s=tier.window_s)


def _is_eligible(tier: Tier) -> Column:
    conditions = [F.col("by_service")] * tier.service_only
    conditions += [F.isnotnull(name) for name in tier.on if not tier.null_safe]
    return F.expr(IS_ARRIVAL) | reduce(and_, conditions, F.lit(True))


def _bid_step_names(tier: Tier) -> list[str]:
    """Return a tier's candidate step names in order, from initial candidates to final links."""
    return [
        _BIDS_STEP.format(tier),
        *(_BEST_BID_STEP.format(tier, name) for name in tier.contests(True)),
    ]


def _filter_to_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``groups``. Groups keyed by ``row_id`` have no heavily repeated keys."""
    if "row_id" in groups.columns:
        return null_safe_join(df, groups, groups.columns, "left_semi")
    return semi_join(df, groups, groups.columns)


@dataclass(frozen=True)
class _Outcome:
    """A step's output, split into changes from ``earlier`` batches and ``new`` changes."""

    earlier: DataFrame
    new: DataFrame

    def log(self) -> DataFrame:
        return self.earlier.unionByName(self.new)

    def within(self, groups: DataFrame) -> DataFrame:
        """Return the current rows for the given ``groups``."""
        return _net_changes(_filter_to_groups(self.log(), groups)).drop("sign")

    def where(self, condition: Column) -> "_Outcome":
        return _Outcome(self.earlier.where(condition), self.new.where(condition))


class _IncrementalUpdate:
    """Runs the steps for one batch and accumulates their ``changes``."""

    def __init__(self, changelog: DataFrame) -> None:
        self.logs = changelog
        self.changes = [changelog.limit(0)]

    def _decide(self, step: str, groups: DataFrame, recomputed: DataFrame) -> _Outcome:
        """Replace the step's rows for ``groups`` with ``recomputed`` and record the net changes."""
        history = self.logs.where(F.col("step") == step).select(
            *recomputed.columns, "sign"
        )
        retractions = _filter_to_groups(history, groups).withColumn(
            "sign", -F.col("sign")
        )
        delta = materialise(
            _net_changes(retractions.unionByName(_as_inserts(recomputed)))
        )
        self.changes.append(delta.withColumn("step", F.lit(step)))
        return _Outcome(history, delta)

    def unambiguous(self, events: _Outcome) -> _Outcome:
        """Filter out attendances whose complete key is duplicated."""
        keys = ["hospital_name", "primary_key"]
        keyed_attendances = events.where(_is_complete_key_attendance())
        other_events = events.where(~_is_complete_key_attendance())
        affected = semi_join(keyed_attendances.log(), keyed_attendances.new, keys)
        unique = self._decide(
            _CLAIMS_STEP, keyed_attendances.new[keys], _filter_unique_keys(affected)
        )
        return _Outcome(
            union_by_name([other_events.earlier, unique.earlier]),
            union_by_name([other_events.new, unique.new]),
        )

    def bids(self, tier: Tier, unmatched: _Outcome) -> _Outcome:
        """Recompute the nearest unmatched attendance for each unmatched arrival near a change."""
        keys = ["hospital_name", *tier.on]
        bucket_us = max(tier.window_us, 1)
        unmatched = unmatched.where(_is_eligible(tier))

        def filter_near_changes(df: DataFrame, radius: int) -> DataFrame:
            bucket = floor_to(AT, bucket_us)
            nearby_buckets = F.sequence(
                bucket - radius * bucket_us,
                bucket + radius * bucket_us,
                F.lit(bucket_us),
            )
            affected_buckets = unmatched.new.select(
                *keys, F.explode(nearby_buckets).alias("window")
            )
            return semi_join(
                df.withColumn("window", bucket),
                affected_buckets,
                affected_buckets.columns,
            ).drop("window")

        nearby = unmatched.log().where(near_days_filter(unmatched.new, 3 * bucket_us))
        nearby = materialise(_net_changes(filter_near_changes(nearby, 2)).drop("sign"))
        arrivals = filter_near_changes(nearby.where(IS_ARRIVAL), 1).select(
            *_ARRIVAL_COLUMNS
        )
        candidates = nearest(
            arrivals, nearby.where(IS_ATTENDANCE), keys, tier.window_us, "encntr_id"
        )
        affected_ids = union_by_name(
            [arrivals, unmatched.new.where(IS_ARRIVAL)]
        ).select("row_id")
        return self._decide(
            _BIDS_STEP.format(tier), affected_ids, candidates.select(*_BID_COLUMNS)
        )

    def best(self, tier: Tier, candidates: _Outcome, column: str) -> _Outcome:
        """Recompute the best candidate for each value of ``column`` whose candidates changed."""
        groups = candidates.new.select("hospital_name", column)
        best_candidates = best_per(
            candidates.within(groups), groups.columns, BEST_MATCH_ORDER
        )
        return self._decide(
            _BEST_BID_STEP.format(tier, column), groups, best_candidates
        )

    def left_free(self, tier: Tier, unmatched: _Outcome, links: _Outcome) -> _Outcome:
        """Return the events that remain unmatched after this tier."""
        matched = _Outcome(_link_endpoints(links.earlier), _link_endpoints(links.new))
        groups = union_by_name([unmatched.new, matched.new]).select(*_ENDPOINT_COLUMNS)
        remaining = null_safe_join(
            unmatched.within(groups),
            matched.within(groups),
            _ENDPOINT_COLUMNS,
            "left_anti",
        )
        return self._decide(_UNMATCHED_STEP.format(tier), groups, remaining)


def _link_endpoints(links: DataFrame) -> DataFrame:
    endpoints = F.stack(F.lit(2), "row_id", F.lit(None), F.lit(None), "encntr_id")
    return links.select("hospital_name", endpoints.alias("row_id", "encntr_id"), "sign")


def _get_changed_links(batch: DataFrame, changes: Sequence[DataFrame]) -> DataFrame:
    changed_links = union_by_name(changes)
    arrivals = union_by_name([batch.where(IS_ARRIVAL), changed_links])
    inserted_links = changed_links.where("sign > 0").select(
        "row_id", "encntr_id", "match_type", "gap_us"
    )
    affected_arrivals = arrivals.select(
        "row_id", "hospital_name", "primary_key"
    ).distinct()
    return affected_arrivals.join(inserted_links, "row_id", "left").fillna(
        schema.UNMATCHED, "match_type"
    )


def update_cascade(
    batch: DataFrame,
    all_events: DataFrame,
    changelog: DataFrame,
    tiers: Tiers = STANDARD_TIERS,
) -> tuple[DataFrame, DataFrame]:
    """Return links for new or relinked arrivals, and the rows to append to ``changelog``.

    ``all_events`` contains the events of every batch, with the current batch flagged ``is_new``.
    """
    update = _IncrementalUpdate(changelog)
    changed_links = []
    unmatched = _Outcome(
        *(
            _as_inserts(df.select(*_EVENT_COLUMNS))
            for df in (all_events.where("NOT is_new"), batch)
        )
    )
    for tier_number, tier in enumerate(tiers, 1):
        eligible = unmatched
        if isinstance(tier, ExactTier):
            tier = _as_key_tier(tier)
            eligible = update.unambiguous(unmatched)
        links = update.bids(tier, eligible)
        for column in tier.contests(one_to_one=True):
            links = update.best(tier, links, column)
        changed_links.append(links.new.withColumn("match_type", F.lit(tier.label)))
        if tier_number < len(tiers):
            unmatched = update.left_free(tier, unmatched, links)
    return _get_changed_links(batch, changed_links), union_by_name(update.changes)


def rebuild_cascade(
    all_events: DataFrame, tiers: Tiers = STANDARD_TIERS, at_most: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return links for all arrivals, and a changelog equivalent to updating batch by batch.

    ``all_events`` is a stored events table. ``at_most`` is an upper bound on its row count, if known.
    """

    def union_outputs(steps: Mapping[str, DataFrame], matches: DataFrame) -> DataFrame:
        return union_by_name(
            [_steps_to_changelog(steps), matches.select(*_LINK_COLUMNS)]
        )

    pool = StoredPool.over(all_events.select(*_EVENT_COLUMNS), at_most)
    combined = route_by_site_size(
        pool,
        lambda small_pool: union_outputs(*_build_steps_colocated(small_pool, tiers)),
        lambda large_pool: union_outputs(*_build_steps_distributed(large_pool, tiers)),
    )
    # Only changelog rows have a sign. It is a literal, so each filter prunes the other side's scans.
    changelog = combined.where("sign IS NOT NULL").select(*CHANGELOG_SCHEMA)
    matches = combined.where("sign IS NULL").select(*_LINK_COLUMNS)
    arrivals = pool.arrivals.select("row_id", "hospital_name", "primary_key")
    links = arrivals.join(matches, "row_id", "left").distinct()
    return links.fillna(schema.UNMATCHED, "match_type"), changelog


def _steps_to_changelog(steps: Mapping[str, DataFrame]) -> DataFrame:
    """Union the step outputs into one changelog, sorted for data skipping by step and day.

    A DataFrame that contains multiple steps provides its own ``step`` column.
    """

    def to_changelog_rows(step: str, df: DataFrame) -> DataFrame:
        columns = {
            "step": F.lit(step),
            "sign": F.lit(1),
            **{c: F.col(c) for c in df.columns},
        }
        return df.select(
            *(
                columns.get(name, F.lit(None)).cast(dtype).alias(name)
                for name, dtype in CHANGELOG_SCHEMA.items()
            )
        ).sortWithinPartitions("step", AT)

    return union_by_name(to_changelog_rows(step, df) for step, df in steps.items())


def _build_steps_colocated(
    pool: Pool, tiers: Tiers
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Compute all step outputs and links in a single pass, for sites that fit in a task.

    The many small candidate steps share one scan. The unique-key and unmatched steps can each
    contain most of the events, so they are scanned separately to avoid sorting them all in one task.
    """
    events = unmatched = materialise(
        trace_colocated(pool, tiers, one_to_one=True).distinct()
    )
    steps, candidate_columns = {}, []
    for tier_number, tier in enumerate(tiers, 1):
        if isinstance(tier, ExactTier):
            tier = _as_key_tier(tier)
            steps[_CLAIMS_STEP] = events.where(
                _is_complete_key_attendance() & ~F.col("ambiguous")
            ).select(*_EVENT_COLUMNS)
        *candidate_steps, final_step = _bid_step_names(tier)
        candidate_columns += [
            F.get(f"bids_{tier_number}", index).alias(step)
            for index, step in enumerate(candidate_steps)
        ]
        is_matched = F.col("match_type").eqNullSafe(tier.label)
        candidate_columns.append(
            F.when(is_matched, F.struct(*BEST_MATCH_ORDER)).alias(final_step)
        )
        if tier_number < len(tiers):
            unmatched = unmatched.where(~is_matched)
            source_encounter_id = F.when(F.expr(IS_ATTENDANCE), F.col("encntr_id"))
            steps[_UNMATCHED_STEP.format(tier)] = unmatched.withColumn(
                "encntr_id", source_encounter_id
            ).select(*_EVENT_COLUMNS)
    steps["bids"] = (
        events.where(IS_ARRIVAL)
        .select(*_ARRIVAL_COLUMNS, *candidate_columns)
        .unpivot(_ARRIVAL_COLUMNS, None, "step", "bid")
        .where(F.isnotnull("bid"))
        .select("step", *_ARRIVAL_COLUMNS, "bid.encntr_id", "bid.gap_us")
    )
    return steps, events.where(f"{IS_ARRIVAL} AND match_type IS NOT NULL")


def _build_steps_distributed(
    pool: Pool, tiers: Tiers
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Compute all step outputs and links for sites of any size."""
    unmatched = materialise(pool.events().distinct())
    steps = {}
    tier_links = []
    for tier_number, tier in enumerate(tiers, 1):
        attendances = unmatched.where(IS_ATTENDANCE)
        if isinstance(tier, ExactTier):
            tier = _as_key_tier(tier)
            steps[_CLAIMS_STEP] = materialise(
                _filter_unique_keys(pool.events().where(_is_complete_key_attendance()))
            )
            attendances = union_by_name(
                [attendances.where(~_is_complete_key_attendance()), steps[_CLAIMS_STEP]]
            )
        join_inputs = unmatched.where(IS_ARRIVAL).select(
            *_ARRIVAL_COLUMNS
        ), attendances.where(_is_eligible(tier))
        candidates = nearest(
            *join_inputs, ["hospital_name", *tier.on], tier.window_us, "encntr_id"
        )
        links = steps[_BIDS_STEP.format(tier)] = materialise(
            candidates.select(*_BID_COLUMNS)
        )
        for column in tier.contests(one_to_one=True):
            best_candidates = best_per(
                links, [column, "hospital_name"], BEST_MATCH_ORDER
            )
            links = steps[_BEST_BID_STEP.format(tier, column)] = materialise(
                best_candidates
            )
        tier_links.append(links.withColumn("match_type", F.lit(tier.label)))
        if tier_number < len(tiers):
            remaining = null_safe_join(
                unmatched,
                _link_endpoints(_as_inserts(links)),
                _ENDPOINT_COLUMNS[::-1],
                "left_anti",
            )
            unmatched = steps[_UNMATCHED_STEP.format(tier)] = materialise(remaining)
    return steps, union_by_name(tier_links)
