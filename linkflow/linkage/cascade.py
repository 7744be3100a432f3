"""Cascading record linkage: apply tiers in order, each to the records still unmatched."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow import schema
from linkflow.linkage.colocated import link_colocated
from linkflow.linkage.exact import incomplete_key_pairs
from linkflow.linkage.pool import IS_ARRIVAL, IS_ATTENDANCE, Pool
from linkflow.linkage.spread import link_distributed
from linkflow.linkage.tiers import STANDARD_TIERS, ExactTier, Tier, Tiers
from linkflow.operators.joins import split_by_keys, union_by_name
from linkflow.operators.sizes import (
    fits_in_task,
    find_oversized_groups,
    count_rows_by_group_size,
)
from linkflow.runtime import materialise, run_concurrently


@dataclass(frozen=True)
class LinkageResult:
    """The result of running a cascade.

    ``events`` contains every row of the pool. A linked arrival has ``encntr_id``, ``gap_us`` and
    ``match_type`` set, and all rows of a linked encounter share that ``match_type``. If the exact
    tier matched an arrival to multiple attendance rows, ``encntr_id`` refers to the nearest one and
    ``pairs`` holds the match count. Otherwise ``pairs`` is 1.
    """

    events: DataFrame
    scope: Sequence[str]
    first_tier: Tier | ExactTier

    def pool(self) -> Pool:
        """Return all arrivals and attendances, without their links."""
        return Pool.from_events(self.events, self.scope)

    def left_over(self) -> Pool:
        """Return the arrivals and attendances not matched by any tier."""
        return Pool.from_events(self.events.where("match_type IS NULL"), self.scope)

    def fanned_out(self) -> Pool:
        """Return the arrivals with multiple matches and their candidate attendances."""
        exact_matches = self.events.where(F.col("match_type") == self.first_tier.label)
        pool = Pool.from_events(
            exact_matches.where(f"pairs > 1 OR {IS_ATTENDANCE}"), self.scope
        )
        return pool.with_incomplete_keys()

    def by_arrival(self) -> DataFrame:
        """Return one row per arrival, with its link or labelled as unmatched."""
        arrivals = self.events.where(IS_ARRIVAL).drop("by_service")
        return arrivals.fillna(schema.UNMATCHED, "match_type")

    def used_attendances(self) -> DataFrame:
        """Return all attendance rows of the linked encounters."""
        return self.events.where(f"{IS_ATTENDANCE} AND match_type IS NOT NULL")

    def links(self) -> DataFrame:
        """Return one row per arrival, with the same schema as :meth:`pairs`."""
        return self._shown(self.by_arrival())

    def pairs(self) -> DataFrame:
        """Return one row per matched pair and one per unmatched arrival."""
        multi_matches = incomplete_key_pairs(
            self.fanned_out(), self.first_tier.window_us
        )
        multi_matches = multi_matches.withColumn(
            "match_type", F.lit(self.first_tier.label)
        )
        return self._shown(self.by_arrival().where("pairs = 1")).unionByName(
            self._shown(multi_matches)
        )

    def _shown(self, df: DataFrame) -> DataFrame:
        link_columns = ["encntr_id", "match_type", "gap_us"]
        return df.select("row_id", *self.scope, "primary_key", *link_columns)


def run_cascade(
    pool: Pool, tiers: Tiers = STANDARD_TIERS, one_to_one: bool = False
) -> LinkageResult:
    """Link a pool by applying the tiers in order. Only the first tier may be exact.

    By default an attendance can match multiple arrivals, or vice versa, which the import's quality
    gates then report. With ``one_to_one`` the nearest pair is kept and the remaining records fall
    through to the next tier.

    Rows are counted per site first. Sites that fit in a task are linked in a single shuffle, and
    larger ones use a longer plan that distributes each site across the cluster. Both plans produce
    the same links.
    """
    if not tiers or any(isinstance(tier, ExactTier) for tier in tiers[1:]):
        raise ValueError(
            "a cascade needs at least one tier, and only the first may be exact"
        )

    events = route_by_site_size(
        pool,
        lambda small_pool: link_colocated(small_pool, tiers, one_to_one),
        lambda large_pool: link_distributed(large_pool, tiers, one_to_one),
    )
    return LinkageResult(events, pool.scope, tiers[0])


def route_by_site_size(
    pool: Pool,
    colocated_fn: Callable[[Pool], DataFrame],
    distributed_fn: Callable[[Pool], DataFrame],
) -> DataFrame:
    """Apply ``colocated_fn`` to sites that fit in a task and ``distributed_fn`` to the rest.

    Return the union of their results.
    """
    spark = pool.arrivals.sparkSession
    if fits_in_task(spark, pool.at_most):
        return colocated_fn(pool)
    small_row_count, large_row_count = count_rows_by_group_size(
        pool.events(), pool.scope
    )
    if not fits_in_task(spark, small_row_count + large_row_count):
        pool = pool.stored()
    if not large_row_count:
        return colocated_fn(replace(pool, at_most=small_row_count))

    large_sites = materialise(find_oversized_groups(pool.events(), pool.scope))
    splits = split_by_keys(pool.arrivals, large_sites), split_by_keys(
        pool.attendances, large_sites
    )
    large_pool, small_pool = (
        Pool(*dfs, pool.scope) for dfs in zip(*splits, strict=True)
    )
    small_pool = replace(small_pool, at_most=small_row_count)
    return union_by_name(
        run_concurrently(
            spark, lambda: colocated_fn(small_pool), lambda: distributed_fn(large_pool)
        )
    )
