"""Streaming jobs that link arrivals to attendances, regardless of which is ingested first.

With unbounded lateness, a stream-stream join would keep both feeds in executor state indefinitely
and could not split a skewed key. These jobs instead store the few columns needed for linkage in a
time-sorted Parquet history table and read back only the days that a batch can affect.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions.keys import is_complete_key
from linkflow.functions.times import from_micros
from linkflow.linkage.incremental import (
    CHANGELOG_SCHEMA,
    rebuild_cascade,
    update_cascade,
)
from linkflow.linkage.pool import Pool, prepare_arrivals, prepare_attendances
from linkflow.linkage.tiers import CALL_TIER, KEY_TIER, VEHICLE_TIER
from linkflow.operators.joins import union_by_name
from linkflow.operators.timeline import AT, near_days_filter, nearest, pairs_within
from linkflow.records.arrivals import parse_records
from linkflow.runtime import materialise
from linkflow.sources.stored_table import StoredTable
from linkflow.streaming.job import StreamJob

_ARRIVAL_SCHEMA = {
    "row_id": "bigint",
    "hospital_name": "string",
    "primary_key": "string",
}


class _LinkJob(StreamJob):
    """Unions both feeds into one event stream and appends each batch to the history table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = StoredTable(spark, f"{folder}/history")

    def plan(self, records: DataFrame, attendances: DataFrame) -> DataFrame:
        return union_by_name(
            [prepare_arrivals(parse_records(records)), prepare_attendances(attendances)]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self.history.append(tagged_df.sortWithinPartitions(AT), batch_id)
        history_df = self.history.read().withColumn(
            "is_new", F.col("batch_id") == batch_id
        )
        self.update(history_df.where("is_new"), history_df.drop("batch_id"), batch_id)

    @abstractmethod
    def update(self, batch_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        """Update the result. ``history_df`` holds all events, with this batch flagged ``is_new``."""


class ExactLinks(_LinkJob):
    """Appends every pair with the same complete key within a day, once both rows have arrived."""

    columns = {**_ARRIVAL_SCHEMA, "encntr_id": "bigint", "gap_us": "bigint"}

    def update(self, batch_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        window_us = KEY_TIER.window_us
        nearby_events = history_df.where(near_days_filter(batch_df, window_us))
        pool = Pool.from_events(nearby_events.where(is_complete_key("primary_key")))
        join_inputs = [
            (pool.arrivals.where("is_new"), pool.attendances),
            (pool.arrivals.where("NOT is_new"), pool.attendances.where("is_new")),
        ]
        join_keys = [*pool.scope, "primary_key"]
        pairs = union_by_name(
            pairs_within(*sides, join_keys, window_us, "encntr_id")
            for sides in join_inputs
        )
        self.result.append(pairs.select(*self.columns), batch_id)


class MissingCheckIns(_LinkJob):
    """Tracks arrivals with no check-in matching on call number or vehicle within the time window."""

    columns = {**_ARRIVAL_SCHEMA, "date_time_at_hospital": "timestamp_ntz"}

    def update(self, batch_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        tiers = (CALL_TIER, VEHICLE_TIER)
        max_window_us = max(tier.window_us for tier in tiers)
        pool = Pool.from_events(
            history_df.where(near_days_filter(batch_df, max_window_us))
        )
        previously_unmatched = pool.arrivals.join(
            self.result.read().select("row_id"), "row_id", "left_semi"
        )
        candidates = materialise(
            pool.arrivals.where("is_new AND hospital_name IS NOT NULL").unionByName(
                previously_unmatched
            )
        )
        tier_matches = [
            nearest(
                candidates,
                pool.attendances.dropna(subset=list(tier.on)),
                [*pool.scope, *tier.on],
                tier.window_us,
                "encntr_id",
                "left_semi",
            )
            for tier in tiers
        ]
        unmatched_df = candidates.join(
            union_by_name(tier_matches).select("row_id"), "row_id", "left_anti"
        )
        unmatched_df = unmatched_df.withColumn(
            "date_time_at_hospital", from_micros(F.col(AT))
        )
        self.result.replace(
            candidates.select("row_id"), unmatched_df.select(*self.columns), batch_id
        )


class CascadeLinks(_LinkJob):
    """Maintains the links that the one-to-one cascade would produce over the full history.

    The output of each step of each tier is stored in ``steps``, so a batch relinks only the rows
    it can affect and upserts only the links that changed.

    A batch containing at least ``rebuild_share`` of all rows so far, such as a backlog, triggers a
    full rebuild of links and steps. This still scales with batch size and is much cheaper.
    """

    columns = {
        **_ARRIVAL_SCHEMA,
        "encntr_id": "bigint",
        "match_type": "string",
        "gap_us": "bigint",
    }

    def __init__(
        self, spark: SparkSession, folder: str, rebuild_share: float = 0.2
    ) -> None:
        super().__init__(spark, folder)
        self.rebuild_share = rebuild_share
        self.steps = StoredTable(spark, f"{folder}/steps", CHANGELOG_SCHEMA)

    def update(self, batch_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        # Steps are committed last, so a batch retried before then recomputes the same result.
        if self.steps.holds(batch_id):
            return
        new_count, total_count = history_df.agg(
            F.count_if("is_new"), F.count("*")
        ).first()
        if new_count >= self.rebuild_share * total_count:
            links, changelog = rebuild_cascade(history_df, at_most=total_count)
            self.result.overwrite(links.select(*self.columns), batch_id)
            self.steps.overwrite(changelog, batch_id)
        else:
            links, changes = update_cascade(batch_df, history_df, self.steps.read())
            self.result.upsert(
                materialise(links.select(*self.columns)), ["row_id"], batch_id
            )
            self.steps.append(
                changes.hint("rebalance").sortWithinPartitions("step", AT), batch_id
            )
