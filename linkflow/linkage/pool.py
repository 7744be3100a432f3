"""Linkage inputs: arrivals and attendances projected to the columns used for matching."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow import settings
from linkflow.functions.keys import is_complete_key
from linkflow.functions.times import from_micros, to_micros
from linkflow.operators.joins import union_by_name
from linkflow.operators.timeline import AT
from linkflow.records.attendances import ambulance_attendances
from linkflow.runtime import materialise, run_concurrently

BY_HOSPITAL = ("hospital_name",)

IS_ARRIVAL = "row_id IS NOT NULL"
IS_ATTENDANCE = "row_id IS NULL"


def prepare_arrivals(
    arrivals: DataFrame, scope: Sequence[str] = BY_HOSPITAL
) -> DataFrame:
    """Project typed arrivals for linkage. ``row_id`` is a unique tie-breaker of any type."""
    return arrivals.select(
        *scope,
        "row_id",
        "primary_key",
        F.col("call_number").alias("call"),
        F.col("vehicle_callsign").alias("vehicle"),
        to_micros("date_time_at_hospital").alias(AT),
    )


def prepare_attendances(
    attendances: DataFrame,
    scope: Sequence[str] = BY_HOSPITAL,
    service: str = settings.AMBULANCE_SERVICE,
) -> DataFrame:
    """Filter raw feed rows to ambulance attendances and project them for linkage."""
    return ambulance_attendances(attendances.dropna(subset=list(scope))).select(
        *scope,
        "encntr_id",
        F.col("base_key").alias("primary_key"),
        F.col("cleaned_call_id").alias("call"),
        F.col("cleaned_vehicle_id").alias("vehicle"),
        to_micros("check_in_date_time").alias(AT),
        F.col("conveying_ambulance_trust").eqNullSafe(service).alias("by_service"),
    )


def filter_to_arrival_range(
    attendances: DataFrame, arrivals: DataFrame, window_us: int
) -> DataFrame:
    """Filter attendances to check-ins within the arrivals' time range, padded by ``window_us``.

    Literal bounds allow Parquet predicate pushdown. Safe for every rule except the exact one,
    where a row outside the range can make a key ambiguous.
    """
    arrival_us = to_micros("date_time_at_hospital")
    bounds = arrivals.agg(
        F.min(arrival_us) - window_us, F.max(arrival_us) + window_us
    ).first()
    start, end = (from_micros(F.lit(bound).cast("bigint")) for bound in bounds)
    return attendances.where(F.col("check_in_date_time").between(start, end))


@dataclass(frozen=True)
class Pool:
    """Arrivals and attendances available for linking, with ``scope`` as the blocking key.

    ``at_most`` is an optional upper bound on the row count, which can avoid a job to count them.
    """

    arrivals: DataFrame
    attendances: DataFrame
    scope: Sequence[str] = BY_HOSPITAL
    at_most: int | None = None

    @classmethod
    def of(
        cls,
        arrivals: DataFrame,
        attendances: DataFrame,
        scope: Sequence[str] = BY_HOSPITAL,
        service: str = settings.AMBULANCE_SERVICE,
    ) -> "Pool":
        """Build a pool from typed arrivals and raw attendance rows."""
        prepared = prepare_arrivals(arrivals, scope), prepare_attendances(
            attendances, scope, service
        )
        return cls(*prepared, scope)

    @classmethod
    def from_events(
        cls, events: DataFrame, scope: Sequence[str] = BY_HOSPITAL
    ) -> "Pool":
        """Rebuild a pool from the output of :meth:`events`, dropping earlier linkage results."""
        events = events.drop("match_type", "gap_us", "pairs")
        arrivals = events.where(IS_ARRIVAL).drop("encntr_id", "by_service")
        return cls(arrivals, events.where(IS_ATTENDANCE).drop("row_id"), scope)

    def stored(self) -> "Pool":
        """Materialise both sides so they can be reused without recomputation."""
        arrivals, attendances = run_concurrently(
            self.arrivals.sparkSession,
            lambda: materialise(self.arrivals),
            lambda: materialise(self.attendances),
        )
        return replace(self, arrivals=arrivals, attendances=attendances)

    def events(self) -> DataFrame:
        """Union both sides. Filter on ``IS_ARRIVAL`` or ``IS_ATTENDANCE`` to separate them."""
        return union_by_name([self.arrivals, self.attendances])

    def of_service(self) -> "Pool":
        """Return the pool with attendances filtered to those conveyed by the ambulance service."""
        return replace(self, attendances=self.attendances.where("by_service"))

    def with_incomplete_keys(self) -> "Pool":
        """Filter both sides to rows whose key lacks the call number or the callsign."""
        is_incomplete = ~is_complete_key("primary_key")
        return Pool(
            self.arrivals.where(is_incomplete),
            self.attendances.where(is_incomplete),
            self.scope,
        )


@dataclass(frozen=True)
class StoredPool(Pool):
    """A pool backed by a stored events ``table``, which is read in one scan and never copied."""

    table: DataFrame = field(kw_only=True)

    @classmethod
    def over(cls, table: DataFrame, at_most: int | None = None) -> "StoredPool":
        """Build a pool from a table with the schema of :meth:`Pool.events`."""
        pool = Pool.from_events(table)
        return cls(pool.arrivals, pool.attendances, pool.scope, at_most, table=table)

    def stored(self) -> Pool:
        return self

    def events(self) -> DataFrame:
        return self.table

    def of_service(self) -> Pool:
        return Pool(
            self.arrivals, self.attendances, self.scope, self.at_most
        ).of_service()
