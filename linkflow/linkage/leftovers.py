"""Diagnose records left unmatched by the cascade and propose additional links."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.functions.keys import (
    MAX_CALL_DIGITS,
    is_complete_key,
    is_one_edit_apart,
    deletion_variants,
)
from linkflow.functions.times import floor_to, from_micros, wall_clock
from linkflow.linkage.cascade import LinkageResult
from linkflow.linkage.exact import unique_key_attendances
from linkflow.linkage.pool import Pool
from linkflow.linkage.tiers import CALL_TIER, KEY_TIER, TIME_TIER
from linkflow.operators.joins import null_safe_join, semi_join, union_by_name
from linkflow.operators.ranking import best_per
from linkflow.operators.running import compute_running_aggregates
from linkflow.operators.sizes import in_enough_tasks
from linkflow.operators.timeline import AT, nearest, pairs_within
from linkflow.runtime import counting, materialise

# The longest call number compared has one extra digit. It has one variant per deletion, plus itself.
_MAX_VARIANTS = MAX_CALL_DIGITS + 2


def unlinked_attendances(linkage: LinkageResult, start: date, end: date) -> DataFrame:
    """Return the ambulance service's encounters in ``[start, end)`` with no linked arrival."""
    check_in = from_micros(F.col(AT))
    return (
        linkage.left_over()
        .of_service()
        .attendances.where(
            (check_in >= wall_clock(start)) & (check_in < wall_clock(end))
        )
        .groupBy(*linkage.scope, "encntr_id")
        .agg(
            F.min(check_in).alias("check_in_date_time"),
            F.bool_or(F.coalesce("call", "vehicle").isNotNull()).alias("has_reference"),
        )
    )


def diagnose_unmatched(
    linkage: LinkageResult, window_us: int = TIME_TIER.window_us
) -> DataFrame:
    """Return each unmatched arrival's ``reason`` and nearest attendance, at any time gap."""
    scope = linkage.scope
    event_time = F.col(AT)
    unmatched = linkage.left_over().arrivals

    # Bitwise NOT reverses the id order, so max() picks the smallest id at the latest timestamp.
    service_time = F.when(F.col("by_service"), event_time)
    attendance_times = linkage.pool().attendances.select(
        *scope,
        AT,
        F.struct(AT, F.bitwise_not("encntr_id").alias("id")).alias("last"),
        F.struct(AT, F.col("encntr_id").alias("id")).alias("first"),
        service_time.alias("last_service"),
        service_time.alias("first_service"),
    )
    neighbours = compute_running_aggregates(
        union_by_name([attendance_times, unmatched.select(*scope, AT)]),
        scope,
        before={"last": F.max, "last_service": F.max},
        after={"first": F.min, "first_service": F.min},
    )

    def build_candidate(neighbour_col: str, encounter_id: Column) -> Column:
        gap = F.abs(F.col(f"{neighbour_col}.{AT}") - event_time)
        return F.when(
            gap.isNotNull(), F.struct(gap.alias("gap_us"), encounter_id.alias("id"))
        )

    service_gaps = [
        F.abs(F.col(name) - event_time)
        for name in ("last_service_before", "first_service", "first_service_after")
    ]
    closest = neighbours.select(
        *scope,
        AT,
        F.least(*service_gaps).alias("service_gap_us"),
        F.least(
            build_candidate("last_before", F.bitwise_not("last_before.id")),
            build_candidate("first", F.col("first.id")),
            build_candidate("first_after", F.col("first_after.id")),
        ).alias("closest"),
    )
    reason = (
        F.when(F.isnull("hospital_name"), "no_hospital")
        .when(event_time.isNull(), "no_time")
        .when(F.col("service_gap_us") <= window_us, "lost_contest")
        .when(F.col("closest.gap_us") <= window_us, "other_trust")
        .otherwise("none_near")
    )
    return null_safe_join(unmatched, closest, [AT, *scope]).select(
        "row_id",
        *scope,
        reason.alias("reason"),
        F.col("closest.id").alias("nearest_encntr_id"),
        "closest.gap_us",
    )


def find_mistyped_calls(pool: Pool, window_us: int = CALL_TIER.window_us) -> DataFrame:
    """For each arrival, find the nearest attendance whose call number is one edit away.

    Compares distinct call numbers rather than rows, blocking on time and on a shared
    single-character deletion variant. A digit string has a bounded number of such neighbours,
    regardless of table size. Spark sizes tasks before the variants are exploded, so the numbers
    are counted first and repartitioned to suit the exploded row count.
    """
    scope, width = list(pool.scope), max(window_us, 1)
    arrivals = pool.arrivals.where(F.length("call").between(1, MAX_CALL_DIGITS + 1))
    attendances = pool.attendances.withColumnRenamed("call", "typed").dropna(
        subset="typed"
    )

    # An attendance within an arrival's window falls in the same or an adjacent time bucket.
    bucket = floor_to(AT, width)
    arrival_buckets = arrivals.withColumn(
        "cell", F.explode(F.array(bucket - width, bucket, bucket + width))
    )
    nearby = semi_join(
        attendances.withColumn("cell", bucket), arrival_buckets, ["cell", *scope]
    )
    attendances = materialise(nearby.select(*scope, "typed", AT, "encntr_id"))

    def explode_variants(df: DataFrame, call_col: str) -> tuple[DataFrame, int]:
        calls, count = counting(
            materialise, df.select(*scope, call_col, bucket.alias(AT)).distinct()
        )
        max_rows = count * _MAX_VARIANTS
        calls = in_enough_tasks(calls, calls.columns, max_rows)
        return (
            calls.withColumn("variant", F.explode(deletion_variants(F.col(call_col)))),
            max_rows,
        )

    call_variants, max_call_rows = explode_variants(arrivals, "call")
    typed_variants, max_typed_rows = explode_variants(attendances, "typed")
    typo_pairs = (
        pairs_within(
            call_variants,
            typed_variants,
            ["variant", *scope],
            window_us,
            "typed",
            max_call_rows + max_typed_rows,
        )
        .where(is_one_edit_apart(F.col("call"), F.col("typed")))
        .select(*scope, "call", "typed")
        .distinct()
    )
    candidate_arrivals = materialise(
        null_safe_join(arrivals, typo_pairs, [*scope, "call"], "inner")
    )
    candidates = nearest(
        candidate_arrivals, attendances, [*scope, "typed"], window_us, "encntr_id"
    )
    best_matches = best_per(
        candidates.select("row_id", *scope, "call", "encntr_id", "typed", "gap_us"),
        ["row_id"],
        ["gap_us", "encntr_id", "typed"],
    )
    return best_matches.select(
        "row_id",
        *scope,
        F.col("call").alias("call_number"),
        "encntr_id",
        F.col("typed").alias("cleaned_call_id"),
        "gap_us",
    )


def find_cross_hospital_matches(
    linkage: LinkageResult, window_us: int = KEY_TIER.window_us
) -> DataFrame:
    """Match unmatched arrivals by complete key to the nearest attendance at another hospital.

    No hospital filter is needed: a match at the same hospital would already be an exact link.
    """
    arrivals = linkage.left_over().arrivals.where(is_complete_key("primary_key"))
    attendances = unique_key_attendances(linkage.pool()).withColumn(
        "found", F.struct("encntr_id", "hospital_name")
    )
    return nearest(arrivals, attendances, ["primary_key"], window_us, "found").select(
        "row_id",
        "hospital_name",
        F.col("found.hospital_name").alias("attended_hospital"),
        "found.encntr_id",
        "gap_us",
    )
