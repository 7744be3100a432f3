"""Estimates from bounded-size sketches, for tables too large to sort or deduplicate cheaply."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.functions.times import week_of
from linkflow.operators.joins import union_by_name
from linkflow.records.attendances import came_by_ambulance
from linkflow.reports.waits import union_levels, timed

# 2^14 HyperLogLog registers give a standard error of about 0.8 percent in 8 KB.
_LOG_REGISTERS = 14

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def approximate_wait_percentiles(
    handovers: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 wait times per hospital and week, per hospital and overall.

    Each estimate is an observed wait whose relative rank error is at most ``rank_error``.
    """
    percentiles = (50, 90, 99)
    waits = timed(handovers).withColumn("week_start", week_of("date_time_at_hospital"))
    accuracy = math.ceil(1 / rank_error)
    sketch = F.percentile_approx("wait_mins", [p / 100 for p in percentiles], accuracy)
    group_cols = ["hospital_name", "week_start"]
    level = F.when(F.grouping(group_cols[0]) == 1, "all").when(
        F.grouping(group_cols[1]) == 1, "hospital"
    )
    agg_exprs = [F.count("wait_mins").alias("timed"), sketch.alias("estimates")]
    levels = (
        # Add a dummy row with a null wait so the rollup has a grand total even for an empty target.
        union_by_name(
            [
                waits.select(*group_cols, "wait_mins"),
                waits.sparkSession.range(1).select(),
            ]
        )
        .rollup(*group_cols)
        .agg(level.otherwise("week").alias("level"), *agg_exprs)
        .where("timed > 0 OR level = 'all'")
    )
    estimates = [
        F.get("estimates", i).alias(f"p{p}_mins") for i, p in enumerate(percentiles)
    ]
    return levels.select("level", "hospital_name", "week_start", "timed", *estimates)


def weekly_patient_sketches(attendances: DataFrame) -> DataFrame:
    """Count ambulance attendances and build mergeable patient HLL sketches by hospital and week."""
    patient_key_cols = ["hospital_name", "local_patient_identifier"]
    return (
        attendances.where(came_by_ambulance())
        .dropna(subset=[*patient_key_cols, "check_in_date_time"])
        .groupBy("hospital_name", week_of("check_in_date_time").alias("week_start"))
        .agg(
            F.count("*").alias("attendance_rows"),
            F.hll_sketch_agg(F.xxhash64(*patient_key_cols), _LOG_REGISTERS).alias(
                "sketch"
            ),
        )
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per hospital-week, hospital and overall from weekly sketches."""
    agg_exprs = [
        F.sum("attendance_rows").alias("attendance_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]
    levels = union_levels(
        week=sketches,
        hospital=sketches.groupBy("hospital_name").agg(*agg_exprs),
        all=sketches.agg(*agg_exprs),
    )
    return (
        levels.withColumn("patients", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
        .fillna(0)
    )


def frequent_identifiers(
    attendances: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find identifiers whose estimated share of the non-null values is at least ``min_share``.

    A frequent-items sketch avoids shuffling the many values that occur only once. Its count error
    is less than a sixth of the threshold.
    """
    max_tracked = math.ceil(16 / min_share)
    k = math.ceil(2 / min_share)
    identifiers = attendances.select(
        F.col("ambulance_call_identifier").alias("text")
    ).dropna()
    sketch = F.expr(f"approx_top_k_accumulate(text, {max_tracked})")
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        identifiers.withColumn(
            "merge_group", F.pmod(F.spark_partition_id(), _MERGE_GROUPS)
        )
        .groupBy("merge_group")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        # Group by a constant: a global aggregate fails when an empty task combines zero sketches.
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("total_rows"), F.expr(top_k_sql).alias("top"))
        .select(F.inline("top").alias("identifier", "estimated_rows"), "total_rows")
        .where(F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )
