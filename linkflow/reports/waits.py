"""Ambulance handover wait reports. Each report takes rows from the target table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkflow.functions.times import minutes_between
from linkflow.operators.joins import null_safe_join, union_by_name
from linkflow.runtime import materialise

# Target handover duration; any excess counts as lost crew time.
TARGET_MINS = 15
BREACH_MINS = 45

# Standard wait bands, mapped to their inclusive upper bounds in minutes.
WAIT_BANDS = {
    "up_to_15": 15,
    "from_15_to_30": 30,
    "from_30_to_60": 60,
    "from_60_to_120": 120,
    "over_120": float("inf"),
}


def wait_mins() -> Column:
    """Compute fractional minutes from arrival to handover from timestamps, not source durations."""
    return minutes_between("date_time_at_hospital", "date_time_of_handover")


def wait_band() -> Column:
    """Return the name of the band that ``wait_mins`` falls into."""
    wait = F.col("wait_mins")
    return F.coalesce(
        *(F.when(wait <= max_mins, band) for band, max_mins in WAIT_BANDS.items())
    )


def with_wait(handovers: DataFrame) -> DataFrame:
    """Add the ``wait_mins`` column."""
    return handovers.withColumn("wait_mins", wait_mins())


def timed(handovers: DataFrame) -> DataFrame:
    """Drop rows with a null arrival or handover timestamp and add ``wait_mins``."""
    required_cols = ["date_time_at_hospital", "date_time_of_handover"]
    return with_wait(handovers.dropna(subset=required_cols))


def union_levels(**levels: DataFrame) -> DataFrame:
    """Union aggregation levels, given finest grain first, and label each in a ``level`` column.

    Unlike ``rollup``, this allows re-aggregating small results and a grand total for empty input.
    """
    return union_by_name(
        df.select(F.lit(name).alias("level"), "*") for name, df in levels.items()
    )


def daily_summary(handovers: DataFrame) -> DataFrame:
    """Aggregate wait statistics, long-wait counts and lost crew hours per hospital and day."""
    wait = F.col("wait_mins")
    return (
        with_wait(handovers)
        .groupBy("hospital_name", "date_at_hospital")
        .agg(
            F.count("*").alias("arrivals"),
            F.count(wait).alias("timed"),
            F.avg(wait).alias("mean_wait_mins"),
            F.max(wait).alias("max_wait_mins"),
            *(
                F.count_if(wait > limit).alias(f"over_{limit}")
                for limit in (15, 30, 60)
            ),
            (F.sum(F.greatest(wait - TARGET_MINS, F.lit(0.0))) / 60).alias(
                "lost_hours"
            ),
        )
    )


def band_rollup(handovers: DataFrame) -> DataFrame:
    """Count handovers per standard wait band at the ``hospital``, ``area`` and ``all`` levels."""
    band_conditions = {
        "arrivals": F.lit(True),
        **{band: wait_band() == band for band in WAIT_BANDS},
        "untimed": F.isnull("wait_mins"),
        "over_45": F.col("wait_mins") > BREACH_MINS,
    }
    hospitals = (
        with_wait(handovers)
        .groupBy("hospital_area", "hospital_name")
        .agg(
            *(
                F.count_if(condition).alias(band)
                for band, condition in band_conditions.items()
            )
        )
    )
    sum_exprs = [
        F.coalesce(F.sum(band), F.lit(0)).alias(band) for band in band_conditions
    ]
    areas = hospitals.groupBy("hospital_area").agg(*sum_exprs)
    return union_levels(hospital=hospitals, area=areas, all=hospitals.agg(*sum_exprs))


def wait_percentiles(
    handovers: DataFrame, percentiles: tuple[int, ...] = (50, 90, 95)
) -> DataFrame:
    """Compute exact nearest-rank wait percentiles per hospital and call category.

    Uses a histogram, whose size is bounded because waits are whole seconds within a day.
    """
    group_keys = ["hospital_name", "call_category_gov_standard"]
    group_window = Window.partitionBy(*group_keys)
    wait_count = F.sum("count")
    count_exprs = {
        "reached": wait_count.over(group_window.orderBy("wait_mins")),
        "total": wait_count.over(group_window),
    }
    histogram = (
        timed(handovers)
        .groupBy(*group_keys, "wait_mins")
        .count()
        .withColumns(count_exprs)
    )

    def build_percentile_expr(percentile: int) -> Column:
        meets_rank = F.col("reached") * 100 >= F.col("total") * percentile
        return F.min(F.when(meets_rank, F.col("wait_mins"))).alias(
            f"p{percentile}_mins"
        )

    return histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("timed"), *map(build_percentile_expr, percentiles)
    )


def breach_ranking(handovers: DataFrame) -> DataFrame:
    """Rank hospitals each day by their rolling seven-day breach rate."""
    breaches = F.count_if(F.col("wait_mins") > BREACH_MINS)
    daily = (
        timed(handovers.dropna(subset="date_at_hospital"))
        .groupBy("hospital_name", "date_at_hospital")
        .agg(F.count("*").alias("timed"), breaches.alias("over"))
    )
    date_window = Window.partitionBy("hospital_name").orderBy(
        F.unix_date("date_at_hospital")
    )
    current_week = date_window.rangeBetween(-6, 0)
    previous_week = date_window.rangeBetween(-13, -7)
    wait_count = F.sum("timed")
    breach_count = F.sum("over")
    breach_rates = daily.select(
        "hospital_name",
        "date_at_hospital",
        wait_count.over(current_week).alias("timed_7d"),
        breach_count.over(current_week).alias("over_45_7d"),
        (breach_count.over(current_week) / wait_count.over(current_week)).alias(
            "breach_share"
        ),
        (breach_count.over(previous_week) / wait_count.over(previous_week)).alias(
            "previous_share"
        ),
    )
    rank_window = Window.partitionBy("date_at_hospital").orderBy(F.desc("breach_share"))
    return breach_rates.withColumn(
        "position", F.rank().over(rank_window).cast("bigint")
    )


def turnaround_reasons(handovers: DataFrame) -> DataFrame:
    """Aggregate late turnaround reasons per hospital, normalising case and whitespace."""
    reason = F.trim(
        F.regexp_replace(F.lower("late_turnaround_reason"), r"[ \t\r\n]+", " ")
    )
    turnaround_mins = minutes_between(
        "date_time_at_hospital", "date_time_vehicle_clear"
    )
    with_reason = handovers.withColumn("reason", reason).where(F.col("reason") != "")
    reasons = with_reason.groupBy("hospital_name", "reason").agg(
        F.count("*").alias("cases"),
        F.avg(turnaround_mins).alias("mean_turnaround_mins"),
    )
    # Free text has unbounded cardinality, so join the totals instead of using a window.
    reasons = materialise(reasons)
    totals = reasons.groupBy("hospital_name").agg(F.sum("cases").alias("total"))
    share = (F.col("cases") / F.col("total")).alias("share")
    return null_safe_join(reasons, totals, ["hospital_name"]).select(
        "hospital_name", "reason", "cases", share, "mean_turnaround_mins"
    )
