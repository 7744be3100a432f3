"""Seven-day forecast of ambulance attendances per hospital."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.functions.times import day_of, wall_clock
from linkflow.records.attendances import came_by_ambulance
from linkflow.runtime import materialise
from linkflow.sources.warehouse import CHECK_IN

_DAYS_PER_WEEK = 7
# The weighted median requires integer weights, so they are scaled from this value down to 1.
_FULL_WEIGHT = 1_000_000


def daily_counts(attendances: DataFrame, cutoff: date) -> DataFrame:
    """Count distinct ambulance ``encounters`` per hospital and ``day`` before ``cutoff``."""
    return (
        attendances.where(came_by_ambulance() & (F.col(CHECK_IN) < wall_clock(cutoff)))
        .dropna(subset="hospital_name")
        .groupBy("hospital_name", day_of(CHECK_IN).alias("day"))
        .agg(F.count_distinct("encntr_id").alias("encounters"))
    )


def forecast_week(
    attendances: DataFrame, start: date, half_life_days: float = 56
) -> DataFrame:
    """Return daily ``forecast`` and ``week_before`` per hospital for seven days from ``start``.

    A single hospital's daily counts are too noisy to estimate weekly seasonality. The forecast is
    therefore the median all-hospital total for that weekday, which is robust to outliers, times
    the hospital's share of attendances. All history is used, with exponentially decaying weights.
    """
    counts = materialise(daily_counts(attendances, start))
    half_lives = F.date_diff(F.lit(start), "day") / half_life_days
    weight = F.floor(_FULL_WEIGHT * F.pow(0.5, half_lives)) + 1
    weighted_sum = F.sum(weight * F.col("encounters").cast("double"))

    weekday_medians = (
        counts.groupBy("day")
        .agg(F.sum("encounters").alias("encounters"))
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(F.percentile("encounters", 0.5, weight).alias("typical"))
    )
    share = (weighted_sum / (counts.agg(weighted_sum).first()[0] or 1)).alias("share")
    forecast_dates = F.sequence(
        F.lit(start), F.lit(start + timedelta(_DAYS_PER_WEEK - 1))
    )
    previous_week = counts.select(
        "hospital_name",
        F.date_add("day", _DAYS_PER_WEEK).alias("forecast_date"),
        F.col("encounters").alias("week_before"),
    )
    return (
        counts.groupBy("hospital_name")
        .agg(share)
        .withColumn("forecast_date", F.explode(forecast_dates))
        .join(weekday_medians, F.weekday("forecast_date") == F.col("weekday"), "left")
        .join(previous_week, ["hospital_name", "forecast_date"], "left")
        .selectExpr(
            "hospital_name",
            "forecast_date",
            "share * typical AS forecast",
            "week_before",
        )
        .fillna(0)
    )
