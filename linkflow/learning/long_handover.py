"""Predict at arrival time whether an ambulance will have a long handover."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.functions.times import HOUR_US, MINUTE_US, floor_to, to_micros, wall_clock
from linkflow.learning.logistic import fit_logistic_regression
from linkflow.operators.joins import null_safe_join
from linkflow.reports.waits import wait_mins
from linkflow.runtime import materialise

LONG_HANDOVER_MINS = 30

_RECENT_HOURS = 12

# Number of pseudo-observations used to shrink each group's rate towards the base rate.
_PRIOR_ROWS = 15


def _log_odds(positive_count: Column, total_count: Column, base_rate: float) -> Column:
    """Return a group's smoothed log-odds minus the log-odds of the base rate."""
    rate = (positive_count + _PRIOR_ROWS * base_rate) / (total_count + _PRIOR_ROWS)
    return F.log(rate / (1 - rate)) - math.log(base_rate / (1 - base_rate))


def _recent_delay_feature(
    arrivals: DataFrame, keys: Sequence[str], base_rate: float, feature_name: str
) -> DataFrame:
    """Compute the relative log-odds of a long handover over a trailing window, for each hour.

    A handover is known to be long as soon as the threshold passes. Only outcomes known before the
    hour starts are used, which avoids data leakage.
    """
    observed_hour = floor_to(
        f"at_us + {LONG_HANDOVER_MINS * MINUTE_US}", HOUR_US
    ).alias("known_in")
    delayed_count = F.count_if(~F.col("label").eqNullSafe(False)).alias("overran")
    hourly_counts = arrivals.groupBy(*keys, observed_hour).agg(
        delayed_count, F.count("*").alias("rows")
    )
    first_hour = F.col("known_in") + HOUR_US
    last_hour = F.col("known_in") + _RECENT_HOURS * HOUR_US
    return (
        hourly_counts.withColumn(
            "hour", F.explode(F.sequence(first_hour, last_hour, F.lit(HOUR_US)))
        )
        .groupBy(*keys, "hour")
        .agg(_log_odds(F.sum("overran"), F.sum("rows"), base_rate).alias(feature_name))
    )


def predict_long_probability(handovers: DataFrame, cutoff: date) -> DataFrame:
    """Train on arrivals before ``cutoff`` and predict ``long_probability`` from that date on.

    The features are the historical long-handover rates per hospital and per call category, the
    time of day, and recent delay rates at the same hospital and across all hospitals.
    """
    arrival_col = "date_time_at_hospital"
    arrivals = handovers.dropna(subset=arrival_col).select(
        "primary_key",
        "hospital_name",
        F.col("call_category_gov_standard").alias("category"),
        to_micros(arrival_col).alias("at_us"),
        floor_to("at_us", HOUR_US).alias("hour"),
        (F.col(arrival_col) < wall_clock(cutoff)).alias("is_past"),
        (wait_mins() > LONG_HANDOVER_MINS).alias("label"),
    )
    train_filter = "is_past AND label IS NOT NULL"
    history = arrivals.where(train_filter)
    long_count, total_count = history.agg(F.count_if("label"), F.count("*")).first()
    base_rate = (long_count + 1) / (total_count + 2)

    group_log_odds = _log_odds(F.count_if("label"), F.count("*"), base_rate)
    feature_tables = [
        history.groupBy("hospital_name").agg(group_log_odds.alias("hospital_rate")),
        history.groupBy("category").agg(group_log_odds.alias("category_rate")),
        _recent_delay_feature(arrivals, [], base_rate, "regional_pressure"),
        _recent_delay_feature(arrivals, ["hospital_name"], base_rate, "local_pressure"),
    ]
    angle = F.pmod("at_us", 24 * HOUR_US) * (2 * math.pi / (24 * HOUR_US))
    time_of_day = {"day_sine": F.sin(angle), "day_cosine": F.cos(angle)}
    enriched_df = arrivals.withColumns(time_of_day)
    features = list(time_of_day)
    for feature_table in feature_tables:
        *keys, feature = feature_table.columns
        enriched_df = null_safe_join(enriched_df, feature_table, keys)
        features.append(feature)
    enriched_df = materialise(enriched_df.fillna(0.0, features))

    probability = fit_logistic_regression(
        enriched_df.where(train_filter), features
    ).alias("long_probability")
    return enriched_df.where("NOT is_past").select(
        "primary_key", "hospital_name", probability
    )
