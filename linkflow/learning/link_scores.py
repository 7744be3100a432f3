"""Match probabilities for arrival-attendance pairs, learned from clerical review labels."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.functions.keys import is_one_edit_apart
from linkflow.functions.times import MINUTE_US
from linkflow.learning.logistic import fit_logistic_regression
from linkflow.linkage.pool import prepare_arrivals, prepare_attendances
from linkflow.operators.joins import null_safe_join, semi_join
from linkflow.records.attendances import get_latest_versions
from linkflow.runtime import materialise

# Thresholds, in minutes, for encoding the lag from arrival to check-in as binary features.
_LAG_STEPS_MINS = (-30, -10, -3, 0, 5, 10, 15, 20, 30, 60)


def _comparison_features() -> dict[str, Column]:
    """Build boolean features comparing ``arrival`` and ``attendance``. Nulls become false."""
    lag_mins = F.expr("attendance.at_us - arrival.at_us") / MINUTE_US
    conditions = {
        "same_call": F.expr("arrival.call = attendance.call"),
        "other_call": F.expr("arrival.call <> attendance.call"),
        "other_call_of_same_length": F.expr(
            "arrival.call <> attendance.call AND length(arrival.call) = length(attendance.call)"
        ),
        "call_one_slip_off": is_one_edit_apart(
            F.col("attendance.call"), F.col("arrival.call")
        ),
        "call_shortened": F.expr("contains(arrival.call, attendance.call)"),
        "same_vehicle": F.expr("arrival.vehicle = attendance.vehicle"),
        "other_vehicle": F.expr("arrival.vehicle <> attendance.vehicle"),
        "same_hospital": F.expr("arrival.hospital_name = attendance.hospital_name"),
        "by_service": F.col("attendance.by_service"),
        **{
            f"lag_step_{index}": lag_mins >= mins
            for index, mins in enumerate(_LAG_STEPS_MINS)
        },
    }
    return {name: condition.eqNullSafe(True) for name, condition in conditions.items()}


def score_reviews(
    reviews: DataFrame, arrivals: DataFrame, attendances: DataFrame, cutoff: date
) -> DataFrame:
    """Train on reviews before ``cutoff`` and predict ``match_probability`` from that date on."""
    arrival_structs = prepare_arrivals(arrivals).select(
        "row_id", F.struct("*").alias("arrival")
    )
    reviewed_attendances = semi_join(attendances, reviews, ["encntr_id"])
    attendance_structs = prepare_attendances(get_latest_versions(reviewed_attendances))
    attendance_structs = attendance_structs.select(
        "encntr_id", F.struct("*").alias("attendance")
    )

    features = _comparison_features()
    pairs = null_safe_join(
        null_safe_join(reviews, arrival_structs, ["row_id"]),
        attendance_structs,
        ["encntr_id"],
    )
    pairs = materialise(pairs.withColumns(features).drop("arrival", "attendance"))

    is_training = F.col("reviewed_on") < cutoff
    train_df = (
        pairs.where(is_training)
        .withColumnRenamed("is_match", "label")
        .dropna(subset="label")
    )
    probability = fit_logistic_regression(train_df, list(features)).alias(
        "match_probability"
    )
    return pairs.where(~is_training).select(
        "review_id", "row_id", "encntr_id", probability
    )
