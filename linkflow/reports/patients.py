"""Reports that relate handovers to ED attendances, patients and calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow import schema
from linkflow.functions.times import (
    HOUR_US,
    floor_to,
    micros_between,
    minutes_between,
    to_micros,
    week_of,
)
from linkflow.operators.joins import left_join_skip_nulls, null_safe_join
from linkflow.operators.ranking import best_per, top_n_per_group, with_row_number
from linkflow.records.attendances import get_latest_versions
from linkflow.reports.waits import timed, wait_band, wait_mins
from linkflow.runtime import materialise

_ARRIVED = "date_time_at_hospital"
_PATIENT = "local_patient_identifier"
_CHECK_IN = "check_in_date_time"
_CHECK_OUT = "check_out_date_time"


def _get_linked_attendances(
    handovers: DataFrame, attendances: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the latest version of each linked attendance, in one shuffle that a join can reuse."""
    linked = attendances.join(
        handovers.select("encntr_id").dropna(), "encntr_id", "left_semi"
    )
    return get_latest_versions(linked, columns)


def journeys(handovers: DataFrame, attendances: DataFrame) -> DataFrame:
    """Return each ambulance's wait with its patient's time in the emergency department."""
    stays = _get_linked_attendances(
        handovers, attendances, [_PATIENT, _CHECK_IN, _CHECK_OUT]
    )
    return left_join_skip_nulls(handovers, stays, "encntr_id").select(
        "primary_key",
        "hospital_name",
        "match_type",
        "encntr_id",
        _PATIENT,
        wait_mins().alias("wait_mins"),
        minutes_between(_ARRIVED, _CHECK_IN).alias("check_in_lag_mins"),
        minutes_between(_CHECK_IN, _CHECK_OUT).alias("ed_mins"),
        minutes_between(_ARRIVED, _CHECK_OUT).alias("total_mins"),
    )


def _with_return_flag(stays: DataFrame, visits: DataFrame, within_us: int) -> DataFrame:
    """Add ``returned``: whether the patient checked in again within ``within_us`` of check-out.

    Timestamps are grouped into buckets of width ``within_us``. Only the last check-in of the
    check-out's bucket and the first of the next need testing, so each bucket reduces to two values.
    """
    patient_keys = [_PATIENT, "hospital_name"]
    bucket = floor_to("at", within_us)
    event_time = F.col("at")
    bucket_rows = F.stack(
        F.lit(2),
        bucket,
        event_time,
        F.lit(None),
        bucket - within_us,
        F.lit(None),
        event_time,
    )
    bounds = (
        visits.select(*patient_keys, to_micros(_CHECK_IN).alias("at"))
        .dropna()
        .select(*patient_keys, bucket_rows.alias("period", "within", "after"))
        .groupBy(*patient_keys, "period")
        .agg(F.max("within").alias("last_within"), F.min("after").alias("first_after"))
    )
    check_outs = stays.withColumn("at", to_micros(_CHECK_OUT)).withColumn(
        "period", bucket
    )
    has_returned = (F.col("last_within") > event_time) | (
        F.col("first_after") <= event_time + within_us
    )
    joined = null_safe_join(check_outs, bounds, [*patient_keys, "period"])
    return joined.select(*stays.columns, has_returned.alias("returned"))


def outcomes_by_wait(
    handovers: DataFrame, attendances: DataFrame, within_hours: int = 168
) -> DataFrame:
    """Aggregate ED length of stay and return visits by hospital and wait band."""
    waits = timed(handovers).select(
        "encntr_id", "hospital_name", wait_band().alias("wait_band")
    )
    visit_cols = [_PATIENT, _CHECK_IN, _CHECK_OUT, "hospital_name"]
    visits = materialise(get_latest_versions(attendances, visit_cols))
    stays = visits.join(waits, "encntr_id", "left_semi")
    is_completed = F.col(_CHECK_OUT) > F.col(_CHECK_IN)
    return (
        _with_return_flag(stays, visits, within_hours * HOUR_US)
        .drop("hospital_name")
        .join(waits, "encntr_id")
        .groupBy("hospital_name", "wait_band")
        .agg(
            F.count("*").alias("handovers"),
            F.count_if(is_completed).alias("completed"),
            F.avg(F.when(is_completed, minutes_between(_CHECK_IN, _CHECK_OUT))).alias(
                "mean_ed_mins"
            ),
            F.count_if(is_completed & F.col("returned")).alias("returned"),
        )
        .withColumn("return_share", F.try_divide("returned", "completed"))
    )


def longest_waits(
    handovers: DataFrame, attendances: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` longest waits per hospital and week, with the linked patient."""
    group_keys = ["hospital_name", "week_start"]
    detail_cols = ["position", "primary_key", "wait_mins", "encntr_id"]
    waits = timed(handovers).withColumn("week_start", week_of(_ARRIVED))
    top_waits = top_n_per_group(
        waits, group_keys, [F.desc("wait_mins"), "primary_key"], top_n
    )
    top_waits = materialise(
        top_waits.select(*group_keys, *detail_cols, "late_turnaround_reason")
    )

    joined = left_join_skip_nulls(
        top_waits,
        _get_linked_attendances(top_waits, attendances, [_PATIENT]),
        "encntr_id",
    )
    return joined.select(*group_keys, *detail_cols, _PATIENT, "late_turnaround_reason")


def repeat_conveyances(
    handovers: DataFrame, attendances: DataFrame, within_hours: int = 168
) -> DataFrame:
    """Find conveyances within ``within_hours`` of the patient's previous one to that hospital."""
    patient_keys = [_PATIENT, "hospital_name"]
    order_cols = [_ARRIVED, "primary_key"]
    linked = handovers.dropna(subset=["encntr_id", _ARRIVED])
    earliest = best_per(
        linked.select("encntr_id", "hospital_name", *order_cols),
        ["encntr_id"],
        order_cols,
    )
    patients = _get_linked_attendances(linked, attendances, [_PATIENT]).dropna()
    conveyances = materialise(earliest.join(patients, "encntr_id").drop("encntr_id"))
    numbered = materialise(
        with_row_number(conveyances, patient_keys, order_cols, "conveyance_no")
    )

    # Self-join on row number to get the previous row without sorting a skewed patient in one task.
    predecessors = numbered.select(
        *patient_keys,
        (F.col("conveyance_no") + 1).alias("conveyance_no"),
        F.col("primary_key").alias("previous_key"),
        F.col(_ARRIVED).alias("previous_arrival"),
    )
    elapsed_us = micros_between("previous_arrival", _ARRIVED)
    return (
        numbered.where("conveyance_no > 1")
        .join(predecessors, [*patient_keys, "conveyance_no"])
        .where(elapsed_us <= within_hours * HOUR_US)
        .withColumn("hours_since", elapsed_us / HOUR_US)
        .select(
            "primary_key",
            "hospital_name",
            _PATIENT,
            "previous_key",
            "hours_since",
            "conveyance_no",
        )
    )


def multi_vehicle_calls(handovers: DataFrame) -> DataFrame:
    """Summarise calls with multiple ambulances; the call-number rule can link only one per call."""
    call_keys = ["call_number", "date_of_call"]
    return (
        handovers.dropna(subset=call_keys)
        .groupBy(*call_keys)
        .agg(
            F.count("*").alias("vehicles"),
            F.count_distinct("hospital_name").alias("hospitals"),
            F.count_distinct("encntr_id").alias("attendances"),
            F.count_if(F.col("match_type") == schema.UNMATCHED).alias("unmatched"),
            F.min(_ARRIVED).alias("first"),
            F.max(_ARRIVED).alias("last"),
        )
        .where("vehicles > 1")
        .withColumn("spread_mins", minutes_between("first", "last"))
        .drop("first", "last")
    )
