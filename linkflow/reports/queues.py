"""Ambulance queue and emergency department occupancy reports, based on running counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkflow.functions.times import (
    HOUR_US,
    MINUTE_US,
    floor_to,
    from_micros,
    to_micros,
)
from linkflow.operators.inversions import count_inversions
from linkflow.operators.joins import null_safe_join, union_by_name
from linkflow.operators.running import compute_running_aggregates, with_running_totals
from linkflow.operators.timeline import AT, explode_interval_deltas
from linkflow.records.attendances import get_latest_versions
from linkflow.reports.waits import wait_mins
from linkflow.runtime import materialise

_HOSPITAL_KEYS = ["hospital_name"]

# Call category numbers, from most to least urgent.
CATEGORIES = (1, 2, 3, 4, 5)


def _wait_intervals(handovers: DataFrame) -> DataFrame:
    return handovers.where("date_time_of_handover > date_time_at_hospital").select(
        "hospital_name",
        to_micros("date_time_at_hospital").alias("start"),
        to_micros("date_time_of_handover").alias("end"),
    )


def hourly_queue(handovers: DataFrame) -> DataFrame:
    """Compute ambulances waiting, peak queue and minutes waited per hospital and clock hour."""
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")
    delta = F.col("step")
    hours = F.sequence(
        floor_to("start", HOUR_US), floor_to("end - 1", HOUR_US), F.lit(HOUR_US)
    )
    interval_deltas = explode_interval_deltas(
        F.greatest(start, hour), F.least(end, hour + HOUR_US), "step"
    )
    queue_deltas = (
        _wait_intervals(handovers)
        .withColumn("hour", F.explode(hours))
        .select("hospital_name", "hour", interval_deltas)
        .groupBy("hospital_name", "hour", AT)
        .agg(F.sum(delta).alias("step"), F.count_if(delta > 0).alias("joined"))
    )
    hour_window = Window.partitionBy("hospital_name", "hour").orderBy(AT)
    duration_us = (F.lead(AT).over(hour_window) - F.col(AT)).cast("double")
    return (
        queue_deltas.withColumns(
            {"waiting": F.sum(delta).over(hour_window), "lasted": duration_us}
        )
        .groupBy("hospital_name", "hour")
        .agg(
            F.sum("joined").alias("ambulances"),
            F.max("waiting").alias("peak_waiting"),
            (F.sum(F.col("waiting") * F.col("lasted")) / MINUTE_US).alias(
                "waiting_mins"
            ),
        )
        .withColumn("hour", from_micros(hour))
        .withColumnRenamed("hour", "hour_start")
    )


def queue_episodes(handovers: DataFrame) -> DataFrame:
    """Merge each hospital's overlapping or adjacent waits into episodes of two or more waits."""
    arrival_time = F.col(AT)
    intervals = _wait_intervals(handovers).selectExpr(
        "hospital_name", f"start AS {AT}", "end", "end - start AS longest", "1 AS waits"
    )
    # An arrival starts a new episode if it comes after the end of every earlier wait.
    running = compute_running_aggregates(
        intervals, _HOSPITAL_KEYS, {"end": F.max, "longest": F.max, "waits": F.sum}
    )
    episode_start = (
        F.when(arrival_time <= F.col("end_before"), None)
        .otherwise(arrival_time)
        .alias("opened")
    )
    arrivals = materialise(running.select(*intervals.columns, episode_start))

    max_aggs = dict.fromkeys(["opened", "end", "longest", "waits"], F.max)
    labelled = compute_running_aggregates(arrivals, _HOSPITAL_KEYS, max_aggs)
    started_at = from_micros(F.coalesce("opened", "opened_before")).alias("started_at")
    return (
        labelled.groupBy("hospital_name", started_at)
        .agg(
            from_micros(F.max("end")).alias("ended_at"),
            F.sum("waits").alias("ambulances"),
            (F.max("longest") / MINUTE_US).alias("longest_wait_mins"),
        )
        .where("ambulances > 1")
    )


def department_load(handovers: DataFrame, attendances: DataFrame) -> DataFrame:
    """Count, for each arrival, the patients present in the ED and check-ins in the past hour."""
    arrivals = handovers.dropna(subset="date_time_at_hospital").select(
        "primary_key",
        "hospital_name",
        to_micros("date_time_at_hospital").alias(AT),
        wait_mins().alias("wait_mins"),
    )
    first_arrival, last_arrival = map(F.lit, arrivals.agg(F.min(AT), F.max(AT)).first())
    stays = get_latest_versions(attendances).select(
        "hospital_name",
        to_micros("check_in_date_time").alias("start"),
        to_micros("check_out_date_time").alias("end"),
    )
    # Prune stays that count only outside the arrival time range; they cannot affect the result.
    start, end = F.col("start"), F.col("end")
    stays = materialise(
        stays.where(
            (start <= last_arrival) & (F.greatest(end, start + HOUR_US) > first_arrival)
        )
    )

    occupancy_deltas = explode_interval_deltas(start, end, "patients_present")
    check_in_deltas = explode_interval_deltas(
        start, start + HOUR_US, "checked_in_last_hour"
    )
    delta_dfs = [
        stays.where(end > start).select("hospital_name", occupancy_deltas),
        stays.select("hospital_name", check_in_deltas),
    ]
    return with_running_totals(
        arrivals, union_by_name(delta_dfs), _HOSPITAL_KEYS
    ).select(
        "primary_key",
        "hospital_name",
        "patients_present",
        "checked_in_last_hour",
        "wait_mins",
    )


def count_overtakes(handovers: DataFrame) -> DataFrame:
    """Count, per ambulance, later arrivals handed over before it and earlier ones after it."""
    interval_keys = [*_HOSPITAL_KEYS, "start", "end"]
    category_label = F.col("call_category_gov_standard")
    intervals = handovers.where(
        "date_time_of_handover >= date_time_at_hospital"
    ).select(
        "primary_key",
        "hospital_name",
        wait_mins().alias("wait_mins"),
        to_micros("date_time_at_hospital").alias("start"),
        to_micros("date_time_of_handover").alias("end"),
        F.coalesce(
            *(F.when(category_label == f"Category {n}", n) for n in CATEGORIES)
        ).alias("category"),
    )
    category = F.col("category")
    weights = {
        "all": F.count("*"),
        **{f"below_{n}": F.count_if(category > n) for n in CATEGORIES},
    }
    points = intervals.groupBy(*interval_keys).agg(
        *(count.alias(name) for name, count in weights.items())
    )
    inversion_counts = count_inversions(
        points, _HOSPITAL_KEYS, "start", "end", list(weights)
    )
    less_urgent_counts = [
        F.when(category == n, F.col(f"below_{n}_after")) for n in CATEGORIES
    ]
    return null_safe_join(intervals, inversion_counts, interval_keys).select(
        "primary_key",
        "hospital_name",
        "wait_mins",
        F.col("all_after").alias("overtaken_by"),
        F.col("all_before").alias("overtook"),
        F.coalesce(*less_urgent_counts, F.lit(0)).alias("overtaken_by_less_urgent"),
    )
