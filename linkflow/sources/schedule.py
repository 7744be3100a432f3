"""Freshness checks for the extract files and attendance feed against the import schedule."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow import settings
from linkflow.functions.times import timestamp_at_time, day_of, wall_clock
from linkflow.sources.extracts import file_date
from linkflow.sources.warehouse import CHECK_IN


def scheduled_run_times(run_date: Column) -> list[Column]:
    """Return the scheduled run timestamps for a date, in order."""
    return [
        timestamp_at_time(
            run_date, F.lit(time.hour * 3600 + time.minute * 60 + time.second)
        )
        for time in settings.SCHEDULE
    ]


def late_files(files_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each extract date's first load time and the number of files that arrived after it.

    The import selects files by date. Once the target has any row for a date, files arriving later
    for that date are skipped, so dates with late files need to be reimported.
    """
    loads_by_date = target_df.groupBy(F.col("date_at_hospital").alias("file_date"))
    return (
        files_df.select(file_date().alias("file_date"), "landed_at")
        .dropna(subset="file_date")
        .join(
            loads_by_date.agg(F.min("import_datetime").alias("first_loaded_at")),
            "file_date",
            "left",
        )
        .groupBy("file_date", "first_loaded_at")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("landed_at") > F.col("first_loaded_at")).alias(
                "late_files"
            ),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def freshness_by_run(
    attendances: DataFrame,
    start_date: date,
    end_date: date,
    min_count: int = settings.MIN_DAILY_ATTENDANCES,
) -> DataFrame:
    """Report whether the previous day's attendances were loaded by each run in a date range."""

    def explode_run_times(df: DataFrame, run_date: Column) -> DataFrame:
        return df.withColumn(
            "run_time", F.explode(F.array(*scheduled_run_times(run_date)))
        )

    calendar_df = attendances.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    runs_df = explode_run_times(
        calendar_df, F.date_add(F.lit(start_date), F.col("id").cast("int"))
    )

    check_in = F.col(CHECK_IN)
    in_range_df = attendances.where(
        (check_in >= wall_clock(start_date - timedelta(1)))
        & (check_in < wall_clock(end_date))
    )
    is_on_time = F.col("loaded_at") <= F.col("run_time")
    counts_df = (
        explode_run_times(in_range_df, F.date_add(day_of(CHECK_IN), 1))
        .groupBy("run_time", "hospital_name")
        .agg(
            F.count_if(is_on_time).alias("loaded"),
            F.count_if(~is_on_time).alias("late"),
        )
        .groupBy("run_time")
        .agg(
            F.sum("loaded").alias("attendances"),
            F.sum("late").alias("still_to_come"),
            F.count(F.when(F.col("loaded") >= min_count, F.col("hospital_name"))).alias(
                "hospitals"
            ),
        )
    )
    return (
        runs_df.join(counts_df, "run_time", "left")
        .fillna(0)
        .select(
            "run_time",
            "attendances",
            (F.col("attendances") >= min_count).alias("passed"),
            "still_to_come",
            F.col("hospitals").alias("hospitals_passing"),
        )
    )
