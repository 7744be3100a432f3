"""Read the warehouse attendance feed, check its freshness and filter it to linkage windows."""

from collections.abc import Collection, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow import schema
from linkflow.functions.csv_text import normalize_column_names
from linkflow.functions.times import day_of, wall_clock

CHECK_IN = "check_in_date_time"

# The linkage window for extract date D covers check-ins from 00:00 on D-1 to 00:00 on D+2.
DAYS_BEFORE = 1
DAYS_AFTER = 2


def open_feed(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Read the attendance columns from any Spark source, normalizing their names and types.

    ``source`` is a path, or a table name for the ``table`` and ``jdbc`` formats. A warehouse that
    serves a single hospital has no hospital column; ``hospital`` then supplies the name.
    """
    reader = spark.read.options(**(options or {}))
    if source_format == "table":
        feed_df = reader.table(source)
    elif source_format == "jdbc":
        feed_df = (
            reader.format("jdbc")
            .options(dbtable=source, preferTimestampNTZ=True)
            .load()
        )
    else:
        feed_df = reader.format(source_format).load(source)

    feed_df = feed_df.toDF(*normalize_column_names(feed_df.columns))
    if hospital is not None and "hospital_name" not in feed_df.columns:
        feed_df = feed_df.withColumn("hospital_name", F.lit(hospital))
    return feed_df.select(
        *(F.col(name).cast(dtype) for name, dtype in schema.ATTENDANCE.items())
    )


def count_yesterday(attendances: DataFrame, run_time: datetime) -> int:
    """Count check-ins on the day before a run, using a range filter for predicate pushdown."""
    today = run_time.date()
    check_in = F.col(CHECK_IN)
    is_yesterday = (check_in >= wall_clock(today - timedelta(1))) & (
        check_in < wall_clock(today)
    )
    return attendances.where(is_yesterday).count()


def around_days(attendances: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter attendances to a single inclusive linkage window spanning all the extract dates."""
    df = attendances.select(*schema.ATTENDANCE)
    if not days:
        return df.where(F.lit(False))
    start = min(days) - timedelta(DAYS_BEFORE)
    end = max(days) + timedelta(DAYS_AFTER)
    return df.where(F.col(CHECK_IN).between(wall_clock(start), wall_clock(end)))


def around_each_day(attendances: DataFrame, days: Collection[date]) -> DataFrame:
    """Return each attendance once per extract date (``file_date``) whose window contains it."""
    check_in_date = day_of(CHECK_IN)
    candidate_dates = F.sequence(
        F.date_sub(check_in_date, DAYS_AFTER), F.date_add(check_in_date, DAYS_BEFORE)
    )
    window_end = F.date_add("file_date", DAYS_AFTER).cast("timestamp_ntz")
    return (
        around_days(attendances, days)
        .withColumn("file_date", F.explode(candidate_dates))
        .where(F.col("file_date").isin(*days) & (F.col(CHECK_IN) <= window_end))
    )
