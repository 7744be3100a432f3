"""Queries that replay a dataset through a streaming job and return its final result table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions.times import to_micros
from linkflow.runtime import create_scratch_folder
from linkflow.sources.archive import UnpackedFolder
from linkflow.sources.datasets import read_table
from linkflow.streaming import intake, links
from linkflow.streaming.replay import split_into_batches, replay


def _record_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_batches(
        read_table(spark, data_dir, "ambulance_arrivals"), F.col("row_id")
    )


def _attendance_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_batches(
        read_table(spark, data_dir, "ed_attendances"), to_micros("loaded_at")
    )


def stream_extract_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each dated extract file once as it lands and return all records."""
    drop_folder = UnpackedFolder(spark, create_scratch_folder(spark, "drop"))
    job = intake.ExtractPickup(
        spark, create_scratch_folder(spark, "stream"), drop_folder
    )
    for files in split_into_batches(
        read_table(spark, data_dir, "extract_files"), to_micros("landed_at")
    ):
        drop_folder.land(files)
        job.drain()
    return job.result.read().select(
        "file_name",
        "record_no",
        "file_date",
        "hospital_name",
        "primary_key",
        "date_time_at_hospital",
        "date_time_of_handover",
    )


def stream_arrival_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed ambulance records and return the latest version of each."""
    job = intake.LatestArrivals(spark, create_scratch_folder(spark, "stream"))
    return replay(job, _record_batches(spark, data_dir))


def stream_hourly_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate arrivals and wait times by hospital and hour."""
    job = intake.HourlyWaits(spark, create_scratch_folder(spark, "stream"))
    return replay(job, _record_batches(spark, data_dir))


def stream_attendance_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the attendance feed, keeping one row per attendance version."""
    job = intake.AttendanceVersions(spark, create_scratch_folder(spark, "stream"))
    return replay(job, _attendance_batches(spark, data_dir))


def stream_feed_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each day reached the minimum attendance count to start the import."""
    job = intake.FeedReadiness(spark, create_scratch_folder(spark, "stream"))
    return replay(job, _attendance_batches(spark, data_dir)).drop("first_loads")


def stream_exact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally join arrivals to attendances on a complete key."""
    job = links.ExactLinks(spark, create_scratch_folder(spark, "stream"))
    return replay(
        job, _record_batches(spark, data_dir), _attendance_batches(spark, data_dir)
    )


def stream_missing_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally track ambulance arrivals that have no matching check-in."""
    job = links.MissingCheckIns(spark, create_scratch_folder(spark, "stream"))
    return replay(
        job, _record_batches(spark, data_dir), _attendance_batches(spark, data_dir)
    )


def stream_link_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the one-to-one cascade's links as arrivals and late attendances stream in."""
    job = links.CascadeLinks(spark, create_scratch_folder(spark, "stream"))
    return replay(
        job, _record_batches(spark, data_dir), _attendance_batches(spark, data_dir)
    )
