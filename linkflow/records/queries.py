"""Queries that clean and profile the arrivals and attendances of a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.records import arrivals, attendances
from linkflow.sources.datasets import read_table
from linkflow.sources.drop_folder import LOADED, file_status
from linkflow.sources.extracts import Extracts


def clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all extract records, adding keys and timestamps adjusted for midnight rollover."""
    return arrivals.parse_records(read_table(spark, data_dir, "ambulance_arrivals"))


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values in each typed column, per hospital."""
    return arrivals.profile_columns(read_table(spark, data_dir, "ambulance_arrivals"))


def duplicate_arrival_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate extract keys that would fail an import, with the likely cause."""
    return arrivals.classify_duplicate_keys(
        read_table(spark, data_dir, "ambulance_arrivals")
    )


def skipped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile records from files considered already loaded against the target table."""
    files = read_table(spark, data_dir, "extract_files")
    target = read_table(spark, data_dir, "handover_imports")
    loaded_files = file_status(files, target).where(F.col("status") == LOADED)
    skipped_extracts = Extracts.from_texts(
        files.join(loaded_files, "file_name", "left_semi")
    )
    return arrivals.reconcile(skipped_extracts.records(), target)


def extract_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the call number and callsign from each ambulance attendance's identifier."""
    df = attendances.ambulance_attendances(
        read_table(spark, data_dir, "ed_attendances")
    )
    return df.select(
        "encntr_id",
        "hospital_name",
        "ambulance_id_original",
        "cleaned_call_id",
        "cleaned_vehicle_id",
        "base_key",
    )


def clean_attendances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare ambulance attendances for linkage, adding a numbered suffix to duplicate keys."""
    return attendances.keyed_attendances(read_table(spark, data_dir, "ed_attendances"))


def duplicate_attendance_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance keys duplicated within a hospital, ranked by descending row count."""
    return attendances.find_conflicting_keys(
        read_table(spark, data_dir, "ed_attendances")
    )


def latest_attendances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each encounter, with its row and version counts in the feed."""
    return attendances.summarise_versions(read_table(spark, data_dir, "ed_attendances"))


def identifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ambulance identifier completeness per hospital and week."""
    return attendances.identifier_completeness(
        read_table(spark, data_dir, "ed_attendances")
    )
