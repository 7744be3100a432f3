"""Queries over a dataset's extract files and attendance feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkflow.runtime import create_scratch_folder, run_concurrently
from linkflow.sources import extracts, schedule, warehouse
from linkflow.sources.archive import UnpackedFolder
from linkflow.sources.datasets import read_table
from linkflow.sources.drop_folder import file_status, pending_days
from linkflow.sources.stored_table import StoredTable

FRESHNESS_PERIOD = (date(2025, 9, 2), date(2025, 11, 10))


def unpack_files(spark: SparkSession, data_dir: str) -> UnpackedFolder:
    """Unpack all of the dataset's extract files into a new drop folder."""
    folder = UnpackedFolder(spark, create_scratch_folder(spark, "drop"))
    return folder.land(read_table(spark, data_dir, "extract_files"))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in the drop folder with its date and whether it is pending import."""
    target_df = read_table(spark, data_dir, "handover_imports")
    return file_status(unpack_files(spark, data_dir).listing(), target_df)


def locate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's header line number, or the reason it has no valid header."""
    headers_df = extracts.read_headers(read_table(spark, data_dir, "extract_files"))
    return headers_df.select("file_name", "header_count", "status", "header_line")


def normalise_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header cell to its normalized column name."""
    return extracts.header_cells(read_table(spark, data_dir, "extract_files"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns for each file."""
    return extracts.detect_column_drift(read_table(spark, data_dir, "extract_files"))


def read_extract_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the drop folder into one table of raw records, quarantining invalid files."""
    folder = unpack_files(spark, data_dir)
    output_dir = output_dir or create_scratch_folder(spark, "extracts")
    records_table = StoredTable(spark, f"{output_dir}/records")
    quarantine_table = StoredTable(spark, f"{output_dir}/rejected_files")

    parsed = folder.read()
    run_concurrently(
        spark,
        lambda: records_table.overwrite(parsed.records()),
        lambda: quarantine_table.overwrite(parsed.rejected(folder.listing())),
    )
    return records_table.read()


def ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose cell count differs from their header's."""
    return extracts.Extracts.from_texts(
        read_table(spark, data_dir, "extract_files")
    ).ragged()


def attendance_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendances in the linkage window of the pending extract dates."""
    files_df = read_table(spark, data_dir, "extract_files")
    days = pending_days(files_df, read_table(spark, data_dir, "handover_imports"))
    return warehouse.around_days(read_table(spark, data_dir, "ed_attendances"), days)


def attendance_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the previous day's attendances were loaded by each scheduled run."""
    attendances = read_table(spark, data_dir, "ed_attendances")
    return schedule.freshness_by_run(attendances, *FRESHNESS_PERIOD)


def late_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per extract date, the files skipped because they arrived after it was loaded."""
    target_df = read_table(spark, data_dir, "handover_imports")
    return schedule.late_files(read_table(spark, data_dir, "extract_files"), target_df)
