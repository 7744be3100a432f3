"""Builders for small test inputs. All hospitals, patients and calls in the tests are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from linkflow import schema
from linkflow.settings import AMBULANCE_SERVICE, HOME_HOSPITAL

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def table(rows: Iterable[Mapping | tuple], columns: Mapping[str, str]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    fields = {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    return pa.Table.from_pylist(row_dicts, pa.schema(fields))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], **columns: str
) -> DataFrame:
    """Build a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    return spark.createDataFrame(table(rows, columns), schema.to_ddl(columns))


def write_data_set(folder: Path, **rows: Iterable[Mapping | tuple]) -> None:
    """Write every table as Parquet, leaving a table empty if no rows are given for it."""
    for name, columns in schema.TABLES.items():
        pq.write_table(table(rows.get(name, ()), columns), folder / f"{name}.parquet")


def record(
    call: str | None, callsign: str | None, arrived_at: datetime | None, **other
) -> dict:
    """Build a raw extract record in the source system's format."""
    return {
        "hospital_name": HOME_HOSPITAL,
        "call_number": call,
        "vehicle_callsign": callsign,
        "date_at_hospital": arrived_at and f"{arrived_at:%d/%m/%Y}",
        "time_at_hospital": arrived_at and f"{arrived_at:%H:%M:%S}",
        **other,
    }


def attendance(
    encounter_id: int, identifier: str | None, check_in: datetime | None, **other
) -> dict:
    """Build an attendance feed row for a patient conveyed by the ambulance service."""
    return {
        "encntr_id": encounter_id,
        "ambulance_call_identifier": identifier,
        "check_in_date_time": check_in,
        "arrival_mode_mnemonic": "Ambulance",
        "conveying_ambulance_trust": AMBULANCE_SERVICE,
        "hospital_name": HOME_HOSPITAL,
        "loaded_at": datetime(2025, 11, 10),
        **other,
    }


def handover(key: str, arrived_at: datetime | None, **other) -> dict:
    """Build an unmatched handover row for the target table."""
    call, _, callsign = key.partition(" - ")
    return {
        "primary_key": key,
        "hospital_name": HOME_HOSPITAL,
        "call_number": call,
        "vehicle_callsign": callsign,
        "date_at_hospital": arrived_at and arrived_at.date(),
        "date_time_at_hospital": arrived_at,
        "match_type": schema.UNMATCHED,
        "import_datetime": datetime(2025, 10, 1),
        **other,
    }


def records(
    spark: SparkSession, rows: Sequence[Mapping], first_id: int = 1
) -> DataFrame:
    """Build a DataFrame of extract records, with a sequential ``row_id`` by default."""
    rows_with_ids = [
        {"row_id": row_id, **row} for row_id, row in enumerate(rows, first_id)
    ]
    return create_df(spark, rows_with_ids, **schema.TABLES["ambulance_arrivals"])


def feed(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame with the attendance feed schema."""
    return create_df(spark, rows, **schema.TABLES["ed_attendances"])


def extract_text(
    rows: Iterable[Mapping], columns: Sequence[str] = tuple(schema.EXTRACT), **dialect
) -> str:
    """Serialise records to CSV text with a header row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(name.upper() for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def with_read_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts every row read from it."""
    spark = rows.sparkSession
    read_counter = spark.sparkContext.accumulator(0)

    def count_read(row):
        read_counter.add(1)
        return row

    return spark.createDataFrame(rows.rdd.map(count_read), rows.schema), read_counter
