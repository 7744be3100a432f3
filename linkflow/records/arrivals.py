"""Parse raw ambulance arrival records into typed rows with primary keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow import schema
from linkflow.functions import formats
from linkflow.functions.keys import composite_key
from linkflow.functions.times import next_timestamp_at_time

_READER_BY_TYPE = {
    "date": formats.read_date,
    "timestamp_ntz": formats.read_date_time,
    "double": formats.read_decimal,
    "int": formats.read_whole_number,
}

READERS: dict[str, Callable[[str], Column]] = {
    name: (
        formats.read_clock
        if name in schema.EVENT_CLOCKS.values()
        else _READER_BY_TYPE[dtype]
    )
    for name, dtype in schema.EXTRACT.items()
    if dtype != "string"
}


def primary_key() -> Column:
    """Build the primary key expression for a raw or parsed extract record."""
    return composite_key("call_number", F.upper("vehicle_callsign")).alias(
        "primary_key"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the extract columns and add ``primary_key`` and the four event timestamps.

    No rows are dropped, and non-extract columns come first. Extracts provide one date and four
    times of day, so an event timed earlier than the arrival rolls over to the next day. This also
    shifts a notification sent just before arrival, and cannot represent a wait of a day or more.
    """
    parsed_cols = {name: reader(name) for name, reader in READERS.items()}
    event_timestamps = {
        event: next_timestamp_at_time("date_at_hospital", "time_at_hospital", time_col)
        for event, time_col in schema.EVENT_CLOCKS.items()
    }
    passthrough_cols = [
        f"`{name}`" for name in records.columns if name not in schema.EXTRACT
    ]
    return (
        records.withColumns(
            {**parsed_cols, "vehicle_callsign": F.upper("vehicle_callsign")}
        )
        .withColumns({**event_timestamps, "primary_key": primary_key()})
        .selectExpr(
            *passthrough_cols, "primary_key", *schema.EXTRACT, *event_timestamps
        )
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Count missing, unparseable and parseable values per hospital and typed column.

    Identical strings are grouped first, so each is parsed once per hospital, not once per record.
    """
    value_counts = (
        records.unpivot("hospital_name", list(READERS), "column_name", "text")
        .groupBy("hospital_name", "column_name", "text")
        .count()
    )
    parse_failures = []
    for reader in dict.fromkeys(READERS.values()):
        uses_reader = F.col("column_name").isin(
            [name for name in READERS if READERS[name] is reader]
        )
        parse_failures.append(
            F.when(uses_reader & F.isnull(reader("text")), F.col("text"))
        )

    def count_where(condition: str) -> Column:
        return F.expr(f"sum(IF({condition}, count, 0))")

    return (
        value_counts.withColumn("bad_text", F.coalesce(*parse_failures))
        .groupBy("hospital_name", "column_name")
        .agg(
            count_where("text IS NULL").alias("missing"),
            count_where("bad_text IS NOT NULL").alias("unreadable"),
            count_where("text IS NOT NULL AND bad_text IS NULL").alias("readable"),
            F.min("bad_text").alias("example"),
        )
    )


def classify_duplicate_keys(records: DataFrame) -> DataFrame:
    """Classify each duplicate key in the raw records as a resend, a correction or a reuse."""
    versions = records.groupBy(*schema.EXTRACT).agg(
        F.count("*").alias("copies"),
        F.min("row_id").alias("first"),
        F.max("row_id").alias("last"),
    )
    # Wrap values in a struct so that null counts as a distinct value.
    day = F.struct(formats.read_date("date_at_hospital"))
    key_stats = versions.groupBy(primary_key()).agg(
        F.sum("copies").alias("n"),
        F.count("*").alias("versions"),
        F.count_distinct(day).alias("days"),
        F.count_distinct(F.struct("hospital_name")).alias("hospitals"),
        F.min("first").alias("first_row_id"),
        F.max("last").alias("last_row_id"),
    )
    kind = (
        F.when(F.col("versions") == 1, "resend")
        .when((F.col("days") == 1) & (F.col("hospitals") == 1), "correction")
        .otherwise("reuse")
    )
    cols = ["primary_key", "n", "versions", "days", "hospitals"]
    return key_stats.where("n > 1").select(
        *cols, kind.alias("kind"), "first_row_id", "last_row_id"
    )


def reconcile(records: DataFrame, target: DataFrame) -> DataFrame:
    """Compare each file record with the target, labelling it absent, same or differs."""
    compared = F.struct("hospital_name", *schema.EVENT_CLOCKS)
    stored = F.col("stored")
    status = (
        F.when(stored.isNull(), "absent")
        .when(stored == compared, "same")
        .otherwise("differs")
    )
    return (
        parse_records(records)
        .join(
            target.select("primary_key", compared.alias("stored")),
            "primary_key",
            "left",
        )
        .select(
            "file_name",
            "record_no",
            "hospital_name",
            "primary_key",
            status.alias("status"),
        )
    )
