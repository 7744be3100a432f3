"""Append-only log of import runs, stored as a plain Parquet directory with one file per write."""

from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions.times import wall_clock
from linkflow.schema import to_ddl

# A run with a STARTED entry but no FINISHED entry failed before completing.
STARTED = "started"
FINISHED = "finished"
SITE = "site"
BAD_FILE = "bad_file"
DAY_PLANNED = "day_planned"
DAY_FINISHED = "day_finished"
DAY_JUDGED = "day_judged"

ENTRY_SCHEMA = {
    "run_id": "string",
    "job": "string",
    "run_time": "timestamp_ntz",
    "logged_at": "timestamp",
    "event": "string",
    "file_date": "date",
    "hospital_name": "string",
    "outcome": "string",
    "attendances": "bigint",
    "pending_files": "bigint",
    "records": "bigint",
    "unmatched": "bigint",
    "inserted": "bigint",
    "updated": "bigint",
    "target_rows": "bigint",
    "file_name": "string",
    "missing": "string",
    "extra": "string",
}


@dataclass(frozen=True)
class RunLog:
    """The run log stored at ``path``."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(ENTRY_SCHEMA)).parquet(self.path)

    def start(self, job: str, run_time: datetime) -> "LoggedRun":
        """Log the start of a run and return a handle for logging its subsequent entries."""
        run = LoggedRun(self, uuid4().hex, job, run_time)
        run.note(STARTED)
        return run


@dataclass(frozen=True)
class LoggedRun:
    """Writes the log entries for a single run."""

    log: RunLog
    run_id: str
    job: str
    run_time: datetime

    def note(self, event: str, **figures: object) -> None:
        """Append one entry; keyword arguments map to log columns."""
        values = {
            name: F.lit(value) for name, value in {"event": event, **figures}.items()
        }
        self.append(self.log.spark.range(1, numPartitions=1).withColumns(values))

    def append(self, entries_df: DataFrame) -> None:
        """Append summary rows atomically as a single file. Each row must have an ``event``."""
        entries_df = entries_df.withColumns(
            {**self.stamp(), "job": F.lit(self.job), "logged_at": F.current_timestamp()}
        )
        select_exprs = [
            f"cast({name if name in entries_df.columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in ENTRY_SCHEMA.items()
        ]
        entries_df.selectExpr(*select_exprs).coalesce(1).write.mode("append").parquet(
            self.log.path
        )

    def stamp(self) -> dict[str, Column]:
        """Return the audit columns that identify which run wrote a row."""
        return {"run_id": F.lit(self.run_id), "run_time": wall_clock(self.run_time)}
