"""Storage for import outputs: target, staging table, backup, quarantine and run log."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow import schema
from linkflow.operators.checks import DataQualityError
from linkflow.runtime import counting, run_concurrently
from linkflow.sources.filesystem import SharedPath
from linkflow.sources.run_log import LoggedRun, RunLog
from linkflow.sources.stored_table import StoredTable

# Tables in the quarantine folder. Every row records its rejection reason and its run.
REJECTED_FILES = "files"
REJECTED_RECORDS = "records"
REJECTED_BACKLOG = "backlog"

# Columns that identify a rejected file or record. Files have no record number, hospital or key.
REJECT_SCHEMA = {
    "file_name": "string",
    "record_no": "int",
    "reason": "string",
    "hospital_name": "string",
    "primary_key": "string",
    "run_id": "string",
    "run_time": "timestamp_ntz",
}


class MergeCounts(NamedTuple):
    """The number of target rows inserted and updated by a merge."""

    inserted: int
    updated: int


@dataclass(frozen=True)
class ImportStore:
    """The output locations of the import."""

    target: StoredTable
    stage: StoredTable
    backup: StoredTable
    quarantine: str
    log: RunLog

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        backup: str | None = None,
        quarantine: str | None = None,
    ) -> "ImportStore":
        """Create a store under ``root``, optionally overriding the backup and quarantine paths."""
        return cls(
            target=StoredTable(spark, f"{root}/target", schema.HANDOVER),
            stage=StoredTable(spark, f"{root}/stage", schema.HANDOVER),
            backup=StoredTable(spark, backup or f"{root}/backup"),
            quarantine=quarantine or f"{root}/quarantine",
            log=RunLog(spark, f"{root}/run_log"),
        )

    def stage_batch(
        self, batch: DataFrame, rejects: Mapping[str, DataFrame], run: LoggedRun
    ) -> tuple[int, dict[str, int]]:
        """Overwrite the staging table with ``batch`` and append ``rejects`` to the quarantine.

        Returns the staged row count and the rejected row count per quarantine table.
        """

        def write_rejects(table: str, df: DataFrame) -> None:
            df.withColumns(run.stamp()).write.mode("append").parquet(
                f"{self.quarantine}/{table}"
            )

        writes = [(self.stage.overwrite, batch)]
        writes += [(partial(write_rejects, table), rejects[table]) for table in rejects]
        results = run_concurrently(
            batch.sparkSession, *(partial(counting, *write) for write in writes)
        )
        staged_count, *rejected_counts = (count for _, count in results)
        return staged_count, dict(zip(rejects, rejected_counts, strict=True))

    def quarantined(self, table: str) -> DataFrame:
        """Read the raw rejected rows of all runs from one quarantine table."""
        return self.target.spark.read.parquet(f"{self.quarantine}/{table}")

    def rejects(self) -> DataFrame:
        """Return every quarantined file and record with its rejection reason and run."""
        spark = self.target.spark
        folders = [
            f"{self.quarantine}/{table}" for table in (REJECTED_FILES, REJECTED_RECORDS)
        ]
        existing_folders = [
            folder for folder in folders if SharedPath(spark, folder).exists()
        ]
        return spark.read.schema(schema.to_ddl(REJECT_SCHEMA)).parquet(
            *existing_folders
        )

    def publish(self, target_name: str, stage_name: str) -> None:
        """Publish the target and staging tables under names that are refreshed on every write."""
        self.target.publish_as(target_name)
        self.stage.publish_as(stage_name)

    def merge_stage(self, validated_row_count: int | None = None) -> MergeCounts:
        """Upsert the staged rows into the target by primary key, replacing all columns on a match.

        Fails without modifying the target if there are duplicate staged keys or the tables' columns
        differ. A job whose quality gates have just verified key uniqueness can pass
        ``validated_row_count`` to skip the duplicate check.
        """
        staged = self.stage.read()
        n_rows = validated_row_count
        if n_rows is None:
            n_rows, n_keys = staged.agg(
                F.count("*"), F.count_distinct("primary_key")
            ).first()
            if n_rows != n_keys:
                raise DataQualityError(
                    f"staged keys must be unique, but {n_rows} rows have {n_keys} keys"
                )
        n_updated = self.target.upsert(staged, ["primary_key"])
        return MergeCounts(n_rows - n_updated, n_updated)

    def back_up(self) -> int:
        """Write a full copy of the target as the current backup and return its row count.

        Previous backups written by this instance are deleted. Backups from earlier runs are not
        owned by this run, so they are retained and listed by ``backup.superseded_files()``.
        """
        _, n_rows = counting(self.backup.overwrite, self.target.read())
        self.backup.release_own_files()
        return n_rows

    def restore(self, destination: StoredTable) -> None:
        """Overwrite ``destination``, which may be the target itself, using only the backup."""
        destination.overwrite(self.backup.read())
