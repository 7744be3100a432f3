"""List and read the extract files that the ambulance service delivers to the drop folder."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from linkflow.operators.joins import union_by_name
from linkflow.sources.extracts import (
    NO_DATE,
    STANDARD_LAYOUT,
    Extracts,
    Layout,
    file_date,
)
from linkflow.sources.filesystem import SharedPath, literally

LOADED = "loaded"
PENDING = "pending"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_TASK_BYTES = 32 * 1024 * 1024
_SCAN_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class DropFolder:
    """A flat folder of extract files.

    Files up to ``whole_file_bytes`` are each read as a single value by one task. Larger files
    are split across tasks and yield the same records. Following Spark convention, names that start
    with a dot or an underscore mark uploads in progress and are ignored.
    """

    spark: SparkSession
    path: str
    layout: Layout = STANDARD_LAYOUT
    whole_file_bytes: int = 32 * 1024 * 1024

    def file_name(self, stored_name: Column) -> Column:
        """Return the name to report for a file stored as ``stored_name``."""
        return stored_name

    def listing(self) -> DataFrame:
        """List the ``file_name`` of every file without opening any."""
        names = [
            name
            for name in SharedPath(self.spark, self.path).names()
            if name[0] not in "._"
        ]
        names_df = self.spark.createDataFrame(
            pa.table({"name": pa.array(names, pa.string())})
        )
        return names_df.select(self.file_name(F.col("name")).alias("file_name"))

    def empty_files(self) -> DataFrame:
        """List the ``file_name`` of zero-byte files, which Spark's readers silently skip."""
        non_empty_files = self._in_few_tasks(self._files(self.spark.read))
        return self.listing().join(non_empty_files, "file_name", "left_anti")

    def read(self, days: Collection[date] | None = None) -> Extracts:
        """Parse the files for the given days (all files by default) without opening any others."""
        reader = self.spark.read
        if days:
            reader = reader.option(
                "pathGlobFilter", "{" + ",".join(map(str, days)) + "}*"
            )
        return self._parse(
            self._files(reader).where(F.lit(days is None or len(days) > 0))
        )

    def watch(self, max_files_per_batch: int = 100_000) -> DataFrame:
        """Stream each file once as it arrives. Pass the micro-batches to ``read_landed``.

        Files that fit in a row include their ``content``, which avoids a second lookup.
        """
        # Raise maxFileAge so files copied in with old modification times are not skipped as seen.
        options = {"maxFilesPerTrigger": max_files_per_batch, "maxFileAge": "36500d"}
        files = self._in_few_tasks(
            self._files(self.spark.readStream.options(**options))
        )
        is_small = F.col("length") <= self.whole_file_bytes
        return union_by_name(
            [files.where(is_small), files.where(~is_small).drop("content")]
        )

    def read_landed(self, batch_df: DataFrame) -> Extracts:
        """Parse only the files in a :meth:`watch` micro-batch or a ``path``-only DataFrame."""
        if "content" in batch_df.columns:
            # Deduplicate: Spark repeats a batch's files once per file name that looks like a glob.
            return self._parse(batch_df.dropDuplicates(["path", "length"]))
        paths = [path for (path,) in batch_df.distinct().collect()]
        return (
            self._parse(self._files(self.spark.read, paths)) if paths else self.read([])
        )

    def _in_few_tasks(self, files: DataFrame) -> DataFrame:
        """Coalesce the scan to avoid the driver overhead of one task for every few files."""
        return files.coalesce(
            _SCAN_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )

    def _files(
        self, reader: DataFrameReader | DataStreamReader, paths: list[str] | None = None
    ) -> DataFrame:
        source = list(map(literally, paths)) if paths else self.path
        files = reader.format("binaryFile").schema(_FILE_SCHEMA).load(source)
        return files.withColumn(
            "file_name", self.file_name(F.substring_index("path", "/", -1))
        )

    def _parse(self, files: DataFrame) -> Extracts:
        is_small = F.col("length") <= self.whole_file_bytes
        # Safe to collect: these paths are a small subset of the listing Spark holds for the scan.
        small_file_bytes, large_file_paths = files.agg(
            F.sum(F.when(is_small, F.col("length"))),
            F.collect_list(F.when(~is_small, files.path)),
        ).first()
        # Coalesce small files to avoid writing one output file per input file.
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            (small_file_bytes or 0) // _TASK_BYTES,
        )
        contents = files.where(is_small).selectExpr(
            "file_name", "string(content) AS content"
        )
        extracts = Extracts.from_texts(
            contents.coalesce(num_partitions), self.layout, deal_out=False
        )
        if large_file_paths:
            extracts += Extracts.from_lines(self._lines(large_file_paths), self.layout)
        return extracts

    def _lines(self, paths: list[str]) -> DataFrame:
        stored_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        sort_key = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
        )
        return self.spark.read.text(list(map(literally, paths)), lineSep="\n").select(
            self.file_name(stored_name).alias("file_name"),
            sort_key.alias("order"),
            F.col("value").alias("line"),
        )


def file_status(files: DataFrame, target: DataFrame) -> DataFrame:
    """Return each file's date and whether that date is already loaded in the target table."""
    loaded_days = target.select(
        F.col("date_at_hospital").alias("loaded_day")
    ).distinct()
    status = (
        F.when(F.col("file_date").isNull(), NO_DATE)
        .when(F.col("loaded_day").isNotNull(), LOADED)
        .otherwise(PENDING)
    )
    return (
        files.select("file_name", file_date().alias("file_date"))
        .join(loaded_days, F.col("file_date") == F.col("loaded_day"), "left")
        .select("file_name", "file_date", status.alias("status"))
    )


def files_per_day(files: DataFrame) -> dict[date, int]:
    """Count files per day, in date order. The collected result is bounded at one row per day."""
    return dict(sorted(files.groupBy(file_date()).count().dropna().collect()))


def pending_days(files: DataFrame, target: DataFrame) -> dict[date, int]:
    """Return file counts for the days that have files but no rows in the target table."""
    return files_per_day(file_status(files, target).where(F.col("status") == PENDING))
