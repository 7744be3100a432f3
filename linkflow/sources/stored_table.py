"""A versioned Parquet table with atomic commits, which make upserts safe.

Each write puts its rows in a new directory, then commits a numbered manifest that lists the table's
Parquet files. Readers use the latest manifest, so they never see a partial write, and a failed job
leaves the table unchanged. A single writer is assumed. Files from earlier runs are never deleted;
:meth:`StoredTable.superseded_files` lists those eligible for deletion. A catalog view can expose
the latest version to other tools.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkflow.operators.joins import null_safe_join
from linkflow.sources.filesystem import SharedPath
from linkflow.sources.views import create_or_replace_view

_DATA_DIR = "data"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    files: Sequence[str] = ()
    batch_id: int = -1
    view: str | None = None

    def holds(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.batch_id


class StoredTable:
    """The table at ``path``. If ``columns`` is given, it reads as empty before the first write.

    Writes accept an optional streaming ``batch_id``, which is committed together with the rows.
    Batches that are already committed are skipped, so replays are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.columns = columns
        self._own_folders: dict[str, Callable[[], None]] = {}

    def exists(self) -> bool:
        return self._current().number > 0

    def holds(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been committed."""
        return self._current().holds(batch_id)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        current = self._current()
        if current.number:
            return self._read(current, current.files)
        if self.columns is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def adopt(self, parquet_df: DataFrame) -> None:
        """Create the table from the input files of a plain Parquet read, without copying them."""
        if self.exists():
            raise FileExistsError(self.path)
        if self.columns:
            self._require_columns(parquet_df, self.columns)
        self._publish(
            _Version(),
            parquet_df,
            [unquote(uri) for uri in parquet_df.inputFiles()],
            None,
        )

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace all rows."""
        current = self._current()
        if not current.holds(batch_id):
            self._publish(current, df, self._write(df), batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to the table."""
        current = self._current()
        if not current.holds(batch_id):
            df = self._conform(df, current)
            self._publish(current, df, [*current.files, *self._write(df)], batch_id)

    def upsert(
        self, df: DataFrame, key_columns: Sequence[str], batch_id: int | None = None
    ) -> int:
        """Upsert ``df`` on ``key_columns`` and return the number of rows replaced."""
        return self.replace(df.select(*key_columns), df, batch_id)

    def replace(
        self, keys: DataFrame, df: DataFrame, batch_id: int | None = None
    ) -> int:
        """Delete the rows matching ``keys``, insert ``df`` and return the number of rows deleted.

        Only the key columns are scanned to find matches, and only files containing a match are
        rewritten; all other files carry over unchanged.
        """
        current = self._current()
        if current.holds(batch_id):
            return 0
        df = self._conform(df, current)
        match_counts = self._matches_per_file(current, keys)
        matched_files = {
            file for file in current.files if file.rpartition("/")[2] in match_counts
        }
        if matched_files:
            existing_df = self._read(current, sorted(matched_files))
            df = null_safe_join(
                existing_df, keys, keys.columns, "left_anti"
            ).unionByName(df)
        unchanged_files = [file for file in current.files if file not in matched_files]
        self._publish(current, df, unchanged_files + self._write(df), batch_id)
        return sum(match_counts.values())

    def compact(self, *partition_columns: str) -> None:
        """Compact small files from frequent writes, range-partitioning by ``partition_columns``."""
        self.overwrite(self.read().repartitionByRange(*partition_columns))

    def publish_as(self, view_name: str) -> None:
        """Expose the table as a catalog view that is refreshed on every subsequent write."""
        if not self.exists():
            self.overwrite(self.read())
        current = self._current()
        self._publish(
            replace(current, view=view_name), self.read(), list(current.files), None
        )

    def release_own_files(self) -> None:
        """Delete data directories written by this instance that the table no longer references."""
        active_dirs = {file.rpartition("/")[0] for file in self._current().files}
        for directory in self._own_folders.keys() - active_dirs:
            self._own_folders.pop(directory)()

    def superseded_files(self) -> list[str]:
        """List unreferenced files in the table's data directory, for a retention job to delete."""
        data_dir = SharedPath(self.spark, f"{self.path}/{_DATA_DIR}")
        subdirs = data_dir.names() if data_dir.exists() else []
        all_files = [
            file
            for subdir in subdirs
            for file in self._files_in(f"{_DATA_DIR}/{subdir}")
        ]
        active_files = set(self._current().files)
        return [self._locate(file) for file in all_files if file not in active_files]

    def _versions(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/versions")

    def _current(self) -> _Version:
        versions_dir = self._versions()
        names = versions_dir.names() if versions_dir.exists() else []
        manifests = [name for name in names if name.endswith(".json")]
        if not manifests:
            return _Version()
        return _Version(**json.loads((versions_dir / manifests[-1]).read_text()))

    def _publish(
        self, current: _Version, df: DataFrame, files: list[str], batch_id: int | None
    ) -> None:
        version = _Version(
            number=current.number + 1,
            schema=df.schema.jsonValue(),
            files=files,
            batch_id=current.batch_id if batch_id is None else batch_id,
            view=current.view,
        )
        manifest = self._versions() / f"{version.number:012d}.json"
        manifest.publish_text(json.dumps(asdict(version)))
        if version.view:
            create_or_replace_view(
                self.spark, version.view, dict(df.dtypes), map(self._locate, files)
            )

    def _locate(self, file: str) -> str:
        return f"{self.path}/{file}" if file.startswith(f"{_DATA_DIR}/") else file

    def _files_in(self, directory: str) -> list[str]:
        names = SharedPath(self.spark, f"{self.path}/{directory}").names()
        return [f"{directory}/{name}" for name in names if name.endswith(".parquet")]

    def _write(self, df: DataFrame) -> list[str]:
        directory = f"{_DATA_DIR}/{uuid4().hex}"
        self._own_folders[directory] = SharedPath(
            self.spark, f"{self.path}/{directory}"
        ).claim()
        df.write.parquet(f"{self.path}/{directory}")
        return self._files_in(directory)

    def _read(self, version: _Version, files: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*map(self._locate, files))

    def _conform(self, df: DataFrame, version: _Version) -> DataFrame:
        if not version.number:
            return df
        schema = StructType.fromJson(version.schema)
        self._require_columns(
            df, {field.name: field.dataType.simpleString() for field in schema}
        )
        return df if df.columns == schema.names else df.select(*schema.names)

    def _require_columns(self, df: DataFrame, expected: Mapping[str, str]) -> None:
        if mismatches := set(expected.items()) ^ set(df.dtypes):
            raise ValueError(
                f"columns differ from those of {self.path}: {sorted(mismatches)}"
            )

    def _matches_per_file(self, version: _Version, keys: DataFrame) -> dict[str, int]:
        if not version.files:
            return {}
        table_df = self._read(version, version.files)
        table_df = table_df.select(
            *keys.columns, table_df["_metadata.file_name"].alias("_file")
        )
        # Safe to collect: one row per file, no larger than the listing Spark holds for a scan.
        counts = (
            null_safe_join(table_df, keys, keys.columns, "left_semi")
            .groupBy("_file")
            .count()
            .collect()
        )
        return {unquote(file): count for file, count in counts}
