"""SCD Type 2 history of the target table, versioned by load.

The primary key contains no date, so a merge overwrites a journey whose key is reused. The history
preserves the overwritten row and can reconstruct the target as of any load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow import schema
from linkflow.operators.checks import require_unique
from linkflow.runtime import materialise, scratch_scope
from linkflow.sources.stored_table import StoredTable

KEY_REUSE = "key_reuse"
CORRECTION = "correction"

VERSION_SCHEMA = {
    **schema.HANDOVER,
    "version": "int",
    "from_load": "int",
    "to_load": "int",
    "ended_by": "string",
}
_COMPARED_COLUMNS = [name for name in schema.HANDOVER if name != "import_datetime"]


class HandoverHistory:
    """The history table stored at ``path``. Load ids increase from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, VERSION_SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per key and ``version``. The current version has a null ``to_load``."""
        return self.table.read()

    def as_of(self, load_id: int) -> DataFrame:
        """Return the target after a load. Unchanged rows keep their first ``import_datetime``."""
        is_active = (F.col("from_load") <= load_id) & (
            F.isnull("to_load") | (F.col("to_load") > load_id)
        )
        return self.read().where(is_active).select(*schema.HANDOVER)

    def apply(self, load_id: int, df: DataFrame) -> None:
        """Insert a version for each new or changed row, and close the version it supersedes.

        Only keys present in the load are compared. Reapplying a load is a no-op.
        """
        if self.table.holds(load_id):
            return
        if self.table.exists():
            self._revise(load_id, df)
        else:
            self._start(load_id, df)

    def _start(self, load_id: int, df: DataFrame) -> None:
        """Write the initial load directly, since there are no versions to compare against."""
        _require_unique_keys(df)
        version_cols = {"version": F.lit(1), "from_load": F.lit(load_id)}
        new_versions = df.select(*schema.HANDOVER).withColumns(version_cols)
        self.table.overwrite(
            self.read().unionByName(new_versions, allowMissingColumns=True), load_id
        )

    def _revise(self, load_id: int, df: DataFrame) -> None:
        """Merge an incremental load into the current versions, evaluating ``df`` only once."""
        current = self.read().where(F.isnull("to_load"))
        joined = df.select("primary_key", F.struct(*schema.HANDOVER).alias("new")).join(
            current.select("primary_key", F.struct("*").alias("old")),
            "primary_key",
            "left",
        )
        old, new = F.col("old"), F.col("new")
        old_values, new_values = (
            F.struct(*(row[name].alias(name) for name in _COMPARED_COLUMNS))
            for row in (old, new)
        )
        is_changed = old.isNull() | ~old_values.eqNullSafe(new_values)
        hospital_changed = old.hospital_name != new.hospital_name
        is_key_reused = hospital_changed | (
            old.date_at_hospital != new.date_at_hospital
        )
        end_reason = F.when(is_key_reused, KEY_REUSE).otherwise(CORRECTION)
        closed_row = old.withField("to_load", F.lit(load_id)).withField(
            "ended_by", end_reason
        )
        version_cols = {
            "version": F.coalesce(old.version, F.lit(0)) + 1,
            "from_load": F.lit(load_id),
        }

        with scratch_scope(df.sparkSession):
            # For unchanged rows, materialise only the key, which the uniqueness check needs.
            diff = materialise(
                joined.withColumns(
                    {"old": F.when(is_changed, old), "new": F.when(is_changed, new)}
                )
            )
            _require_unique_keys(diff)
            changes = diff.where(new.isNotNull())
            # Materialise: replace() reads these rows three times and plans its joins by their size.
            closed_versions = materialise(
                diff.where(old.isNotNull())
                .select(closed_row.alias("old"))
                .select("old.*")
            )
            new_versions = changes.select(
                "new.*", *(col.alias(name) for name, col in version_cols.items())
            )
            versions = closed_versions.unionByName(
                new_versions, allowMissingColumns=True
            )
            self.table.replace(
                closed_versions.select("primary_key", "version"), versions, load_id
            )


def _require_unique_keys(df: DataFrame) -> None:
    require_unique(df, ["primary_key"], "the keys of a load")
