"""Catalog views over Parquet files, which any SQL client can read without this library."""

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from linkflow.sources.filesystem import SharedPath, literally


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def create_or_replace_view(
    spark: SparkSession,
    view_name: str,
    columns: Mapping[str, str],
    files: Iterable[str],
) -> None:
    """Atomically create or update a catalog view over exactly the given files."""
    files_by_dir = defaultdict(list)
    for file in files:
        directory, _, file_name = file.rpartition("/")
        files_by_dir[directory].append(literally(file_name))

    def build_select(directory: str, file_names: list[str]) -> str:
        escaped_dir = literally(SharedPath(spark, directory).qualified())
        pattern = f"{escaped_dir}/{{{','.join(file_names)}}}"
        return f"SELECT {', '.join(map(_quote_identifier, columns))} FROM parquet.{_quote_identifier(pattern)}"

    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) {_quote_identifier(column)}"
        for column, dtype in columns.items()
    )
    selects = [build_select(*entry) for entry in files_by_dir.items()] or [
        f"SELECT {null_exprs} WHERE false"
    ]
    # Use ALTER because replacing a view drops it first, so a concurrent reader might not find it.
    command = "ALTER" if spark.catalog.tableExists(view_name) else "CREATE"
    quoted_name = ".".join(map(_quote_identifier, view_name.split(".")))
    spark.sql(f"{command} VIEW {quoted_name} AS {' UNION ALL '.join(selects)}")
