"""Join helpers with explicit handling of null keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``left`` and ``right`` on shared key columns using null-safe equality.

    This is also the safe way to join an aggregate back to its source rows. A plain join would reuse
    the aggregate's partitioning, which prevents adaptive query execution from splitting a hot key.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def left_join_skip_nulls(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join on ``key``; left rows with a null key are kept unmatched and bypass the shuffle."""
    joined = left.where(F.isnotnull(key)).join(right, key, "left")
    return union_by_name([left.where(F.isnull(key)), joined])


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with no key match in ``right``. Unlike ``NOT IN``, a null excludes only nulls."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with at least one null-safe key match in ``right``."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (matched, unmatched) rows by joining on all columns of ``keys``."""
    key_cols = keys.columns
    return null_safe_join(df, keys, key_cols, "left_semi"), null_safe_join(
        df, keys, key_cols, "left_anti"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
