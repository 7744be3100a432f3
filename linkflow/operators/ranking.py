"""Top-N selection and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkflow.operators.joins import null_safe_join, split_by_keys
from linkflow.operators.sizes import fits_in_task, find_oversized_groups
from linkflow.runtime import materialise


def best_per(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by ``order_cols``, using map-side partial aggregation."""
    sort_cols = [
        name
        for name in dict.fromkeys([*order_cols, *df.columns])
        if name not in group_cols
    ]
    first_rows = df.groupBy(*group_cols).agg(F.min(F.struct(*sort_cols)).alias("_best"))
    return first_rows.select(*group_cols, "_best.*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``position``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit in
    every task before the shuffle, so a large group is never sorted in a single task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("position", row_number).where(F.col("position") <= n)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str = "position",
    size: str | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group and, if ``size`` names a column, the group's row count.

    Tied rows get consecutive numbers. ``df`` is read more than once, unless the row count bound
    ``at_most`` shows that it fits in a single task.
    """

    def number_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_cols)
        numbered = df.withColumn(
            output_col, F.row_number().over(window.orderBy(*order_cols)).cast("bigint")
        )
        return (
            numbered.withColumn(size, F.count("*").over(window)) if size else numbered
        )

    def number_by_ranges(df: DataFrame) -> DataFrame:
        numbered = with_row_number_by_ranges(df, group_cols, order_cols, output_col)
        if size:
            return null_safe_join(
                numbered,
                df.groupBy(*group_cols).agg(F.count("*").alias(size)),
                group_cols,
            )
        return numbered

    oversized_groups = find_oversized_groups(df, group_cols)
    if fits_in_task(df.sparkSession, at_most) or oversized_groups.isEmpty():
        return number_with_window(df)
    oversized_df, small_df = split_by_keys(df, materialise(oversized_groups))
    return number_with_window(small_df).unionByName(number_by_ranges(oversized_df))


def with_row_number_by_ranges(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, without having to sort a whole group in one task.

    Rows are evenly range-partitioned and numbered within each partition. If a group spans several
    partitions, its row numbers are offset by its row count in the preceding ones.
    """
    # The source partition id is the last sort key, to spread identical rows in a retry-stable way.
    partitioned = materialise(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*group_cols, *order_cols, "_source")
        .select(*df.columns, F.spark_partition_id().alias("_range"))
    )
    range_keys = [*group_cols, "_range"]
    range_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.count("*").alias("_rows"))
        .select(*range_keys, F.sum("_rows").over(preceding_window).alias("_offset"))
        .where(F.col("_offset").isNotNull())
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(*order_cols)
    )
    # At most one offset per partition: only its first group can continue from an earlier one.
    return null_safe_join(partitioned, F.broadcast(offsets), range_keys).select(
        *df.columns,
        (F.coalesce("_offset", F.lit(0)) + local_row_number).alias(output_col)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``n``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > 1)
