"""Group size checks and repartitioning based on a per-task row limit."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_ROWS_SETTING = "spark.linkflow.maxGroupRowsPerTask"
DEFAULT_TASK_ROWS = 250_000

# Target size of a range partition as a fraction of the row limit, leaving room for its last group.
_RANGE_SHARE = 0.25
# Target fraction for hash partitioning, leaving room for partitions that are larger than average.
_HASH_SHARE = 0.5


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may sort or hold."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def fits_in_task(spark: SparkSession, rows: int | None) -> bool:
    """Return whether the row count is known and small enough to skip group size checks."""
    return rows is not None and rows <= task_rows(spark)


def find_oversized_groups(
    rows: DataFrame, group_cols: Sequence[str], factor: int = 1
) -> DataFrame:
    """Return the groups that exceed ``factor`` times the per-task row limit and must be split."""
    group_sizes = rows.groupBy(*group_cols).agg(F.count("*").alias("_rows"))
    return group_sizes.where(
        F.col("_rows") > factor * task_rows(rows.sparkSession)
    ).drop("_rows")


def count_rows_by_group_size(
    rows: DataFrame, group_cols: Sequence[str]
) -> tuple[int, int]:
    """Return the total row counts of groups that fit in a task and of oversized groups."""
    group_sizes = rows.groupBy(*group_cols).agg(F.count("*").alias("_rows"))
    within_limit = F.col("_rows") <= task_rows(rows.sparkSession)
    small_count, oversized_count = group_sizes.agg(
        *(F.sum(F.when(cond, F.col("_rows"))) for cond in (within_limit, ~within_limit))
    ).first()
    return small_count or 0, oversized_count or 0


def in_enough_tasks(
    rows: DataFrame, keys: Sequence[str], at_most: int | None
) -> DataFrame:
    """Hash-partition many small groups into enough partitions for ``at_most`` rows, if given."""
    spark = rows.sparkSession
    if at_most is None or fits_in_task(spark, at_most):
        return rows
    num_partitions = ceil(at_most / (_HASH_SHARE * task_rows(spark)))
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_by_group(
    rows: DataFrame, group_cols: Sequence[str], at_most: int | None
) -> DataFrame:
    """Repartition groups that each fit in a task into enough partitions for ``at_most`` rows.

    With a fixed partition count, partitions would grow with the table, and hash partitioning can
    put many large groups together. A range partition exceeds its target size by about one group at
    most. Range partitioning reads ``rows`` twice.
    """
    spark = rows.sparkSession
    row_count = rows.count() if at_most is None else at_most
    if fits_in_task(spark, row_count):
        return rows.repartition(*group_cols)
    num_partitions = ceil(row_count / (_RANGE_SHARE * task_rows(spark)))
    return rows.repartitionByRange(
        max(num_partitions, spark.sparkContext.defaultParallelism), *group_cols
    )
