"""A salted many-to-many join that is partitioned by output size.

Adaptive query execution splits partitions by input size, so it cannot detect that a few thousand
rows on each side of one join key produce millions of output rows.
"""

from collections.abc import Sequence
from functools import partial
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.operators.joins import null_safe_join, union_by_name
from linkflow.operators.sizes import in_enough_tasks, task_rows
from linkflow.runtime import materialise

# Cap on the partition count. Above it, several tiles (salt pairs) share a task.
_MAX_TASKS = 20_000


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Inner-join on ``keys``, salting any key that produces too many rows for one task.

    Both sides are counted per key. Each row of a hot key gets a hash-based salt and is replicated
    across the other side's salts, so each pair of salts (a tile) is joined independently.

    ``at_most`` is an upper bound on the combined row count of both sides, and determines the number
    of partitions for the count and the join. It suits inputs with few rows per key, since rows are
    then counted after the shuffle instead of before it.
    """
    keys, row_limit = list(keys), task_rows(left.sparkSession)
    repartition = partial(in_enough_tasks, keys=keys, at_most=at_most)
    tagged_keys = union_by_name(
        [left.select(*keys, F.lit(1).alias("_left")), right.select(*keys)]
    )
    left_count = F.count("_left")
    right_count = F.count("*") - F.count("_left")
    hot_keys = (
        repartition(tagged_keys.dropna(subset=keys))
        .groupBy(*keys)
        .agg(
            F.ceil(left_count / isqrt(row_limit)).alias("_rows"),
            F.ceil(right_count / isqrt(row_limit)).alias("_columns"),
            (left_count.cast("double") * right_count).alias("_pairs"),
        )
        .where(F.col("_pairs") > row_limit)
    )
    if hot_keys.isEmpty():
        return repartition(left).join(repartition(right), keys)

    hot_keys = materialise(hot_keys)
    num_partitions = min(
        hot_keys.agg(F.sum(F.col("_rows") * F.col("_columns"))).first()[0], _MAX_TASKS
    )
    salted_keys = [*keys, "_row", "_column"]

    def salt_hot_keys(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.col(f"{salt_col}s")).alias(salt_col)
        other_salts = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)
        ).alias(other_salt_col)
        salted = null_safe_join(df, hot_keys, keys, "inner").select(
            *df.columns, salt, other_salts
        )
        return salted.repartition(num_partitions, *salted_keys)

    unsalted_left, unsalted_right = (
        repartition(null_safe_join(df, hot_keys, keys, "left_anti"))
        for df in (left, right)
    )
    salted_left = salt_hot_keys(left, "_row", "_column")
    salted_right = salt_hot_keys(right, "_column", "_row")
    salted_result = salted_left.join(salted_right.hint("merge"), salted_keys)
    return unsalted_left.join(unsalted_right, keys).unionByName(
        salted_result.drop("_row", "_column")
    )
