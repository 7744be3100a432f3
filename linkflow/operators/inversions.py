"""Per-point inversion counting without enumerating pairs.

Within a group, a task counts inversions by sorting once per bit of the points' ranks. A group too
large for one task is partitioned into strips along both axes. Each inverted pair then lies in the
same x strip, or else in the same y strip, or else in grid cells that share neither, in which case
it is counted from the cell totals.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkflow.operators.joins import null_safe_join, union_by_name
from linkflow.operators.ranking import with_row_number
from linkflow.operators.sizes import find_oversized_groups, task_rows
from linkflow.runtime import materialise, register_pickle_by_value

register_pickle_by_value(__name__)


def _sum_preceding_inversion_weights(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each point, sum the weights of the points with a smaller x and a greater y."""
    x_order = np.lexsort([y, x])
    y_rank = np.unique(y, return_inverse=True)[1]
    sums = np.zeros_like(weights)
    for bit in range(int(y_rank.max()).bit_length()):
        # When two ranks first differ at this bit, the one with the bit set is greater.
        order = x_order[np.argsort(y_rank[x_order] >> bit + 1, kind="stable")]
        prefix = y_rank[order] >> bit + 1
        is_set = y_rank[order, None] >> bit & 1
        preceding_sums = (
            np.cumsum(weights[order] * is_set, axis=0) - weights[order] * is_set
        )
        sums[order] += (
            preceding_sums - preceding_sums[np.searchsorted(prefix, prefix)]
        ) * (1 - is_set)
    return sums


def _sum_column_names(weight_cols: Sequence[str]) -> list[str]:
    return [
        f"{name}_{suffix}" for suffix in ("before", "after") for name in weight_cols
    ]


def _count_inversions_within_groups(
    points: DataFrame,
    group_cols: Sequence[str],
    x_col: str,
    y_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    def count_group_inversions(table: pa.Table) -> pa.Table:
        xs = table[x_col].to_numpy()
        ys = table[y_col].to_numpy()
        weights = np.column_stack([table[name].to_numpy() for name in weight_cols])
        sums = np.hstack(
            [
                _sum_preceding_inversion_weights(xs, ys, weights),
                _sum_preceding_inversion_weights(-xs, -ys, weights),
            ]
        )
        return pa.table(
            [*table.columns, *sums.T.copy()],
            [*table.column_names, *_sum_column_names(weight_cols)],
        )

    schema = points.withColumns(
        dict.fromkeys(_sum_column_names(weight_cols), F.lit(None).cast("bigint"))
    ).schema
    return points.groupBy(*group_cols).applyInArrow(
        count_group_inversions, schema.toNullable()
    )


def _count_inversions_between_cells(
    points: DataFrame, keys: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Add to each point the weight sums of the grid cells fully inverted relative to its cell."""
    cell_keys = [*keys, "x_strip", "y_strip"]
    strip_ids = F.explode(F.sequence(F.lit(0), "last"))
    grid = points.groupBy(*keys).agg(F.max("x_strip").alias("last"))
    grid = grid.withColumn("x_strip", strip_ids).withColumn("y_strip", strip_ids)
    sum_to_weight = dict(
        zip(_sum_column_names(weight_cols), [*weight_cols, *weight_cols], strict=True)
    )
    cells = (
        union_by_name([grid, points])
        .groupBy(*cell_keys)
        .agg(*(F.sum(sum_to_weight[c]).alias(c) for c in sum_to_weight))
    )

    asc, desc = F.asc, F.desc
    scans = [("y_strip", "x_strip", asc, desc), ("x_strip", "y_strip", desc, asc)]
    for partition_col, order_col, before_order, after_order in scans:
        preceding_window = Window.partitionBy(*keys, partition_col).rowsBetween(
            Window.unboundedPreceding, -1
        )
        sort_orders = {
            name: (before_order if name.endswith("_before") else after_order)(order_col)
            for name in sum_to_weight
        }
        cells = cells.withColumns(
            {
                c: F.sum(c).over(preceding_window.orderBy(sort_orders[c]))
                for c in sum_to_weight
            }
        )
    return null_safe_join(points, cells, cell_keys)


def count_inversions(
    points: DataFrame,
    keys: Sequence[str],
    x_col: str,
    y_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Return the keys and coordinates of distinct points, with two sums per bigint weight ``w``.

    Within each key, ``w_before`` sums over the points with a smaller x and a greater y, and
    ``w_after`` over those with a greater x and a smaller y. Ties do not count as inversions.
    """
    points = materialise(points)
    point_keys = [*keys, x_col, y_col]
    if find_oversized_groups(points, keys).isEmpty():
        return _count_inversions_within_groups(
            points, keys, x_col, y_col, weight_cols
        ).select(*point_keys, *_sum_column_names(weight_cols))

    strip_size = task_rows(points.sparkSession)
    # Break ties on each axis by the other axis, so that tied points never form an inversion.
    for rank_col, order_cols in (
        ("x_rank", [x_col, y_col]),
        ("y_rank", [y_col, x_col]),
    ):
        points = materialise(with_row_number(points, keys, order_cols, rank_col))
    points = points.withColumns(
        {
            f"{axis}_strip": F.expr(f"({axis}_rank - 1) DIV {strip_size}")
            for axis in "xy"
        }
    )
    partial_sums = [
        _count_inversions_within_groups(
            points, [*keys, "x_strip"], "x_rank", "y_rank", weight_cols
        ),
        _count_inversions_within_groups(
            points, [*keys, "y_strip"], "x_strip", "y_rank", weight_cols
        ),
        _count_inversions_between_cells(points, keys, weight_cols),
    ]
    return (
        union_by_name(partial_sums)
        .groupBy(*point_keys)
        .agg(*(F.sum(name).alias(name) for name in _sum_column_names(weight_cols)))
    )
