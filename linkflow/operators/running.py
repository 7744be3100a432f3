"""Running aggregates over a key's full history, without sorting that history in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkflow.functions.times import HOUR_US, floor_to
from linkflow.operators.joins import null_safe_join, union_by_name
from linkflow.operators.timeline import AT

Aggregate = Callable[[str], Column]

_SLICE_US = 6 * HOUR_US


def compute_running_aggregates(
    events: DataFrame,
    keys: Sequence[str],
    before: Mapping[str, Aggregate],
    after: Mapping[str, Aggregate] | None = None,
    slice_width: int = _SLICE_US,
) -> DataFrame:
    """Return one row per key and timestamp (``at_us``), with running aggregates.

    ``before`` and ``after`` map columns to ``F.sum``, ``F.min`` or ``F.max``. In the output, column
    ``c`` holds the aggregate at that timestamp, and ``c_before`` or ``c_after`` holds the aggregate
    over all strictly earlier or later timestamps, or null if there are none.

    Each time slice (a few hours by default) is scanned independently, seeded with a carry-over row
    that holds the aggregate of all preceding or following slices.
    """
    after = after or {}
    agg_exprs = [
        agg_fn(name).alias(name) for name, agg_fn in {**before, **after}.items()
    ]

    def build_window_exprs(
        partition_cols: Sequence[str], order_col: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        asc_window = window.orderBy(F.asc_nulls_first(order_col))
        desc_window = window.orderBy(F.desc_nulls_first(order_col))
        return {
            **{name: agg_fn(name).over(asc_window) for name, agg_fn in before.items()},
            **{name: agg_fn(name).over(desc_window) for name, agg_fn in after.items()},
        }

    has_timestamp = F.col(AT).isNotNull()
    per_timestamp = events.where(has_timestamp).groupBy(*keys, AT).agg(*agg_exprs)
    per_timestamp = per_timestamp.withColumn("slice", floor_to(AT, slice_width))
    carry_over = (
        per_timestamp.groupBy(*keys, "slice")
        .agg(*agg_exprs)
        .withColumns(build_window_exprs(keys, "slice"))
    )
    running_exprs = {
        f"{name}_{'before' if name in before else 'after'}": expr
        for name, expr in build_window_exprs(["slice", *keys], AT).items()
    }
    return (
        union_by_name([per_timestamp, carry_over])
        .withColumns(running_exprs)
        .where(has_timestamp)
        .drop("slice")
    )


def with_running_totals(
    df: DataFrame, deltas: DataFrame, keys: Sequence[str], slice_width: int = _SLICE_US
) -> DataFrame:
    """Add the cumulative sum of each ``deltas`` value column, up to and including each row's time.

    With +1 at each interval's start and -1 at its end, this counts the intervals that are active at
    that timestamp.
    """
    join_keys = [AT, *keys]
    value_cols = [name for name in deltas.columns if name not in join_keys]
    events = union_by_name([deltas, df.select(*join_keys)])
    running_sums = compute_running_aggregates(
        events, keys, dict.fromkeys(value_cols, F.sum), slice_width=slice_width
    )
    total_exprs = [
        f"nvl({name}_before, 0) + nvl({name}, 0) AS {name}" for name in value_cols
    ]
    return null_safe_join(
        df, running_sums.selectExpr(*join_keys, *total_exprs), join_keys
    )
