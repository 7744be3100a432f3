"""Nearest-event lookups and event counts within a time window, without a range join.

A range join on key and time distance is quadratic in the number of events per key. Instead, both
sides are aggregated to one row per key and timestamp, and window functions inspect the adjacent
timestamps. The data is partitioned into time slices a few windows wide, so a task sorts at most
the distinct timestamps of one slice, however many rows share a key or a timestamp.

Both inputs store their timestamp in ``at_us``, in microseconds; rows where it is null are ignored.
"""

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linkflow.functions.times import DAY_S, SECOND_US, floor_to
from linkflow.operators.joins import null_safe_join, union_by_name
from linkflow.operators.tiles import salted_join

AT = "at_us"

Side = Literal["left", "right"]

_WINDOWS_PER_SLICE = 4
_DAY_US = DAY_S * SECOND_US
_MAX_DAY_RANGES = 32


def _explode_to_slices(df: DataFrame, width: int, margin: int) -> DataFrame:
    """Emit each row once for every ``slice`` within ``margin`` of its timestamp."""
    first = floor_to(f"{AT} - {margin}", width)
    last = floor_to(f"{AT} + {margin}", width)
    # explode drops rows with a null timestamp. An explicit filter would evaluate it twice.
    return df.withColumn("slice", F.explode(F.sequence(first, last, F.lit(width))))


def _slice_width(window_us: int) -> int:
    return max(_WINDOWS_PER_SLICE * window_us, 1)


def near_days_filter(df: DataFrame, distance_us: int) -> Column:
    """Build a Parquet pushdown filter for events within ``distance_us`` of any day in ``df``.

    Each run of consecutive days gets its own range, so an outlier adds only its own day. If there
    are more than ``_MAX_DAY_RANGES`` ranges, those separated by the smallest gaps are merged.
    """
    days = df.select(floor_to(AT, _DAY_US)).dropna().distinct().collect()
    days = sorted(day for (day,) in days)
    if not days:
        return F.lit(False)
    gaps = [
        (end - start, start, end)
        for start, end in pairwise(days)
        if end - start > _DAY_US
    ]
    largest_gaps = sorted(bounds for _, *bounds in nlargest(_MAX_DAY_RANGES - 1, gaps))
    boundaries = [
        days[0],
        *(day for bounds in largest_gaps for day in bounds),
        days[-1],
    ]
    return reduce(
        or_,
        (
            F.col(AT).between(first - distance_us, last + _DAY_US + distance_us)
            for first, last in zip(boundaries[::2], boundaries[1::2], strict=True)
        ),
    )


def sum_between(
    value: Column, window_spec: WindowSpec, start_us: int, end_us: int
) -> Column:
    """Sum ``value`` over the rows between two time offsets from the current row, inclusive.

    Uses the difference of two running sums because Spark recomputes a sliding frame for every row.
    """

    def running_sum(offset_us: int) -> Column:
        frame = window_spec.rangeBetween(Window.unboundedPreceding, offset_us)
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    return running_sum(end_us) - running_sum(start_us - 1)


class Timeline:
    """Two event tables aggregated by key and timestamp, with window expressions over the result.

    ``instants`` has the keys, ``slice`` and ``at_us``, plus each side's minimum id and row count
    at that timestamp: ``left_id``, ``left_rows``, ``right_id`` and ``right_rows``.
    Right events are replicated to adjacent slices within the window. ``both_ways`` also
    replicates left events, which is required for right-to-left lookups.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        window_us: int,
        ids: tuple[str, str] = (AT, AT),
        both_ways: bool = False,
    ) -> None:
        width = _slice_width(window_us)
        group_cols = [*keys, "slice", AT]
        left = _explode_to_slices(left, width, window_us if both_ways else 0)
        right = _explode_to_slices(right, width, window_us)
        events = union_by_name(
            [
                left.select(*group_cols, F.col(ids[0]).alias("left_id")),
                right.select(*group_cols, F.col(ids[1]).alias("right_id")),
            ]
        )
        self.instants = events.groupBy(*group_cols).agg(
            F.min("left_id").alias("left_id"),
            F.count("left_id").alias("left_rows"),
            F.min("right_id").alias("right_id"),
            F.count("right_id").alias("right_rows"),
        )
        self.in_order = Window.partitionBy("slice", *keys).orderBy(AT)
        self.in_own_slice = F.col("slice") == floor_to(AT, width)

    def neighbour(self, side: Side, offset: int) -> Column:
        """Return a struct (``at_us``, ``id``, ``rows``) for a side's ``offset``-th next timestamp.

        A negative offset looks back and 0 selects the current timestamp. Null if there is none.
        """
        event = f"IF({side}_rows > 0, struct({AT}, {side}_id AS id, {side}_rows AS rows), NULL)"
        if offset == 0:
            return F.expr(event)
        window_func = "lead" if offset > 0 else "lag"
        return F.expr(f"{window_func}({event}, {abs(offset)}) IGNORE NULLS").over(
            self.in_order
        )

    def rows_between(self, side: Side, start_us: int, end_us: int) -> Column:
        """Count a side's rows between two offsets from the current timestamp, inclusive."""
        return sum_between(F.col(f"{side}_rows"), self.in_order, start_us, end_us)


def find_nearest_per_instant(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    window_us: int,
    ids: tuple[str, str],
) -> DataFrame:
    """Find the nearest right row within the window for each key and timestamp in ``left``.

    Returns the keys and ``at_us``; ``left_id``, the minimum left id at that timestamp; ``right_id``
    and ``gap_us`` of the nearest right row, with ties broken by smallest id; and ``candidates``,
    the number of right rows in the window. Key matching is null-safe and the window is inclusive.
    """
    timeline = Timeline(left, right, keys, window_us, ids)
    offsets = {"before": -1, "here": 0, "after": 1}
    with_neighbours = timeline.instants.withColumns(
        {
            **{
                name: timeline.neighbour("right", offset)
                for name, offset in offsets.items()
            },
            "candidates": timeline.rows_between("right", -window_us, window_us),
        }
    )

    def build_candidate(name: str) -> Column:
        gap = f"abs({name}.{AT} - {AT})"
        return F.expr(
            f"IF({gap} <= {window_us}, struct({gap} gap_us, {name}.id right_id), NULL)"
        )

    return (
        with_neighbours.withColumn("best", F.least(*map(build_candidate, offsets)))
        .where("left_rows > 0 AND best IS NOT NULL")
        .select(*keys, AT, "left_id", "best.right_id", "best.gap_us", "candidates")
    )


def nearest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    window_us: int,
    right_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join each left row to its nearest right row, adding ``right_id``, ``gap_us``, ``candidates``.

    ``how`` is the join type: ``left`` also keeps unmatched rows, and ``left_anti`` returns only
    unmatched rows.
    """
    matches = find_nearest_per_instant(left, right, keys, window_us, (AT, right_id))
    return null_safe_join(
        left, matches.drop("left_id"), [AT, *keys], how
    ).withColumnRenamed("right_id", right_id)


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    window_us: int,
    right_id: str,
    at_most: int | None = None,
) -> DataFrame:
    """Range join on equal non-null keys within the window, for results that need every pair.

    Adds ``right_id``, ``lag_us`` (right minus left) and ``gap_us`` to the left columns. The time
    slice is part of the join key, so distant rows are never compared, and skewed slices are salted.
    Both sides are read more than once. See ``salted_join`` for ``at_most``.
    """
    width = _slice_width(window_us)
    right_sliced = _explode_to_slices(right, width, 0).select(
        *keys, "slice", right_id, F.col(AT).alias("_other")
    )
    lag = F.col("_other") - F.col(AT)
    return (
        salted_join(
            _explode_to_slices(left, width, window_us),
            right_sliced,
            [*keys, "slice"],
            at_most,
        )
        .select(
            *left.columns, right_id, lag.alias("lag_us"), F.abs(lag).alias("gap_us")
        )
        .where(F.col("gap_us") <= window_us)
    )


def count_distinct_within(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    window_us: int,
    right_id: str,
) -> DataFrame:
    """Count the distinct right ids in each timestamped left row's window, as ``partners``.

    Each right row defines an interval of one window on either side, trimmed so that it does not
    overlap the previous interval of the same id. The distinct count is then the number of
    intervals that contain the left row's timestamp.
    """
    width = _slice_width(window_us)
    partition_cols = ["slice", *keys]
    event_time = F.col(AT)
    previous_time = F.lag(AT).over(
        Window.partitionBy(*partition_cols, right_id).orderBy(AT)
    )
    interval_deltas = (
        _explode_to_slices(right, width, window_us)
        .select(*partition_cols, right_id, AT)
        .distinct()
        .withColumn(
            "opens", F.greatest(event_time - window_us, previous_time + window_us + 1)
        )
        .select(
            *partition_cols,
            explode_interval_deltas(F.col("opens"), event_time + window_us + 1, "step"),
        )
    )
    left_sliced = _explode_to_slices(left, width, 0)
    active_intervals = F.sum("step").over(
        Window.partitionBy(*partition_cols).orderBy(AT)
    )
    counts = (
        union_by_name(
            [
                interval_deltas,
                left_sliced.select(*partition_cols, AT, F.lit(0).alias("step")),
            ]
        )
        .groupBy(*partition_cols, AT)
        .agg(F.sum("step").alias("step"))
        .select(*partition_cols, AT, active_intervals.alias("partners"))
    )
    return null_safe_join(left_sliced, counts, [*partition_cols, AT]).drop("slice")


def explode_interval_deltas(start_us: Column, end_us: Column, delta_col: str) -> Column:
    """Generate two rows per interval: ``delta_col`` is +1 at its start and -1 at its end."""
    deltas = F.array(
        F.struct(start_us.alias(AT), F.lit(1).alias(delta_col)),
        F.struct(end_us.alias(AT), F.lit(-1).alias(delta_col)),
    )
    return F.inline(deltas)


def find_connected_instants(
    left: DataFrame, right: DataFrame, keys: Sequence[str], window_us: int, left_id: str
) -> DataFrame:
    """Group the timestamps that are connected by left-right pairs within the window.

    Any row between the two rows of a pair is within the window of one of them, so connected
    components are contiguous in time. Returns the keys, ``at_us`` and ``hub``, the component's
    minimum left id. A timestamp near a slice boundary gets a ``hub`` from each slice, which
    connects the components across the boundary.
    """
    timeline = Timeline(left, right, keys, window_us, (left_id, AT), both_ways=True)

    def pair_spans_gap(earlier: Side, later: Side) -> Column:
        next_event = F.coalesce(
            timeline.neighbour(later, 0), timeline.neighbour(later, 1)
        )
        return next_event[AT] - timeline.neighbour(earlier, -1)[AT] <= window_us

    component_start = F.when(
        pair_spans_gap("left", "right") | pair_spans_gap("right", "left"), None
    ).otherwise(F.col(AT))
    by_component = Window.partitionBy("slice", *keys, "start")
    component_cols = {
        "hub": F.min("left_id").over(by_component),
        "tied": F.max("right_rows").over(by_component),
    }
    return (
        timeline.instants.withColumn("start", component_start)
        .withColumn("start", F.max("start").over(timeline.in_order))
        .withColumns(component_cols)
        .where("hub IS NOT NULL AND tied > 0")
        .select(*keys, AT, "hub")
    )
