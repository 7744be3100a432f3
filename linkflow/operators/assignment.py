"""Optimal one-to-one matching of two event tables by time: most pairs, then smallest total gap.

In one dimension, no unmatched event lies between the two events of an optimal pair, since it could
replace one of them. In time order, the matched events therefore form blocks in which one side is
enqueued and the other consumes the queue in FIFO order until it is empty. Selecting the blocks is a
linear scan (Karp and Li, "Two special cases of the assignment problem", 1975). The time window only
bounds the queue length when an event is enqueued. Candidate pairs are never generated.
"""

import json
from collections import deque
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkflow.operators.joins import null_safe_join
from linkflow.operators.pieces import BACKWARD, LEFT, ONWARD, RIGHT, Pieces, as_points
from linkflow.operators.timeline import AT, Timeline
from linkflow.runtime import materialise, register_pickle_by_value

register_pickle_by_value(__name__)

# Reward per matched event. It exceeds any sum of gaps, so the number of pairs takes priority.
_MATCH_REWARD = 1 << 120


def _choose_blocks(
    points: pa.Table, queues: dict[int, deque]
) -> tuple[list[bool], list[list]]:
    """Scan forwards, flagging each point at which the optimal assignment so far closes a block.

    ``queues`` holds the score of every open block, per side. The scores are returned relative to
    the final best score, ready to initialise the next piece.
    """
    best_score = 0
    running_totals = {LEFT: 0, RIGHT: 0}
    closes_block = []
    columns = (points[name].to_numpy().tolist() for name in ("side", AT, "reach"))
    for side, timestamp, candidate_count in zip(*columns, strict=True):
        own_queue = queues[side]
        other_queue = queues[-side]
        own_queue.append(best_score - running_totals[side])
        while len(own_queue) > candidate_count:
            own_queue.popleft()
        running_totals[side] += _MATCH_REWARD + timestamp
        running_totals[-side] += _MATCH_REWARD - timestamp
        closing_score = (
            other_queue.pop() + running_totals[-side] if other_queue else best_score
        )
        closes_block.append(closing_score > best_score)
        best_score = max(best_score, closing_score)
    return closes_block, [
        [score + running_totals[side] - best_score for score in queues[side]]
        for side in queues
    ]


def _get_message_value(messages: pa.Table | None, column: str, default):
    values = (
        messages[column].drop_null()
        if messages and column in messages.column_names
        else []
    )
    return values[0].as_py() if len(values) else default


def _scan_forwards(
    points: pa.Table, messages: pa.Table | None
) -> tuple[list[bool], list[list]]:
    left_queue, right_queue = map(
        deque, json.loads(_get_message_value(messages, "queues", "[[], []]"))
    )
    return _choose_blocks(points, {LEFT: left_queue, RIGHT: right_queue})


def _backtrack(
    points: pa.Table, messages: pa.Table | None
) -> tuple[list[int], list[int], int]:
    """Backtrack through the selected blocks and return their point indices, offsets and surplus.

    The surplus is the running count of left events minus right events in those blocks.
    """
    closes_block, _ = _scan_forwards(points, messages)
    sides = points["side"].to_numpy().tolist()
    surplus = _get_message_value(messages, "surplus", 0)
    matched_indices, offsets = [], []
    for index in reversed(range(len(sides))):
        if surplus or closes_block[index]:
            matched_indices.append(index)
            offsets.append(surplus if sides[index] == LEFT else 0)
            surplus -= sides[index]
    return matched_indices, offsets, surplus


def _open_blocks_message(points: pa.Table, messages: pa.Table | None) -> pa.Table:
    """Build the message for the next piece: any blocks still open at the end of this one."""
    _, open_blocks = _scan_forwards(points, messages)
    return pa.table({"queues": [json.dumps(open_blocks)] if any(open_blocks) else []})


def _surplus_message(points: pa.Table, messages: pa.Table | None) -> pa.Table:
    """Build the message for the previous piece: any surplus of events that need an earlier match."""
    *_, surplus = _backtrack(points, messages)
    return pa.table({"surplus": [surplus] if surplus else []})


def _get_paired_events(points: pa.Table, messages: pa.Table | None) -> pa.Table:
    """Return the matched events with their ``pair`` number.

    Both events of a pair get the rank of the right event, counted over this piece's right events.
    """
    indices, offsets, _ = _backtrack(points, messages)
    indices = np.array(indices, dtype=np.int64)
    right_ranks = np.cumsum(points["side"].to_numpy() == RIGHT)
    paired = points.select(["side", "id", AT]).take(indices)
    return paired.append_column(
        "pair", pa.array(right_ranks[indices] + np.array(offsets, np.int64))
    )


def _with_candidate_counts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    window_us: int,
    id_columns: tuple[str, str],
) -> DataFrame:
    """Return each point with ``reach``, the count of later opposite-side points within the window."""
    timeline = Timeline(left, right, keys, window_us, both_ways=True)
    # On equal timestamps, the right side sorts first.
    counts = timeline.instants.withColumns(
        {
            "rights": timeline.rows_between("right", 1, window_us),
            "lefts": timeline.rows_between("left", 0, window_us),
        }
    )
    counts = counts.where(timeline.in_own_slice).select(*keys, AT, "rights", "lefts")
    points = as_points(left, right, keys, id_columns)
    candidate_count = F.when(F.col("side") == LEFT, F.col("rights")).otherwise(
        F.col("lefts")
    )
    return null_safe_join(points, counts, [*keys, AT]).select(
        *points.columns, candidate_count.alias("reach")
    )


def _route_to_neighbour(direction: int, reports: DataFrame) -> DataFrame:
    return reports.withColumn("piece", F.col("piece") + direction)


def find_optimal_assignment(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    window_us: int,
    id_columns: tuple[str, str],
) -> DataFrame:
    """Return one optimal assignment's pairs (keys, both ids, ``gap_us``). Ids must be unique bigints."""
    pieces = Pieces.cut(
        _with_candidate_counts(left, right, keys, window_us, id_columns), keys
    )
    messages = None
    for build_message, schema, direction in (
        (_open_blocks_message, "queues string", ONWARD),
        (_surplus_message, "surplus bigint", BACKWARD),
    ):
        route = partial(_route_to_neighbour, direction)
        messages = pieces.exchange(build_message, schema, route, direction, messages)
    schema = f"side int, id bigint, {AT} bigint, pair bigint"
    matched = materialise(pieces.solve(_get_paired_events, schema, messages))

    right_count = F.count_if(F.col("side") == RIGHT)
    piece_offset = (
        F.sum(right_count).over(Window.partitionBy(*keys).orderBy("piece"))
        - right_count
    )
    offsets = pieces.points.groupBy(*keys, "piece").agg(piece_offset.alias("offset"))

    def select_side(side: int, id_column: str) -> DataFrame:
        return null_safe_join(
            matched.where(F.col("side") == side), offsets, [*keys, "piece"]
        ).select(
            *keys,
            (F.col("pair") + F.col("offset")).alias("pair"),
            F.col("id").alias(id_column),
            F.col(AT).alias(f"{id_column}_at"),
        )

    gap = F.abs(F.col(f"{id_columns[0]}_at") - F.col(f"{id_columns[1]}_at"))
    pairs = null_safe_join(
        select_side(LEFT, id_columns[0]),
        select_side(RIGHT, id_columns[1]),
        [*keys, "pair"],
        "inner",
    )
    return pairs.select(*keys, *id_columns, gap.alias("gap_us"))
