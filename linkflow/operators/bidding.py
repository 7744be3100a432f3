"""Greedy one-to-one matching by time, repeated in rounds until no more matches are possible.

In each round, every left event bids for its nearest right id, each right id is assigned to its
nearest bidder, and matched events are removed. Dense timelines need many rounds, so the rounds run
inside tasks, on bounded-size pieces that exchange their best bids for the right ids they share.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.functions.times import floor_to
from linkflow.operators.joins import null_safe_join, union_by_name
from linkflow.operators.pieces import LEFT, RIGHT, Pieces, as_points
from linkflow.operators.ranking import best_per
from linkflow.operators.sizes import find_oversized_groups
from linkflow.operators.timeline import AT, find_nearest_per_instant
from linkflow.runtime import (
    counting,
    materialise,
    create_scratch_folder,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# The columns that rank bids, in order of precedence. Results add the target id and a win flag.
_BID_COLUMNS = ("round_no", "gap_us", "left_id")
_RESULT_SCHEMA = "round_no int, gap_us bigint, left_id bigint, right_id bigint, won int"

# A piece also includes right events just outside its boundaries, up to this multiple of its size.
_MAX_GROWTH_FACTOR = 8


class _DoublyLinkedList:
    """A doubly linked list of integers, with -1 as the sentinel at both ends."""

    def __init__(self, nodes: Sequence[int]) -> None:
        self.after = dict(pairwise([-1, *nodes, -1]))
        self.before = {
            next_node: prev_node for prev_node, next_node in self.after.items()
        }

    def unlink(self, node: int) -> tuple[int, int]:
        prev_node = self.before[node]
        next_node = self.after[node]
        self.after[prev_node], self.before[next_node] = next_node, prev_node
        return prev_node, next_node


class _EventQueues:
    """The events of a piece, in time order, with one queue of ids per timestamp and side.

    Only the head of a queue can be matched. Only a left queue adjacent to a right queue can win,
    because any other left queue bids for the same id as an adjacent one, with a larger gap.
    """

    def __init__(self, points: pa.Table) -> None:
        timestamps = points[AT].to_numpy()
        sides = points["side"].to_numpy()
        starts = np.flatnonzero(
            np.append(True, (np.diff(timestamps) != 0) | (np.diff(sides) != 0))
        )
        right_queues = np.flatnonzero(sides[starts] == RIGHT).tolist()
        self.ids = points["id"].to_numpy().tolist()
        self.at = timestamps[starts].tolist()
        self.side = [*sides[starts].tolist(), None]
        self.head = starts.tolist()
        self.end = [*starts[1:].tolist(), len(timestamps)]
        self.all = _DoublyLinkedList(range(len(starts)))
        self.rights = _DoublyLinkedList(right_queues)
        self.holders = defaultdict(list)
        for queue in right_queues:
            for right_id in self.ids[self.head[queue] : self.end[queue]]:
                self.holders[right_id].append(queue)
        self.bidders = set(np.flatnonzero(sides[starts] == LEFT).tolist())

    def first(self, queue: int) -> int:
        return self.ids[self.head[queue]]

    def nearest(self, queue: int) -> tuple[int, int] | None:
        """Return (gap, id) of the nearest right event, or None if no right queue is adjacent."""
        prev_queue = self.all.before[queue]
        next_queue = self.all.after[queue]
        if self.side[prev_queue] == RIGHT:
            candidates = (prev_queue, self.rights.after[prev_queue])
        elif self.side[next_queue] == RIGHT:
            candidates = (self.rights.before[next_queue], next_queue)
        else:
            return None
        return min(
            (abs(self.at[q] - self.at[queue]), self.first(q))
            for q in candidates
            if q >= 0
        )

    def _close(self, queue: int) -> None:
        if self.side[queue] == RIGHT:
            self.rights.unlink(queue)
        self.bidders.discard(queue)
        self.bidders.update(
            neighbour
            for neighbour in self.all.unlink(queue)
            if self.side[neighbour] == LEFT
        )

    def remove_left(self, queue: int) -> None:
        self.head[queue] += 1
        if self.head[queue] == self.end[queue]:
            self._close(queue)

    def remove_right(self, right_id: int) -> None:
        for queue in self.holders.pop(right_id, ()):
            while (
                self.head[queue] < self.end[queue]
                and self.first(queue) not in self.holders
            ):
                self.head[queue] += 1
            if self.head[queue] == self.end[queue]:
                self._close(queue)


def _compute_piece_bids(
    window_us: int, points: pa.Table, rivals: pa.Table | None
) -> pa.Table:
    """Return the best bid for each right id among the left events of one piece.

    Runs in linear time, because every id that receives a bid has few bidders and is then removed.
    """
    rival_bids_by_round = defaultdict(dict)
    for rival in rivals.to_pylist() if rivals else ():
        rival_bids_by_round[rival["round_no"]][rival["right_id"]] = (
            rival["gap_us"],
            rival["left_id"],
        )

    queues = _EventQueues(points)
    results = []
    round_no = 0
    while queues.bidders:
        round_no += 1
        best_bids = {}
        rival_bids = rival_bids_by_round.pop(round_no, {})
        for queue in list(queues.bidders):
            gap, right_id = queues.nearest(queue) or (window_us + 1, None)
            if gap > window_us:
                queues.bidders.discard(queue)
            else:
                bid = (gap, queues.first(queue), queue)
                best_bids[right_id] = min(bid, best_bids.get(right_id, bid))
        # Copy the set to compact it; otherwise iteration stays as slow as at its peak size.
        queues.bidders = set(queues.bidders)
        for right_id, (gap, left_id, queue) in best_bids.items():
            won = right_id not in rival_bids or (gap, left_id) < rival_bids[right_id]
            results.append((round_no, gap, left_id, right_id, won))
            if won:
                queues.remove_left(queue)
        for right_id in (*best_bids, *rival_bids):
            queues.remove_right(right_id)
    columns = np.array(results, np.int64).reshape(-1, 5).T.copy()
    return pa.table(list(columns), names=[*_BID_COLUMNS, "right_id", "won"])


def _compute_shared_bids(
    window_us: int, points: pa.Table, rivals: pa.Table | None
) -> pa.Table:
    """Return a piece's bids for the right ids it shares with other pieces."""
    bids = _compute_piece_bids(window_us, points, rivals)
    return bids.filter(
        pc.is_in(bids["right_id"], points.filter(points["shared"])["id"])
    )


def _with_candidate_right_events(pieces: Pieces, window_us: int) -> DataFrame:
    """Return each piece's left events, plus every right event they might bid for."""
    keys, bucket_us = pieces.keys, max(window_us, 1)
    left, right = (pieces.points.where(F.col("side") == side) for side in (LEFT, RIGHT))
    bucket = floor_to(AT, bucket_us)
    nearby_buckets = F.explode(
        F.array(bucket - bucket_us, bucket, bucket + bucket_us)
    ).alias("cell")
    piece_buckets = left.select(*keys, "piece", nearby_buckets).distinct()
    candidates = null_safe_join(
        right.drop("piece").withColumn("cell", bucket),
        piece_buckets,
        [*keys, "cell"],
        "inner",
    )
    shared_flags = candidates.groupBy(*keys, "id").agg(
        (F.min("piece") < F.max("piece")).alias("shared")
    )
    return union_by_name(
        [
            left,
            null_safe_join(
                candidates.drop("cell"), shared_flags.where("shared"), [*keys, "id"]
            ),
        ]
    )


def _match_distributed(
    points: DataFrame, keys: Sequence[str], window_us: int
) -> DataFrame:
    """Run the same matching with one Spark job per round, for data too dense to fit in a task."""
    spark, unmatched = points.sparkSession, points
    matches_path = create_scratch_folder(spark, "matches")
    for round_no in count(1):
        left, right = (unmatched.where(F.col("side") == side) for side in (LEFT, RIGHT))
        bids = find_nearest_per_instant(left, right, keys, window_us, ("id", "id"))
        bids = bids.select(*keys, "left_id", "right_id", "gap_us")
        winning_bids = best_per(bids, [*keys, "right_id"], ["gap_us", "left_id"])
        winning_bids = winning_bids.withColumn("round_no", F.lit(round_no))
        _, match_count = counting(
            lambda df: df.write.mode("append").parquet(matches_path), winning_bids
        )
        matched = spark.read.schema(winning_bids.schema).parquet(matches_path)
        if not match_count:
            return matched
        stacked_ids = F.stack(
            F.lit(2), F.lit(LEFT), "left_id", F.lit(RIGHT), "right_id"
        )
        matched_ids = matched.select(*keys, stacked_ids.alias("side", "id"))
        unmatched = null_safe_join(
            points, matched_ids, matched_ids.columns, "left_anti"
        )


def match_by_bidding(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    window_us: int,
    id_cols: tuple[str, str],
) -> DataFrame:
    """Return matched pairs with their keys, both ids, ``gap_us`` and the ``round_no`` of the match.

    Ids are bigints, and a right id may be on several rows. Ties go to the smaller id on both sides.
    """
    points = as_points(
        left, right.select(*keys, AT, id_cols[1]).distinct(), keys, id_cols
    )
    pieces = Pieces.cut(points, keys)
    candidate_points, has_oversized_piece = pieces.points, False
    if pieces.split:
        candidate_points = materialise(_with_candidate_right_events(pieces, window_us))
        has_oversized_piece = not find_oversized_groups(
            candidate_points, [*keys, "piece"], _MAX_GROWTH_FACTOR
        ).isEmpty()

    def route_bids(bids: DataFrame) -> DataFrame:
        join_keys = [*keys, "right_id"]
        best_bids = best_per(
            bids.drop("won"), join_keys, _BID_COLUMNS
        ).withColumnRenamed("piece", "owner")
        shared_events = candidate_points.where("shared")
        recipients = shared_events.select(
            *keys, "piece", F.col("id").alias("right_id")
        ).distinct()
        return (
            null_safe_join(recipients, best_bids, join_keys, "inner")
            .where("piece <> owner")
            .drop("owner")
        )

    if has_oversized_piece:
        matched = _match_distributed(pieces.points, keys, window_us)
    else:
        pieces = replace(pieces, points=candidate_points)
        rivals = pieces.exchange(
            partial(_compute_shared_bids, window_us), _RESULT_SCHEMA, route_bids
        )
        matched = pieces.solve(
            partial(_compute_piece_bids, window_us), _RESULT_SCHEMA, rivals
        ).where("won = 1")
    renamed = matched.withColumnsRenamed(
        {"left_id": id_cols[0], "right_id": id_cols[1]}
    )
    return renamed.select(*keys, *id_cols, "gap_us", "round_no")
