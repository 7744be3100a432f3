"""Brute-force reference implementations of the linkage rules, and random test data generators."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import SparkSession

from linkflow import schema
from linkflow.functions.times import MINUTE_US, SECOND_US
from linkflow.linkage.pool import Pool
from tests.samples import create_df

NEAR_US = 1_800 * SECOND_US
DAY_US = 86_400 * SECOND_US


class Event(NamedTuple):
    """An arrival (``id`` is its row ID) or an attendance (``id`` is its encounter ID)."""

    hospital: str | None
    id: int
    call: str | None
    vehicle: str | None
    at_us: int | None
    by_service: bool = True

    @property
    def key(self) -> str:
        return f"{self.call or 'NA'} - {self.vehicle or 'NA'}"


class Pair(NamedTuple):
    """A candidate match. Sorting by the first three fields ranks pairs from best to worst."""

    gap_us: int
    encntr_id: int
    row_id: int
    arrival: Event
    attendance: Event

    @property
    def encounter(self) -> tuple:
        return self.arrival.hospital, self.encntr_id


def as_pool(
    spark: SparkSession, arrivals: Sequence[Event], attendances: Sequence[Event]
) -> Pool:
    def events_to_df(events: Sequence[Event], id_column: str):
        rows = [(*event, event.key) for event in events]
        columns = {"hospital_name": "string", id_column: "bigint", "call": "string"}
        columns |= {"vehicle": "string", "at_us": "bigint", "by_service": "boolean"}
        return create_df(spark, rows, **columns, primary_key="string")

    return Pool(
        events_to_df(arrivals, "row_id").drop("by_service"),
        events_to_df(attendances, "encntr_id"),
    )


def random_events(seed: int, sizes: Iterable[int]) -> tuple[list[Event], list[Event]]:
    """Generate arrivals and attendances for one hospital per size, with discrete times to force ties."""
    rng = random.Random(seed)
    arrivals = [Event(None, 0, "1", "A1", 0)]
    attendances = []
    for hospital_index, size in enumerate(sizes):
        max_steps = rng.choice([2, size, 3 * size])
        for _ in range(2 * size):
            at_us = 10 * MINUTE_US * rng.randint(-max_steps, max_steps) + rng.choice(
                [0] * 8 + [1, DAY_US]
            )
            event = Event(
                hospital=f"H{hospital_index}",
                id=rng.randint(-size, size),
                call=rng.choice([None, *map(str, range(size // 2 + 1))]),
                vehicle=rng.choice([None, "NA12", "A1", "A2", f"B{rng.randrange(99)}"]),
                at_us=at_us if rng.random() < 0.95 else None,
                by_service=rng.random() < 0.85,
            )
            if rng.random() < 0.5:
                arrivals.append(event._replace(id=len(arrivals)))
            else:
                attendances += [event] * rng.choice([1, 1, 1, 2])
    return arrivals, attendances


def all_pairs(
    arrivals: Iterable[Event], attendances: Sequence[Event], window_us: int
) -> list[Pair]:
    return [
        Pair(abs(a.at_us - b.at_us), b.id, a.id, a, b)
        for a in arrivals
        for b in attendances
        if a.hospital == b.hospital
        and None not in (a.hospital, a.at_us, b.at_us)
        and abs(a.at_us - b.at_us) <= window_us
    ]


def _best_per_group(
    pairs: Iterable[Pair], group_key: Callable[[Pair], object]
) -> list[Pair]:
    worst_first = sorted(pairs, key=lambda pair: pair[:3], reverse=True)
    return list({group_key(pair): pair for pair in worst_first}.values())


def _mutual_best_pairs(pairs: Iterable[Pair]) -> list[Pair]:
    return _best_per_group(
        _best_per_group(pairs, lambda pair: pair.row_id), lambda pair: pair.encounter
    )


def _exclude_matched(pairs: Iterable[Pair], matches: Sequence[Pair]) -> list[Pair]:
    matched_keys = {pair.row_id for pair in matches} | {
        pair.encounter for pair in matches
    }
    return [
        pair
        for pair in pairs
        if pair.row_id not in matched_keys and pair.encounter not in matched_keys
    ]


def cascade(
    arrivals: Sequence[Event], attendances: Sequence[Event], one_to_one: bool
) -> Counter:
    """Run the four tiers and count each (``row_id``, ``encntr_id``, ``match_type``, ``gap_us``) row."""
    key_counts = Counter((event.hospital, event.key) for event in attendances)

    def match_by_key(pairs):
        matching_pairs = (
            pair for pair in pairs if pair.arrival.key == pair.attendance.key
        )
        return [
            pair
            for pair in matching_pairs
            if "NA" in pair.arrival.key
            or key_counts[pair.arrival.hospital, pair.arrival.key] == 1
        ]

    def match_by_vehicle(pairs):
        matching_pairs = (
            pair for pair in pairs if pair.arrival.vehicle == pair.attendance.vehicle
        )
        return _best_per_group(matching_pairs, lambda pair: pair.row_id)

    def match_by_call(pairs):
        matching_pairs = (
            pair for pair in pairs if pair.arrival.call == pair.attendance.call
        )
        return _best_per_group(
            matching_pairs, lambda pair: (pair.arrival.hospital, pair.arrival.call)
        )

    def match_by_time(pairs):
        return _mutual_best_pairs(pair for pair in pairs if pair.attendance.by_service)

    tiers = {
        schema.BY_KEY: match_by_key,
        schema.BY_VEHICLE: match_by_vehicle,
        schema.BY_CALL: match_by_call,
        schema.BY_TIME: match_by_time,
    }
    rows, candidates = [], all_pairs(arrivals, attendances, DAY_US)
    for match_type, tier in tiers.items():
        matches = (
            _mutual_best_pairs(tier(candidates)) if one_to_one else tier(candidates)
        )
        rows += [
            (pair.row_id, pair.encntr_id, match_type, pair.gap_us) for pair in matches
        ]
        candidates = [
            pair
            for pair in _exclude_matched(candidates, matches)
            if pair.gap_us <= NEAR_US
        ]
    unmatched_ids = {event.id for event in arrivals} - {row[0] for row in rows}
    return Counter(
        rows + [(row_id, None, schema.UNMATCHED, None) for row_id in unmatched_ids]
    )


def next_choices(
    arrivals: Sequence[Event], attendances: Sequence[Event]
) -> list[tuple]:
    """Repeat the time-only tier and return (``row_id``, ``encntr_id``, ``gap_us``, ``round_no``) rows."""
    candidates = all_pairs(
        arrivals, [event for event in attendances if event.by_service], NEAR_US
    )
    rows, round_no = [], 1
    while matches := _mutual_best_pairs(candidates):
        rows += [
            (pair.row_id, pair.encntr_id, pair.gap_us, round_no) for pair in matches
        ]
        candidates, round_no = _exclude_matched(candidates, matches), round_no + 1
    return sorted(rows)


def best_assignment(left: Sequence[int], right: Sequence[int]) -> tuple[int, int]:
    """Exhaustively match two lists of times; return the maximum pair count and its minimum total gap."""

    @cache
    def search(left_index: int, available: frozenset[int]) -> tuple[int, int]:
        if left_index == len(left):
            return 0, 0
        available = frozenset(
            right_index
            for right_index in available
            if right[right_index] >= left[left_index] - NEAR_US
        )
        options = [search(left_index + 1, available)]
        for right_index in available:
            if (gap := abs(left[left_index] - right[right_index])) <= NEAR_US:
                pair_count, total_gap = search(
                    left_index + 1, available - {right_index}
                )
                options.append((pair_count + 1, total_gap + gap))
        return max(options, key=lambda option: (option[0], -option[1]))

    left = sorted(left)
    return search(0, frozenset(range(len(right))))
