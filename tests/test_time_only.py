"""Test the multi-round and optimal time-only linkers against brute force, with and without partitioning."""

import random

import pyarrow as pa
import pytest

from linkflow.functions.times import MINUTE_US
from linkflow.linkage import queries, time_only
from linkflow.operators.pieces import ONWARD, Pieces
from linkflow.schema import BY_TIME
from tests import brute_force
from tests.brute_force import NEAR_US, Event, as_pool, random_events
from tests.compare import collect_sorted_rows

parametrize_task_rows = pytest.mark.parametrize(
    "task_rows", [1_000_000, 12], ids=["whole", "in pieces"]
)


def collect_next_choice_links(spark, arrivals, attendances) -> list[tuple]:
    links_df = time_only.link_in_rounds(as_pool(spark, arrivals, attendances))
    return collect_sorted_rows(links_df, "row_id", "encntr_id", "gap_us", "round_no")


@parametrize_task_rows
def test_next_choice_links_match_brute_force(with_task_rows, task_rows):
    events = random_events(5, [3, 10, 25] * 6)
    assert collect_next_choice_links(
        with_task_rows(task_rows), *events
    ) == brute_force.next_choices(*events)


def test_next_choice_links_match_brute_force_for_many_small_hospitals(spark):
    rng, arrivals, attendances, expected = random.Random(1), [], [], []
    for hospital in map(str, range(400)):
        span = rng.choice([1, 4, 15])
        times_us = [
            10 * MINUTE_US * rng.randint(0, span) + rng.choice([0, 0, 1])
            for _ in range(24)
        ]
        hospital_arrivals = [
            Event(hospital, len(arrivals) + n, None, None, times_us[n])
            for n in range(12)
        ]
        hospital_attendances = [
            Event(hospital, rng.randrange(13), None, None, at_us)
            for at_us in times_us[12:]
        ]
        expected += brute_force.next_choices(hospital_arrivals, hospital_attendances)
        arrivals, attendances = (
            arrivals + hospital_arrivals,
            attendances + hospital_attendances,
        )
    assert collect_next_choice_links(spark, arrivals, attendances) == expected


def test_next_choice_links_handle_event_cluster_larger_than_a_partition(with_task_rows):
    arrivals = [Event("H", row_id, None, None, 0) for row_id in range(3)]
    attendances = [Event("H", n, None, None, n // 2 * MINUTE_US) for n in range(40)]
    expected = brute_force.next_choices(arrivals, attendances)
    assert (
        collect_next_choice_links(with_task_rows(2), arrivals, attendances) == expected
    )


def test_many_events_with_same_timestamp_are_linked_by_rank(spark):
    events = [Event("H", event_id, None, None, 0) for event_id in range(40_000)]
    assert collect_next_choice_links(spark, events, events) == [
        (n, n, 0, n + 1) for n in range(40_000)
    ]


def test_message_propagation_recomputes_each_downstream_partition_once(with_task_rows):
    spark = with_task_rows(2)
    points_df = spark.range(10).selectExpr(
        "'H' AS site", "id AS at_us", "1 AS side", "id"
    )
    call_count = spark.sparkContext.accumulator(0)

    def compute_running_count(
        partition: pa.Table, messages: pa.Table | None
    ) -> pa.Table:
        call_count.add(1)
        return pa.table(
            {
                "seen": [
                    len(partition) + (messages["seen"][0].as_py() if messages else 0)
                ]
            }
        )

    def route_to_next_partition(reports_df):
        return reports_df.withColumn("piece", reports_df.piece + 1)

    messages_df = Pieces.cut(points_df, ["site"]).exchange(
        compute_running_count, "seen bigint", route_to_next_partition, ONWARD
    )
    assert collect_sorted_rows(messages_df, "piece", "seen") == [
        (n, 2 * n) for n in range(1, 6)
    ]
    assert call_count.value == 5 + 4


@parametrize_task_rows
def test_assignment_is_valid_and_optimal(with_task_rows, task_rows):
    arrivals, attendances = random_events(6, [2, 6, 11, 14] * 8)
    links_df = time_only.link_optimally(
        as_pool(with_task_rows(task_rows), arrivals, attendances)
    )
    actual = collect_sorted_rows(
        links_df, "hospital_name", "row_id", "encntr_id", "gap_us"
    )

    for hospital in {event.hospital for event in attendances}:
        timestamped_events = [
            [
                event
                for event in side
                if event.hospital == hospital and event.at_us is not None
            ]
            for side in (arrivals, attendances)
        ]
        arrival_times = {event.id: event.at_us for event in timestamped_events[0]}
        latest_first = sorted(timestamped_events[1], key=lambda event: -event.at_us)
        check_in_times = {
            event.id: event.at_us for event in latest_first if event.by_service
        }
        optimum = brute_force.best_assignment(
            list(arrival_times.values()), list(check_in_times.values())
        )

        pairs = [row[1:] for row in actual if row[0] == hospital]
        for row_id, encounter_id, gap_us in pairs:
            assert (
                gap_us
                == abs(arrival_times.pop(row_id) - check_in_times.pop(encounter_id))
                <= NEAR_US
            )
        assert (len(pairs), sum(gap_us for *_, gap_us in pairs)) == optimum


def test_link_count_does_not_decrease_from_greedy_to_multi_round_to_optimal(
    spark, data_dir
):
    greedy_df = queries.link_cascade(spark, data_dir).where(f"match_type = '{BY_TIME}'")
    multi_round_df = queries.link_time_only_rounds(spark, data_dir)
    optimal_totals = (
        queries.link_optimal_assignment(spark, data_dir).groupBy().sum().first()
    )

    link_columns = ["row_id", "hospital_name", "encntr_id", "gap_us"]
    assert collect_sorted_rows(
        multi_round_df.where("round_no = 1"), *link_columns
    ) == collect_sorted_rows(greedy_df, *link_columns)
    assert optimal_totals["sum(greedy_pairs)"] == greedy_df.count()
    assert greedy_df.count() < multi_round_df.count() <= optimal_totals["sum(pairs)"]
