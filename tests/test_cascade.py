"""Test both cascade execution plans against hand-written cases and a brute-force reference."""

from collections import Counter
from dataclasses import replace

import pytest

from linkflow.functions.times import MINUTE_US
from linkflow.linkage import gates
from linkflow.linkage.cascade import run_cascade
from linkflow.linkage.tiers import KEY_TIER, VEHICLE_TIER, Tier
from linkflow.schema import BY_CALL, BY_KEY, BY_TIME, BY_VEHICLE, UNMATCHED
from tests import brute_force
from tests.brute_force import Event, as_pool, random_events
from tests.compare import collect_sorted_rows

NO_LINK = (None, UNMATCHED)
OTHER_SERVICE = False
ONE_MICROSECOND = 1 / MINUTE_US

# Each case lists arrivals (call, vehicle, minute), attendances (id, call, vehicle, minute)
# and the expected links in order.
CASES = {
    "a whole day apart": ([("1", "A1", 0)], [(901, "1", "A1", 1440)], [(901, BY_KEY)]),
    "just over a day": (
        [("1", "A1", 0)],
        [(901, "1", "A1", 1440 + ONE_MICROSECOND)],
        [NO_LINK],
    ),
    "ambiguous key": (
        [("1", "A1", 0)],
        [(901, "1", "A1", 20), (902, "1", "A1", 9999)],
        [(901, BY_VEHICLE)],
    ),
    "incomplete key": (
        [("1", None, 0)],
        [(901, "1", None, 600), (902, "1", None, -600)],
        [(901, BY_KEY), (902, BY_KEY)],
    ),
    "nearest of a vehicle": (
        [("1", "A1", 0)],
        [(901, "2", "A1", 20), (903, "3", "A1", -5), (902, "4", "A1", 5)],
        [(902, BY_VEHICLE)],
    ),
    "half an hour apart": (
        [("1", "A1", 0)],
        [(901, None, "A1", -30)],
        [(901, BY_VEHICLE)],
    ),
    "just over half": (
        [("1", "A1", 0)],
        [(901, None, "A1", 30 + ONE_MICROSECOND)],
        [NO_LINK],
    ),
    "no vehicle on either": (
        [("1", None, 0)],
        [(901, "2", None, 5)],
        [(901, BY_VEHICLE)],
    ),
    "shared attendance": (
        [("1", "A1", 0), ("2", "A1", 10), ("3", "A3", 999)],
        [(901, "9", "A1", 5)],
        [(901, BY_VEHICLE), (901, BY_VEHICLE), NO_LINK],
    ),
    "one pair per call": (
        [("5", "A1", 0), ("5", "A2", 2)],
        [(901, "5", "B9", 3), (902, "5", "B8", 4, OTHER_SERVICE)],
        [NO_LINK, (901, BY_CALL)],
    ),
    "no second choice": (
        [("1", "A1", 0), ("2", "A2", 5)],
        [(901, None, "B2", 6), (902, None, "B3", 20)],
        [NO_LINK, (901, BY_TIME)],
    ),
    "all rows of an encounter are used": (
        [("1", "A1", 0), ("2", "A2", 500)],
        [(901, "1", "A1", 2), (901, None, "A2", 500)],
        [(901, BY_KEY), NO_LINK],
    ),
    "no arrival time": ([("1", "A1", None)], [(901, "1", "A1", 0)], [NO_LINK]),
}


def build_case_events() -> tuple[list[Event], list[Event]]:
    def to_micros(minute):
        return None if minute is None else round(minute * MINUTE_US)

    arrivals, attendances = [], []
    for name, (case_arrivals, case_attendances, _) in CASES.items():
        for call, vehicle, minute in case_arrivals:
            arrivals.append(
                Event(name, 10_000 + len(arrivals), call, vehicle, to_micros(minute))
            )
        for encounter_id, call, vehicle, minute, *service in case_attendances:
            attendances.append(
                Event(name, encounter_id, call, vehicle, to_micros(minute), *service)
            )
    return arrivals, attendances


ARRIVALS, ATTENDANCES = (
    case_events + generated
    for case_events, generated in zip(
        build_case_events(), random_events(3, [5, 12, 60] * 8), strict=True
    )
)


@pytest.fixture(scope="module", params=[1_000_000, 1], ids=["colocated", "spread"])
def linkage(request, with_task_rows):
    return run_cascade(as_pool(with_task_rows(request.param), ARRIVALS, ATTENDANCES))


@pytest.fixture(scope="module")
def pairs(linkage):
    return collect_sorted_rows(
        linkage.pairs(), "row_id", "encntr_id", "match_type", "gap_us", "hospital_name"
    )


@pytest.mark.parametrize("case", CASES)
def test_case_produces_expected_links(pairs, case):
    assert [row[1:3] for row in pairs if row[4] == case] == CASES[case][2]


def test_all_pairs_match_brute_force(pairs):
    assert Counter(row[:4] for row in pairs) == brute_force.cascade(
        ARRIVALS, ATTENDANCES, False
    )


def test_one_to_one_matches_brute_force_with_skewed_sites(with_task_rows):
    links_df = run_cascade(
        as_pool(with_task_rows(100), ARRIVALS, ATTENDANCES), one_to_one=True
    ).links()
    actual = collect_sorted_rows(
        links_df, "row_id", "encntr_id", "match_type", "gap_us"
    )
    assert Counter(actual) == brute_force.cascade(ARRIVALS, ATTENDANCES, True)


@pytest.mark.parametrize("one_to_one", [False, True])
def test_task_size_stays_bounded_with_many_sites(with_task_rows, one_to_one):
    events = random_events(5, [10] * 30)
    linkage = run_cascade(as_pool(with_task_rows(150), *events), one_to_one=one_to_one)
    task_sizes_df = linkage.events.groupBy("_metadata.file_name").count()
    assert (
        max(row_count for (row_count,) in collect_sorted_rows(task_sizes_df, "count"))
        <= 150
    )
    actual = collect_sorted_rows(
        linkage.pairs(), "row_id", "encntr_id", "match_type", "gap_us"
    )
    assert Counter(actual) == brute_force.cascade(*events, one_to_one)


def test_quality_gates_fail_only_for_conflicting_links(linkage):
    failed = collect_sorted_rows(
        gates.gate_report(linkage).where("NOT passed"), "hospital_name", "gate"
    )
    assert [row for row in failed if row[0] in CASES] == [
        ("incomplete key", "final_key_unique"),
        ("incomplete key", "rows_conserved"),
        ("shared attendance", "attendance_once"),
    ]


@pytest.mark.parametrize("task_rows", [1_000_000, 1], ids=["colocated", "spread"])
def test_tier_respects_window_and_null_safe_overrides(with_task_rows, task_rows):
    strict_tier = replace(VEHICLE_TIER, window_s=300, null_safe=False)
    links_df = run_cascade(
        as_pool(with_task_rows(task_rows), *build_case_events()), [strict_tier]
    ).links()
    linked_cases = {
        name
        for (name,) in collect_sorted_rows(
            links_df.dropna(subset="encntr_id"), "hospital_name"
        )
    }
    assert "nearest of a vehicle" in linked_cases
    assert linked_cases.isdisjoint({"half an hour apart", "no vehicle on either"})


def test_invalid_tier_configuration_raises(spark):
    with pytest.raises(ValueError, match="only the first may be exact"):
        run_cascade(as_pool(spark, [], []), [VEHICLE_TIER, KEY_TIER])
    with pytest.raises(ValueError, match="best pair per"):
        Tier("by vehicle", on=("vehicle",), best_per=("call",))
