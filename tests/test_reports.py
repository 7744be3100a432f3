"""Report tests with small, hand-calculated cases covering boundaries, nulls and ties."""

from datetime import date, datetime, timedelta

import pytest

from linkflow import schema
from linkflow.catalogue import get_all_queries
from linkflow.settings import HOME_HOSPITAL as HOME
from tests.compare import collect_sorted_rows
from tests.samples import attendance, extract_text, handover, record, write_data_set

NOON = datetime(2025, 10, 1, 12)
MINUTES_PER_DAY = 24 * 60
MINUTE_US = 60_000_000
ONE_MICROSECOND_IN_MINUTES = 1 / MINUTE_US


def at(minutes: float | None) -> datetime | None:
    return None if minutes is None else NOON + timedelta(minutes=minutes)


def make_handover_wait(
    key: str,
    arrival_minute: float | None,
    handover_minute: float | None = None,
    **other,
) -> dict:
    return handover(
        key, at(arrival_minute), date_time_of_handover=at(handover_minute), **other
    )


def make_attendance_stay(
    encounter_id: int,
    check_in_minute: float | None,
    check_out_minute: float | None = None,
    who=None,
    **other,
) -> dict:
    fields = {
        "check_out_date_time": at(check_out_minute),
        "local_patient_identifier": who,
    }
    return attendance(encounter_id, None, at(check_in_minute), **fields, **other)


def backlog(*records: dict) -> list[dict]:
    return [{"row_id": row_id, **row} for row_id, row in enumerate(records, 1)]


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a query on the given tables and collects all or selected columns."""

    def run_query(query_name: str, *columns: str, **tables: list) -> list[tuple]:
        data_dir = tmp_path_factory.mktemp("by-hand")
        write_data_set(data_dir, **tables)
        return collect_sorted_rows(
            get_all_queries()[query_name](spark, str(data_dir)), *columns
        )

    return run_query


def test_duplicate_keys_are_numbered_by_check_in_then_id_then_trust_with_nulls_last(
    answer,
):
    rows = [
        attendance(1, "1001 A11", None),
        attendance(3, "a11/1001", at(0), conveying_ambulance_trust=None),
        attendance(3, "1001 A11", at(0), conveying_ambulance_trust="T"),
        attendance(2, "1001 A11", at(0)),
        attendance(9, "1001 A11", at(-1)),
        attendance(5, "1001 A11", at(0), hospital_name="Far"),
        *[attendance(6, "1002 NA12", at(0))] * 2,
        *[attendance(7, "1001 A11", at(0), hospital_name=None)] * 2,
    ]
    columns = ["encntr_id", "ambulance_primary_key", "conveying_ambulance_trust"]
    actual = answer("clean_attendances", *columns, ed_attendances=rows)
    assert [row[:2] for row in actual] == [
        (1, "1001 - A11 - dupe 5"),
        (2, "1001 - A11 - dupe 2"),
        (3, "1001 - A11 - dupe 3"),
        (3, "1001 - A11 - dupe 4"),
        (5, "1001 - A11"),
        (6, "1002 - NA12"),
        (6, "1002 - NA12"),
        (7, "1001 - A11 - dupe 1"),
        (7, "1001 - A11 - dupe 2"),
        (9, "1001 - A11 - dupe 1"),
    ]
    assert [row[2] for row in actual[2:4]] == ["T", None]


QUEUE_HANDOVERS = [
    make_handover_wait("a", 10, 30),
    make_handover_wait("b", 30, 120),
    make_handover_wait("c", 50, 55),
    make_handover_wait("d", 120 + ONE_MICROSECOND_IN_MINUTES, 130),
    make_handover_wait("no wait", 20, 20),
    make_handover_wait("no handover", 20),
]


def test_hourly_queue_treats_handover_time_as_exclusive(answer):
    assert answer("ambulance_queue_hourly", handover_imports=QUEUE_HANDOVERS) == [
        (HOME, at(0), 3, 2, 55.0),
        (HOME, at(60), 1, 1, 60.0),
        (HOME, at(120), 1, 1, pytest.approx(10)),
    ]


def test_queue_episodes_merge_adjacent_waits_and_exclude_isolated_waits(answer):
    assert answer("queue_episodes", handover_imports=QUEUE_HANDOVERS) == [
        (HOME, at(10), at(120), 3, 90.0)
    ]


def test_overtaking_requires_strictly_later_arrival_and_earlier_handover(answer):
    def make_categorised_wait(
        key: str, arrival_minute: int, handover_minute: int, category: str | None
    ) -> dict:
        return make_handover_wait(
            key, arrival_minute, handover_minute, call_category_gov_standard=category
        )

    rows = [
        make_categorised_wait("a", 0, 60, "Category 2"),
        make_categorised_wait("b", 0, 20, "Category 5"),
        make_categorised_wait("c", 10, 20, "Category 3"),
        make_categorised_wait("d", 10, 20, "category 4"),
        make_categorised_wait("e", 15, 15, "Category 2"),
        make_categorised_wait("f", 30, 60, None),
        make_handover_wait("elsewhere", 5, 6, hospital_name="Far"),
        make_handover_wait("reversed", 6, 5),
    ]
    columns = ["primary_key", "overtaken_by", "overtook", "overtaken_by_less_urgent"]
    assert answer("queue_overtaking", *columns, handover_imports=rows) == [
        ("a", 3, 0, 1),
        ("b", 1, 0, 0),
        ("c", 1, 1, 0),
        ("d", 1, 1, 0),
        ("e", 0, 4, 0),
        ("elsewhere", 0, 0, 0),
        ("f", 0, 0, 0),
    ]


def test_ed_load_counts_each_encounter_once_over_half_open_stay_interval(answer):
    attendances = [
        make_attendance_stay(1, 0, 9),
        make_attendance_stay(2, -60, 0),
        make_attendance_stay(3, -59),
        make_attendance_stay(4, -90, 9),
        make_attendance_stay(4, -90, 9),
    ]
    attendances += [
        make_attendance_stay(5, -90, 9, loaded_at=NOON),
        make_attendance_stay(5, -90, -1),
        make_attendance_stay(6, 0, 9, hospital_name="Far"),
    ]
    rows = [
        make_handover_wait("a", 0, 7),
        make_handover_wait("b", 99),
        make_handover_wait("c", None),
    ]
    actual = answer(
        "ed_load_at_arrival", handover_imports=rows, ed_attendances=attendances
    )
    assert actual == [("a", HOME, 2, 2, 7.0), ("b", HOME, 0, 0, None)]


def test_reattendance_must_follow_check_out_by_at_most_a_week(answer):
    week_minutes = 7 * MINUTES_PER_DAY
    attendances = [make_attendance_stay(n, 0, 60, f"P{n}") for n in (1, 2, 3)] + [
        make_attendance_stay(4, 0, 120),
        make_attendance_stay(5, 0, 0, "P5"),
    ]
    attendances += [
        make_attendance_stay(11, 60 + week_minutes, who="P1"),
        make_attendance_stay(12, 60, who="P2"),
        make_attendance_stay(14, 200),
    ]
    attendances += [
        make_attendance_stay(
            13, 60 + week_minutes + ONE_MICROSECOND_IN_MINUTES, who="P3"
        ),
        make_attendance_stay(23, 99, who="P3", hospital_name="Far"),
    ]
    rows = [make_handover_wait(f"k{n}", 0, 15, encntr_id=n) for n in (1, 2, 3, 4, 404)]
    rows += [
        make_handover_wait("k5", 0, 15 + ONE_MICROSECOND_IN_MINUTES, encntr_id=5),
        make_handover_wait("untimed", 0, encntr_id=1),
    ]
    assert answer(
        "outcomes_by_wait", handover_imports=rows, ed_attendances=attendances
    ) == [
        (HOME, "from_15_to_30", 1, 0, None, 0, None),
        (HOME, "up_to_15", 4, 4, 75.0, 1, 0.25),
    ]


def test_patient_journeys_use_latest_attendance_and_keep_unlinked_handovers(answer):
    attendances = [
        make_attendance_stay(1, 5, 500, "old", loaded_at=NOON),
        make_attendance_stay(1, -2, 98, "P"),
        make_attendance_stay(1, -2, 98, "P"),
    ]
    rows = [
        make_handover_wait("a", 0, 10, encntr_id=1),
        make_handover_wait("b", 0, encntr_id=2),
        make_handover_wait("c", 0, 3),
    ]
    actual = answer(
        "patient_journeys", handover_imports=rows, ed_attendances=attendances
    )
    assert [(row[0], *row[3:]) for row in actual] == [
        ("a", 1, "P", 10.0, -2.0, 100.0, 98.0),
        ("b", 2, None, None, None, None, None),
        ("c", None, None, 3.0, None, None, None),
    ]


def test_repeat_conveyance_must_be_within_a_week_of_previous_conveyance(answer):
    arrival_minutes = {
        "a": 0,
        "b": 7 * MINUTES_PER_DAY,
        "c": 14 * MINUTES_PER_DAY + ONE_MICROSECOND_IN_MINUTES,
        "d": 14 * MINUTES_PER_DAY + ONE_MICROSECOND_IN_MINUTES,
    }
    rows = [
        make_handover_wait(key, minute, encntr_id=n)
        for n, (key, minute) in enumerate(arrival_minutes.items())
    ]
    rows.append(make_handover_wait("shares a's attendance", 1, encntr_id=0))
    attendances = [make_attendance_stay(n, 0, who="P") for n in range(4)]
    actual = answer(
        "repeat_conveyances", handover_imports=rows, ed_attendances=attendances
    )
    assert actual == [("b", HOME, "P", "a", 168.0, 2), ("d", HOME, "P", "c", 0.0, 4)]


def test_link_audit_reports_every_problem_for_each_link(answer):
    key_match = {"match_type": schema.BY_KEY}
    time_match = {"match_type": schema.BY_TIME}
    rows = [
        make_handover_wait("at a day", 0, encntr_id=1, **key_match),
        make_handover_wait("at half an hour", 0, encntr_id=2, **time_match),
        make_handover_wait("beyond", 0, encntr_id=3, **time_match),
        make_handover_wait("gone", 0, encntr_id=4, **key_match),
        make_handover_wait("gone too", 0, encntr_id=4, **key_match),
        make_handover_wait("nowhere", None, encntr_id=5, **key_match),
        make_handover_wait("unmatched", 0),
    ]
    attendances = [
        make_attendance_stay(1, MINUTES_PER_DAY),
        make_attendance_stay(2, -30),
        make_attendance_stay(2, 99),
        make_attendance_stay(3, 30 + ONE_MICROSECOND_IN_MINUTES),
    ]
    attendances.append(make_attendance_stay(5, 0, hospital_name=None))
    tables = {"handover_imports": rows, "ed_attendances": attendances}
    assert answer("target_link_audit", "primary_key", "problem", **tables) == [
        ("beyond", "outside_window"),
        ("gone", "orphan"),
        ("gone", "shared"),
        ("gone too", "orphan"),
        ("gone too", "shared"),
        ("nowhere", "other_hospital"),
        ("nowhere", "outside_window"),
    ]


HANDOVER_WAITS = [
    make_handover_wait(str(mins), 0, mins) for mins in (15, 30, 45, 120, 135, None)
]


def test_wait_summaries_use_inclusive_upper_band_bounds(answer):
    (summary,) = answer("handover_daily_summary", handover_imports=HANDOVER_WAITS)
    assert summary[2:] == (6, 5, 69.0, 135.0, 4, 3, 2, 4.5)
    band_counts = (6, 1, 1, 1, 1, 1, 1, 2)
    assert answer("handover_band_rollup", handover_imports=HANDOVER_WAITS) == [
        ("all", None, None, *band_counts),
        ("area", None, None, *band_counts),
        ("hospital", None, HOME, *band_counts),
    ]
    actual = answer("handover_wait_percentiles", handover_imports=HANDOVER_WAITS[1:])
    assert actual == [(HOME, None, 4, 45.0, 135.0, 135.0)]


def test_breach_ranking_uses_seven_calendar_day_window_and_allows_ties(answer):
    rows = [
        make_handover_wait("a", 0, 46),
        make_handover_wait("b", 6 * MINUTES_PER_DAY, 6 * MINUTES_PER_DAY + 45),
        make_handover_wait("c", 7 * MINUTES_PER_DAY, 7 * MINUTES_PER_DAY),
    ]
    rows.append(
        make_handover_wait(
            "d", 7 * MINUTES_PER_DAY, 7 * MINUTES_PER_DAY, hospital_name="Far"
        )
    )
    assert answer("rolling_breach_ranking", handover_imports=rows) == [
        ("Far", date(2025, 10, 8), 1, 0, 0.0, None, 1),
        (HOME, date(2025, 10, 1), 1, 1, 1.0, None, 1),
        (HOME, date(2025, 10, 7), 2, 1, 0.5, None, 1),
        (HOME, date(2025, 10, 8), 2, 0, 0.0, 1.0, 1),
    ]


def test_missing_load_days_include_leading_and_trailing_gaps(answer):
    rows = [
        make_handover_wait("a", 0),
        make_handover_wait("b", 4 * MINUTES_PER_DAY),
        make_handover_wait("c", MINUTES_PER_DAY, hospital_name="Far"),
    ]
    rows.append(make_handover_wait("d", None, hospital_name="Undated"))
    actual = answer("missing_load_days", handover_imports=rows)
    assert [
        (hospital, start.day, end.day, days) for hospital, start, end, days in actual
    ] == [
        ("Far", 1, 1, 1),
        ("Far", 3, 5, 3),
        (HOME, 2, 4, 3),
        ("Undated", 1, 5, 5),
    ]


def test_rollover_is_flagged_only_beyond_twelve_hours(answer):
    rows = [
        make_handover_wait(
            "at the limit", 60, 780, overall_turnaround_tim_emins=1439.9
        ),
        make_handover_wait("rolled", 60, 781, date_time_vehicle_clear=at(90)),
        make_handover_wait("long", None, overall_turnaround_tim_emins=1440.0),
    ]
    assert answer("suspect_rollovers", "problem", "minutes", handover_imports=rows) == [
        ("clear_before_handover", 691.0),
        ("handover_rolled", 721.0),
        ("over_a_day", 1440.0),
    ]


def test_merge_change_report_lists_changed_columns(answer):
    target = [make_handover_wait(key, 0, 5) for key in "abc"]
    staged = [
        make_handover_wait("a", 0, 5, import_datetime=NOON),
        make_handover_wait("b", 0, encntr_id=1),
        make_handover_wait("c", MINUTES_PER_DAY, 5),
    ]
    tables = {
        "handover_imports": target,
        "handover_stage": [*staged, make_handover_wait("d", 0)],
    }
    assert [row[1:4] for row in answer("merge_change_report", **tables)] == [
        ("unchanged", "", 0),
        ("update", "date_time_of_handover,encntr_id", 1),
        ("overwrite_other_day", "date_at_hospital,date_time_at_hospital", 0),
        ("insert", None, None),
    ]


def test_unmatched_diagnosis_reports_first_applicable_reason(answer):
    arrival_minutes = [0, 30, 300, 600 + 1 / 60, None]
    arrivals = [
        record(f"100{n}", f"A1{n}", at(minute))
        for n, minute in enumerate(arrival_minutes)
    ]
    arrivals.append(record("1009", "A19", at(0), hospital_name=None))
    attendances = [
        make_attendance_stay(1, 0),
        make_attendance_stay(2, 330, conveying_ambulance_trust="Other"),
    ]
    attendances += [make_attendance_stay(4, 570), make_attendance_stay(3, 570)]
    tables = {"ambulance_arrivals": backlog(*arrivals), "ed_attendances": attendances}
    assert answer("unmatched_diagnosis", **tables) == [
        (2, HOME, "lost_contest", 1, 30 * MINUTE_US),
        (3, HOME, "other_trust", 2, 30 * MINUTE_US),
        (4, HOME, "none_near", 3, 30 * MINUTE_US + 1_000_000),
        (5, HOME, "no_time", None, None),
        (6, None, "no_hospital", None, None),
    ]


def test_link_conflicts_and_ambiguity_count_duplicate_rows(answer):
    arrivals = [record("1001", "A11", at(0)), record("1002", "A11", at(30))]
    arrivals += [
        record("1003", None, at(MINUTES_PER_DAY)),
        record("1004", "A14", at(3 * MINUTES_PER_DAY)),
    ]
    attendances = [
        attendance(1, "A11", at(0)),
        *[attendance(2, "1003", at(MINUTES_PER_DAY + 1))] * 2,
    ]
    tables = {"ambulance_arrivals": backlog(*arrivals), "ed_attendances": attendances}
    columns = ["row_id", "encntr_id", "arrival_links", "attendance_links"]
    assert answer("link_conflicts", *columns, **tables) == [
        (1, 1, 1, 2),
        (2, 1, 1, 2),
        (3, 2, 2, 2),
    ]
    assert answer("link_ambiguity", **tables) == [
        (1, HOME, 1, 0, None),
        (2, HOME, 1, 30 * MINUTE_US, None),
        (3, HOME, 2, MINUTE_US, MINUTE_US),
        (4, HOME, 0, None, None),
    ]


def test_duplicate_arrival_keys_are_classified_as_resend_correction_or_reuse(answer):
    calls = [("1", 0), ("1", 0), ("2", 0), ("2", 5), ("3", 0), ("3", None), ("4", 0)]
    arrivals = backlog(
        *(record(call_id, None, at(minute)) for call_id, minute in calls)
    )
    assert answer("duplicate_arrival_keys", ambulance_arrivals=arrivals) == [
        ("1 - NA", 2, 1, 1, 1, "resend", 1, 2),
        ("2 - NA", 2, 2, 1, 1, "correction", 3, 4),
        ("3 - NA", 2, 2, 2, 1, "reuse", 5, 6),
    ]


def test_latest_attendance_does_not_mix_columns_across_versions(answer):
    attendances = [
        make_attendance_stay(1, 0, 9, "Z", loaded_at=NOON),
        make_attendance_stay(1, 0, 9, "Z", loaded_at=at(1)),
    ]
    attendances += [
        make_attendance_stay(1, None, None, "A"),
        make_attendance_stay(1, 0, 9),
    ]
    columns = [
        "local_patient_identifier",
        "check_in_date_time",
        "row_count",
        "versions",
    ]
    assert answer("latest_attendances", *columns, ed_attendances=attendances) == [
        ("A", None, 4, 3)
    ]


def test_freshness_counts_rows_loaded_at_or_before_run_time(answer):
    first_run = datetime(2025, 10, 2, 8, 45)
    second_run = datetime(2025, 10, 2, 9, 45)
    attendances = [make_attendance_stay(1, -720, loaded_at=first_run)] * 174 + [
        make_attendance_stay(2, 720, loaded_at=first_run)
    ]
    attendances.append(
        make_attendance_stay(
            3,
            720 - ONE_MICROSECOND_IN_MINUTES,
            loaded_at=second_run,
            hospital_name=None,
        )
    )
    runs = answer("attendance_freshness", ed_attendances=attendances)
    assert len(runs) == 140
    assert runs[60:62] == [(first_run, 174, False, 1, 0), (second_run, 175, True, 0, 0)]


def test_schema_drift_distinguishes_reordered_from_missing_and_duplicate_columns(
    answer,
):
    names = list(schema.EXTRACT)
    headers = {
        "swapped": [*names[:-2], names[-1], names[-2]],
        "doubled": [*names[:-1], names[3]],
    }
    files = [
        (file_name, NOON, extract_text([], columns))
        for file_name, columns in headers.items()
    ]
    assert answer("schema_drift", extract_files=[*files, ("empty", NOON, "")]) == [
        ("doubled", 34, "late_turnaround_reason", "date_of_call_2", False, False),
        ("swapped", 34, "", "", True, True),
    ]


def test_file_is_late_only_if_it_landed_after_its_day_was_loaded(answer):
    def time_on_october_3(hour: int, minute: int = 45) -> datetime:
        return datetime(2025, 10, 3, hour, minute)

    # The first run loaded one day. The other day was blocked in that run and loaded by the second.
    target = [
        make_handover_wait(
            str(n), n * MINUTES_PER_DAY, import_datetime=time_on_october_3(8 + n)
        )
        for n in (0, 1)
    ]
    landing_times = {"a": time_on_october_3(8), "b": time_on_october_3(9, 0)}
    files = [
        (f"2025-10-0{n} {part}", landing_times[part], "")
        for n in (1, 2, 3)
        for part in landing_times
    ]
    tables = {
        "extract_files": [*files, ("undated", NOON, "")],
        "handover_imports": target,
    }
    assert answer(
        "late_extract_files", "first_loaded_at", "files", "late_files", **tables
    ) == [
        (time_on_october_3(8), 2, 1),
        (time_on_october_3(9), 2, 0),
        (None, 2, 0),
    ]


def test_forecast_covers_hospital_with_only_old_attendances(answer):
    attendances = [
        make_attendance_stay(n, (n % 14 - 200) * MINUTES_PER_DAY) for n in range(42)
    ]
    actual = answer(
        "forecast_ambulance_attendances", "forecast", ed_attendances=attendances
    )
    assert actual == [(3.0,)] * 7


def test_match_rates_count_rows_by_match_type(answer):
    match_types = [schema.BY_KEY, schema.BY_KEY, schema.BY_TIME, schema.UNMATCHED]
    rows = [
        make_handover_wait(str(n), None, match_type=match_type)
        for n, match_type in enumerate(match_types)
    ]
    expected = [(HOME, None, 4, 2, 0, 0, 1, 1, 0.75, 0.5)]
    assert answer("match_rates", handover_imports=rows) == expected


def test_top_ten_longest_waits_break_ties_by_key(answer):
    rows = [make_handover_wait(key, 0, 9) for key in "kjihgfedcba"] + [
        make_handover_wait("z", 0, 10, encntr_id=1)
    ]
    tables = {
        "handover_imports": rows,
        "ed_attendances": [make_attendance_stay(1, 0, who="P")],
    }
    actual = answer("longest_waits", **tables)
    assert actual[0] == (HOME, date(2025, 9, 29), 1, "z", 10.0, 1, "P", None)
    assert [row[2:4] for row in actual[1:]] == list(enumerate("abcdefghi", 2))


def test_multi_vehicle_calls_are_grouped_by_call_id_and_date(answer):
    same_day = {"date_of_call": NOON.date()}
    rows = [
        make_handover_wait(
            "1 - A", 0, encntr_id=7, match_type=schema.BY_KEY, **same_day
        ),
        make_handover_wait("1 - B", 25, hospital_name="Far", **same_day),
        make_handover_wait("1 - NA", None, **same_day),
        make_handover_wait("1 - C", 0, date_of_call=date(2025, 9, 1)),
        *(make_handover_wait(f"2 - {vehicle}", 0) for vehicle in "AB"),
    ]
    expected = [("1", NOON.date(), 3, 2, 1, 2, 25.0)]
    assert answer("multi_vehicle_calls", handover_imports=rows) == expected


def test_supplied_measure_check_tolerates_only_rounding_differences(answer):
    notification = {"date_time_hospital_notified": at(2.5), "arr_vto_ntf_ymins": 3.0}
    measures = {"ntf_yto_hov_rmins": 13.1, "hov_rto_cl_rmins": 9.0, "a2h_15m_30m": 1}
    rows = [make_handover_wait("a", 0, 15, a2h_0m_15m=1, **notification, **measures)]
    assert answer("supplied_measure_check", handover_imports=rows) == [
        ("a", "a2h_15m_30m", HOME, 1.0, 0.0),
        ("a", "ntf_yto_hov_rmins", HOME, 13.1, 12.5),
    ]


def test_late_turnaround_reasons_normalise_case_and_whitespace(answer):
    cases = [
        (" No\r\n bed", 40),
        ("no BED ", None),
        ("No bed", 60),
        ("no bed.", None),
        (" ", 9),
    ]
    rows = [
        make_handover_wait(
            reason,
            0,
            late_turnaround_reason=reason,
            date_time_vehicle_clear=at(clear_minute),
        )
        for reason, clear_minute in cases
    ]
    assert answer("late_turnaround_reasons", handover_imports=rows) == [
        (HOME, "no bed", 3, 0.75, 50.0),
        (HOME, "no bed.", 1, 0.25, None),
    ]


def test_identifiers_are_classified_and_duplicate_keys_are_ranked(answer):
    identifiers = [
        "1002 A11",
        "a11 1002",
        "1001 A11",
        "1001 A11",
        "1001",
        "1001",
        "A11",
        "",
        " ",
        None,
    ]
    rows = [
        attendance(n // 3, identifier, at(0))
        for n, identifier in enumerate(identifiers)
    ]
    expected = [(HOME, date(2025, 9, 29), 10, 4, 2, 1, 2, 1, 0.4)]
    assert answer("identifier_quality", ed_attendances=rows) == expected
    assert answer("duplicate_attendance_keys", ed_attendances=rows) == [
        (HOME, "1001 - A11", 2, 2, 1, 1),
        (HOME, "1002 - A11", 2, 1, 2, 2),
    ]


def test_column_profile_distinguishes_missing_from_invalid_values(answer):
    raw_dates = ["29/2/2024", "29/2/2025", "2025-01-01", None]
    arrivals = backlog(
        *(record("1", "A1", None, date_of_call=raw_date) for raw_date in raw_dates)
    )
    actual = answer("extract_column_profile", ambulance_arrivals=arrivals)
    assert len(actual) == 22
    assert (HOME, "date_of_call", 1, 2, 1, "2025-01-01") in actual


def test_skipped_records_of_loaded_day_are_reconciled_with_target(answer):
    arrivals = [
        record(call_id, "A", at(minute))
        for call_id, minute in (("1", 0), ("2", 1), ("3", 0))
    ]
    files = [(f"2025-10-0{day}.csv", NOON, extract_text(arrivals)) for day in (1, 2)]
    tables = {
        "extract_files": files,
        "handover_imports": [
            make_handover_wait("1 - A", 0),
            make_handover_wait("2 - A", 0),
        ],
    }
    actual = answer("skipped_records", "record_no", "status", **tables)
    assert actual == [(1, "same"), (2, "differs"), (3, "absent")]


# Two arrivals of one vehicle match the same attendance, with gaps of 5 and 25 minutes.
# The third arrival has no attendance within the match window.
SHARED_TABLES = {
    "ambulance_arrivals": backlog(
        record("1001", "A11", at(5)),
        record("1002", "A11", at(25)),
        record("1003", "A13", at(200)),
    ),
    "ed_attendances": [
        attendance(1, "A11", at(0)),
        attendance(2, "1003", at(260)),
        make_attendance_stay(2, 900),
    ],
}


def test_lenient_quality_gate_allows_one_shared_attendance(answer):
    assert answer(
        "link_gates", "gate", "observed", "expected", "passed", **SHARED_TABLES
    ) == [
        ("arrival_key_unique", 3, 3, True),
        ("attendance_key_unique", 0, 0, True),
        ("attendance_once", 1, 2, False),
        ("attendance_once_lenient", 3, 3, True),
        ("final_key_unique", 3, 3, True),
        ("rows_conserved", 3, 3, True),
    ]


def test_unlinked_attendances_and_candidate_clusters(answer):
    assert answer("unlinked_attendances", **SHARED_TABLES) == [(HOME, 2, at(260), True)]
    assert answer("candidate_clusters", **SHARED_TABLES) == [
        (1, 1, 2, 1),
        (2, 1, 2, 1),
        (3, 3, 1, 1),
    ]


def test_window_sensitivity_uses_inclusive_bounds(answer):
    assert answer("link_window_sensitivity", **SHARED_TABLES) == [
        (300, schema.UNMATCHED, 2, 2, 1),
        (300, schema.BY_VEHICLE, 1, 1, 0),
        (900, schema.UNMATCHED, 2, 2, 1),
        (900, schema.BY_VEHICLE, 1, 1, 0),
        (1800, schema.UNMATCHED, 1, 1, 0),
        (1800, schema.BY_VEHICLE, 2, 2, 0),
        (3600, schema.BY_CALL, 1, 1, 1),
        (3600, schema.BY_VEHICLE, 2, 2, 0),
    ]


def test_link_accuracy_uses_latest_non_null_verdict_per_pair(answer):
    verdicts = [(1, 1, 2, True), (1, 1, 1, False), (1, 1, 3, None), (2, 1, 1, True)]
    verdicts += [(2, 1, 1, False), (3, 2, 1, True)]
    reviews = [
        (review_id, row_id, encounter_id, date(2025, 11, day), verdict)
        for review_id, (row_id, encounter_id, day, verdict) in enumerate(verdicts)
    ]
    assert answer("link_accuracy_by_tier", link_reviews=reviews, **SHARED_TABLES) == [
        (schema.UNMATCHED, 1, 0, 0, None, 1),
        (schema.BY_VEHICLE, 2, 1, 1, 0.5, 0),
    ]


def test_mistyped_call_id_must_differ_by_exactly_one_edit(answer):
    call_ids = ["12354", "1234", "123455", "92345", "21354", "52341"]
    arrivals = backlog(
        *(record("12345", "A11", at(n * MINUTES_PER_DAY)) for n in range(len(call_ids)))
    )
    attendances = [
        attendance(n, call_id, at(n * MINUTES_PER_DAY + 30))
        for n, call_id in enumerate(call_ids)
    ]
    tables = {"ambulance_arrivals": arrivals, "ed_attendances": attendances}
    actual = answer("link_mistyped_calls", "row_id", "cleaned_call_id", **tables)
    assert actual == list(enumerate(call_ids[:4], 1))


def test_cross_hospital_link_requires_unique_key_match_within_a_day(answer):
    arrivals = backlog(*(record(f"100{n}", "A11", at(0)) for n in (1, 2, 3)))
    candidates = [
        ("1001", MINUTES_PER_DAY),
        ("1002", MINUTES_PER_DAY + ONE_MICROSECOND_IN_MINUTES),
        ("1003", 0),
        ("1003", 1),
    ]
    attendances = [
        attendance(n, f"{call_id} A11", at(minute), hospital_name="Far")
        for n, (call_id, minute) in enumerate(candidates)
    ]
    actual = answer(
        "link_across_hospitals", ambulance_arrivals=arrivals, ed_attendances=attendances
    )
    assert actual == [(1, HOME, "Far", 0, MINUTES_PER_DAY * MINUTE_US)]


def test_check_in_lags_are_floored_to_five_minutes_even_if_negative(answer):
    lags = [-ONE_MICROSECOND_IN_MINUTES, 0, 5 - ONE_MICROSECOND_IN_MINUTES, 5]
    arrivals = backlog(*(record(f"100{n}", "A11", at(0)) for n in range(len(lags))))
    attendances = [attendance(n, f"100{n} A11", at(lag)) for n, lag in enumerate(lags)]
    actual = answer(
        "checkin_lag_profile", ambulance_arrivals=arrivals, ed_attendances=attendances
    )
    assert actual == [(HOME, -5, 1, 0.25), (HOME, 0, 2, 0.75), (HOME, 5, 1, 1.0)]
