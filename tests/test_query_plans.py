"""Tests for the physical plan properties that let the jobs scale to large tables."""

import re

import pytest

from linkflow.catalogue import get_all_queries


@pytest.fixture
def plan(tuned_spark, odd_dir, capsys):
    def explain(query_name: str) -> str:
        get_all_queries()[query_name](tuned_spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["link_time_only", "link_call_nearest"])
def test_nearest_match_tiers_use_no_joins(plan, name):
    assert not re.search("Join|Cartesian", plan(name))


@pytest.mark.parametrize(
    "name", ["clean_arrivals", "extract_references", "schema_drift"]
)
def test_parsing_uses_no_python_udfs_or_shuffles(plan, name):
    assert not re.search("Python|Arrow|Exchange", plan(name))


def test_file_records_are_repartitioned_in_a_single_shuffle(plan):
    plan_text = plan("ragged_records")
    assert len(re.findall(r"\) Exchange", plan_text)) == 1
    assert re.search(r"hashpartitioning\(file_name#\d+, record_no#", plan_text)
    assert not re.search("Python|Arrow", plan_text)


def test_attendance_window_filter_is_pushed_down(plan):
    pushed_filters = re.search(r"PushedFilters: (.*)", plan("attendance_window"))[1]
    assert "GreaterThanOrEqual(check_in_date_time" in pushed_filters
    assert "LessThanOrEqual(check_in_date_time" in pushed_filters


def test_linking_prunes_unused_columns(plan):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", plan("link_vehicle_nearest"))
    )
    assert "vehicle_callsign" in read_schemas
    assert not re.search(
        "late_turnaround_reason|time_of_handover|local_patient_identifier", read_schemas
    )


def test_review_sample_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 20, Partial", plan("review_sample"))


def test_patient_journeys_shuffle_attendances_once_and_null_ids_bypass_shuffle(
    spark, odd_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    get_all_queries()["patient_journeys"](session, odd_dir).explain()
    plan_text = capsys.readouterr().out
    # One shuffle each for the attendances, the linked ids and the linked rows.
    assert len(re.findall(r"Exchange hashpartitioning\(encntr_id", plan_text)) == 3
    assert plan_text.count("Exchange") == 3
    assert "IsNull(encntr_id)" in plan_text
