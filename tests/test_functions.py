"""Unit tests for the column functions, using hand-picked inputs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from linkflow.functions import csv_text, formats, keys, times
from tests.compare import collect_sorted_rows
from tests.samples import create_df

PARSER_CASES = {
    formats.read_date: {
        **dict.fromkeys(
            ["1/2/2025", "01-02-2025", "1.2.2025", "1/02/25"], date(2025, 2, 1)
        ),
        "3-sEP-2025": date(2025, 9, 3),
        "29/2/2024": date(2024, 2, 29),
        "1/1/99": date(2099, 1, 1),
        **dict.fromkeys(
            ["29/2/2025", "2025-02-01", "1-2-25", "1/2-2025", "1/1/0000", "1/2/025"]
        ),
        **dict.fromkeys(
            [" 1/2/2025", "1/2/2025\n", "1-Sept-2025", "١/٢/٢٠٢٥", "", None]
        ),
    },
    formats.read_leading_iso_date: {
        "2025-11-04 extract (1).csv": date(2025, 11, 4),
        **dict.fromkeys(
            ["2025-02-30.csv", "2025-1-4 a.csv", "Copy of 2025-11-04", "25-11-04", ""]
        ),
    },
    formats.read_clock: {
        "0:00": 0,
        "7:05": 25_500,
        "7:05:09": 25_509,
        "23:59:59": 86_399,
        **dict.fromkeys(
            ["24:00", "7:5", "7:60", "7:05:60", "007:05", "7:05:", "0705", None]
        ),
    },
    formats.read_date_time: {
        "1/2/25 7:05": datetime(2025, 2, 1, 7, 5),
        "30-Mar-2025 01:30": datetime(2025, 3, 30, 1, 30),
        **dict.fromkeys(
            ["1/2/25", "1/2/25  7:05", "1/2/25 7:05:00", "31/2/25 7:05", None]
        ),
    },
    formats.read_decimal: {
        "-012.50": -12.5,
        "7": 7.0,
        **dict.fromkeys(["1e3", ".5", "5.", "+5", "1,5", "NaN", "#N/A", "", None]),
    },
    formats.read_whole_number: {
        "-999999999": -999_999_999,
        "007": 7,
        **dict.fromkeys(["1000000000", "1.0", " 1", "-", None]),
    },
}

IDENTIFIER_CASES = {
    "12345678 A123": "12345678 - A123",
    "A123 12345678": "12345678 - A123",
    "12345678A123": "12345678 - A123",
    "12345678": "12345678 - NA",
    "A123": "NA - A123",
    "a12 1234": "1234 - A12",
    "12345678/ab99": "12345678 - AB99",
    "1234 12": "1234 - A12",
    "12": "NA - A12",
    "A123 45 12345678": "12345678 - A45",
    "A12B34 98765": "98765 - A34",
    "12345 67890 A55": "12345 - A678",
    "123456789 A12": "12345678 - A12",
    "A1212345678": "12123456 - A78",
    "CALL 12345 VEH A1234": "12345 - A123",
    "12345678 NA12": "12345678 - NA12",
    "1234 1234": "1234 - A123",
    "note\n1234\nb12": "1234 - B12",
    "x" * 50_000 + " 4321 b12": "4321 - B12",
    **dict.fromkeys(["NA", "XYZ", "", " ", None], "NA - NA"),
}

HEADER_CASES = {
    "HOSPITAL_NAME": "hospital_name",
    "ARRVtoNTFYmins": "arr_vto_ntf_ymins",
    "Overall_Turnaround_TIMEmins": "overall_turnaround_tim_emins",
    "A2H_Over45m1": "a2h_over45m1",
    "Date Of Call": "date_of_call",
    "__Date--Of (Call)": "date_of_call_2",
    "DateOfCall": "date_of_call_3",
    "Durée": "dur_e",
    "%": "x",
    "": "x_2",
}


def evaluate_expression(spark, texts, expression) -> dict:
    df = create_df(spark, [(text,) for text in texts], text="string")
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parses_valid_text_and_returns_null_otherwise(spark, read):
    assert (
        evaluate_expression(spark, PARSER_CASES[read], read("text"))
        == PARSER_CASES[read]
    )


def test_extracts_composite_key_from_free_text(spark):
    key = keys.composite_key(*keys.split_identifier(F.col("text")))
    assert evaluate_expression(spark, IDENTIFIER_CASES, key) == IDENTIFIER_CASES


def test_time_before_anchor_rolls_over_to_next_day(spark):
    day, ten_am_s = date(2025, 10, 25), 36_000
    cases = [
        (day, ten_am_s, ten_am_s + 1800, datetime(2025, 10, 25, 10, 30)),
        (day, ten_am_s, ten_am_s, datetime(2025, 10, 25, 10)),
        (day, ten_am_s, ten_am_s - 1, datetime(2025, 10, 26, 9, 59, 59)),
        (day, 85_800, 300, datetime(2025, 10, 26, 0, 5)),
        (day, ten_am_s, None, None),
        (day, None, ten_am_s, None),
        (None, ten_am_s, ten_am_s, None),
    ]
    df = create_df(
        spark, cases, day="date", anchor="int", clock="int", expected="timestamp_ntz"
    )
    result_df = df.withColumn(
        "found", times.next_timestamp_at_time("day", "anchor", "clock")
    )
    assert collect_sorted_rows(result_df.where("NOT found <=> expected")) == []


def test_timestamps_round_trip_through_epoch_microseconds(spark):
    timestamps = [
        datetime(1899, 12, 31, 23, 59, 59, 999_999),
        datetime(2025, 3, 30, 1, 30),
        datetime(2025, 10, 26, 1, 30, 0, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    df = create_df(spark, [(ts,) for ts in timestamps], moment="timestamp_ntz")
    micros_df = df.select(times.to_micros("moment").alias("micros"))
    expected = [
        ((ts - datetime(1970, 1, 1)) // datetime.resolution, ts) for ts in timestamps
    ]
    assert (
        collect_sorted_rows(micros_df.withColumn("back", times.from_micros("micros")))
        == expected
    )


def test_csv_headers_and_table_columns_normalize_identically(spark):
    names = csv_text.suffix_duplicate_names(
        F.transform(F.lit([*HEADER_CASES]), csv_text.uniform_name)
    )
    assert spark.range(1).select(names).first()[0] == list(HEADER_CASES.values())
    assert csv_text.normalize_column_names(list(HEADER_CASES)) == list(
        HEADER_CASES.values()
    )


def test_single_edit_or_transposition_matches_and_shares_deletion_variant(spark):
    typos = ["1235", "123", "234", "12345", "01234", "2134", "1243"]
    non_matches = ["1234", "4231", "2143", "12", "1325"]
    candidate = F.col("text")
    reference = F.lit("1234")
    is_match = keys.is_one_edit_apart(candidate, reference) & F.arrays_overlap(
        keys.deletion_variants(candidate), keys.deletion_variants(reference)
    )
    assert evaluate_expression(spark, typos + non_matches, is_match) == {
        n: n in typos for n in typos + non_matches
    }
