"""Tests for reading a drop folder with both whole-file and line-by-line parsing."""

import csv
import random
from collections import Counter
from datetime import date

import pytest

from linkflow import schema
from linkflow.functions.csv_text import MAX_CELL_LINES
from linkflow.sources.archive import UnpackedFolder
from linkflow.sources.drop_folder import DropFolder, pending_days
from linkflow.sources.extracts import Layout
from tests.compare import collect_sorted_rows
from tests.samples import extract_text, create_df

COLUMNS = list(schema.EXTRACT)
PLAIN_CSV = extract_text(
    [{"hospital_name": "H", "call_number": "0123", "vehicle_callsign": "A1"}]
)
FIVE_COLUMN_HEADER = ' "HOSPITAL_NAME" ,\tCLINIC_ATTENDED,CALL_NUMBER,Vehicle Callsign,VehicleCallsign\r\n'


def generate_random_records() -> list[dict]:
    """Generate random records containing CSV delimiters, quotes and other special characters."""
    rng = random.Random(4)
    tokens = ["a", "é", ",", '"', "\n", "\r\n", " ", "\t", "NA", "\\"]
    return [
        {name: "".join(rng.choices(tokens, k=rng.randrange(5))) for name in COLUMNS}
        for _ in range(60)
    ] + [{"late_turnaround_reason": 'a "long" note,\n' * 5000 + "."}]


# Synthetic files, most of them deliberately malformed.
CSV_FILES = {
    "2025-11-01 plain.csv": PLAIN_CSV,
    "2025-11-01 preamble [1]+%20.csv": '\N{BYTE ORDER MARK}Report,"of\n\nthe day"\n'
    + PLAIN_CSV,
    "2025-11-02 line 100.csv": "\n" * 99 + PLAIN_CSV.rstrip(),
    "2025-11-02 line 101.csv": "\n" * 100 + PLAIN_CSV,
    "2025-11-02 twice.csv": PLAIN_CSV + PLAIN_CSV,
    "2025-11-02 lower case.csv": PLAIN_CSV.lower(),
    "2025-11-03 empty.csv": "",
    "ragged.csv": FIVE_COLUMN_HEADER
    + ' H , NA ,"0123", "A1" ,B2\r\n\r\nH\r\nH,,,,,\r\n',
    "stray.csv": FIVE_COLUMN_HEADER
    + '5" cut,,1,,\n"a\n\nb",2",2,"\n",\nc,6",3,"d,\n""e",\nf,,4,,\n',
    "random.csv": extract_text(generate_random_records(), COLUMNS[:3] + COLUMNS[:2:-1]),
    "random quoted.csv": extract_text(generate_random_records(), quoting=csv.QUOTE_ALL),
}


@pytest.fixture(scope="module")
def path(tmp_path_factory):
    folder = tmp_path_factory.mktemp("drop")
    for name, text in {**CSV_FILES, ".2025-11-09 upload.csv": PLAIN_CSV}.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.fixture(scope="module", params=[10**6, 0], ids=["whole", "by line"])
def extracts(request, spark, path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    return DropFolder(session, path, whole_file_bytes=request.param).read().stored()


def get_file_records(extracts, file_name: str, *columns: str) -> list[tuple]:
    records_df = extracts.records()
    return collect_sorted_rows(
        records_df.where(records_df.file_name == file_name), "record_no", *columns
    )


@pytest.mark.parametrize("name", list(CSV_FILES)[:3])
def test_skips_preamble_within_header_search_depth(extracts, name):
    actual = get_file_records(
        extracts, name, "hospital_name", "call_number", "vehicle_callsign"
    )
    assert actual == [(1, "H", "0123", "A1")]


def test_files_without_exactly_one_header_are_rejected(extracts, path):
    listing_df = DropFolder(extracts.rows.sparkSession, path).listing()
    assert collect_sorted_rows(extracts.rejected(listing_df)) == [
        ("2025-11-02 line 101.csv", "no_header"),
        ("2025-11-02 lower case.csv", "no_header"),
        ("2025-11-02 twice.csv", "many_headers"),
        ("2025-11-03 empty.csv", "no_header"),
    ]


def test_ragged_records_are_parsed_and_reported(extracts):
    actual = get_file_records(extracts, "ragged.csv", *COLUMNS[:4], "vehicle_callsign")
    null_padded = ("H", None, None, None, None)
    assert actual == [
        (1, "H", None, "0123", None, "A1"),
        (2, *null_padded),
        (3, *null_padded),
    ]
    ragged = collect_sorted_rows(
        extracts.ragged(), "record_no", "cells", "header_cells", "problem"
    )
    assert ragged == [(2, 1, 5, "short"), (3, 6, 5, "long")]


def test_quote_in_unquoted_field_does_not_merge_records(extracts):
    assert get_file_records(
        extracts, "stray.csv", *COLUMNS[:3], "vehicle_callsign"
    ) == [
        (1, '5" cut', None, "1", None),
        (2, "a\n\nb", '2"', "2", "\n"),
        (3, "c", '6"', "3", 'd,\n"e'),
        (4, "f", None, "4", None),
    ]


@pytest.mark.parametrize("name", ["random.csv", "random quoted.csv"])
def test_records_round_trip_through_csv(extracts, name):
    def normalize_cell(cell: str) -> str | None:
        return None if cell.strip(" \t") in ("", "NA") else cell.strip(" \t")

    expected = [
        (record_no, *(normalize_cell(record.get(column, "")) for column in COLUMNS))
        for record_no, record in enumerate(generate_random_records(), 1)
    ]
    assert get_file_records(extracts, name, *COLUMNS) == expected


def test_malformed_quoting_drops_no_records_in_either_parse_mode(spark, tmp_path):
    def build_unclosed_quote_csv(
        quote_row: int, num_rows: int, last_cell: str = '"a, b"'
    ) -> str:
        cells = {num_rows - 1: last_cell, quote_row: '"no bed'}
        return "".join(f"H,,{n},A1,{cells.get(n, '')}\n" for n in range(num_rows))

    rng = random.Random(7)
    tokens = ["a", ",", ",", '"', '"', "\n", "\r\n", "\r", " "]
    bodies = {
        f"at {index}": build_unclosed_quote_csv(index, 100) for index in (0, 50, 99)
    }
    bodies["closed in time"] = build_unclosed_quote_csv(0, MAX_CELL_LINES + 1, '5"')
    bodies["closed too late"] = build_unclosed_quote_csv(0, MAX_CELL_LINES + 2, '5"')
    bodies |= {f"noise {n}": "".join(rng.choices(tokens, k=60)) for n in range(30)}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes((FIVE_COLUMN_HEADER + body).encode())

    whole_file_rows, line_mode_rows = (
        collect_sorted_rows(
            DropFolder(spark, str(tmp_path), whole_file_bytes=limit).read().records()
        )
        for limit in (10**6, 0)
    )
    assert whole_file_rows == line_mode_rows
    counts = Counter(name for name, *_ in whole_file_rows)
    assert [counts[name] for name in list(bodies)[:5]] == [
        100,
        100,
        100,
        1,
        MAX_CELL_LINES + 2,
    ]


def test_reads_only_files_for_days_missing_from_target(spark, path):
    folder = DropFolder(spark, path)
    target_df = create_df(
        spark, [(date(2025, 11, 2),), (None,)], date_at_hospital="date"
    )
    days = pending_days(folder.listing(), target_df)
    assert days == {date(2025, 11, 1): 2, date(2025, 11, 3): 1}
    assert collect_sorted_rows(folder.read(days).headers(), "file_name") == [
        (n,) for n in list(CSV_FILES)[:2]
    ]
    assert folder.read([]).rows.isEmpty()


def test_supports_custom_header_layout(spark, tmp_path):
    (tmp_path / "a.csv").write_text("SITE,Incident No,CALL_NUMBER\nH,0123,unrelated\n")
    layout = Layout(["SITE"], {"hospital_name": "SITE", "call_number": "Incident No"})
    records_df = DropFolder(spark, str(tmp_path), layout).read().records()
    assert collect_sorted_rows(records_df, "hospital_name", "call_number") == [
        ("H", "0123")
    ]
    with pytest.raises(ValueError, match="no columns"):
        Layout(headings={"incident": "Incident No"})


def test_unpacking_preserves_file_names_and_prevents_path_traversal(spark, tmp_path):
    names = sorted(
        ["../up.csv", ".hidden", "_x", "a b+c%20:é*[1].csv", "x._COPYING_", "a,b=c"]
    )
    names = sorted([*names, "é" * 110 + ".csv", "%" * 200, "%C3%A9"])
    files_df = create_df(
        spark,
        [(name, PLAIN_CSV) for name in names],
        file_name="string",
        content="string",
    )
    folder = UnpackedFolder(spark, str(tmp_path / "drop")).land(files_df)
    assert [entry.name for entry in tmp_path.iterdir()] == ["drop"]
    assert collect_sorted_rows(folder.listing()) == [(name,) for name in names]
    assert collect_sorted_rows(folder.read().records(), "file_name") == [
        (name,) for name in names
    ]
