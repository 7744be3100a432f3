"""Generate a small synthetic dataset with many ties, nulls, duplicates and malformed strings.

Values are drawn from short lists to force edge cases: the same call at several hospitals, one
encounter with several timestamps, gaps exactly on a window boundary, and a DST transition.
"""

import csv
import random
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from linkflow import schema
from linkflow.settings import AMBULANCE_SERVICE, HOME_HOSPITAL
from tests.samples import attendance, extract_text, handover, record, table

HOSPITALS = [HOME_HOSPITAL, HOME_HOSPITAL, "Hôpital d'Été", HOME_HOSPITAL.upper(), ""]
CALLS = [
    "10000012",
    "10000021",
    "10000013",
    "1000001",
    "01000001",
    "55556666",
    "7777",
    "",
    None,
]
CALLSIGNS = ["A12", "a12", "A345", "NA12", "B77", "straße12", None]
LAGS_S = [0, 0, 300, -300, 600, 600.001, -1800, 1800, 1800.001, 3600, -86_400, 86_400.5]
WAITS_S = [0, 1, 900, 901, 1800, 2700, 2701, 3600, 7200, 7201, 86_340, -60]
NOTES = [None, None, " ", "No  BED", "no\r\nbed", 'said "wait", then left', "É" * 300]
BAD_CELLS = [
    None,
    "",
    " 1",
    "#N/A",
    "31/02/2025",
    "24:00",
    "1e3",
    "１２",
    "12\n",
    "1/1/0000",
]
GOOD_CELLS = {
    "date": ["1/2/25", "01-02-2025", "1.2.2025", "1-fEB-2025", "29/02/2024"],
    "timestamp_ntz": ["30/3/2025 1:30", "26-Oct-2025 01:30", "1/2/25 23:59"],
    "double": ["0", "-1.50", "1440"],
    "int": ["0", "1", "-999999999"],
    "string": ["Category 1", "Category 2", "Yes"],
}
MATCH_TYPES = [schema.BY_KEY, schema.BY_VEHICLE, schema.BY_CALL, schema.BY_TIME]

BACKLOG_NIGHT = datetime(2025, 10, 25, 23)
TARGET_NIGHTS = [datetime(2025, 9, day, 22) for day in (7, 13, 14, 21, 26, 27)]


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.attendances: list[dict] = []
        self.serial = count(20_000_000)

    def maybe(self, value):
        return value if self.random() < 0.9 else None

    def moment(self, start: datetime) -> datetime:
        return start + timedelta(minutes=10 * self.randrange(36))

    def attend(self, call, callsign, arrived_at: datetime, hospital: str | None) -> int:
        """Add an attendance with a full, partial or missing call identifier; return its ID."""
        identifiers = [f"{call} {callsign}"] * 4 + [
            f"{callsign}/{call}",
            call,
            callsign,
            "",
            None,
        ]
        check_in = arrived_at + timedelta(seconds=self.choice(LAGS_S))
        row = attendance(
            self.choice([next(self.serial)] * 3 + [self.randrange(-3, 9)]),
            self.choice(identifiers),
            self.maybe(check_in),
            hospital_name=self.choice([hospital] * 8 + [*HOSPITALS[2:], None]),
            local_patient_identifier=self.maybe(self.choice("abcA")),
            check_out_date_time=self.maybe(
                check_in + timedelta(seconds=self.choice(WAITS_S))
            ),
            arrival_mode_mnemonic=self.choice(
                ["Ambulance", "Ambulance", "ambulance", None]
            ),
            conveying_ambulance_trust=self.choice(
                [AMBULANCE_SERVICE] * 4 + ["Other", None]
            ),
            loaded_at=datetime.combine(arrived_at.date() + timedelta(1), time(8, 45)),
        )
        amended = {**row, "local_patient_identifier": None, "check_out_date_time": None}
        self.attendances += [row, *self.choice([[], [], [], [], [row], [amended]])]
        return row["encntr_id"]

    def odd_record(self, start: datetime, hospital: str | None) -> dict:
        call = self.choice([*CALLS, *[str(next(self.serial))] * 6])
        callsign = self.choice(CALLSIGNS)
        arrived_at = self.moment(start)
        encounter_ids = [
            self.attend(
                self.choice([call] * 3 + CALLS[:1]), callsign, arrived_at, hospital
            )
            for _ in range(self.choice([0, 1, 1, 2]))
        ]
        cells = {
            name: self.choice(self.choice([GOOD_CELLS[dtype], BAD_CELLS]))
            for name, dtype in schema.EXTRACT.items()
        }
        for time_col in schema.EVENT_CLOCKS.values():
            ts = arrived_at + timedelta(seconds=self.choice(WAITS_S))
            cells[time_col] = self.choice(
                [f"{ts:%H:%M:%S}", f"{ts.hour}:{ts:%M}", "7:5"]
            )
        cells |= {
            "late_turnaround_reason": self.choice(NOTES),
            "patients": encounter_ids,
        }
        return cells | record(
            call, callsign, self.maybe(arrived_at), hospital_name=hospital
        )

    def sound_record(self, start: datetime) -> dict:
        """Generate a home hospital record that passes every quality gate."""
        call = str(next(self.serial))
        arrived_at = self.moment(start)
        callsign = f"C{call[-3:]}"
        loaded_at = start + timedelta(hours=self.choice([6, 15]))
        identifier = self.choice([f"{call} {callsign}", call, callsign, None])
        self.attendances.append(
            attendance(int(call), identifier, arrived_at, loaded_at=loaded_at)
        )
        return record(
            call, callsign, arrived_at, late_turnaround_reason=self.choice(NOTES)
        )

    def backlog(self) -> list[dict]:
        nights = [BACKLOG_NIGHT] * 3 + [BACKLOG_NIGHT - timedelta(1)]
        rows = [
            self.odd_record(self.choice(nights), self.maybe(self.choice(HOSPITALS)))
            for _ in range(220)
        ]
        rows += self.choices(rows, k=20) + rows[:1] * 20
        return [{"row_id": row_id, **row} for row_id, row in enumerate(rows, -5)]

    def stored_rows(self, size: int) -> list[dict]:
        rows = {}
        for _ in range(size):
            call, callsign = self.choice([*CALLS, str(next(self.serial))]), self.choice(
                CALLSIGNS
            )
            callsign = self.choice(
                [callsign and callsign.upper(), f"D{self.randrange(10, 99)}"]
            )
            hospital = self.choice(HOSPITALS)
            arrived_at = self.moment(self.choice(TARGET_NIGHTS))
            encounter_id = self.choice(
                [self.attend(call, callsign, arrived_at, hospital)] * 3 + [99]
            )
            key = " - ".join(
                "NA" if part is None else part for part in (call, callsign)
            )
            rows[key] = handover(
                key,
                self.maybe(arrived_at),
                call_number=call,
                vehicle_callsign=callsign,
                hospital_name=hospital,
                hospital_area=self.choice(["North", "South", None]),
                call_category_gov_standard=self.maybe(
                    self.choice(GOOD_CELLS["string"])
                ),
                date_of_call=self.maybe(arrived_at.date()),
                overall_turnaround_tim_emins=self.choice([None, 15.0, 15.52, 1440.0]),
                a2h_0m_15m=self.choice([None, 0, 1]),
                late_turnaround_reason=self.choice(NOTES),
            )
            for event in list(schema.EVENT_CLOCKS)[1:]:
                rows[key][event] = self.maybe(
                    arrived_at + timedelta(seconds=self.choice(WAITS_S))
                )
            if self.random() < 0.6:
                rows[key] |= {
                    "encntr_id": encounter_id,
                    "match_type": self.choice(MATCH_TYPES),
                }
        return list(rows.values())

    def files(self) -> Iterator[tuple[str, datetime, str]]:
        columns = list(schema.EXTRACT)
        for day in (
            date(2025, 9, 24),
            date(2025, 9, 27),
            date(2025, 11, 8),
            date(2025, 11, 9),
        ):
            start = datetime.combine(day, time(18))
            landed_at = start + timedelta(hours=15)
            valid_csv = extract_text(self.sound_record(start) for _ in range(8))
            yield f"{day} (a).csv", landed_at, '\N{BYTE ORDER MARK}Report, "daily"\n\n' + valid_csv

            hospitals = [*HOSPITALS[2:], "Fen Cottage", "Moor Cottage", None]
            dirty_rows = [
                self.odd_record(start, self.choice(hospitals)) for _ in range(14)
            ]
            shuffled = columns[:3] + self.sample(columns[3:], len(columns) - 3)
            text = extract_text(
                dirty_rows, shuffled, quoting=csv.QUOTE_ALL, lineterminator="\r\n"
            )
            ragged = f"\r\n Ragged ,NA,{next(self.serial)}\r\nRagged,,{next(self.serial)}{',' * 40}"
            yield f"{day} [b] 100%+é:.csv", landed_at - timedelta(
                hours=1
            ), text + ragged

            yield f"{day} empty.csv", landed_at, ""
            yield f"{day} twice.csv", landed_at, valid_csv + valid_csv
            yield f"{day} deep.csv", landed_at + timedelta(1), "\n" * 100 + valid_csv
            yield f"_copy/of {day}.csv", landed_at, extract_text(
                dirty_rows, [*columns[:-1], "X", "x", "?"]
            )
        yield "2025-02-30.csv", landed_at, valid_csv

    def reviews(self, backlog: list[dict]) -> Iterator[tuple]:
        for review_id in range(600):
            arrival = self.choice([*backlog, {"row_id": 10**12, "patients": []}])
            encounter_id = self.choice([*arrival["patients"], self.randrange(-4, 9)])
            reviewed_on = date(2025, 10, self.choice([22, 23, 24]))
            verdict = self.choice([True, False, None])
            yield review_id, arrival["row_id"], encounter_id, reviewed_on, verdict


def write_edge_case_data(folder: Path, seed: int = 1) -> None:
    """Write every table of the edge-case dataset to ``folder`` as Parquet."""
    generator = _EdgeCaseGenerator(seed)
    backlog = generator.backlog()
    tables = {
        "ambulance_arrivals": backlog,
        "link_reviews": list(generator.reviews(backlog)),
        "handover_imports": generator.stored_rows(260),
        "handover_stage": generator.stored_rows(40),
        "extract_files": list(generator.files()),
    }
    walk_in = {
        "encntr_id": 1,
        "check_in_date_time": datetime(2025, 11, 9),
        "loaded_at": datetime(2025, 11, 10, 8, 45),
    }
    tables["ed_attendances"] = generator.attendances + [walk_in] * 175
    for name, rows in tables.items():
        path = folder / f"{name}.parquet"
        pq.write_table(table(rows, schema.TABLES[name]), path, row_group_size=100)
