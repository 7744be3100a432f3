"""Tests for the side effects of import jobs that succeed, fail validation or are interrupted."""

from dataclasses import dataclass, replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from linkflow import schema
from linkflow.operators.checks import DataQualityError
from linkflow.plans.alerts import evaluate_daily_imports
from linkflow.plans.backfill import backfill
from linkflow.plans.batch import ImportRules
from linkflow.plans.catch_up import catch_up
from linkflow.plans.daily import RunReport, run_import
from linkflow.plans.history import HandoverHistory
from linkflow.plans.relink import relink
from linkflow.plans.store import (
    REJECTED_BACKLOG,
    REJECTED_FILES,
    REJECTED_RECORDS,
    ImportStore,
)
from linkflow.settings import HOME_HOSPITAL
from linkflow.sources.drop_folder import DropFolder
from tests.compare import collect_sorted_rows
from tests.samples import (
    attendance,
    extract_text,
    feed,
    create_df,
    handover,
    record,
    records,
)

RUN_TIME = datetime(2025, 11, 10, 8, 45)
NOON_BY_DAY = {day: datetime(2025, 11, day, 12) for day in range(1, 10)}
RULES = ImportRules(min_attendances=1)

OLD_KEY, NEW_KEY = "1000 - A10", "1001 - A11"
NEW_RECORD = record("1001", "a11", NOON_BY_DAY[9])
SAME_VEHICLE_RECORDS = [
    record(call, "A11", NOON_BY_DAY[9]) for call in ("2001", "2002")
]


class SimulatedCrash(Exception):
    pass


def cut_power() -> None:
    raise SimulatedCrash


@dataclass(frozen=True)
class ImportHarness:
    """A drop folder, an attendance feed and a store seeded with one target row for 1 November."""

    root: Path
    folder: DropFolder
    attendances: DataFrame
    store: ImportStore

    def drop(self, file_name: str, text: str) -> None:
        (self.root / "drop" / file_name).write_text(text)

    def run(
        self, hospital: str | None = HOME_HOSPITAL, rules=RULES, **options
    ) -> RunReport:
        inputs = self.folder, self.attendances, self.store
        return run_import(*inputs, RUN_TIME, hospital, rules=rules, **options)

    def catch_up(self, rules=RULES, **options) -> dict[date, str]:
        return catch_up(
            self.folder, self.attendances, self.store, RUN_TIME, rules, **options
        )

    def links(self) -> list[tuple]:
        return collect_sorted_rows(self.store.target.read(), "primary_key", "encntr_id")

    def logged(self, *columns: str) -> list[tuple]:
        log_df = self.store.log.read().orderBy("logged_at", *columns)
        return [tuple(entry) for entry in log_df.select(*columns).collect()]

    def files(self) -> set[Path]:
        return {file.relative_to(self.root) for file in self.root.rglob("*")}


@pytest.fixture
def site(spark, tmp_path) -> ImportHarness:
    (tmp_path / "drop").mkdir()
    store = ImportStore.under(spark, str(tmp_path))
    store.target.overwrite(
        create_df(spark, [handover(OLD_KEY, NOON_BY_DAY[1])], **schema.HANDOVER)
    )
    attendances_df = feed(spark, [attendance(901, "1001 A11", NOON_BY_DAY[9])])
    return ImportHarness(
        tmp_path, DropFolder(spark, str(tmp_path / "drop")), attendances_df, store
    )


def test_import_stages_merges_backs_up_and_logs_then_rerun_finds_no_new_files(site):
    site.drop(
        "2025-11-09.csv",
        extract_text([NEW_RECORD, {**NEW_RECORD, "hospital_name": "Far"}]),
    )
    site.drop("2025-11-09 failed export.csv", "No data\n")
    site.drop(
        "2025-11-01 loaded.csv", extract_text([record("7777", "A77", NOON_BY_DAY[1])])
    )
    site.drop("notes.txt", "")

    assert site.run() == RunReport(
        "loaded", 1, pending_files=2, target_rows=2, inserted=1
    )
    assert site.links() == [(OLD_KEY, None), (NEW_KEY, 901)]
    staged = collect_sorted_rows(
        site.store.stage.read(), "primary_key", "match_type", "import_datetime"
    )
    assert staged == [(NEW_KEY, schema.BY_KEY, RUN_TIME)]
    assert collect_sorted_rows(site.store.backup.read()) == collect_sorted_rows(
        site.store.target.read()
    )
    assert collect_sorted_rows(
        site.store.quarantined(REJECTED_FILES), "file_name", "reason"
    ) == [
        ("2025-11-09 failed export.csv", "no_header"),
        ("notes.txt", "no_date"),
    ]

    files_before = site.files()
    assert site.run().outcome == "no_new_files"
    assert files_before < site.files()
    assert site.logged("event", "outcome") == [
        ("started", None),
        ("site", "loaded"),
        ("finished", "loaded"),
        ("started", None),
        ("finished", "no_new_files"),
    ]


@pytest.mark.parametrize(
    ("gate", "text", "rules"),
    [
        ("stale_feed", extract_text([NEW_RECORD]), ImportRules(min_attendances=2)),
        (
            "wrong_width",
            extract_text([NEW_RECORD] * 2, [*schema.EXTRACT, "extra"]),
            RULES,
        ),
        ("shared_attendance", extract_text(SAME_VEHICLE_RECORDS), RULES),
    ],
    ids=["stale_feed", "wrong_width", "shared_attendance"],
)
def test_failed_quality_gate_writes_only_run_log(site, gate, text, rules):
    site.drop("2025-11-09.csv", text)
    files_before = site.files()
    assert site.run(rules=rules).outcome == gate
    assert {file.parts[0] for file in site.files() ^ files_before} == {"run_log"}


def test_import_validates_each_hospital_and_quarantines_failures(spark, site):
    records_by_hospital = {
        HOME_HOSPITAL: [NEW_RECORD],
        "Repeats": [record("3001", "A31", NOON_BY_DAY[9])],
        "Repeats too": [record("3001", "A31", NOON_BY_DAY[9])],
        "Fans out": [record("4001", None, NOON_BY_DAY[9])],
        "Shares": SAME_VEHICLE_RECORDS,
        None: [NEW_RECORD],
    }
    references = [
        (902, "4001", "Fans out"),
        (903, "4001", "Fans out"),
        (904, "A11", "Shares"),
    ]
    extra_attendances = [
        attendance(encntr_id, text, NOON_BY_DAY[9], hospital_name=name)
        for encntr_id, text, name in references
    ]
    site = replace(
        site, attendances=site.attendances.union(feed(spark, extra_attendances))
    )
    rows = [
        {**row, "hospital_name": name}
        for name in records_by_hospital
        for row in records_by_hospital[name]
    ]
    site.drop("2025-11-09.csv", extract_text(rows))

    assert site.run(hospital=None).outcome == "partly_loaded"
    failures = [
        ("Fans out", "row_count"),
        ("Repeats", "repeated_key"),
        ("Repeats too", "repeated_key"),
        ("Shares", "shared_attendance"),
    ]
    assert site.links() == [(OLD_KEY, None), (NEW_KEY, 901)]
    quarantined = collect_sorted_rows(
        site.store.quarantined(REJECTED_RECORDS), "hospital_name", "reason"
    )
    assert quarantined == [*failures, failures[-1], (None, "no_hospital")]
    assert {*failures, (HOME_HOSPITAL, "loaded")} < set(
        site.logged("hospital_name", "outcome")
    )


def test_column_count_mismatch_reports_offending_files_and_columns(site):
    site.drop("2025-11-09 a.csv", extract_text([], list(schema.EXTRACT)[:-1]))
    site.drop("2025-11-09 b.csv", extract_text([], [*schema.EXTRACT, "ward"]))
    site.drop("2025-11-09 c.csv", extract_text([], [*list(schema.EXTRACT)[:-1], "bay"]))
    report = site.run()
    assert (report.missing, report.extra, report.file_name) == (
        "",
        "bay,ward",
        "2025-11-09 b.csv",
    )
    assert site.logged("event", "file_name", "missing", "extra")[1:3] == [
        ("bad_file", "2025-11-09 b.csv", "", "ward"),
        ("bad_file", "2025-11-09 c.csv", "late_turnaround_reason", "bay"),
    ]


def test_alerts_evaluate_each_day_and_write_only_run_log(site):
    other_hospital_records = [
        {**record("5", "A55", NOON_BY_DAY[8]), "hospital_name": "Far"}
    ]
    site.drop("2025-11-01.csv", extract_text([]))
    site.drop("2025-11-05.csv", "")
    site.drop("2025-11-06.csv", extract_text([NEW_RECORD], [*schema.EXTRACT, "ward"]))
    site.drop("2025-11-07.csv", extract_text([NEW_RECORD] * 2))
    site.drop("2025-11-08.csv", extract_text([NEW_RECORD] * 2 + other_hospital_records))
    files_before = site.files()

    alerts_df = evaluate_daily_imports(
        site.folder, site.attendances, site.store.log, RUN_TIME, RULES
    )
    assert [(day.day, *rest) for day, *rest in collect_sorted_rows(alerts_df)] == [
        (1, 0, 0, "loaded", False, "", "", 0, None),
        (5, 0, 0, "wrong_width", True, ",".join(sorted(schema.EXTRACT)), "", 0, None),
        (6, 1, 0, "wrong_width", True, "", "ward", 1, "2025-11-06.csv"),
        (7, 1, 0, "nothing_loaded", True, "", "", 0, None),
        (8, 2, 1, "partly_loaded", False, "", "", 0, None),
    ]
    assert {file.parts[0] for file in site.files() ^ files_before} == {"run_log"}
    assert ("bad_file", "2025-11-06.csv", "ward") in site.logged(
        "event", "file_name", "extra"
    )


def test_backup_deletes_only_previous_backups_from_same_store_instance(spark, site):
    site.store.back_up()
    site.store.back_up()
    assert site.store.backup.superseded_files() == []
    previous_backup_df = site.store.backup.read()
    assert (
        ImportStore.under(spark, str(site.root)).back_up()
        == previous_backup_df.count()
        == 1
    )


def test_history_retains_overwritten_versions(spark, tmp_path):
    history = HandoverHistory(spark, str(tmp_path))
    first_batch = [handover(key, NOON_BY_DAY[1]) for key in "abcd"]
    second_batch = [
        handover("a", NOON_BY_DAY[1], import_datetime=RUN_TIME),
        handover("b", NOON_BY_DAY[2]),
        handover("c", None),
        handover("d", NOON_BY_DAY[1], hospital_name="Far"),
    ]
    for load_id, rows in [
        (1, first_batch),
        (2, second_batch),
        (2, second_batch),
        (3, first_batch[1:2]),
    ]:
        history.apply(load_id, create_df(spark, rows, **schema.HANDOVER))

    history_columns = ["primary_key", "version", "from_load", "to_load", "ended_by"]
    assert collect_sorted_rows(history.read(), *history_columns) == [
        ("a", 1, 1, None, None),
        ("b", 1, 1, 2, "key_reuse"),
        ("b", 2, 2, 3, "key_reuse"),
        ("b", 3, 3, None, None),
        ("c", 1, 1, 2, "correction"),
        ("c", 2, 2, None, None),
        ("d", 1, 1, 2, "key_reuse"),
        ("d", 2, 2, None, None),
    ]
    expected_df = create_df(
        spark, first_batch[:1] + second_batch[1:], **schema.HANDOVER
    )
    assert collect_sorted_rows(history.as_of(2)) == collect_sorted_rows(expected_df)


def test_crash_after_staging_leaves_target_intact_for_rerun(site):
    site.drop("2025-11-09.csv", extract_text(SAME_VEHICLE_RECORDS))
    one_to_one_rules = replace(RULES, one_to_one=True)
    with pytest.raises(SimulatedCrash):
        site.run(rules=one_to_one_rules, before_merge=cut_power)
    assert site.store.stage.read().count() == 2
    assert site.links() == [(OLD_KEY, None)]
    assert not site.store.backup.exists()

    site.run(rules=one_to_one_rules)
    assert site.links() == [(OLD_KEY, None), ("2001 - A11", 901), ("2002 - A11", None)]
    assert site.logged("event") == [
        ("started",),
        ("started",),
        ("site",),
        ("finished",),
    ]


def test_catch_up_skips_invalid_day_and_resumes_from_first_unfinished_day(site):
    # The file for the 8th has a record dated the 9th, so the 9th looks already loaded on resume.
    site.drop("2025-11-07.csv", extract_text([NEW_RECORD], list(schema.EXTRACT)[:-1]))
    site.drop(
        "2025-11-08.csv", extract_text([record("1008", "A18", datetime(2025, 11, 9))])
    )
    site.drop("2025-11-09.csv", extract_text([NEW_RECORD]))
    merge_hooks = iter([lambda: None, cut_power])
    with pytest.raises(SimulatedCrash):
        site.catch_up(days_per_step=2, before_merge=lambda: next(merge_hooks)())
    assert site.links() == [(OLD_KEY, None), ("1008 - A18", None)]

    files_before = site.files()
    assert site.catch_up(ImportRules(min_attendances=2)) == {
        date(2025, 11, 9): "stale_feed"
    }
    assert {file.parts[0] for file in site.files() ^ files_before} == {"run_log"}

    assert site.catch_up() == {date(2025, 11, 9): "loaded"}
    assert site.links() == [(OLD_KEY, None), (NEW_KEY, 901), ("1008 - A18", None)]
    assert site.store.backup.read().count() == 3
    entries = site.logged("event", "file_date", "outcome")
    finished_days = [
        (day.day, outcome) for event, day, outcome in entries if event == "day_finished"
    ]
    assert finished_days == [(7, "wrong_width"), (8, "loaded"), (9, "loaded")]


def test_backfill_loads_latest_record_per_key_and_quarantines_the_rest(spark, site):
    backlog = [
        record("1001", "A11", None),
        NEW_RECORD,
        {**NEW_RECORD, "hospital_name": None},
    ]
    assert backfill(
        records(spark, backlog), site.attendances, site.store, RUN_TIME
    ) == (1, 0)
    assert site.links() == [(OLD_KEY, None), (NEW_KEY, 901)]
    quarantined = collect_sorted_rows(
        site.store.quarantined(REJECTED_BACKLOG), "row_id", "reason"
    )
    assert quarantined == [(1, "superseded"), (3, "no_hospital")]
    assert site.logged("event", "target_rows") == [("started", None), ("finished", 2)]


def test_relink_excludes_already_linked_attendances(spark, site):
    linked_row = handover(
        NEW_KEY, NOON_BY_DAY[1], encntr_id=901, match_type=schema.BY_TIME
    )
    site.store.target.append(create_df(spark, [linked_row], **schema.HANDOVER))
    rows_before = collect_sorted_rows(site.store.target.read())
    late_attendances_df = feed(
        spark,
        [
            attendance(901, "1000 A10", NOON_BY_DAY[1]),
            attendance(902, "A10", NOON_BY_DAY[1]),
        ],
    )

    assert relink(late_attendances_df, site.store, RUN_TIME) == 1
    relinked_row = (*rows_before[0][:-3], 902, schema.BY_VEHICLE, RUN_TIME)
    assert collect_sorted_rows(site.store.target.read()) == [
        relinked_row,
        rows_before[1],
    ]


def test_merge_rejects_duplicate_keys_in_staging_table(spark, site):
    site.store.stage.overwrite(
        create_df(spark, [handover(NEW_KEY, None)] * 2, **schema.HANDOVER)
    )
    with pytest.raises(DataQualityError, match="staged keys must be unique"):
        site.store.merge_stage()
    assert site.links() == [(OLD_KEY, None)]
