"""Tests for ingesting many extract files at once."""

from datetime import datetime

from pyspark import TaskContext

from linkflow.runtime import LISTING_TASKS_SETTING
from linkflow.sources.drop_folder import DropFolder
from linkflow.streaming.intake import ExtractPickup
from tests.compare import collect_sorted_rows
from tests.samples import extract_text, record

ARRIVAL = record("1001", "A11", datetime(2025, 10, 1, 12))


def get_latest_stage_id(sc) -> int:
    return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()


def test_ingests_files_of_any_size_and_name_once_without_a_task_per_file(
    spark, tmp_path
):
    drop_dir = tmp_path / "drop"
    sc = spark.sparkContext
    drop_dir.mkdir()
    record_counts = {
        f"2025-10-01 {i}.csv": 1 for i in range(20 * sc.defaultParallelism)
    }
    record_counts |= {"2025-10-02 [1].csv": 1, "2025-10-03 long.csv": 50}
    for file_name, count in record_counts.items():
        (drop_dir / file_name).write_text(extract_text([ARRIVAL] * count))
    folder = DropFolder(spark, str(drop_dir), whole_file_bytes=2_000)
    job = ExtractPickup(spark, f"{tmp_path}/job", folder)

    start_stage_id = get_latest_stage_id(sc)
    job.drain()
    stages = map(
        sc.statusTracker().getStageInfo, range(start_stage_id, get_latest_stage_id(sc))
    )
    assert max(stage.numTasks for stage in stages if stage) < len(record_counts) / 2
    assert spark.conf.get(LISTING_TASKS_SETTING, None) is None

    expected = [
        (file_name, i + 1)
        for file_name, count in record_counts.items()
        for i in range(count)
    ]
    assert sorted(
        collect_sorted_rows(job.result.read(), "file_name", "record_no")
    ) == sorted(expected)
