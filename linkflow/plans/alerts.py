"""Dry-run the import of every extract day to flag days that would fail or only partially load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow import schema
from linkflow.plans import batch as gates
from linkflow.plans.batch import DEFAULT_RULES, Batch, ImportRules
from linkflow.runtime import materialise
from linkflow.sources import run_log
from linkflow.sources.drop_folder import DropFolder, files_per_day
from linkflow.sources.extracts import file_date, compare_batch_headers
from linkflow.sources.run_log import RunLog
from linkflow.sources.warehouse import count_yesterday

JOB = "alerts"


def evaluate_daily_imports(
    folder: DropFolder,
    attendances: DataFrame,
    log: RunLog,
    run_time: datetime,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the outcome an all-hospital import would have for each extract day, loaded or not.

    Writes only to the run log, recording each day's outcome and every file that causes a column
    count mismatch. A scheduler should alert on the days where ``failed`` is true.
    """
    run = log.start(JOB, run_time)
    files = folder.listing()
    days = files_per_day(files)
    is_stale = count_yesterday(attendances, run_time) < rules.min_attendances
    batch = Batch.link(
        folder.read(days), days, attendances, rules=rules, day_by_day=True
    )

    site_summary = batch.verdicts().groupBy("file_date")
    site_summary = site_summary.agg(
        F.count("*").alias("hospitals"),
        F.count_if(F.col("outcome") == gates.LOADED).alias("passing"),
        gates.overall_outcome().alias("by_sites"),
    )
    header_diff = compare_batch_headers(
        batch.extracts.headers(), file_date(), folder.layout
    )
    header_summary = header_diff.groupBy(
        F.col("batch").alias("file_date"), "width", "missing", "extra"
    ).agg(
        F.count_if("is_bad").alias("bad_files"),
        F.min(F.when(F.col("is_bad"), F.col("file_name"))).alias("first_bad_file"),
    )
    no_header_defaults = {
        "missing": ",".join(sorted(folder.layout.names())),
        "extra": "",
    }
    wrong_width = F.col("width") != len(schema.EXTRACT)
    batch_failure = F.when(F.lit(is_stale), gates.STALE_FEED).when(
        wrong_width, gates.WRONG_WIDTH
    )
    outcome = F.coalesce(batch_failure, "by_sites", F.lit(gates.LOADED))
    daily_results = materialise(
        files.select(file_date().alias("file_date"))
        .dropna()
        .distinct()
        .join(site_summary, "file_date", "left")
        .join(header_summary, "file_date", "left")
        .fillna(0)
        .fillna(no_header_defaults)
        .select(
            "file_date",
            "hospitals",
            F.when(batch_failure.isNull(), F.col("passing"))
            .otherwise(0)
            .alias("hospitals_passing"),
            outcome.alias("outcome"),
            (~outcome.isin(*gates.SUCCESSFUL)).alias("failed"),
            "missing",
            "extra",
            "bad_files",
            "first_bad_file",
        )
    )
    entries = daily_results.withColumn("event", F.lit(run_log.DAY_JUDGED))
    run.append(
        entries.unionByName(
            gates.build_bad_file_entries(header_diff), allowMissingColumns=True
        )
    )
    run.note(run_log.FINISHED)
    return daily_results
