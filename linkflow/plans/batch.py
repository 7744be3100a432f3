"""An import batch: its parsed records, their links and the results of the data quality gates."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow import schema, settings
from linkflow.functions.times import wall_clock
from linkflow.linkage.cascade import LinkageResult, run_cascade
from linkflow.linkage.gates import number_duplicate_keys
from linkflow.linkage.pool import Pool, prepare_arrivals, prepare_attendances
from linkflow.linkage.tiers import STANDARD_TIERS, Tiers
from linkflow.operators.joins import null_safe_join
from linkflow.operators.ranking import find_duplicate_keys
from linkflow.records.arrivals import primary_key, parse_records
from linkflow.records.attendances import require_unique_keys
from linkflow.runtime import counting, materialise, run_concurrently
from linkflow.sources import run_log, warehouse
from linkflow.sources.extracts import Extracts, file_date

# Import outcomes: one per quality gate, in evaluation order, followed by success.
STALE_FEED = "stale_feed"
NO_NEW_FILES = "no_new_files"
WRONG_WIDTH = "wrong_width"
DUPLICATE_KEY = "repeated_key"
ROW_COUNT = "row_count"
SHARED_ATTENDANCE = "shared_attendance"
LOADED = "loaded"

# Additional outcomes of an all-hospital import, when all or some hospitals are rejected.
NOTHING_LOADED = "nothing_loaded"
PARTLY_LOADED = "partly_loaded"
SUCCESSFUL = (LOADED, PARTLY_LOADED, NO_NEW_FILES)

# Reason for rejecting a record before any gate runs.
NO_HOSPITAL = "no_hospital"


@dataclass(frozen=True)
class ImportRules:
    """Linkage and validation settings. ``one_to_one`` resolves conflicts instead of failing."""

    service: str = settings.AMBULANCE_SERVICE
    min_attendances: int = settings.MIN_DAILY_ATTENDANCES
    tiers: Tiers = STANDARD_TIERS
    one_to_one: bool = False


DEFAULT_RULES = ImportRules()


def overall_outcome() -> Column:
    """Aggregate site outcomes into one that says whether none, some or all sites loaded."""
    site_count = F.count("*")
    passed_count = F.count_if(F.col("outcome") == LOADED)
    incomplete_outcome = F.when(passed_count > 0, PARTLY_LOADED).otherwise(
        NOTHING_LOADED
    )
    return F.when(passed_count == site_count, LOADED).otherwise(incomplete_outcome)


def build_bad_file_entries(header_diff: DataFrame) -> DataFrame:
    """Build log entries for the files that cause a column count mismatch in their batch.

    ``header_diff`` is the output of ``compare_batch_headers``.
    """
    return header_diff.where(
        F.col("is_bad") & (F.col("width") != len(schema.EXTRACT))
    ).select(
        F.lit(run_log.BAD_FILE).alias("event"),
        F.lit(WRONG_WIDTH).alias("outcome"),
        file_date().alias("file_date"),
        "file_name",
        F.col("own_missing").alias("missing"),
        F.col("own_extra").alias("extra"),
    )


def build_handover_rows(
    records: DataFrame, links: DataFrame, run_time: datetime
) -> DataFrame:
    """Join parsed records to their links on ``row_id`` and project to the target schema."""
    linked = records.join(links.select("row_id", "encntr_id", "match_type"), "row_id")
    return linked.withColumn("import_datetime", wall_clock(run_time)).select(
        *schema.HANDOVER
    )


@dataclass(frozen=True)
class Batch:
    """Parsed extract files with their typed ``records`` and ``linkage`` result.

    A site is a hospital or, in a batch linked day by day, a hospital on one ``file_date``.
    """

    extracts: Extracts
    records: DataFrame
    linkage: LinkageResult

    @classmethod
    def link(
        cls,
        extracts: Extracts,
        days: Collection[date],
        attendances: DataFrame,
        hospital: str | None = None,
        rules: ImportRules = DEFAULT_RULES,
        day_by_day: bool = False,
    ) -> "Batch":
        """Link the records of one or all hospitals to attendances in a window around ``days``."""
        spark = attendances.sparkSession
        hospital_col = F.col("hospital_name")
        hospital_filter = (
            hospital_col.isNotNull() if hospital is None else hospital_col == hospital
        )
        site_cols = ("file_date", "hospital_name") if day_by_day else ("hospital_name",)
        filter_to_window = (
            warehouse.around_each_day if day_by_day else warehouse.around_days
        )
        in_window = filter_to_window(attendances.where(hospital_filter), days)
        extracts, (candidates, candidate_count) = run_concurrently(
            spark,
            lambda: extracts.stored(None if hospital is None else hospital_filter),
            lambda: counting(
                materialise, prepare_attendances(in_window, site_cols, rules.service)
            ),
        )

        metadata_cols = {
            "row_id": F.struct("file_name", "record_no"),
            "file_date": file_date(),
        }
        records = parse_records(
            extracts.records().where(hospital_filter).withColumns(metadata_cols)
        )
        pool = Pool(
            prepare_arrivals(records, site_cols),
            candidates,
            site_cols,
            extracts.stored_records + candidate_count,
        )
        linkage, _ = run_concurrently(
            spark,
            lambda: run_cascade(pool, rules.tiers, rules.one_to_one),
            lambda: require_unique_keys(
                number_duplicate_keys(pool), site_cols, "primary_key"
            ),
        )
        return cls(extracts, records, linkage)

    @property
    def site(self) -> list[str]:
        return list(self.linkage.scope)

    def column_names(self) -> DataFrame:
        """Return the distinct ``column_name`` values of the accepted headers per ``file_date``."""
        names = F.explode("names").alias("column_name")
        return (
            self.extracts.headers()
            .select(file_date().alias("file_date"), names)
            .distinct()
        )

    def has_full_width(self) -> bool:
        """Return whether the distinct column count across all files matches the extract schema."""
        return self.column_names().select("column_name").distinct().count() == len(
            schema.EXTRACT
        )

    def verdicts(self, batch_failure: Column | None = None) -> DataFrame:
        """Return ``records``, ``batch_rows``, ``unmatched`` and the gate ``outcome`` per site.

        ``batch_failure`` names a gate that failed before the per-site gates, and is null otherwise.
        The primary key excludes the hospital, so a key duplicated across two hospitals fails both.
        """
        key_cols = [*self.site[:-1], "primary_key"]
        arrivals = self.linkage.by_arrival()
        arrivals = null_safe_join(
            arrivals, find_duplicate_keys(arrivals, key_cols), key_cols
        )
        outcome = (
            F.when(F.count("n") > 0, DUPLICATE_KEY)
            .when(F.sum("pairs") > F.count("*"), ROW_COUNT)
            .when(
                F.count("encntr_id") > F.count_distinct("encntr_id"), SHARED_ATTENDANCE
            )
            .otherwise(LOADED)
        )
        if batch_failure is not None:
            outcome = F.coalesce(batch_failure, outcome)
        return arrivals.groupBy(*self.site).agg(
            F.count("*").alias("records"),
            F.sum("pairs").alias("batch_rows"),
            F.count_if(F.isnull("encntr_id")).alias("unmatched"),
            outcome.alias("outcome"),
        )

    def passing_links(self, site_results: DataFrame) -> DataFrame:
        """Return the arrivals and their links for the sites that passed validation."""
        passed_sites = site_results.where(F.col("outcome") == LOADED).select(*self.site)
        return null_safe_join(
            self.linkage.by_arrival(), passed_sites, self.site, "left_semi"
        )

    def failing_records(self, site_results: DataFrame) -> DataFrame:
        """Return raw records from failed sites or with no hospital, adding key and ``reason``."""
        outcome = F.col("outcome")
        failed_sites = site_results.where(outcome != LOADED).select(
            *self.site, outcome.alias("reason")
        )
        raw = self.extracts.records().withColumn("file_date", file_date())
        raw = raw.select("*", primary_key())
        has_hospital = F.isnotnull("hospital_name")
        missing_hospital = raw.where(~has_hospital).withColumn(
            "reason", F.lit(NO_HOSPITAL)
        )
        return null_safe_join(
            raw.where(has_hospital), failed_sites, self.site, "inner"
        ).unionByName(missing_hospital)
