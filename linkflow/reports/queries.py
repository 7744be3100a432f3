"""Entry points for reports on a dataset's linked handovers."""

from pyspark.sql import DataFrame, SparkSession

from linkflow.reports import audits, estimates, patients, queues, waits
from linkflow.runtime import create_scratch_folder
from linkflow.sources.datasets import read_table
from linkflow.sources.stored_table import StoredTable


def _read_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "handover_imports")


def _read_attendances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ed_attendances")


def handover_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise waits and lost crew hours per hospital and day."""
    return waits.daily_summary(_read_handovers(spark, data_dir))


def handover_band_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers in the standard wait bands by hospital, by area and overall."""
    return waits.band_rollup(_read_handovers(spark, data_dir))


def handover_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail wait percentiles per hospital and call category."""
    return waits.wait_percentiles(_read_handovers(spark, data_dir))


def rolling_breach_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hospitals daily by their rolling seven-day share of waits over 45 minutes."""
    return waits.breach_ranking(_read_handovers(spark, data_dir))


def late_turnaround_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise crew-reported reasons for late turnarounds per hospital."""
    return waits.turnaround_reasons(_read_handovers(spark, data_dir))


def ambulance_queue_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count waiting ambulances per hospital and hour."""
    return queues.hourly_queue(_read_handovers(spark, data_dir))


def queue_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods of ambulance queueing at each hospital."""
    return queues.queue_episodes(_read_handovers(spark, data_dir))


def ed_load_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute emergency department occupancy at each ambulance arrival."""
    return queues.department_load(
        _read_handovers(spark, data_dir), _read_attendances(spark, data_dir)
    )


def patient_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ambulance's wait with its patient's time in the emergency department."""
    return patients.journeys(
        _read_handovers(spark, data_dir), _read_attendances(spark, data_dir)
    )


def outcomes_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate length of stay and seven-day return visits by hospital and wait band."""
    return patients.outcomes_by_wait(
        _read_handovers(spark, data_dir), _read_attendances(spark, data_dir)
    )


def queue_overtaking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per ambulance, later arrivals handed over before it and earlier ones after it."""
    return queues.count_overtakes(_read_handovers(spark, data_dir))


def longest_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest waits per hospital and week, with the linked patient."""
    return patients.longest_waits(
        _read_handovers(spark, data_dir), _read_attendances(spark, data_dir)
    )


def repeat_conveyances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat conveyances of a patient to the same hospital within a week."""
    return patients.repeat_conveyances(
        _read_handovers(spark, data_dir), _read_attendances(spark, data_dir)
    )


def multi_vehicle_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise calls with multiple ambulances."""
    return patients.multi_vehicle_calls(_read_handovers(spark, data_dir))


def match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ambulances matched by each linking rule, per hospital and day."""
    return audits.match_rates(_read_handovers(spark, data_dir))


def missing_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which the target table has no rows for a hospital."""
    return audits.find_missing_days(_read_handovers(spark, data_dir))


def supplied_measure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source-supplied durations and wait bands that disagree with the timestamps."""
    return audits.find_measure_mismatches(_read_handovers(spark, data_dir))


def suspect_rollovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose timestamps were probably assigned the wrong date."""
    return audits.suspect_rollovers(_read_handovers(spark, data_dir))


def target_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored links that fail validation against the current attendances."""
    return audits.find_invalid_links(
        _read_handovers(spark, data_dir), _read_attendances(spark, data_dir)
    )


def merge_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what merging the staging table would insert, update and overwrite."""
    staging = read_table(spark, data_dir, "handover_stage")
    return audits.preview_merge(staging, _read_handovers(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of links for manual review, stratified by hospital and rule."""
    return audits.review_sample(_read_handovers(spark, data_dir))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail wait percentiles per hospital and week, per hospital and overall."""
    return estimates.approximate_wait_percentiles(_read_handovers(spark, data_dir))


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Write weekly sketches and use them to estimate distinct ambulance patient counts."""
    sketches = StoredTable(
        spark, sketch_path or create_scratch_folder(spark, "patient-sketches")
    )
    sketches.overwrite(
        estimates.weekly_patient_sketches(_read_attendances(spark, data_dir))
    )
    return estimates.estimate_distinct_patients(sketches.read())


def frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder values that occur too often to be real ambulance identifiers."""
    return estimates.frequent_identifiers(_read_attendances(spark, data_dir))
