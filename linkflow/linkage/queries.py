"""Queries that link the backlog of arrivals in a dataset to its attendances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkflow.linkage import evaluation, exact, gates, leftovers, tiers, time_only
from linkflow.linkage.cascade import run_cascade
from linkflow.linkage.clusters import find_clusters
from linkflow.linkage.pool import Pool, filter_to_arrival_range
from linkflow.linkage.spread import nearest_links
from linkflow.records.queries import clean_arrivals
from linkflow.runtime import create_scratch_folder
from linkflow.sources.datasets import read_table
from linkflow.sources.stored_table import StoredTable

BACKLOG_PERIOD = (date(2025, 10, 1), date(2025, 11, 1))
TRIAL_WINDOWS_S = (300, 900, 1800, 3600)


def backlog_pool(spark: SparkSession, data_dir: str) -> Pool:
    """Load all arrivals and attendances in the dataset."""
    return Pool.of(
        clean_arrivals(spark, data_dir), read_table(spark, data_dir, "ed_attendances")
    )


def nearby_pool(spark: SparkSession, data_dir: str) -> Pool:
    """Load all arrivals, plus the attendances within a day of their time range."""
    arrivals = clean_arrivals(spark, data_dir)
    attendances = read_table(spark, data_dir, "ed_attendances")
    return Pool.of(
        arrivals,
        filter_to_arrival_range(attendances, arrivals, tiers.KEY_TIER.window_us),
    )


def _unmatched_after_identifier_tiers(spark: SparkSession, data_dir: str) -> Pool:
    return run_cascade(
        backlog_pool(spark, data_dir), tiers.IDENTIFIER_TIERS
    ).left_over()


def link_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link arrivals using four progressively looser rules, labelling each with its match type."""
    return run_cascade(backlog_pool(spark, data_dir)).pairs()


def link_cascade_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cascade, resolving conflicts by smallest time gap, to give one row per arrival."""
    return run_cascade(backlog_pool(spark, data_dir), one_to_one=True).links()


def link_exact_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs with the same call-and-callsign key within a day of each other."""
    pool = backlog_pool(spark, data_dir).stored()
    pairs = exact.complete_key_pairs(pool).unionByName(exact.incomplete_key_pairs(pool))
    return pairs.select("row_id", "hospital_name", "primary_key", "encntr_id", "gap_us")


def link_vehicle_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each arrival to the nearest attendance with the same vehicle."""
    links = nearest_links(nearby_pool(spark, data_dir), tiers.VEHICLE_TIER)
    return links.select("row_id", "hospital_name", "encntr_id", "gap_us")


def link_call_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest arrival-attendance pair for each call number."""
    links = nearest_links(nearby_pool(spark, data_dir), tiers.CALL_TIER)
    return links.selectExpr(
        "hospital_name", "call AS call_number", "row_id", "encntr_id", "gap_us"
    )


def link_time_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link arrivals one-to-one to the ambulance service's attendances by time alone."""
    links = nearest_links(nearby_pool(spark, data_dir), tiers.TIME_TIER)
    return links.select("row_id", "hospital_name", "encntr_id", "gap_us")


def link_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity check results and their supporting metrics for each hospital."""
    return gates.gate_report(run_cascade(backlog_pool(spark, data_dir)))


def link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links that violate the one-to-one constraint and would block an import."""
    return gates.find_conflicts(run_cascade(backlog_pool(spark, data_dir)))


def unlinked_attendances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ambulance service's attendances in the backlog month with no linked arrival."""
    return leftovers.unlinked_attendances(
        run_cascade(backlog_pool(spark, data_dir)), *BACKLOG_PERIOD
    )


def unmatched_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reason and the nearest attendance for each unmatched arrival."""
    return leftovers.diagnose_unmatched(run_cascade(backlog_pool(spark, data_dir)))


def link_mistyped_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose links for arrivals with no identifier match, allowing one typo in the call number."""
    return leftovers.find_mistyped_calls(
        _unmatched_after_identifier_tiers(spark, data_dir).stored()
    )


def link_across_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched arrivals whose patient was checked in at another hospital."""
    return leftovers.find_cross_hospital_matches(
        run_cascade(backlog_pool(spark, data_dir))
    )


def link_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each arrival's candidate attendances when matching by time alone."""
    return evaluation.measure_ambiguity(nearby_pool(spark, data_dir))


def checkin_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the lag from ambulance arrival to check-in for exact links."""
    return evaluation.lag_histogram(backlog_pool(spark, data_dir))


def link_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the links change with the window size of the looser tiers."""
    return evaluation.window_sensitivity(backlog_pool(spark, data_dir), TRIAL_WINDOWS_S)


def link_accuracy_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each tier against the clerical review results."""
    reviews = read_table(spark, data_dir, "link_reviews")
    return evaluation.accuracy_by_tier(
        run_cascade(backlog_pool(spark, data_dir)), reviews
    )


def link_time_only_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link by time alone, retrying unmatched arrivals until no candidates remain."""
    return time_only.link_in_rounds(_unmatched_after_identifier_tiers(spark, data_dir))


def link_optimal_assignment(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the optimal time-only assignment and compare it with greedy matching."""
    pool = _unmatched_after_identifier_tiers(spark, data_dir).of_service().stored()
    assignment = StoredTable(
        spark, output_path or create_scratch_folder(spark, "assignment")
    )
    assignment.overwrite(time_only.link_optimally(pool))
    return time_only.compare_with_greedy(pool, assignment.read())


def candidate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster arrivals connected by shared calls and vehicles, for review as a single case."""
    return find_clusters(nearby_pool(spark, data_dir).stored())
