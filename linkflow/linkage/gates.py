"""Quality gates that check a linkage result's integrity and report conflicting links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.functions.keys import is_complete_key
from linkflow.linkage.cascade import LinkageResult
from linkflow.linkage.pool import Pool
from linkflow.operators.joins import null_safe_join, union_by_name
from linkflow.operators.ranking import find_duplicate_keys
from linkflow.operators.timeline import AT, pairs_within
from linkflow.records.attendances import suffix_duplicate_keys
from linkflow.runtime import counting, materialise


def number_duplicate_keys(pool: Pool) -> DataFrame:
    """Return the duplicated complete attendance keys (``primary_key``) with sequence suffixes.

    No other key has such a suffix, so the remaining keys are unique without sorting or comparison.
    """
    keys = [*pool.scope, "primary_key"]
    order_by = [AT, "encntr_id"]
    attendances = pool.attendances.where(is_complete_key("primary_key")).select(
        *keys, *order_by
    )
    duplicates, count = counting(
        materialise,
        null_safe_join(
            attendances, find_duplicate_keys(attendances, keys), keys, "left_semi"
        ),
    )
    return suffix_duplicate_keys(duplicates, pool.scope, "primary_key", order_by, count)


def _count_complete_keys(pool: Pool) -> DataFrame:
    """Count complete-key attendances and remaining duplicates per site.

    ``claims`` is the attendance count, and ``surplus`` counts the duplicates left after suffixing.
    """
    attendances = pool.attendances.where(is_complete_key("primary_key")).select(
        *pool.scope, "primary_key"
    )
    duplicates = find_duplicate_keys(
        number_duplicate_keys(pool), attendances.columns
    ).drop("primary_key")
    counts = F.count("primary_key").alias("claims"), F.sum(F.col("n") - 1).alias(
        "surplus"
    )
    return union_by_name([attendances, duplicates]).groupBy(*pool.scope).agg(*counts)


def _build_gate_check(
    name: str, observed: str, expected: str, operator: str = "="
) -> Column:
    return F.struct(
        F.lit(name).alias("gate"),
        F.expr(observed).alias("observed"),
        F.expr(expected).alias("expected"),
        F.expr(f"{observed} {operator} {expected}").alias("passed"),
    )


def gate_report(linkage: LinkageResult) -> DataFrame:
    """Return ``observed``, ``expected`` and ``passed`` per check for each hospital with arrivals.

    The lenient variant of ``attendance_once`` counts the null ID as an extra encounter, so it
    tolerates one shared attendance whenever an arrival is unmatched. The import uses the strict
    variant.
    """
    scope = list(linkage.scope)
    metrics = (
        linkage.by_arrival()
        .dropna(subset=scope)
        .groupBy(*scope)
        .agg(
            F.count("*").alias("arrivals"),
            F.count_distinct("primary_key").alias("arrival_keys"),
            F.sum("pairs").alias("link_rows"),
            F.count_if(F.isnull("encntr_id")).alias("unmatched"),
        )
    )
    encounter_counts = (
        linkage.used_attendances()
        .groupBy(*scope)
        .agg(F.count_distinct("encntr_id").alias("encounters"))
    )
    key_counts = _count_complete_keys(linkage.pool())
    id_count_with_null = "encounters + least(unmatched, 1)"
    gates = F.array(
        _build_gate_check("arrival_key_unique", "arrival_keys", "arrivals"),
        _build_gate_check("attendance_key_unique", "claims - surplus", "claims"),
        _build_gate_check("rows_conserved", "link_rows", "arrivals"),
        _build_gate_check("attendance_once", "encounters", "link_rows - unmatched"),
        _build_gate_check(
            "attendance_once_lenient",
            f"{id_count_with_null} + unmatched",
            "link_rows",
            ">=",
        ),
        _build_gate_check("final_key_unique", "arrival_keys", "link_rows"),
    )
    metrics = (
        metrics.join(encounter_counts, scope, "left")
        .join(key_counts, scope, "left")
        .fillna(0)
    )
    return metrics.select(*scope, F.inline(gates))


def _distinct_pairs(linkage: LinkageResult) -> DataFrame:
    """Return distinct ``(row_id, encntr_id)`` links with their minimum gap and count (``copies``)."""
    single_pairs = linkage.by_arrival().where("pairs = 1 AND encntr_id IS NOT NULL")
    multi_match_pool = linkage.fanned_out()
    keys = [*linkage.scope, "primary_key"]
    # Pre-aggregate duplicate attendance rows so they do not fan out the join.
    candidates = multi_match_pool.attendances.groupBy(*keys, AT, "encntr_id").agg(
        F.struct("encntr_id", F.count("*").alias("copies")).alias("partner")
    )
    return (
        pairs_within(
            multi_match_pool.arrivals,
            candidates,
            keys,
            linkage.first_tier.window_us,
            "partner",
        )
        .groupBy("row_id", "partner.encntr_id")
        .agg(F.min("gap_us").alias("gap_us"), F.sum("partner.copies").alias("copies"))
        .unionByName(
            single_pairs.selectExpr("row_id", "encntr_id", "gap_us", "pairs AS copies")
        )
    )


def find_conflicts(linkage: LinkageResult) -> DataFrame:
    """Return the linked pairs whose arrival or attendance has more than one link."""
    detail_columns = [*linkage.scope, "primary_key", "match_type"]
    arrivals = linkage.by_arrival().selectExpr(
        "row_id", *detail_columns, "pairs AS arrival_links"
    )
    pairs = _distinct_pairs(linkage).join(arrivals, "row_id")
    encounter_keys = ["encntr_id", *linkage.scope]
    link_counts = pairs.groupBy(*encounter_keys).agg(
        F.sum("copies").alias("attendance_links")
    )
    return (
        null_safe_join(pairs, link_counts, encounter_keys)
        .where("arrival_links > 1 OR attendance_links > 1")
        .select(
            "row_id",
            "encntr_id",
            *detail_columns,
            "gap_us",
            "arrival_links",
            "attendance_links",
        )
    )
