"""Ambulance filtering, key generation and deduplication for emergency attendances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow import schema
from linkflow.functions.keys import (
    DUPLICATE_MARKER,
    composite_key,
    is_complete_key,
    split_identifier,
)
from linkflow.functions.times import week_of
from linkflow.operators.checks import require_unique
from linkflow.operators.columns import with_column_computed_once
from linkflow.operators.ranking import with_row_number
from linkflow.runtime import counting, materialise

AMBULANCE_MODE = "Ambulance"

_VALUE_COLUMNS = tuple(name for name in schema.ATTENDANCE if name != "encntr_id")

# A non-null value in any of these indicates an ambulance attendance, regardless of arrival mode.
_CONVEYANCE_COLUMNS = (
    "ambulance_call_identifier",
    "conveying_ambulance_trust",
    "conveying_ambulance_trust_code",
)


def came_by_ambulance() -> Column:
    """Return a predicate that is true when the recorded arrival mode is ambulance."""
    return F.col("arrival_mode_mnemonic") == AMBULANCE_MODE


def ambulance_attendances(attendances: DataFrame) -> DataFrame:
    """Filter to rows with any ambulance indicator and parse their free-text identifier.

    Adds ``ambulance_id_original``, ``cleaned_call_id``, ``cleaned_vehicle_id`` and ``base_key``.
    """
    identifier = F.col("ambulance_call_identifier")
    call_id, vehicle_id = split_identifier(identifier)
    parsed_ids = {"cleaned_call_id": call_id, "cleaned_vehicle_id": vehicle_id}
    return (
        attendances.where(
            came_by_ambulance() | F.coalesce(*_CONVEYANCE_COLUMNS).isNotNull()
        )
        .withColumns({"ambulance_id_original": identifier, **parsed_ids})
        .withColumn("base_key", composite_key(*parsed_ids))
    )


def suffix_duplicate_keys(
    df: DataFrame,
    scope: Sequence[str],
    key_col: str,
    order_cols: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Append ``- dupe n`` to every occurrence of a complete key duplicated within the scope.

    Suffixed keys match no arrival, so an ambiguous key cannot produce an exact link. Incomplete
    keys, which are the hot keys, are left unchanged and never sorted. ``df`` is read several times.
    """
    partition_cols = [key_col, *scope]
    ordering = [F.asc_nulls_last(name) for name in order_cols]
    complete = df.where(is_complete_key(key_col))
    complete = with_row_number(
        complete, partition_cols, ordering, "_place", "_claims", at_most
    )
    suffix = F.when(
        F.col("_claims") > 1, F.concat(F.lit(DUPLICATE_MARKER), "_place")
    ).otherwise("")
    suffixed = complete.withColumn(key_col, F.concat(key_col, suffix)).drop(
        "_place", "_claims"
    )
    return suffixed.unionByName(df.where(~is_complete_key(key_col)))


def require_unique_keys(df: DataFrame, scope: Sequence[str], key_col: str) -> None:
    """Raise an error unless all complete keys are unique within the scope after suffixing."""
    require_unique(
        df.where(is_complete_key(key_col)),
        [*scope, key_col],
        "numbered attendance keys",
    )


def keyed_attendances(attendances: DataFrame) -> DataFrame:
    """Return ambulance attendances with an ``ambulance_primary_key``, validated for uniqueness."""
    key_col = "ambulance_primary_key"
    scope = ["hospital_name"]
    keyed = ambulance_attendances(attendances).select(
        "encntr_id",
        "hospital_name",
        "check_in_date_time",
        "conveying_ambulance_trust",
        "cleaned_call_id",
        "cleaned_vehicle_id",
        F.col("base_key").alias(key_col),
    )
    keyed, n_rows = counting(materialise, keyed)
    order_cols = ["check_in_date_time", "encntr_id", "conveying_ambulance_trust"]
    suffixed = materialise(
        suffix_duplicate_keys(keyed, scope, key_col, order_cols, n_rows)
    )
    require_unique_keys(suffixed, scope, key_col)
    return suffixed


def find_conflicting_keys(attendances: DataFrame) -> DataFrame:
    """Return complete keys duplicated within a hospital, ranked by row count per hospital."""
    group_cols = ["hospital_name", "base_key"]
    keyed = with_column_computed_once(ambulance_attendances(attendances), "base_key")
    complete = keyed.where(is_complete_key("base_key"))
    key_counts = complete.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.count_distinct("encntr_id").alias("encounters"),
        F.count_distinct("ambulance_id_original").alias("spellings"),
    )
    ordering = [F.desc("n"), "base_key"]
    return with_row_number(
        materialise(key_counts.where("n > 1")), ["hospital_name"], ordering
    )


def _latest_row(columns: Sequence[str] = _VALUE_COLUMNS) -> Column:
    """Build an aggregate that selects the most recently loaded row as a struct.

    Ties are broken by struct ordering, so values from different rows are never mixed. Fields after
    the last of ``columns`` are pruned, as they could only break ties between rows that already
    match on every requested column.
    """
    struct_cols = _VALUE_COLUMNS[: max(map(_VALUE_COLUMNS.index, columns)) + 1]
    return F.max(F.struct("loaded_at", *struct_cols)).alias("latest")


def get_latest_versions(
    attendances: DataFrame, columns: Sequence[str] = _VALUE_COLUMNS
) -> DataFrame:
    """Return ``encntr_id`` and ``columns`` from the most recently loaded row of each encounter."""
    latest = attendances.groupBy("encntr_id").agg(_latest_row(columns))
    return latest.select("encntr_id", *(f"latest.{name}" for name in columns))


def summarise_versions(attendances: DataFrame) -> DataFrame:
    """Return each encounter's most recently loaded row, row count and distinct version count."""
    versions = attendances.groupBy(*schema.ATTENDANCE).agg(
        F.max("loaded_at").alias("loaded_at"), F.count("*").alias("copies")
    )
    return (
        versions.groupBy("encntr_id")
        .agg(
            _latest_row(),
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
        )
        .select("*", "latest.*")
        .select(*schema.ATTENDANCE, "loaded_at", "row_count", "versions")
    )


def identifier_completeness(attendances: DataFrame) -> DataFrame:
    """Count identifiers with a call ID, a vehicle ID, both or neither, per hospital and week."""
    has_call = F.isnotnull("cleaned_call_id")
    has_vehicle = F.isnotnull("cleaned_vehicle_id")
    has_identifier = F.isnotnull("ambulance_id_original")
    return (
        ambulance_attendances(attendances)
        .groupBy("hospital_name", week_of("check_in_date_time").alias("week_start"))
        .agg(
            F.count("*").alias("attendances"),
            F.count_if(has_call & has_vehicle).alias("with_both"),
            F.count_if(has_call & ~has_vehicle).alias("call_only"),
            F.count_if(~has_call & has_vehicle).alias("vehicle_only"),
            F.count_if(has_identifier & ~has_call & ~has_vehicle).alias("unreadable"),
            F.count_if(~has_identifier).alias("absent"),
        )
        .withColumn("complete_share", F.col("with_both") / F.col("attendances"))
    )
