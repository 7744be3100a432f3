"""Data quality checks that a job runs before writing any output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.operators.ranking import find_duplicate_keys


class DataQualityError(RuntimeError):
    """Raised when data violates an invariant that the job relies on."""


def require_unique(df: DataFrame, keys: Sequence[str], description: str) -> None:
    """Raise ``DataQualityError`` with one example duplicate if the keys are not unique."""
    duplicate = (
        find_duplicate_keys(df, keys).agg(F.first(F.struct(*keys, "n"))).first()[0]
    )
    if duplicate is not None:
        raise DataQualityError(
            f"{description} must be unique, but found {duplicate.asDict()}"
        )


def require_equal_counts(actual: int, expected: int, description: str) -> None:
    """Raise ``DataQualityError`` if the actual and expected row counts differ."""
    if actual != expected:
        raise DataQualityError(
            f"{description}: expected {expected} rows, but found {actual}"
        )


def find_differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed = left.withColumn("_sign", F.lit(1)).unionByName(
        right.withColumn("_sign", F.lit(-1))
    )
    count_diffs = signed.groupBy(*left.columns).agg(F.sum("_sign").alias("_balance"))
    return count_diffs.where("_balance <> 0").drop("_balance")


def require_same_rows(left: DataFrame, right: DataFrame, description: str) -> None:
    """Raise ``DataQualityError`` unless both DataFrames have the same columns, types and rows."""
    if left.dtypes != right.dtypes:
        raise DataQualityError(f"{description}: the columns differ")
    if diff_count := find_differing_rows(left, right).count():
        raise DataQualityError(f"{description}: {diff_count} rows differ")
