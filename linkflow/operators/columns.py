"""Prevent repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_computed_once(
    df: DataFrame, col_name: str, expr: Column | None = None
) -> DataFrame:
    """Add ``col_name``, or wrap the existing column, so that it is evaluated only once.

    Predicate pushdown inlines the expressions that a filter references, which repeats expensive
    work such as text parsing. Spark never inlines the output of a generator such as ``explode``.
    """
    return df.withColumn(
        col_name, F.explode(F.array(col_name if expr is None else expr))
    )
