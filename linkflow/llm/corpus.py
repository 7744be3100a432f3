"""Shared helpers for operators on document tables (``doc_id``, ``text``)."""

from collections.abc import Callable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY = ["doc_id", "text_hash"]
# Broadcasting this many document keys takes a few tens of megabytes.
MAX_BROADCAST_IDS = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[str]], *columns: str
) -> DataFrame:
    """Build a small DataFrame from literals, so executors need no Python workers to read it."""
    structs = [F.struct(*(F.lit(value) for value in row)) for row in rows]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*structs)))
        .toDF(*columns)
    )


def text_or_empty(column: str | Column = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    value = F.col(column) if isinstance(column, str) else column
    return F.coalesce(value.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key_columns() -> list[Column]:
    """Return ``doc_id`` and a ``text_hash`` that distinguishes rows with duplicate or null ids."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select :func:`document_key_columns` and ``text`` from the documents."""
    return docs.select(*document_key_columns(), text_or_empty().alias("text"))


def document_join_condition(docs: DataFrame, keyed_docs: DataFrame) -> Column:
    """Build the join condition between documents and rows from :func:`with_document_key`."""
    same_id = docs["doc_id"].cast("long").eqNullSafe(keyed_docs["doc_id"])
    return same_id & (
        F.xxhash64(text_or_empty(docs["text"])) == keyed_docs["text_hash"]
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a materialised DataFrame of up to ``max_rows`` rows; larger ones are shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]
