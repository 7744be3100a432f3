"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

# Column names that the operators use internally.
COLLIDING_COLUMNS = """blob bucket cell centre directory findings group holder host is kept key label license
    n_shingles n_tokens notice order part position probability rank row rule score selected start
    template text_hash token topic turn verdict words""".split()

_SYLLABLES = "ba ke ri no ul fa ze wi gu ha jo ny".split()


def create_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_colliding_columns(rows: DataFrame) -> DataFrame:
    """Add columns with colliding names, which an operator must neither read nor drop."""
    return rows.withColumns(
        {name: F.lit("own") for name in COLLIDING_COLUMNS if name not in rows.columns}
    )


def documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (ID, text) pairs, with extra colliding columns."""
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts]
    return with_colliding_columns(create_df(spark, rows, DOCUMENT_SCHEMA))


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, sentence_count: int) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(5, 14))) for _ in range(sentence_count)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_junk_text(rng: random.Random, count: int) -> str:
    """Generate low-quality text with all caps, excess symbols or repetition."""
    base_words = words(rng, count)
    noisy_variants = [
        [f"{w.upper()}!!" for w in base_words],
        [f"{w}###" for w in base_words],
        base_words[:2] * count,
    ]
    return " ".join(rng.choice(noisy_variants))


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
