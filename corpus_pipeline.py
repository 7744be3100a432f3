"""Five-stage pipeline that builds a training corpus from raw documents.

Each stage takes a Spark session, the previous stage's output and the dataset directory, which
contains the ``labels`` and ``benchmark`` tables. It returns documents with the same columns as its
input. Each operator documents how it handles nulls, duplicate rows and empty tables; no stage
fails on them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.corpus import read_table
from linkflow.llm.decontamination import decontaminate
from linkflow.llm.mixing import sample_mixture
from linkflow.llm.near_duplicates import drop_near_duplicates
from linkflow.llm.quality import fit_quality
from linkflow.llm.secret_scan import REDACTED, SecretLedger
from linkflow.runtime import materialise, create_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    return fit_quality(docs, read_table(spark, sf_dir, "labels")).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with altered values."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No documents are dropped."""
    redacted = SecretLedger(spark, create_scratch_folder(spark, "ledger")).redact(
        docs, ["doc_id"]
    )
    redacted_length = F.when(F.col("text").contains(REDACTED), F.length("text"))
    return redacted.withColumn("n_chars", F.coalesce(redacted_length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions."""
    return sample_mixture(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materialising the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
