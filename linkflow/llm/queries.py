"""Queries that apply the operators to a dataset's text tables with production parameters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.corpus import read_table
from linkflow.llm.decontamination import contamination_report
from linkflow.llm.mixing import mixing_plan
from linkflow.llm.near_duplicates import duplicate_groups
from linkflow.llm.quality import QUALITY_THRESHOLD, fit_quality
from linkflow.llm.search import quantise_vectors, top_k
from linkflow.llm.secret_scan import BASE_RULES, Rule, SecretLedger
from linkflow.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from linkflow.llm.training import score_report
from linkflow.llm.url_filter import default_rules, classify_urls
from linkflow.runtime import create_scratch_folder

NEIGHBOURS = 20
QUERY_STRIDE = 20
QUANTISATION_SCALE = 64


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with different values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = quantise_vectors(embeddings, "vec_id", "embedding", QUANTISATION_SCALE)
    queries = vectors.where(F.col("id") % QUERY_STRIDE == 0)
    neighbours = top_k(queries, vectors, NEIGHBOURS, exclude_own_id=True)
    return neighbours.withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    return classify_urls(read_table(spark, data_dir, "pages"), default_rules(spark))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest for the base rules."""
    ledger = SecretLedger(spark, create_scratch_folder(spark, "ledger"))
    scanned = ledger.scan(read_table(spark, data_dir, "documents"), ["doc_id"])

    def filter_findings(rules: Sequence[Rule]) -> Column:
        return F.filter(
            "findings", lambda finding: finding.kind.isin([rule.kind for rule in rules])
        )

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings([rule])).cast("long").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        F.sha2(format_spans(filter_findings(BASE_RULES)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a classifier trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_report(docs, classifier.score(spark), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_report(docs, classifier.score(), QUALITY_THRESHOLD)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates, and flag the one to keep."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag.

    The sample targets half of the tokens, with shares smoothed towards uniform.
    """
    return mixing_plan(read_table(spark, data_dir, "documents"))
