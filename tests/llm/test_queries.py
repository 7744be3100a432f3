"""Tests for the text queries on a dataset against reference SQL, brute force or held-out labels."""

import duckdb
import pytest

from linkflow.llm import queries
from linkflow.llm.corpus import read_table
from linkflow.plain_sql import load_statement
from tests.compare import assert_same_table, collect_sorted_rows
from tests.llm.test_secret_scan import brute_force


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "url_verdicts", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(tuned_spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_statement(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(tuned_spark, data_dir).toArrow(), expected)


def test_secret_spans_match_brute_force(tuned_spark, data_dir):
    texts = collect_sorted_rows(
        read_table(tuned_spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, ",".join(":".join(map(str, finding)) for finding in brute_force(text)))
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            queries.secret_findings(tuned_spark, data_dir), "doc_id", "spans"
        )
        == expected
    )


def test_contamination_flags_documents_with_benchmark_ngram_overlap(
    tuned_spark, data_dir
):
    def extract_ngrams(text: str) -> set[tuple]:
        tokens = "".join(
            char if char.isalnum() else " " for char in text.lower()
        ).split()
        return {tuple(tokens[start : start + 13]) for start in range(len(tokens) - 12)}

    benchmark_rows = collect_sorted_rows(
        read_table(tuned_spark, data_dir, "benchmark"), "text"
    )
    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in benchmark_rows)
    )
    texts = collect_sorted_rows(
        read_table(tuned_spark, data_dir, "documents"), "doc_id", "text"
    )
    report = queries.benchmark_contamination(tuned_spark, data_dir)
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(report, "doc_id", "contaminated") == expected


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_held_out_accuracy(tuned_spark, data_dir, query, label, accuracy):
    labels = read_table(tuned_spark, data_dir, "labels")
    held_out = query(tuned_spark, data_dir).where("held_out").join(labels, "doc_id")
    correct = [
        predicted == true_label
        for predicted, true_label in collect_sorted_rows(held_out, "predicted", label)
    ]
    assert sum(correct) / len(correct) >= accuracy
