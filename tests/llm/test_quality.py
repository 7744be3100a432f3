"""Tests for quality features, the additive model, and classifier accuracy on held-out rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from linkflow.llm.additive_model import BoostingConfig, fit_additive
from linkflow.llm.quality import QUALITY_THRESHOLD, FEATURE_NAMES, fit_quality, measure
from linkflow.llm.training import labelled_sample, score_report
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    LABEL_SCHEMA,
    documents,
    generate_junk_text,
    generate_prose,
    create_df,
    with_colliding_columns,
)


def test_features_match_hand_computed_values():
    empty_features, features = measure(
        pa.array(["", "Go go go.\nBUY 4 $$\n\nBUY 4 $$ \nBUY 4 $$"])
    )
    assert not empty_features.any()
    assert dict(zip(FEATURE_NAMES, features)) == pytest.approx(
        {
            "log_words": np.log(13),
            "log_word_length": np.log(1 + 25 / 12),
            "log_line_words": np.log(4),
            "short_words": 5 / 12,
            "upper_case_words": 3 / 12,
            "capitalised_words": 1 / 12,
            "words_with_letter": 6 / 12,
            "words_with_digit": 3 / 12,
            "words_with_symbol": 3 / 12,
            "words_ending_sentence": 1 / 12,
            "words_ending_clause": 0,
            "commonest_word": 3 / 12,
            "repeated_words": 6 / 12,
            "doubled_words": 0,
            "repeated_word_triples": 4 / 10,
            "repeated_lines": 1 / 4,
        }
    )


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(1).uniform(-1, 1, (4_000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def fit_and_evaluate(num_pairs: int):
        model = fit_additive(
            features[:3_000], labels[:3_000], BoostingConfig(pairs=num_pairs)
        )
        return model, np.mean(
            (model.probabilities(features[3_000:]) > 0.5) == labels[3_000:]
        )

    model, accuracy = fit_and_evaluate(1)
    assert model.terms[-1].features == (1, 3)
    assert accuracy > 0.95 > 0.6 > fit_and_evaluate(0)[1]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    texts = [
        (
            generate_prose(rng, rng.randint(2, 20))
            if n % 4
            else generate_junk_text(rng, 20 + n % 150)
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 4 > 0), None) for n in range(400)]
    return documents(spark, enumerate(texts)), with_colliding_columns(
        create_df(spark, labels, LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def classifier(labelled):
    return fit_quality(*labelled)


def test_classifies_held_out_documents_correctly(labelled, classifier):
    report = score_report(labelled[0], classifier.score(), QUALITY_THRESHOLD)
    expected = [
        (n, zlib.crc32(str(n).encode()) % 5 == 0, int(n % 4 > 0)) for n in range(400)
    ]
    assert collect_sorted_rows(report, "doc_id", "held_out", "predicted") == expected


def test_training_sample_respects_limit_and_excludes_invalid_labels(spark):
    held_out_id = next(n for n in range(100) if zlib.crc32(str(n).encode()) % 5 == 0)
    a, b, c, d, unmatched_id = [
        n for n in range(100) if zlib.crc32(str(n).encode()) % 5
    ][:5]
    doc_rows = [
        (held_out_id, "h"),
        (a, "a"),
        (a, "z"),
        (b, None),
        (c, "c"),
        (d, "d"),
        (None, "n"),
    ]
    label_rows = [(held_out_id, 1), (a, 1), (a, 1), (b, 0), (c, 0), (c, 1), (d, None)]
    label_rows += [(unmatched_id, 1), (None, 1)]
    docs = documents(spark, doc_rows)
    labels = create_df(spark, label_rows, "doc_id long, quality int")
    assert collect_sorted_rows(labelled_sample(docs, labels, "quality", 9)) == [
        (0, ""),
        (1, "a"),
    ]
    assert labelled_sample(docs, labels, "quality", 1).count() == 1


def test_edge_case_rows_are_scored_on_full_text(spark, classifier):
    rng = random.Random(3)
    clean_text = generate_prose(rng, 10)
    spam_text = generate_prose(rng, 10) + " BUY NOW!!" * 300_000
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, spam_text),
            (4, clean_text),
            (4, clean_text),
            (None, clean_text),
        ],
    )
    _, scores = zip(
        *collect_sorted_rows(
            score_report(docs, classifier.score(), QUALITY_THRESHOLD), "doc_id", "score"
        )
    )
    assert 0 <= scores[0] == scores[1] <= 1
    assert scores[2] < QUALITY_THRESHOLD < scores[3] == scores[4] == scores[5]
    non_empty_docs = docs.where("n_chars > 0")
    assert (
        collect_sorted_rows(classifier.accepted(non_empty_docs))
        == collect_sorted_rows(non_empty_docs)[1:]
    )


def test_accepts_all_documents_when_trained_without_labels(labelled):
    docs, labels = labelled
    assert fit_quality(docs, labels.limit(0)).accepted(docs).count() == 400
    assert fit_quality(docs.limit(0), labels).accepted(docs.limit(0)).isEmpty()
