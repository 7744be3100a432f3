"""Tests for the string kernel against its definition, and the classifier on obfuscated insults."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from linkflow.llm.string_kernel import SPARSITY_THRESHOLD, Kernel, Landmarks
from linkflow.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from linkflow.llm.training import score_report
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    LABEL_SCHEMA,
    documents,
    generate_prose,
    create_df,
    with_colliding_columns,
)

# These insults appear only in synthetic texts and do not refer to anyone.
INSULTS = ["idiot", "moron", "worthless", "stupid"]
WORDS = ["idiot", "idxiot", "iiddiot", "banana", "ananas", "é", "a" * 40]


def reference_kernel(left_word: str, right_word: str, kernel: Kernel) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= kernel.max_gap:
                weights[padded[i], padded[j], padded[k]] += kernel.decay ** (k - i - 2)
        return weights

    def dot_product(a: Counter, b: Counter) -> float:
        return sum(a[key] * b[key] for key in a)

    a = compute_subsequence_weights(left_word)
    b = compute_subsequence_weights(right_word)
    return (
        dot_product(a, b) / (dot_product(a, a) * dot_product(b, b)) ** 0.5
    ) ** kernel.degree


def test_kernel_and_landmark_coordinates_match_reference():
    kernel = Kernel()
    word_indices = np.arange(len(WORDS))
    expected = np.array(
        [[reference_kernel(a, b, kernel) for a in WORDS] for b in WORDS]
    )
    landmarks = Landmarks(WORDS, kernel)
    actual = landmarks.compare(WORDS).summed(
        word_indices, np.ones_like(word_indices), len(WORDS)
    )
    assert actual == pytest.approx(expected * (expected > SPARSITY_THRESHOLD))
    coordinates = expected @ landmarks.projection()
    assert coordinates @ coordinates.T == pytest.approx(expected, abs=1e-9)


def make_sentence_with(rng: random.Random, word: str) -> str:
    sentence = generate_prose(rng, 1).split()
    sentence.insert(rng.randrange(len(sentence)), word)
    return " ".join(sentence)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(5)
    texts = [
        (
            make_sentence_with(rng, rng.choice(INSULTS))
            if n % 2
            else generate_prose(rng, 1)
        )
        for n in range(400)
    ]
    labels = [(n, None, n % 2) for n in range(400)]
    labels += [(0, 0, 0), (2, 0, 1), (None, 0, 1), (999, 0, 1)]
    return documents(spark, enumerate(texts)), with_colliding_columns(
        create_df(spark, labels, LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def classifier(labelled):
    return fit_toxicity(*labelled)


def test_classifies_held_out_sentences_correctly(spark, labelled, classifier):
    report = score_report(
        labelled[0], classifier.score(spark), TOXICITY_THRESHOLD
    ).where("held_out")
    predictions = collect_sorted_rows(report, "doc_id", "predicted")
    assert len(predictions) > 50
    assert all(predicted == doc_id % 2 for doc_id, predicted in predictions)


def test_held_out_labels_do_not_affect_training(labelled, classifier):
    docs, labels = labelled
    train_labels = labels.where("crc32(string(doc_id)) % 5 <> 0")
    assert np.array_equal(
        fit_toxicity(docs.repartition(3), train_labels).weights, classifier.weights
    )


def test_detects_insults_with_separators_or_extra_characters(spark, classifier):
    obfuscated = ["i d i o t", "M.O.R.O.N", "worth-less"]
    obfuscated += ["idxiot", "stuupid", "mor0on", "worthlesss"]
    rng = random.Random(6)
    docs = documents(
        spark, enumerate(make_sentence_with(rng, word) for word in obfuscated)
    )
    assert (
        collect_sorted_rows(
            docs.where(classifier.score(spark) < TOXICITY_THRESHOLD), "text"
        )
        == []
    )


def test_detects_single_obfuscated_insult_at_any_document_length(spark, classifier):
    rng, rows = random.Random(8), []
    # The insults are deliberately misspelt, and the surrounding text is synthetic.
    for word in ["i d i o t", "idxiot", "stuupid", "mor0on", "worthlesss"]:
        for num_sentences in (0, 2, 12, 20, 1_000):
            prefix = generate_prose(rng, num_sentences)
            suffix = generate_prose(rng, num_sentences)
            rows += [
                (1, f"{prefix} {make_sentence_with(rng, word)} {suffix}"),
                (0, f"{prefix} {suffix}"),
            ]
    report = score_report(
        documents(spark, rows), classifier.score(spark), TOXICITY_THRESHOLD
    )
    assert (
        collect_sorted_rows(report, "doc_id", "predicted")
        == [(0, 0)] * 25 + [(1, 1)] * 25
    )


def test_edge_case_rows_are_scored_on_full_text(spark, classifier):
    long_text = generate_prose(random.Random(7), 40_000)
    toxic_text = long_text + " You stupid idiot. You worthless moron."
    rows = [
        (1, None),
        (2, ""),
        (3, " ... \n"),
        (4, long_text),
        (5, toxic_text),
        (6, "idiot"),
        (6, "idiot"),
    ]
    report = score_report(
        documents(spark, [*rows, (None, "idiot")]), classifier.score(spark), 0.5
    )
    _, scores, predicted = zip(
        *collect_sorted_rows(report, "doc_id", "score", "predicted")
    )
    assert predicted == (0, 0, 0, 0, 1, 1, 1, 1)
    assert scores[:3] == (0, 0, 0)
    assert len(set(scores[5:])) == 1


def test_flags_no_documents_without_usable_training_examples(spark, labelled):
    docs, labels = labelled
    untrained = fit_toxicity(docs.limit(0), labels), fit_toxicity(
        docs, labels, max_bytes=0
    )
    for classifier in (*untrained, fit_toxicity(docs, labels.where("toxic = 0"))):
        assert docs.where(classifier.score(spark) >= TOXICITY_THRESHOLD).isEmpty()
    assert score_report(
        docs.limit(0), untrained[0].score(spark), TOXICITY_THRESHOLD
    ).isEmpty()
