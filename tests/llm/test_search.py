"""Tests for top-k search against a brute-force Python implementation."""

import random
import re

import pytest

from linkflow.llm.search import BlockConfig, quantise_vectors, top_k
from tests.compare import collect_sorted_rows
from tests.llm.made_up import get_executed_plan, create_df, with_colliding_columns

SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"
LONG_MAX = 2**63 - 1


def brute_force(queries: list[tuple], corpus: list[tuple], k: int) -> list[tuple]:
    def score(query: tuple, candidate: tuple) -> int:
        pairs = (
            (a, b) for a in zip(*query[1:]) for b in zip(*candidate[1:]) if a[0] == b[0]
        )
        return max(-LONG_MAX, min(LONG_MAX, sum(a[1] * b[1] for a, b in pairs)))

    results = []
    for query in queries:
        ranked = sorted(
            (-score(query, candidate), candidate[0])
            for candidate in corpus
            if candidate != query
        )
        results += [
            (query[0], rank, match_id, -neg_score)
            for rank, (neg_score, match_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def random_vectors(count: int) -> list[tuple]:
    """Generate vectors with frequent, rare and repeated terms, and small weights so ties are common."""
    rng = random.Random(3)
    term_lists = [
        rng.choices([0, 1] * 30 + list(range(60)), k=rng.randrange(7))
        for _ in range(count)
    ]
    return [
        (n - 20, terms, [rng.randint(-2, 2) for _ in terms])
        for n, terms in enumerate(term_lists)
    ]


@pytest.mark.parametrize(
    "blocking", [BlockConfig(), BlockConfig(200, 20)], ids=["whole", "in blocks"]
)
def test_results_match_brute_force(spark, blocking):
    vectors = random_vectors(150)
    invalid_vectors = [
        (None, [0], [9]),
        (900, None, None),
        (901, [0], [None]),
        (902, [0, 1], [9]),
    ]
    corpus = with_colliding_columns(
        create_df(spark, vectors + vectors[:9] + invalid_vectors, SPARSE_VECTOR_SCHEMA)
    )
    results = top_k(
        corpus.where("id % 10 = 0"), corpus, 7, exclude_own_id=True, blocking=blocking
    )
    assert not re.search("Join|Cartesian|Broadcast", get_executed_plan(results))
    assert collect_sorted_rows(results) == brute_force(vectors[::10], vectors, 7)


def test_large_weights_do_not_overflow_and_large_k_returns_all_candidates(spark):
    vectors = [
        (n, [0], [weight]) for n, weight in enumerate([3, 2**20, -(2**40), LONG_MAX])
    ]
    corpus = create_df(spark, vectors, SPARSE_VECTOR_SCHEMA)
    assert collect_sorted_rows(top_k(corpus, corpus, 20, True)) == brute_force(
        vectors, vectors, 20
    )


def test_quantisation_floors_values_and_drops_invalid_vectors(spark):
    dense_vectors = [
        [-0.01, 0.01, 0.5],
        [],
        None,
        [None],
        [1.0, float("nan")],
        [float("-inf")],
    ]
    dense_df = create_df(
        spark, enumerate(dense_vectors), "vec_id long, embedding array<float>"
    )
    sparse_df = quantise_vectors(dense_df, "vec_id", "embedding", 64)
    assert collect_sorted_rows(sparse_df) == [(0, [0, 2], [-1, 32]), (1, [], [])]


def test_empty_queries_or_corpus_returns_no_rows(spark):
    vectors_df = create_df(spark, random_vectors(3), SPARSE_VECTOR_SCHEMA)
    assert top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()
    assert top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()
