"""Tests that raking matches all target marginals and that sampling follows the fitted rates."""

import random
from collections import Counter

import numpy as np
import pytest

from linkflow.llm.mixing import (
    Mixture,
    MixtureTarget,
    sample_mixture,
    mixing_plan,
    rake,
)
from tests.compare import collect_sorted_rows
from tests.llm.made_up import DOCUMENT_SCHEMA, create_df, with_colliding_columns, words

ROW = np.array([0, 0, 1, 1])
COLUMN = np.array([0, 1, 0, 1])
EVEN = np.array([1.0, 1.0])


def test_raking_matches_both_marginals_with_one_factor_per_value():
    tokens = np.array([800.0, 100, 200, 100])
    rates = rake(tokens, [ROW, COLUMN], [EVEN, EVEN], 0.1)
    assert rates * tokens == pytest.approx([40, 20, 20, 40])


def test_raking_caps_rates_at_one_and_drops_zero_share_values():
    tokens = np.array([900.0, 100, 1_000])
    value_indices = [np.arange(3)]
    assert rake(tokens, value_indices, [np.array([1.0, 1, 0])], 0.2) == pytest.approx(
        [1 / 3, 1, 0]
    )


def test_first_target_takes_precedence_on_conflict():
    value_indices = [np.arange(2)] * 2
    tokens = np.array([500.0, 500])
    assert rake(
        tokens, value_indices, [np.array([3.0, 1]), EVEN], 0.4
    ) == pytest.approx([0.6, 0.2])


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    sources = ["web"] * 6 + ["books", "news", "forum", None]
    languages = ["en", "en", "fr", None]
    rows = [
        (
            n,
            " ".join(words(rng, rng.randint(5, 40))),
            rng.choice(languages),
            rng.choice(sources),
            0,
        )
        for n in range(3_000)
    ]
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, "long " * 3_000),
        (None, "no id"),
        (-4, "x"),
        (-4, "x"),
    ]
    return with_colliding_columns(
        create_df(
            spark,
            rows + [(*row, "en", "web", 0) for row in edge_cases],
            DOCUMENT_SCHEMA,
        )
    )


def shares(plan: list, column: str, weight_column: str | None = None) -> dict:
    tokens = Counter()
    for row in plan:
        tokens[row[column]] += row.n_tokens * (
            row[weight_column] if weight_column else 1
        )
    return {
        value: count / sum(row.n_tokens for row in plan)
        for value, count in tokens.items()
    }


def test_expected_and_sampled_token_shares_match_targets(docs):
    source_target = MixtureTarget("source", {"web": 2, "books": 1, "absent": 0}, rest=1)
    targets = [source_target, MixtureTarget("lang"), MixtureTarget("topic", exponent=0)]
    plan = mixing_plan(docs, targets, budget=0.2).collect()
    assert len(plan) == 3_006
    assert {row.n_tokens for row in plan if row.doc_id in (-1, -2, -3)} == {0, 3_000}

    expected = shares(plan, "source", "probability")
    assert [expected.pop("web"), expected.pop("books")] == pytest.approx([0.1, 0.05])
    assert sum(expected.values()) == pytest.approx(0.05)
    sqrt_shares = {lang: share**0.5 for lang, share in shares(plan, "lang").items()}
    smoothed_shares = {
        lang: 0.2 * weight / sum(sqrt_shares.values())
        for lang, weight in sqrt_shares.items()
    }
    assert shares(plan, "lang", "probability") == pytest.approx(smoothed_shares)
    assert list(shares(plan, "topic", "probability").values()) == pytest.approx(
        [0.025] * 8
    )
    assert shares(plan, "source", "selected")["books"] == pytest.approx(0.05, abs=0.01)


def test_sample_matches_plan_and_preserves_columns(docs):
    targets = [
        MixtureTarget("source", {"web": 2, "books": 1}, rest=2),
        MixtureTarget("topic"),
    ]
    selected_ids = set(
        collect_sorted_rows(mixing_plan(docs, targets).where("selected"), "doc_id")
    )
    sample = collect_sorted_rows(sample_mixture(docs.repartition(3), targets))
    assert sample == [
        row for row in collect_sorted_rows(docs) if row[:1] in selected_ids
    ]
    assert 1_300 < len(sample) < 1_700


def test_any_column_can_have_a_target(spark):
    rows = [(n, "two words", "law" if n % 4 else "art") for n in range(40)]
    docs = create_df(spark, rows, "doc_id long, text string, subject string")
    plan = mixing_plan(
        docs, [MixtureTarget("subject", {"art": 1, "law": 1})], budget=0.3
    ).collect()
    assert {row.subject: row.probability for row in plan} == pytest.approx(
        {"art": 0.6, "law": 0.2}
    )


def test_high_cardinality_column_matches_target_shares(spark):
    token_counts = {f"site{n}": 1_000 + n for n in range(2_000)}
    df = create_df(spark, token_counts.items(), "source string, n_tokens long")
    plan = Mixture.fit(df, [MixtureTarget("source", exponent=0)], 0.25).draw(
        df, ["source"]
    )
    expected = [row.n_tokens * row.probability for row in plan.collect()]
    assert expected == pytest.approx(
        [0.25 * sum(token_counts.values()) / 2_000] * 2_000
    )


def test_distributed_rates_match_driver_side_rates(spark):
    token_counts = {
        "web": (9_000, 6_000),
        "news": (3_000, 2_100),
        None: (40, 2),
        "spam": (500, 0),
    }
    cells = [
        (source, *lang_count)
        for source, counts in token_counts.items()
        for lang_count in zip(("en", None), counts)
    ]
    df = with_colliding_columns(
        create_df(spark, cells, "source string, lang string, n_tokens long")
    )
    targets = [
        MixtureTarget("source", {"web": 2, "news": 1, "spam": 0}, rest=1),
        MixtureTarget("lang"),
    ]

    def fit_rates(max_collected_cells: int) -> dict:
        plan = Mixture.fit(df, targets, 0.3, max_collected_cells).draw(df, ["source"])
        return {(row.source, row.lang): row.probability for row in plan.collect()}

    distributed_rates = fit_rates(0)
    assert distributed_rates == pytest.approx(fit_rates(100))
    assert (distributed_rates[None, None], distributed_rates["spam", "en"]) == (1, 0)


def test_empty_corpus_returns_empty_sample(docs):
    assert sample_mixture(docs.limit(0)).isEmpty()
