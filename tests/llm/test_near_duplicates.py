"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linkflow.llm import near_duplicates
from linkflow.llm.minhash import ShingleSets
from linkflow.llm.near_duplicates import (
    LSHConfig,
    drop_near_duplicates,
    duplicate_groups,
)
from tests.compare import collect_sorted_rows
from tests.llm.made_up import documents, words


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def brute_force(texts: list[str | None]) -> list[tuple]:
    shingle_sets, group_ids = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b)):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


def generate_near_duplicates() -> list[str | None]:
    """Generate texts by successive one-word edits, so many pairs are near the Jaccard threshold."""
    rng, texts = random.Random(8), []
    for size in (30, 45, 60):
        variants = [words(rng, size)]
        for _ in range(25):
            edited = list(rng.choice(variants))
            edited[rng.randrange(size)] = f"edit{rng.randrange(999)}"
            variants.append(edited)
        texts += map(" ".join, variants)
    long_text = " ".join(words(rng, 60_000))
    texts += [
        long_text,
        long_text + " and more",
        long_text[:20_000],
        texts[0].upper().replace(" ", "\t\r\n"),
    ]
    texts += ["a b c d e f g", "a b c d e f g h"] * 2
    texts += ["a b", "A  b ", "a b c", "É", "é", "", " ", None] * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "banding", [LSHConfig(), LSHConfig(block_members=4)], ids=["whole", "split"]
)
def test_groups_match_brute_force(spark, banding):
    texts = generate_near_duplicates()
    groups = duplicate_groups(documents(spark, enumerate(texts)), banding)
    assert collect_sorted_rows(groups) == brute_force(texts)


def generate_templated_pages(unique_word_counts: list[int]) -> list[str]:
    """Generate pages with a shared 100-word template followed by the given number of unique words."""
    template = words(random.Random(3), 100)
    return [
        " ".join(template + [f"page{page}-{n}" for n in range(count)])
        for page, count in enumerate(unique_word_counts)
    ]


def test_templated_page_groups_match_brute_force(spark):
    texts = generate_templated_pages([*range(50, 11, -1), 20, 21])
    texts += [f"{text} again" for text in texts[:20:4]]
    groups = duplicate_groups(
        documents(spark, enumerate(texts)), LSHConfig(block_members=2)
    )
    assert collect_sorted_rows(groups) == brute_force(texts)


def test_pages_sharing_only_a_template_are_not_compared_across_blocks(
    spark, monkeypatch
):
    original_confirmed = near_duplicates._confirmed
    candidate_counts = []

    def confirmed_spy(cells, *args):
        candidate_counts.append(cells.count())
        return original_confirmed(cells, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    texts = generate_templated_pages([20] * 200)
    groups = duplicate_groups(
        documents(spark, enumerate(texts)), LSHConfig(block_members=4)
    )
    assert groups.where("kept").count() == 200
    assert candidate_counts[0] > 0 and candidate_counts[1] == 0


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    paired_texts = [
        " ".join(f"{trial}-{word}" for word in range(start, size))
        for trial in range(100)
        for start in (0, size // 4)
    ]
    signatures = ShingleSets.of(pa.array(paired_texts), 1).signatures(160)
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.02)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    unique_rows = [
        (1, "same text"),
        (1, "other text"),
        (3, None),
        (4, None),
        (None, "no id"),
    ]
    docs = documents(
        spark, [*unique_rows, (1, "same text"), (2, "Same  text"), (None, "same text")]
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        documents(spark, unique_rows)
    )


def test_empty_table_has_no_groups(spark):
    assert duplicate_groups(documents(spark, [])).isEmpty()
