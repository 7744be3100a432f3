"""Score document quality with an additive model over features of the full text.

The features capture structure and repetition, so they apply to any space-delimited language.
Fitting collects only the features of a bounded sample. Scoring is one scan without a shuffle.

A null text is scored as an empty string, whose features are all zero. Long texts are not
truncated, identical texts get identical scores, and only the text column is read.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.llm.additive_model import AdditiveModel, BoostingConfig, fit_additive
from linkflow.llm.batches import (
    iter_chunks,
    to_numpy_mask,
    split_lines,
    mix64,
    run_start_mask,
    split_words,
)
from linkflow.llm.corpus import text_or_empty
from linkflow.llm.training import labelled_sample

QUALITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000

# Each pattern defines a feature: the fraction of a text's words that contain a match.
WORD_PATTERNS = {
    "words_with_letter": r"\pL",
    "words_with_digit": r"[0-9]",
    "words_with_symbol": r"[#$%&*+<=>@\\^_`{|}~]",
    "words_ending_sentence": r"[.!?]$",
    "words_ending_clause": r"[,;:]$",
}
FEATURE_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "short_words",
    "upper_case_words",
    "capitalised_words",
    *WORD_PATTERNS,
    "commonest_word",
    "repeated_words",
    "doubled_words",
    "repeated_word_triples",
    "repeated_lines",
)
_ITEM_BITS = 40


def _repetition_ratios(
    text_idx: np.ndarray, item_ids: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of items that repeat an earlier one, and its top item's share."""
    keys = np.sort(text_idx << _ITEM_BITS | item_ids)
    starts = np.flatnonzero(run_start_mask(keys))
    run_text_idx = keys[starts] >> _ITEM_BITS
    run_lengths = np.diff(starts, append=len(keys))
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, run_text_idx, run_lengths)
    total = np.maximum(np.bincount(text_idx, minlength=texts), 1)
    return np.bincount(run_text_idx, run_lengths - 1, texts) / total, max_counts / total


def _extract_chunk_features(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    lines = split_lines(texts)
    num_texts = len(texts)
    text_idx, word_ids = words.owner, words.code
    word_counts = np.bincount(text_idx, minlength=num_texts)
    word_lengths = pc.utf8_length(words.values).to_numpy()

    def mean(per_word: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, per_word, num_texts) / np.maximum(word_counts, 1)

    ids_u64 = word_ids.astype(np.uint64)
    trigram_hash = mix64(
        mix64(ids_u64[:-2] << np.uint64(32) | ids_u64[1:-1]) + ids_u64[2:]
    )
    trigram_hash = (trigram_hash >> np.uint64(64 - _ITEM_BITS)).astype(np.int64)
    in_same_text = text_idx[:-2] == text_idx[2:]
    repeated_word_ratio, top_word_ratio = _repetition_ratios(
        text_idx, word_ids, num_texts
    )
    features = {
        "log_words": np.log1p(word_counts),
        "log_word_length": np.log1p(mean(word_lengths[word_ids])),
        "log_line_words": np.log1p(
            word_counts / np.maximum(np.bincount(lines.owner, minlength=num_texts), 1)
        ),
        "short_words": mean(
            ((word_lengths <= 3) & to_numpy_mask(pc.utf8_is_alpha(words.values)))[
                word_ids
            ]
        ),
        "upper_case_words": mean(
            to_numpy_mask(pc.utf8_is_upper(words.values))[word_ids]
        ),
        "capitalised_words": mean(
            to_numpy_mask(pc.utf8_is_title(words.values))[word_ids]
        ),
        "commonest_word": top_word_ratio,
        "repeated_words": repeated_word_ratio,
        "doubled_words": mean(~run_start_mask(word_ids) & ~run_start_mask(text_idx)),
        "repeated_word_triples": _repetition_ratios(
            text_idx[2:][in_same_text], trigram_hash[in_same_text], num_texts
        )[0],
        "repeated_lines": _repetition_ratios(lines.owner, lines.code, num_texts)[0],
    }
    for name, pattern in WORD_PATTERNS.items():
        features[name] = mean(
            to_numpy_mask(pc.match_substring_regex(words.values, pattern))[word_ids]
        )
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def measure(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in :data:`FEATURE_NAMES` order."""
    return np.vstack(
        [
            np.empty((0, len(FEATURE_NAMES))),
            *map(_extract_chunk_features, iter_chunks(texts)),
        ]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model whose feature indices follow :data:`FEATURE_NAMES`."""

    model: AdditiveModel

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability, from 0 to 1, that the text is of good quality."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.model.probabilities(measure(texts)))

        return quality(text_or_empty(text))

    def accepted(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Keep the rows whose ``text`` scores at least ``threshold``, with all their columns."""
        return docs.where(self.score() >= threshold)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityClassifier:
    """Train a classifier on at most ``max_rows`` labelled documents, excluding the holdout set.

    With no usable labels every score is 0.5, and with only one class the score is constant.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(measure(texts)), pa.list_(pa.float64()))

    sample = labelled_sample(docs, labels, label_column, max_rows)
    table = sample.select("label", extract_features("text").alias("measures")).toArrow()
    features = (
        pc.list_flatten(table["measures"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    classes = table["label"].to_numpy()
    # Sort so that the floating-point sums, and hence the model, do not depend on the partitioning.
    order = np.lexsort([classes, *features.T])
    return QualityClassifier(fit_additive(features[order], classes[order], boosting))
