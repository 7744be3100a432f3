"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of the subsequence kernel over their word pairs, so an insult
is still detected with letters inserted, doubled or spaced out. With Nystroem landmarks the SVM
margin is a sum of per-word weights, which each worker computes once and caches. One clearly toxic
sentence determines the score for a text of any length. Otherwise, the score comes from the mean
margin of the few highest-scoring sentences. Scoring is a single scan with no shuffle.

A labelled text may contain one sentence or many. Every sentence of a clean text is a negative
example, and a toxic text contributes those that the current model scores highest (Andrews,
Tsochantaridis and Hofmann, "Support Vector Machines for Multiple-Instance Learning", 2002).

A text that is null or has no words scores 0. Texts are never truncated, identical texts get
identical scores, and only the text column is read.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.batches import (
    iter_chunks,
    to_numpy_mask,
    concat_ranges,
    run_start_mask,
    sigmoid,
    split_words,
)
from linkflow.llm.corpus import text_or_empty
from linkflow.llm.string_kernel import Kernel, Landmarks, Similarities, fit_svm
from linkflow.llm.training import labelled_sample
from linkflow.runtime import materialise

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_BYTES = 16 << 20

# Maximum words per sentence. Longer sentences are split.
SENTENCE_WORDS = 16
# A text's mean margin uses its top sentence, plus one more for each of these word counts it reaches.
EXTRA_SENTENCE_WORD_THRESHOLDS = (25, 200, 300)
# Per-worker word weight cache: the size above which it is cleared, and the longest word it stores.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 600_000, 40
# The single-word margin and frequency that define an insult, and how many to obfuscate in training.
INSULT_MARGIN = 0.5
INSULT_USES = 6
DISGUISED_INSULTS = 200
# Scale factor from margin to log-odds.
MARGIN_LOG_ODDS = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters, including margin violation costs and hard example mining ``passes``.

    ``disguised_cost`` is split across all variants of an insult that have a character inserted.
    """

    kernel: Kernel = Kernel()
    landmarks: int = 512
    toxic_cost: float = 2.0
    clean_cost: float = 1.0
    disguised_cost: float = 150.0
    passes: int = 6


@dataclass(frozen=True)
class Sentences:
    """Encoded sentences, each with ``length`` codes into ``vocabulary`` and a source ``text`` index."""

    vocabulary: pa.Array
    code: np.ndarray
    length: np.ndarray
    text: np.ndarray

    @property
    def start(self) -> np.ndarray:
        return np.cumsum(self.length) - self.length

    def words(self, sentence_ids: np.ndarray) -> np.ndarray:
        """Return the vocabulary codes of the words in the given sentences."""
        return self.code[
            concat_ranges(self.start[sentence_ids], self.length[sentence_ids])
        ]

    def sums(self, word_weights: np.ndarray) -> np.ndarray:
        """Return the sum of word weights for each sentence."""
        return np.add.reduceat(word_weights[self.code], self.start)

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the indices of each text's top sentences, ordered by text, then descending score."""
        order = np.lexsort([-scores, self.text])
        counts = np.bincount(self.text)
        num_extra = np.searchsorted(
            EXTRA_SENTENCE_WORD_THRESHOLDS, np.bincount(self.text, self.length), "right"
        )
        return order[
            concat_ranges(np.zeros_like(counts), counts) <= num_extra[self.text]
        ]


def _split_chunk_sentences(texts: pa.Array) -> Sentences:
    lines = pc.split_pattern(texts.cast(pa.string()), "\n")
    line_to_text = np.repeat(
        np.arange(len(texts)), pc.list_value_length(lines).to_numpy()
    )
    tokens = split_words(lines.flatten())
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(tokens.values), r"[^\pL\pN]+", ""
    )
    sizes = pc.utf8_length(normalised).to_numpy()[tokens.code]
    line_ids = tokens.owner[sizes > 0]
    codes = tokens.code[sizes > 0]
    is_char = sizes[sizes > 0] == 1

    # Merge consecutive single-character tokens to recover words that were spaced out.
    word_starts = np.flatnonzero(
        run_start_mask(line_ids) | ~is_char | ~np.roll(is_char, 1)
    )
    num_tokens = np.diff(word_starts, append=len(codes))
    ends_sentence = to_numpy_mask(pc.match_substring_regex(tokens.values, "[.!?]$"))[
        codes[word_starts + num_tokens - 1]
    ]
    is_spaced = num_tokens > 1
    letters = normalised.take(
        codes[concat_ranges(word_starts[is_spaced], num_tokens[is_spaced])]
    )
    offsets = np.append(0, np.cumsum(num_tokens[is_spaced]))
    merged = pc.binary_join(pa.ListArray.from_arrays(offsets, letters), "")
    line_ids = line_ids[word_starts]
    codes = codes[word_starts]
    codes[is_spaced] = len(normalised) + np.arange(len(merged))
    words = pa.concat_arrays([normalised, merged]).dictionary_encode()

    boundaries = np.flatnonzero(run_start_mask(line_ids) | np.roll(ends_sentence, 1))
    positions = concat_ranges(
        np.zeros_like(boundaries), np.diff(boundaries, append=len(codes))
    )
    sentence_starts = np.flatnonzero(positions % SENTENCE_WORDS == 0)
    lengths = np.diff(sentence_starts, append=len(codes))
    codes = words.indices.to_numpy()[codes]
    return Sentences(
        words.dictionary, codes, lengths, line_to_text[line_ids[sentence_starts]]
    )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split one or more texts into sentences, normalising words to lowercase letters and digits."""
    words, lengths, text_ids, offset = [], [], [], 0
    for chunk in iter_chunks(texts):
        sentences = _split_chunk_sentences(chunk)
        words.append(
            pa.DictionaryArray.from_arrays(sentences.code, sentences.vocabulary)
        )
        lengths.append(sentences.length)
        text_ids.append(sentences.text + offset)
        offset += len(chunk)
    unified = pa.chunked_array(words).unify_dictionaries().combine_chunks()
    codes = unified.indices.to_numpy()
    return Sentences(
        unified.dictionary, codes, np.concatenate(lengths), np.concatenate(text_ids)
    )


def _word_log_odds(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's smoothed toxicity log-odds and its document frequency in clean texts."""
    vocab_size = len(sentences.vocabulary)
    pairs = np.sort(
        np.repeat(sentences.text, sentences.length) * vocab_size + sentences.code
    )
    text_ids, word_ids = np.divmod(pairs[run_start_mask(pairs)], vocab_size)
    toxic_freq = np.bincount(word_ids[is_toxic[text_ids]], minlength=vocab_size)
    clean_freq = np.bincount(word_ids[~is_toxic[text_ids]], minlength=vocab_size)
    prior = toxic_freq.sum() / len(word_ids)
    return np.log((toxic_freq / prior + 4) / (clean_freq / (1 - prior) + 4)), clean_freq


def _choose_landmarks(
    vocabulary: list[str],
    log_odds: np.ndarray,
    clean_freq: np.ndarray,
    config: TrainingConfig,
) -> Landmarks:
    """Select landmarks: half the most toxic words, half the clean words most similar to them."""
    toxic_ids = np.argsort(-log_odds, kind="stable")[: max(config.landmarks // 2, 1)]
    seeds = Landmarks([vocabulary[i] for i in toxic_ids], config.kernel)
    confusability = seeds.compare(vocabulary).weigh(log_odds[toxic_ids]) * np.log1p(
        clean_freq
    )
    ranked = np.argsort(-confusability, kind="stable")
    clean_ids = ranked[~np.isin(ranked, toxic_ids)][: config.landmarks - len(toxic_ids)]
    return Landmarks(seeds.words + [vocabulary[i] for i in clean_ids], config.kernel)


def _obfuscate_insults(insult_counts: Counter) -> tuple[list[str], np.ndarray]:
    """Return variants of frequent insults with ``*`` inserted, and weights summing to 1 per insult."""
    variants, weights = [], []
    for word, count in insult_counts.most_common(DISGUISED_INSULTS):
        if count < INSULT_USES:
            break
        positions = range(1, len(word), 1 + len(word) // 16)
        variants += [f"{word[:i]}*{word[i:]}" for i in positions]
        weights += [1 / len(positions) for _ in positions]
    return variants, np.array(weights)


def _collect_within_byte_limit(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect a bounded sample to the driver, dropping the longest texts to fit ``max_bytes``."""
    sample = materialise(sample.withColumn("bytes", F.octet_length("text")))
    sizes = np.sort(sample.select("bytes").toArrow()["bytes"].to_numpy())
    over_limit = sizes[np.cumsum(sizes, dtype=np.int64) > max_bytes]
    filtered = (
        sample.where(F.col("bytes") < int(over_limit[0])) if len(over_limit) else sample
    )
    return filtered.toArrow().sort_by([("text", "ascending"), ("label", "ascending")])


@dataclass(frozen=True)
class ToxicityClassifier:
    """An SVM whose sentence margin is ``bias`` plus the weighted similarities to the landmarks.

    A sentence whose margin reaches ``decisive`` makes its text toxic regardless of other sentences.
    """

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    decisive: float = INSULT_MARGIN

    def _weigh(self, words: list[str], cache: dict[str, float]) -> np.ndarray:
        if len(cache) > REMEMBERED_WORDS:
            cache.clear()
        weights = np.fromiter(map(cache.get, words, repeat(np.nan)), float, len(words))
        cache_misses = np.flatnonzero(np.isnan(weights))
        new_words = [words[i] for i in cache_misses]
        weights[cache_misses] = self.landmarks.compare(new_words).weigh(self.weights)
        entries = zip(new_words, weights[cache_misses].tolist())
        cache.update(
            (word, weight) for word, weight in entries if len(word) <= REMEMBERED_LENGTH
        )
        return weights

    def _margins(self, texts: pa.Array, cache: dict[str, float]) -> np.ndarray:
        sentences = _split_chunk_sentences(texts)
        scores = sentences.sums(self._weigh(sentences.vocabulary.to_pylist(), cache))
        top_ids = sentences.worst(scores)
        counts = np.bincount(sentences.text[top_ids], minlength=len(texts))
        means = np.bincount(
            sentences.text[top_ids], scores[top_ids], len(texts)
        ) / np.maximum(counts, 1)
        margins = np.where(counts > 0, means + self.bias, -np.inf)
        decisive_ids = top_ids[scores[top_ids] + self.bias >= self.decisive]
        np.maximum.at(
            margins, sentences.text[decisive_ids], scores[decisive_ids] + self.bias
        )
        return margins

    def probabilities(self, texts: pa.Array, cache: dict[str, float]) -> np.ndarray:
        """Return each text's score, evaluating the kernel only for words missing from ``cache``."""
        margins = [self._margins(chunk, cache) for chunk in iter_chunks(texts)]
        return sigmoid(MARGIN_LOG_ODDS * np.concatenate([np.empty(0), *margins]))

    def score(self, spark: SparkSession, text: str | Column = "text") -> Column:
        """Return a column of toxicity scores from 0 to 1.

        A text scores at least 0.5 if one sentence is clearly toxic, or if its top sentences are
        toxic on average.
        """
        # Workers reuse a broadcast across tasks, so cached word weights persist between them.
        cache = spark.sparkContext.broadcast({})

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts, cache.value))

        return toxicity(text_or_empty(text))


class _Trainer:
    """Holds the labelled sentences and the model state carried between training passes."""

    def __init__(
        self, sentences: Sentences, is_toxic: np.ndarray, config: TrainingConfig
    ) -> None:
        self.sentences = sentences
        self.guilty = is_toxic[sentences.text]
        self.training = config
        self.vocabulary = sentences.vocabulary.to_pylist()
        self.odds, self.clean_texts = _word_log_odds(sentences, is_toxic)
        self.word_weights = np.exp(self.odds)
        self.bias = -np.inf
        self.clean = np.empty(0, int)

    def _examples(
        self, landmarks: Landmarks, similarities: Similarities
    ) -> Iterator[tuple]:
        """Yield batches of landmark similarities and costs. Clean examples have negative costs."""
        sentences = self.sentences
        config = self.training
        num_landmarks = len(landmarks.words)
        top_ids = sentences.worst(sentences.sums(self.word_weights))
        positives = top_ids[self.guilty[top_ids]]
        hardest = top_ids[run_start_mask(sentences.text[top_ids])]
        self.clean = np.union1d(self.clean, hardest[~self.guilty[hardest]])
        for ids, cost in (
            (positives, config.toxic_cost),
            (self.clean, -config.clean_cost),
        ):
            features = similarities.summed(
                sentences.words(ids), sentences.length[ids], num_landmarks
            )
            yield features, np.full(len(ids), cost)

        # Add an empty sentence as a clean example so unknown words are not scored as insults.
        yield np.zeros((1, num_landmarks)), [-100.0 * len(positives)]

        is_insult = (self.word_weights + self.bias > INSULT_MARGIN) & (
            self.clean_texts == 0
        )
        codes = sentences.words(positives)
        variants, weights = _obfuscate_insults(
            Counter(self.vocabulary[i] for i in codes[is_insult[codes]])
        )
        variant_ids = np.arange(len(variants))
        features = landmarks.compare(variants).summed(
            variant_ids, np.ones_like(variant_ids), num_landmarks
        )
        yield features, weights * config.disguised_cost

    def _decisive(self) -> float:
        """Return the highest margin of any clean sentence, clipped to ``[0, INSULT_MARGIN]``."""
        clean_scores = self.sentences.sums(self.word_weights)[~self.guilty]
        return float(np.clip(clean_scores.max() + self.bias, 0, INSULT_MARGIN))

    def fit(self, landmarks: Landmarks) -> ToxicityClassifier:
        """Alternate between mining hard examples and refitting the SVM."""
        similarities = landmarks.compare(self.vocabulary)
        projection = landmarks.projection()
        for _ in range(self.training.passes):
            examples = self._examples(landmarks, similarities)
            projected = [
                ((batch @ projection).astype(np.float32), cost)
                for batch, cost in examples
            ]
            features, costs = map(np.concatenate, zip(*projected))
            coef, self.bias = fit_svm(features, np.sign(costs), np.abs(costs))
            self.word_weights = similarities.weigh(projection @ coef)
        return ToxicityClassifier(
            landmarks, projection @ coef, self.bias, self._decisive()
        )


def train_classifier(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityClassifier:
    """Train the classifier on examples collected to the driver."""
    sentences = split_sentences(texts if len(texts) else pa.array([""]))
    in_toxic_text = is_toxic[sentences.text]
    if in_toxic_text.all() or not in_toxic_text.any():
        margin = 1.0 if in_toxic_text.any() else -1.0
        return ToxicityClassifier(Landmarks(["-"], config.kernel), np.zeros(1), margin)

    trainer = _Trainer(sentences, is_toxic, config)
    word_stats = trainer.vocabulary, trainer.odds, trainer.clean_texts
    return trainer.fit(_choose_landmarks(*word_stats, config))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityClassifier:
    """Train on labelled texts that are not held out, limited to ``max_rows`` and ``max_bytes``.

    If either class has no text with words, the model gives all texts with words the same score,
    which is above 0.5 only if all examples are toxic.
    """
    sample = labelled_sample(docs, labels, label_column, max_rows, balanced=True)
    table = _collect_within_byte_limit(sample, max_bytes)
    return train_classifier(
        table["text"].combine_chunks(), table["label"].to_numpy() == 1, config
    )
