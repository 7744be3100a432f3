"""A gap-weighted subsequence kernel for words, and a support vector machine (SVM) solver.

Two words are similar if they contain the same three characters in the same order, adjacent or not;
each skipped character applies a decay factor (Lodhi, Saunders, Shawe-Taylor, Cristianini and
Watkins, "Text Classification using String Kernels", 2002). Word boundaries count as characters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from linkflow.llm.batches import mix64, concat_ranges, run_start_mask

# Number of words compared with the landmarks per batch. The packed sort keys rely on this limit.
WORD_BATCH_SIZE = 512
_GAP_BITS, _SUBSEQUENCE_BITS = 4, 48
# Kernel values at or below this threshold are treated as zero.
SPARSITY_THRESHOLD = 0.002


@dataclass(frozen=True)
class Kernel:
    """A subsequence kernel that applies ``decay`` per skipped character, up to ``max_gap`` skips.

    The cosine similarity of two words' subsequence weights is raised to the power ``degree``.
    """

    decay: float = 0.5
    max_gap: int = 3
    degree: int = 4

    def subsequences(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words as sparse unit vectors: arrays of word index, subsequence hash and weight."""
        padded = "".join(f" {word} " for word in words)
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        char_to_word = np.repeat(
            np.arange(len(words)), [len(word) + 2 for word in words]
        )
        keys = []
        for gap in range(self.max_gap + 1):
            starts = np.flatnonzero(char_to_word[: -gap - 2] == char_to_word[gap + 2 :])
            outer_chars = code_points[starts] << 42 | code_points[starts + gap + 2]
            base_keys = char_to_word[starts] << _SUBSEQUENCE_BITS + _GAP_BITS | gap
            for middle in range(1, gap + 2):
                hashes = mix64(
                    (outer_chars | code_points[starts + middle] << 21).view(np.uint64)
                )
                hashes >>= np.uint64(64 - _SUBSEQUENCE_BITS)
                keys.append(base_keys | hashes.view(np.int64) << _GAP_BITS)
        keys = np.sort(np.concatenate(keys))
        decays = (self.decay ** np.arange(self.max_gap + 1))[
            keys & (1 << _GAP_BITS) - 1
        ]
        keys >>= _GAP_BITS
        is_run_start = run_start_mask(keys)
        weights = np.bincount(np.cumsum(is_run_start) - 1, decays)
        keys = keys[is_run_start]
        word_ids = keys >> _SUBSEQUENCE_BITS
        norms = np.sqrt(np.bincount(word_ids, weights**2))
        return word_ids, keys & (1 << _SUBSEQUENCE_BITS) - 1, weights / norms[word_ids]


@dataclass(frozen=True)
class Similarities:
    """A sparse word-by-landmark kernel matrix with ``count`` entries per word, in word order."""

    count: np.ndarray
    landmark: np.ndarray
    value: np.ndarray

    def weigh(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each word's similarities, given one weight per landmark."""
        word_ids = np.repeat(np.arange(len(self.count)), self.count)
        return np.bincount(
            word_ids, self.value * weights[self.landmark], len(self.count)
        )

    def summed(
        self, word_ids: np.ndarray, lengths: np.ndarray, num_landmarks: int
    ) -> np.ndarray:
        """Split ``word_ids`` into groups of ``lengths`` and sum each group's rows into a dense row."""
        counts = self.count[word_ids]
        entries = concat_ranges((np.cumsum(self.count) - self.count)[word_ids], counts)
        row_ids = np.repeat(np.repeat(np.arange(len(lengths)), lengths), counts)
        flat_indices = row_ids * num_landmarks + self.landmark[entries]
        sums = np.bincount(
            flat_indices, self.value[entries], len(lengths) * num_landmarks
        )
        return sums.reshape(-1, num_landmarks)


class Landmarks:
    """Landmark words for the Nystroem approximation, with an inverted index by subsequence."""

    def __init__(self, words: Sequence[str], kernel: Kernel) -> None:
        self.words, self.kernel = list(words), kernel
        batches = [
            (start, *kernel.subsequences(batch))
            for start, batch in _iter_word_batches(self.words)
        ]
        word_ids = np.concatenate(
            [start + batch_ids for start, batch_ids, _, _ in batches]
        )
        subsequences, weights = (
            np.concatenate([batch[i] for batch in batches]) for i in (2, 3)
        )
        order = np.argsort(subsequences, kind="stable")
        self._word = word_ids[order]
        self._weight = weights[order]
        self._known, self._start, self._count = np.unique(
            subsequences[order], return_index=True, return_counts=True
        )

    def _cosines(self, batch: Sequence[str]) -> np.ndarray:
        word_ids, subsequences, weights = self.kernel.subsequences(batch)
        positions = np.searchsorted(self._known[:-1], subsequences)
        is_match = self._known[positions] == subsequences
        counts = self._count[positions[is_match]]
        postings = concat_ranges(self._start[positions[is_match]], counts)
        return np.bincount(
            np.repeat(word_ids[is_match] * len(self.words), counts)
            + self._word[postings],
            np.repeat(weights[is_match], counts) * self._weight[postings],
            len(batch) * len(self.words),
        )

    def compare(self, words: Sequence[str]) -> Similarities:
        """Compute the kernel between ``words`` and the landmarks, dropping negligible values."""
        flat_indices = [np.empty(0, int)]
        values = [np.empty(0)]
        for start, batch in _iter_word_batches(words):
            cosines = self._cosines(batch)
            above_threshold = np.flatnonzero(
                cosines > SPARSITY_THRESHOLD ** (1 / self.kernel.degree)
            )
            flat_indices.append(start * len(self.words) + above_threshold)
            values.append(cosines[above_threshold] ** self.kernel.degree)
        word_ids, landmark_ids = np.divmod(
            np.concatenate(flat_indices), len(self.words)
        )
        counts = np.bincount(word_ids, minlength=len(words))
        return Similarities(counts, landmark_ids, np.concatenate(values))

    def projection(self) -> np.ndarray:
        """Return a matrix mapping similarities to features whose dot product approximates the kernel."""
        cosines = np.concatenate(
            [self._cosines(batch) for _, batch in _iter_word_batches(self.words)]
        )
        eigvals, eigvecs = np.linalg.eigh(
            cosines.reshape(len(self.words), -1) ** self.kernel.degree
        )
        is_significant = eigvals > SPARSITY_THRESHOLD
        return eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])


def _iter_word_batches(words: Sequence[str]) -> Iterator[tuple[int, Sequence[str]]]:
    return (
        (i, words[i : i + WORD_BATCH_SIZE])
        for i in range(0, len(words), WORD_BATCH_SIZE)
    )


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by Newton's method, minimising ``|w|^2 / 2 + sum(cost * hinge^2) / 2``."""
    signed_features = np.column_stack(
        [features, np.ones(len(features), features.dtype)]
    )
    signed_features *= labels[:, None]
    ridge = np.append(np.ones(features.shape[1]), 0.01)

    def compute_margins(coef: np.ndarray) -> np.ndarray:
        return signed_features @ coef.astype(features.dtype)

    def compute_loss(coef: np.ndarray) -> float:
        return ridge @ coef**2 + costs @ np.maximum(1 - compute_margins(coef), 0) ** 2

    coef = np.zeros(signed_features.shape[1])
    while True:
        violates_margin = compute_margins(coef) < 1
        sqrt_costs = np.sqrt(costs[violates_margin]).astype(features.dtype)
        support = signed_features[violates_margin]
        support *= sqrt_costs[:, None]
        step = (
            np.linalg.solve(
                np.diag(ridge) + support.T @ support, support.T @ sqrt_costs
            )
            - coef
        )
        best_coef = min(
            (coef + step / 2**halvings for halvings in range(8)), key=compute_loss
        )
        if compute_loss(best_coef) >= compute_loss(coef) * (1 - 1e-4):
            return coef[:-1], float(coef[-1])
        coef = best_coef
