"""Shingle sets and MinHash signatures using one-permutation hashing with optimal densification.

Each shingle is hashed once. The hash range is split into bins, and each bin keeps its minimum hash.
An empty bin copies the first non-empty bin in its own probe sequence, which is the same for all
sets (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). The
probability that two sets have the same value in a bin then equals their Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linkflow.llm.batches import hash_strings, mix64, run_start_mask, split_words


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit hashes: set ``n`` is ``hashes[offsets[n]:offsets[n + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of ASCII-lowercased ``width``-word shingles. A shorter text is one shingle."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.values)[words.code]
        word_counts = np.bincount(words.owner, minlength=len(texts))
        remaining = np.cumsum(word_counts)[words.owner] - np.arange(len(word_hashes))
        starts = np.flatnonzero((remaining >= width) | run_start_mask(words.owner))
        padded = np.append(word_hashes, np.zeros(width, np.uint64))
        remaining = remaining[starts]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            hashes = mix64(hashes + padded[starts + offset] * (offset < remaining))

        doc_idx = words.owner[starts]
        for shingles in np.split(hashes, np.flatnonzero(run_start_mask(doc_idx))):
            shingles.sort()
        is_first = run_start_mask(hashes) | run_start_mask(doc_idx)
        return cls(
            hashes[is_first],
            np.searchsorted(doc_idx[is_first], np.arange(len(texts) + 1)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh3_128_digest(shingles)
            for shingles in np.split(self.hashes, self.offsets[1:-1])
        ]

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.hashes.view(np.int64))

    def signatures(self, num_bins: int) -> np.ndarray:
        """Return a MinHash signature of ``num_bins`` values per set, all zeros for an empty set."""
        num_sets = len(self.sizes)
        flat_idx = np.repeat(np.arange(num_sets) * num_bins, self.sizes) + _bin_index(
            self.hashes, num_bins
        )
        is_min = run_start_mask(flat_idx)
        values = np.zeros(num_sets * num_bins, np.uint64)
        filled = np.zeros(num_sets * num_bins, bool)
        values[flat_idx[is_min]], filled[flat_idx[is_min]] = self.hashes[is_min], True

        empty_idx = np.flatnonzero(~filled & np.repeat(self.sizes > 0, num_bins))
        bin_idx = empty_idx % num_bins
        probes = np.arange(1, num_bins + 1, dtype=np.uint64)
        while len(empty_idx):
            source_idx = (
                empty_idx - bin_idx + _bin_index(mix64(probes), num_bins)[bin_idx]
            )
            found = filled[source_idx]
            values[empty_idx[found]] = values[source_idx[found]]
            empty_idx = empty_idx[~found]
            bin_idx = bin_idx[~found]
            probes = probes + np.uint64(num_bins)
        return values.reshape(num_sets, num_bins)

    def buckets(self, num_bands: int, rows_per_band: int) -> np.ndarray:
        """Return each set's LSH bucket keys, one per band of ``rows_per_band`` signature values."""
        signatures = self.signatures(num_bands * rows_per_band).reshape(
            -1, rows_per_band, num_bands
        )
        keys = np.arange(num_bands, dtype=np.uint64)
        for row in range(rows_per_band):
            keys = mix64(keys + signatures[:, row])
        return keys.view(np.int64)


def _bin_index(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)).view(
        np.int64
    )
