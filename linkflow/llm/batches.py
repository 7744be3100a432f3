"""Array helpers for tasks that process Arrow batches of text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are many times larger than the text, so process batches in bounded chunks.
CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 2_000


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded words or lines, in order: ``values[code]`` from text index ``owner``."""

    owner: np.ndarray
    code: np.ndarray
    values: pa.Array


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of bounded size. An oversized text gets its own chunk, unsplit."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_offset = (end_offsets[start - 1] if start else 0) + CHUNK_BYTES
        stop = int(
            np.clip(
                np.searchsorted(end_offsets, max_offset, "right"),
                start + 1,
                start + CHUNK_ROWS,
            )
        )
        yield texts[start:stop]
        start = stop


def _encode_tokens(token_lists: pa.Array) -> Pieces:
    encoded = token_lists.flatten().dictionary_encode()
    text_idx = np.repeat(
        np.arange(len(token_lists)), pc.list_value_length(token_lists).to_numpy()
    )
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Pieces(text_idx[non_empty], codes[non_empty], encoded.dictionary)


def split_words(texts: pa.Array) -> Pieces:
    """Split texts into words on ASCII whitespace."""
    return _encode_tokens(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Pieces:
    """Split texts into non-empty lines."""
    return _encode_tokens(pc.split_pattern(texts, "\n"))


def to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    """Convert a bit-packed Arrow boolean array to a NumPy mask."""
    return booleans.to_numpy(zero_copy_only=False)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` in order."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
