"""Tokenization and n-gram hashing of Arrow text batches, for operators that run on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use about 30x the memory of the text, so process batches in slices this size.
_SLICE_BYTES = 2 << 20
# 2^64 divided by the golden ratio: odd, with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices, each with a few megabytes of text or a single longer text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(
        np.diff(end_offsets // _SLICE_BYTES, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(texts)]))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones by applying `iter_text_slices` to the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as raw UTF-8 bytes, which ``bytes.split`` can tokenize into words."""
    # For short strings this is many times faster than ``to_pylist``.
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: text i is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        offsets = prefix_sums(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of the values, followed by their total."""
    return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined += hashes[offset : offset + num_windows]
        combined *= HASH_MULTIPLIER
    return combined


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and row index of each window that fits within a single text."""
    row_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    num_windows = max(len(row_indices) - width + 1, 0)
    starts = np.flatnonzero(
        row_indices[:num_windows] == row_indices[width - 1 : width - 1 + num_windows]
    )
    return starts, row_indices[starts]
