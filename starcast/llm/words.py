"""Vectorized tokenization of texts into words and word n-grams, as 64-bit hashes in NumPy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

WORD = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Intermediate arrays are about 30 times the size of the input text, so tasks process texts in slices.
SLICE_BYTES = 1 << 20

# BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``size`` bytes that cover ``texts``, never splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(np.diff(run_offsets(lengths)[:-1] // size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split record batches so that each holds about ``size`` bytes of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column], size)
    )


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Given run lengths, return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_ids(counts: np.ndarray) -> np.ndarray:
    """Given run lengths, return the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def run_positions(counts: np.ndarray) -> np.ndarray:
    """Given run lengths, return the position of each element within its run."""
    offsets = run_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with lengths ``counts``."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(counts), pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in text order.

    ``counts`` has one entry per text. ``hashes``, ``heads`` (the first eight bytes) and ``lengths``
    (in bytes) have one entry per word.
    """

    counts: np.ndarray
    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, pattern: str = WORD, lower: bool = True) -> Words:
        """Tokenize texts. ``pattern`` must be a repeated character class that excludes the space and no non-ASCII.

        ``lower`` lowercases only A-Z. Null texts have no words.
        """
        text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([*text_bytes, b" " * 8])
        data = data.lower() if lower else data
        is_word_byte = bytes(
            map(bool, map(re.compile(pattern).fullmatch, map(chr, range(256))))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(is_word_byte), bool), prepend=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        counts = np.diff(
            np.searchsorted(starts, run_offsets([len(text) + 1 for text in text_bytes]))
        )

        uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        heads = uint64_windows[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.astype(np.uint64) * _HASH_MULTIPLIER)

        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_chunks)
        chunk_offsets = 8 * (run_positions(n_chunks) + 1)
        chunks = (
            uint64_windows[starts[word_indices] + chunk_offsets]
            & BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(chunks - chunk_offsets.astype(np.uint64) * _HASH_MULTIPLIER),
        )
        return cls(counts, hashes, heads, lengths)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return run_ids(self.counts)

    @property
    def words_left(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.hashes)
        )

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the ``n``-gram starting at each word. Only valid where ``words_left >= n``."""
        combined = self.hashes.copy()
        for offset in range(1, n):
            combined *= _HASH_MULTIPLIER
            combined[:-offset] += self.hashes[offset:]
        return mix64(combined)

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), run_offsets(self.counts)))
