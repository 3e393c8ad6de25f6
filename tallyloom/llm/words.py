"""Vectorised word tokenisation and shingling for batches of text, using flat arrays of 64-bit hashes."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_SPACE = ord(" ")
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_normalization_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the given ASCII separators to spaces."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists, one per text, in a flat array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split ``values`` into consecutive lists of the given sizes."""
        return cls(values, np.r_[0, np.cumsum(sizes, dtype=np.int64)])

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from an Arrow column of non-null lists."""
        return cls.of_sizes(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Return a byte view of an Arrow column of non-null string or binary values."""
        _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def as_bytes(self) -> pa.Array:
        """Return each list's raw bytes as an Arrow binary value, so that entire lists can be compared."""
        offsets = self.bounds * np.int64(self.values.itemsize)
        data = np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )

    def as_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list using a boolean mask over the flat values."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the lists at the given indices."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.bounds[indices], sizes)], sizes
        )

    def as_sets(self) -> RaggedArray:
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = RaggedArray(self.values.copy(), self.bounds)
        for values in sorted_lists:
            values.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.bounds] = True
        return sorted_lists.where(is_first[:-1])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MULTIPLIERS[1])
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets of words in the concatenated buffer ``joined``; ``bounds`` delimits each text's words."""

    joined: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, normalization_table: bytes) -> WordSpans:
        """Tokenise non-null texts by applying ``normalization_table`` and splitting on spaces."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        joined = b" ".join([b"", *encoded, b" " * 8]).translate(normalization_table)
        in_word = np.frombuffer(joined, np.uint8) != _SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        return cls(
            joined,
            starts,
            ends,
            np.searchsorted(
                starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
            ),
        )

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at the given indices."""
        return [
            self.joined[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def hashes(self) -> RaggedArray:
        """Return the hash of every word, in order."""
        uint64_view = np.ndarray(len(self.joined) - 7, "<u8", self.joined, strides=(1,))
        lengths, pending = self.ends - self.starts, np.arange(len(self.starts))
        hashes = lengths.astype(np.uint64) * np.uint64(GOLDEN_GAMMA)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = [
            int.from_bytes(hashlib.blake2b(word).digest()[:8])
            for word in self.spelled(pending)
        ]
        return RaggedArray(hashes, self.bounds)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct ``width``-word shingle hashes. A shorter text has one, or none if it has no words."""
    words = WordSpans.of(texts, make_normalization_table(string.whitespace)).hashes()
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(words))
    num_positions = len(words.values) + (width - 1) * len(words)
    padded = np.zeros(num_positions + width, np.uint64)
    padded[concat_ranges(starts, words.sizes)] = words.values
    rolling_hashes = np.zeros(num_positions, np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * np.uint64(GOLDEN_GAMMA)
            + padded[offset : offset + num_positions]
        )
    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    return RaggedArray.of_sizes(
        rolling_hashes[concat_ranges(starts, counts)], counts
    ).as_sets()
