"""A minimal perfect hash for 128-bit digests, based on BBHash (Limasset et al., 2017).

Each level hashes the remaining digests into a bit array with two bits per digest. Collision-free digests set their
bit, and the rest move to the next level. A digest's slot is the number of set bits before its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyloom.llm.words import mix64

NOT_FOUND = -1

_WORD_BITS = 64
_BITS_PER_DIGEST = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct digests to unique slots from 0 to ``n - 1``. A digest is a row of two 64-bit words."""

    level_bits: list[int]
    words: np.ndarray
    ones_before: np.ndarray
    digests: np.ndarray

    @classmethod
    def of(cls, digests: np.ndarray) -> PerfectHash:
        """Build a perfect hash over the distinct rows of an ``n`` by 2 array of unsigned 64-bit words."""
        sorted_digests = digests[np.lexsort(digests.T)]
        is_first = np.ones(len(sorted_digests), bool)
        is_first[1:] = (sorted_digests[1:] != sorted_digests[:-1]).any(axis=1)
        distinct = remaining = sorted_digests[is_first]

        levels = []
        while len(remaining):
            num_bits = -(-_BITS_PER_DIGEST * len(remaining) // _WORD_BITS) * _WORD_BITS
            positions = _places(remaining, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            remaining = remaining[~levels[-1][positions]]

        words = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(words).astype(np.int64)
        table = cls(
            list(map(len, levels)),
            words,
            np.cumsum(popcounts) - popcounts,
            np.empty_like(distinct),
        )
        table.digests[table._unverified_slots(distinct)] = distinct
        return table

    def __len__(self) -> int:
        return len(self.digests)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest, or :data:`NOT_FOUND` if the table has no exact match."""
        slots = self._unverified_slots(digests)
        hits = np.flatnonzero(slots != NOT_FOUND)
        slots[hits[(self.digests[slots[hits]] != digests[hits]).any(axis=1)]] = (
            NOT_FOUND
        )
        return slots

    def _unverified_slots(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), NOT_FOUND)
        pending = np.arange(len(digests))
        bit_offset = 0
        for level, num_bits in enumerate(self.level_bits):
            word, bit = np.divmod(
                bit_offset + _places(digests[pending], level, num_bits), _WORD_BITS
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = (self.words[word] & mask) != 0
            slots[pending[is_set]] = (
                self.ones_before[word] + np.bitwise_count(self.words[word] & (mask - 1))
            )[is_set]
            pending = pending[~is_set]
            bit_offset = bit_offset + num_bits
        return slots


def _places(digests: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (
        mix64(digests[:, 0] ^ mix64(digests[:, 1] + np.uint64(level)))
        % np.uint64(num_bits)
    ).astype(np.int64)
