"""SuperMinHash signatures (Ertl, 2017) and locality-sensitive hashing (LSH) bands.

Each element assigns the ranks 0, 1, 2, ... to the signature's slots using its own random permutation,
and each slot stores the minimum rank plus random fraction. An element uses each rank only once,
which gives lower variance than independent hashes. Processing of a set stops as soon as every slot
has a value, because later ranks are larger; for a large set this happens after rank 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallyloom.llm.words import GOLDEN_GAMMA, RaggedArray, mix64

_UNSET = np.iinfo(np.uint64).max
_FRACTION_BITS, _PICK_BITS = 44, 20


def super_minhash(sets: RaggedArray, num_slots: int) -> np.ndarray:
    """Compute one signature per set. Two sets match in a slot with probability equal to their Jaccard similarity."""
    signatures = np.full((len(sets), num_slots), _UNSET)
    elements, set_ids = sets.values, sets.owners
    unfinished = sets.sizes > 0
    for rank in range(num_slots):
        hashes = mix64(elements + np.uint64(GOLDEN_GAMMA * (rank + 1) % 2**64))
        # One Fisher-Yates step for all elements: swap position `rank` with a position at or after it.
        swap_pos = rank + (
            ((hashes & (2**_PICK_BITS - 1)) * (num_slots - rank)) >> _PICK_BITS
        ).astype(np.int64)
        slot = swap_pos
        if rank:
            slot = permutations[row_offsets + swap_pos] ^ swap_pos
            permutations[row_offsets + swap_pos] = (
                permutations[row_offsets + rank] ^ rank ^ swap_pos
            )
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + slot,
            (hashes >> _PICK_BITS) | (rank << _FRACTION_BITS),
        )

        unfinished[unfinished] = (signatures[unfinished] == _UNSET).any(axis=1)
        active = np.flatnonzero(unfinished[set_ids])
        if not len(active):
            break
        elements = elements[active]
        set_ids = set_ids[active]
        if rank:
            row_offsets = row_offsets[active]
        else:
            # Store permutations as slot XOR position, so that a zeroed array represents the identity.
            permutations = np.zeros(
                len(active) * num_slots, np.min_scalar_type(num_slots - 1)
            )
            row_offsets = np.arange(len(active)) * num_slots
            permutations[row_offsets + swap_pos[active]] = swap_pos[active]
    return signatures


@dataclass(frozen=True)
class Banding:
    """Splits signatures into LSH ``bands`` of ``rows`` slots. Sets that match in a whole band become candidates."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss: float, max_bands: int = 32
    ) -> Banding:
        """Return the most selective banding with a false negative rate of at most ``miss`` at ``threshold``."""
        if threshold == 1:
            return cls(1, max_bands)
        rows = min(
            max(math.floor(math.log(1 - miss ** (1 / max_bands), threshold)), 1), 8
        )
        return cls(math.ceil(math.log(miss, 1 - threshold**rows)), rows)

    def keys(self, sets: RaggedArray) -> np.ndarray:
        """Return one bucket key per set and band."""
        slot_hashes = mix64(super_minhash(sets, self.bands * self.rows)).reshape(
            len(sets), self.bands, self.rows
        )
        return (slot_hashes.sum(axis=2) + np.arange(self.bands, dtype=np.uint64)).view(
            np.int64
        )
