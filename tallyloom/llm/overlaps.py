"""Exact pairwise intersection sizes for the sets in a size-bounded tile."""

from __future__ import annotations

import numpy as np

from tallyloom.llm.words import RaggedArray, concat_ranges

_SPARSE_FREQUENCY_THRESHOLD = 8
_DENSE_COLUMNS = 2048


def intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return a matrix whose entry ``[i, j]`` is the intersection size of the two sets if ``i < j``, and 0 otherwise.

    Rare values are counted by enumerating the pairs of sets that contain them, frequent ones by matrix multiplication.
    """
    num_sets = len(sets)
    order = np.argsort(sets.values, kind="stable")
    values = sets.values[order]
    set_ids = sets.owners[order]
    frequencies = (
        np.diff(np.flatnonzero(np.r_[True, values[1:] != values[:-1], True]))
        if len(values)
        else order
    )
    is_frequent = frequencies > _SPARSE_FREQUENCY_THRESHOLD
    is_frequent_entry = np.repeat(is_frequent, frequencies)

    positions = np.arange(len(values))
    pair_counts = np.where(
        is_frequent_entry,
        0,
        np.repeat(np.cumsum(frequencies), frequencies) - positions - 1,
    )
    pair_keys = (
        np.repeat(set_ids, pair_counts) * num_sets
        + set_ids[concat_ranges(positions + 1, pair_counts)]
    )
    overlaps = np.bincount(pair_keys, minlength=num_sets * num_sets).reshape(
        num_sets, num_sets
    )

    postings = RaggedArray.of_sizes(
        set_ids[is_frequent_entry], frequencies[is_frequent]
    )
    for start in range(0, len(postings), _DENSE_COLUMNS):
        bounds = postings.bounds[start : start + _DENSE_COLUMNS + 1]
        columns = RaggedArray(
            postings.values[bounds[0] : bounds[-1]], bounds - bounds[0]
        )
        incidence = np.zeros((num_sets, len(columns)), np.float32)
        incidence[columns.values, columns.owners] = 1
        overlaps += np.triu(incidence @ incidence.T, 1).astype(np.int32)
    return overlaps
