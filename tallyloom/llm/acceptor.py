"""Minimal acyclic finite-state acceptors for words, and their composition with a single-edit transducer.

An acceptor has one initial state per set of equal-length words. States that accept the same suffixes are shared
across sets. Each arc stores the number of words reachable through its state's earlier arcs, so summing these
offsets along a path gives the index of the accepted word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyloom.llm.words import RaggedArray, concat_ranges
from tallyloom.operators.tiles import query_chunks

NO_LETTER = -1

_FINAL_STATE = 0
_LETTER_BITS = 21


class CompositionPaths(NamedTuple):
    """Partial paths through the composition: the state and word index on each side, and the last letter read."""

    left: np.ndarray
    left_word: np.ndarray
    right: np.ndarray
    right_word: np.ndarray
    letter: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> CompositionPaths:
        """Select paths by index array, boolean mask or slice."""
        return CompositionPaths(*(field[indexer] for field in self))


@dataclass(frozen=True)
class Acceptor:
    """An acyclic finite-state acceptor stored in flat arrays.

    State ``s`` has arcs starting at ``first_arc[s]`` and accepts ``n_words[s]`` suffixes of length ``height[s]``.
    Each arc has a key that packs its source state and letter, a target state, and a ``skipped`` count of the
    words reachable through the state's earlier arcs.
    """

    first_arc: np.ndarray
    n_words: np.ndarray
    height: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray

    @classmethod
    def minimal(
        cls, words: RaggedArray, set_ids: np.ndarray
    ) -> tuple[Acceptor, np.ndarray]:
        """Build the minimal acceptor and return it with the initial state of each set.

        ``words`` are lists of code points. They must be ordered by ``set_ids``, and unique and sorted within each set.
        Trie nodes are converted to states bottom-up, merging nodes that have identical arcs.
        """
        lengths = words.sizes
        prefix_lengths = _common_prefix_lengths(words, set_ids)
        initial_states = np.full(set_ids[-1] + 1, _FINAL_STATE)
        arcs = [np.zeros((4, 0), np.int64)]
        n_states = 1
        # Each trie node is identified by the index of the first word in its subtree.
        nodes = np.arange(len(words))
        states = np.full(len(words), _FINAL_STATE)
        for height in range(1, lengths.max() + 1):
            nodes, targets = (
                nodes[lengths[nodes] >= height],
                states[lengths[nodes] >= height],
            )
            letters = words.values[words.bounds[nodes + 1] - height].astype(np.int64)
            first_children = np.flatnonzero(
                prefix_lengths[nodes] < lengths[nodes] - height
            )
            signatures = RaggedArray(
                targets << _LETTER_BITS | letters, np.append(first_children, len(nodes))
            )
            encoded = signatures.as_bytes().dictionary_encode()
            distinct = RaggedArray.of_bytes(encoded.dictionary)
            sources = n_states + np.repeat(
                np.arange(len(distinct)), distinct.sizes // targets.itemsize
            )
            targets, letters = np.divmod(
                distinct.values.view(np.int64), 1 << _LETTER_BITS
            )
            arcs.append([sources, np.full(len(sources), height), targets, letters])
            nodes = nodes[first_children]
            states = n_states + encoded.indices.to_numpy().astype(np.int64)
            initial_states[set_ids[nodes]], n_states = states, n_states + len(distinct)

        sources, heights, targets, letters = np.concatenate(arcs, axis=1)
        n_words, height = np.zeros((2, n_states), np.int64)
        n_words[_FINAL_STATE], height[sources] = 1, heights
        for level_sources, _, level_targets, _ in arcs:
            np.add.at(n_words, level_sources, n_words[level_targets])
        first_arc = np.searchsorted(sources, np.arange(n_states + 1))
        keys = sources << _LETTER_BITS | letters
        offsets = np.cumsum(n_words[targets]) - n_words[targets]
        return (
            cls(
                first_arc,
                n_words,
                height,
                keys,
                targets,
                offsets - offsets[first_arc[sources]],
            ),
            initial_states,
        )

    def one_edit_pairs(
        self, initial_paths: CompositionPaths
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compose acceptor, transducer and acceptor from ``initial_paths``; yield the word indices of accepted pairs.

        The transducer copies a prefix, makes one edit and copies the suffix. For equal-length words it substitutes a
        letter with a greater one; if the right words are shorter it deletes the first letter of a run. Each pair
        therefore has exactly one path. The composition is traversed depth-first in chunks of bounded size.
        """
        stack = [(initial_paths, False)]
        while stack:
            paths, is_edited = stack.pop()
            if is_edited:
                # The acceptor is minimal, so two sides that accept the same suffixes are in the same state.
                converged = paths.take(paths.left == paths.right)
                yield concat_ranges(
                    converged.left_word, self.n_words[converged.left]
                ), concat_ranges(converged.right_word, self.n_words[converged.left])
                paths = paths.take(paths.left != paths.right)
            fan_out = self._degrees(paths.left) * (
                1 if is_edited else 1 + self._degrees(paths.right)
            )
            if len(chunks := query_chunks(len(fan_out), fan_out)) != 1:
                stack += [(paths.take(chunk), is_edited) for chunk in chunks]
                continue
            advanced, prev_letters = self._read_left(paths)
            stack.append((self._copy(advanced), is_edited))
            if not is_edited:
                same_height = self.height[advanced.left] == self.height[advanced.right]
                edits = [
                    advanced.take(same_height & (advanced.letter != prev_letters)),
                    *self._replace(advanced.take(~same_height)),
                ]
                stack += [(edited, True) for edited in edits]

    def _degrees(self, states: np.ndarray) -> np.ndarray:
        return self.first_arc[states + 1] - self.first_arc[states]

    def _arcs(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``states``, the arc index and the letter of every outgoing arc."""
        degrees = self._degrees(states)
        arcs = concat_ranges(self.first_arc[states], degrees)
        return (
            np.repeat(np.arange(len(states)), degrees),
            arcs,
            self.keys[arcs] & ((1 << _LETTER_BITS) - 1),
        )

    def _read_left(
        self, paths: CompositionPaths
    ) -> tuple[CompositionPaths, np.ndarray]:
        """Follow every arc on the left side; return the advanced paths and the previous letter of each."""
        path_indices, arcs, letters = self._arcs(paths.left)
        expanded = paths.take(path_indices)
        advanced = expanded._replace(
            left=self.targets[arcs],
            left_word=expanded.left_word + self.skipped[arcs],
            letter=letters,
        )
        return advanced, expanded.letter

    def _write_right(
        self, paths: CompositionPaths, arcs: np.ndarray
    ) -> CompositionPaths:
        return paths._replace(
            right=self.targets[arcs], right_word=paths.right_word + self.skipped[arcs]
        )

    def _copy(self, paths: CompositionPaths) -> CompositionPaths:
        keys = paths.right << _LETTER_BITS | paths.letter
        arcs = np.searchsorted(self.keys[:-1], keys)
        matched = np.flatnonzero(self.keys[arcs] == keys)
        return self._write_right(paths.take(matched), arcs[matched])

    def _replace(self, paths: CompositionPaths) -> Iterator[CompositionPaths]:
        for chunk in query_chunks(len(paths.right), self._degrees(paths.right)):
            chunk_paths = paths.take(chunk)
            path_indices, arcs, letters = self._arcs(chunk_paths.right)
            greater = np.flatnonzero(letters > chunk_paths.letter[path_indices])
            yield self._write_right(
                chunk_paths.take(path_indices[greater]), arcs[greater]
            )


def _common_prefix_lengths(words: RaggedArray, set_ids: np.ndarray) -> np.ndarray:
    """Return each word's common prefix length with the previous word, or -1 for the first word of a set."""
    prefix_lengths = np.full(len(words), -1)
    indices = np.flatnonzero(set_ids[1:] == set_ids[:-1]) + 1
    current = words.take(indices)
    previous = words.take(indices - 1)
    mismatches = np.flatnonzero(current.values != previous.values)
    prefix_lengths[indices] = (
        mismatches[np.searchsorted(mismatches, current.bounds[:-1])]
        - current.bounds[:-1]
    )
    return prefix_lengths
