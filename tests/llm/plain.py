"""Naive single-machine reference implementations of the prefix trie and spelling variant grouping."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable


def reference_trie_nodes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Return the expected ``describe_trie`` rows for conversations given as lists of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in ids_by_prefix.keys() - {()}:
        children[prefix[:-1]].add(prefix)

    def get_subtree(prefix: tuple) -> list[tuple]:
        return [
            prefix,
            *(
                descendant
                for child in children[prefix]
                for descendant in get_subtree(child)
            ),
        ]

    def build_row(prefix: tuple, ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        return (
            *(
                ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(ids),
                len(children[prefix]),
            ),
            sum(not children[node] for node in get_subtree(prefix)),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in get_subtree(prefix)
                if node
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return [build_row(*node) for node in ids_by_prefix.items()]


def reference_word_neighbours(words: Iterable[str]) -> dict[str, set[str]]:
    """Find each word's neighbours at edit distance 1 by trying every deletion and substitution."""
    neighbours = {word: set() for word in words}
    alphabet = set("".join(neighbours))
    for word in neighbours:
        edits = {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in ("", *alphabet)
        }
        for neighbour in filter(neighbours.__contains__, edits - {word}):
            neighbours[word].add(neighbour)
            neighbours[neighbour].add(word)
    return neighbours


def reference_spelling_groups(
    occurrences: Iterable[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Return the expected ``group_variants`` rows."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = reference_word_neighbours(counts)
    top_neighbour = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
        if candidates
    }
    parents = {
        word: neighbour
        for word, neighbour in top_neighbour.items()
        if counts[neighbour] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    rows = ((word, parents.get(word), n) for word, n in counts.items())
    return [
        (word, parent, find_root(word), n, len(neighbours[word]), counts.get(parent))
        for word, parent, n in rows
    ]
