"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.frames import small_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "id ID_ key _key part size kept copies turn score spans text_hash rank digest pool n _salt".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words such that different seeds produce dissimilar texts."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(5_000)}" for _ in range(num_words))


LONG_TEXT = random_text(0, 60_000)
EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n", None),
    (4, "Zwei Wörter", "b"),
    (5, "zwei\x0bWörter", "b"),
    (6, "repeated row of six plain words", "b"),
    (6, "repeated row of six plain words", "b"),
    (None, "repeated row of six plain words", "a"),
    (-(2**63), "nul \x00 and 🙂", "é"),
    (2**63 - 1, "nul \x00 and 🙂", None),
    (7, LONG_TEXT, "a"),
    (8, LONG_TEXT + " end", "b"),
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame that also includes every conflicting column."""
    return add_conflicting_columns(
        small_table(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)
    )


def collect_sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with :func:`sort_rows`."""
    return sort_rows(map(tuple, table.select(*columns or table.columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ``repr`` so that rows containing nulls can be compared."""
    return sorted(rows, key=repr)


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None) -> set[tuple]:
    """Return the five-word shingles of a text, lowercasing ASCII letters only."""
    words = [word.encode().lower() for word in words_of(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_groups(
    texts: dict[int, str | None], threshold_pct: int
) -> dict[int, int]:
    """Map each document to its near-duplicate group using all-pairs Jaccard similarity of shingle sets."""
    shingles = {doc_id: shingles_of(text) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = (
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    )
    return find_connected_components(shingles, edges)
