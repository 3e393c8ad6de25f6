"""Test spelling variant groups against brute-force edit enumeration. The misspellings are synthetic."""

import re
from collections.abc import Iterator
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyloom.frames import small_table
from tallyloom.llm import spelling
from tallyloom.llm.acceptor import NO_LETTER, Acceptor, CompositionPaths
from tallyloom.llm.queries import spelling_variants
from tallyloom.llm.spelling import group_variants, extract_words, find_single_edit_pairs
from tallyloom.llm.words import RaggedArray
from tests import brute_force
from tests.llm.corpus import (
    documents,
    sort_rows,
    collect_sorted_rows,
    add_conflicting_columns,
)
from tests.llm.plain import reference_word_neighbours, reference_spelling_groups


def build_acceptor(*sets):
    words = pa.array(
        [list(map(ord, word)) for words in sets for word in words], pa.list_(pa.int64())
    )
    return Acceptor.minimal(
        RaggedArray.of_lists(words),
        np.repeat(np.arange(len(sets)), list(map(len, sets))),
    )


def word_sets(length):
    return st.sets(
        st.text("abé🙂", min_size=length, max_size=length), min_size=1, max_size=40
    ).map(sorted)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(1, 5).flatmap(
        lambda length: st.tuples(word_sets(length), word_sets(length - 1))
    )
)
def test_acceptor_is_minimal_and_composition_yields_each_single_edit_pair_once(sets):
    long_words, short_words = sets
    acceptor, initial_states = build_acceptor(long_words, short_words)
    prefixes = [
        (words, word[:i])
        for words in sets
        for word in words
        for i in range(len(word) + 1)
    ]
    suffix_sets = {
        frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
        for words, prefix in prefixes
    }
    assert len(acceptor.n_words) == len(suffix_sets)

    start_paths = CompositionPaths(
        initial_states[[0, 0]],
        np.zeros(2, int),
        initial_states,
        np.array([0, len(long_words)]),
        np.full(2, NO_LETTER),
    )
    words = long_words + short_words
    neighbours = reference_word_neighbours(long_words + short_words)
    actual = [
        (words[a], words[b])
        for pairs in acceptor.one_edit_pairs(start_paths)
        for a, b in zip(*pairs)
    ]
    assert sorted(actual) == sorted(
        (a, b) for a in long_words for b in neighbours[a] if a < b or b in short_words
    )


def test_large_alphabet_is_composed_in_bounded_batches():
    words = [chr(0x4E00 + i) + "x" for i in range(1_600)]
    acceptor, initial_states = build_acceptor(words)
    zero = np.zeros(1, int)
    batch_sizes = [
        len(left)
        for left, _ in acceptor.one_edit_pairs(
            CompositionPaths(
                initial_states, zero, initial_states, zero, zero + NO_LETTER
            )
        )
    ]
    assert sum(batch_sizes) == 1_600 * 1_599 // 2 > max(batch_sizes)


def test_words_with_shared_affix_are_split_into_bounded_tasks(table, monkeypatch):
    def compose_if_small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = pa.Table.from_batches(batches)
        return original(entries.to_batches()) if entries.num_rows < 200 else iter(())

    original = spelling._compose
    monkeypatch.setattr(spelling, "_compose", compose_if_small)
    stems = [
        "".join(letters)
        for size in range(6)
        for letters in product("ab🙂", repeat=size)
    ]
    words = [
        *Random(0).sample(stems, 150),
        *(f"aaa:{stem}" for stem in stems),
        *(f"{stem};bb" for stem in stems),
    ]
    actual = collect_sorted_rows(
        find_single_edit_pairs(
            table(enumerate(words), "id bigint, word string"), task_words=40
        )
    )
    expected = [
        (a, b)
        for a, neighbours in reference_word_neighbours(words).items()
        for b in neighbours
        if a < b
    ]
    assert sorted(tuple(sorted((words[a], words[b]))) for a, b in actual) == sorted(
        expected
    )


def test_groups_match_hand_computed_example(cramped):
    counts = {
        "colour": 48,
        "color": 24,
        "colon": 12,
        "colin": 6,
        "collin": 3,
        "dolor": 24,
        "molor": 13,
        "polor": 3,
    }
    counts |= {"alone": 3, "colt": 99, "colors": 2, None: 4}
    df = small_table(
        cramped,
        [(word,) for word, n in counts.items() for _ in range(n)],
        "word string",
    )
    assert collect_sorted_rows(group_variants(add_conflicting_columns(df))) == [
        ("alone", None, "alone", 3, 0, None),
        ("colin", "colon", "colour", 6, 2, 12),
        ("collin", "colin", "colour", 3, 1, 6),
        ("colon", "color", "colour", 12, 2, 24),
        ("color", "colour", "colour", 24, 5, 48),
        ("colour", None, "colour", 48, 1, None),
        ("dolor", None, "dolor", 24, 3, None),
        ("molor", None, "molor", 13, 3, None),
        ("polor", "color", "colour", 3, 3, 24),
    ]


def test_very_long_words_and_repeated_letters(table):
    long_word = "".join(Random(0).choices("abc", k=1_500))
    words = [
        long_word,
        long_word,
        long_word[:77] + long_word[78:],
        long_word[:-1] + "z",
        "a" * 200,
        "a" * 201,
        "",
        "a",
        "b" * 200_000,
    ]
    actual = collect_sorted_rows(
        group_variants(table(zip(words), "word string"), shortest=0, fewest=1)
    )
    assert actual == sort_rows(
        [
            *reference_spelling_groups(words[:-1], 0, 1),
            (words[-1], None, words[-1], 1, 0, None),
        ]
    )


def test_extract_words_returns_maximal_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉTÉ×Abc ab1cde,ŒUVRES"),
        (2, None),
        (3, ""),
        *[(None, "Twice")] * 2,
        (4, "x " * 50_000 + "end"),
    ]
    actual = extract_words(
        documents(spark, [(*row, None) for row in rows]).withColumn("word", lit(0)),
        shortest=3,
    )
    assert collect_sorted_rows(actual) == sort_rows(
        [(1, "ÉtÉ×abc"), (1, "cde"), (1, "uvres"), *[(None, "twice")] * 2, (4, "end")]
    )


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    words = extract_words(documents(spark, []))
    assert group_variants(words).isEmpty()
    with pytest.raises(ValueError, match="ratio"):
        group_variants(words, ratio=1)


def test_query_matches_brute_force(spark, small_data):
    texts = brute_force.read(small_data, "documents").text
    words = (
        word.encode().lower().decode()
        for text in texts
        for word in re.findall("[A-Za-zÀ-ÿ]+", text)
    )
    assert collect_sorted_rows(spelling_variants(spark, small_data)) == sort_rows(
        reference_spelling_groups(words)
    )
