"""Test sequence packing against a linear best-fit search, and tokenization against full-text encoding."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tallyloom.llm.queries import END_ID, VOCABULARY_FILE, packed_pieces
from tallyloom.llm.tokens import Vocabulary, WordCache
from tests import brute_force
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\u00a0",
    "\u0301",
    "^",
    " ^ ",
    "'s",
    "ΟΔΟΣ",
    "İ",
    "<|endoftext|>",
    "12",
    "x" * 70,
]
EDGE_CASE_FRAGMENTS += [".", ", ", "end. ", "Word,"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(VOCABULARY_FILE, END_ID, by_word=True)


@pytest.fixture(scope="module")
def whole_ids():
    tokenizer = Vocabulary.from_file(VOCABULARY_FILE, END_ID)._tokenizer
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="module")
def tiny_cache(vocabulary):
    return WordCache(vocabulary._tokenizer, slots=16, capacity=64)


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
def test_assigns_each_chunk_to_best_fit_window(case):
    capacity, lengths = case
    windows, offsets = best_fit_decreasing(np.array(lengths, int), capacity)
    window_usage = Counter()
    for chunk in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        best_fit_usage = max(
            (
                used
                for used in window_usage.values()
                if used + lengths[chunk] <= capacity
            ),
            default=0,
        )
        assert window_usage[windows[chunk]] == offsets[chunk] == best_fit_usage
        window_usage[windows[chunk]] += lengths[chunk]


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.text(max_size=4) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        max_size=5,
    )
)
def test_word_cache_matches_full_text_encoding(tiny_cache, whole_ids, texts):
    actual = tiny_cache.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [whole_ids(text)[:-1] for text in texts]


def test_whitespace_preserving_tokenizer_rejects_by_word_mode():
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.from_file("byte_bpe_50k.json", 50_256, by_word=True)
    bpe_vocabulary = Vocabulary.from_file("byte_bpe_50k.json", 50_256)
    assert (
        bpe_vocabulary._tokenizer.decode(
            bpe_vocabulary.encode(pa.array(["a  b\n"])).values.tolist()
        )
        == "a  b\n"
    )


def test_packing_preserves_all_tokens_with_high_utilization(
    spark, small_data, whole_ids
):
    chunks = packed_pieces(spark, small_data).toPandas()
    expected = []
    for doc_id, text in brute_force.read(small_data, "documents")[
        ["doc_id", "text"]
    ].itertuples(index=False):
        ids = np.array(whole_ids(text), "<u4")
        doc_chunks = (
            (start, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        )
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in doc_chunks
        ]
    assert sorted(chunks.iloc[:, :5].itertuples(index=False)) == sorted(expected)

    chunks = chunks.sort_values("offset")
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - chunks.length == chunks.offset
    ).all() and end_offsets.max() <= 4096
    assert chunks.length.sum() >= 0.99 * 4096 * chunks.sequence_id.nunique()


def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary, whole_ids):
    chunks = pack_documents(
        documents(spark, EDGE_CASE_DOCUMENTS),
        vocabulary,
        window=1_000,
        pool_bytes=300_000,
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks, 1_000, pad_id=-1).collect()
    }
    reconstructed = {}
    for chunk in chunks.orderBy("start").collect():
        token_ids = sequences[chunk.sequence_id].input_ids[
            chunk.offset : chunk.offset + chunk.length
        ]
        reconstructed.setdefault((chunk.doc_id, chunk.copy), []).extend(token_ids)
    assert Counter(
        (doc_id, *ids) for (doc_id, _), ids in reconstructed.items()
    ) == Counter((doc_id, *whole_ids(text)) for doc_id, text, _ in EDGE_CASE_DOCUMENTS)
    for row in sequences.values():
        assert row.input_ids[row.n_tokens :] == [-1] * (
            0 if row.n_tokens.bit_count() == 1 else 1_000 - row.n_tokens
        )
    assert chunks.where("doc_id = 6").select("sequence_id").distinct().count() == 2
    reordered = documents(spark, EDGE_CASE_DOCUMENTS[::-1], partitions=1)
    assert collect_sorted_rows(
        pack_documents(reordered, vocabulary, window=1_000, pool_bytes=300_000)
    ) == collect_sorted_rows(chunks)


def test_empty_input(spark, vocabulary):
    assert assemble_sequences(
        pack_documents(documents(spark, []), vocabulary)
    ).isEmpty()
