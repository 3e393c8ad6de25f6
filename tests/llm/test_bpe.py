"""Test byte-level BPE against the tokenizers library and a reference that merges one pair at a time."""

import hashlib
import os
import sys
from itertools import batched, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyloom.llm.bpe import ByteBpe, decode_documents, encode_documents
from tallyloom.llm.merge_tree import NO_RANK, MergeTable, RankTree, BatchedRankTree
from tallyloom.llm.queries import BYTE_VOCABULARY_FILE, VOCABULARY_FILE, document_tokens
from tallyloom.llm.words import RaggedArray
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    collect_sorted_rows,
)

FRAGMENTS = [
    *"' s t re ve m ll d S a é 1 ² . 漢 🙂 <|endoftext|> <| |>".split(),
    *" \n\t\x1c\x85\xa0́",
    "  ",
]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(BYTE_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY_FILE)
    )


def encode_texts(bpe, texts):
    return bpe.encode(pa.array(texts, pa.string())).as_lists().to_pylist()


def expected_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def reference_bpe_merge(symbols, rules):
    ranks = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(rules)
    }
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in ranks
    ]:
        (_, merged_id), i = min(candidates)
        symbols = [*symbols[:i], merged_id, *symbols[i + 2 :]]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_merges_leftmost_lowest_rank_pair_first(seed):
    rng = Random(seed)
    pairs = {
        (rng.randrange(new_id), rng.randrange(new_id)): new_id
        for new_id in range(2, 9)
        for _ in range(3)
    }
    rules = rng.sample([(*pair, new_id) for pair, new_id in pairs.items()], len(pairs))
    sequences = [rng.choices([0, 1], k=size) for size in range(70)]
    merge_table = MergeTable.of(rules)
    expected = [reference_bpe_merge(sequence, rules) for sequence in sequences]

    def apply_merges(batch):
        return (
            merge_table.apply(
                RaggedArray.of_lists(pa.array(batch, pa.list_(pa.int64())))
            )
            .as_lists()
            .to_pylist()
        )

    assert apply_merges(sequences) == expected
    assert apply_merges(sequences * 30) == expected * 30
    assert [apply_merges([sequence])[0] for sequence in sequences] == expected


def test_batched_rank_tree_tracks_minimum_after_point_updates():
    rng, rows = np.random.default_rng(0), np.arange(5)
    ranks = rng.integers(0, 9, (5, 16))
    trees = BatchedRankTree(ranks)
    for _ in range(300):
        positions = rng.integers(0, 16, 5)
        new_ranks = rng.choice([3, 5, NO_RANK], 5, p=[0.05, 0.05, 0.9])
        trees.update(rows, positions, new_ranks)
        ranks[rows, positions] = new_ranks
        can_merge = ranks.min(axis=1) < NO_RANK
        np.testing.assert_equal(
            trees.lowest(rows),
            [arr[can_merge] for arr in (rows, ranks.min(1), ranks.argmin(1))],
        )


def test_rank_tree_tracks_minimum_after_point_updates():
    rng = Random(0)
    ranks = rng.choices(range(9), k=32)
    tree = RankTree(np.array(ranks))
    for _ in range(1_000):
        position = rng.randrange(32)
        rank = rng.choice([3, 5, *[NO_RANK] * 30])
        tree.update(position, rank)
        ranks[position] = rank
        assert tree.lowest() == (min(ranks), ranks.index(min(ranks)))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=5,
    )
)
def test_encode_matches_tokenizers_and_round_trips(bpe, library, texts):
    token_ids = bpe.encode(pa.array(texts, pa.string()))
    assert token_ids.as_lists().to_pylist() == expected_ids(library, texts)
    assert bpe.decode(token_ids).to_pylist() == texts


def test_character_classes_match_tokenizers_across_unicode_planes(bpe, library):
    code_points = [
        cp for cp in range(0, sys.maxunicode + 1, 7) if not 0xD800 <= cp < 0xE000
    ]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in batch) for batch in batched(code_points, 500)
    ]
    assert encode_texts(bpe, texts) == expected_ids(library, texts)


def test_encodes_multi_kilobyte_pretokens(bpe, library):
    texts = [
        "a" * 9_001,
        "=" * 4_096,
        " " * 3_000 + "x",
        "".join(Random(0).choices("etaoin漢", k=6_000)),
    ]
    assert encode_texts(bpe, texts) == expected_ids(library, texts)


def test_encodes_very_long_text_without_whitespace(bpe, library):
    texts = ["a" * 300_001, "".join(Random(0).choices("ACGT", k=200_000))]
    assert encode_texts(bpe, texts) == expected_ids(library, texts)


def test_special_token_matching_is_optional_and_never_spans_texts(bpe, library):
    assert encode_texts(bpe, ["<|endof", "text|>"]) == expected_ids(
        library, ["<|endof", "text|>"]
    )
    literal_bpe = ByteBpe.from_file(BYTE_VOCABULARY_FILE, match_special=False)
    assert encode_texts(literal_bpe, ["<|endoftext|>"]) == [
        sum(expected_ids(library, ["<|", "endoftext", "|>"]), [])
    ]


def test_rejects_non_byte_level_bpe_vocabulary():
    with pytest.raises(ValueError, match="no plain byte-level BPE"):
        ByteBpe.from_file(VOCABULARY_FILE)


def test_decode_matches_tokenizers_for_arbitrary_ids(table, bpe, library):
    rng = Random(0)
    id_lists = [
        rng.choices([*range(94, 190), 50_256, 60_000], k=i % 9) for i in range(300)
    ]
    input_df = table(
        [*enumerate(id_lists), (-1, None), (-2, [None, -5, 64])],
        "text int, ids array<bigint>",
    )
    decoded_df = decode_documents(input_df.withColumn("row", col("text")), bpe)
    expected = [
        *enumerate(library.decode_batch(id_lists, skip_special_tokens=False)),
        (-1, ""),
        (-2, "a"),
    ]
    assert collect_sorted_rows(decoded_df, "row", "text") == sort_rows(expected)


def test_handles_edge_case_rows_and_empty_input(spark, bpe, library):
    doc_ids, texts, _ = zip(*EDGE_CASE_DOCUMENTS)
    decoded_df = decode_documents(
        encode_documents(documents(spark, EDGE_CASE_DOCUMENTS), bpe), bpe
    )
    assert collect_sorted_rows(decoded_df) == sort_rows(
        zip(doc_ids, expected_ids(library, texts), (text or "" for text in texts))
    )
    assert decode_documents(encode_documents(documents(spark, []), bpe), bpe).isEmpty()
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert collect_sorted_rows(encode_documents(invalid_utf8_df, bpe)) == [
        (1, *expected_ids(library, ["a�"]))
    ]


def test_document_tokens_checksums_match_tokenizers(spark, small_data, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = brute_force.read(small_data, "documents")
    rows = zip(docs.doc_id, docs.text, expected_ids(library, docs.text))
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in rows
    ]
    assert collect_sorted_rows(document_tokens(spark, small_data)) == sort_rows(
        expected
    )
