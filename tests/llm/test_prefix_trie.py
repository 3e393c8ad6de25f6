"""Test the prefix trie against a reference dictionary of all prefixes. The chat turns are synthetic."""

import hashlib
from random import Random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, md5, size, split, unhex

from tallyloom.frames import small_table
from tallyloom.llm import prefix_trie
from tallyloom.llm.checksums import compute_id_list_digests
from tallyloom.llm.perfect_hash import NOT_FOUND, PerfectHash
from tallyloom.llm.prefix_trie import build_prefix_trie
from tallyloom.llm.queries import conversation_prefixes, describe_trie
from tests import brute_force
from tests.llm.corpus import LONG_TEXT, sort_rows, collect_sorted_rows
from tests.llm.plain import reference_trie_nodes

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONFLICTING_COLUMNS = dict.fromkeys(
    ["node", "parent", "depth", "size", "content", "band", "first", "_part"], "extra"
)


def make_turn_rows(conversations):
    return [
        (conv_id, 2 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 63, 64, 5_000])
def test_perfect_hash_is_minimal_and_rejects_non_members(count):
    digests = np.random.default_rng(count).integers(
        0, 2**64, (count + 500, 2), dtype=np.uint64
    )
    digests[::2, 0] = 7
    members = digests[:count]
    non_members = digests[count:]
    perfect_hash = PerfectHash.of(np.concatenate([members, members[::3]]))
    assert (
        sorted(perfect_hash.slots(members)) == list(range(count))
        and len(perfect_hash) == count
    )
    assert (perfect_hash.slots(non_members) == NOT_FOUND).all()
    assert perfect_hash.words.nbytes <= count // 2 + 64


def test_trie_matches_hand_computed_example(table):
    hello = ("user", "hello")
    tea = ("assistant", "té 🙂")
    bye = ("user", "bye")
    conversations = {3: [hello, tea], 5: [hello, tea, bye], 8: [hello, bye], 9: [bye]}
    trie = build_prefix_trie(
        table(make_turn_rows(conversations), SCHEMA),
        table([(1,), (3,), (None,)], "conv_id int"),
    )
    assert collect_sorted_rows(trie.nodes.drop("node", "parent")) == [
        (0, 1, None, 2, 5, 3, 14),
        (1, 3, 1, 2, 3, 2, 14),
        (1, 9, 1, 0, 1, 1, 0),
        (2, 3, 3, 1, 2, 1, 4),
        (2, 8, 3, 0, 1, 1, 0),
        (3, 5, 3, 0, 1, 1, 0),
    ]


def test_skewed_prefixes_and_long_conversations_with_small_shards_and_bands(cramped):
    rng = Random(0)

    def make_random_turns(length):
        return [
            (rng.choice(["user", "tool"]), rng.choice(["", "yes", "maybe"]))
            for _ in range(length)
        ]

    common_prefix = make_random_turns(4)
    long_chat = make_random_turns(90)
    conversations = {
        conv_id: common_prefix[: rng.randrange(8)]
        + make_random_turns(rng.choice([0, 0, 1, 5]))
        for conv_id in range(-60, 60)
    }
    conversations |= {
        100: long_chat,
        70: long_chat[:50] + make_random_turns(9),
        80: long_chat[:30],
        90: long_chat,
    }
    ids = small_table(cramped, zip(conversations), "conv_id bigint")
    trie = build_prefix_trie(
        small_table(cramped, make_turn_rows(conversations), SCHEMA),
        ids,
        shard_turns=40,
        band_turns=3,
    )
    assert collect_sorted_rows(describe_trie(trie)) == sort_rows(
        reference_trie_nodes(conversations)
    )

    parents = dict(collect_sorted_rows(trie.nodes, "node", "parent"))
    turns = {node: tuple(turn) for node, *turn in collect_sorted_rows(trie.turns)}

    def reconstruct_turns(node):
        return [*reconstruct_turns(parents[node]), turns[node]] if parents[node] else []

    assert {
        conv_id: reconstruct_turns(node)
        for conv_id, node in collect_sorted_rows(trie.ends)
    } == conversations


def test_edge_case_rows(table):
    rows = [
        (1, None, None, None),
        (1, -5, "user", LONG_TEXT),
        (2, 0, "", ""),
        (2, 1, "user", LONG_TEXT + "!"),
    ]
    rows += [
        (3, 0, "a", "b:c"),
        (4, 0, "a:b", "c"),
        (None, 0, "user", "lost"),
        *[(2**63 - 1, 0, "a", "b:c")] * 2,
    ]
    conversations = {
        1: [("", ""), ("user", LONG_TEXT)],
        2: [("", ""), ("user", LONG_TEXT + "!")],
    }
    conversations |= {
        3: [("a", "b:c")],
        4: [("a:b", "c")],
        2**63 - 1: [("a", "b:c")] * 2,
    }
    turns = table(rows, SCHEMA).withColumns(
        {name: lit(value) for name, value in CONFLICTING_COLUMNS.items()}
    )
    assert collect_sorted_rows(describe_trie(build_prefix_trie(turns))) == sort_rows(
        reference_trie_nodes(conversations)
    )


def test_tied_turns_are_ordered_consistently_across_conversations(table):
    rows = [
        (1, 0, "user", "one"),
        (1, 0, "user", "two words"),
        (2, 7, "user", "two words"),
        (2, 7, "user", "one"),
    ]
    trie = build_prefix_trie(table(rows, SCHEMA), size=size(split("text", " ")))
    assert collect_sorted_rows(trie.nodes.where("depth = 0"), "n_leaves", "saved") == [
        (1, 3)
    ]


def test_empty_input_has_no_root(table):
    assert describe_trie(build_prefix_trie(table([], SCHEMA))).isEmpty()


def test_digest_collision_raises(table, monkeypatch):
    monkeypatch.setattr(
        prefix_trie, "_digest", lambda sums: unhex(md5((sums[0] % 2).cast("string")))
    )
    with pytest.raises(SparkRuntimeException, match="share the digest"):
        build_prefix_trie(
            table([(conv_id, 0, "user", str(conv_id)) for conv_id in range(9)], SCHEMA)
        )


def test_id_lists_are_hashed_in_numeric_order_across_ranges(table):
    ids = [-(2**63), *range(-20, 120, 3), 2**63 - 1]
    df = table(
        [(b"many", member_id) for member_id in reversed(ids)] + [(b"one", 5)],
        "node binary, id bigint",
    )
    expected = {b"many": ",".join(map(str, ids)), b"one": "5"}
    actual = dict(
        collect_sorted_rows(compute_id_list_digests(df, "node", "id", range_bits=3))
    )
    assert actual == {
        node: hashlib.sha256(text.encode()).hexdigest()
        for node, text in expected.items()
    }


def test_query_matches_reference_trie(spark, small_data):
    turns = brute_force.read(small_data, "conversations").sort_values("turn")
    conversations = {
        conv_id: list(zip(group.role, group.text))
        for conv_id, group in turns.groupby("conv_id")
    }
    assert collect_sorted_rows(conversation_prefixes(spark, small_data)) == sort_rows(
        reference_trie_nodes(conversations)
    )
