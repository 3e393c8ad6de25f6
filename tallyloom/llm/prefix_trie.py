"""A conversation prefix trie that finds shared leading turns and measures the savings from deduplicating them.

Every prefix gets a 128-bit digest from a running sum over its turns, so texts are never shuffled. Conversations
are hash-partitioned into shards by id, which avoids skew from common prefixes. Each shard maps its distinct digests
to slots with a minimal perfect hash, accumulates its counts in flat arrays, and rolls them up to the parent
slots, deepest level first. All metrics are additive, so a node's partial aggregates are summed across shards.

Each shard covers one *band*, a contiguous range of depths. A longer conversation is split into bands, and each band
receives the totals of all deeper bands through a single boundary row representing the next band's first node.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    char_length,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    md5,
    min_by,
    octet_length,
    pmod,
    raise_error,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyloom.frames import column
from tallyloom.llm.documents import text_or_empty
from tallyloom.llm.perfect_hash import NOT_FOUND, PerfectHash
from tallyloom.llm.words import RaggedArray
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.running import RunningAggregate, with_running_aggregates
from tallyloom.session import get_shuffle_partitions
from tallyloom.storage import checkpoint

_SUBTREE_SUMS = ("n_convs", "n_leaves", "saved")
_DIGEST_PARTS = 4
_PARTIAL_NODES_DDL = """
    node binary, parent binary, depth bigint, first bigint, parent_first bigint, n_children bigint,
    n_convs bigint, n_leaves bigint, saved bigint"""


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as its ``nodes``, conversation ``ends`` and deduplicated ``turns``.

    Each node has ``node`` and ``parent`` digests, a ``depth``, ``n_children``, the number of conversations sharing
    its prefix (``n_convs``), their minimum ``conv_id``, and the same minimum for its parent (``parent_conv_id``).
    ``n_leaves`` and ``saved`` are totals over its subtree, including the node itself; ``saved`` is the size of the
    duplicate turns that need not be stored or computed again.
    ``ends`` maps each ``conv_id`` to its terminal ``node``. ``turns`` holds the ``role`` and ``text`` of every
    ``node`` except the root. Together the three DataFrames can reconstruct all conversations.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    size: Column | None = None,
    shard_turns: int = 250_000,
    band_turns: int = 1_024,
) -> PrefixTrie:
    """Build a prefix trie from ``turns``, treating ids that appear only in ``conversations`` as empty conversations.

    Two turns are equal if their role and full text match, with null treated as empty. ``size`` is an expression over
    role and text that defaults to the text length in code points. Turns are ordered by ``order_column``, nulls
    first, with ties broken by content hash; duplicate rows count as separate turns. Rows with a null id are
    dropped. With no conversations the trie has no nodes, not even a root. Other columns are ignored.
    Each task holds about ``shard_turns`` digests, and at most ``band_turns`` from any one conversation.
    """
    conv_id = column(id_column).cast("bigint").alias("conv_id")
    role = text_or_empty(role_column)
    text = text_or_empty(text_column)
    content_hash = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))
    size = coalesce(char_length(text) if size is None else size, lit(0)).cast("bigint")
    input_turns = turns.select(
        conv_id, column(order_column), content_hash, size, role, text
    )
    input_turns = input_turns.toDF(
        "conv_id", "order", "content", "size", "role", "text"
    ).dropna(subset="conv_id")

    hashed_turns = checkpoint(input_turns.drop("role", "text"))
    ids = hashed_turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(conv_id).dropna())
    prefixes = checkpoint(
        _compute_prefix_digests(hashed_turns, ids.distinct(), band_turns)
    )
    prefix_counts = _with_counts(prefixes)

    num_shards = max(
        math.ceil(prefixes.count() / shard_turns),
        get_shuffle_partitions(turns.sparkSession),
    )
    shard = pmod(xxhash64("conv_id"), lit(num_shards))
    sharded = _with_suffix_totals(prefix_counts.drop("content")).withColumn(
        "shard", shard
    )
    partial_nodes = sharded.groupBy("band", "shard").applyInArrow(
        _aggregate_shard, _PARTIAL_NODES_DDL
    )
    nodes = partial_nodes.groupBy(
        "node", "parent", "depth", col("first").alias("conv_id")
    ).agg(
        F.max("parent_first").alias("parent_conv_id"),
        *(F.sum(name).alias(name) for name in ("n_children", *_SUBTREE_SUMS)),
    )
    distinct_turns = input_turns.dropDuplicates(["conv_id", "content"])
    return PrefixTrie(
        nodes=nodes.withColumn("parent", when(col("depth") > 0, col("parent"))),
        ends=prefixes.where("is_last").select("conv_id", "node"),
        turns=prefix_counts.where("is_new")
        .join(distinct_turns, ["conv_id", "content"])
        .select("node", "role", "text"),
    )


def _compute_prefix_digests(
    hashed_turns: DataFrame, ids: DataFrame, band_turns: int
) -> DataFrame:
    """Return one row per conversation and ``depth`` (from 0), with the digests of the prefix and its parent."""
    turns_with_roots = hashed_turns.unionByName(
        ids.withColumn("size", lit(0)), allowMissingColumns=True
    )
    is_turn = col("content").isNotNull().cast("int")
    position_aggs = {
        "depth": RunningAggregate("sum", is_turn),
        "length": RunningAggregate("sum", is_turn, "whole"),
    }
    numbered = with_running_aggregates(
        turns_with_roots, ["conv_id"], ["order", "content"], **position_aggs
    )

    # Hash each turn with its depth into four parts and sum each one. The parts are 32-bit so the sums cannot overflow.
    hash_parts = {
        f"sum{i}": shiftright(xxhash64(lit(i), "depth", "content"), 32)
        for i in range(_DIGEST_PARTS)
    }
    running_sums = {
        name: RunningAggregate("sum", part) for name, part in hash_parts.items()
    }
    band = expr(f"depth div {int(band_turns)}")
    return with_running_aggregates(
        numbered, ["conv_id"], ["depth"], band, **running_sums
    ).select(
        "conv_id",
        "depth",
        "content",
        "size",
        band.alias("band"),
        (col("depth") == col("length")).alias("is_last"),
        _digest([col(name) for name in hash_parts]).alias("node"),
        _digest([col(name) - part for name, part in hash_parts.items()]).alias(
            "parent"
        ),
    )


def _digest(sums: list[Column]) -> Column:
    return unhex(md5(concat_ws(",", *sums)))


def _with_counts(prefixes: DataFrame) -> DataFrame:
    """Add columns with each row's contribution to its node's metrics.

    Only the row with the minimum ``conv_id`` (``first``) counts the node itself; the rest add their size to ``saved``.
    """
    # Detect hash collisions: rows with the same digest, parent and last turn are, by induction, equal prefixes.
    prefix_key = struct("parent", "content")
    node_stats = prefixes.groupBy("node").agg(
        count("*").alias("n"),
        F.min("conv_id").alias("first"),
        bool_and("is_last").alias("is_leaf"),
        (F.min(prefix_key) == F.max(prefix_key)).alias("agrees"),
    )
    collision_error = raise_error(
        concat(lit("Different prefixes share the digest "), F.hex("node"))
    )
    first_conv_id = when(col("agrees"), col("first")).otherwise(collision_error)
    shared_nodes = node_stats.where("n > 1").select(
        "node", first_conv_id.alias("first"), "is_leaf"
    )
    is_new = coalesce(col("first") == col("conv_id"), lit(True))
    return lookup_join(prefixes, shared_nodes, ["node"], "conv_id", "left").select(
        *("conv_id", "band", "depth", "node", "parent", "content"),
        coalesce("first", "conv_id").alias("first"),
        is_new.alias("is_new"),
        col("is_last").cast("bigint").alias("n_convs"),
        (is_new & coalesce("is_leaf", "is_last")).cast("bigint").alias("n_leaves"),
        when(is_new, 0).otherwise(col("size")).alias("saved"),
    )


def _with_suffix_totals(prefix_counts: DataFrame) -> DataFrame:
    """Copy each band's first row into the previous band, with its conversation's totals from that row onwards."""
    bands = prefix_counts.where("band > 0").groupBy("conv_id", "band")
    first_row = min_by(
        struct("depth", "node", "parent", "first", "is_new"), "depth"
    ).alias("top")
    suffix_window = Window.partitionBy("conv_id").orderBy(desc("band"))
    totals = bands.agg(first_row, *(F.sum(name).alias(name) for name in _SUBTREE_SUMS))
    totals = totals.select(
        "conv_id",
        "band",
        "top.*",
        *(F.sum(name).over(suffix_window).alias(name) for name in _SUBTREE_SUMS),
    )
    boundary_rows = totals.withColumns({"band": col("band") - 1, "in_band": lit(False)})
    return prefix_counts.withColumn("in_band", lit(True)).unionByName(boundary_rows)


def _aggregate_shard(rows: pa.Table) -> pa.Table:
    """Return one row of partial aggregates for each node in the shard."""
    digest_bytes = (
        RaggedArray.of_bytes(rows[name].combine_chunks()).values
        for name in ("node", "parent")
    )
    digests, parent_digests = (
        values.view(np.uint64).reshape(-1, 2) for values in digest_bytes
    )
    hash_table = PerfectHash.of(digests)
    slots = hash_table.slots(digests)
    row_by_slot = np.empty(len(hash_table), np.int64)
    row_by_slot[slots] = np.arange(len(slots))
    nodes = rows.select(["node", "parent", "depth", "first"]).take(row_by_slot)
    parent_slots = hash_table.slots(parent_digests[row_by_slot])
    depths = nodes["depth"].to_numpy()

    sums = np.zeros((len(hash_table), len(_SUBTREE_SUMS)), np.int64)
    np.add.at(
        sums, slots, np.column_stack([rows[name].to_numpy() for name in _SUBTREE_SUMS])
    )
    child_slots = np.flatnonzero(parent_slots != NOT_FOUND)
    child_slots = child_slots[np.argsort(-depths[child_slots])]
    for level_slots in np.split(
        child_slots, np.flatnonzero(np.diff(depths[child_slots])) + 1
    ):
        np.add.at(sums, parent_slots[level_slots], sums[level_slots])
    sums[~rows["in_band"].to_numpy()[row_by_slot]] = 0

    new_node_parents = parent_slots[slots[rows["is_new"].to_numpy()]]
    metrics = {
        "parent_first": pa.array(
            nodes["first"].to_numpy()[parent_slots], mask=parent_slots == NOT_FOUND
        ),
        "n_children": np.bincount(
            new_node_parents[new_node_parents != NOT_FOUND], minlength=len(hash_table)
        ),
        **dict(zip(_SUBTREE_SUMS, sums.T)),
    }
    return pa.table(dict(zip(nodes.column_names, nodes.columns)) | metrics)
