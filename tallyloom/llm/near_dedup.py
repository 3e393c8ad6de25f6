"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Candidate pairs are never materialised. Buckets with the same minimum id, their *pivot*, are merged into
a *neighbourhood*, so a document is shuffled once per neighbourhood rather than once per band. A task compares
a neighbourhood's full shingle sets and emits only a spanning forest of the verified links.

A neighbourhood too large for one task is hash-partitioned into blocks, with the pivot replicated to each,
which connects large groups of duplicates in linear time. Cross-block pairs then matter only between different
components. An exact bound prunes documents that overlap too little with other components, such as those
that only quote a common passage, and the rest are compared block against block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyloom.frames import repartition_if_small
from tallyloom.llm.components import connected_components, union_find
from tallyloom.llm.documents import (
    prepare_for_text_join,
    select_id_and_text,
    filter_kept_documents,
    split_text_batches,
)
from tallyloom.llm.minhash import Banding
from tallyloom.llm.overlaps import intersection_sizes
from tallyloom.llm.tiling import assign_tiles
from tallyloom.llm.words import RaggedArray, shingle_sets
from tallyloom.operators.joins import GROUP_ROWS, lookup_join, with_group_aggregates
from tallyloom.storage import checkpoint

# Fixed overhead added to each document's shingle count, which also bounds the number of documents per block.
_DOCUMENT_WEIGHT = 512
_TILE_KEYS = ["pivot", "row", "column"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked when the Jaccard similarity of their ``width``-word shingles is at least ``threshold``."""

    threshold: Fraction
    width: int

    def reached(
        self, shared: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check the threshold using integer arithmetic, so that a pair exactly at the threshold is linked."""
        return shared * self.threshold.denominator >= union * self.threshold.numerator

    def sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
        """Yield size-bounded chunks of the batches, each with the shingle sets of its ``text`` column."""
        return (
            (chunk, shingle_sets(chunk["text"], self.width))
            for chunk in split_text_batches(batches)
        )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    miss: float = 1e-4,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    Text is split on ASCII whitespace, with A-Z lower-cased. Pairs below ``threshold`` are never directly linked.
    The false negative rate is at most ``miss`` at the threshold, and far lower for more similar pairs.
    A task compares about twice ``block_shingles`` shingles at a time.

    A text with fewer than ``width`` words is one shingle, and long texts are not truncated. Null or
    blank texts never match. Duplicate rows get the same result, and rows with the same id share their
    links. Rows with a null id are kept, with a null component. Empty input returns no rows, and other
    columns are ignored.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word."
        )
    similarity = SimilarityConfig(Fraction(threshold).limit_denominator(10**6), width)
    texts = select_id_and_text(docs, id_column, text_column)
    sketches = checkpoint(
        _compute_sketches(
            repartition_if_small(texts),
            similarity,
            Banding.for_threshold(threshold, miss),
        )
    )
    candidates = checkpoint(
        texts.join(
            prepare_for_text_join(_assign_neighbourhoods(sketches, block_shingles)),
            "id",
        )
    )

    components = connected_components(
        checkpoint(_confirmed_links(_blocks(candidates), similarity))
    )
    multi_block_docs = candidates.withColumn(
        "seats", expr("filter(seats, seat -> seat.blocks > 1)")
    ).where("size(seats) > 0")
    tiles = _build_cross_block_tiles(
        multi_block_docs, components, similarity, block_shingles
    )
    if tiles is not None:
        components = connected_components(
            checkpoint(_confirmed_links(tiles, similarity).union(components))
        )

    component = coalesce("component", "id")
    return sketches.join(components, "id", "left").select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all their columns; duplicate rows appear once."""
    return filter_kept_documents(
        docs,
        find_near_duplicates(docs, threshold, width, id_column, text_column),
        id_column,
        text_column,
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, banding: Banding
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, sets in similarity.sets(batches):
            buckets = RaggedArray.of_sizes(
                banding.keys(sets).ravel(), np.full(len(sets), banding.bands)
            )
            yield pa.record_batch(
                [chunk["id"], sets.sizes, buckets.as_lists()], ["id", "size", "buckets"]
            )

    return texts.mapInArrow(
        sketch_batches, "id bigint, size bigint, buckets array<bigint>"
    )


def _block_count(block_shingles: int, condition: Column | None = None) -> Column:
    weight = col("size") + _DOCUMENT_WEIGHT
    return ceil(
        F.sum(weight if condition is None else when(condition, weight).otherwise(0))
        / block_shingles
    )


def _assign_neighbourhoods(sketches: DataFrame, block_shingles: int) -> DataFrame:
    """Return ``size`` and ``seats`` (pivot and block count per neighbourhood) for each id that shares a bucket."""
    entries = sketches.where("size > 0 AND id IS NOT NULL").select(
        "id", "size", explode("buckets").alias("bucket")
    )
    collisions = with_group_aggregates(
        entries, ["bucket"], "id", having=col(GROUP_ROWS) > 1, pivot=F.min("id")
    )
    members = checkpoint(
        collisions.groupBy("pivot", "id").agg(F.min("size").alias("size"))
    )
    oversized = (
        members.groupBy("pivot")
        .agg(_block_count(block_shingles).alias("blocks"))
        .where("blocks > 1")
    )
    with_block_counts = lookup_join(members, oversized, ["pivot"], "id", "left").fillna(
        {"blocks": 1}
    )
    memberships = collect_list(struct("pivot", "blocks")).alias("seats")
    return with_block_counts.groupBy("id").agg(F.min("size").alias("size"), memberships)


def _blocks(candidates: DataFrame) -> DataFrame:
    """Assign each document to one block in each of its neighbourhoods, replicating the pivot to every block."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    hashed_block = array(pmod(xxhash64("id", "pivot"), "blocks"))
    members = candidates.select("id", "text", inline("seats"))
    members = members.withColumn(
        "row",
        explode(when(col("id") == col("pivot"), all_blocks).otherwise(hashed_block)),
    )
    return members.withColumn("column", col("row"))


def _build_cross_block_tiles(
    multi_block_docs: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame | None:
    """Return tiles covering all pairs in multi-block neighbourhoods that could still merge components, or ``None``."""
    if multi_block_docs.isEmpty():
        return None
    members = multi_block_docs.drop("text").join(components, "id", "left")
    members = members.select(
        "id",
        "size",
        coalesce("component", "id").alias("component"),
        explode("seats.pivot"),
    )
    members = _filter_multi_component_neighbourhoods(
        members.withColumnRenamed("col", "pivot")
    )
    if members.isEmpty():
        return None
    members = _filter_multi_component_neighbourhoods(
        _prune_by_overlap_bound(
            members, multi_block_docs.select("id", "text"), similarity
        )
    )
    if members.isEmpty():
        return None

    outside_largest = col("component") != col("largest")
    block_counts = members.groupBy("pivot").agg(
        _block_count(block_shingles, outside_largest).alias("n_loose"),
        _block_count(block_shingles, ~outside_largest).alias("n_settled"),
    )
    with_block_counts = prepare_for_text_join(
        lookup_join(members, block_counts, ["pivot"], "id")
    )
    return assign_tiles(
        multi_block_docs.select("id", "text").join(with_block_counts, "id"),
        "id",
        outside_largest,
    )


def _filter_multi_component_neighbourhoods(members: DataFrame) -> DataFrame:
    """Keep the members of neighbourhoods with multiple components, adding each one's ``largest`` component."""
    members = checkpoint(members.drop("largest"))
    multi_component = (
        members.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(
            max_by("component", "count").alias("largest"),
            count("*").alias("n_components"),
        )
        .where("n_components > 1")
    )
    return lookup_join(
        members, multi_component.select("pivot", "largest"), ["pivot"], "id"
    )


def _prune_by_overlap_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot match any document from another component in their neighbourhood.

    The intersection of such a pair contains only shingles that occur in multiple components, while its union
    also includes the other document's remaining shingles.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, sets in similarity.sets(batches):
            repeated_rows = chunk.select(["id", "component"]).take(sets.owners)
            yield repeated_rows.append_column("shingle", sets.values.view(np.int64))

    docs = texts.join(
        prepare_for_text_join(members.select("id", "component").distinct()), "id"
    )
    doc_shingles = docs.mapInArrow(
        explode_shingles, "id bigint, component bigint, shingle bigint"
    )
    is_shared = col("first") < col("last")
    shared = with_group_aggregates(
        doc_shingles,
        ["shingle"],
        "id",
        is_shared,
        first=F.min("component"),
        last=F.max("component"),
    )
    overlaps = checkpoint(
        members.join(shared.groupBy("id").agg(count("*").alias("shared")), "id")
    )
    overlaps = overlaps.where(similarity.reached(col("shared"), col("size")))
    min_unshared = F.min(greatest(col("size") - col("shared"), lit(0))).alias(
        "least_unshared"
    )
    with_bounds = lookup_join(
        overlaps, overlaps.groupBy("pivot").agg(min_unshared), ["pivot"], "id"
    )
    could_link = similarity.reached(col("shared"), col("size") + col("least_unshared"))
    return with_bounds.where(could_link).select(*members.columns)


def _confirmed_links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare full shingle sets within each tile and link each document to the root of its local component."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk, sets in similarity.sets(batches):
            yield from zip(
                zip(*(chunk[name].to_pylist() for name in _TILE_KEYS)),
                chunk["id"].to_pylist(),
                sets,
            )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forests = (
            _spanning_forest(list(tile), similarity)
            for _, tile in groupby(iter_members(batches), itemgetter(0))
        )
        for forest_batch in batched(forests, 1024):
            yield pa.record_batch(list(np.hstack(forest_batch)), ["id", "component"])

    partitioned = (
        tiles.select(*_TILE_KEYS, "id", "text")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "id")
    )
    return partitioned.mapInArrow(verify_tiles, "id bigint, component bigint")


def _spanning_forest(tile: list[tuple], similarity: SimilarityConfig) -> np.ndarray:
    _, ids, sets = zip(*tile)
    ids = np.array(ids)
    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = intersection_sizes(RaggedArray.of_sizes(np.concatenate(sets), sizes))
    adjacency = (overlaps > 0) & similarity.reached(
        overlaps, np.add.outer(sizes, sizes) - overlaps
    )
    roots = ids[union_find(len(ids), *np.nonzero(adjacency))]
    return np.stack([ids, roots])[:, ids != roots]
