"""Find near-duplicate embeddings with a random-projection forest, exact cosine similarity per leaf, and union-find.

Identical vectors are deduplicated first. The rest are shuffled by forest branch (the ``bough`` column), and each
task builds the subtrees below a branch and compares vectors within their leaves. Pairs are never shuffled: a pair
is counted only in the first leaf of the whole forest that its two vectors share, which any task can compute from
the vectors alone. A branch emits at most one row per linked vector. Branches are independent, so a deep forest is
processed in multiple passes, each of which releases its shuffle data before the next.

An oversized branch that cannot be split further is compared in tiles across many tasks. It usually holds a large
cluster of near-duplicates. Vectors within half the threshold angle of its centre form a *clique*: by the triangle
inequality they are all linked, so their links are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    hypot,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tallyloom.frames import column
from tallyloom.llm.components import connected_components, union_find
from tallyloom.llm.overlaps import intersection_sizes
from tallyloom.llm.projection_forest import ForestConfig
from tallyloom.llm.tiling import assign_tiles
from tallyloom.llm.words import RaggedArray
from tallyloom.operators.joins import GROUP_ROWS, lookup_join, salted_join
from tallyloom.storage import checkpoint, checkpoint_and_release

# Vectors are compared only within a space: the same label and number of dimensions.
_SPACE_KEYS = ["label", "dims"]
_BRANCH_KEYS = [*_SPACE_KEYS, "bough"]
_SHAPE_COLUMNS = ["depth", "trunks", "leaf_depth"]
_EDGES_DDL = "point bigint, root bigint, links bigint"
_NO_CLIQUE = -1
# How many of the largest branches to search for cliques, and the sample size used to estimate each centre.
_CENTRES, _CENTRE_SAMPLE = 1024, 128
_CHUNK_ROWS = 1024


def find_embedding_duplicates(
    rows: DataFrame,
    threshold: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    forest: ForestConfig = ForestConfig(),
    tile_rows: int = 16_384,
    copies_at_once: int = 2,
) -> DataFrame:
    """Return each row's ID, ``n_links``, ``component_id`` (the smallest reachable ID) and ``kept``.

    Two rows are linked when their double-precision cosine similarity is at least ``threshold`` and, if
    ``label_column`` is given, their labels are equal. Pairs are found with at least the recall configured in
    ``forest``. A task holds at most about twice ``tile_rows`` vectors. Regardless of how many branches a vector
    is assigned to, each pass shuffles it to at most ``copies_at_once`` on average; this does not affect the result.

    A row has no links if its ID, label or vector is null, or the vector is empty, zero, or has a null or
    non-finite element. Vectors of different dimensions never link. Duplicate rows link with each other, and
    rows that share an ID have their links combined. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    if copies_at_once < 1:
        raise ValueError("At least one copy of the vectors must be shuffled at a time.")
    fingerprinted_df = _with_fingerprint(rows, id_column, vector_column, label_column)
    points_df = checkpoint(
        fingerprinted_df.where(col("fingerprint").isNotNull())
        .groupBy("fingerprint", "label", "vector")
        .agg(F.min("id").alias("point"), F.count("*").alias(GROUP_ROWS))
        .withColumn("dims", size("vector"))
    )
    placed = checkpoint(
        _assign_branches(points_df.drop("fingerprint"), forest, threshold)
    )
    placed = _assign_cliques(placed, threshold, tile_rows)

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, forest, threshold)

    tiles_df = _tiles(placed, tile_rows)
    edges_df = checkpoint(_build_clique_edges(placed))
    num_passes = math.ceil(
        (placed.agg(avg(size("boughs"))).first()[0] or 0) / copies_at_once
    )
    for pass_index in range(num_passes):
        grouped_tiles = tiles_df.where(
            pmod("bough", lit(num_passes)) == pass_index
        ).groupBy(*_BRANCH_KEYS, "row", "column")
        edges_df = edges_df.union(
            checkpoint_and_release(grouped_tiles.applyInArrow(compare, _EDGES_DDL))
        )
    summary_df = (
        points_df.select("fingerprint", "point", GROUP_ROWS)
        .join(
            edges_df.groupBy("point").agg(F.sum("links").alias("links")),
            "point",
            "left",
        )
        .join(
            connected_components(edges_df.select("point", "root")).toDF(
                "point", "component"
            ),
            "point",
            "left",
        )
    )
    is_valid = col("fingerprint").isNotNull()
    ids_df = fingerprinted_df.select("id", "fingerprint")
    decisions_df = salted_join(
        ids_df.where(is_valid), summary_df, ["fingerprint"], "id", counts=points_df
    )
    component_id = coalesce("component", "point", "id")
    return decisions_df.unionByName(
        ids_df.where(~is_valid), allowMissingColumns=True
    ).select(
        col("id").alias(id_column),
        (coalesce("links", lit(0)) + coalesce(GROUP_ROWS, lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _with_fingerprint(
    rows: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    """Add a 128-bit ``fingerprint`` of the label and vector, or null for rows that cannot be linked."""
    label = lit(0) if label_column is None else column(label_column)
    input_df = rows.select(
        column(id_column).cast("bigint"), label, column(vector_column)
    ).toDF("id", "label", "vector")
    max_abs = greatest(
        *(
            F.abs(extremum("vector").cast("double"))
            for extremum in (array_min, array_max)
        )
    )
    has_no_nulls = size(array_compact("vector")) == size("vector")
    is_valid_vector = has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    is_valid = col("id").isNotNull() & col("label").isNotNull() & is_valid_vector
    hashes = (
        xxhash64(lit(seed), "label", "vector").alias(f"half{seed}") for seed in range(2)
    )
    return input_df.withColumn("fingerprint", when(is_valid, struct(*hashes)))


def _assign_branches(
    points_df: DataFrame, forest: ForestConfig, threshold: float
) -> DataFrame:
    def traverse_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in pc.unique(batch["dims"]):
                dims_batch = batch.filter(pc.equal(batch["dims"], dims))
                branches = forest.leaves(
                    _to_unit_vectors(dims_batch),
                    dims_batch["depth"].to_numpy(),
                    dims_batch["trunks"].to_numpy(),
                )
                yield dims_batch.select(output_columns).append_column(
                    "boughs", branches.as_lists()
                )

    with_shapes_df = lookup_join(
        points_df,
        _compute_tree_shapes(points_df, forest, threshold),
        _SPACE_KEYS,
        "point",
    )
    output_columns = [*points_df.columns, "leaf_depth"]
    return with_shapes_df.mapInArrow(
        traverse_forest,
        with_shapes_df.select(
            *output_columns, lit(None).cast("array<bigint>").alias("boughs")
        ).schema,
    )


def _compute_tree_shapes(
    points_df: DataFrame, forest: ForestConfig, threshold: float
) -> DataFrame:
    """Compute each space's top-level tree count (``trunks``), their ``depth``, and the subtree ``leaf_depth``.

    Vectors concentrated in a narrow cone require larger values.
    """

    @arrow_udf("struct<depth: bigint, trunks: bigint, leaf_depth: bigint>")
    def compute_shape(counts: pa.Array, cosines: pa.Array) -> pa.Array:
        space_stats = list(zip(counts.to_pylist(), cosines.to_pylist()))
        depths = [
            forest.depth(forest.bough_rows / count, cosine, threshold)
            for count, cosine in space_stats
        ]
        tree_counts = {
            depth: forest.trunk_count(depth, threshold) for depth in set(depths)
        }
        leaf_targets = (
            (forest.leaf_rows / min(count, forest.bough_rows), cosine)
            for count, cosine in space_stats
        )
        leaf_depths = [
            max(forest.depth(*target, threshold), 1) for target in leaf_targets
        ]
        return pa.StructArray.from_arrays(
            [depths, list(map(tree_counts.get, depths)), leaf_depths], _SHAPE_COLUMNS
        )

    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    elements_df = points_df.withColumn("norm", norm).select(
        *_SPACE_KEYS, "norm", posexplode("vector")
    )
    centroids_df = elements_df.groupBy(*_SPACE_KEYS, "pos").agg(
        expr("avg(col / norm) as mean"), F.count("*").alias("n")
    )
    space_stats_df = centroids_df.groupBy(*_SPACE_KEYS).agg(
        F.max("n").alias("n"), F.sum(col("mean") ** 2).alias("cosine")
    )
    return space_stats_df.select(
        *_SPACE_KEYS, compute_shape("n", "cosine").alias("shape")
    ).select(*_SPACE_KEYS, "shape.*")


def _assign_cliques(placed: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Set each point's ``clique`` to the index of the first large-branch centre within half the threshold angle."""
    centres = defaultdict(list)
    for space, centre in _find_large_branch_centres(placed, tile_rows).collect():
        centres[space].append(centre)
    if not centres:
        return placed.withColumn("clique", lit(_NO_CLIQUE))
    broadcast_centres = placed.sparkSession.sparkContext.broadcast(
        {space: np.array(rows) for space, rows in centres.items()}
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    @arrow_udf("bigint")
    def find_clique(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
        clique_ids = np.full(len(spaces), _NO_CLIQUE)
        spaces = spaces.to_numpy()
        for space in broadcast_centres.value.keys() & set(spaces.tolist()):
            in_space = spaces == space
            space_centres = broadcast_centres.value[space]
            unit_vectors = _to_unit_vectors(
                pa.table({"vector": vectors.filter(in_space)})
            )
            is_close = (
                unit_vectors @ space_centres.T
                > half_angle_cosine * np.linalg.norm(space_centres, axis=1)
            )
            clique_ids[in_space] = np.where(
                is_close.any(axis=1), is_close.argmax(axis=1), _NO_CLIQUE
            )
        return pa.array(clique_ids)

    return checkpoint(
        placed.withColumn("clique", find_clique(xxhash64(*_SPACE_KEYS), "vector"))
    )


def _find_large_branch_centres(placed: DataFrame, tile_rows: int) -> DataFrame:
    """Return the space hash and median direction of branches larger than half a tile, largest first."""

    def compute_median(sample: pa.Table) -> pa.Table:
        centre = pa.array([np.median(_to_unit_vectors(sample), axis=0)])
        return sample.select(["space", "count", "bough"])[:1].append_column(
            "centre", centre
        )

    exploded_df = placed.withColumn("bough", explode("boughs"))
    large_branches_df = (
        exploded_df.groupBy(_BRANCH_KEYS)
        .count()
        .where(col("count") > tile_rows / 2)
        .orderBy(desc("count"), "bough")
    )
    members_df = exploded_df.join(
        broadcast(large_branches_df.limit(_CENTRES)), _BRANCH_KEYS
    ).withColumn("space", xxhash64(*_SPACE_KEYS))
    grouped_samples = members_df.where(
        pmod(xxhash64("point"), "count") < _CENTRE_SAMPLE
    ).groupBy(_BRANCH_KEYS)
    centres_df = grouped_samples.applyInArrow(
        compute_median, "space bigint, count bigint, bough bigint, centre array<double>"
    )
    return (
        centres_df.orderBy(desc("count"), "bough")
        .limit(_CENTRES)
        .select("space", "centre")
    )


def _build_clique_edges(placed: DataFrame) -> DataFrame:
    members_df = placed.where(col("clique") != _NO_CLIQUE)
    clique_keys = [*_SPACE_KEYS, "clique"]
    totals_df = members_df.groupBy(clique_keys).agg(
        F.min("point").alias("root"), F.sum(GROUP_ROWS).alias("total")
    )
    return members_df.join(broadcast(totals_df), clique_keys).selectExpr(
        "point", "root", f"total - {GROUP_ROWS} AS links"
    )


def _tiles(placed: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each point to its branches. Tile each large branch, skipping pairs within its largest clique."""
    exploded_df = placed.withColumn("bough", explode("boughs"))
    clique_size = when(col("clique") != _NO_CLIQUE, col("count"))
    max_clique_size = coalesce(F.max(clique_size), lit(0))
    block_counts_df = (
        exploded_df.groupBy(*_BRANCH_KEYS, "clique")
        .count()
        .groupBy(_BRANCH_KEYS)
        .agg(
            max_by("clique", clique_size).alias("largest"),
            ceil((F.sum("count") - max_clique_size) / tile_rows).alias("n_loose"),
            ceil(max_clique_size / tile_rows).alias("n_settled"),
            (F.sum("count") > tile_rows).alias("is_large"),
        )
    )
    exploded_df = lookup_join(
        exploded_df, block_counts_df.where("is_large"), _BRANCH_KEYS, "point", "left"
    )
    outside_largest_clique = ~col("clique").eqNullSafe(col("largest"))
    tiled_df = assign_tiles(
        exploded_df.fillna({"n_loose": 1, "n_settled": 0}),
        "point",
        outside_largest_clique,
    )
    earlier_branches = F.filter("boughs", lambda branch: branch < col("bough")).alias(
        "earlier_boughs"
    )
    point_columns = ["point", "vector", GROUP_ROWS, "clique"]
    return tiled_df.select(
        *_BRANCH_KEYS,
        "leaf_depth",
        *point_columns,
        earlier_branches,
        "block",
        "row",
        "column",
    )


def _to_unit_vectors(points: pa.RecordBatch | pa.Table) -> np.ndarray:
    vectors = np.asarray(pc.list_flatten(points["vector"]), np.float64).reshape(
        len(points), -1
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare_tile(tile: pa.Table, forest: ForestConfig, threshold: float) -> pa.Table:
    """Return each linked point's local component root and the number of its links first found in this tile."""
    branch, depth, row_block, column_block = (
        tile[name][0].as_py() for name in ("bough", "leaf_depth", "row", "column")
    )
    tile = tile.sort_by([("block", "ascending"), ("point", "ascending")])
    ids, row_counts, block_ids, clique_ids = (
        tile[name].to_numpy() for name in ("point", GROUP_ROWS, "block", "clique")
    )
    unit_vectors = _to_unit_vectors(tile)
    earlier_branches = RaggedArray.of_lists(tile["earlier_boughs"])
    current_branch = RaggedArray(np.full(len(tile), branch), np.arange(len(tile) + 1))
    leaves = forest.leaves_below(current_branch, unit_vectors, depth, threshold)

    def get_earlier_leaves(leaf: int, points: np.ndarray) -> RaggedArray:
        point_leaves = leaves.take(points)
        return point_leaves.where(point_leaves.values < leaf)

    def get_earlier_branch_leaves(points: np.ndarray) -> RaggedArray:
        branches = earlier_branches.take(points)
        return (
            forest.leaves_below(branches, unit_vectors[points], depth, threshold)
            if len(branches.values)
            else branches
        )

    link_counts = np.zeros(len(tile))
    root = np.arange(len(tile))
    for leaf, left, right in _find_similar_pairs(
        unit_vectors,
        leaves,
        block_ids == row_block,
        block_ids == column_block,
        threshold,
    ):
        is_uncounted = (clique_ids[left] != clique_ids[right]) | (
            clique_ids[left] == _NO_CLIQUE
        )
        left, right = _drop_pairs_sharing_leaf(
            partial(get_earlier_leaves, leaf), left[is_uncounted], right[is_uncounted]
        )
        left, right = _drop_pairs_sharing_leaf(get_earlier_branch_leaves, left, right)
        root = union_find(len(tile), root[left], root[right])[root]
        link_counts += np.bincount(left, row_counts[right], len(tile)) + np.bincount(
            right, row_counts[left], len(tile)
        )
    return pa.table(
        {"point": ids, "root": ids[root], "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _find_similar_pairs(
    unit_vectors: np.ndarray,
    leaves: RaggedArray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each leaf with its index pairs (left < right) that meet the similarity threshold, in bounded chunks."""
    leaf_ids, sizes = np.unique(leaves.values, return_counts=True)
    for leaf, members in zip(
        leaf_ids,
        RaggedArray.of_sizes(
            leaves.owners[np.argsort(leaves.values, kind="stable")], sizes
        ),
    ):
        sides = (members[is_left[members]], members[is_right[members]])
        chunks = (
            [
                side[start : start + _CHUNK_ROWS]
                for start in range(0, len(side), _CHUNK_ROWS)
            ]
            for side in sides
        )
        for left_chunk, right_chunk in product(*chunks):
            if left_chunk[0] < right_chunk[-1]:
                left, right = np.nonzero(
                    (
                        unit_vectors[left_chunk] @ unit_vectors[right_chunk].T
                        >= threshold
                    )
                    & np.less.outer(left_chunk, right_chunk)
                )
                if len(left):
                    yield leaf, left_chunk[left], right_chunk[right]


def _drop_pairs_sharing_leaf(
    get_leaves: Callable[[np.ndarray], RaggedArray], left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs whose vectors share any of the leaves returned by ``get_leaves``."""
    if not len(left):
        return left, right
    is_paired = np.zeros(right.max() + 1, bool)
    is_paired[left] = is_paired[right] = True
    dense_indices = np.cumsum(is_paired) - 1
    is_disjoint = (
        intersection_sizes(get_leaves(np.flatnonzero(is_paired)))[
            dense_indices[left], dense_indices[right]
        ]
        == 0
    )
    return left[is_disjoint], right[is_disjoint]
