"""Partition large vector spaces into cells (the leaves of a metric tree) and route queries to them.

The tree is fitted level by level: Spark counts the rows in every leaf and clusters a bounded sample of each
oversized leaf in a separate task. A final pass over all vectors computes the hyperplanes that bound each node.

Cells are small so that most can be pruned. Every 32 neighbouring cells form a *bundle*, however unbalanced the
tree is. A query is sent once per bundle with a bitmask of the cells it needs, to avoid replicating it per cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyloom.frames import small_table
from tallyloom.functions.arrays import from_matrix, to_matrix
from tallyloom.operators.metric_tree import (
    MAX_DEPTH,
    FAN_OUT,
    MAX_PIVOTS,
    ROOT,
    SAMPLES_PER_CHILD,
    MetricTree,
    fit_cluster_centres,
    choose_fan_out,
)
from tallyloom.operators.partials import reduce_batches
from tallyloom.operators.tiles import query_chunks
from tallyloom.session import get_setting
from tallyloom.storage import checkpoint

# Caps the size of the broadcast trees; beyond this limit, cells grow instead and are searched in tiles.
MAX_CELLS = 16_384

_TREE_SCHEMA = "space bigint, node bigint, centre array<double>, margins array<double>"


@dataclass(frozen=True)
class CellPartitioner:
    """Assigns vectors to cells using the broadcast fields of each space's :class:`MetricTree`.

    A space without a tree is a single cell, the root.
    With ``by_direction``, vectors are L2-normalized, so a smaller distance means a higher cosine similarity.
    With ``in_a_row``, cell ids are consecutive from 0, which packs bundles densely; otherwise they are node ids.
    """

    trees: Broadcast[dict[int, tuple]]
    by_direction: bool
    in_a_row: bool = False

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, by_direction: bool, in_a_row: bool = False
    ) -> CellPartitioner:
        """Load a partitioner from the output of :meth:`as_table`."""
        node_table = nodes_df.toArrow().sort_by("node")
        trees = {}
        for space in set(node_table["space"].to_pylist()):
            nodes = node_table.filter(node_table["space"].to_numpy() == space)
            tree = MetricTree(
                nodes["node"].to_numpy(),
                to_matrix(nodes["centre"]),
                margins=to_matrix(nodes["margins"]),
            )
            trees[space] = _with_pivots(tree)
        return cls.of(nodes_df.sparkSession, trees, by_direction, in_a_row)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        trees: dict[int, MetricTree],
        by_direction: bool,
        in_a_row: bool = False,
    ) -> CellPartitioner:
        """Create a partitioner by broadcasting the given trees."""
        fields = {space: tuple(tree) for space, tree in trees.items()}
        return cls(spark.sparkContext.broadcast(fields), by_direction, in_a_row)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the trees as a DataFrame with one row per node."""
        if not self.divided_spaces:
            return small_table(spark, [], _TREE_SCHEMA)
        column_names = StructType.fromDDL(_TREE_SCHEMA).names
        tables = [
            pa.table(
                [
                    np.full(len(nodes), space),
                    nodes,
                    from_matrix(centres),
                    from_matrix(margins),
                ],
                column_names,
            )
            for space, (nodes, centres, _, margins) in self.trees.value.items()
        ]
        return spark.createDataFrame(pa.concat_tables(tables), _TREE_SCHEMA)

    @property
    def divided_spaces(self) -> list[int]:
        """The ids of the spaces that are partitioned by a tree."""
        return list(self.trees.value)

    def home(self) -> Column:
        """Return the id of the cell that contains each row's ``vector`` within its ``space``."""

        def assign_cells(space: pa.Array, vector: pa.Array) -> pa.Array:
            cells = np.full(len(space), ROOT, dtype=np.int32)
            for rows, points, space_id in self._runs(space, vector):
                cells[rows] = self._numbers(
                    space_id, self._tree(space_id).homes(points)
                )
            return pa.array(cells)

        return (
            arrow_udf(assign_cells, "int")("space", "vector")
            if self.divided_spaces
            else lit(ROOT)
        )

    def distance_to(self, target_cell_col: str) -> Column:
        """Return a lower bound on the distance from each row to any vector in its target cell."""

        def compute_lower_bounds(
            space: pa.Array, vector: pa.Array, target_cell: pa.Array
        ) -> pa.Array:
            target_cells = target_cell.to_numpy()
            lower_bounds = np.zeros(len(space))
            for rows, points, space_id in self._runs(space, vector):
                leaves = (
                    self._tree(space_id).leaves[target_cells[rows]]
                    if self.in_a_row
                    else target_cells[rows]
                )
                paths = (leaves[:, None] // FAN_OUT ** np.arange(MAX_DEPTH))[:, :, None]
                row, _, bounds = self._tree(space_id).reach(
                    points, lambda idx, nodes, _: (paths[idx] == nodes).any(axis=1)
                )
                lower_bounds[rows[row]] = bounds
            return pa.array(lower_bounds)

        return arrow_udf(compute_lower_bounds, "double")(
            "space", "vector", target_cell_col
        )

    def within(self, radius: Column) -> Column:
        """Return ``bundle``/``mask`` pairs for the cells within ``radius`` of a row, excluding its own ``cell``."""

        def find_candidate_cells(
            space: pa.Array, vector: pa.Array, cell: pa.Array, search_radius: pa.Array
        ) -> pa.Array:
            assigned_cells = cell.to_numpy()
            radii = search_radius.to_numpy()
            probe_chunks = []
            for rows, points, space_id in self._runs(space, vector):
                chunk_radii = radii[rows, None]
                row, candidates, _ = self._tree(space_id).reach(
                    points, lambda idx, _, bounds: bounds <= chunk_radii[idx]
                )
                candidates = self._numbers(space_id, candidates)
                bundles = np.unique(
                    self._numbers(space_id, self._tree(space_id).leaves) // FAN_OUT
                )
                bits = (candidates != assigned_cells[rows][row]) << candidates % FAN_OUT
                masks = np.bincount(
                    row * len(bundles)
                    + np.searchsorted(bundles, candidates // FAN_OUT),
                    bits,
                )
                row, bundle = np.divmod(np.flatnonzero(masks), len(bundles))
                probe_chunks.append(
                    np.column_stack(
                        [rows[row], bundles[bundle], masks[masks > 0].astype(np.int64)]
                    )
                )
            probes = np.concatenate(probe_chunks)
            row, bundle, mask = probes[np.argsort(probes[:, 0])].T
            offsets = np.searchsorted(row, np.arange(len(space) + 1))
            return pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays([bundle, mask], ["bundle", "mask"])
            )

        candidates_udf = arrow_udf(
            find_candidate_cells, "array<struct<bundle: bigint, mask: bigint>>"
        )
        return candidates_udf("space", "vector", "cell", radius)

    def _tree(self, space: int) -> MetricTree:
        return MetricTree(*self.trees.value[space])

    def _numbers(self, space: int, leaves: np.ndarray) -> np.ndarray:
        """Convert leaf node ids to cell ids."""
        if not self.in_a_row:
            return leaves
        ordered_leaves = self._tree(space).leaves
        return np.argsort(ordered_leaves)[
            np.searchsorted(np.sort(ordered_leaves), leaves)
        ]

    def _runs(
        self, space: pa.Array, vector: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield chunks of (row indices, points, space id) for each partitioned space in a batch."""
        spaces = space.to_numpy()
        for space_id in self.trees.value.keys() & set(np.unique(spaces).tolist()):
            rows = np.flatnonzero(spaces == space_id)
            for chunk in query_chunks(
                len(rows), len(self._tree(space_id).nodes) // 2 + MAX_PIVOTS
            ):
                yield rows[chunk], to_point_matrix(
                    vector.take(rows[chunk]), self.by_direction
                ), space_id


def fit_cells(
    vectors_df: DataFrame, by_direction: bool, at_any_size: bool
) -> tuple[CellPartitioner, DataFrame]:
    """Fit a partitioner to a materialized table and return it along with the vectors and their ``cell``.

    A ``space`` that fits in one tile is not partitioned unless ``at_any_size`` is set.
    """
    spark = vectors_df.sparkSession
    total_rows = vectors_df.count()
    min_cell_rows, tile_rows = (
        (1, 0)
        if at_any_size
        else (get_setting(spark, "cellRows"), get_setting(spark, "tileRows"))
    )
    cell_rows = max(
        min_cell_rows, math.isqrt(total_rows), math.ceil(total_rows / MAX_CELLS)
    )
    split_threshold = max(tile_rows, 2 * cell_rows)
    large_spaces_df = (
        vectors_df.groupBy("space", lit(ROOT).alias("cell"))
        .count()
        .where(col("count") > split_threshold)
    )
    if total_rows <= split_threshold or not (
        oversized_leaves := large_spaces_df.collect()
    ):
        return CellPartitioner.of(spark, {}, by_direction), vectors_df.withColumn(
            "cell", lit(ROOT)
        )

    # Sample a fixed number of vectors per cell, so the sample size is bounded like the tree size.
    fraction, trees = min(1.0, SAMPLES_PER_CHILD / cell_rows), {}
    sample_df = vectors_df.where(
        col("space").isin([row.space for row in oversized_leaves])
        & (_draw() < fraction)
    )
    sample_df = checkpoint(sample_df.select("space", "id", "vector"))
    for _ in range(MAX_DEPTH):
        assigned_df = sample_df.withColumn(
            "cell", CellPartitioner.of(spark, trees, by_direction).home()
        )
        if trees:
            # Without a checkpoint, joining on the cell would evaluate its UDF twice, in two Python workers per task.
            assigned_df = checkpoint(assigned_df)
            sizes_df = assigned_df.groupBy("space", "cell").agg(
                ceil(F.count("*") / fraction).alias("count")
            )
            oversized_leaves = sizes_df.where(col("count") > 4 * cell_rows).collect()
        if not oversized_leaves:
            break
        trees = _with_children(
            trees, _split(assigned_df, oversized_leaves, cell_rows, by_direction)
        )

    cells = CellPartitioner.of(
        spark,
        {space: _with_pivots(tree) for space, tree in trees.items()},
        by_direction,
        in_a_row=True,
    )
    assigned_df = checkpoint(vectors_df.withColumn("cell", cells.home()))
    margins = reduce_batches(
        assigned_df.select("space", "vector", "cell"),
        partial(_compute_margins, cells),
        _merge_min_margins,
    )
    fitted_trees = {
        space: _with_pivots(tree)._replace(margins=margins[space])
        for space, tree in trees.items()
    }
    return (
        CellPartitioner.of(spark, fitted_trees, by_direction, in_a_row=True),
        assigned_df,
    )


def to_point_matrix(
    vectors: pa.Array | pa.ChunkedArray, by_direction: bool
) -> np.ndarray:
    """Convert vectors to a matrix with one row each, L2-normalized if ``by_direction`` is set."""
    points = to_matrix(vectors)
    return (
        points / np.linalg.norm(points, axis=1, keepdims=True)
        if by_direction
        else points
    )


def _draw() -> Column:
    return shiftrightunsigned(xxhash64("id", "space"), 1) / 2.0**63


def _split(
    sample_df: DataFrame,
    oversized_leaves: list[tuple],
    cell_rows: int,
    by_direction: bool,
) -> pa.Table:
    """Split the oversized leaves, given as ``(space, cell, count)`` tuples, and return their child nodes."""

    def cluster_leaf(members: pa.Table) -> pa.Table:
        space, node, count = (
            members[name][0].as_py() for name in ("space", "cell", "count")
        )
        centres = fit_cluster_centres(
            to_point_matrix(members.sort_by("id")["vector"], by_direction),
            choose_fan_out(count / cell_rows),
        )
        nodes = FAN_OUT * node + np.arange(len(centres))
        return pa.table(
            {
                "space": np.full(len(nodes), space),
                "node": nodes,
                "centre": from_matrix(centres),
            }
        )

    leaves_df = broadcast(
        small_table(
            sample_df.sparkSession,
            oversized_leaves,
            "space bigint, cell int, count bigint",
        )
    )
    members_df = sample_df.join(leaves_df, ["space", "cell"]).where(
        _draw() * col("count") < FAN_OUT * SAMPLES_PER_CHILD
    )
    children_df = members_df.groupBy("space", "cell").applyInArrow(
        cluster_leaf, "space bigint, node bigint, centre array<double>"
    )
    return children_df.toArrow()


def _with_children(
    trees: dict[int, MetricTree], children: pa.Table
) -> dict[int, MetricTree]:
    updated_trees = dict(trees)
    for space in set(children["space"].to_pylist()):
        space_children = children.filter(children["space"].to_numpy() == space)
        nodes = space_children["node"].to_numpy()
        centres = to_matrix(space_children["centre"])
        if space in trees:
            nodes = np.r_[trees[space].nodes, nodes]
            centres = np.r_[trees[space].centres, centres]
        updated_trees[space] = MetricTree(np.sort(nodes), centres[np.argsort(nodes)])
    return updated_trees


def _with_pivots(tree: MetricTree) -> MetricTree:
    leaf_centres = tree.centres[tree.is_leaf]
    return tree._replace(
        pivots=leaf_centres[:: math.ceil(len(leaf_centres) / MAX_PIVOTS)]
    )


def _compute_margins(
    cells: CellPartitioner, batch: pa.RecordBatch
) -> dict[int, np.ndarray]:
    spaces, margins = batch["space"].to_numpy(), {}
    for space_id in cells.trees.value.keys() & set(np.unique(spaces).tolist()):
        space_batch = batch.filter(spaces == space_id)
        points = to_point_matrix(space_batch["vector"], cells.by_direction)
        tree = MetricTree(*cells.trees.value[space_id])
        margins[space_id] = tree.measure(
            points, tree.leaves[space_batch["cell"].to_numpy()]
        )
    return margins


def _merge_min_margins(
    left: dict[int, np.ndarray], right: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return left | {
        space: np.minimum(margins, left.get(space, np.inf))
        for space, margins in right.items()
    }
