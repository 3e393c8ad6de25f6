"""Connected components of an edge list, using partition-local union-find.

Nodes are hash-partitioned. In each iteration, a partition runs union-find on all edges incident to its
nodes and replaces them with a shallow forest. Each node points to the smallest node of its component in
the same partition, and only that node points to the overall minimum. This avoids skew: even a giant
component stays distributed across all tasks. The algorithm converges when no edge changes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from tallyloom.storage import checkpoint

_FOREST_DDL = "child bigint, parent bigint, root bigint, changed boolean"


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given edges between ``left`` and ``right``."""
    parent = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def connected_components(links: DataFrame, task_links: int = 500_000) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable ID) for every node connected to a smaller ID.

    ``links`` has two ID columns and is read twice. Duplicate edges, self-loops and edges with a null endpoint
    are ignored.
    """
    edges_df = links.toDF("a", "b")
    forest_df = edges_df.where("a != b").select(
        greatest("a", "b").alias("child"), least("a", "b").alias("parent")
    )
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(forest_df.count() / task_links),
    )

    def get_partition_id(node_column: str) -> Column:
        return pmod(xxhash64(node_column), lit(num_partitions)).cast("int")

    while True:
        replicated_df = forest_df.select(
            "child",
            "parent",
            explode(
                array_distinct(
                    array(get_partition_id("child"), get_partition_id("parent"))
                )
            ),
        )
        shuffled_df = replicated_df.toDF("child", "parent", "part").repartitionById(
            num_partitions, "part"
        )
        shuffled_df = shuffled_df.withColumns(
            {
                "child_home": get_partition_id("child"),
                "parent_home": get_partition_id("parent"),
            }
        )
        forest_df = checkpoint(
            shuffled_df.groupBy("part").applyInArrow(_contract_edges, _FOREST_DDL)
        )
        if not forest_df.agg(bool_or("changed")).first()[0]:
            return (
                forest_df.where(col("root").isNotNull())
                .select("child", "root")
                .toDF("id", "component")
            )


def _contract_edges(links: pa.Table) -> pa.Table:
    """Contract one partition's edges into a forest. ``root`` is null for nodes owned by other partitions."""
    endpoints = np.concatenate([links["child"].to_numpy(), links["parent"].to_numpy()])
    nodes, first_indices, endpoints = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    child, parent = np.split(endpoints, 2)
    partition_ids = np.concatenate(
        [links["child_home"].to_numpy(), links["parent_home"].to_numpy()]
    )[first_indices]

    root = union_find(len(nodes), child, parent)
    node_indices = np.arange(len(nodes))
    _, local_roots, group_ids = np.unique(
        root * (int(partition_ids.max()) + 1) + partition_ids,
        return_index=True,
        return_inverse=True,
    )
    new_parent = np.where(
        local_roots[group_ids] == node_indices, root, local_roots[group_ids]
    )
    forest = pa.table(
        {
            "child": nodes,
            "parent": nodes[new_parent],
            "root": pa.array(
                nodes[root], mask=partition_ids != links["part"][0].as_py()
            ),
            "changed": np.full(len(nodes), (new_parent[child] != parent).any()),
        }
    )
    return forest.filter(root != node_indices)
