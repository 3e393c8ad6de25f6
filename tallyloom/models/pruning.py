"""Minimal cost-complexity pruning (Breiman et al., 1984) of trees stored as a node table.

A split's gain (the ``worth`` column) is its impurity decrease, minus the penalty for its extra leaf, plus the gains of
its child splits. Gains are aggregated bottom-up in pages of a few levels. Each group holds one page and passes
a single value to its parent page, so neither a task nor the driver has to hold a whole tree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    expr,
    left,
    lit,
    map_concat,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tallyloom.models.exact_trees import NODE, TreeTable, lineage
from tallyloom.operators.joins import lookup_join
from tallyloom.storage import checkpoint

_PRUNED_NODE_COLUMNS = ["penalty", *NODE]
_PAGE_LEVELS = 6
_GAIN_TOLERANCE = 1e-12


def prune(trees: TreeTable, penalty: float) -> TreeTable:
    """Prune each tree to the rooted subtree that minimises mean training impurity plus ``penalty`` per leaf.

    If two subtrees differ in cost by at most 1e-12, the smaller is kept.
    """
    return TreeTable(pruned_nodes(trees, [penalty]).drop("penalty"))


def pruned_nodes(trees: TreeTable, penalties: Sequence[float]) -> DataFrame:
    """Return the nodes that :func:`prune` retains for each ``penalty``, sharing passes across penalties."""
    if not penalties or not all(0 <= penalty < math.inf for penalty in penalties):
        raise ValueError(
            "Pruning needs at least one penalty, and each must be finite and not negative."
        )
    penalty_col = explode(lit(sorted(set(map(float, penalties)))))
    root_counts = trees.nodes.where("depth = 0").select("tree", "n")
    splits = lookup_join(trees.decreases(), root_counts, ["tree"], "path").withColumn(
        "penalty", penalty_col
    )
    prunable = _find_prunable_splits(
        checkpoint(
            splits.selectExpr(*_PRUNED_NODE_COLUMNS, "decrease / n - penalty AS worth")
        )
    )

    # A split pruned at one penalty is also pruned at every larger one, so only the minimum is needed.
    min_penalties = prunable.groupBy(NODE).agg(F.min("penalty").alias("least"))
    lineage_df = trees.nodes.select(
        "tree", col("path").alias("node"), lineage().alias("path")
    )
    penalties_by_node = lookup_join(lineage_df, min_penalties, NODE, "node").groupBy(
        "tree", "node"
    )
    penalty_cutoffs = penalties_by_node.agg(
        *(expr(f"min(if(path {op} node, least, null))") for op in ("=", "!="))
    )
    nodes = trees.nodes.join(
        penalty_cutoffs.toDF(*NODE, "leaf_from", "gone_from"), NODE, "left"
    )
    retained_df = nodes.withColumn("penalty", penalty_col).where(
        "gone_from IS NULL OR penalty < gone_from"
    )
    keeps_split = expr("leaf_from IS NULL OR penalty < leaf_from")
    split_cols = {
        name: when(keeps_split, col(name)) for name in ("feature", "threshold")
    }
    return checkpoint(
        retained_df.withColumns(split_cols).select(
            *_PRUNED_NODE_COLUMNS, *trees.nodes.drop(*NODE).columns
        )
    )


def _find_prunable_splits(splits: DataFrame) -> DataFrame:
    """Return the splits whose total subtree gain does not exceed the tolerance."""
    depth = char_length("path")
    child_gains = prunable = splits.limit(0)
    for start_depth in reversed(
        range(0, (splits.agg(F.max(depth)).first()[0] or 0) + 1, _PAGE_LEVELS)
    ):
        in_page = depth.between(start_depth, start_depth + _PAGE_LEVELS - 1)
        pages = (
            splits.where(in_page)
            .union(child_gains)
            .groupBy("penalty", "tree", left("path", lit(start_depth)))
        )
        # Sort paths in descending order so that children are processed before their parent.
        bottom_up = sort_array(collect_list(struct("path", "worth")), asc=False)
        page_gains = pages.agg(
            aggregate(
                bottom_up,
                create_map().cast("map<string, double>"),
                _accumulate_subtree_gain,
            ).alias("sums")
        )
        gains = checkpoint(
            page_gains.select("penalty", "tree", explode("sums").alias("path", "worth"))
        )
        child_gains = gains.where(depth == start_depth)
        prunable = prunable.union(gains.where(in_page & (col("worth") == 0)))
    return prunable.drop("worth")


def _accumulate_subtree_gain(known: Column, split: Column) -> Column:
    child_gains = (
        coalesce(try_element_at(known, concat(split["path"], lit(branch))), lit(0.0))
        for branch in "LR"
    )
    total = sum(child_gains, split["worth"])
    return map_concat(
        known,
        create_map(split["path"], when(total > _GAIN_TOLERANCE, total).otherwise(0.0)),
    )
