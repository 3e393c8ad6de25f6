"""Train an exact ten-class decision tree on raw pixels, with cross-validated pruning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tallyloom.functions.numeric import round_for_ranking
from tallyloom.models.exact_trees import NODE, TreeTable
from tallyloom.models.examples import HOLDOUT_FOLD
from tallyloom.models.pruning import pruned_nodes
from tallyloom.operators.metrics import classification_report, outcome_counts
from tallyloom.operators.splits import FOLDS, train_test_split
from tallyloom.plans.digits.images import KEY, labelled_images
from tallyloom.sources.sinks import write_reports
from tallyloom.storage import checkpoint, resolve_output_folder

PENALTIES = (0.0, 0.0001, 0.0003, 0.001, 0.003, 0.01, 0.03)


def digit_tree_pruning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grow an exact decision tree to full depth and select its pruning penalty by cross-validation.

    Uses all images labelled 0 to 9. Returns one row per ``penalty``, describing the pruned tree fitted on the full
    training set. ``is_best`` flags the highest ``cv_accuracy``, with ties going to the smaller tree; the holdout is
    not used for selection. Also writes the selected ``tree`` (usable for scoring with :class:`TreeTable`), its holdout
    classification report and its pixel importances. Returns no rows if there are no training images.
    """
    images = labelled_images(spark, data_dir).where("label BETWEEN 0 AND 9")
    split_images = train_test_split(images, [KEY], "label").fillna(
        {"fold": HOLDOUT_FOLD}
    )
    examples = checkpoint(
        split_images.select(col("features").cast("array<double>"), "label", "fold")
    )
    is_holdout = col("fold") == HOLDOUT_FOLD
    examples_by_tree = examples.where(~is_holdout).withColumn(
        "tree", explode(lit([HOLDOUT_FOLD, *range(FOLDS)]))
    )
    unpruned_trees = TreeTable.grow(examples_by_tree.where("tree != fold"))

    # Each pruned tree is a rooted subtree of the full tree, so images are routed only once for all penalties.
    pruned_trees = pruned_nodes(unpruned_trees, PENALTIES)
    leaves = pruned_trees.where(col("feature").isNull()).select("penalty", *NODE)
    sweep = checkpoint(
        _summarise_penalty_sweep(
            leaves.join(
                unpruned_trees.tested(examples.withColumnRenamed("fold", "tree")), NODE
            ),
            unpruned_trees,
        )
    )
    [best_penalty] = sweep.agg(
        max_by("penalty", struct(round_for_ranking("cv_accuracy"), "penalty"))
    ).first()
    is_best = col("penalty").eqNullSafe(best_penalty)

    best_tree = TreeTable(
        pruned_trees.where(is_best & (col("tree") == HOLDOUT_FOLD))
        .drop("penalty")
        .withColumn("tree", lit(0))
    )
    confusion_counts = outcome_counts(
        best_tree.predict(examples.where(is_holdout)), "label", "predicted"
    )
    output_path = resolve_output_folder(spark, output_dir, "digit_tree_pruning")
    report = classification_report(confusion_counts)
    write_reports(
        spark,
        output_path,
        tree=best_tree.nodes,
        class_report=report,
        importances=best_tree.importances,
    )
    return sweep.withColumn("is_best", is_best)


def _summarise_penalty_sweep(
    leaf_stats: DataFrame, unpruned_trees: TreeTable
) -> DataFrame:
    """Aggregate leaf statistics per tree, then return final-tree metrics and mean CV accuracy per penalty."""
    tree_metrics = leaf_stats.groupBy("penalty", "tree").agg(
        count("*").alias("n_leaves"),
        F.max("depth").alias("depth"),
        (F.sum(unpruned_trees.tally.most()) / F.sum("n")).alias("train_accuracy"),
        try_divide(F.sum("n_test_correct"), F.sum("n_test")).alias("test_accuracy"),
    )
    is_final_tree = col("tree") == HOLDOUT_FOLD

    def get_final_tree_metric(name: str) -> Column:
        return F.max(when(is_final_tree, col(name))).alias(name)

    cv_accuracy = avg(when(~is_final_tree, col("test_accuracy"))).alias("cv_accuracy")
    return tree_metrics.groupBy("penalty").agg(
        *map(get_final_tree_metric, tree_metrics.columns[2:]), cv_accuracy
    )
