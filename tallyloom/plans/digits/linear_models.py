"""PCA and logistic regression on digit images."""

from __future__ import annotations

import operator
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tallyloom.frames import small_table, repartition_if_small
from tallyloom.models.logistic import LogisticProblem, fit_logistic
from tallyloom.models.moments import moments, moments_by
from tallyloom.models.projection import (
    PrincipalComponents,
    reconstruct,
    fit_standard_scaler,
)
from tallyloom.plans.digits.images import KEY, complete_images, labelled_images
from tallyloom.storage import checkpoint

COMPONENT_COUNTS = (2, 5, 15, 40)
INVERSE_STRENGTHS = (0.01, 1.0, 100.0)


def digit_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each image onto the first two principal components. Returns no rows for fewer than three images."""
    images = complete_images(spark, data_dir)
    feature_moments = moments(images)
    if feature_moments is None or feature_moments.n < 3:
        return small_table(
            spark, [], f"{KEY} bigint, label int, pc1 double, pc2 double"
        )
    scores = (
        PrincipalComponents.of(feature_moments, scaled=False)
        .first(2)
        .of_column("features")
    )
    return images.withColumn("scores", scores).selectExpr(
        KEY, "label", "scores[0] as pc1", "scores[1] as pc2"
    )


def digit_pca_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each image from 2, 5, 15 and 40 principal components and compute the reconstruction RMSE."""
    images = complete_images(spark, data_dir)
    feature_moments = moments(images)
    if feature_moments is None:
        return small_table(
            spark,
            [],
            f"{KEY} bigint, n_components int, rebuilt array<double>, rmse double",
        )
    return reconstruct(
        repartition_if_small(images),
        KEY,
        PrincipalComponents.of(feature_moments, scaled=False),
        COMPONENT_COUNTS,
    )


def digit_one_vs_rest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coefficient L1 norms of one-vs-rest digit classifiers along the regularisation path."""
    images = checkpoint(repartition_if_small(labelled_images(spark, data_dir)))
    moments_by_label = moments_by(images, "label")
    records = []
    if len(moments_by_label) > 1:
        scaler = fit_standard_scaler(reduce(operator.add, moments_by_label.values()))
        problems = {
            key: LogisticProblem(scaler, *key)
            for key in product(INVERSE_STRENGTHS, moments_by_label)
        }
        l1_norms = {
            key: float(abs(w[:-1]).sum())
            for key, w in fit_logistic(images, problems).items()
        }
        total_norms = {
            c: sum(l1_norms[c, label] for label in moments_by_label)
            for c in INVERSE_STRENGTHS
        }
        records = [
            (c, label, l1_norm, total_norms[c])
            for (c, label), l1_norm in l1_norms.items()
        ]
    return small_table(
        spark, records, "c double, label int, coefficient_sum double, total_sum double"
    )
