"""Jobs for handwritten digit images."""

from tallyloom.plans.digits.linear_models import (
    digit_one_vs_rest_path,
    digit_pca_projection,
    digit_pca_reconstruction,
)
from tallyloom.plans.digits.trees import digit_tree_pruning

__all__ = [
    "digit_one_vs_rest_path",
    "digit_pca_projection",
    "digit_pca_reconstruction",
    "digit_tree_pruning",
]
