"""Jobs for email features, spam labels and gateway scores."""

from tallyloom.plans.spam.curves import spam_model_roc_points, spam_operating_points
from tallyloom.plans.spam.gateways import (
    gateway_auc_summary,
    gateway_best_f1_threshold,
    gateway_roc_curve,
)

__all__ = [
    "gateway_auc_summary",
    "gateway_best_f1_threshold",
    "gateway_roc_curve",
    "spam_model_roc_points",
    "spam_operating_points",
]
