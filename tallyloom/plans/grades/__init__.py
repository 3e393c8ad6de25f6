"""Jobs for student grade data."""

from tallyloom.plans.grades.modelling import (
    grade_feature_vectors,
    grade_predicted_vs_actual,
    grade_regression_study,
    school_failure_regressions,
    student_train_test_split,
)

__all__ = [
    "grade_feature_vectors",
    "grade_predicted_vs_actual",
    "grade_regression_study",
    "school_failure_regressions",
    "student_train_test_split",
]
