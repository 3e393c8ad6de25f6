"""Single-machine reference implementations of the models, used to validate the Spark jobs."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd


def read(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table into a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def load_complete_emails(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return the emails whose features are all finite, indexed by ID, and their binary labels where available."""
    features = read(data_dir, "email_features").set_index("email_id").sort_index()
    features = features[np.isfinite(features).all(axis=1)]
    labels = (
        read(data_dir, "email_labels")
        .set_index("email_id")
        .label.reindex(features.index)
    )
    return features, labels[labels.isin([0, 1])]


def load_complete_images(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the images with exactly 64 pixels, all finite, sorted by ID, and their pixel matrix."""
    images = (
        read(data_dir, "digit_images").dropna(subset="pixels").sort_values("image_id")
    )
    images = images[
        [len(pixels) == 64 and np.isfinite(pixels).all() for pixels in images.pixels]
    ]
    return images, np.stack(images.pixels.tolist()).astype(float)


def load_normalized_embeddings(
    data_dir: str, name: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and L2-normalized vectors of a table's valid embeddings, sorted by ID."""
    df = read(data_dir, name).dropna(subset="embedding")
    df = df[[len(e) == 32 and np.isfinite(e).all() and e.any() for e in df.embedding]]
    df = df.sort_values(df.columns[0])
    vectors = np.stack(df.embedding.tolist()).astype(float)
    return df.iloc[:, 0].to_numpy(), vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )


def held_out(ids) -> set:
    """Return the test split: the first 20% of IDs (rounded up) when sorted by seeded hash."""
    shuffled_ids = sorted(
        ids, key=lambda row_id: hashlib.md5(f"42:{row_id}".encode()).hexdigest()
    )
    return set(shuffled_ids[: math.ceil(len(shuffled_ids) / 5)])


def standardize(
    values: np.ndarray, train_values: np.ndarray | None = None
) -> np.ndarray:
    """Standardize values using the training set's mean and population standard deviation."""
    train_values = values if train_values is None else train_values
    return (values - train_values.mean(0)) / np.where(
        np.ptp(train_values, axis=0) > 0, train_values.std(0), 1
    )


def compute_principal_components(features: np.ndarray) -> np.ndarray:
    """Compute principal components by SVD, flipping signs so each one's largest-magnitude entry is positive."""
    components = np.linalg.svd(features - features.mean(0), full_matrices=False)[2]
    return (
        components
        * np.sign([component[np.abs(component).argmax()] for component in components])[
            :, None
        ]
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the logistic function."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, c: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression with damped Newton steps; return the coefficients and intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        probs = sigmoid(design @ weights)
        gradient = c * design.T @ (probs - targets) + penalty @ weights
        if np.abs(gradient).max() < 1e-8:
            return weights
        weights -= 0.7 * np.linalg.solve(
            c * (design.T * probs * (1 - probs)) @ design + penalty, gradient
        )
    raise AssertionError("The plain solver did not converge.")


def auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels, dtype=bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between the rows of two matrices."""
    return np.array([np.sqrt(np.square(right - row).sum(axis=1)) for row in left])
