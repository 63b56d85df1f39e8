"""Single-node reference implementations of the models and their evaluation metrics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from orderlens.analytics.delay import CATEGORICAL, NUMERIC


def fit_logistic_weights(
    design_matrix: np.ndarray, labels: np.ndarray, balanced: bool = True
) -> np.ndarray:
    """Minimise the L2-regularised log loss; column 0 of `design_matrix` is the intercept."""
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels]) if balanced else 1
    penalty = np.diag(np.r_[0.0, np.ones(design_matrix.shape[1] - 1)])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(80):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (sample_weights * (probs - labels)) + penalty @ weights
        )
        hessian = (
            design_matrix.T * (sample_weights * probs * (1 - probs))
        ) @ design_matrix + penalty
        weights -= np.linalg.solve(hessian, gradient) / 2
    assert np.abs(gradient).max() < 1e-8
    return weights


@dataclass
class DelayModel:
    """Reference late-delivery classifier trained on a pandas DataFrame."""

    train: pd.DataFrame

    def design(self, df: pd.DataFrame) -> pd.DataFrame:
        """Build the design matrix for `df` by imputing, standardising and one-hot encoding."""
        columns = {"intercept": np.ones(len(df))}
        for name in NUMERIC:
            if self.train[name].notna().any():
                median = self.train[name].median()
                imputed = self.train[name].fillna(median)
                std = imputed.std(ddof=0) if imputed.nunique() > 1 else 1.0
                columns[name] = (df[name].fillna(median) - imputed.mean()) / std
        for name in CATEGORICAL:
            for level in sorted(self.train[name].dropna().unique()):
                imputed = df[name].where(df[name].notna(), min(self.train[name].mode()))
                columns[f"{name}={level}"] = imputed == level
        return pd.DataFrame(columns).astype(float)

    def weights(self) -> pd.Series:
        """Fit the model and return its coefficients, indexed by term."""
        design_matrix = self.design(self.train)
        return pd.Series(
            fit_logistic_weights(design_matrix.values, self.train["late"].values),
            design_matrix.columns,
        )

    def score(self, df: pd.DataFrame) -> np.ndarray:
        """Predict the probability of late delivery for each row of `df`."""
        return 1 / (1 + np.exp(-self.design(df).values @ self.weights().values))


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by comparing the scores of all positive-negative pairs."""
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute the mean precision, using each positive sample's score as a threshold."""
    return np.mean(
        [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
    )


def precision_recall_f1(
    labels: np.ndarray, predictions: np.ndarray
) -> tuple[float, float, float]:
    """Compute precision, recall and F1 for the positive class, treating 0/0 as 0."""
    true_pos = (labels * predictions).sum()
    predicted_pos = predictions.sum()
    actual_pos = labels.sum()
    return (
        true_pos / max(predicted_pos, 1),
        true_pos / max(actual_pos, 1),
        2 * true_pos / max(predicted_pos + actual_pos, 1),
    )


def assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    return np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the centroids of the non-empty clusters in ascending label order."""
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def run_lloyd_iterations(
    points: np.ndarray, labels: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run k-means from the given cluster labels and return the final labels."""
    centroids = np.zeros((labels.max() + 1, points.shape[1]))
    for _ in range(max_iterations):
        centroids[np.unique(labels)] = cluster_means(points, labels)
        labels, previous_labels = assign_clusters(points, centroids), labels
        if np.array_equal(labels, previous_labels):
            break
    return labels


def clustering_cost(points: np.ndarray, labels: np.ndarray) -> float:
    """Compute the within-cluster sum of squared distances."""
    clusters = [points[labels == label] for label in np.unique(labels)]
    return sum(np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters)


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across ten converged k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < k:
            sq_distances = (
                np.square(points[:, None] - centroids).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        costs.append(
            clustering_cost(
                points,
                run_lloyd_iterations(points, assign_clusters(points, centroids), 300),
            )
        )
    return min(costs)
