"""Logistic regression on a small dense matrix, for models fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-4, differences: np.ndarray | None = None,
        penalty: float = 0.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of least log loss, both classes counting alike.

    ``differences`` holds changes of features that should not change the score:
    ``penalty`` times the mean square of what they add to it joins the loss.
    """
    weights, intercept = np.zeros(features.shape[1], dtype=features.dtype), 0.0
    if len(labels) == 0 or labels.min() == labels.max():
        return weights, 4.0 * (1.0 if len(labels) and labels.max() else -1.0)
    share = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum()).astype(features.dtype)
    moments = np.zeros((2, len(weights) + 1))
    for step in range(1, steps + 1):
        error = (share * (sigmoid(features @ weights + intercept) - labels)).astype(features.dtype)
        slope = features.T @ error + ridge * weights
        if differences is not None and len(differences):
            slope = slope + 2 * penalty / len(differences) * (differences.T @ (differences @ weights))
        slope = np.append(slope, error.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.999 * moments[1] + 0.001 * slope ** 2
        move = 0.1 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.999 ** step)) + 1e-8)
        weights, intercept = (weights - move[:-1]).astype(features.dtype), intercept - move[-1]
    return weights, float(intercept)
