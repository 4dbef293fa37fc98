"""Logistic regression on a table of counts that Spark has aggregated to a bounded number of rows."""

from __future__ import annotations

import numpy as np

RIDGE = 0.1
TOLERANCE = 1e-10


def fit_logistic(
    features: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit with the damped Newton method and return the weights and L2-regularised loss.

    Counts may be fractional to represent soft labels.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = positives @ np.logaddexp(0, -logits) + negatives @ np.logaddexp(
            0, logits
        )
        return float(log_loss + RIDGE * weights @ weights / 2)

    weights, totals = np.zeros(features.shape[1]), positives + negatives
    while True:
        loss = compute_loss(weights)
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (totals * probs - positives) + RIDGE * weights
        hessian = (
            features.T * totals * probs * (1 - probs)
        ) @ features + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step <= TOLERANCE * (1 + loss):
            return weights, loss
        while compute_loss(weights - step) > loss:
            step /= 2
        weights = weights - step
