"""Estimate labeler reliability without ground truth by expectation-maximisation (after Dawid and Skene, 1979).

Each labeler either votes for its class or abstains. Votes are conditionally independent given the latent
label, so the number of candidates per vote pattern is a sufficient statistic for a corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Prior estimates, and their weight as a pseudo-count of candidates.
PRIOR_SHARE = 0.3
PRIOR_COVERAGE = 0.6
PRIOR_ERROR = 0.03
PRIOR_WEIGHT = 10.0
# Without these bounds, the two latent classes could drift from "true" and "false" to an arbitrary split.
LEAST_COVERAGE, LARGEST_ERROR = 0.25, 0.1
TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior (``share``) and each labeler's vote rates when its class is correct and incorrect."""

    is_for: np.ndarray
    share: float
    coverage: np.ndarray
    error: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a candidate is true for each row of votes, or 0 if it has no positive vote."""

        def likelihood(is_true: bool) -> np.ndarray:
            rates = np.where(self.is_for == is_true, self.coverage, self.error)
            return np.where(votes, rates, 1 - rates).prod(axis=1)

        joint_true = self.share * likelihood(True) * votes[:, self.is_for].any(axis=1)
        return joint_true / (joint_true + (1 - self.share) * likelihood(False))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, is_for: np.ndarray
) -> LabelModel:
    """Fit the maximum a posteriori model to a boolean matrix of vote patterns and their counts."""

    def estimate_rates(weights: np.ndarray, prior: float) -> np.ndarray:
        return ((weights * votes).sum(axis=0) + PRIOR_WEIGHT * prior) / (
            weights.sum(axis=0) + PRIOR_WEIGHT
        )

    model = LabelModel(
        is_for,
        PRIOR_SHARE,
        np.full(len(is_for), PRIOR_COVERAGE),
        np.full(len(is_for), PRIOR_ERROR),
    )
    while True:
        prev_posterior = model.posterior(votes)
        positives = (counts * prev_posterior)[:, None]
        negatives = (counts * (1 - prev_posterior))[:, None]
        model = LabelModel(
            is_for,
            share=(positives.sum() + PRIOR_WEIGHT * PRIOR_SHARE)
            / (counts.sum() + PRIOR_WEIGHT),
            coverage=np.maximum(
                estimate_rates(np.where(is_for, positives, negatives), PRIOR_COVERAGE),
                LEAST_COVERAGE,
            ),
            error=np.minimum(
                estimate_rates(np.where(is_for, negatives, positives), PRIOR_ERROR),
                LARGEST_ERROR,
            ),
        )
        if np.abs(model.posterior(votes) - prev_posterior).max(initial=0) <= TOLERANCE:
            return model
