"""Weak supervision from noisy labeler votes alone, following data programming (Ratner et al., 2016).

Both models are fitted on one row per distinct pattern and its count, which are sufficient statistics for the corpus.
"""

import numpy as np

# Prior on each labeler's reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20

_RELIABILITY_RANGE = (0.55, 0.99)
_L2_PENALTY = 1.0
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


def log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximisation.

    `votes` has one column per labeler: 1 for positive, -1 for negative and 0 to abstain. Labelers are assumed to
    make independent errors and to be better than chance, which also determines which class is positive.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        positive_probs = _sigmoid(votes @ log_odds(reliabilities))
        expected_correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        estimates = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimates.clip(*_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return each pattern's probability of being positive, or 0 if it is tied or has no positive vote."""
    logits = votes @ log_odds(reliabilities)
    return np.where(
        (votes > 0).any(axis=1) & ~np.isclose(logits, 0, atol=1e-3),
        _sigmoid(logits),
        0.0,
    )


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft `labels`, with L2 regularisation towards `prior`."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + _L2_PENALTY * np.sum((weights - prior) ** 2) / 2
        )

    weights = prior
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + _L2_PENALTY * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
