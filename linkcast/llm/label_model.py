"""Weak supervision: learn from labeler votes without ground-truth labels.

The functions take distinct rows with their counts. Votes and binary features have a limited number
of combinations, so the input stays small even though it covers every candidate in the corpus.
"""

import numpy as np

# Strength of the prior accuracies, as a pseudo-count of candidates.
_PRIOR_WEIGHT = 20
# Assume each labeler is better than chance but never perfect.
_ACCURACY_RANGE = (0.55, 0.99)
_TOLERANCE = 1e-7


def log_odds(accuracies: np.ndarray) -> np.ndarray:
    """Return the log-odds of each labeler's accuracy, used to weight its vote."""
    return np.log(accuracies / (1 - accuracies))


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of votes (1, -1, or 0 to abstain)."""
    return _sigmoid(votes @ log_odds(accuracies))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Uses the Dawid and Skene (1979) model, with one accuracy per labeler and balanced classes.
    """
    accuracies = prior
    while True:
        probs = posterior(votes, accuracies)[:, None]
        expected_correct = counts @ ((votes > 0) * probs + (votes < 0) * (1 - probs))
        updated = (expected_correct + _PRIOR_WEIGHT * prior) / (
            counts @ (votes != 0) + _PRIOR_WEIGHT
        )
        updated = np.clip(updated, *_ACCURACY_RANGE)
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            return updated
        accuracies = updated


def fit_classifier(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression on soft ``targets``, L2-regularised towards ``prior_weights``."""

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + ((params - prior_weights) ** 2).sum() / 2
        )

    weights = prior_weights
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + weights - prior_weights
        hessian = (features.T * counts * probs * (1 - probs)) @ features + np.eye(
            len(prior_weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
