"""Weak supervision: fit models to the votes of weak labelers, without manually labeled data.

Spark aggregates a corpus into candidate counts per pattern of votes and features. The functions
here fit models to that table, whose size is independent of the corpus size.
"""

from __future__ import annotations

import numpy as np

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
# Labelers are assumed to be better than chance but never perfect.
_RELIABILITY_RANGE = (0.55, 0.99)
# Probability that a candidate is positive when all labelers abstain.
BACKGROUND_RATE = 0.2
_TOLERANCE, _MOST_STEPS = 1e-9, 2000


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def estimate_reliabilities(
    votes: np.ndarray, known_labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's probability of being positive.

    ``votes`` has one row of -1, 0 and 1 per pattern, and ``counts`` holds each pattern's frequency.
    ``known_labels`` holds its true label, or NaN if unknown. Expectation-maximisation alternates
    between inferring labels from reliability-weighted votes and scoring the labelers against them.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MOST_STEPS):
        posteriors = _sigmoid(votes @ log_odds(reliabilities))
        inferred_labels = np.where(votes.any(axis=1), posteriors, BACKGROUND_RATE)
        labels = np.where(np.isnan(known_labels), inferred_labels, known_labels)
        correct_votes = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (
            votes < 0
        )
        accuracy = (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = accuracy.clip(*_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities, labels


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft ``labels``, L2-regularized towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        log_loss = counts @ (np.logaddexp(0, margins) - labels * margins)
        return log_loss + ((weights - prior) ** 2).sum() / 2

    weights = prior
    for _ in range(_MOST_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + weights - prior
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
