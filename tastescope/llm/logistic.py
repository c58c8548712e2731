"""Logistic regression for small in-memory feature matrices."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def newton_step(
    weights: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    prior: np.ndarray | float = 0.0,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the weights after one Newton step, with an L2 penalty centred on ``prior``.

    ``labels`` may be soft labels between 0 and 1.
    """
    probs = sigmoid(features @ weights)
    gradient = features.T @ (counts * (labels - probs)) - penalty * (weights - prior)
    hessian = (features.T * counts * probs * (1 - probs)) @ features
    return weights + np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
