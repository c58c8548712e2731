"""Weak supervision by expectation-maximisation (Dawid and Skene; Raykar et al., 2010).

Each candidate's true label is latent. A logistic classifier over its kind and surface features
provides the prior, and each labeler's votes have a separate reliability (accuracy) per kind. EM
alternates between inferring posterior labels from both and refitting both to those labels.

Candidates with identical votes and features are interchangeable, so Spark aggregates them over the
whole corpus and the driver collects one row per pattern. The size of that table is bounded by the
number of labelers and features, not by the data volume.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastescope.llm.logistic import newton_step, sigmoid

# Smooth each labeler's estimate with this many pseudo-votes at this reliability.
PRIOR_VOTES = 20
PRIOR_RELIABILITY = 0.85

# Assume labelers are better than chance; otherwise swapping the labels would fit equally well.
RELIABILITY_RANGE = (0.7, 0.995)

# The classifier's L2 penalty per candidate, which keeps the prior weak at any corpus size.
PENALTY = 0.25
ITERATIONS = 50


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted label model: reliability by kind and labeler, plus kind and feature log-odds."""

    reliabilities: np.ndarray
    kind_weights: np.ndarray
    feature_weights: np.ndarray

    def probability(self, candidate: Column) -> Column:
        """Return a candidate's PII probability from its ``kind`` id, ``votes`` and ``features``."""
        vote_weights = F.lit(_log_odds(self.reliabilities).tolist())[candidate["kind"]]
        log_odds = (
            F.lit(self.kind_weights.tolist())[candidate["kind"]]
            + _dot(F.lit(self.feature_weights.tolist()), candidate["features"])
            + _dot(vote_weights, candidate["votes"])
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_classifier(
    candidates: DataFrame, n_kinds: int, n_labelers: int, n_features: int
) -> SpanClassifier:
    """Fit on ``kind``, ``votes`` (-1, 0 or 1), ``features`` and a nullable ``known`` label."""
    patterns = (
        candidates.groupBy("kind", "votes", "features", "known").count().collect()
    )
    patterns.sort(key=str)
    kinds = np.eye(n_kinds)[[row.kind for row in patterns]]
    votes = np.reshape([row.votes for row in patterns], (-1, n_labelers))
    features = np.hstack(
        [kinds, np.reshape([row.features for row in patterns], (-1, n_features))]
    )
    known_labels = np.array([row.known for row in patterns], float)
    counts = np.array([row["count"] for row in patterns], float)

    reliabilities = np.full((n_kinds, n_labelers), PRIOR_RELIABILITY)
    weights = np.zeros(n_kinds + n_features)
    penalty = PENALTY * (counts.sum() + PRIOR_VOTES)
    for _ in range(ITERATIONS):
        vote_log_odds = (kinds @ _log_odds(reliabilities) * votes).sum(axis=1)
        labels = np.where(
            np.isnan(known_labels),
            sigmoid(features @ weights + vote_log_odds),
            known_labels,
        )

        prob_correct = (votes > 0) * labels[:, None] + (votes < 0) * (
            1 - labels[:, None]
        )
        n_correct = (kinds.T * counts) @ prob_correct + PRIOR_VOTES * PRIOR_RELIABILITY
        n_votes = (kinds.T * counts) @ np.abs(votes) + PRIOR_VOTES
        reliabilities = np.clip(n_correct / n_votes, *RELIABILITY_RANGE)
        weights = newton_step(weights, features, labels, penalty, counts=counts)
    return SpanClassifier(reliabilities, weights[:n_kinds], weights[n_kinds:])


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _dot(weights: Column, values: Column) -> Column:
    terms = F.zip_with(weights, values, lambda weight, value: weight * value)
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
