"""A weak supervision label model that estimates each labeler's accuracy without ground truth labels.

A labeler votes ``YES`` or ``NO`` on an item, or abstains. Votes are assumed conditionally independent given the latent
label (Dawid and Skene, 1979), and expectation-maximisation alternates between the item posteriors and the labelers'
vote rates. Items with identical votes are interchangeable, so Spark counts the vote patterns over the whole corpus
and the model is fitted on one row per pattern: at most ``3 ** n_labelers`` rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

NO, ABSTAIN, YES = -1, 0, 1

# A labeler's prior probabilities of (no, abstain, yes): first for negative items, then for positive items.
LabelerPrior = tuple[tuple[float, float, float], tuple[float, float, float]]

# The prior's weight is a fraction of the item count plus a fixed pseudocount, so each class keeps its meaning even
# when the corpus contains only the other class, regardless of corpus size.
PRIOR_SHARE = 0.005
PRIOR_PSEUDOCOUNT = 4.0

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


class LabelModel(NamedTuple):
    """The positive class ``prior`` and the conditional vote probabilities, as ``rates[label, labeler, vote + 1]``."""

    prior: float
    rates: np.ndarray

    def accuracies(self) -> np.ndarray:
        """Return each labeler's estimated accuracy, excluding abstentions."""
        joint_neg = (1 - self.prior) * self.rates[0]
        joint_pos = self.prior * self.rates[1]
        correct = joint_pos[:, YES + 1] + joint_neg[:, NO + 1]
        incorrect = joint_pos[:, NO + 1] + joint_neg[:, YES + 1]
        return correct / (correct + incorrect)

    def evidence(self) -> np.ndarray:
        """Return log-odds weights by ``[labeler, vote + 1]``, clipped so a vote never favours the opposite label."""
        log_ratios = np.log(self.rates[1] / self.rates[0])
        return np.clip(log_ratios, [-np.inf, 0, 0], [0, 0, np.inf])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each item is positive, given one row of votes per item."""
        labeler_indices = np.arange(votes.shape[1])
        return sigmoid(
            self.prior_log_odds()
            + self.evidence()[labeler_indices, votes + 1].sum(axis=1)
        )

    def posterior_column(self, votes: Column) -> Column:
        """Compute ``posterior`` for an array column of votes."""
        terms = (
            lit(weights)[votes[index] + 1]
            for index, weights in enumerate(self.evidence().tolist())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds()))))

    def prior_log_odds(self) -> float:
        """Return the log odds of an item on which all labelers abstain."""
        return float(np.log(self.prior / (1 - self.prior)))


def fit_label_model(
    pattern_counts: Sequence[tuple[Sequence[int], int]],
    labeler_priors: Sequence[LabelerPrior],
) -> LabelModel:
    """Fit the model to (vote pattern, item count) pairs. With no data, each labeler keeps its prior rates."""
    pattern_counts = sorted(pattern_counts)
    votes = np.array([pattern for pattern, _ in pattern_counts], np.int64).reshape(
        -1, len(labeler_priors)
    )
    counts = np.array([count for _, count in pattern_counts], np.float64)
    one_hot_votes = np.eye(3)[votes + 1]

    prior_rates = np.stack(labeler_priors, axis=1)
    prior_weight = PRIOR_PSEUDOCOUNT + PRIOR_SHARE * counts.sum()

    model = LabelModel(0.5, prior_rates)
    for _ in range(_MAX_ITERATIONS):
        posteriors = model.posterior(votes)
        expected_counts = counts * np.stack([1 - posteriors, posteriors])
        class_totals = expected_counts.sum(axis=1) + prior_weight
        rates = (
            np.einsum("tp,plv->tlv", expected_counts, one_hot_votes)
            + prior_weight * prior_rates
        ) / class_totals[:, None, None]
        previous_model = model
        model = LabelModel(float(class_totals[1] / class_totals.sum()), rates)
        if np.abs(rates - previous_model.rates).max() < _TOLERANCE:
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
