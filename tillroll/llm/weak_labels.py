"""Weak supervision: aggregate votes from noisy labellers without ground truth labels.

Each labeller votes good, votes bad or abstains, and has an unknown accuracy when it votes.
Expectation-maximisation estimates the accuracies from how often the labellers agree where they
overlap (the Dawid-Skene model, 1979, with one accuracy parameter per labeller).
"""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior on each labeller's accuracy, equivalent to 8 correct votes out of 10.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good rows and the estimated accuracy of each labeller."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iter: int = 500
    ) -> "LabelModel":
        """Fit the model to a vote matrix, weighting each row by its frequency in ``counts``."""
        model = cls(0.5, np.full(votes.shape[1], _PRIOR_ACCURACY))
        total_votes = counts @ (votes != ABSTAIN) + _PRIOR_VOTES
        for _ in range(max_iter):
            expected_good = counts * model.posterior(votes)
            expected_correct = expected_good @ (votes == GOOD) + (
                counts - expected_good
            ) @ (votes == BAD)
            accuracies = (
                expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY
            ) / total_votes
            max_delta = np.abs(accuracies - model.accuracies).max()
            model = cls((expected_good.sum() + 1) / (counts.sum() + 2), accuracies)
            if max_delta < 1e-9:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each row is good, given its votes."""
        return logistic(_log_odds(self.good_share) + votes @ _log_odds(self.accuracies))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
