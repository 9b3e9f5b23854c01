"""Estimate each labeller's accuracy from the votes alone, without ground-truth labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quayside.llm.labellers import BAD, GOOD

# Prior pseudo-counts of correct and incorrect votes for each labeller.
_PRIOR_RIGHT, _PRIOR_WRONG = 4.0, 1.0
_MAX_STEPS = 200
_TOLERANCE = 1e-9


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """Models labellers as conditionally independent given the true class (Dawid and Skene, 1979).

    Abstentions carry no information, so a text with no votes gets the class prior.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    """Each labeller's accuracy when it votes on a good text."""
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation on distinct ``votes`` rows, weighted by ``counts``.

        Low-quality text tends to fail in one way and pass the other checks, so initialisation does
        not use a majority vote: a text starts as bad if more than two labellers vote ``BAD``.
        """
        p_good = ((votes == BAD).sum(axis=1) <= 2).astype(float)
        for _ in range(_MAX_STEPS):
            model = cls._most_likely(votes, counts * p_good, counts * (1 - p_good))
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of ``votes``."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        return logistic(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(sensitivity / (1 - specificity))
            + (votes == BAD) @ np.log((1 - sensitivity) / specificity)
        )

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
    ) -> LabelModel:
        def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
            correct = weights @ (votes == label)
            incorrect = weights @ (votes == -label)
            return (correct + _PRIOR_RIGHT) / (
                correct + incorrect + _PRIOR_RIGHT + _PRIOR_WRONG
            )

        good_share = (n_good.sum() + 2) / (n_good.sum() + n_bad.sum() + 3)
        return cls(
            good_share, estimate_accuracy(n_good, GOOD), estimate_accuracy(n_bad, BAD)
        )
