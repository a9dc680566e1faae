"""Label model that estimates labeller accuracy without ground truth (Dawid and Skene, 1979)."""

from typing import NamedTuple

import numpy as np

from loadproof.llm.arrays import sigmoid

BAD, ABSTAIN, GOOD = -1, 0, 1

# Prior pseudo-counts of each labeller's correct and incorrect votes per class. They break the symmetry between
# the two classes and stabilise the estimates when a corpus has few or no bad items.
_PRIOR_RIGHT = np.array([[1.0], [49.0]])
_PRIOR_WRONG = np.array([[1.0], [1.0]])


class LabelModel(NamedTuple):
    """The prior probability of a good item, and each labeller's per-class accuracy excluding abstentions."""

    good_share: float
    accuracy_on_bad: np.ndarray
    accuracy_on_good: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the item is good for each row of votes. Abstentions are ignored."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            - (votes == BAD) @ bad_vote_weights
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 200
) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote patterns, weighted by their item ``counts``."""
    prob_good = 0.25 ** (votes == BAD).sum(axis=1)
    for _ in range(max_iterations):
        class_counts = np.stack([1 - prob_good, prob_good]) * counts
        correct_counts = (
            np.stack(
                [class_counts[0] @ (votes == BAD), class_counts[1] @ (votes == GOOD)]
            )
            + _PRIOR_RIGHT
        )
        accuracies = correct_counts / (
            class_counts @ (votes != ABSTAIN) + _PRIOR_RIGHT + _PRIOR_WRONG
        )
        model = LabelModel(
            (class_counts[1].sum() + 4) / (counts.sum() + 5), *accuracies
        )
        prev_prob_good = prob_good
        prob_good = model.posterior(votes)
        if np.abs(prob_good - prev_prob_good).max(initial=0) < 1e-6:
            break
    return model
