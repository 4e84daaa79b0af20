"""Aggregate the votes of noisy rules without ground truth, following Dawid and Skene (1979).

Rule errors are assumed to be independent, so agreement rates give each rule's accuracy on good
and bad rows. Fitting needs only the counts of distinct vote patterns, and the number of patterns
is bounded by the rule count rather than the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

BAD, ABSTAIN, GOOD = -1, 0, 1

# Limits the patterns collected to the driver to 3**12, about half a million.
MAX_RULES = 12

# Priors for the two classes (bad, good) and for the three votes given each class.
# A rule checks for a single defect, so most bad rows pass it.
CLASS_PRIORS = np.array([0.2, 0.8])
VOTE_PRIORS = np.array([[0.3, 0.2, 0.5], [0.001, 0.199, 0.8]])

# Prior strength as a fraction of the row count, and its minimum pseudo-count.
ASSUMED_WEIGHT, MIN_ASSUMED_ROWS = 0.1, 100


def vote(is_bad: Column, is_good: Column) -> Column:
    """Return a rule's vote, abstaining when both conditions are false or null."""
    return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN).cast("tinyint")


@dataclass(frozen=True)
class LabelModel:
    """Class probabilities and class-conditional vote probabilities.

    Indexed as ``shares[class]`` and ``chances[class, rule, vote + 1]``, where class 1 is good.
    """

    shares: np.ndarray
    chances: np.ndarray

    def accuracies(self) -> np.ndarray:
        """Return each rule's accuracy, excluding abstentions."""
        joint = self.shares[:, None, None] * self.chances
        return (joint[0, :, BAD + 1] + joint[1, :, GOOD + 1]) / joint[:, :, ::2].sum(
            axis=(0, 2)
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a row is good, given its array of votes."""
        log_odds = lit(float(np.log(self.shares[1] / self.shares[0])))
        for rule, weights in enumerate(
            np.log(self.chances[1] / self.chances[0]).tolist()
        ):
            log_odds += lit(weights)[votes[rule] + 1]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(df: DataFrame, votes: Column, n_rules: int) -> LabelModel:
    """Fit the model on all rows of ``df`` using expectation-maximisation."""
    if n_rules > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    pattern_counts = sorted(df.groupBy(votes).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts], dtype=int).reshape(
        -1, n_rules
    )
    one_hot = np.eye(3)[patterns + 1].reshape(-1, n_rules * 3)
    counts = np.array([count for _, count in pattern_counts], dtype=float)

    class_probs = CLASS_PRIORS
    vote_probs = np.repeat(VOTE_PRIORS[:, None], n_rules, axis=1)
    prior_strength = max(MIN_ASSUMED_ROWS, ASSUMED_WEIGHT * counts.sum())
    pseudo_counts = prior_strength * class_probs[:, None, None] * vote_probs
    for _ in range(1000):
        joint = class_probs * np.exp(one_hot @ np.log(vote_probs).reshape(2, -1).T)
        expected_counts = counts[:, None] * joint / joint.sum(axis=1, keepdims=True)
        vote_counts = pseudo_counts + (expected_counts.T @ one_hot).reshape(
            vote_probs.shape
        )
        class_counts = vote_counts[:, 0].sum(axis=1)
        class_probs = class_counts / class_counts.sum()
        prev_vote_probs = vote_probs
        vote_probs = vote_counts / class_counts[:, None, None]
        if np.allclose(vote_probs, prev_vote_probs, rtol=1e-9, atol=0):
            break
    return LabelModel(class_probs, vote_probs)
