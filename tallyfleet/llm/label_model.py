"""Generative label model for weak supervision, which combines noisy votes into the probability of a latent label.

Votes come from labelling functions (voters) and are conditioned on the label. Each voter may also depend on one other
voter, so correlated errors are not counted as independent evidence. Vote rates and dependencies are learnt from voter
agreement by expectation-maximisation (EM). Ground-truth labels help but are optional.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.llm.documents import Batches, Columns, map_batches
from tallyfleet.sources.folders import materialize

UNKNOWN = -1

# Prior on each voter's accuracy, applied with a pseudo-count of one vote.
_ASSUMED_ACCURACY = 0.7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def pack_votes(votes: np.ndarray) -> np.ndarray:
    """Pack each row of votes into an integer bitmask."""
    return votes.astype(np.int64) @ (1 << np.arange(votes.shape[1]))


class LabelModel:
    """Label model estimated from `moments`, the expected per-label sums of outer products of (1, vote, vote, ...).

    `sides` indicates whether each voter votes for label 1. `accuracies` holds each voter's accuracy when it votes,
    `correlations` the pairwise correlations conditioned on the label, and `parents` the voter that each depends on,
    or -1. The dependencies form the maximum spanning forest over absolute correlations of at least `min_correlation`.
    """

    def __init__(
        self, moments: np.ndarray, sides: Sequence[bool], min_correlation: float
    ):
        self.moments = moments
        self.sides = list(sides)
        self.min_correlation = min_correlation
        sizes = moments[:, :1, 0]
        counts = moments[:, 0, 1:]
        joint = moments[:, 1:, 1:]
        is_correct = np.array(sides, bool) == np.array([[False], [True]])
        smoothed = counts + np.where(
            is_correct, _ASSUMED_ACCURACY, 1 - _ASSUMED_ACCURACY
        )
        self.prior = float((sizes[1, 0] + 1) / (sizes.sum() + 2))
        self.accuracies = (smoothed * is_correct).sum(axis=0) / smoothed.sum(axis=0)

        scatter = (
            joint
            - counts[:, :, None]
            * counts[:, None, :]
            / np.maximum(sizes, 1e-9)[:, :, None]
        ).sum(axis=0)
        scale = np.sqrt(np.diag(scatter) + 1)
        self.correlations = scatter / np.outer(scale, scale)
        self.parents = _max_spanning_forest(np.abs(self.correlations), min_correlation)

        # Index 0 of the moments is the constant 1, so it acts as the parent of voters that have none.
        n_both = moments[:, self.parents + 1, np.arange(len(sides)) + 1]
        n_parent = moments[:, 0, self.parents + 1]
        base = smoothed / (sizes + 2)
        rates = np.stack(
            [
                (counts - n_both + base) / (sizes - n_parent + 1),
                (n_both + base) / (n_parent + 1),
            ],
            axis=1,
        )
        rates = rates.clip(1e-12, 1 - 1e-12)
        self._evidence = np.stack(
            [np.log1p(-rates[1]) - np.log1p(-rates[0]), np.log(rates[1] / rates[0])]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        padded = np.column_stack([np.ones(len(votes), np.intp), votes])
        log_ratios = self._evidence[
            padded[:, 1:], padded[:, self.parents + 1], np.arange(votes.shape[1])
        ]
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_ratios.sum(axis=1))


def fit_label_model(
    votes_df: DataFrame,
    sides: Sequence[bool],
    min_correlation: float = 0.2,
    unknown_worth: float = 1000,
    tolerance: float = 2e-3,
    max_iter: int = 50,
) -> LabelModel:
    """Fit the model to all (ballot, label) rows, where ballot is a vote bitmask and label is 0, 1 or UNKNOWN.

    If any rows are labelled, the total weight of unlabelled rows is capped at `unknown_worth` labelled rows. No model
    fits the voters exactly, so at full weight the unlabelled majority would bias the latent label towards other sources
    of voter agreement.

    Identical rows are aggregated into counts first. Each EM iteration sums over those counts on the executors and
    collects two small matrices. Fitting stops when every accuracy changes by less than `tolerance`, or after `max_iter`
    iterations. Empty input gives the prior accuracies.
    """
    counts_df = materialize(votes_df.groupBy("ballot", "label").count())
    n_rows = dict(counts_df.groupBy(F.col("label") == UNKNOWN).sum("count").collect())
    if len(n_rows) == 2:
        weight = F.when(
            F.col("label") == UNKNOWN, min(unknown_worth / n_rows[True], 1.0)
        ).otherwise(1.0)
        counts_df = counts_df.withColumn("count", F.col("count") * weight)
    posterior = partial(_initial_posterior, np.array(sides, bool))
    prev_accuracies = np.inf
    for _ in range(max(max_iter, 1)):
        model = LabelModel(
            _expected_moments(counts_df, len(sides), posterior), sides, min_correlation
        )
        if np.all(np.abs(model.accuracies - prev_accuracies) < tolerance):
            break
        posterior = model.posterior
        prev_accuracies = model.accuracies
    return model


def _initial_posterior(sides: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """Return the starting posterior for EM, assuming label 1 is rare but likely given one positive vote."""
    return sigmoid(votes @ np.where(sides, 4.0, -1.0) - 3)


def _expected_moments(
    df: DataFrame, n_voters: int, posterior: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    def sum_moments(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            bitmask, label, count = (
                batch[name].to_numpy() for name in ("ballot", "label", "count")
            )
            votes = bitmask[:, None] >> np.arange(n_voters) & 1
            p_positive = np.where(label == UNKNOWN, posterior(votes), label)
            padded = np.column_stack([np.ones(len(votes)), votes])
            sums = np.ravel(
                [
                    padded.T * (count * prob) @ padded
                    for prob in (1 - p_positive, p_positive)
                ]
            )
            yield np.arange(len(sums)), sums

    moments = np.zeros((2, n_voters + 1, n_voters + 1))
    for cell, total in (
        map_batches(df, sum_moments, "cell long, part double")
        .groupBy("cell")
        .sum("part")
        .collect()
    ):
        moments.flat[cell] = total
    return moments


def _max_spanning_forest(weights: np.ndarray, min_weight: float) -> np.ndarray:
    """Return each vertex's parent (-1 for roots), using Prim's algorithm on edges of at least `min_weight`."""
    parents = np.full(len(weights), -1)
    best = np.zeros(len(weights))
    visited = np.zeros(len(weights), bool)
    while not visited.all():
        vertex = np.where(visited, -1, best).argmax()
        visited[vertex] = True
        improved = ~visited & (weights[vertex] > best) & (weights[vertex] >= min_weight)
        parents[improved], best[improved] = vertex, weights[vertex, improved]
    return parents
