"""A generative label model for noisy, correlated voters with a latent binary label.

Given the label, each vote depends on at most one other vote. These dependencies form a Chow-Liu
forest, chosen by conditional mutual information, so that correlated voters are not double-counted.
Structure, rates and the unknown labels are estimated jointly by expectation maximisation, using
only the document count for each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SMOOTHING = 0.1
MAX_STEPS = 100
TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``rates[voter, label, parent's vote]`` is the probability of a positive vote. Root voters have
    parent -1. ``accuracies`` holds each voter's precision, P(label = 1 | vote = 1), and
    ``correlations`` holds the within-class correlations between voters.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(label = 1) for each row of a binary matrix with one column per voter."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for voter, (parent, rates) in enumerate(zip(self.parents, self.rates)):
            log_ratios = np.log([(1 - rates[1]) / (1 - rates[0]), rates[1] / rates[0]])
            log_odds += log_ratios[votes[:, voter], votes[:, parent]]
        return sigmoid(log_odds)


def _pair_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``counts[a, b, i, j]``, the smoothed weight of rows where i votes a and j votes b."""
    both = votes.T @ (votes * weights[:, None])
    first_only = np.diag(both)[:, None] - both
    second_only = np.diag(both) - both
    neither = weights.sum() - both - first_only - second_only
    return np.array([[neither, second_only], [first_only, both]]).clip(0) + SMOOTHING


def _maximum_spanning_forest(gains: np.ndarray, penalty: float) -> np.ndarray:
    """Return parents in the maximum spanning tree, keeping edges with gain above ``penalty``."""
    parents = np.full(len(gains), -1)
    best_gains = np.full(len(gains), penalty)
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        voter = np.where(unvisited, best_gains, -np.inf).argmax()
        unvisited[voter] = False
        improved = unvisited & (gains[voter] > best_gains)
        parents[improved], best_gains[improved] = voter, gains[voter, improved]
    return parents


def _run_m_step(
    votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray
) -> LabelModel:
    joint = np.array(
        [_pair_counts(votes, counts * prob) for prob in (1 - posterior, posterior)]
    )
    totals = joint.sum(axis=(1, 2), keepdims=True)
    marginal_i = joint.sum(axis=2, keepdims=True)
    marginal_j = joint.sum(axis=1, keepdims=True)
    expected = marginal_i * marginal_j / totals
    gains = (joint * np.log(joint / expected)).sum(axis=(0, 1, 2))
    parents = _maximum_spanning_forest(gains, penalty=np.log(counts.sum() + 2))

    voters = np.arange(votes.shape[1])
    positive_counts = marginal_i[:, 1, 0, voters, voters].T
    conditional_rates = (joint / marginal_j)[:, 1][:, :, voters, parents].transpose(
        2, 0, 1
    )
    root_rates = (positive_counts / totals[:, 0, 0, voters, voters].T)[:, :, None]
    covariances = (joint - expected)[:, 1, 1].sum(axis=0)
    std_devs = np.sqrt(np.diag(expected[:, 1, 0].sum(axis=0)))
    return LabelModel(
        prior=(counts @ posterior + SMOOTHING) / (counts.sum() + 2 * SMOOTHING),
        parents=parents,
        rates=np.where(parents[:, None, None] >= 0, conditional_rates, root_rates),
        accuracies=positive_counts[:, 1] / positive_counts.sum(axis=1),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit to distinct rows of ``votes``, weighted by ``counts``; unknown ``labels`` are NaN.

    Known labels determine which class is positive. If there are none, the initialisation does:
    rows with more positive votes start with a higher probability of label 1.
    """
    unlabelled = np.isnan(labels)
    posterior = np.where(unlabelled, 1 - 0.99 * 0.3 ** votes.sum(axis=1), labels)
    for _ in range(MAX_STEPS):
        model = _run_m_step(votes, counts, posterior)
        previous = posterior
        posterior = np.where(unlabelled, model.posterior(votes), labels)
        if np.abs(posterior - previous).max(initial=0) < TOLERANCE:
            break
    return model
