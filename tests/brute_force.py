"""Brute-force reference implementations for tests. They share no code with the library."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairwise_diffs = scores[labels == 1, None] - scores[labels == 0]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def isotonic(labels, scores) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique scores and their isotonic regression fit, using the max-min formula."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    positives = np.bincount(inverse, labels)
    counts = np.bincount(inverse)
    fitted = np.zeros(len(unique_scores))
    for start in range(len(unique_scores)):
        means = np.cumsum(positives[start:]) / np.cumsum(counts[start:])
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return unique_scores, fitted


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    return np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))


def log_loss(labels: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, log_odds) - labels * log_odds


def design_matrix(terms, stays: pd.DataFrame) -> np.ndarray:
    """Build the design matrix, with one row per stay and one column per term."""
    columns = []
    for term in terms:
        raw = stays[term.raw_feature]
        if term.kind == "numeric":
            columns.append((raw.fillna(term.fill) - term.center) / term.scale)
        elif term.kind == "indicator":
            columns.append((raw.isna() - term.center) / term.scale)
        elif term.kind == "text":
            columns.append(raw.fillna("missing") == term.category)
        else:
            columns.append(raw.fillna(term.fill) == term.code)
    return np.array(columns, float).T


def find_leaf(trees, node: int, values: np.ndarray) -> int:
    while trees.term[node] >= 0:
        node = trees.children[
            node, 0 if values[trees.term[node]] <= trees.threshold[node] else 1
        ]
    return node


def output(model, stays: pd.DataFrame) -> np.ndarray:
    """Return the raw model output: probabilities for a forest, log-odds otherwise."""
    design = design_matrix(model.terms, stays)
    trees = model.trees
    if model.family == "linear":
        return np.array(
            [model.intercept + math.fsum(row * model.coefficients) for row in design]
        )
    roots = trees.roots
    leaf_values = np.array(
        [[trees.value[find_leaf(trees, root, row)] for root in roots] for row in design]
    )
    return (
        leaf_values.mean(axis=1)
        if model.family == "forest"
        else model.intercept + leaf_values.sum(axis=1)
    )


def probability(model, stays: pd.DataFrame) -> np.ndarray:
    values = output(model, stays)
    return values if model.family == "forest" else 1 / (1 + np.exp(-values))


def _coalition_value(
    trees, node: int, values: np.ndarray, coalition: set[int]
) -> float:
    term = trees.term[node]
    if term < 0:
        return trees.value[node]
    left, right = trees.children[node]
    if term in coalition:
        child = left if values[term] <= trees.threshold[node] else right
        return _coalition_value(trees, child, values, coalition)
    weighted = (
        trees.cover[side] * _coalition_value(trees, side, values, coalition)
        for side in (left, right)
    )
    return sum(weighted) / trees.cover[node]


def tree_shapley(model, values: np.ndarray) -> dict[str, float]:
    """Compute one stay's Shapley values per raw feature by enumerating each tree's coalitions."""
    trees = model.trees
    shap_values = dict.fromkeys((term.raw_feature for term in model.terms), 0.0)
    for tree_index, root in enumerate(trees.roots):
        players = set(trees.term[trees.tree == tree_index]) - {-1}
        for player, size in itertools.product(players, range(len(players))):
            weight = 1 / (len(players) * math.comb(len(players) - 1, size))
            weight /= len(trees.roots) if model.family == "forest" else 1
            for coalition in map(set, itertools.combinations(players - {player}, size)):
                value_with_player = _coalition_value(
                    trees, root, values, coalition | {player}
                )
                contribution = value_with_player - _coalition_value(
                    trees, root, values, coalition
                )
                shap_values[model.terms[player].raw_feature] += weight * contribution
    return shap_values
