"""A fitted model together with its preprocessing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from riskframe.models.design import CHUNK_CELLS, DesignMatrix, Encoder
from riskframe.models.terms import Term, get_features_from_terms
from riskframe.models.trees import StoredTrees, Trees
from riskframe.roles import Features, ColumnRoles

LINEAR = "linear"
FOREST = "forest"
BOOSTED = "boosted"

# Use large chunks: a task that needs all tree groups of a large forest rereads them per chunk.
STORED_CHUNK_CELLS = 12_000_000


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


@dataclass(frozen=True, eq=False)
class Model:
    """Everything needed to score a raw stay, with no dependency on the training data.

    A model's *output* is its raw additive score: log-odds for linear and boosted models, and the
    probability itself for a forest.

    Deep forests are the only models whose size grows with the data. Their trees remain in storage,
    where executors write and read them.
    """

    name: str
    family: str
    terms: tuple[Term, ...]
    intercept: float = 0.0
    coefficients: np.ndarray | None = None
    trees: Trees | StoredTrees | None = None

    def __post_init__(self) -> None:
        if self.family not in (LINEAR, FOREST, BOOSTED):
            raise ValueError(f"Unknown model family: {self.family}")

    def encoder(self, features: Features) -> Encoder:
        """Return an encoder that computes term values from batches packed for ``features``."""
        return Encoder(
            self.terms, features, STORED_CHUNK_CELLS if self.is_divided else CHUNK_CELLS
        )

    @property
    def is_stored(self) -> bool:
        return isinstance(self.trees, StoredTrees)

    @property
    def is_divided(self) -> bool:
        """Whether the model is a forest stored as multiple tree groups."""
        return self.is_stored and len(self.trees.parts) > 1

    def parts(self) -> list[Model]:
        """Split into submodels that each fit in a task and whose outputs sum to this model's."""
        if not self.is_divided:
            return [self]
        return [
            replace(self, trees=replace(self.trees, parts=(p,)))
            for p in self.trees.parts
        ]

    @property
    def node_count(self) -> int:
        return self.trees.node_count if self.trees else 0

    @cached_property
    def features(self) -> Features:
        return get_features_from_terms(self.terms)

    def leaks(self, roles: ColumnRoles) -> bool:
        """Return whether the model reads the outcome, an identifier or an existing risk score."""
        return not set(roles.never_features).isdisjoint(self.features.names)

    @cached_property
    def feature_of_term(self) -> np.ndarray:
        """The index in ``features`` of each term's raw feature."""
        feature_indices = {name: i for i, name in enumerate(self.features.names)}
        return np.array(
            [feature_indices[term.raw_feature] for term in self.terms], np.intp
        )

    @property
    def used_features(self) -> np.ndarray:
        """The indices of features that have a non-zero coefficient or are used in a split."""
        if self.family == LINEAR:
            return np.unique(self.feature_of_term[self.coefficients != 0])
        return np.unique(self.feature_of_term[self.trees.split_terms])

    @property
    def leaf_weight(self) -> float:
        """The weight of a single tree's leaf value in the output."""
        return 1 / self.trees.count if self.family == FOREST else 1.0

    def from_leaves(self, leaf_sums: np.ndarray) -> np.ndarray:
        """Convert summed leaf values to a tree model's output."""
        return (
            leaf_sums / self.trees.count
            if self.family == FOREST
            else self.intercept + leaf_sums
        )

    def output(self, design: DesignMatrix) -> np.ndarray:
        """Compute each stay's output. Summation order is fixed, so identical stays tie exactly."""
        if self.family != LINEAR:
            return self.from_leaves(
                sum(trees.total(design) for trees in self.trees.groups())
            )
        contributions = (
            contribution for _, contribution in design.parts(self.coefficients)
        )
        return self.intercept + sum(contributions, np.zeros(design.stays))

    def contributions(self, design: DesignMatrix) -> np.ndarray:
        """Return a linear model's log-odds as one row per raw feature, excluding the intercept."""
        by_feature = np.zeros((len(self.features.names), design.stays))
        for term, contribution in design.parts(self.coefficients):
            by_feature[self.feature_of_term[term]] += contribution
        return by_feature

    def to_probability(self, output: np.ndarray) -> np.ndarray:
        return output.clip(0, 1) if self.family == FOREST else sigmoid(output)

    def probability(self, design: DesignMatrix) -> np.ndarray:
        return self.to_probability(self.output(design))


def shared_features(models: Sequence[Model]) -> Features:
    """Return the union of raw columns needed to evaluate all ``models`` in a single task."""
    return get_features_from_terms([term for model in models for term in model.terms])
