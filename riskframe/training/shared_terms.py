"""A row encoding shared by the designs of all folds.

Folds use different fill values, centres and scales, but each term in one fold is an affine function
of at most two terms in any other: the same feature's value and its missing indicator. Coefficients
can therefore be mapped to shared terms before a scan, and the sums mapped back to each design.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from riskframe.models.terms import INDICATOR, Term
from riskframe.roles import NUMERIC
from riskframe.training.dataset import Split
from riskframe.training.newton import Hessian

_SCALED_KINDS = (NUMERIC, INDICATOR)


def _term_key(term: Term) -> Hashable:
    return (term.raw_feature, term.kind) if term.kind in _SCALED_KINDS else term


def deduplicate_terms(terms: Iterable[Term]) -> list[Term]:
    """Deduplicate terms, keeping the smallest scale so no fold loses precision to an outlier."""
    terms_by_key = {}
    for term in terms:
        existing = terms_by_key.setdefault(_term_key(term), term)
        if term.kind in _SCALED_KINDS and term.scale < existing.scale:
            terms_by_key[_term_key(term)] = term
    return list(terms_by_key.values())


def partition_splits(splits: Mapping[int, Split]) -> dict[tuple[int, ...], Split]:
    """Partition the splits' rows into disjoint subsets, keyed by the splits that contain them."""
    period = math.lcm(*(split.period for split in splits.values()))
    residues = defaultdict(list)
    masks = {key: split.holds(np.arange(period)) for key, split in splits.items()}
    for residue in range(period):
        residues[tuple(key for key in splits if masks[key][residue])].append(residue)
    return {
        keys: Split(period, tuple(group)) for keys, group in residues.items() if keys
    }


class TermMapping(NamedTuple):
    """An affine mapping from shared terms to a design's terms.

    Each design term is ``offset`` plus the two shared terms at ``places``, weighted by ``factors``.
    """

    places: np.ndarray
    factors: np.ndarray
    offset: np.ndarray
    shared_width: int

    @classmethod
    def of(cls, terms: Sequence[Term], shared: Sequence[Term]) -> TermMapping:
        index_by_key = {_term_key(term): i for i, term in enumerate(shared)}
        indices = np.array(
            [[index_by_key[_term_key(term)] for term in terms]] * 2, np.intp
        )
        factors = np.outer([1, 0], np.ones(len(terms)))
        offset = np.zeros(len(terms))
        for i, term in enumerate(terms):
            if term.kind not in _SCALED_KINDS:
                continue
            base = shared[indices[0, i]]
            indicator = index_by_key.get((term.raw_feature, INDICATOR))
            factors[0, i] = base.scale / term.scale
            offset[i] = (base.center - term.center) / term.scale
            if term.kind == NUMERIC and indicator is not None:
                fill_delta = (term.fill - base.fill) / term.scale
                indices[1, i], factors[1, i] = (
                    indicator,
                    fill_delta * shared[indicator].scale,
                )
                offset[i] += fill_delta * shared[indicator].center
        return cls(indices, factors, offset, len(shared))

    def points(self, points: np.ndarray) -> np.ndarray:
        """Map each row of intercept and coefficients to shared terms, preserving the log-odds."""
        shared = np.zeros((1 + self.shared_width, len(points)))
        shared[0] = points[:, 0] + points[:, 1:] @ self.offset
        for indices, factors in zip(self.places, self.factors):
            nonzero = np.flatnonzero(factors)
            shared[1 + indices[nonzero]] += (
                points[:, 1 + nonzero] * factors[nonzero]
            ).T
        return np.ascontiguousarray(shared.T)

    def sums(self, total: np.ndarray | float, sums: np.ndarray) -> np.ndarray:
        """Map weighted sums of shared terms to the design's terms, given the ``total`` weight."""
        return (sums[..., self.places] * self.factors).sum(
            axis=-2
        ) + total * self.offset

    def hessian(
        self, shared: Hessian, shared_coupled: np.ndarray, coupled: np.ndarray
    ) -> Hessian:
        """Map a Hessian from shared terms to the design's terms.

        The square of an uncoupled term omits the cross term between its two components.
        """
        sums = self.sums(shared.total, shared.sums)
        unshifted = self.sums(0, shared.sums)
        squares = (shared.squares[self.places] * self.factors**2).sum(axis=0)
        squares += self.offset * (unshifted + sums)
        block_indices = np.searchsorted(shared_coupled, self.places[:, coupled])
        components = list(zip(block_indices, self.factors[:, coupled]))
        offset = self.offset[coupled]
        left_product = sum(
            factors[:, None] * shared.products[idx] for idx, factors in components
        )
        products = sum(left_product[:, idx] * factors for idx, factors in components)
        products += np.outer(unshifted[coupled], offset) + np.outer(
            offset, sums[coupled]
        )
        return Hessian(shared.total, sums, squares, products)
