"""Sparse design matrix of a model's term values for a batch of stays.

A text or code column activates at most one of its terms per stay, so it is stored as a single row
of term indices regardless of cardinality. Products with coefficients gather by those indices, and
sums over stays aggregate by them. Time and memory scale with the number of raw columns, not terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.functions.batches import (
    Batch,
    EncodedBatch,
    get_feature_indices,
    code_key,
    group_by_key,
)
from riskframe.models.terms import INDICATOR, Term
from riskframe.roles import CODE, NUMERIC, TEXT, Features

CHUNK_CELLS = 1_500_000
# Above this fraction of stays, multiplying by a category's one-hot row is faster than indexing.
COMMON_SHARE = 0.08

# Maps term indices and the indices of the requesting tree traversals to term values.
Reader = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DesignMatrix:
    """A logical matrix with one row per term and one column per stay.

    ``cells`` starts with a row of values for each of ``scaled_terms``. Each remaining row holds the
    index of the active one-hot term, or ``width`` if there is none. ``line`` maps each term to its
    row in ``cells``.
    """

    cells: np.ndarray
    scaled_terms: np.ndarray
    line: np.ndarray

    @property
    def width(self) -> int:
        return len(self.line)

    @property
    def stays(self) -> int:
        return self.cells.shape[1]

    @property
    def scaled(self) -> np.ndarray:
        return self.cells[: len(self.scaled_terms)]

    @cached_property
    def hot(self) -> np.ndarray:
        return self.cells[len(self.scaled_terms) :].astype(np.intp)

    def __getitem__(self, term: int) -> np.ndarray:
        row = self.cells[self.line[term]]
        return (
            row
            if self.line[term] < len(self.scaled_terms)
            else (row == term).astype(float)
        )

    def beside(self, other: DesignMatrix) -> DesignMatrix:
        """Concatenate this matrix and ``other`` along the stay axis."""
        return replace(self, cells=np.hstack([self.cells, other.cells]))

    def forced(self, terms: np.ndarray) -> Callable[[np.ndarray], DesignMatrix]:
        """Return a function that sets one feature's ``terms`` to the same values for every stay.

        All calls to the function reuse a single copy of the matrix.
        """
        cells = self.cells.copy()
        row_indices = self.line[terms]
        is_onehot = row_indices >= len(self.scaled_terms)

        def override_terms(values: np.ndarray) -> DesignMatrix:
            cells[row_indices] = np.where(is_onehot, self.width, values)[:, None]
            cells[row_indices[is_onehot & (values == 1)]] = terms[
                is_onehot & (values == 1), None
            ]
            return replace(self, cells=cells)

        return override_terms

    def reader(self, stay_indices: np.ndarray) -> Reader:
        """Return a reader in which tree traversal ``i`` reads column ``stay_indices[i]``."""
        row_offsets = self.line * self.stays
        onehot_offset = self.scaled.size

        def read(terms: np.ndarray, traversal_indices: np.ndarray) -> np.ndarray:
            offsets = row_offsets.take(terms) + stay_indices.take(traversal_indices)
            values, (onehot_indices,) = (
                self.cells.take(offsets),
                (offsets >= onehot_offset).nonzero(),
            )
            if len(onehot_indices):
                values[onehot_indices] = values.take(onehot_indices) == terms.take(
                    onehot_indices
                )
            return values

        return read

    def parts(self, coefficients: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a representative term and log-odds contribution per row a linear model uses."""
        used_terms = np.flatnonzero(coefficients)
        padded = np.append(coefficients, 0)
        row_indices, first_indices = np.unique(self.line[used_terms], return_index=True)
        for row_idx, term in zip(
            row_indices.tolist(), used_terms[first_indices].tolist()
        ):
            if row_idx < len(self.scaled_terms):
                yield term, coefficients[term] * self.cells[row_idx]
            else:
                yield term, padded.take(self.hot[row_idx - len(self.scaled_terms)])

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the dot product of each row of ``coefficients`` with each stay's term values."""
        totals = coefficients.take(self.scaled_terms, axis=1) @ self.scaled
        for total, coefficient_row in zip(totals, coefficients):
            total += np.append(coefficient_row, 0).take(self.hot).sum(axis=0)
        return totals

    def sums(self, weights: np.ndarray, squared: bool = False) -> np.ndarray:
        """Return each term's weighted sum, or sum of squares, for each row of ``weights``."""
        sums = np.empty((len(weights), self.width + 1))
        for row, weight_row in zip(sums, weights):
            row[:] = np.bincount(
                self.hot.ravel(), np.tile(weight_row, len(self.hot)), len(row)
            )
        sums[:, self.scaled_terms] = (
            weights @ (self.scaled**2 if squared else self.scaled).T
        )
        return sums[:, :-1]

    def _places_in(self, terms: np.ndarray) -> np.ndarray:
        """Map each term to its index in ``terms``, using ``len(terms)`` for any other or none."""
        positions = np.full(self.width + 1, len(terms))
        positions[terms] = np.arange(len(terms))
        return positions

    def products(
        self, weights: np.ndarray, terms: np.ndarray, cutoff: float = 1.0
    ) -> np.ndarray:
        """Compute the weighted Gram matrix for a bounded number of distinct ``terms``.

        Categories covering at most the fraction ``cutoff`` of stays are not densified: their
        products with the scaled terms use only the matching stays. The product of two categories is
        a weighted co-occurrence count. Weights must be non-negative.
        """
        positions = self._places_in(terms)
        size = len(terms) + 1
        sqrt_weights = np.sqrt(weights)
        selected = np.flatnonzero(positions[self.scaled_terms] < len(terms))
        scaled_pos = positions[self.scaled_terms[selected]]
        onehot_pos = positions.take(self.hot)
        weighted_values = np.ascontiguousarray(self.scaled[selected].T)
        weighted_values *= sqrt_weights[:, None]
        gram = np.zeros((size, size))
        scaled_products = np.zeros((size, len(scaled_pos)))
        stay_indices = np.tile(np.arange(self.stays), len(onehot_pos))
        for row in onehot_pos:
            np.add.at(
                gram.ravel(),
                (row * size + onehot_pos).ravel(),
                weights.take(stay_indices),
            )
        groups = group_by_key(
            onehot_pos.ravel().astype(np.min_scalar_type(size)), stay_indices
        )
        groups.pop(len(terms), None)
        frequent = [
            category
            for category, idx in groups.items()
            if len(idx) > cutoff * self.stays
        ]
        weighted_onehot = np.zeros((len(frequent), self.stays))
        for row, idx in zip(weighted_onehot, map(groups.pop, frequent)):
            row[idx] = sqrt_weights.take(idx)
        scaled_products[frequent] = weighted_onehot @ weighted_values
        for category, idx in groups.items():
            scaled_products[category] = sqrt_weights.take(idx) @ weighted_values.take(
                idx, axis=0
            )
        scaled_products[scaled_pos] = weighted_values.T @ weighted_values
        gram[:, scaled_pos], gram[scaled_pos] = scaled_products, scaled_products.T
        return gram[:-1, :-1]

    def stand_ins(self) -> np.ndarray:
        """Map each term to itself, or to an earlier scaled term with identical values."""
        canonical_terms = np.arange(self.width)
        term_by_total = {}
        for term, total in zip(
            self.scaled_terms.tolist(), self.scaled.sum(axis=1).tolist()
        ):
            candidate = term_by_total.setdefault(total, term)
            if candidate != term and np.array_equal(self[candidate], self[term]):
                canonical_terms[term] = candidate
        return canonical_terms

    def regrouped_products(self, weights: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Compute :meth:`products` more cheaply, but with a different summation order.

        Duplicate rows, such as missing-value indicators of values measured together, are multiplied
        only once.
        """
        unique_terms, inverse = np.unique(self.stand_ins()[terms], return_inverse=True)
        gram = self.products(weights, unique_terms, COMMON_SHARE)
        return gram[inverse].take(inverse, axis=1)

    def dense(self, terms: np.ndarray) -> np.ndarray:
        """Return dense rows for a bounded number of distinct ``terms``."""
        positions = self._places_in(terms)
        matrix = np.zeros((len(terms) + 1, self.stays))
        matrix[positions[self.scaled_terms]] = self.scaled
        matrix[positions.take(self.hot), np.arange(self.stays)] = 1
        return matrix[:-1]

    def nonzero(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the stay, term and value of each non-zero entry, sorted by stay and term."""
        terms = np.r_[self.scaled_terms[:, None].repeat(self.stays, axis=1), self.hot].T
        values = np.r_[self.scaled, self.hot < self.width].T
        order = np.argsort(terms, kind="stable")
        terms, values = (
            np.take_along_axis(array, order, axis=1) for array in (terms, values)
        )
        return np.nonzero(values)[0], terms[values != 0], values[values != 0]


class CategoryLookup:
    """Maps a text or code column's values to its terms, which must have distinct values."""

    def __init__(self, terms: Sequence[Term], line: int):
        self._kind, self._line = terms[0].kind, line
        if self._kind == TEXT:
            self._words = pa.array([term.category for term in terms])
        else:
            keys = np.array([code_key(term.code) for term in terms] + [np.inf])
            self._order = np.argsort(keys)
            self._fill = code_key(terms[0].fill)
            self._keys = keys[self._order]

    def places(self, batch: Batch | EncodedBatch) -> np.ndarray:
        """Return each stay's index into the terms, or the term count for an unseen value."""
        if self._kind == TEXT:
            indices = pc.index_in(batch.vocabulary, self._words).fill_null(
                len(self._words)
            )
            return indices.to_numpy().take(batch.texts[self._line])
        codes = batch.codes(self._line)
        codes[np.isnan(codes)] = self._fill
        positions = np.searchsorted(self._keys, codes)
        return self._order.take(
            np.where(self._keys.take(positions) == codes, positions, -1)
        )


class _ScaledTerms(NamedTuple):
    terms: np.ndarray
    lines: np.ndarray
    fill: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def look_up(self, batch: EncodedBatch, kind: str, out: np.ndarray) -> None:
        """Write these terms' values into ``out``, scaling each distinct value only once."""
        distinct = [batch.distinct[idx] for idx in self.lines]
        values = np.concatenate([[], *distinct])
        sizes = np.array([*map(len, distinct)], np.intp)
        nans = np.isnan(values)
        table = (
            np.where(nans, self.fill.repeat(sizes), values)
            if kind == NUMERIC
            else nans * 1.0
        )
        table -= self.center.repeat(sizes)
        table /= self.scale.repeat(sizes)
        for row, idx, start in zip(
            out, self.lines.tolist(), (sizes.cumsum() - sizes).tolist()
        ):
            table[start:].take(batch.places[idx], out=row, mode="wrap")


class Encoder:
    """Computes term values inside tasks, from a :class:`Batch` packed for ``features``."""

    def __init__(
        self, terms: Sequence[Term], features: Features, chunk_cells: int = CHUNK_CELLS
    ):
        self.width = len(terms)
        feature_indices = get_feature_indices(features)

        def build_scaled(kind: str) -> _ScaledTerms:
            indices = [i for i, term in enumerate(terms) if term.kind == kind]
            sources = [feature_indices[terms[i].raw_feature] for i in indices]
            params = [(terms[i].fill, terms[i].center, terms[i].scale) for i in indices]
            columns = np.array(params, float).reshape(-1, 3).T[:, :, None]
            return _ScaledTerms(
                np.array(indices, np.intp), np.array(sources, np.intp), *columns
            )

        self._numeric = build_scaled(NUMERIC)
        self._indicators = build_scaled(INDICATOR)
        self._scaled_terms = np.r_[self._numeric.terms, self._indicators.terms]
        # A column's terms share one row; terms with duplicate values need additional rows.
        groups, occurrences = defaultdict(list), Counter()
        for term_idx, term in enumerate(terms):
            if term.kind in (TEXT, CODE):
                column = (term.raw_feature, term.fill)
                value = (term.category, term.code)
                groups[column, occurrences[column, value]].append(term_idx)
                occurrences[column, value] += 1
        self._line = np.zeros(self.width, np.intp)
        self._lookups = []
        self._line[self._scaled_terms] = np.arange(len(self._scaled_terms))
        for row, (((name, _), _), indices) in enumerate(
            groups.items(), len(self._scaled_terms)
        ):
            self._line[indices] = row
            lookup = CategoryLookup([terms[i] for i in indices], feature_indices[name])
            self._lookups.append((lookup, np.append(indices, self.width)))
        self._height = len(self._scaled_terms) + len(groups)
        self._chunk_rows = max(1, chunk_cells // max(self._height, 1))

    def _scale(
        self, batch: Batch, values: np.ndarray, missing_flags: np.ndarray
    ) -> None:
        numeric = self._numeric
        indicators = self._indicators
        is_missing = np.isnan(batch.numbers)
        batch.numbers.take(numeric.lines, axis=0, out=values, mode="clip")
        # Zeroing the bits of NaNs and adding the fill value is faster than an element-wise select.
        np.multiply(
            values.view(np.int64), ~is_missing[numeric.lines], out=values.view(np.int64)
        )
        values += is_missing[numeric.lines] * numeric.fill
        missing_flags[:] = is_missing[indicators.lines]
        for block, params in ((values, numeric), (missing_flags, indicators)):
            block -= params.center
            block /= params.scale

    def encode(self, batch: Batch | EncodedBatch) -> DesignMatrix:
        cells = np.empty((self._height, len(batch)))
        numeric = self._numeric
        values, missing, onehot = np.split(
            cells, [len(numeric.terms), len(self._scaled_terms)]
        )
        if isinstance(batch, EncodedBatch):
            numeric.look_up(batch, NUMERIC, values)
            self._indicators.look_up(batch, INDICATOR, missing)
        else:
            self._scale(batch, values, missing)
        for row, (lookup, terms) in zip(onehot, self._lookups):
            row[:] = terms.take(lookup.places(batch))
        return DesignMatrix(cells, self._scaled_terms, self._line)

    def chunks(
        self, batch: Batch | EncodedBatch, stay_indices: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, DesignMatrix]]:
        """Encode the stays at ``stay_indices`` (default: all) in chunks of bounded size."""
        stay_indices = np.arange(len(batch)) if stay_indices is None else stay_indices
        for start in range(0, len(stay_indices), self._chunk_rows):
            chunk_indices = stay_indices[start : start + self._chunk_rows]
            yield chunk_indices, self.encode(batch.take(chunk_indices))
