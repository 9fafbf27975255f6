"""Task-level random forest training: build histograms and select the best Gini splits.

Bootstrap counts and candidate terms are derived by hashing the tree, row and node, and all sums
are integers. Training is therefore deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from riskframe.models.specs import Forest
from riskframe.models.trees import LEAF
from riskframe.training.binning import BinLayout, Block

# ``rows`` counts distinct rows; ``survivors`` and ``deaths`` count bootstrap draws.
COUNT_FIELDS = ("rows", "survivors", "deaths")
NODE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("tree", "node", "term", "bin", *COUNT_FIELDS)]
)
CELL_DTYPE = np.dtype(
    [(name, np.int64) for name in ("owner", "slot", "bin", *COUNT_FIELDS)]
)

_BOOTSTRAP, _TERMS = range(2)
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(draws) for draws in range(15)])
# Most bootstrap counts are below this value, where a few comparisons beat a binary search.
_COMMON_DRAWS = 4
# Histograms are built in chunks of this many rows so that the bins stay in the CPU cache.
CHUNK_ROWS = 4_096
# Rows spaced further apart than this are read row-major: three cache misses, not one per term.
DENSE_SPACING = 48
# The three counts are bit-packed into one number. An integer holds the counts for a node's rows in
# one task (up to ``MOST_ROWS``); a double holds the counts for one chunk without losing precision.
MOST_ROWS = 500_000
_NODE_BITS, _PIECE_BITS = 21, 17


def uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Hash each combination of keys to a deterministic value in [0, 1) using SplitMix64."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = (state ^ np.asarray(key).astype(np.uint64)) + 0x9E3779B97F4A7C15
        state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
        state = (state ^ (state >> 27)) * 0x94D049BB133111EB
        state ^= state >> 31
    return (state >> 11) * 2.0**-53


class NodeMembers(NamedTuple):
    """A block's bootstrap rows, sorted by node index (``owner``) and then by row."""

    row: np.ndarray
    owner: np.ndarray
    draws: np.ndarray


class BinReader:
    """Reads a node's bins from a block in column-major or row-major order, whichever is faster."""

    def __init__(self, block: Block):
        self.block = block

    @cached_property
    def _by_row(self) -> np.ndarray:
        bins = self.block.bins
        row_major = np.empty(bins.shape[::-1], bins.dtype)
        for start in range(0, len(row_major), CHUNK_ROWS):
            row_major[start : start + CHUNK_ROWS] = bins[
                :, start : start + CHUNK_ROWS
            ].T
        return row_major

    def read(self, columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return raw bins with shape (columns, rows); ``rows`` must be in ascending order."""
        if rows.item(-1) - rows.item(0) >= DENSE_SPACING * len(rows):
            return self._by_row.take(rows, axis=0).T[columns]
        # The categories of a feature share a column, so read each distinct column only once.
        column_ids = columns.tolist()
        bins = self.block.bins
        by_column = {
            column: bins[column].take(rows, mode="wrap") for column in set(column_ids)
        }
        return np.array([by_column[column] for column in column_ids])


def _packed(tallies: Sequence[np.ndarray | int], bits: int) -> np.ndarray:
    return tallies[0] | tallies[1] << bits | tallies[2] << 2 * bits


def _unpack_counts(packed: np.ndarray, bits: int) -> list[np.ndarray]:
    return [packed >> i * bits & (1 << bits) - 1 for i in range(len(COUNT_FIELDS))]


def _histograms(
    reader: BinReader,
    layout: BinLayout,
    members: NodeMembers,
    terms: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Return a flat array of packed bin counts for each node's candidate terms.

    ``terms`` has one row per node, and ``starts`` gives the offset of each term's histogram.
    """
    order = np.argsort(~layout.ordered[terms], kind="stable")
    terms, starts = (
        np.take_along_axis(array, order, axis=1) for array in (terms, starts)
    )
    columns = layout.column[terms]
    ordered = layout.ordered[terms]
    special = layout.special[terms]
    indicator_bins = special[:, :, None].astype(layout.dtype)
    offsets = starts[:, :, None]
    draws, labels = np.divmod(np.arange(2 * len(_POISSON_CDF) + 2), 2)
    count_lookup = (1, draws * (1 - labels), draws * labels)
    lookup_idx = 2 * members.draws + reader.block.labels.take(members.row, mode="wrap")
    packed_int = _packed(count_lookup, _NODE_BITS).take(lookup_idx, mode="wrap")
    packed_float = (
        _packed(count_lookup, _PIECE_BITS).astype(float).take(lookup_idx, mode="wrap")
    )

    bounds = np.searchsorted(members.owner, np.arange(len(terms) + 1))
    node_ranges = zip(
        bounds.tolist(), bounds[1:].tolist(), ordered.sum(axis=1).tolist()
    )
    chunks = [
        (node, slice(start, min(start + CHUNK_ROWS, node_stop)), num_ordered)
        for node, (node_start, node_stop, num_ordered) in enumerate(node_ranges)
        for start in range(node_start, node_stop, CHUNK_ROWS)
    ]
    sums = np.zeros(starts.max() + layout.widths.max() + 1, np.int64)
    indicator_sums = np.zeros((len(chunks), terms.shape[1]))
    for (node, chunk, k), chunk_sums in zip(chunks, indicator_sums):
        raw = reader.read(columns[node], members.row[chunk])
        weights = packed_int[None, chunk].repeat(k, axis=0)
        np.add.at(sums, (raw[:k] + offsets[node, :k]).ravel(), weights.ravel())
        # An indicator term only needs the sum over rows where it is 1, which is a matrix product.
        chunk_sums[k:] = (
            (raw[k:] == indicator_bins[node, k:])
            .view(np.uint8)
            .astype(float)
            .dot(packed_float[chunk])
        )

    missing_bins = (starts + special)[ordered]
    sums[(starts + layout.special_bin[terms])[ordered]] += sums[missing_bins]
    sums[missing_bins] = 0
    first_chunks = np.searchsorted([node for node, *_ in chunks], np.arange(len(terms)))
    indicator_sums = _packed(
        _unpack_counts(indicator_sums.astype(np.int64), _PIECE_BITS), _NODE_BITS
    )
    indicator_sums = np.add.reduceat(indicator_sums, first_chunks)
    totals = np.add.reduceat(packed_int, bounds[:-1])
    sums[starts[~ordered]] = (totals[:, None] - indicator_sums)[~ordered]
    sums[starts[~ordered] + 1] = indicator_sums[~ordered]
    return sums


def _build_histogram_cells(
    packed: np.ndarray, histogram_ids: np.ndarray, bins: np.ndarray, num_slots: int
) -> np.ndarray:
    """Unpack counts into histogram cells; histograms are numbered by node and then by slot."""
    cells = np.empty(len(packed), CELL_DTYPE)
    cells["owner"], cells["slot"], cells["bin"] = (
        *np.divmod(histogram_ids, num_slots),
        bins,
    )
    for name, counts in zip(COUNT_FIELDS, _unpack_counts(packed, _NODE_BITS)):
        cells[name] = counts
    return cells


@dataclass(frozen=True)
class Splitter:
    """Bootstrap sampling, term sampling and split selection for one forest."""

    learner: Forest
    layout: BinLayout
    label_weights: tuple[float, ...]

    def draws(self, tree: int, positions: np.ndarray) -> np.ndarray:
        """Return how many times each row appears in the tree's bootstrap sample."""
        rand = uniform(self.learner.random_state, _BOOTSTRAP, tree, positions)
        draws = sum(
            (rand > cutoff).view(np.int8) for cutoff in _POISSON_CDF[:_COMMON_DRAWS]
        )
        tail_idx = np.flatnonzero(draws == _COMMON_DRAWS)
        draws[tail_idx] = np.searchsorted(_POISSON_CDF, rand[tail_idx])
        return draws

    def candidates(self, nodes: np.ndarray) -> np.ndarray:
        """Sample candidate terms without replacement using Floyd's algorithm.

        The result has one column per node, with indicator terms last.
        """
        num_terms = len(self.layout.column)
        num_candidates = self.learner.terms_per_split(num_terms)
        upper_bounds = np.arange(num_terms - num_candidates, num_terms)[:, None]
        rand = uniform(
            self.learner.random_state,
            _TERMS,
            nodes["tree"],
            nodes["node"],
            upper_bounds,
        )
        sampled = (rand * (upper_bounds + 1)).astype(np.intp)
        for slot in range(1, num_candidates):
            sampled[slot, (sampled[:slot] == sampled[slot]).any(axis=0)] = upper_bounds[
                slot, 0
            ]
        return np.sort(sampled, axis=0)

    def can_split(self, nodes: np.ndarray) -> np.ndarray:
        is_impure = (nodes["survivors"] > 0) & (nodes["deaths"] > 0)
        below_max_depth = nodes["node"] < 1 << self.learner.depth
        return (
            is_impure
            & below_max_depth
            & (nodes["rows"] >= 2 * self.learner.min_samples_leaf)
        )

    def _filled(
        self, reader: BinReader, members: NodeMembers, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed counts and indices of non-empty bins, and each candidate's offset."""
        terms = np.ascontiguousarray(candidates.T)
        # Numeric terms get an extra bin to count missing values before they are imputed.
        widths = (self.layout.term_width + self.layout.ordered).take(terms.ravel())
        starts = np.cumsum(widths) - widths
        sums = _histograms(
            reader, self.layout, members, terms, starts.reshape(terms.shape)
        )
        nonempty = np.flatnonzero(sums != 0)
        return sums.take(nonempty), nonempty, starts

    def count(
        self, reader: BinReader, members: NodeMembers, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates' non-empty histogram cells, sorted by node, slot and bin."""
        packed, nonempty, starts = self._filled(reader, members, candidates)
        lengths = np.diff(np.searchsorted(nonempty, starts), append=len(nonempty))
        histogram_ids = np.arange(len(starts)).repeat(lengths)
        return _build_histogram_cells(
            packed,
            histogram_ids,
            nonempty - starts.take(histogram_ids),
            len(candidates),
        )

    def best_sides(
        self, reader: BinReader, members: NodeMembers, candidates: np.ndarray
    ) -> np.ndarray:
        """Return two cells per node, holding the left and right counts of its best split.

        :meth:`split` gives the same result for these as for the output of :meth:`count`. The split
        is selected locally, so ``members`` must contain every row of each node.
        """
        packed, nonempty, starts = self._filled(reader, members, candidates)
        first_cells = np.searchsorted(nonempty, starts)
        num_slots = len(candidates)
        totals = np.add.reduceat(packed, first_cells)
        bounds = first_cells[::num_slots]
        packed[first_cells[1:]] -= totals[:-1]
        left = packed.cumsum()
        lengths = np.diff(bounds, append=len(nonempty))
        right = totals[::num_slots].repeat(lengths) - left
        row_counts = (side & (1 << _NODE_BITS) - 1 for side in (left, right))
        valid_splits = np.flatnonzero(
            np.minimum(*row_counts) >= self.learner.min_samples_leaf
        )
        side_counts = (
            _unpack_counts(side.take(valid_splits), _NODE_BITS)
            for side in (left, right)
        )
        purity = np.zeros(len(nonempty))
        purity[valid_splits] = sum(map(self._purity, side_counts))
        maxima = np.flatnonzero(
            purity == np.maximum.reduceat(purity, bounds).repeat(lengths)
        )
        best = maxima[np.searchsorted(maxima, bounds)]
        histogram_ids = (np.searchsorted(first_cells, best, "right") - 1).repeat(2)
        bins = (
            nonempty.take(best[:, None] + (0, 1), mode="clip").ravel()
            - starts[histogram_ids]
        )
        return _build_histogram_cells(
            np.column_stack([left[best], right[best]]).ravel(),
            histogram_ids,
            bins,
            num_slots,
        )

    def _purity(self, tallies: Sequence[np.ndarray]) -> np.ndarray:
        """Return weight * (1 - Gini impurity); the best split maximises its sum over both sides."""
        survivors = tallies[1] * self.label_weights[0]
        deaths = tallies[2] * self.label_weights[1]
        return (survivors**2 + deaths**2) / (survivors + deaths)

    def split(
        self, nodes: np.ndarray, candidates: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Update ``nodes`` in place with counts and best splits, if any; return the children."""
        owner = cells["owner"]
        starts = np.flatnonzero(
            np.diff(owner, prepend=-1) | np.diff(cells["slot"], prepend=-1)
        )
        stops = np.append(starts[1:], len(cells))
        cum_counts = np.cumulative_sum(
            [cells[name] for name in COUNT_FIELDS], axis=1, include_initial=True
        )
        left = cum_counts[:, 1:] - np.repeat(
            cum_counts[:, starts], stops - starts, axis=1
        )
        right = (
            np.repeat(cum_counts[:, stops], stops - starts, axis=1) - cum_counts[:, 1:]
        )

        valid_splits = np.flatnonzero(
            np.minimum(left[0], right[0]) >= self.learner.min_samples_leaf
        )
        purity = sum(
            self._purity(side.take(valid_splits, axis=1)) for side in (left, right)
        )
        max_purity = np.zeros(len(nodes))
        np.maximum.at(max_purity, owner[valid_splits], purity)
        maxima = valid_splits[purity == max_purity[owner[valid_splits]]]
        parents, first_idx = np.unique(owner[maxima], return_index=True)
        best = maxima[first_idx]
        nodes["term"][parents] = candidates[cells["slot"][best], parents]
        # Put the threshold at the midpoint of any empty bins between the two sides.
        nodes["bin"][parents] = (cells["bin"][best] + cells["bin"][best + 1] - 1) // 2

        children = np.repeat(nodes[parents], 2)
        children["node"] = 2 * children["node"] + np.arange(len(children)) % 2
        children["term"], children["bin"] = LEAF, 0
        for name, left_counts, right_counts in zip(COUNT_FIELDS, left, right):
            nodes[name][owner[starts]] = left_counts[starts] + right_counts[starts]
            children[name] = np.column_stack(
                [left_counts[best], right_counts[best]]
            ).ravel()
        return children

    def _passed_on(
        self,
        block: Block,
        nodes: np.ndarray,
        rows: np.ndarray,
        open_children: np.ndarray,
    ) -> np.ndarray:
        """Return the indices into ``rows`` routed to open left children, then open right ones."""
        sizes = nodes["rows"]
        layout = self.layout
        terms = nodes["term"]
        ordered = layout.ordered[terms]
        special = layout.special[terms]
        raw = block.bins.take(
            (layout.column[terms] * len(block.labels)).repeat(sizes) + rows
        )
        max_left_bin = np.where(ordered, nodes["bin"], np.iinfo(raw.dtype).max).astype(
            raw.dtype
        )
        # Invert the comparison for an indicator term's own bin, and for missing values that are
        # imputed at or below the threshold.
        invert = ~ordered | (layout.special_bin[terms] <= nodes["bin"])
        right = raw > max_left_bin.repeat(sizes)
        right ^= (raw == special.astype(raw.dtype).repeat(sizes)) & invert.repeat(sizes)
        sides = zip((~right, right), open_children)
        return np.concatenate(
            [np.flatnonzero(side & is_open.repeat(sizes)) for side, is_open in sides]
        )

    def grow(
        self, reader: BinReader, nodes: np.ndarray, members: NodeMembers
    ) -> Iterator[np.ndarray]:
        """Yield the subtrees rooted at ``nodes`` by level; ``reader`` must hold all their rows."""
        while len(nodes):
            candidates = self.candidates(nodes)
            children = self.split(
                nodes, candidates, self.best_sides(reader, members, candidates)
            )
            is_open = self.can_split(children)
            yield nodes
            yield children[~is_open]
            open_children = np.zeros((2, len(nodes)), bool)
            open_children[:, nodes["term"] != LEAF] = is_open.reshape(-1, 2).T
            active_idx = self._passed_on(
                reader.block, nodes, members.row, open_children
            )
            nodes = np.concatenate(
                [children[side::2][is_open[side::2]] for side in (0, 1)]
            )
            rows, draws = (
                array.take(active_idx, mode="wrap")
                for array in (members.row, members.draws)
            )
            members = NodeMembers(
                rows, np.arange(len(nodes)).repeat(nodes["rows"]), draws
            )
