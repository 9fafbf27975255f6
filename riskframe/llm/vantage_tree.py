"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search.

Each node splits its vectors at their median distance from a vantage point. By the triangle
inequality, a query's distance to that sphere is a lower bound for all vectors on the other side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskframe.functions.batches import from_bytes, group_by_key

LEAF_VECTORS = 256
VANTAGE_TRIALS = 8
SPREAD_SAMPLE = 64
EXACT_CELLS = 2_000_000
NO_NEIGHBOUR_ID = np.iinfo(np.int64).max

# The node arrays have one slot per leaf, so each serialized row stores one node and one leaf.
SHARD_SCHEMA = "place long, vantage binary, median double, ids binary, vectors binary"

# Relative tolerance on distance bounds, so that floating-point rounding never prunes a tie.
TOLERANCE = 1e-11


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances along the last axis directly from elementwise differences."""
    return np.sqrt(np.square(left - right).sum(axis=-1))


def _pad_vectors(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, [(0, 0), (0, width - vectors.shape[1])])


def _choose_vantage_point(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the random candidate whose distances to a sample of vectors vary the most."""
    candidates, sample = (
        rng.choice(vectors, count) for count in (VANTAGE_TRIALS, SPREAD_SAMPLE)
    )
    return candidates[distances(candidates[:, None], sample).std(axis=1).argmax()]


@dataclass(frozen=True)
class VantageTree:
    """A full binary tree rooted at index 1; node n has inner child 2n and outer child 2n + 1."""

    vantages: np.ndarray
    medians: np.ndarray

    @classmethod
    def grown(
        cls, vectors: np.ndarray, leaf_size: int
    ) -> tuple[VantageTree, list[np.ndarray]]:
        """Build the tree and each leaf's row indices. Ties are split to keep leaves balanced."""
        n_leaves = 1 << (math.ceil(len(vectors) / max(leaf_size, 2)) - 1).bit_length()
        tree = cls(np.zeros((n_leaves, vectors.shape[1])), np.zeros(n_leaves))
        rows_by_node = {1: np.arange(len(vectors))}
        rng = np.random.default_rng(0)
        for node in range(1, n_leaves):
            rows = rows_by_node.pop(node)
            node_vectors = vectors[rows]
            tree.vantages[node] = _choose_vantage_point(node_vectors, rng)
            dists = distances(node_vectors, tree.vantages[node])
            inner, outer = np.array_split(np.argsort(dists, kind="stable"), 2)
            tree.medians[node] = (dists[inner[-1]] + dists[outer[0]]) / 2
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                rows[inner],
                rows[outer],
            )
        return tree, list(rows_by_node.values())

    @property
    def leaves(self) -> int:
        return len(self.medians)

    @property
    def width(self) -> int:
        return self.vantages.shape[1]

    def widened(self, width: int) -> VantageTree:
        """Return an equivalent tree for vectors zero-padded to ``width`` components."""
        return type(self)(_pad_vectors(self.vantages, width), self.medians)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each vector falls into."""
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                distances(vectors, self.vantages[nodes]) > self.medians[nodes]
            )
        return nodes - self.leaves

    def within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, indices of queries in range). Callers may shrink ``radii`` mid-iteration."""
        stack = [(1, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, query_idx, lower_bounds = stack.pop()
            in_range = lower_bounds <= radii[query_idx]
            query_idx = query_idx[in_range]
            lower_bounds = lower_bounds[in_range]
            if len(query_idx) and node >= self.leaves:
                yield node - self.leaves, query_idx
            elif len(query_idx):
                dists = distances(queries[query_idx], self.vantages[node])
                median = self.medians[node]
                for child, gap in (
                    (2 * node + 1, median - dists),
                    (2 * node, dists - median),
                ):
                    stack.append(
                        (
                            child,
                            query_idx,
                            np.fmax(lower_bounds, gap - TOLERANCE * (dists + median)),
                        )
                    )


class Shard:
    """A k-nearest-neighbour index with ids and vectors stored in a tree's ``leaves``."""

    def __init__(
        self, tree: VantageTree, leaves: list[tuple[np.ndarray, np.ndarray]], k: int
    ):
        self._tree = tree
        self._leaves = leaves
        self._k = k
        self.comparisons = 0

    @classmethod
    def grown(
        cls, ids: np.ndarray, vectors: np.ndarray, k: int, leaf_size: int = LEAF_VECTORS
    ) -> Shard:
        """Build a shard, keeping the k smallest ids per distinct vector; others cannot be top-k."""
        _, group_ids = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )
        order = np.lexsort((ids, group_ids))
        retained_idx = order[
            np.arange(len(ids)) - np.searchsorted(group_ids[order], group_ids[order])
            < k
        ]
        tree, leaf_rows = VantageTree.grown(vectors[retained_idx], leaf_size)
        return cls(
            tree,
            [
                (ids[retained_idx[rows]], vectors[retained_idx[rows]])
                for rows in leaf_rows
            ],
            k,
        )

    def to_table(self) -> pa.Table:
        """Serialize the shard to an Arrow table with ``SHARD_SCHEMA``."""
        ids, vectors = (
            [array.tobytes() for array in arrays] for arrays in zip(*self._leaves)
        )
        vantages = [vantage.tobytes() for vantage in self._tree.vantages]
        columns = [np.arange(len(ids)), vantages, self._tree.medians, ids, vectors]
        return pa.table(columns, ["place", "vantage", "median", "ids", "vectors"])

    @classmethod
    def from_table(cls, table: pa.Table, k: int, width: int) -> Shard:
        """Deserialize the output of :meth:`to_table`, zero-padding to the query ``width``."""
        order = np.argsort(table["place"].to_numpy())
        vantages = []
        leaves = []
        for row in order.tolist():
            vantages.append(from_bytes(table["vantage"][row], float))
            ids = from_bytes(table["ids"][row], np.int64)
            vectors = from_bytes(table["vectors"][row], float).reshape(len(ids), -1)
            leaves.append((ids, _pad_vectors(vectors, width)))
        tree = VantageTree(np.array(vantages), table["median"].to_numpy()[order])
        return cls(tree.widened(width), leaves, k)

    def _hits(self, leaf: int, queries: np.ndarray, radii: np.ndarray):
        """Prefilter a leaf by matrix product; return query index, id and exact distance per hit."""
        ids, vectors = self._leaves[leaf]
        self.comparisons += len(queries) * len(ids)
        left = queries - vectors[0]
        right = vectors - vectors[0]
        left_sq_norms = np.vecdot(left, left)
        right_sq_norms = np.vecdot(right, right)
        partial_sq_dists = left @ (-2 * right.T) + right_sq_norms
        limits = radii**2 - left_sq_norms
        if len(ids) > self._k:
            limits = np.minimum(
                limits,
                np.partition(partial_sq_dists, self._k - 1, axis=1)[:, self._k - 1],
            )
        query_idx, rows = np.nonzero(
            partial_sq_dists
            <= (limits + TOLERANCE * (left_sq_norms + right_sq_norms.max()))[:, None]
        )
        chunks = np.array_split(
            np.arange(len(rows)), 1 + len(rows) * left.shape[1] // EXACT_CELLS
        )
        dists = np.concatenate(
            [
                distances(queries[query_idx[chunk]], vectors[rows[chunk]])
                for chunk in chunks
            ]
        )
        in_range = dists <= radii[query_idx]
        return query_idx[in_range], ids[rows[in_range]], dists[in_range]

    def search(
        self, queries: np.ndarray, radii: np.ndarray, factor: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and distance of each query's k nearest within its radius.

        Each query searches its own leaf first, then every leaf that could contain a vector
        ``factor`` times closer than its current k-th nearest neighbour.
        """
        k, radii, pruning_radii = self._k, radii.copy(), radii / factor
        best_dists = np.full((len(queries), k), np.inf)
        best_ids = np.full((len(queries), k), NO_NEIGHBOUR_ID)

        def search_leaf(leaf: int, query_idx: np.ndarray) -> None:
            hit_queries, ids, dists = self._hits(
                leaf, queries[query_idx], radii[query_idx]
            )
            updated = np.unique(query_idx[hit_queries])
            query_keys = np.append(np.repeat(updated, k), query_idx[hit_queries])
            ids = np.append(best_ids[updated], ids)
            dists = np.append(best_dists[updated], dists)
            order = np.lexsort((ids, dists, query_keys))
            top_k = order[
                np.searchsorted(query_keys[order], updated)[:, None] + np.arange(k)
            ]
            best_ids[updated], best_dists[updated] = ids[top_k], dists[top_k]
            radii[updated] = np.minimum(radii[updated], best_dists[updated, -1])
            pruning_radii[updated] = radii[updated] / factor

        initial_leaves = self._tree.home(queries)
        for leaf, query_idx in group_by_key(
            initial_leaves, np.arange(len(queries))
        ).items():
            search_leaf(leaf, query_idx)
        for leaf, query_idx in self._tree.within(queries, pruning_radii):
            search_leaf(leaf, query_idx[initial_leaves[query_idx] != leaf])
        found = best_dists < np.inf
        return np.nonzero(found)[0], best_ids[found], best_dists[found]
