"""Maximum inner product search between a block of queries and a block of integer vectors.

Candidates are sorted by norm and split into buckets. To reach a query's current k-th score, a
vector needs a cosine similarity of at least ``score / (query norm * max bucket norm)``, the local
threshold. If this exceeds 1, the bucket is skipped. A high threshold bounds each coordinate of the
unit vector to a narrow range, which enables coordinate pruning; otherwise vectors are pruned by
norm only. The remaining candidates are scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BUCKET_VECTORS = 512
FOCUS_COORDINATES = 4
COORDINATE_PRUNING_THRESHOLD = 0.9
NO_SCORE = np.iinfo(np.int64).min
OVERFLOW = np.iinfo(np.int64).max

# Floating-point bounds are widened by this much so that rounding errors do not prune ties.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class VectorBlock:
    """A matrix of row vectors, with their ids and norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def pair(cls, left: pa.Table, right: pa.Table) -> tuple[VectorBlock, VectorBlock]:
        """Convert two (``id``, ``vector``, ``norm``) tables to zero-padded blocks of equal width."""
        vector_arrays = [table["vector"].combine_chunks() for table in (left, right)]
        dimensions = [vectors.value_lengths().to_numpy() for vectors in vector_arrays]
        width = max(lengths.max(initial=1) for lengths in dimensions)

        def build_block(
            table: pa.Table, vectors: pa.Array, lengths: np.ndarray
        ) -> VectorBlock:
            values = np.zeros((len(table), width), np.int64)
            values[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
            return cls(table["id"].to_numpy(), values, table["norm"].to_numpy())

        return build_block(left, vector_arrays[0], dimensions[0]), build_block(
            right, vector_arrays[1], dimensions[1]
        )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: np.ndarray | slice) -> VectorBlock:
        return type(self)(self.ids[rows], self.values[rows], self.norms[rows])

    @property
    def directions(self) -> np.ndarray:
        return (self.values / np.maximum(self.norms, 1)[:, None]).clip(-1, 1)


def _exact_matmul(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Compute ``left @ right`` in the cheapest dtype that fits ``bound``; clip at ``OVERFLOW``."""
    dtype = np.float64 if bound < 2.0**52 else np.int64 if bound < 2.0**62 else object
    scores = left.astype(dtype) @ right.astype(dtype)
    return (scores.clip(-OVERFLOW, OVERFLOW) if dtype is object else scores).astype(
        np.int64
    )


def _score_upper_bound(queries: VectorBlock, candidates: VectorBlock) -> float:
    return queries.norms.max(initial=0) * candidates.norms.max(initial=0)


def products(queries: VectorBlock, candidates: VectorBlock) -> np.ndarray:
    """Compute exact pairwise inner products, with ``NO_SCORE`` for self-matches."""
    scores = _exact_matmul(
        queries.values, candidates.values.T, _score_upper_bound(queries, candidates)
    )
    scores[queries.ids[:, None] == candidates.ids] = NO_SCORE
    return scores


def kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's k-th largest score, or ``NO_SCORE`` if it has fewer than ``k``."""
    if scores.shape[1] < k:
        return np.full(len(scores), NO_SCORE)
    return np.partition(scores, -k, axis=1)[:, -k]


def prune_by_length(
    queries: VectorBlock, bucket: VectorBlock, min_cosines: np.ndarray, k: int
):
    """Prune by norm and return the query indices, vector indices and scores of the top matches."""
    num_eligible = np.count_nonzero(bucket.norms >= min_cosines.min() * bucket.norms[0])
    scores = products(queries, bucket[:num_eligible])
    query_idx, vector_idx = np.nonzero(scores >= kth_largest(scores, k)[:, None])
    return query_idx, vector_idx, scores[query_idx, vector_idx]


def prune_by_coordinates(
    queries: VectorBlock, bucket: VectorBlock, min_cosines: np.ndarray
):
    """Prune on each query's largest coordinates; return query indices, vector indices and scores."""
    unit_queries = queries.directions
    unit_candidates = bucket.directions.T
    max_angle = np.arccos(min_cosines)
    feasible = np.ones((len(queries), len(bucket)), bool)
    for axis in np.argsort(-np.abs(unit_queries), axis=1)[:, :FOCUS_COORDINATES].T:
        angle = np.arccos(unit_queries[np.arange(len(queries)), axis])
        low = np.cos(np.minimum(angle + max_angle, np.pi)) - TOLERANCE
        high = np.cos(np.maximum(angle - max_angle, 0)) + TOLERANCE
        feasible &= (unit_candidates[axis] >= low[:, None]) & (
            unit_candidates[axis] <= high[:, None]
        )
    bound = _score_upper_bound(queries, bucket)
    pairs = zip(feasible, queries.values)
    scores = [
        _exact_matmul(bucket.values[mask], query_vector, bound)
        for mask, query_vector in pairs
    ]
    return *np.nonzero(feasible), np.concatenate(scores)


def search_block(
    queries: VectorBlock, min_scores: np.ndarray, candidates: VectorBlock, k: int
) -> np.ndarray:
    """Return query ids, vector ids and scores of each query's top ``k`` at or above ``min_scores``."""
    candidates = candidates[np.argsort(-candidates.norms)]
    min_scores = min_scores.copy()
    top_k = np.zeros((3, 0), np.int64)
    for start in range(0, len(candidates), BUCKET_VECTORS):
        bucket = candidates[start : start + BUCKET_VECTORS]
        min_cosines = (
            min_scores / np.maximum(queries.norms * bucket.norms[0], 0.5) - TOLERANCE
        )
        norm_prune_idx = np.flatnonzero(min_cosines < COORDINATE_PRUNING_THRESHOLD)
        coord_prune_idx = np.flatnonzero(
            (min_cosines >= COORDINATE_PRUNING_THRESHOLD) & (min_cosines <= 1)
        )
        matches = [top_k]
        if len(norm_prune_idx):
            query, vector, score = prune_by_length(
                queries[norm_prune_idx], bucket, min_cosines[norm_prune_idx], k
            )
            matches.append([norm_prune_idx[query], bucket.ids[vector], score])
        if len(coord_prune_idx):
            query, vector, score = prune_by_coordinates(
                queries[coord_prune_idx], bucket, min_cosines[coord_prune_idx]
            )
            matches.append([coord_prune_idx[query], bucket.ids[vector], score])
        if len(matches) == 1:
            break

        query, vector, score = top_k = np.concatenate(matches, axis=1)
        query, vector, score = top_k[
            :, (score >= min_scores[query]) & (queries.ids[query] != vector)
        ]
        top_k = np.array([query, vector, score])[:, np.lexsort((vector, -score, query))]
        rank = np.arange(len(query)) - np.searchsorted(top_k[0], top_k[0])
        min_scores[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
    return np.array([queries.ids[top_k[0]], top_k[1], top_k[2]])
