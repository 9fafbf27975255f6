"""Hamming-distance matching of 64-bit fingerprints, using a grid join on segment popcounts.

A fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping
a bit changes one coordinate by one, so the Manhattan distance of two points is a lower bound on
the Hamming distance of their fingerprints. Points within distance d differ in at most d
coordinates: if the axes are partitioned into d + m groups, such points share a cell in the unit
grid of some m groups. Candidate pairs are generated per cell, filtered by Manhattan distance and
verified by Hamming distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from riskframe.llm.arrays import long_array
from riskframe.llm.words import get_parent_indices
from riskframe.operators.joins import lookup_join
from riskframe.session import checkpoint

SEGMENTS = 32
BLOCK_POINTS = 1024

_SEGMENT_BITS = 64 // SEGMENTS
_SEGMENT_MASK = (1 << _SEGMENT_BITS) - 1
_COMPARISONS_PER_SHUFFLED_ROW = 200
_MAX_BROADCAST_CELLS = 200_000


def _to_signed_long(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def embed(fingerprint: Column) -> Column:
    """Replace each segment of ``fingerprint`` with its unary-encoded popcount.

    In this encoding a bitmask projects a point, and ``bit_count(p ^ q)`` is the Manhattan distance.
    """
    point = lit(0).cast("long")
    for shift in range(0, 64, _SEGMENT_BITS):
        popcount = bit_count(
            shiftrightunsigned(fingerprint, shift).bitwiseAND(_SEGMENT_MASK)
        )
        unary = call_function("shiftleft", lit(1).cast("long"), popcount) - 1
        point = point.bitwiseOR(shiftleft(unary, shift))
    return point


def grid_masks(max_distance: int, n_points: int) -> list[int]:
    """Return projection masks such that any two points in range match under at least one.

    A larger ``n_points`` gives more, finer-grained masks.
    """
    if not 0 <= max_distance <= SEGMENTS - 2:
        raise ValueError(f"max_distance must lie between 0 and {SEGMENTS - 2}")
    collision_prob = math.comb(2 * _SEGMENT_BITS, _SEGMENT_BITS) / 4**_SEGMENT_BITS

    def estimate_cost(n_groups: int) -> float:
        cell_size = n_points * collision_prob ** (
            SEGMENTS * (1 - max_distance / n_groups)
        )
        return math.comb(n_groups, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + cell_size / 2
        )

    n_groups = min(range(max_distance + 2, SEGMENTS + 1), key=estimate_cost)
    masks = [
        sum(
            _SEGMENT_MASK << axis * _SEGMENT_BITS
            for axis in range(group, SEGMENTS, n_groups)
        )
        for group in range(n_groups)
    ]
    return [
        _to_signed_long(sum(subset))
        for subset in combinations(masks, n_groups - max_distance)
    ]


def build_tiles(points: DataFrame, masks: list[int], block_points: int) -> DataFrame:
    """Collect each grid cell's ``members``, splitting skewed cells into one tile per block pair."""
    cells = points.select(
        "*", posexplode(long_array(masks)).alias("grid", "mask")
    ).select(
        "fingerprint",
        "point",
        "grid",
        col("point").bitwiseAND(col("mask")).alias("cell"),
    )
    block_counts = cells.groupBy("grid", "cell").agg(
        ceil(count("*") / block_points).alias("blocks")
    )

    n_blocks = col("blocks")
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    tile_ids = transform(
        array_remove(sequence(lit(0), n_blocks - 1), block_id),
        lambda other_id: least(block_id, other_id) * n_blocks
        + greatest(block_id, other_id),
    )
    return (
        lookup_join(
            cells,
            block_counts.filter("blocks > 2"),
            ["grid", "cell"],
            _MAX_BROADCAST_CELLS,
            "left",
        )
        .select(
            "fingerprint",
            "point",
            "grid",
            "cell",
            explode_outer(tile_ids).alias("tile"),
        )
        .repartition("grid", "cell", "tile")
        .groupBy("grid", "cell", "tile")
        .agg(collect_list(struct("fingerprint", "point")).alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair in ``roots``, in place and with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_spanning_edges(members: pa.Array, max_distance: int) -> pa.RecordBatch:
    """Range-join the members of each tile, and keep at most one edge per fingerprint."""
    tile_ids = np.append(get_parent_indices(members), -1)
    fingerprints, points = (
        field.to_numpy().view(np.uint64) for field in members.flatten().flatten()
    )
    nodes, node_indices = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    active, offset = np.arange(len(fingerprints)), 1
    while len(active := active[tile_ids[active] == tile_ids[active + offset]]):
        candidates = active[
            np.bitwise_count(points[active] ^ points[active + offset]) <= max_distance
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[distances <= max_distance]
        _union_roots(roots, node_indices[matches], node_indices[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same components as all pairs within ``max_distance`` bits.

    The ``fingerprint`` column must be unique. Tasks emit spanning forests rather than all pairs,
    and each group is limited to roughly twice ``block_points`` fingerprints.
    """
    points = checkpoint(
        fingerprints.select("fingerprint", embed(col("fingerprint")).alias("point"))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(batch["members"], max_distance) for batch in batches
        )

    masks = grid_masks(max_distance, points.count())
    return build_tiles(points, masks, block_points).mapInArrow(
        find_edges, "a long, b long"
    )
