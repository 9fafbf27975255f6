"""A fixed-memory vocabulary that maps any number of terms to hashed feature indices.

A Bloom filter tests membership with no false negatives. The false positive rate is about one in a
billion at 100,000 terms and one in 90,000 at a million. A term's feature index is the rank of its
hash slot among the occupied slots. Collisions increase with vocabulary size, but no term is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr

from riskframe.functions.batches import to_lists

SLOT_BITS = 18
FILTER_BITS = 26
NUM_PROBES = 4

_NUM_SLOTS = 1 << SLOT_BITS
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(0, 1 << 64, (NUM_PROBES, 1), np.uint64) | 1
)


def _hashes(terms: pa.Array) -> np.ndarray:
    encoded = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(terms))


def _slot_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (64 - SLOT_BITS)


def _bit_positions(hashes: np.ndarray) -> np.ndarray:
    """Return each term's bit positions: one row for the slot, then one per Bloom filter probe."""
    probes = _NUM_SLOTS + ((hashes * _HASH_MULTIPLIERS) >> (64 - FILTER_BITS))
    return np.vstack([_slot_indices(hashes), probes]).astype(np.int64)


def _empty_bitset() -> np.ndarray:
    return np.zeros((_NUM_SLOTS + (1 << FILTER_BITS)) // 64, "<i8")


@dataclass(frozen=True, eq=False)
class TermFilter:
    """A fixed 8 MB bitset holding a slot occupancy bitmap followed by a Bloom filter."""

    bits: np.ndarray = field(default_factory=_empty_bitset)

    @classmethod
    def of(cls, terms: DataFrame) -> TermFilter:
        """Build a filter from the ``term`` column, collecting only the bitset to the driver."""

        def get_bit_positions(batch: pa.Array) -> pa.Array:
            return to_lists(_bit_positions(_hashes(batch)))

        positions = terms.select(
            explode(arrow_udf(get_bit_positions, "array<long>")("term")).alias("mark")
        )
        bitmask = expr("bit_or(shiftleft(1L, int(mark % 64)))")
        indices, values = (
            positions.groupBy(expr("mark DIV 64")).agg(bitmask).toArrow().columns
        )
        bits = _empty_bitset()
        bits[indices.to_numpy()] = values.to_numpy()
        return cls(bits)

    def including(self, terms: Sequence[str]) -> TermFilter:
        """Return a copy of this filter with ``terms`` added."""
        bits = self.bits.copy()
        positions = _bit_positions(_hashes(pa.array(terms, pa.string())))
        np.bitwise_or.at(bits, positions // 64, 1 << (positions % 64))
        return type(self)(bits)

    @cached_property
    def _feature_of_slot(self) -> np.ndarray:
        occupied = np.unpackbits(
            self.bits[: _NUM_SLOTS // 64].view(np.uint8), bitorder="little"
        )
        return np.where(occupied, occupied.cumsum(dtype=np.int32) - 1, -1)

    @property
    def width(self) -> int:
        """Number of features, at most ``2 ** SLOT_BITS``."""
        return int(self._feature_of_slot.max()) + 1

    def features(self, terms: pa.Array) -> np.ndarray:
        """Return each term's feature index, or -1 if the term is not in the filter."""
        hashes = _hashes(terms)
        features = self._feature_of_slot[_slot_indices(hashes)]
        candidates = np.flatnonzero(features >= 0)
        positions = _bit_positions(hashes[candidates])
        features[
            candidates[
                ~((self.bits[positions // 64] >> (positions % 64)) & 1).all(axis=0)
            ]
        ] = -1
        return features
