"""Compact document fingerprints using one-permutation, b-bit MinHash in native column expressions.

Each shingle is hashed once. The hash's leading bits select a bin, and each bin keeps its minimum
hash. An empty bin is filled from the first non-empty bin in its own random probe sequence (optimal
densification). Only a few low-order bits per bin are stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskframe.llm.arrays import let, long_array
from riskframe.llm.rows import WORD_PATTERN

# Probe in batches of increasing size, since array functions cannot short-circuit on a match.
_PROBE_RUNS = (0, 2, 8, 32)


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters; fingerprints are comparable only if built with the same parameters."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bins must be a power of two, and bits one up to 32")
        if self.shingle_words < 1 or self.bins * self.bits < 64:
            raise ValueError(
                "A shingle needs a word, and a fingerprint at least 64 bits"
            )

    @property
    def _value_bits(self) -> int:
        """The number of bits left in a 63-bit hash after the bin index."""
        return 64 - self.bins.bit_length()

    @property
    def _vacant(self) -> int:
        """The maximum value, used as the sentinel for an empty bin."""
        return (1 << self._value_bits) - 1

    def _hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (
                get(words, start + offset) for offset in range(self.shingle_words)
            )
            return shiftrightunsigned(xxhash64(*shingle), 1)

        last_start = greatest(size(words) - self.shingle_words, lit(0))
        return transform(sequence(lit(0), last_start), hash_shingle)

    def _minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, which sorts right after the previous bin's sentinel."""
        sentinels = long_array(
            bin_index << self._value_bits | self._vacant
            for bin_index in range(self.bins)
        )
        return let(
            sort_array(concat(hashes, sentinels)),
            lambda sorted_hashes: F.filter(
                sorted_hashes,
                lambda _, i: (i == 0) | ~self._filled(get(sorted_hashes, i - 1)),
            ),
        )

    def _filled(self, minimum: Column) -> Column:
        return minimum.bitwiseAND(self._vacant) != self._vacant

    def _borrowed(self, minima: Column, seed: Column) -> Column:
        """Probe for the first non-empty bin's hash; the random stride is odd to visit every bin."""
        start = seed.bitwiseAND(self.bins - 1)
        stride = shiftrightunsigned(seed, 40).bitwiseOR(1)

        def probe(attempt: Column) -> Column:
            return get(
                minima, (start + attempt * stride).bitwiseAND(self.bins - 1).cast("int")
            )

        limits = [*(limit for limit in _PROBE_RUNS if limit < self.bins), self.bins]
        batches = (
            transform(long_array(range(*bounds)), probe) for bounds in pairwise(limits)
        )
        return coalesce(*(get(F.filter(batch, self._filled), 0) for batch in batches))

    def _low_bits(self, minima: Column) -> Column:
        def encode_bin(minimum: Column, bin_index: Column) -> Column:
            fallback = let(
                xxhash64(bin_index), lambda seed: self._borrowed(minima, seed)
            )
            densified = when(self._filled(minimum), minimum).otherwise(fallback)
            # Rehash with the bin index so that bins filled from one hash collide independently.
            return xxhash64(densified, bin_index).bitwiseAND((1 << self.bits) - 1)

        return transform(minima, encode_bin)

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits
        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_word)),
            lambda start: aggregate(
                sequence(start, start + bins_per_word - 1),
                lit(0).cast("long"),
                lambda acc, i: shiftleft(acc, self.bits).bitwiseOR(get(values, i)),
            ),
        )

    def fingerprint(self, text: Column) -> Column:
        """Fingerprint a text's lower-cased shingle set as an array of ``bins * bits / 64`` longs.

        A text shorter than a shingle is treated as one shingle. Null, empty and blank texts share
        one fingerprint, which is dissimilar to that of any other text.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        return let(
            let(self._minima(let(words, self._hashes)), self._low_bits), self._packed
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        Corrects for bias from the stored bits of different hashes colliding once in ``2 ** bits``.
        """
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for level in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    shiftrightunsigned(diff_bits, 1 << level)
                )
            return bit_count(diff_bits.bitwiseAND(low_bit_mask))

        mismatches_per_word = zip_with(left, right, count_mismatched_bins)
        mismatches = aggregate(mismatches_per_word, lit(0), lambda acc, x: acc + x)
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))


def to_hex(fingerprint: Column) -> Column:
    """Encode an array of longs as a lower-case hex string, with 16 digits per long."""
    digits = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(digits, ""))
