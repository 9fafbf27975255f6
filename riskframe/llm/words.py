"""Dictionary-encoded words of Arrow text batches, so costly steps run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 3 << 20


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` bytes to bound task memory, never splitting a text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // chunk_bytes)) + 1
    )
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, end)
    pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to the non-null ``text`` column in chunks, using an Arrow UDF."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return arrow_udf(apply_in_chunks, result_type)(text)


def group_into_lists(
    parents: np.ndarray, items: np.ndarray | pa.Array, n_lists: int
) -> pa.ListArray:
    """Group ``items`` into one list per parent index; ``parents`` must be sorted ascending."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(parents, minlength=n_lists))])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def get_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent list index of each item in the flattened ``lists``."""
    return np.repeat(
        np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy()
    )


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two non-negative int32 arrays, in ascending order."""
    packed = np.sort(left.astype(np.int64) << 32 | right)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return (packed >> 32).astype(np.int32), packed.astype(np.int32)


@dataclass(frozen=True)
class Words:
    """Words in reading order, as text indices (``rows``) and vocabulary indices (``codes``)."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Words:
        """Dictionary-encode one list of strings per text, dropping empty strings."""
        tokens = lists.flatten()
        mask = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(mask).dictionary_encode()
        return cls(
            get_parent_indices(lists)[mask],
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def letters(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercased sequences of letters and combining marks."""
        words = cls.split(texts)
        return words.replace(
            pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+")
        )

    def expand(self, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Explode each word into its vocabulary entry's list of numbers; return (rows, values)."""
        mapped = lists.take(self.codes)
        return (
            np.repeat(self.rows, mapped.value_lengths().to_numpy()),
            mapped.flatten().to_numpy(),
        )

    def replace(self, lists: pa.Array) -> Words:
        """Replace each word with its vocabulary entry's list of strings."""
        tokens = self.from_lists(lists)
        rows, codes = self.expand(
            group_into_lists(tokens.rows, tokens.codes, len(lists))
        )
        return type(self)(rows, codes, tokens.vocabulary)

    def once_per_text(self) -> Words:
        """Deduplicate the words within each text. Reading order is not preserved."""
        return type(self)(*distinct_pairs(self.rows, self.codes), self.vocabulary)
