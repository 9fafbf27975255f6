"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, xxhash64

from riskframe.llm.components import connected_components
from riskframe.llm.hamming import find_hamming_edges
from riskframe.llm.rows import column, unique_column_name, text_or_empty
from riskframe.llm.words import map_texts
from riskframe.operators.joins import salted_join
from riskframe.session import checkpoint

HASH_SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() affects only A-Z and split() splits only on ASCII whitespace.
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash: the strict bitwise majority of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. Text shorter than
    ``shingle_words`` forms a single shingle. Null or blank text has a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(value, shingle_words) for value in encoded], pa.int64()
        )

    return map_texts(fingerprint_batch, "long", coalesce(text, lit("")))


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a row key that sorts by id (nulls last), then by text hash."""
    return struct(
        column(id_column).isNull().alias("unnamed"),
        column(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def _group_fingerprints(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Group fingerprints into connected components.

    Returns each row's ``key`` and ``fingerprint``, and a lookup table from ``fingerprint`` to
    ``first``, the smallest key in its component.
    """
    fingerprint = simhash(text_or_empty(text_column), shingle_words).alias(
        "fingerprint"
    )
    fingerprints = checkpoint(
        docs.select(_row_key(id_column, text_column).alias("key"), fingerprint)
    )
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("own"))
    )
    components = connected_components(find_hamming_edges(nodes, max_distance))
    members = checkpoint(
        components.withColumnRenamed("node", "fingerprint").join(nodes, "fingerprint")
    )
    min_keys = members.groupBy("root").agg(F.min("own").alias("first"))
    assignments = salted_join(members.drop("own"), min_keys, ["root"])
    groups = nodes.join(assignments, "fingerprint", "left")
    return fingerprints, groups.select(
        "fingerprint", coalesce("first", "own").alias("first")
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. Blank
    text has a fingerprint of zero, which is matched like any other. Fingerprints are deduplicated
    first, so exact duplicates add no search cost. ``component_id`` is null only if every id in the
    group is null. Other columns are dropped.
    """
    fingerprints, groups = _group_fingerprints(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return salted_join(fingerprints, groups, ["fingerprint"]).select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to one row per :func:`near_duplicate_groups` group, preserving all columns.

    Keeps the row with the smallest id (nulls last), breaking ties by text hash and then
    arbitrarily. Document text is shuffled only once, by row key.
    """
    _, groups = _group_fingerprints(
        docs, shingle_words, max_distance, id_column, text_column
    )
    key_column = unique_column_name(docs, "key")
    rank_column = unique_column_name(docs, "place")
    return (
        docs.withColumn(key_column, _row_key(id_column, text_column))
        .withColumn(
            rank_column,
            row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
        )
        .filter(col(rank_column) == 1)
        .join(
            groups.select(col("first").alias(key_column)).distinct(),
            key_column,
            "left_semi",
        )
        .drop(key_column, rank_column)
    )
