"""Exact and near-duplicate detection for labelled texts, using MinHash LSH over word bigrams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, xxhash64

from riskframe.llm.components import connected_components
from riskframe.llm.words import Words, group_into_lists, map_texts
from riskframe.operators.joins import lookup_join
from riskframe.session import checkpoint

# Two texts are likely to share a band once their bigram Jaccard similarity reaches about 70%.
BANDS = 16
HASHES_PER_BAND = 8

_MAX_BROADCAST_ROWS = 200_000
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(0, 1 << 64, (BANDS, HASHES_PER_BAND), np.uint64)
    | 1
)


def _compute_band_hashes(texts: pa.Array) -> pa.ListArray:
    """Return a 64-bit hash per LSH band for each text; texts without words get zeros."""
    words = Words.letters(texts)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    starts = np.flatnonzero(np.diff(words.rows, prepend=-1))
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[starts] = 0
    bigrams = hashes ^ prev_hashes >> 1

    bands = np.zeros((len(texts), BANDS), np.uint64)
    for band, factors in enumerate(_HASH_MULTIPLIERS):
        minhashes = (
            np.minimum.reduceat(bigrams * factor, starts) * factor for factor in factors
        )
        bands[words.rows[starts], band] = sum(minhashes)
    return group_into_lists(
        np.arange(len(texts)).repeat(BANDS), bands.view(np.int64).ravel(), len(texts)
    )


def group_near_duplicates(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the input rows with their near-duplicate groups, and a table with one row per group.

    The input needs a non-null ``text`` and a ``label``. A ``group`` is a connected component of
    near duplicates with the same ``label``, and ``variants`` counts its distinct texts. ``copies``
    counts a row's exact duplicates, including itself. Only hashes are shuffled, unless there are
    too many distinct texts to broadcast their groups.
    """
    keyed = examples.withColumn("node", xxhash64("label", "text"))
    hashed = keyed.withColumn(
        "bands", map_texts(_compute_band_hashes, "array<long>", col("text"))
    )
    nodes = checkpoint(
        hashed.groupBy("node", "label", "bands").agg(count("*").alias("copies"))
    )

    bands = nodes.select("node", "label", explode("bands").alias("band"))
    buckets = bands.groupBy("label", "band").agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    shared_buckets = buckets.filter("a != last").drop("last")
    edges = lookup_join(bands, shared_buckets, ["label", "band"], _MAX_BROADCAST_ROWS)
    roots = connected_components(edges.withColumnRenamed("node", "b").filter("a != b"))

    group = coalesce("root", "node").alias("group")
    members = checkpoint(
        nodes.join(roots, "node", "left").select("node", "label", "copies", group)
    )
    groups = members.groupBy("group", "label").agg(count("*").alias("variants"))
    members = lookup_join(members, groups, ["group", "label"], _MAX_BROADCAST_ROWS)
    return (
        lookup_join(keyed, members, ["node", "label"], _MAX_BROADCAST_ROWS).drop(
            "node"
        ),
        groups,
    )
