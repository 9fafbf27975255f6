"""Exact top-k inner product search over vectors bucketed by norm."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    format_string,
    get,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from riskframe.functions.columns import double_array
from riskframe.llm.arrays import long_array
from riskframe.llm.norm_buckets import (
    OVERFLOW,
    TOLERANCE,
    VectorBlock,
    kth_largest,
    products,
    search_block,
)
from riskframe.llm.rows import column
from riskframe.session import checkpoint, broadcast_object

BAND_RATIO = 1.25
NUM_LARGEST_NORM_VECTORS = 256
TILE_BYTES = 32 << 20
MIN_SHARDS = 6
QUERIES_AT_ONCE = 4_096

_TILE_KEYS = ["band", "shard", "block"]


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component x, or null if any is null, infinite or NaN."""
    all_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * float(scale)))
    )


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Drop invalid rows, deduplicate to one ``vector`` per ``id``, and add its ``norm``."""
    valid_df = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).cast("array<long>").alias("vector"),
    ).filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", norm)
    )


def _with_score_lower_bounds(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Add the lower bound ``floor``: the k-th best score among the largest-norm candidates."""
    top_by_norm = (
        candidates.orderBy(desc("norm"), "id")
        .limit(NUM_LARGEST_NORM_VECTORS + k)
        .toArrow()
    )
    top_by_norm_bc = broadcast_object(queries.sparkSession, top_by_norm)

    def add_lower_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = products(*VectorBlock.pair(pa.table(batch), top_by_norm_bc.value))
            yield batch.append_column("floor", pa.array(kth_largest(scores, k)))

    return queries.mapInArrow(
        add_lower_bounds, "id long, vector array<long>, norm double, floor long"
    )


def _compute_tile_shape(queries: DataFrame, candidates: DataFrame) -> tuple[int, int]:
    """Size query blocks and candidate shards to ``TILE_BYTES``, shrinking shards if too few."""
    size_aggs = count("*"), coalesce(F.max(size("vector")), lit(0))
    (_, n_candidates), widths = zip(
        *(df.agg(*size_aggs).first() for df in (queries, candidates))
    )
    max_vectors = max(1, TILE_BYTES // (8 * (2 + max(widths))))
    return max_vectors, min(max_vectors, 1 + n_candidates // MIN_SHARDS)


def _tiled(
    queries: DataFrame, candidates: DataFrame, block_queries: int, shard_vectors: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate both inputs across tiles, each pairing a query block with one shard of a band.

    Bands are geometric norm ranges, so there are at most about 200. A query is routed only to bands
    whose largest norm could reach its score lower bound. Each band hashes only those queries into
    blocks, which limits candidate replication. Bands with no queries are dropped.
    """
    level = floor(log(BAND_RATIO, col("norm") + 1))
    required_norm = col("floor") / greatest("norm", lit(0.5)) * (1 - TOLERANCE)
    bands = (
        candidates.groupBy(level.alias("level"))
        .agg(
            ceil(count("*") / shard_vectors).alias("shards"), F.max("norm").alias("top")
        )
        .collect()
    )
    max_norms = posexplode(double_array(band.top for band in bands)).alias(
        "band", "top"
    )
    queries = queries.select("*", max_norms).filter(col("top") >= required_norm)
    block_counts = dict(
        queries.groupBy("band").agg(ceil(count("*") / block_queries)).collect()
    )
    n_shards = get(long_array(band.shards for band in bands), "band")
    n_blocks = get(
        long_array(block_counts.get(band, 0) for band in range(len(bands))), "band"
    )
    band_idx = (
        array_position(long_array(band.level for band in bands), level).cast("int") - 1
    )
    candidates = candidates.withColumn("band", band_idx).filter(n_blocks > 0)

    def explode_buckets(n_buckets: Column) -> Column:
        return explode(sequence(lit(0), n_buckets - 1))

    def hash_to_bucket(n_buckets: Column) -> Column:
        return pmod(xxhash64("id"), n_buckets)

    return (
        queries.withColumn("shard", explode_buckets(n_shards)).withColumn(
            "block", hash_to_bucket(n_blocks)
        ),
        candidates.withColumn("shard", hash_to_bucket(n_shards)).withColumn(
            "block", explode_buckets(n_blocks)
        ),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_queries: int | None = None,
    shard_vectors: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, 1-based ``rank``, id and ``score``.

    Both inputs must have integer ids and integer vectors; see :func:`quantize`. A query never
    matches the candidate with the same id, and ties are broken by the smaller id. If there are
    fewer than ``k`` candidates, all are returned. Rows with a null id, vector or component are
    dropped. Rows are deduplicated by id, keeping the greatest vector, and shorter vectors are
    zero-padded. Norms are unrestricted, but a returned score that overflows a long raises an error.

    Each task holds at most about ``block_queries`` queries and ``shard_vectors`` candidates, even
    if all vectors are identical, and returns at most ``k`` rows per query. By default each side of
    a tile uses up to ``TILE_BYTES``. Larger tiles mean fewer replicated rows to shuffle.
    """
    if k < 1:
        raise ValueError("k must be positive")
    candidates = checkpoint(_prepare_vectors(candidates, id_column, vector_column))
    queries = checkpoint(
        _with_score_lower_bounds(
            _prepare_vectors(queries, id_column, vector_column), candidates, k
        )
    )
    default_block_size, default_shard_size = _compute_tile_shape(queries, candidates)
    tile_shape = (
        block_queries or default_block_size,
        shard_vectors or default_shard_size,
    )
    queries, candidates = _tiled(queries, candidates, *tile_shape)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        (block, shard), lower_bounds = (
            VectorBlock.pair(query_table, candidate_table),
            query_table["floor"].to_numpy(),
        )
        batches = np.array_split(
            np.arange(len(block)), 1 + len(block) // QUERIES_AT_ONCE
        )
        top_k = np.hstack(
            [
                search_block(block[batch], lower_bounds[batch], shard, k)
                for batch in batches
            ]
        )
        return pa.table(list(top_k), ["query_id", "id", "score"])

    tiles = queries.groupBy(*_TILE_KEYS).cogroup(candidates.groupBy(*_TILE_KEYS))
    overflow_error = raise_error(
        format_string("A score of query %d exceeds a long", "query_id")
    )
    checked_score = when(F.abs("score") < OVERFLOW, col("score")).otherwise(
        overflow_error
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return (
        tiles.applyInArrow(search_tile, "query_id long, id long, score long")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select(
            "query_id", "rank", col("id").alias(id_column), checked_score.alias("score")
        )
    )
