"""Approximate nearest neighbours by Euclidean distance, with a vantage-point tree per shard.

A small tree built on a sample partitions the space into cells, and large cells are split into
several shards. Each query first searches one shard of its own cell to get a search radius. It is
then routed only to the other shards whose cells intersect that radius, which return only the
matches within it.

Shard trees are built once and persisted. A search shuffles the queries, never the index: each task
loads one shard from storage and streams any number of queries through it. Queries are deduplicated
by vector, to avoid all-pairs comparisons within a large group of duplicates.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from riskframe.functions.batches import group_by_key
from riskframe.llm.arrays import long_array
from riskframe.llm.rows import column, uniform
from riskframe.llm.vantage_tree import LEAF_VECTORS, SHARD_SCHEMA, Shard, VantageTree
from riskframe.llm.vectors import is_finite, to_padded_matrix
from riskframe.operators.joins import salted_join
from riskframe.session import new_shared_path, checkpoint, broadcast_object
from riskframe.sources import storage

DEFAULT_APPROXIMATION_FACTOR = 2.0
CANDIDATE_FACTORS = (8.0, 4.0, 2.0, 1.5)
SHARD_BYTES = 64 << 20
MIN_SHARDS = 6
SAMPLE_BYTES = 64 << 20
SAMPLE_PER_CELL = 32
QUERY_BLOCK_SIZE = 4_096
DIGEST_BYTES = 16

_SHARD_KEYS = ["cell", "part"]


@dataclass(frozen=True)
class _ShardLayout:
    """The broadcast tree that routes vectors to cells, and the number of shards per cell."""

    tree: Broadcast
    width: int
    shards: tuple[int, ...] = ()

    def at_home(self, df: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each row's vector."""
        tree, width = self.tree, self.width

        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(tree.value.home(to_padded_matrix(vectors, width)))

        return df.withColumn("cell", arrow_udf(assign_cell, "long")("vector"))

    @property
    def parts(self) -> Column:
        return get(long_array(self.shards), col("cell").cast("int"))

    def dealt(self, df: DataFrame) -> DataFrame:
        """Add ``part``, the row's shard within its cell, by hashing its id."""
        return df.withColumn("part", pmod(xxhash64("id"), self.parts))

    def abroad(self, queries: DataFrame, factor: float) -> DataFrame:
        """Replicate each query to every shard it still needs to search, excluding its own."""
        tree, width = self.tree, self.width
        queries = queries.withColumn("own", struct(*_SHARD_KEYS)).drop(*_SHARD_KEYS)

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = to_padded_matrix(batch["vector"], width)
                radii = batch["radius"].to_numpy()
                for cell, query_idx in tree.value.within(vectors, radii / factor):
                    yield batch.take(query_idx).append_column(
                        "cell", pa.repeat(cell, len(query_idx))
                    )

        routed = queries.mapInArrow(route, queries.selectExpr("*", "0L AS cell").schema)
        replicated = routed.withColumn(
            "part", explode(sequence(lit(0), self.parts - 1))
        )
        return replicated.filter(struct(*_SHARD_KEYS) != col("own")).drop("own")

    def placed(self, df: DataFrame) -> DataFrame:
        """Replace cell and part with a ``shard`` id, and repartition to one partition per shard."""
        cell_offset = get(
            long_array(np.cumsum([0, *self.shards])), col("cell").cast("int")
        )
        sharded = df.withColumn("shard", (cell_offset + col("part")).cast("int"))
        return sharded.drop(*_SHARD_KEYS).repartitionById(sum(self.shards), "shard")


def _usable(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int, int]:
    """Return the valid vectors deduplicated by ``id``, their count and their maximum dimension."""
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    vectors = vectors.filter("id IS NOT NULL AND exists(vector, x -> x != 0)")
    vectors = vectors.filter(is_finite(col("vector")))
    vectors = checkpoint(vectors.groupBy("id").agg(F.max("vector").alias("vector")))
    count, width = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return vectors, count, width or 0


def _plan_shards(
    candidates: DataFrame, count: int, width: int, shard_bytes: int
) -> _ShardLayout:
    """Build cells from a sample of at most ``SAMPLE_BYTES``, then shard them by full row counts."""
    spark = candidates.sparkSession
    if not count:
        return _ShardLayout(
            broadcast_object(spark, VantageTree(np.zeros((1, width)), np.zeros(1))),
            width,
            (1,),
        )
    vectors_per_shard = math.ceil(min(shard_bytes / (8 * width), count / MIN_SHARDS))
    sample_size = min(
        SAMPLE_PER_CELL * math.ceil(count / vectors_per_shard),
        1 + SAMPLE_BYTES // (8 * width),
    )
    sample_key = uniform(lit("cells"), col("id"))
    sample = (
        candidates.filter(sample_key * count < 2 * sample_size + 100)
        .orderBy(sample_key, "id")
        .limit(sample_size)
    )
    tree, _ = VantageTree.grown(
        to_padded_matrix(sample.toArrow()["vector"], width), SAMPLE_PER_CELL
    )
    broadcast_tree = broadcast_object(spark, tree)
    cell_counts = dict(
        _ShardLayout(broadcast_tree, width)
        .at_home(candidates)
        .groupBy("cell")
        .count()
        .collect()
    )
    shard_counts = (
        math.ceil(cell_counts.get(cell, 1) / vectors_per_shard)
        for cell in range(tree.leaves)
    )
    return _ShardLayout(broadcast_tree, width, tuple(shard_counts))


def _top_k_per_query(query_digests: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest ``matches`` per ``query_id`` by ``digest``, excluding self-matches."""
    rank_window = Window.partitionBy("digest").orderBy("score", "id")
    top_matches = matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k + 1
    )
    neighbour_lists = top_matches.groupBy("digest").agg(
        expr("sort_array(collect_list(struct(score, id))) near")
    )
    neighbours = F.slice(F.filter("near", lambda x: x["id"] != col("query_id")), 1, k)
    joined = salted_join(query_digests, neighbour_lists.hint("merge"), ["digest"])
    ranked = joined.select("query_id", posexplode(neighbours))
    return ranked.selectExpr("query_id", "pos + 1 AS rank", "col.id", "col.score")


def _check_factor(factor: float) -> None:
    if not 1 <= factor < math.inf:
        raise ValueError("The factor must be finite and at least 1")


@dataclass(frozen=True, eq=False)
class NeighbourIndex:
    """A sharded index stored at ``location`` that supports queries for up to ``k`` neighbours.

    ``cells`` routes vectors, ``shards`` holds each cell's shard count, and ``vacant`` lists the
    empty shards, which have no file. The shard trees are only ever read by executors.
    """

    location: str
    k: int
    cells: VantageTree
    shards: tuple[int, ...]
    vacant: frozenset[int]

    def _answers(
        self, queries: DataFrame, layout: _ShardLayout, k: int, factor: float
    ) -> DataFrame:
        """Search each shard for matches within the ``radius`` of the queries routed to it."""
        trees_uri = storage.to_arrow_uri(queries.sparkSession, f"{self.location}/trees")
        width, empty_shards = layout.width, self.vacant

        def load_shard(shard_id: int) -> Shard:
            table = pq.read_table(
                f"{trees_uri}/shard={shard_id}", partitioning=None, use_threads=False
            )
            return Shard.from_table(table, k, width)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            load_cached_shard = lru_cache(maxsize=1)(load_shard)
            for batch in batches:
                by_shard = group_by_key(
                    batch["shard"].to_numpy(), np.arange(len(batch))
                )
                for shard_id in by_shard.keys() - empty_shards:
                    for start in range(0, len(by_shard[shard_id]), QUERY_BLOCK_SIZE):
                        block = batch.take(
                            by_shard[shard_id][start : start + QUERY_BLOCK_SIZE]
                        )
                        vectors = to_padded_matrix(block["vector"], width)
                        radii = block["radius"]
                        query_idx, *matches = load_cached_shard(shard_id).search(
                            vectors, radii.to_numpy(), factor
                        )
                        digests = block["id"].take(query_idx)
                        yield pa.record_batch(
                            [digests, *matches], ["digest", "id", "score"]
                        )

        return layout.placed(queries).mapInArrow(
            search_partition, "digest binary, id long, score double"
        )

    def _found(
        self, vectors: DataFrame, width: int, k: int, factor: float
    ) -> DataFrame:
        """Return a superset of the ``k`` nearest for each of ``vectors``, whose ``id`` is a digest."""
        cells = self.cells.widened(max(width, self.cells.width))
        layout = _ShardLayout(
            broadcast_object(vectors.sparkSession, cells), cells.width, self.shards
        )
        vectors = checkpoint(layout.dealt(layout.at_home(vectors)))
        local_matches = checkpoint(
            self._answers(
                vectors.withColumn("radius", lit(math.inf)), layout, k, factor
            )
        )
        radii = local_matches.groupBy(col("digest").alias("id")).agg(
            when(F.count("*") == k, F.max("score")).alias("radius")
        )
        bounded = vectors.join(radii.hint("merge"), "id", "left").fillna(
            math.inf, "radius"
        )
        return local_matches.union(
            self._answers(layout.abroad(bounded, factor), layout, k, factor)
        )

    def search(
        self,
        queries: DataFrame,
        k: int | None = None,
        factor: float = DEFAULT_APPROXIMATION_FACTOR,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's ``k`` nearest as ``query_id``, 1-based ``rank``, id and ``score``.

        A branch is pruned unless it could contain a vector ``factor`` times closer than the current
        k-th neighbour. With a factor of 1 the search is exact; otherwise each distance is at most
        ``factor`` times the true distance at that rank. Scores are always exact distances.

        A query never matches its own id, and ties go to the smaller id. If there are fewer than
        ``k`` vectors, all are returned. Queries are filtered, deduplicated and padded in the same
        way as the candidates in :func:`build_index`.
        """
        _check_factor(factor)
        k = self.k if k is None else k
        if not 1 <= k <= self.k:
            raise ValueError(f"This index answers for 1 to {self.k} neighbours")
        queries, _, width = _usable(queries, id_column, vector_column)
        digest = unhex(sha2(col("vector").cast("string"), 256)).substr(1, DIGEST_BYTES)
        distinct_vectors = queries.select(digest.alias("id"), "vector").distinct()
        # Fetch one extra neighbour, since the results may include the query itself.
        matches = self._found(distinct_vectors, width, k + 1, factor)
        query_digests = checkpoint(
            queries.select(col("id").alias("query_id"), digest.alias("digest"))
        )
        return _top_k_per_query(query_digests, matches, k).withColumnRenamed(
            "id", id_column
        )


def build_index(
    candidates: DataFrame,
    k: int,
    location: str | None = None,
    *,
    shard_bytes: int = SHARD_BYTES,
    leaf_vectors: int = LEAF_VECTORS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NeighbourIndex:
    """Index every candidate at an unused ``location``, by default in the shared folder.

    Rows with a null id are dropped, as are vectors that are null, zero or have a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector, and short vectors are
    zero-padded. Other columns are ignored, and an index built from an empty table returns no
    matches. A task holds about ``shard_bytes`` of candidates, even if all are identical. Sampling
    only determines the shard layout; every candidate is assigned to a shard.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    location = location or new_shared_path(spark, "neighbours")
    candidates, count, width = _usable(candidates, id_column, vector_column)
    layout = _plan_shards(candidates, count, width, shard_bytes)

    def build_shard(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        vectors = to_padded_matrix(table["vector"], width)
        leaves = Shard.grown(
            table["id"].to_numpy(), vectors, k + 1, leaf_vectors
        ).to_table()
        return leaves.append_column("shard", pa.repeat(key[0], len(leaves)))

    by_shard = layout.placed(layout.dealt(layout.at_home(candidates))).groupBy("shard")
    trees = by_shard.applyInArrow(build_shard, f"{SHARD_SCHEMA}, shard int")
    trees.write.parquet(f"{location}/trees", partitionBy="shard", compression="zstd")
    shard_dirs = set(storage.list_subfolders(spark, f"{location}/trees", "shard="))
    metadata = {
        "k": k,
        "vantages": layout.tree.value.vantages.tolist(),
        "medians": layout.tree.value.medians.tolist(),
        "shards": layout.shards,
        "vacant": [
            shard_id
            for shard_id in range(sum(layout.shards))
            if f"shard={shard_id}" not in shard_dirs
        ],
    }
    storage.write_text_atomic(spark, f"{location}/index.json", json.dumps(metadata))
    return load_index(spark, location)


def load_index(spark: SparkSession, location: str) -> NeighbourIndex:
    """Load an index written by :func:`build_index`; a partially written index cannot be loaded."""
    metadata = json.loads(storage.read_text(spark, f"{location}/index.json"))
    cells = VantageTree(np.array(metadata["vantages"]), np.array(metadata["medians"]))
    shard_counts = tuple(metadata["shards"])
    empty_shards = frozenset(metadata["vacant"])
    return NeighbourIndex(location, metadata["k"], cells, shard_counts, empty_shards)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    factor: float = DEFAULT_APPROXIMATION_FACTOR,
    *,
    shard_bytes: int = SHARD_BYTES,
    leaf_vectors: int = LEAF_VECTORS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Run :func:`build_index` on ``candidates``, followed by one :meth:`NeighbourIndex.search`."""
    _check_factor(factor)
    column_kwargs = {"id_column": id_column, "vector_column": vector_column}
    index = build_index(
        candidates,
        k,
        shard_bytes=shard_bytes,
        leaf_vectors=leaf_vectors,
        **column_kwargs,
    )
    return index.search(queries, k, factor, **column_kwargs)


def recall(retrieved: DataFrame, exact: DataFrame, id_column: str = "vec_id") -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", id_column]
    hits = exact.select(join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(expr("coalesce(try_divide(count(hit), count(*)), 1D)")).first()[0]


def choose_factor(
    index: NeighbourIndex,
    sample_queries: DataFrame,
    target_recall: float = 0.95,
    factors: Sequence[float] = CANDIDATE_FACTORS,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return the largest factor that reaches ``target_recall`` on ``sample_queries``, else 1."""
    column_kwargs = {"id_column": id_column, "vector_column": vector_column}
    exact = checkpoint(index.search(sample_queries, factor=1, **column_kwargs))
    for factor in sorted(factors, reverse=True):
        if (
            recall(
                index.search(sample_queries, factor=factor, **column_kwargs),
                exact,
                id_column,
            )
            >= target_recall
        ):
            return factor
    return 1.0
