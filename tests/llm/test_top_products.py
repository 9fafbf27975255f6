import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskframe.llm import norm_buckets, top_products
from riskframe.llm.norm_buckets import NO_SCORE, VectorBlock, search_block
from riskframe.llm.top_products import quantize, top_inner_products
from tests.llm.made_up import make_documents

SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_products(queries, candidates, k):
    for query_id, query_vector in queries.items():
        scores = [
            (-sum(x * y for x, y in zip(query_vector, vector)), key)
            for key, vector in candidates.items()
            if key != query_id
        ]
        for rank, (score, key) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, key, -score


def make_scaled_vectors(count, dim, spread):
    rng = np.random.default_rng(dim)
    scales = 50 * rng.lognormal(0, spread, (count, 1))
    return (rng.normal(size=(count, dim)) * scales).astype(np.int64)


@pytest.mark.parametrize(("width", "spread"), [(2, 0.1), (3, 1.0), (6, 0.5)])
def test_length_and_coordinate_pruning_reduce_work_and_stay_exact(
    monkeypatch, width, spread
):
    vectors = make_scaled_vectors(1_500, width, spread)
    block = VectorBlock(
        np.arange(len(vectors)), vectors, np.linalg.norm(vectors, axis=1)
    )
    query_counts = {}

    def make_spy(prune):
        def spy(queries, *args):
            query_counts[prune] = query_counts.get(prune, 0) + len(queries)
            return prune(queries, *args)

        return spy

    monkeypatch.setattr(norm_buckets, "BUCKET_VECTORS", 15)
    for name in ("prune_by_length", "prune_by_coordinates"):
        monkeypatch.setattr(norm_buckets, name, make_spy(getattr(norm_buckets, name)))
    actual = search_block(block[:60], np.full(60, NO_SCORE), block, 5)
    expected = brute_force_top_products(
        dict(enumerate(vectors[:60].tolist())), dict(enumerate(vectors.tolist())), 5
    )
    assert actual.T.tolist() == [
        [query_id, key, score] for query_id, _, key, score in expected
    ]
    assert len(query_counts) == 2 and sum(query_counts.values()) < 60 * 100 / 2


def test_matches_brute_force_across_many_tiles(spark):
    vectors = dict(enumerate(make_scaled_vectors(400, 4, 1.0).tolist()))
    vectors |= {key: [900, -900, 1, 0] for key in range(400, 600)}
    vectors |= {
        600: [0, 0, 0, 0],
        610: [],
        620: [-7],
        630: [2 * 10**9, 1],
        631: [2 * 10**9, 3],
    }
    invalid_rows = [(700, None), (710, [1, None]), (None, [10**6] * 4)]
    df = make_documents(
        spark, [*vectors.items(), (620, [-7]), (620, [-8]), *invalid_rows], SCHEMA
    )
    actual = top_inner_products(
        df.filter("vec_id % 10 = 0"), df, 5, block_queries=25, shard_vectors=40
    )
    queries = {key: vector for key, vector in vectors.items() if key % 10 == 0}
    assert sorted(actual.collect()) == sorted(
        brute_force_top_products(queries, vectors, 5)
    )


@pytest.mark.parametrize(
    "vectors", [{}, {1: [3], 2: [-2], 3: [-2]}], ids=["empty", "few"]
)
def test_returns_all_candidates_when_fewer_than_k(spark, vectors):
    df = make_documents(spark, vectors.items(), SCHEMA)
    assert sorted(top_inner_products(df, df, 5).collect()) == [
        *brute_force_top_products(vectors, vectors, 5)
    ]


def test_large_norm_vectors_are_ranked_unless_a_returned_score_overflows(spark):
    vectors = {
        1: [128, 1],
        2: [256 * 2 * 10**7, 0],
        3: [5, 5],
        4: [-(2**62), 2**62],
        5: [0, 9],
    }
    df = make_documents(spark, vectors.items(), SCHEMA)
    actual = top_inner_products(df.filter("vec_id <= 3"), df, 3)
    queries = {key: vectors[key] for key in (1, 2, 3)}
    assert sorted(actual.collect()) == [*brute_force_top_products(queries, vectors, 3)]
    with pytest.raises(Exception, match="query 5 exceeds a long"):
        top_inner_products(df.filter("vec_id = 5"), df, 1).collect()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = make_documents(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    actual = sorted(df.select("vec_id", quantize(col("embedding"), 256)).collect())
    assert [vector for _, vector in actual] == [[128, -1], [], None, None, None, None]


def test_band_is_replicated_only_for_queries_that_need_it(spark, monkeypatch):
    replica_counts = {}
    original_tiled = top_products._tiled

    def spy(*args):
        tiled_dfs = original_tiled(*args)
        replica_counts.update(tiled_dfs[1].groupBy("id").count().collect())
        return tiled_dfs

    monkeypatch.setattr(top_products, "_tiled", spy)
    monkeypatch.setattr(top_products, "QUERIES_AT_ONCE", 4)
    # High-norm vectors satisfy every query but the last, which needs the largest low-norm ones.
    candidates = [[1_100 + key, 0] if key < 20 else [-key, 1] for key in range(60)]
    queries = {100 + key: [1 + key, key % 3] for key in range(49)} | {200: [-1, 0]}
    dfs = (
        make_documents(spark, rows, SCHEMA)
        for rows in (queries.items(), enumerate(candidates))
    )
    actual = top_inner_products(*dfs, 2, block_queries=10, shard_vectors=8).collect()
    expected = []
    for key, vector in queries.items():
        scores = np.dot(candidates, vector).tolist()
        top_ids = sorted(range(60), key=lambda idx: -scores[idx])[:2]
        expected += [
            (key, rank, idx, scores[idx]) for rank, idx in enumerate(top_ids, start=1)
        ]
    assert sorted(actual) == expected
    assert replica_counts == dict.fromkeys(range(20), 5) | dict.fromkeys(
        range(55, 60), 1
    )
