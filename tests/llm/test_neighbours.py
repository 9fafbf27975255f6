import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from riskframe.llm import neighbours, queries
from riskframe.llm.neighbours import (
    build_index,
    choose_factor,
    load_index,
    nearest_neighbours,
    recall,
)
from riskframe.llm.vantage_tree import Shard
from tests.llm.made_up import make_documents

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, math.inf]]


def table(spark, rows):
    rows = [
        (vec_id, None if vector is None else list(vector)) for vec_id, vector in rows
    ]
    return make_documents(spark, rows, "vec_id long, embedding array<double>")


def brute_force_neighbours(vectors, k, step):
    """Return exact k-NN rows (query_id, rank, vec_id, distance) for every ``step``-th vector."""
    results = []
    for query_id in range(0, len(vectors), step):
        distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1)).tolist()
        ranked = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, dist)
            for rank, (dist, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def search(spark, vectors, k, step, factor, shard_vectors=100):
    vectors_df = table(spark, enumerate(vectors))
    shard_bytes = shard_vectors * vectors[0].nbytes
    queries_df = vectors_df.where(f"vec_id % {step} = 0")
    return nearest_neighbours(
        queries_df, vectors_df, k, factor, shard_bytes=shard_bytes, leaf_vectors=8
    )


def make_clustered_vectors(num_vectors, dim, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(rng.choice(rng.normal(0, 4, (20, dim)), num_vectors))


def make_edge_case_vectors():
    rng = np.random.default_rng(1)
    clustered = make_clustered_vectors(600, 5)
    return {
        "clusters": clustered,
        "ties": rng.integers(1, 4, (600, 4)).astype(float),
        "a third copies": np.where(
            np.arange(600)[:, None] % 3, clustered, clustered[0]
        ),
        "near copies far out": 1e6
        + 1e-7 * clustered * (np.arange(600)[:, None] % 50 > 0)
        + clustered[0],
        "all equal": np.ones((300, 2)),
    }


@pytest.mark.parametrize("name", make_edge_case_vectors())
def test_factor_one_is_exact(spark, name):
    vectors = make_edge_case_vectors()[name]
    assert sorted(
        search(spark, vectors, 6, 7, factor=1).collect()
    ) == brute_force_neighbours(vectors, 6, 7)


def test_larger_factor_respects_distance_bound_but_lowers_recall(spark):
    vectors = make_clustered_vectors(1_500, 6)
    exact_df, approx_df = (
        search(spark, vectors, 5, 10, factor).checkpoint() for factor in (1, 20)
    )
    for exact, approx in zip(
        sorted(exact_df.collect()), sorted(approx_df.collect()), strict=True
    ):
        assert (
            approx[:2] == exact[:2] and exact.score <= approx.score <= 20 * exact.score
        )
        assert approx.score == pytest.approx(
            math.dist(*vectors[[approx.query_id, approx.vec_id]])
        )
    pairs = [
        set(df.select("query_id", "vec_id").collect()) for df in (exact_df, approx_df)
    ]
    assert (
        recall(approx_df, exact_df)
        == len(pairs[0] & pairs[1]) / 750
        < recall(exact_df, exact_df)
        == 1
    )


def test_tree_pruning_increases_with_factor():
    vectors = make_clustered_vectors(20_000, 8)
    comparisons = []
    recalls = []
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(vectors, 10, 400)
    }
    for factor in (1, neighbours.DEFAULT_APPROXIMATION_FACTOR, 8):
        ids = np.arange(len(vectors))
        shard = Shard.grown(ids, vectors, 11)
        query_ids = ids[::400]
        query_indices, neighbour_ids, _ = shard.search(
            vectors[query_ids], np.full(len(query_ids), np.inf), factor
        )
        comparisons.append(shard.comparisons / len(query_ids) / len(vectors))
        recalls.append(
            len(
                ground_truth
                & set(zip(query_ids[query_indices].tolist(), neighbour_ids.tolist()))
            )
            / len(ground_truth)
        )
    assert 0.4 > comparisons[0] > comparisons[1] > comparisons[2]
    assert recalls[0] == 1 and recalls[1] > 0.95


@pytest.fixture
def sent(monkeypatch):
    """Record the per-shard row counts and the layout for each shuffle to the shards."""
    shuffles = []
    original_placed = neighbours._ShardLayout.placed

    def spy(layout, df):
        shuffles.append(
            (df.groupBy("cell", "part").count().toPandas()["count"], layout)
        )
        return original_placed(layout, df)

    monkeypatch.setattr(neighbours._ShardLayout, "placed", spy)
    return shuffles


def test_queries_skip_most_shards_and_hot_vector_spans_multiple_shards(spark, sent):
    vectors = make_clustered_vectors(3_000, 3)
    vectors[1::3] = vectors[1]
    search(spark, vectors, 3, 30, factor=1)
    (candidate_counts, layout), (first_pass_counts, _), (second_pass_counts, _) = sent
    assert (
        candidate_counts.sum() == 3_000
        and candidate_counts.max() < 140
        and first_pass_counts.sum() == 100
    )
    assert (
        max(layout.shards) >= 10
        and second_pass_counts.sum() < 100 * sum(layout.shards) / 5
    )


def test_deduplicates_queries_and_excludes_only_self_matches(spark, sent):
    vectors = make_clustered_vectors(900, 3)
    vectors[::3] = vectors[0]
    result_rows = search(spark, vectors, 4, 3, factor=1, shard_vectors=30).collect()
    assert sorted(result_rows) == brute_force_neighbours(vectors, 4, 3)
    (_, layout), (first_pass_counts, _), (second_pass_counts, _) = sent
    assert (
        max(layout.shards) >= 10
        and first_pass_counts.sum() == 1
        and second_pass_counts.max() == 1
    )


def test_excludes_candidate_with_same_id_but_different_vector(spark):
    candidates_df = table(spark, [(vec_id, [float(vec_id)]) for vec_id in range(1, 6)])
    queries_df = table(spark, [(2, [1.25]), (5, [1.25]), (9, [1.25])])
    result_rows = (
        nearest_neighbours(queries_df, candidates_df, 2, factor=1)
        .sort("query_id", "rank")
        .collect()
    )
    assert [row.vec_id for row in result_rows] == [1, 3, 1, 2, 1, 2]


def test_saved_index_can_be_loaded_and_searched(spark, tmp_path):
    vectors = make_clustered_vectors(400, 4)
    index_path = str(tmp_path / "odd name=50%25 é")
    vectors_df = table(spark, enumerate(vectors))
    build_index(vectors_df, 5, index_path, leaf_vectors=4)
    index = load_index(spark, index_path)
    queries_df = vectors_df.where("vec_id % 9 = 0")
    assert sorted(
        index.search(queries_df, 3, factor=1).collect()
    ) == brute_force_neighbours(vectors, 3, 9)
    higher_dim_df = table(spark, [(-1, [*vectors[7], 3.0, 4.0])])
    assert index.search(higher_dim_df, 1, factor=1).collect() == [(-1, 1, 7, 5.0)]
    assert choose_factor(index, queries_df, 1.0, [1.001, 1_000]) == 1.001
    with pytest.raises(ValueError, match="1 to 5"):
        index.search(queries_df, 6)
    with pytest.raises(AnalysisException, match="already exists"):
        build_index(vectors_df, 5, index_path)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [1.0]), (2, [1.0, 2.0]), (3, [1.0, 0.0, 2.0]), (3, [0.5]), (1, [1.0])]
    vectors_df = table(
        spark, [*rows, (None, [1.0]), *enumerate(INVALID_VECTORS, start=10)]
    )
    result_df = nearest_neighbours(
        vectors_df.where("vec_id NOT IN (2, 3)"), vectors_df, 5
    )
    assert sorted(result_df.collect()) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]
    for inputs in (
        (vectors_df.limit(0), vectors_df),
        (vectors_df, vectors_df.limit(0)),
    ):
        empty_df = nearest_neighbours(*inputs, 5)
        assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
    with pytest.raises(ValueError):
        nearest_neighbours(vectors_df, vectors_df, 5, factor=0.5)


def test_approximate_neighbours_query_has_high_recall(spark, small_tables):
    embeddings = (
        pd.read_parquet(f"{small_tables}/embeddings.parquet")
        .set_index("vec_id")
        .embedding
    )
    ground_truth = brute_force_neighbours(
        np.stack(embeddings[range(len(embeddings))]).astype(float), 10, 100
    )
    result_rows = queries.approximate_neighbours(spark, small_tables).collect()
    assert len(result_rows) == len(ground_truth) and len(
        set(result_rows) & set(ground_truth)
    ) >= 0.9 * len(ground_truth)
