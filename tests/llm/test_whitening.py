import math

import numpy as np
import pandas as pd
import pytest

from riskframe.llm import queries, whitening
from riskframe.llm.bidiagonal import bidiagonalise, dqds, leading_directions
from riskframe.llm.whitening import (
    fit_whitening,
    load_whitening,
    save_whitening,
    unwhiten,
    whiten,
)
from tests.llm.made_up import make_documents, get_physical_plan, untouched

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def make_embeddings(spark, vectors, element_type="double"):
    rows = [
        (key, None if vector is None else list(vector))
        for key, vector in enumerate(vectors)
    ]
    return make_documents(spark, rows, f"vec_id long, embedding array<{element_type}>")


def make_matrix_with_singular_values(values, seed=0):
    """Return a random dense matrix with the given singular values."""
    bases = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(2, len(values), len(values)))
    ).Q
    return bases[0] * values @ bases[1]


def test_householder_bidiagonalisation_preserves_gram_matrix():
    matrix = make_matrix_with_singular_values(np.arange(1, 8))
    diagonal, superdiagonal, right_basis = bidiagonalise(matrix)
    reconstructed = (np.diag(diagonal) + np.diag(superdiagonal, 1)) @ right_basis.T
    np.testing.assert_allclose(
        reconstructed.T @ reconstructed, matrix.T @ matrix, atol=1e-12
    )


@pytest.mark.parametrize("seed", range(5))
def test_dqds_preserves_relative_accuracy_of_tiny_singular_values(seed):
    q, e = 10.0 ** np.random.default_rng(seed).uniform(-24, 0, (2, 12))
    values = dqds(q, e[1:])
    assert np.log(values).sum() == pytest.approx(np.log(q).sum(), abs=1e-11)
    assert values.sum() == pytest.approx(q.sum() + e[1:].sum(), rel=1e-13)


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 2, 64),
        10.0 ** -np.linspace(0, 8, 30),
        np.ones(40),
        np.repeat([3.0, 1.0, 1e-3], 9),
        1 + 1e-14 * np.arange(25),
        1 + 1e-9 * np.arange(25),
        1 + 4e-4 * np.arange(25),
        np.r_[5, 5, 2, np.zeros(20)],
        np.array([2.0]),
    ],
    ids="even graded equal repeated rounding close near deficient single".split(),
)
def test_directions_are_singular_vectors(values):
    expected = np.sort(values[values > 0])[::-1]
    for matrix in (
        np.diag(values),
        *(make_matrix_with_singular_values(values, seed) for seed in range(20)),
    ):
        actual, vectors = leading_directions(matrix, None)
        np.testing.assert_allclose(actual, expected, rtol=1e-13, atol=1e-15)
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(actual)), atol=1e-10)
        left_vectors = matrix @ vectors.T / actual
        np.testing.assert_allclose(
            left_vectors.T @ left_vectors, np.eye(len(actual)), atol=1e-7
        )
        np.testing.assert_allclose(
            matrix.T @ matrix @ vectors.T, vectors.T * actual**2, 0, 1e-11
        )
        np.testing.assert_array_equal(leading_directions(matrix, 2)[0], actual[:2])


def test_matches_dense_svd_after_multiple_merges(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TRIANGLES_PER_MERGE", 2)
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(900, 6))
        @ make_matrix_with_singular_values(10.0 ** -np.arange(0, 9, 1.5))
        + 3
    )
    df = make_embeddings(spark, [*vectors, *[vectors[0]] * 400, *INVALID_VECTORS])
    model = fit_whitening(df)
    left, values, _ = np.linalg.svd(
        vectors - 3 - (vectors - 3).mean(axis=0), full_matrices=False
    )
    np.testing.assert_allclose(model.variances, values**2 / 900, rtol=1e-7)
    assert model.centre.count == 900 and model.identity_error < 1e-7

    result = whiten(df, model)
    assert "Exchange" not in get_physical_plan(result)
    rows = sorted(result.collect(), key=lambda row: row.vec_id)
    actual = np.array([row.whitened for row in rows[:900]])
    np.testing.assert_allclose(
        actual, left * 30 * np.sign(actual[0] * left[0]), atol=1e-6
    )
    assert [row.whitened for row in rows[900:]] == [rows[0].whitened] * 400 + [None] * 4
    assert all(map(untouched, rows))
    assert fit_whitening(df, 1, distinct=False).centre.count == 1_300


def test_large_mean_does_not_reduce_accuracy(spark):
    vectors = np.random.default_rng(1).integers(-9, 9, (200, 5))
    df, shifted_df = (
        make_embeddings(spark, (vectors + offset).tolist(), "long")
        for offset in (0, 2**52)
    )
    np.testing.assert_allclose(
        fit_whitening(shifted_df).variances, fit_whitening(df).variances, 1e-12
    )


@pytest.mark.parametrize(
    ("vectors", "variances"),
    [
        ([], []),
        (INVALID_VECTORS, []),
        ([[]], []),
        ([[1.0, 2.0]] * 3, []),
        ([[1.0, 2.0, 3.0], [1.0, 2.0]], [2.25]),
        ([*np.eye(3), *-np.eye(3)], [1 / 3] * 3),
    ],
    ids=["empty", "unusable", "no dimension", "copies", "short", "ties"],
)
def test_zero_variance_components_are_dropped(spark, tmp_path, vectors, variances):
    df = make_embeddings(spark, vectors)
    model = fit_whitening(df, 4)
    assert model.variances == pytest.approx(variances) and model.identity_error < 1e-12
    results = [row.whitened for row in whiten(df, model).collect()]
    valid = [vector for vector in results if vector is not None]
    assert len(results) == len(vectors) and all(
        len(vector) == len(variances) for vector in valid
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    query_rows = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(query_rows) == len(valid) * len(variances)


def test_whitened_embeddings_query_matches_numpy_reference(
    spark, small_tables, tmp_path
):
    inputs = (
        pd.read_parquet(f"{small_tables}/embeddings.parquet")
        .embedding.map(list)
        .tolist()
    )
    inputs += [*inputs[:30], [1e5] * len(inputs[0])]
    make_embeddings(spark, inputs + INVALID_VECTORS, "float").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = (
        queries.whitened_embeddings(spark, str(tmp_path))
        .sort("vec_id", "component")
        .toArrow()
    )

    x = np.floor(256 * np.array(inputs, float)).astype(int)
    distinct = np.unique(x, axis=0)
    n = len(distinct)
    covariance = np.cov(distinct.T, bias=True)
    eigenvalues, eigenvectors = (arr[..., :-5:-1] for arr in np.linalg.eigh(covariance))
    deviations = (
        ((n * x - distinct.sum(axis=0)).astype(object) ** 2)
        .sum(axis=1)
        .repeat(4)
        .tolist()
    )
    assert actual["component"].to_pylist() == [1, 2, 3, 4] * len(inputs)
    assert (
        set(actual["n"].to_pylist()) == {n}
        and actual["wide_deviation"].to_pylist() == deviations
    )
    assert actual["deviation"].to_pylist() == [*deviations[:-4], *[None] * 4]
    whitened = actual["whitened"].to_numpy().reshape(-1, 4)
    expected = (x - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    np.testing.assert_allclose(
        whitened, expected * np.sign(expected[0] * whitened[0]), atol=1e-2
    )
    np.testing.assert_allclose(
        actual["explained"][:4], eigenvalues / covariance.trace(), rtol=1e-4
    )
    assert 0 < actual["identity_error"].unique().to_pylist()[0] < 1e-9


def test_identity_error_detects_incorrect_singular_values(spark, monkeypatch):
    def double_singular_values(matrix, count):
        values, directions = leading_directions(matrix, count)
        return 2 * values, directions

    monkeypatch.setattr(whitening, "leading_directions", double_singular_values)
    model = fit_whitening(make_embeddings(spark, [[1.0], [2.0], [4.0]]))
    assert model.identity_error == pytest.approx(0.75)
    with pytest.raises(Exception, match="2 components instead of 1"):
        whiten(make_embeddings(spark, [[1.0, 2.0]]), model).collect()


@pytest.mark.parametrize("components", [None, 2])
def test_loaded_model_matches_original_and_inverts_whitening(
    spark, tmp_path, components
):
    vectors = 50 + np.random.default_rng(4).normal(
        size=(200, 5)
    ) @ make_matrix_with_singular_values(np.arange(1, 6))
    df = make_embeddings(spark, [*vectors, *INVALID_VECTORS])
    path = str(tmp_path / "fit.json")
    model = fit_whitening(df, components)
    save_whitening(spark, model, path)
    loaded = load_whitening(spark, path)
    actual = sorted(unwhiten(whiten(df, loaded), loaded).collect())
    assert [row[:-1] for row in actual[:200]] == sorted(whiten(df, model).collect())[
        :200
    ]

    centred = vectors - vectors.mean(axis=0)
    principal_axes = np.linalg.svd(centred).Vh[:components]
    expected = vectors.mean(axis=0) + centred @ principal_axes.T @ principal_axes
    np.testing.assert_allclose(
        [row.restored for row in actual[:200]], expected, atol=1e-10
    )
    assert [row.restored for row in actual[200:]] == [None] * len(INVALID_VECTORS)
    assert all(map(untouched, actual))


def test_empty_model_can_be_saved_but_does_not_overwrite_existing_file(spark, tmp_path):
    empty_df = make_embeddings(spark, [])
    path = str(tmp_path / "fit.json")
    save_whitening(spark, fit_whitening(empty_df), path)
    loaded = load_whitening(spark, path)
    assert unwhiten(whiten(empty_df, loaded), loaded).collect() == []
    with pytest.raises(FileExistsError):
        save_whitening(spark, loaded, path)
