import math
import time
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa

from riskframe.functions import scoring
from riskframe.functions.batches import Batch, EncodedBatch, deserialize_batches
from riskframe.ml import Preprocessor
from riskframe.models.design import DesignMatrix, Encoder
from riskframe.models.specs import Boosting, Forest, Logistic, ModelSpec
from riskframe.models.terms import Term, get_features_from_terms
from riskframe.operators.preprocessing import fit_terms
from riskframe.operators.scoring import score
from riskframe.roles import ICU_ROLES
from riskframe.session import create_small_dataframe
from riskframe.sources.model_store import load_models, save_models
from riskframe.training import logistic
from riskframe.training.binning import Binning
from riskframe.training.dataset import EVERY_ROW, TrainingBatch
from riskframe.training.validation import fit_models
from tests import brute_force
from tests.made_up import as_batch, to_spark


def test_sparse_operations_match_dense_matrix(design, rows, local_rows):
    rng = np.random.default_rng(0)
    # Use a random term order, with one category duplicated and another omitted.
    terms = [
        design.terms[i] for i in rng.permutation([*range(len(design.terms) - 1), -2])
    ]
    features = get_features_from_terms(terms)
    sparse = Encoder(terms, features).encode(as_batch(rows, features))
    dense = brute_force.design_matrix(terms, local_rows).T
    coefficients = rng.normal(size=(3, len(terms)))
    weights = rng.random((2, len(local_rows)))
    term_subset = rng.permutation(len(terms))[: len(terms) // 2]
    icu_terms = np.flatnonzero([term.raw_feature == "icu_type" for term in terms])
    term_indices, row_indices = rng.integers(0, dense.shape, (500, 2)).T
    for actual, expected in [
        ([sparse[term] for term in range(len(terms))], dense),
        (
            sparse.reader(row_indices)(term_indices, np.arange(500)),
            dense[term_indices, row_indices],
        ),
        (sparse.times(coefficients), coefficients @ dense),
        (
            sum(contribution for _, contribution in sparse.parts(coefficients[0])),
            coefficients[0] @ dense,
        ),
        (sparse.sums(weights), weights @ dense.T),
        (sparse.sums(weights, squared=True), weights @ dense.T**2),
        (sparse.dense(term_subset), dense[term_subset]),
        (
            sparse.products(weights[0], term_subset),
            dense[term_subset] * weights[0] @ dense[term_subset].T,
        ),
        (
            sparse.products(weights[1], np.arange(len(terms))),
            dense * weights[1] @ dense.T,
        ),
        (
            sparse.forced(icu_terms)(dense[icu_terms, 0]).dense(icu_terms).T,
            [dense[icu_terms, 0]] * len(local_rows),
        ),
        (sparse.nonzero(), (*np.nonzero(dense.T), dense.T[dense.T != 0])),
    ]:
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_regrouped_products_deduplicate_terms_and_match_dense_matrix(
    design, rows, local_rows
):
    terms = design.varying_terms
    rng = np.random.default_rng(0)
    sparse = Encoder(terms, get_features_from_terms(terms)).encode(
        as_batch(rows, get_features_from_terms(terms))
    )
    dense = brute_force.design_matrix(terms, local_rows).T
    weights = rng.random(len(local_rows))
    names = [term.transformed_feature for term in terms]
    duplicates = {
        names[i]: names[canonical]
        for i, canonical in enumerate(sparse.stand_ins())
        if i != canonical
    }
    assert duplicates == {"mbp_copy": "d1_mbp_min"}
    for n_terms in (0, len(terms) // 2, len(terms)):
        term_subset = rng.permutation(len(terms))[:n_terms]
        expected = dense[term_subset] * weights @ dense[term_subset].T
        np.testing.assert_allclose(
            sparse.regrouped_products(weights, term_subset), expected, atol=1e-9
        )
        np.testing.assert_allclose(
            sparse.products(weights, term_subset, 0.25), expected, atol=1e-9
        )


def test_distinct_terms_with_equal_sums_are_not_deduplicated():
    matrix = DesignMatrix(
        np.array([[0.0, 1], [1, 0], [0, 1]]), np.arange(3), np.arange(3)
    )
    assert matrix.stand_ins().tolist() == [0, 1, 0]


def test_training_batches_stay_encoded_and_yield_identical_terms_and_bins(
    training, design
):
    binning = Binning(design, training.features)
    for batch in deserialize_batches(training.bundles.toArrow().to_batches()):
        row_indices = np.arange(0, len(batch), 3)
        encoded = TrainingBatch.read(batch).features.take(row_indices)
        decoded = Batch.read(batch["numbers"], batch["texts"]).take(row_indices)
        assert (
            isinstance(encoded, EncodedBatch)
            and encoded.places.nbytes <= decoded.numbers.nbytes / 4
        )
        np.testing.assert_array_equal(binning.bins(encoded), binning.bins(decoded))
        for terms in (design.terms, design.terms[::-2], design.terms[-1:]):
            encoder = Encoder(terms, training.features)
            np.testing.assert_array_equal(
                encoder.encode(encoded).cells, encoder.encode(decoded).cells
            )


def measure_scan_cost(n_categories, with_hessian=False):
    """Return CPU seconds and peak bytes for a loss and gradient scan (20,000 rows, 40 numeric features)."""
    rng, n_rows = np.random.default_rng(0), 20_000
    terms = [
        Term(f"x{i}", f"x{i}", "numeric", None, None, 0.0, 0.0, 1.0) for i in range(40)
    ]
    terms += [Term(f"unit_{i}", "unit", "text", str(i)) for i in range(n_categories)]
    vocabulary = pa.array(map(str, range(n_categories)))
    batch = Batch(
        rng.normal(size=(40, n_rows)), rng.choice(n_categories, (1, n_rows)), vocabulary
    )
    training_batch = TrainingBatch(np.arange(n_rows), rng.integers(0, 2, n_rows), batch)
    encoder = Encoder(terms, get_features_from_terms(terms))
    coefficients = np.zeros((4, len(terms) + 1))
    coupled_terms = np.arange(len(terms))
    hessian_weights = np.ones(4) if with_hessian else None
    request = logistic._ScanRequest(
        EVERY_ROW,
        encoder,
        coupled_terms,
        coefficients,
        np.ones((4, 2)),
        hessian_weights,
    )
    timings = []
    tracemalloc.start()
    for _ in range(7):
        start = time.thread_time()
        list(request.measure(training_batch))
        timings.append(time.thread_time() - start)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return np.array([min(timings), peak_bytes])


def test_scan_cost_is_similar_at_100x_cardinality():
    time_ratio, memory_ratio = measure_scan_cost(20_000) / measure_scan_cost(200)
    assert time_ratio < 3 and memory_ratio < 1.2


def test_hessian_scan_does_not_densify_categorical_features():
    _, memory_ratio = measure_scan_cost(600, with_hessian=True) / measure_scan_cost(
        6, with_hessian=True
    )
    assert memory_ratio < 1.3


def test_high_cardinality_fit_satisfies_optimality_conditions(spark):
    rng = np.random.default_rng(1)
    hospital_ids = rng.integers(0, 5_000, 20_000)
    x = rng.normal(size=20_000)
    labels = x + rng.normal(size=5_000)[hospital_ids] + rng.logistic(size=20_000) > 1
    stays_pdf = pd.DataFrame(
        {"hospital_death": labels.astype(int), "x": x, "hospital_id": hospital_ids}
    )
    train_df = to_spark(spark, stays_pdf.reset_index(names="encounter_id"))
    [model] = fit_models(train_df, [ModelSpec("wide", Logistic(tol=1e-7))])
    category_indices = np.unique(hospital_ids, return_inverse=True)[1]
    effects = model.coefficients[1:]
    x_scaled = (x - x.mean()) / x.std()
    risk = 1 / (
        1
        + np.exp(
            -model.intercept
            - model.coefficients[0] * x_scaled
            - effects[category_indices]
        )
    )
    np.testing.assert_allclose(
        effects, np.bincount(category_indices, labels - risk), atol=1e-3
    )


def test_models_distinguish_64_bit_codes_and_impute_nulls_with_mode(
    spark, tmp_path, monkeypatch
):
    large_id = 2**53
    schema = "encounter_id long, hospital_death int, hospital_id long"
    label_by_code = {
        large_id + 1: 1,
        large_id: 0,
        2**63 - 1: 1,
        2**63 - 2: 0,
        -(2**63): 1,
        1 - 2**63: 0,
        7: 0,
    }
    codes = [*label_by_code, large_id + 1, None] * 20
    records = [
        (key, label_by_code.get(code, 1), code) for key, code in enumerate(codes)
    ]
    train_df = create_small_dataframe(spark, records, schema)
    specs = [
        ModelSpec("linear", Logistic(c=100.0)),
        ModelSpec("forest", Forest(n_estimators=3, max_features=None)),
        ModelSpec("boosted", Boosting(max_iter=2, max_depth=4, learning_rate=1.0)),
    ]
    save_models(spark, fit_models(train_df, specs), str(tmp_path / "models"))
    models = load_models(spark, str(tmp_path / "models"))
    term_rows = sorted(fit_terms(train_df, ICU_ROLES.features(train_df)).collect())
    for terms in (
        *(model.terms for model in models),
        Preprocessor().fit(train_df).terms,
    ):
        assert [term[:3] for term in terms] == [row[3:6] for row in term_rows]
        assert [term[4:6] for term in terms] == [
            (code, large_id + 1) for code in sorted(label_by_code)
        ]

    scoring_df = train_df.where("encounter_id < 9").union(
        create_small_dataframe(spark, [(9, None, large_id + 2)], schema)
    )
    for max_sql_terms in (math.inf, 0):
        monkeypatch.setattr(scoring, "MAX_SQL_TERMS", max_sql_terms)
        risk = {
            row[:2]: row.probability
            for row in score(scoring_df, models, ["hospital_id"]).collect()
        }
        for spec in specs:
            assert {
                code: round(risk[spec.name, code]) for code in label_by_code
            } == label_by_code
            assert risk[spec.name, None] == risk[spec.name, large_id + 1]
        assert 0.1 < risk["linear", large_id + 2] < 0.9
