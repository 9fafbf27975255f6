from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskframe.models import presets
from riskframe.models.specs import Logistic, ModelSpec
from riskframe.session import create_small_dataframe
from riskframe.sources.inputs import InputTables
from riskframe.training import logistic, newton
from riskframe.training.dataset import EVERY_ROW, FitRequest, training_set
from riskframe.training.newton import Hessian, ProximalNewton
from riskframe.training.validation import fit_models
from tests import brute_force
from tests.made_up import to_spark


def with_intercept(terms, stays):
    return np.c_[np.ones(len(stays)), brute_force.design_matrix(terms, stays)]


class Objective:
    """A learner's objective on a pandas DataFrame, minimised by accelerated proximal gradient."""

    def __init__(self, learner, terms, stays, design=None):
        self.labels = stays.hospital_death.to_numpy()
        self.design = with_intercept(terms, stays) if design is None else design
        balanced = learner.class_weight == "balanced"
        self.weights = brute_force.balanced_weights(self.labels) if balanced else 1
        penalty = np.r_[0, np.ones(len(terms))] / (learner.c * len(stays))
        self.l1 = learner.l1_ratio * penalty
        self.l2 = (1 - learner.l1_ratio) * penalty

    def loss(self, coefs):
        return np.mean(
            self.weights * brute_force.log_loss(self.labels, self.design @ coefs)
        )

    def __call__(self, coefs):
        return self.loss(coefs) + self.l1 @ abs(coefs) + self.l2 @ coefs**2 / 2

    def slope(self, coefs):
        """Return the gradient, excluding the L1 penalty, and the per-row curvature."""
        risk = np.exp(-np.logaddexp(0, -self.design @ coefs))
        weights = self.weights / len(risk)
        gradient = self.design.T @ (weights * (risk - self.labels)) + self.l2 * coefs
        return gradient, weights * risk * (1 - risk)

    def residual(self, coefs):
        grad, _ = self.slope(coefs)
        derivatives = [
            d * grad + self.l1 * np.where(coefs, d * np.sign(coefs), 1) for d in (1, -1)
        ]
        mask = np.r_[True, np.ptp(self.design[:, 1:], axis=0) > 0]
        return max(
            -np.min(derivatives, axis=0)[mask]
            / np.sqrt((self.design**2).mean(axis=0))[mask]
        )

    def close_minimum(self):
        """Minimise ill-conditioned objectives by damped Newton with decreasing L1 smoothing."""
        coefs = np.zeros(len(self.l1))
        for epsilon in 10.0 ** -np.arange(7):

            def smoothed_objective(x):
                return (
                    self.loss(x) + self.l1 @ np.hypot(x, epsilon) + self.l2 @ x**2 / 2
                )

            for _ in range(50):
                (grad, curvature), norm = self.slope(coefs), np.hypot(coefs, epsilon)
                grad = grad + self.l1 * coefs / norm
                l1_curvature = self.l1 * epsilon**2 / norm**3
                hessian = self.design.T * curvature @ self.design
                step = np.linalg.solve(
                    hessian + np.diag(l1_curvature + self.l2 + 1e-11), grad
                )
                if step @ grad < 1e-8:
                    break
                while (
                    smoothed_objective(coefs - step)
                    > smoothed_objective(coefs) - step @ grad / 10
                ):
                    step /= 2
                coefs -= step
        return self(coefs)

    def minimum(self):
        return self(self.solution())

    def solution(self):
        weighted = self.design.T * self.weights / len(self.labels)
        step = 1 / (np.linalg.norm(weighted @ self.design, 2) / 4 + self.l2.max())
        coefs = lookahead = np.zeros(len(self.l1))
        for iteration in range(1_000):
            risk = 1 / (1 + np.exp(-np.einsum("st,t", self.design, lookahead)))
            updated = lookahead - step * (
                np.einsum("ts,s", weighted, risk - self.labels) + self.l2 * lookahead
            )
            updated = np.sign(updated) * np.maximum(abs(updated) - step * self.l1, 0)
            coefs, lookahead = updated, updated + iteration / (iteration + 3) * (
                updated - coefs
            )
        return coefs


def check_optimal(training, design, stays, learners):
    solutions = logistic.solve_logistic(
        training, [FitRequest("m", learner, design) for learner in learners]
    )
    for learner, (model, loss, *_) in zip(learners, solutions):
        objective = Objective(learner, model.terms, stays)
        coefs = np.r_[model.intercept, model.coefficients]
        assert objective(coefs) <= objective.minimum() + 1e-4, learner
        assert loss == pytest.approx(objective.loss(coefs), abs=1e-5)
    return [solution.model for solution in solutions]


@pytest.mark.parametrize("spec", presets.LOGISTIC_MODELS, ids=lambda spec: spec.name)
def test_preset_models_converge_to_minimum(training, design, local_rows, spec):
    [model] = check_optimal(training, design, local_rows, [spec.learner])
    coef_by_name = dict(
        zip((term.transformed_feature for term in model.terms), model.coefficients)
    )
    assert (
        coef_by_name["age"] > 0 > coef_by_name["d1_mbp_min"] + coef_by_name["mbp_copy"]
    )
    constant_features = (
        "constant",
        "missingindicator_never_recorded",
        "country_nowhere",
    )
    assert [coef_by_name[name] for name in constant_features] == [0, 0, 0]


def test_batched_grid_candidates_converge_to_minima(training, design, local_rows):
    learners = presets.LASSO.candidates() + presets.RIDGE.candidates()
    models = check_optimal(training, design, local_rows, learners)
    nonzero_counts = [np.count_nonzero(model.coefficients) for model in models[1:12:2]]
    assert nonzero_counts[0] == 0 < nonzero_counts[1] < nonzero_counts[-1]


def make_nearly_separable_stays(num_rows=400, num_features=50):
    """Generate stays with few deaths, collinear columns, paired NaNs and ICUs nested in hospitals."""
    rng = np.random.default_rng(5)
    latent = rng.normal(size=(num_rows, 12))
    values = latent @ rng.normal(size=(12, num_features))
    values += rng.normal(0, 0.3, values.shape)
    values[np.repeat(rng.random((num_rows, num_features // 2)) < 0.3, 2, axis=1)] = (
        np.nan
    )
    icu_ids = rng.integers(0, 40, num_rows)
    return (
        pd.DataFrame(values)
        .add_prefix("x")
        .assign(
            encounter_id=np.arange(num_rows),
            hospital_death=(
                1.5 * latent[:, 0] + rng.logistic(size=num_rows) > 3
            ).astype(int),
            icu_id=icu_ids,
            hospital_id=icu_ids // 2,
        )
    )


def solve_standard_grids(training, split):
    """Fit all 84 candidates in one batch and yield (learner, objective, coefficients) for each."""
    specs = (presets.RIDGE, presets.LASSO, presets.ELASTIC_NET)
    learners = [learner for spec in specs for learner in spec.candidates()]
    design = training.designs([split], with_bins=False)[split]
    solutions = logistic.solve_logistic(
        training, [FitRequest("m", learner, design) for learner in learners]
    )
    assert len(solutions) == 84 and min(solution.loss for solution in solutions) < 0.1
    assert max(solution.scans for solution in solutions) <= 80
    stays = (
        training.unpacked()
        .where(split.sql)
        .withColumnRenamed("_label", "hospital_death")
    )
    stays = stays.toArrow().to_pandas()
    design_matrix = with_intercept(design.terms, stays)
    for learner, (model, _, residual, _) in zip(learners, solutions):
        objective = Objective(learner, model.terms, stays, design_matrix)
        coefs = np.r_[model.intercept, model.coefficients]
        assert (
            learner.tol
            >= residual
            == pytest.approx(objective.residual(coefs), abs=1e-9)
        )
        yield learner, objective, coefs


def test_all_standard_candidates_converge_on_a_nearly_separable_design(spark):
    with training_set(to_spark(spark, make_nearly_separable_stays())) as training:
        for learner, objective, coefs in solve_standard_grids(training, EVERY_ROW):
            assert objective(coefs) == pytest.approx(
                objective.close_minimum(), abs=1e-3
            ), learner


def test_all_standard_candidates_converge_on_a_small_fold_with_all_features(
    spark, small_tables
):
    train_df = InputTables(
        spark, str(Path(small_tables).with_name("sf0.01"))
    ).training_rows
    with training_set(train_df) as training:
        split = EVERY_ROW.folds(5)[0].train.folds(3)[1].train
        *_, (hardest, objective, coefs) = solve_standard_grids(training, split)
    assert (hardest.c, hardest.l1_ratio, hardest.class_weight) == (100, 0.9, "balanced")
    assert objective(coefs) == pytest.approx(objective.close_minimum(), abs=1e-3)


def test_non_descent_step_does_not_trigger_a_scan(
    training, design, local_rows, monkeypatch
):
    def take_ascent_step(solver, fits, gradient, curvature):
        solver.trial[fits] = solver.best[fits] + gradient
        return np.zeros(len(fits), bool)

    monkeypatch.setattr(ProximalNewton, "_admm", take_ascent_step)
    monkeypatch.setattr(newton, "MAX_REJECTIONS", 1)
    check_optimal(training, design, local_rows, [Logistic(c=0.003, l1_ratio=0.1)])


def test_reaching_max_iter_is_logged(training, design, caplog):
    learner = replace(presets.LASSO.learner, max_iter=1)
    [solution] = logistic.solve_logistic(
        training, [FitRequest("hurried", learner, design)]
    )
    assert solution.scans == 2 and solution.residual > learner.tol
    assert "hurried reached max_iter" in caplog.text


@pytest.mark.parametrize("coupled", [0, 12])
def test_designs_wider_than_the_hessian_block(
    training, design, local_rows, monkeypatch, coupled
):
    monkeypatch.setattr(logistic, "COUPLED_TERMS", coupled)
    check_optimal(
        training,
        design,
        local_rows,
        [Logistic(c=0.05, l1_ratio=0.5, class_weight="balanced")],
    )


def test_standalone_and_grid_fits_give_the_same_coefficients(training, design):
    strict = Logistic(c=0.05, l1_ratio=0.5, tol=1e-6)
    grid = [strict, replace(strict, tol=0.3), *presets.LASSO.candidates()]
    [standalone] = logistic.fit_logistic(training, [FitRequest("m", strict, design)])
    batched, loose, *_ = logistic.fit_logistic(
        training, [FitRequest("m", learner, design) for learner in grid]
    )
    np.testing.assert_allclose(batched.coefficients, standalone.coefficients, atol=1e-4)
    np.testing.assert_array_equal(
        batched.coefficients == 0, standalone.coefficients == 0
    )
    assert np.abs(loose.coefficients - standalone.coefficients).max() > 0.01


def test_large_folds_share_an_encoder_and_reach_their_own_optima(training, monkeypatch):
    outer = [fold.train for fold in EVERY_ROW.folds(3)]
    designs = training.designs(
        [*outer, outer[0].folds(2)[1].train, EVERY_ROW], with_bins=False
    )
    strict = Logistic(c=0.5, l1_ratio=0.5, tol=1e-7)
    learners = [strict, replace(strict, class_weight="balanced")]
    fits = [
        FitRequest("m", learner, design)
        for design in designs.values()
        for learner in learners
    ]
    baselines = logistic.fit_logistic(training, fits)
    original_scan = logistic._scan
    encoders = set()

    def spy(rows, problems):
        encoders.update(problem.encoder for problem in problems)
        original_scan(rows, problems)

    monkeypatch.setattr(logistic, "_scan", spy)
    monkeypatch.setattr(logistic, "SHARING_ROWS", 0)
    solutions = logistic.solve_logistic(training, fits)
    assert len(encoders) == 1
    stays = (
        training.unpacked()
        .withColumnRenamed("_label", "hospital_death")
        .toArrow()
        .to_pandas()
    )
    for (_, learner, design), baseline, (model, _, residual, _) in zip(
        fits, baselines, solutions
    ):
        objective = Objective(
            learner, model.terms, stays[design.split.holds(stays["_position"])]
        )
        coefs = np.r_[model.intercept, model.coefficients]
        assert (
            learner.tol
            >= residual
            == pytest.approx(objective.residual(coefs), abs=1e-12)
        )
        np.testing.assert_allclose(model.coefficients, baseline.coefficients, atol=1e-4)


def test_large_search_candidates_warm_start_and_reach_their_own_optima(
    training, design, local_rows, monkeypatch
):
    learners = [
        Logistic(c=c, l1_ratio=1.0, class_weight=weighting)
        for c in (0.02, 200.0, 300.0, 400.0, 500.0)
        for weighting in presets.CLASS_WEIGHTS
    ]
    fits = [FitRequest("m", learner, design) for learner in learners]
    cold_started = logistic.solve_logistic(training, fits)
    monkeypatch.setattr(logistic, "SHARING_ROWS", 0)
    monkeypatch.setattr(logistic, "LEAST_FOLLOWERS", 8)
    warm_started = logistic.solve_logistic(training, fits)
    assert sum(s.scans for s in warm_started) < 0.6 * sum(s.scans for s in cold_started)
    for learner, (model, _, residual, scans) in zip(learners, warm_started):
        objective = Objective(learner, model.terms, local_rows)
        coefs = np.r_[model.intercept, model.coefficients]
        assert (
            learner.tol
            >= residual
            == pytest.approx(objective.residual(coefs), abs=1e-12)
        )
        assert scans > 1


def test_duplicate_trial_points_are_evaluated_once(training, design):
    fits = [
        FitRequest("m", learner, design) for learner in presets.ELASTIC_NET.candidates()
    ]
    problem = logistic._Problem(training, fits)
    assert len(problem.probe().points) == len(presets.CLASS_WEIGHTS) < len(fits)
    logistic._scan(training, [problem])
    class_priors = np.array(design.label_counts) / training.size
    losses = {"balanced": np.log(2), "none": -class_priors @ np.log(class_priors)}
    expected = [losses[fit.learner.class_weight] for fit in fits]
    np.testing.assert_allclose(problem.solver.best_loss, expected)


def test_large_fit_reuses_hessian_near_convergence(
    training, design, local_rows, monkeypatch
):
    learner = Logistic(c=0.01, tol=1e-5)
    original_step = logistic._Problem.step
    hessian_updates = []

    def spy(problem, sums, factors):
        hessian_updates.append(factors is not None)
        original_step(problem, sums, factors)

    monkeypatch.setattr(logistic._Problem, "step", spy)
    monkeypatch.setattr(logistic, "SHARING_ROWS", 0)
    [model] = logistic.fit_logistic(training, [FitRequest("m", learner, design)])
    assert len(hessian_updates) > 4 and sum(hessian_updates) == 1
    coefs = np.r_[model.intercept, model.coefficients]
    assert Objective(learner, model.terms, local_rows).residual(coefs) <= learner.tol


def test_hessians_are_diagonalised_on_executors(training, design, monkeypatch):
    monkeypatch.setattr(np.linalg, "eigh", None)
    [model] = logistic.fit_logistic(
        training, [FitRequest("m", presets.RIDGE.learner, design)]
    )
    assert model.coefficients.any()


def minimise_quadratic(inject_fault):
    """Minimise a quadratic centred at (1, 2), overriding solver inputs with ``inject_fault(step)``."""
    solver = ProximalNewton(
        *map(np.array, ([0.0], [1.0], [0], [0.0], [0.0], [500], [1e-9]))
    )
    for step in range(500):
        offset = solver.trial - [1, 2]
        hessian = Hessian(1.0, np.zeros(1), np.ones(1), np.ones((1, 1)))
        valid_inputs = {
            "loss": (offset**2).sum(axis=1) / 2,
            "gradient": offset,
            "hessian": hessian,
        }
        step_inputs = {"curvature": np.ones(1), **valid_inputs, **inject_fault(step)}
        factors = step_inputs.pop("hessian").factored(np.array([0]))
        solver.step(**step_inputs, factors=factors)
        if not len(solver.active):
            return solver.best[0]


@pytest.mark.parametrize(
    "damage",
    [
        {"hessian": Hessian(0.0, np.zeros(1), np.zeros(1), np.zeros((1, 1)))},
        {"hessian": Hessian(1.0, np.zeros(1), np.ones(1), np.full((1, 1), np.inf))},
        {"loss": np.full(1, np.nan)},
        {"gradient": np.full((1, 2), np.nan)},
        {"curvature": np.zeros(1)},
    ],
)
def test_invalid_solver_inputs_do_not_cause_false_convergence(damage):
    np.testing.assert_allclose(
        minimise_quadratic(lambda step: damage if step == 1 else {}), [1, 2], atol=1e-5
    )
    with pytest.raises(FloatingPointError):
        minimise_quadratic(lambda step: damage if step or "hessian" in damage else {})


@pytest.mark.parametrize(
    "stays",
    [
        [(key, int(key > 5), float(key)) for key in range(12)],
        [(key, 0, float(key)) for key in range(12)],
        [(key, key % 2, 1.0) for key in range(12)],
    ],
    ids=["separable", "one outcome", "no information"],
)
def test_degenerate_data_produces_finite_models(spark, stays):
    df = create_small_dataframe(
        spark, stays, "encounter_id long, hospital_death int, x double"
    )
    specs = [presets.BASELINE, ModelSpec("lasso", Logistic(c=100.0, l1_ratio=1.0))]
    pdf = df.toPandas()
    for model in fit_models(df, specs):
        expected = pdf.groupby("x").hospital_death.transform("mean")
        np.testing.assert_allclose(
            brute_force.probability(model, pdf), expected, atol=0.05
        )
