"""Tests for predefined analyses with no SQL equivalent, using held-out accuracy or brute force."""

import math
from dataclasses import replace

import numpy as np
import pytest

from riskframe.models import presets
from riskframe.queries import explanation, jobs
from riskframe.sources.inputs import InputTables
from tests import brute_force
from tests.made_up import write_study_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_study_tables(tmp_path_factory.mktemp("analyses"))


@pytest.fixture
def run(spark, folder, monkeypatch):
    """Return a function that runs an analysis on the synthetic tables with eight-tree ensembles."""
    forest, boosted = presets.TREE_MODELS
    forest = replace(forest, learner=replace(forest.learner, n_estimators=8))
    boosted = replace(boosted, learner=replace(boosted.learner, max_iter=8))
    monkeypatch.setattr(presets, "RANDOM_FOREST", forest)
    monkeypatch.setattr(presets, "BOOSTED_TREES", boosted)
    monkeypatch.setattr(presets, "FINAL_MODELS", (presets.ELASTIC_NET, forest, boosted))
    return lambda analysis: analysis(spark, folder).toArrow().to_pandas()


def test_tuning_covers_every_model_and_fold(run):
    results = run(jobs.tune_run)
    assert len(results) == 3 * 6
    assert (results.roc_auc.isna() == (results.fold == 0)).all()
    assert (
        results.l1_ratio.notna() == (results.model == "tuned_logistic_elastic_net")
    ).all()
    assert results.groupby("model").roc_auc.mean().min() > 0.72


def test_fitted_model_shap_values_are_additive(run):
    by_stay = run(explanation.fitted_model_shap).groupby(["model", "encounter_id"])
    assert by_stay.size().tolist() == [10] * 3 * 120
    output = by_stay.shap_value.sum() + by_stay.base_value.first()
    risk = by_stay.probability.first()
    is_forest = risk.index.get_level_values("model") == "reduced_random_forest"
    np.testing.assert_allclose(
        output, np.where(is_forest, risk, np.log(risk / (1 - risk))), atol=1e-9
    )


def test_saved_model_tree_shap_matches_brute_force(spark, small_tables):
    inputs = InputTables(spark, small_tables)
    model = inputs.model("prior_boosted")
    stay = inputs.new_stays.limit(1).toArrow().to_pandas()
    shap_df = explanation.tree_shap(spark, small_tables).toArrow().to_pandas()
    actual = shap_df[
        (shap_df.model == model.name) & (shap_df.encounter_id == stay.encounter_id[0])
    ]
    expected = brute_force.tree_shapley(
        model, brute_force.design_matrix(model.terms, stay)[0]
    )
    assert dict(zip(actual.raw_feature, actual.shap_value)) == pytest.approx(
        expected, abs=1e-11
    )
