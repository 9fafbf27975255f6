import json

import pytest

from riskframe.models import presets
from riskframe.models.specs import Boosting, Forest, ModelSpec
from riskframe.sources.spec_files import read_specs

LOGISTIC = {"type": "logistic_regression", "penalty": "l2", "C": 1}

ELASTIC_NET_FILE = """
name: reduced_logistic_elastic_net
tune: true
feature_reduction: reduced_logistic_no_codes
exclude_features: [icu_id]
model: {type: logistic_regression, penalty: elasticnet, l1_ratio: 0.5, C: 1, solver: saga,
        class_weight: balanced, max_iter: 1000}
search_grid:
  model__C: [0.001, 0.01, 0.1, 1, 10, 100]
  model__l1_ratio: [0.1, 0.3, 0.5, 0.7, 0.9]
  model__class_weight: [null, balanced]
"""


def test_spec_files_match_specs_defined_in_code(tmp_path):
    boosting_config = {"type": "hist_gradient_boosting_classifier", "random_state": 1}
    (tmp_path / "a.yaml").write_text(ELASTIC_NET_FILE)
    (tmp_path / "b.json").write_text(
        json.dumps(
            {
                "name": "b",
                "model": boosting_config,
                "fit": {"sample_weight": "balanced"},
            }
        )
    )
    (tmp_path / "notes.txt").write_text("not a model")
    boosting_spec = ModelSpec("b", Boosting(class_weight="balanced", random_state=1))
    assert [
        (spec.name, spec.excluded, spec.candidates()) for spec in read_specs(tmp_path)
    ] == [
        (spec.name, spec.excluded, spec.candidates())
        for spec in (presets.REDUCED_MODELS[2], boosting_spec)
    ]


def test_candidates_are_sorted_by_preference():
    settings = [
        (c.c, c.class_weight != "none", c.l1_ratio)
        for c in presets.ELASTIC_NET.candidates()
    ]
    assert len(set(settings)) == 60
    assert settings == sorted(settings)


@pytest.mark.parametrize(
    ("config", "message"),
    [
        ({"model": {"type": "poisson"}}, "Unknown model type"),
        ({"model": {**LOGISTIC, "penalty": "l3"}}, "Unknown penalty"),
        ({"model": {**LOGISTIC, "colour": "red"}}, "Unknown setting"),
        ({"model": {**LOGISTIC, "C": 0}}, "out of range"),
        ({"model": {**LOGISTIC, "tol": 0}}, "out of range"),
        (
            {"model": {"type": "random_forest_classifier", "max_depth": 31}},
            "out of range",
        ),
        ({"model": {**LOGISTIC, "class_weight": "heavy"}}, "Unsupported weighting"),
        (
            {"model": LOGISTIC, "fit": {"sample_weight": "heavy"}},
            "Unsupported weighting",
        ),
        (
            {"model": LOGISTIC, "feature_reduction": "everything"},
            "Unknown exclusion set",
        ),
        ({"model": LOGISTIC, "tune": True}, "no search grid"),
    ],
)
def test_invalid_specs_are_rejected(config, message):
    with pytest.raises(ValueError, match=message):
        ModelSpec.from_mapping({"name": "m", **config})


@pytest.mark.parametrize(
    ("rule", "count"), [("sqrt", 20), ("log2", 8), (None, 400), (0.1, 40), (7, 7)]
)
def test_terms_per_split(rule, count):
    assert Forest(max_features=rule).terms_per_split(400) == count
