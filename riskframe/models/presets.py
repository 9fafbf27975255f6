"""Preset models for the mortality study and their hyperparameter grids."""

from dataclasses import replace

from riskframe.models.specs import (
    BALANCED,
    UNWEIGHTED,
    Boosting,
    Forest,
    Logistic,
    ModelSpec,
)
from riskframe.roles import SITE_AND_DIAGNOSIS_CODES

# Grid search values: inverse regularization strengths, class weights and elastic-net L1 ratios.
C_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
CLASS_WEIGHTS = (UNWEIGHTED, BALANCED)
L1_RATIOS = (0.1, 0.3, 0.5, 0.7, 0.9)

_GRID = {"c": C_VALUES, "class_weight": CLASS_WEIGHTS}
_RIDGE = Logistic(c=1.0, class_weight=BALANCED, max_iter=1000)

BASELINE = ModelSpec("logistic_baseline", replace(_RIDGE, c=1_000_000.0))
RIDGE = ModelSpec("logistic_ridge", _RIDGE, _GRID)
LASSO = ModelSpec("logistic_lasso", replace(_RIDGE, l1_ratio=1.0), _GRID)
ELASTIC_NET = ModelSpec(
    "logistic_elastic_net",
    replace(_RIDGE, l1_ratio=0.5),
    {**_GRID, "l1_ratio": L1_RATIOS},
)
RANDOM_FOREST = ModelSpec(
    "random_forest",
    Forest(
        n_estimators=200,
        min_samples_leaf=10,
        max_features="sqrt",
        class_weight=BALANCED,
    ),
)
BOOSTED_TREES = ModelSpec(
    "gradient_boosted_trees",
    Boosting(
        max_iter=150,
        learning_rate=0.05,
        max_depth=3,
        min_samples_leaf=20,
        class_weight=BALANCED,
    ),
)


def reduced(spec: ModelSpec, tune: bool = False) -> ModelSpec:
    """Return ``spec`` without site and diagnosis codes, which do not generalize to new sites."""
    return replace(
        spec, name=f"reduced_{spec.name}", excluded=SITE_AND_DIAGNOSIS_CODES, tune=tune
    )


LOGISTIC_MODELS = (BASELINE, RIDGE, LASSO, ELASTIC_NET)
TREE_MODELS = (RANDOM_FOREST, BOOSTED_TREES)
FINAL_MODELS = (ELASTIC_NET, *TREE_MODELS)
REDUCED_MODELS = (
    reduced(BASELINE),
    reduced(LASSO, tune=True),
    reduced(ELASTIC_NET, tune=True),
    reduced(RANDOM_FOREST),
    reduced(BOOSTED_TREES),
)

PRESETS = {
    "logistic": LOGISTIC_MODELS,
    "trees": TREE_MODELS,
    "final": FINAL_MODELS,
    "reduced": REDUCED_MODELS,
}
