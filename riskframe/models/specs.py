"""Model specifications: the learner, its hyperparameters and the search grid."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from typing import Any

from riskframe.roles import SITE_AND_DIAGNOSIS_CODES

UNWEIGHTED = "none"
BALANCED = "balanced"
MAX_DEPTH = 30
MAX_BOOSTED_DEPTH = 10

# Named groups of features that a specification can exclude.
EXCLUSION_SETS = {"reduced_logistic_no_codes": SITE_AND_DIAGNOSIS_CODES}


@dataclass(frozen=True, kw_only=True)
class Learner:
    """Hyperparameters shared by all learners. ``balanced`` equalizes the total weight per class."""

    class_weight: str = UNWEIGHTED

    def __post_init__(self) -> None:
        if self.class_weight not in (UNWEIGHTED, BALANCED):
            raise ValueError(f"Unsupported weighting: {self.class_weight!r}")
        if not self._in_range():
            raise ValueError(f"Settings out of range: {self}")

    def _in_range(self) -> bool:
        return True

    def label_weights(self, label_counts: Sequence[int]) -> tuple[float, ...]:
        """Return the class weights for survivors and deaths, given the count of each."""
        if self.class_weight == UNWEIGHTED or not all(label_counts):
            return (1.0, 1.0)
        return tuple(sum(label_counts) / (2 * count) for count in label_counts)


@dataclass(frozen=True, kw_only=True)
class Logistic(Learner):
    """Minimizes the mean weighted log loss over n rows plus ``penalty / (c * n)``.

    The fit converges when the objective's descent slope is at most ``tol`` along every term. Slopes
    are measured with terms scaled to unit root mean square, so the same tolerance applies to rare
    categories and numeric features.
    """

    c: float = 1.0
    l1_ratio: float = 0.0
    max_iter: int = 5000
    tol: float = 0.0001

    def _in_range(self) -> bool:
        return (
            min(self.c, self.tol) > 0 and 0 <= self.l1_ratio <= 1 and self.max_iter >= 1
        )

    def penalty(self, coefficients: Iterable[float]) -> float:
        """Compute the elastic-net penalty. The intercept is never penalized."""
        return sum(
            self.l1_ratio * abs(b) + (1 - self.l1_ratio) / 2 * b * b
            for b in coefficients
        )


@dataclass(frozen=True, kw_only=True)
class Forest(Learner):
    """A random forest using Gini impurity; ``max_depth`` falls back to ``MAX_DEPTH`` if unset."""

    n_estimators: int = 300
    max_depth: int | None = None
    min_samples_leaf: int = 1
    max_features: str | int | float | None = "sqrt"
    random_state: int = 42

    def _in_range(self) -> bool:
        known_rule = self.max_features in ("sqrt", "log2") or not isinstance(
            self.max_features, str
        )
        valid = (
            min(self.n_estimators, self.min_samples_leaf) >= 1
            and 1 <= self.depth <= MAX_DEPTH
        )
        return known_rule and valid

    @property
    def depth(self) -> int:
        return MAX_DEPTH if self.max_depth is None else self.max_depth

    def terms_per_split(self, n_terms: int) -> int:
        """Resolve ``max_features`` (a rule name, count, fraction, or None for all) to a count."""
        max_features = self.max_features
        if isinstance(max_features, float):
            max_features *= n_terms
        count_by_rule = {
            "sqrt": math.sqrt(n_terms),
            "log2": math.log2(n_terms),
            None: n_terms,
        }
        return min(max(1, int(count_by_rule.get(max_features, max_features))), n_terms)


@dataclass(frozen=True, kw_only=True)
class Boosting(Learner):
    """Histogram-based gradient boosting with log loss and at most ``max_iter`` trees.

    With more than ``early_stopping_rows`` rows, a 10% validation split seeded by ``random_state``
    is used for early stopping.
    """

    max_iter: int = 150
    learning_rate: float = 0.1
    max_depth: int = 3
    min_samples_leaf: int = 1
    l2_regularization: float = 0.0
    early_stopping_rows: int = 10_000
    random_state: int = 42

    def _in_range(self) -> bool:
        sizes = (self.max_iter, self.max_depth, self.min_samples_leaf)
        sizes_valid = min(sizes) >= 1 and self.max_depth <= MAX_BOOSTED_DEPTH
        return sizes_valid and self.learning_rate > 0 and self.l2_regularization >= 0


# Model type and penalty names used in configuration files.
_LEARNERS = {
    "logistic_regression": Logistic,
    "random_forest_classifier": Forest,
    "hist_gradient_boosting_classifier": Boosting,
}
_FIXED_L1_RATIO = {"l2": 0.0, "l1": 1.0, "elasticnet": None}
# Solver-only settings are accepted but ignored, since they do not change the fitted model.
_SOLVER_SETTINGS = {"solver", "n_jobs", "random_state"}


def _parse_setting(learner_cls: type[Learner], key: str, value: Any) -> dict[str, Any]:
    """Parse a config entry into a hyperparameter, or return an empty dict if it has no effect."""
    name = key.removeprefix("model__").lower()
    defaults = {param.name: param.default for param in fields(learner_cls)}
    if name == "penalty" and learner_cls is Logistic:
        if value not in _FIXED_L1_RATIO:
            raise ValueError(f"Unknown penalty: {value!r}")
        return {} if value == "elasticnet" else {"l1_ratio": _FIXED_L1_RATIO[value]}
    if name == "class_weight":
        return {name: value or UNWEIGHTED}
    if name in defaults:
        return {name: float(value) if isinstance(defaults[name], float) else value}
    if name in _SOLVER_SETTINGS:
        return {}
    raise ValueError(f"Unknown setting for {learner_cls.__name__}: {key}")


@dataclass(frozen=True)
class ModelSpec:
    """A named learner. If ``tune`` is set, hyperparameters are chosen by searching ``grid``."""

    name: str
    learner: Learner
    grid: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    tune: bool = False
    excluded: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.tune and not (self.grid and all(self.grid.values())):
            raise ValueError(f"{self.name} is to be tuned but has no search grid")

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> ModelSpec:
        """Parse a specification in the configuration file format; see the README."""
        model_config = dict(config["model"])
        model_type = model_config.pop("type", None)
        if model_type not in _LEARNERS:
            raise ValueError(f"Unknown model type: {model_type!r}")
        learner = _LEARNERS[model_type]
        params = {}
        grid = {}
        # Parse the penalty last, because a pure L1 or L2 penalty overrides any l1_ratio.
        for key in sorted(model_config, key="penalty".__eq__):
            params |= _parse_setting(learner, key, model_config[key])
        if config.get("fit"):
            if config["fit"] != {"sample_weight": BALANCED}:
                raise ValueError(f"Unsupported weighting: {config['fit']!r}")
            params["class_weight"] = BALANCED
        for key, options in (config.get("search_grid") or {}).items():
            for option in options:
                for name, value in _parse_setting(learner, key, option).items():
                    grid.setdefault(name, []).append(value)
        group = config.get("feature_reduction")
        if group and group not in EXCLUSION_SETS:
            raise ValueError(f"Unknown exclusion set: {group!r}")
        excluded = (
            *EXCLUSION_SETS.get(group, ()),
            *(config.get("exclude_features") or ()),
        )
        tune = bool(config.get("tune"))
        return cls(
            config["name"],
            learner(**params),
            grid,
            tune,
            tuple(dict.fromkeys(excluded)),
        )

    def candidates(self) -> list[Learner]:
        """Return grid combinations in preference order: by parameter name, then as listed."""
        names = sorted(self.grid)
        combinations = itertools.product(*(self.grid[name] for name in names))
        return [
            replace(self.learner, **dict(zip(names, values))) for values in combinations
        ]


def select_specs(
    specs: Iterable[ModelSpec | Mapping[str, Any]], include: Sequence[str] = ()
) -> list[ModelSpec]:
    """Return the specifications named in ``include``, or all of them if it is empty.

    Raises ``ValueError`` if the selection is empty or contains duplicate names.
    """
    specs = [
        spec if isinstance(spec, ModelSpec) else ModelSpec.from_mapping(spec)
        for spec in specs
    ]
    selected = [spec for spec in specs if not include or spec.name in include]
    if not selected:
        raise ValueError("No model specification is selected")
    if len({spec.name for spec in selected}) < len(selected):
        raise ValueError("Model specifications must have distinct names")
    return selected
