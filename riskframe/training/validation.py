"""Fitting, grid search, cross-validation and nested cross-validation.

Preprocessing and weights are refitted on every split, so held-out rows never leak into a model.
Instead of looping over folds and candidates, each step submits its fits to a learner in batches.
Grid search evaluates each batch before fitting the next and retains only the scores.
"""

from __future__ import annotations

import functools
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from riskframe.functions.batches import deserialize_batches
from riskframe.functions.columns import texts
from riskframe.models.design import DesignMatrix
from riskframe.models.model import LINEAR, Model, sigmoid
from riskframe.models.specs import Boosting, Forest, Learner, Logistic, ModelSpec
from riskframe.operators.bulk_auc import Scorer, auc_by_variant
from riskframe.operators.metrics import probability_metrics
from riskframe.operators.sampling import FOLDS, INNER_FOLDS, SEED
from riskframe.operators.scoring import forest_probability
from riskframe.roles import FOLD, ICU_ROLES, MODEL, OBSERVED, PREDICTED, ColumnRoles
from riskframe.session import partition_per_core, checkpoint
from riskframe.training.boosting import fit_boosting
from riskframe.training.dataset import (
    EVERY_ROW,
    Design,
    FitRequest,
    TrainingBatch,
    Split,
    TrainingSet,
    training_set,
)
from riskframe.training.forest import fit_forests
from riskframe.training.logistic import fit_logistic, solve_logistic
from riskframe.training.waves import batch_fits

REFIT_FOLD = 0

_FITTERS = {Logistic: fit_logistic, Forest: fit_forests, Boosting: fit_boosting}


class Trial(NamedTuple):
    """A candidate and its mean ROC AUC over the inner folds that contain both classes.

    ``unconverged_fits`` counts the folds where a logistic candidate reached ``max_iter`` before
    converging to ``tol``. In that case, the ROC AUC may under- or overestimate its performance.
    """

    learner: Learner
    roc_auc: float | None
    unconverged_fits: int

    @classmethod
    def over_folds(cls, folds: Sequence[Trial]) -> Trial:
        """Aggregate one candidate's per-fold trials into a single trial."""
        aucs = [fold.roc_auc for fold in folds if fold.roc_auc is not None]
        mean_auc = statistics.fmean(aucs) if aucs else None
        return cls(
            folds[0].learner, mean_auc, sum(fold.unconverged_fits for fold in folds)
        )


@dataclass(frozen=True)
class ValidationResult:
    """The result of :func:`cross_validate`.

    ``scores`` has one out-of-fold probability per model and row. ``searches`` lists the trials,
    best first, per tuned model and fold, where ``REFIT_FOLD`` identifies the search on all rows.
    """

    scores: DataFrame | None
    models: list[Model]
    searches: dict[tuple[str, int], list[Trial]]


def fit_all(training: TrainingSet, fits: Sequence[FitRequest]) -> list[Model]:
    """Fit one model per request and return the models in request order."""
    models = {}
    for indices in batch_fits(fits):
        fit_batch = [fits[index] for index in indices]
        models.update(
            zip(indices, _FITTERS[type(fit_batch[0].learner)](training, fit_batch))
        )
    return [models[index] for index in range(len(fits))]


def _make_predictor(
    models: Sequence[Model], together: bool
) -> Callable[[DesignMatrix], np.ndarray]:
    """Build a function that maps a design matrix to one row of probabilities per model.

    With ``together``, linear models are scored in a single matrix product. This is much faster,
    but identical rows may differ in the last bit, so the product is rounded.
    """
    if together and all(model.family == LINEAR for model in models):
        coefficients = np.array([model.coefficients for model in models])
        intercepts = np.array([[model.intercept] for model in models])
        return lambda design: sigmoid(design.times(coefficients).round(10) + intercepts)
    return lambda design: np.array([model.probability(design) for model in models])


def _make_held_out_scorer(
    training: TrainingSet,
    models: Mapping[int, Model],
    test_splits: Sequence[Split],
    together: bool,
) -> Scorer:
    """Build a scorer that applies each model to its test split.

    A model's key is both its index into ``test_splits`` and its variant number.
    """
    indices_by_group = defaultdict(list)
    for index, model in models.items():
        indices_by_group[test_splits[index], id(model.terms)].append(index)
    groups = [
        (
            test,
            indices,
            models[indices[0]].encoder(training.features),
            _make_predictor([models[index] for index in indices], together),
        )
        for (test, _), indices in indices_by_group.items()
    ]

    def score_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        rows = TrainingBatch.read(batch)
        for test, model_indices, encoder, predict in groups:
            for row_indices, design in encoder.chunks(rows.features, rows.within(test)):
                yield model_indices, row_indices, predict(design)

    return score_batch


def _apply_scorer(
    training: TrainingSet, batches_df: DataFrame, scorer: Scorer
) -> DataFrame:
    """Apply ``scorer`` and return rows of ``key``, ``label``, ``place`` and ``output``."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in deserialize_batches(batches):
            for model_indices, row_indices, outputs in scorer(batch):
                rows = batch.select(["key", "label"]).take(row_indices)
                for index, predictions in zip(model_indices, outputs):
                    tagged = rows.append_column(
                        "place", pa.array(np.full(len(row_indices), index))
                    )
                    yield tagged.append_column("output", pa.array(predictions))

    schema = training.rows.selectExpr(
        "key", "label", "0L AS place", "0D AS output"
    ).schema
    return batches_df.mapInArrow(score_partition, schema)


def _group_by_storage(models: Mapping[int, Model]) -> list[dict[int, Model]]:
    """Split models into those serialised with tasks and those whose trees are read from storage."""
    return [
        {
            index: model
            for index, model in models.items()
            if model.is_stored == is_stored
        }
        for is_stored in (False, True)
    ]


def _score_held_out(
    training: TrainingSet, models: Mapping[int, Model], test_splits: Sequence[Split]
) -> DataFrame:
    """Return each model's ``probability`` for its test rows, with the model index in ``place``.

    All in-memory models share one scan. Stored forests use separate tasks for each group of trees.
    """

    def score_models(df: DataFrame, subset: Mapping[int, Model]) -> DataFrame:
        return _apply_scorer(
            training,
            df,
            _make_held_out_scorer(training, subset, test_splits, together=False),
        )

    in_memory, forests = _group_by_storage(models)
    score_dfs = [score_models(training.bundles, in_memory)] if in_memory else []
    partitioned_df = partition_per_core(training.bundles)
    part_dfs = [
        score_models(partitioned_df, {index: part}).withColumn("part", lit(part_index))
        for index, model in forests.items()
        for part_index, part in enumerate(model.parts())
    ]
    if part_dfs:
        grouped = functools.reduce(DataFrame.union, part_dfs).groupBy(
            "key", "label", "place"
        )
        score_dfs.append(grouped.agg(forest_probability()))
    scores_df = functools.reduce(DataFrame.union, score_dfs)
    return checkpoint(scores_df.toDF("key", "label", "place", "probability"))


def _held_out_aucs(
    training: TrainingSet, models: Sequence[Model], test_splits: Sequence[Split]
) -> dict[int, float | None]:
    """Return each model's ROC AUC on its test split, keyed by model index."""
    aucs, (in_memory, forests) = {}, _group_by_storage(dict(enumerate(models)))
    if in_memory:
        scorer = _make_held_out_scorer(training, in_memory, test_splits, together=True)
        aucs |= auc_by_variant(training.bundles, training.size, scorer)
    if forests:
        scores_df = _score_held_out(training, forests, test_splits)
        scores_df = scores_df.withColumnsRenamed(
            {"label": OBSERVED, "probability": PREDICTED}
        )
        aucs |= dict(
            probability_metrics(scores_df, ["place"])
            .select("place", "roc_auc")
            .collect()
        )
    return aucs


def _score_out_of_fold(
    training: TrainingSet, models: Sequence[Model], test_splits: Sequence[Split]
) -> DataFrame:
    """Return out-of-fold scores for ``models``, which must be ordered by spec and then by fold."""
    model_index = col("place").cast("int")
    model_splits = [*test_splits] * (len(models) // len(test_splits))
    return _score_held_out(training, dict(enumerate(models)), model_splits).select(
        get(texts(model.name for model in models), model_index).alias(MODEL),
        col("key").alias(training.roles.key),
        (model_index % len(test_splits) + 1).alias(FOLD),
        col("label").alias(OBSERVED),
        col("probability").alias(PREDICTED),
    )


def _run_trials(
    training: TrainingSet, fits: Sequence[FitRequest], test_splits: Sequence[Split]
) -> list[Trial]:
    """Fit one batch of models and evaluate each on its test split."""
    if isinstance(fits[0].learner, Logistic):
        solutions = solve_logistic(training, fits)
        models = [solution.model for solution in solutions]
        unconverged = [
            int(sol.residual > fit.learner.tol) for sol, fit in zip(solutions, fits)
        ]
    else:
        models, unconverged = fit_all(training, fits), [0] * len(fits)
    aucs = _held_out_aucs(training, models, test_splits)
    return [
        Trial(fit.learner, aucs.get(i), unconverged[i]) for i, fit in enumerate(fits)
    ]


def _grid_search(
    training: TrainingSet,
    specs: Sequence[ModelSpec],
    splits: dict[int, Split],
    inner_folds: int,
    get_design: Callable[[Split, tuple[str, ...]], Design],
) -> dict[tuple[str, int], list[Trial]]:
    """Evaluate every candidate of every specification on the inner folds of each split."""
    fits = []
    test_splits = []
    indices_by_candidate = defaultdict(list)
    for spec in specs:
        for fold_id, split in splits.items():
            for learner in spec.candidates():
                for train, test in split.folds(inner_folds):
                    indices_by_candidate[spec.name, fold_id, learner].append(len(fits))
                    fits.append(
                        FitRequest(spec.name, learner, get_design(train, spec.excluded))
                    )
                    test_splits.append(test)
    fold_trials, searches = {}, defaultdict(list)
    for indices in batch_fits(fits):
        fit_batch, batch_splits = (
            [items[i] for i in indices] for items in (fits, test_splits)
        )
        fold_trials.update(zip(indices, _run_trials(training, fit_batch, batch_splits)))
    for (name, fold_id, _), indices in indices_by_candidate.items():
        searches[name, fold_id].append(
            Trial.over_folds([fold_trials[i] for i in indices])
        )
    return {
        key: sorted(
            trials, key=lambda trial: 1 if trial.roc_auc is None else -trial.roc_auc
        )
        for key, trials in searches.items()
    }


def cross_validate(
    training: TrainingSet,
    specs: Sequence[ModelSpec],
    folds: int | None = FOLDS,
    inner_folds: int = INNER_FOLDS,
    refit: bool = True,
) -> ValidationResult:
    """Cross-validate the specifications on the same ``folds``; optionally ``refit`` on all rows.

    A specification with ``tune`` gets a separate grid search in every fold, so its out-of-fold
    scores have no selection bias. If ``folds`` is None, only the final models are tuned and fitted.
    """
    outer = [] if folds is None else EVERY_ROW.folds(folds)
    splits = {fold_id: fold.train for fold_id, fold in enumerate(outer, start=1)}
    if refit:
        splits[REFIT_FOLD] = EVERY_ROW
    tuned = [spec for spec in specs if spec.tune]
    inner = [
        fold.train
        for split in splits.values()
        if tuned
        for fold in split.folds(inner_folds)
    ]
    with_bins = any(not isinstance(spec.learner, Logistic) for spec in specs)
    designs = training.designs(
        list(dict.fromkeys([*splits.values(), *inner])), with_bins
    )
    get_design = functools.cache(
        lambda split, excluded: designs[split].without(excluded)
    )

    searches = (
        _grid_search(training, tuned, splits, inner_folds, get_design) if tuned else {}
    )
    fits = {}
    for spec in specs:
        for fold_id, split in splits.items():
            learner = (
                searches[spec.name, fold_id][0].learner if spec.tune else spec.learner
            )
            fits[spec.name, fold_id] = FitRequest(
                spec.name, learner, get_design(split, spec.excluded)
            )
    models = dict(zip(fits, fit_all(training, list(fits.values()))))

    fold_models = [
        model for (_, fold_id), model in models.items() if fold_id != REFIT_FOLD
    ]
    scores_df = (
        _score_out_of_fold(training, fold_models, [fold.test for fold in outer])
        if outer
        else None
    )
    return ValidationResult(
        scores_df, [models[spec.name, REFIT_FOLD] for spec in specs if refit], searches
    )


def fit_models(
    rows: DataFrame,
    specs: Sequence[ModelSpec],
    seed: int = SEED,
    roles: ColumnRoles = ICU_ROLES,
) -> list[Model]:
    """Fit each specification on all labelled ``rows``, after a grid search if ``tune`` is set."""
    unused_features = set.intersection(*(set(spec.excluded) for spec in specs))
    with training_set(rows, sorted(unused_features), seed, roles) as training:
        return cross_validate(training, specs, folds=None).models
