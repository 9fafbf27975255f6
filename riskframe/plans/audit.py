"""Audit job: validate a run's models, scores, predictions and reports before delivery."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskframe.models.model import Model
from riskframe.operators.checks import prediction_files
from riskframe.operators.cohort import benchmark_scores
from riskframe.operators.metrics import filter_valid_scores
from riskframe.operators.scoring import score
from riskframe.roles import (
    MODEL,
    OBSERVED,
    PREDICTED,
    MissingColumnsError,
    require_columns,
)
from riskframe.session import run_concurrently, create_small_dataframe
from riskframe.sources import storage
from riskframe.sources.inputs import InputTables
from riskframe.sources.run_folder import EVALUATION, EXPLANATION, PROFILE, RunFolder

# Report tables that a complete study must include.
REQUIRED_TABLES = {
    PROFILE: (
        "cohort_accounting",
        "feature_accounting",
        "missingness",
        "outcome_summary",
        "high_correlation_pairs",
        "spearman_matrix",
    ),
    EVALUATION: (
        "model_comparison",
        "roc_curves",
        "pr_curves",
        "threshold_metrics",
        "recommended_cutoffs",
        "calibration_deciles",
        "risk_histogram",
    ),
    EXPLANATION: (
        "coefficients",
        "top_coefficients",
        "permutation_importance",
        "importance_consensus",
        "partial_dependence",
        "cases",
        "case_contributions",
        "concept_overlap",
    ),
}

# A check returns the names of the models that pass it.
_Check = Callable[[InputTables, Sequence[Model]], set[str]]
_Result = tuple[str, str, bool]


def _find_model_names(df: DataFrame, models: Sequence[Model]) -> set[str]:
    matched_df = df.filter(col(MODEL).isin([model.name for model in models]))
    return {name for (name,) in matched_df.select(MODEL).distinct().collect()}


def _check_no_leakage(inputs: InputTables, models: Sequence[Model]) -> set[str]:
    return {model.name for model in models if not model.leaks(inputs.roles)}


def _check_predictions_valid(inputs: InputTables, models: Sequence[Model]) -> set[str]:
    predictions = inputs.predictions
    require_columns(predictions, [MODEL])
    results_df = prediction_files(predictions, inputs.template, inputs.roles)
    return _find_model_names(results_df.filter("passed"), models)


def _check_can_score(inputs: InputTables, models: Sequence[Model]) -> set[str]:
    columns = set(inputs.new_stays.columns)
    scorable = [model for model in models if columns.issuperset(model.features.names)]
    invalid_df = score(inputs.new_stays, scorable, []).filter(
        "(probability BETWEEN 0 AND 1) IS NOT TRUE"
    )
    return {model.name for model in scorable} - _find_model_names(invalid_df, scorable)


def _check_scores_valid(inputs: InputTables, models: Sequence[Model]) -> set[str]:
    scores = inputs.scores()
    require_columns(scores, [MODEL, OBSERVED, PREDICTED])
    return _find_model_names(filter_valid_scores(scores), models)


def _check_benchmark_present(inputs: InputTables, _: Sequence[Model]) -> set[str]:
    roles = inputs.roles
    require_columns(inputs.stays, [roles.label, roles.benchmark])
    return (
        set()
        if benchmark_scores(inputs.cohort, roles=roles).isEmpty()
        else {roles.benchmark}
    )


_MODEL_CHECKS: dict[str, _Check] = {
    "no_leakage": _check_no_leakage,
    "predictions_valid": _check_predictions_valid,
    "model_scores": _check_can_score,
    "oof_present": _check_scores_valid,
}


def _run_check(check: _Check, inputs: InputTables, models: Sequence[Model]) -> set[str]:
    """Run a check, returning an empty set if its table or required columns are missing."""
    try:
        return check(inputs, models)
    except (FileNotFoundError, MissingColumnsError):
        return set()


def _check_data(inputs: InputTables) -> Iterator[_Result]:
    models = inputs.models()
    checks = (*_MODEL_CHECKS.values(), _check_benchmark_present)
    *passed_by_check, benchmarks = run_concurrently(
        inputs.spark, (partial(_run_check, check, inputs, models) for check in checks)
    )
    for model in models:
        for check_name, passed_models in zip(_MODEL_CHECKS, passed_by_check):
            yield check_name, model.name, model.name in passed_models
    yield "benchmark_present", inputs.roles.benchmark, bool(benchmarks)


def _check_tables(folder: RunFolder) -> Iterator[_Result]:
    for section, names in REQUIRED_TABLES.items():
        for name in names:
            is_complete = storage.is_complete(folder.spark, folder.table(section, name))
            yield "table_present", f"{section}/{name}", is_complete


def run_audit(
    inputs: InputTables, report_path: str, run_folder: str | None = None
) -> DataFrame:
    """Validate every saved model and write a text report with a PASS or FAIL line per check.

    If ``run_folder`` is given, also check that each required table was fully written. Returns
    ``check_name``, ``model`` (the table name for table checks) and ``passed``. Failed checks do
    not raise.
    """
    spark, results = inputs.spark, list(_check_data(inputs))
    if run_folder:
        results += _check_tables(RunFolder(spark, run_folder))
    lines = (
        f"{'PASS' if passed else 'FAIL'}: {check} {name}"
        for check, name, passed in results
    )
    report_df = create_small_dataframe(spark, zip(lines), "line string").coalesce(1)
    report_df.write.mode("overwrite").text(report_path)
    return create_small_dataframe(
        spark, results, f"check_name string, {MODEL} string, passed boolean"
    )
