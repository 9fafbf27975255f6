"""Queries for model scoring, evaluation metrics and output validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import (
    calibration,
    checks,
    metrics,
    scoring,
    sketches,
    thresholds,
)
from riskframe.operators.cohort import benchmark_scores
from riskframe.operators.metrics import (
    METRICS,
    RankedScores,
    probability_metrics,
    filter_valid_scores,
)
from riskframe.operators.significance import auc_differences, get_latest_scores
from riskframe.plans.evaluate import with_benchmark
from riskframe.roles import FOLD, ICU_ROLES, MODEL
from riskframe.sources.inputs import InputTables

SUBGROUP_ATTRIBUTES = ("gender", "ethnicity", "icu_type")

_GROUP_MEASURES = ("n", "deaths", "mean_predicted_risk", *METRICS)


def _load_valid_scores(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_scores(InputTables(spark, folder).scores())


def _rank_with_benchmark(
    spark: SparkSession, folder: str, *group_cols: str
) -> RankedScores:
    scores = with_benchmark(
        _load_valid_scores(spark, folder), InputTables(spark, folder), group_cols
    )
    return RankedScores(scores, [MODEL, *group_cols])


def score_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved model's predicted probability for every new stay."""
    inputs = InputTables(spark, folder)
    return scoring.score_distinct(inputs.new_stays, inputs.models())


def template_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved model's prediction per template row, or null if no stay matches."""
    inputs = InputTables(spark, folder)
    return scoring.template_predictions(
        inputs.template, inputs.new_stays, inputs.models()
    )


def saved_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate models trained on an earlier population against the current cohort."""
    inputs = InputTables(spark, folder)
    metrics_df = probability_metrics(
        scoring.score_table(inputs.training_rows, inputs.models())
    )
    return metrics_df.select(
        MODEL, "n", "mean_predicted_risk", "observed_mortality", *METRICS
    )


def benchmark_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the clinical benchmark's mortality predictions."""
    scores = benchmark_scores(InputTables(spark, folder).cohort)
    return probability_metrics(scores, []).select("n", *METRICS)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the logged models with the clinical benchmark, pooling scores across folds."""
    return _rank_with_benchmark(spark, folder).metrics().select(MODEL, "n", *METRICS)


def fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact metrics per logged model and fold."""
    metrics_df = probability_metrics(_load_valid_scores(spark, folder), [MODEL, FOLD])
    return metrics_df.select(MODEL, FOLD, "n", "deaths", *METRICS)


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the logged models and return the mean and standard deviation of their fold metrics."""
    return metrics.summarise_folds(fold_metrics(spark, folder))


def fold_threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts and rates per logged model, fold and default threshold."""
    return thresholds.threshold_metrics(
        _load_valid_scores(spark, folder), [MODEL, FOLD]
    )


def flagged_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Count flagged patients and true positives per model and threshold."""
    return thresholds.flagged_workload(_load_valid_scores(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact ROC curves for the logged models and the benchmark."""
    return _rank_with_benchmark(spark, folder).roc_curve()


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact precision-recall curves for the logged models and the benchmark."""
    return _rank_with_benchmark(spark, folder).pr_curve()


def calibration_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted risk with observed mortality in each model's exact risk deciles."""
    return calibration.calibration_deciles(_load_valid_scores(spark, folder))


def risk_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of predicted risk per model and outcome."""
    return calibration.risk_histogram(_load_valid_scores(spark, folder))


def hospital_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each model and the benchmark per hospital to find where they underperform."""
    metrics_df = _rank_with_benchmark(spark, folder, ICU_ROLES.site).metrics()
    return metrics_df.select(MODEL, ICU_ROLES.site, *_GROUP_MEASURES)


def subgroup_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's metrics by gender, by ethnicity and by ICU type."""
    stays = InputTables(spark, folder).stays
    metrics_df = metrics.subgroup_metrics(
        _load_valid_scores(spark, folder), stays, SUBGROUP_ATTRIBUTES
    )
    return metrics_df.select(MODEL, "attribute", "subgroup", *_GROUP_MEASURES)


def paired_benchmark_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model with the clinical benchmark on the stays scored by both."""
    benchmark = benchmark_scores(InputTables(spark, folder).cohort)
    return metrics.paired_comparison(_load_valid_scores(spark, folder), benchmark)


def auc_difference_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise ROC AUC differences with 95% CIs for the models and the benchmark."""
    inputs = InputTables(spark, folder)
    latest_scores = get_latest_scores(inputs.scores(), inputs.training_rows)
    return auc_differences(latest_scores.unionByName(benchmark_scores(inputs.cohort)))


def approx_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ROC AUC and average precision per model and fold without sorting the scores."""
    return sketches.approximate_metrics(
        _load_valid_scores(spark, folder), [MODEL, FOLD]
    )


def approx_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute calibration over approximate deciles without sorting the scores."""
    return sketches.approximate_calibration(_load_valid_scores(spark, folder))


def score_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each model logged exactly one valid score per training row."""
    inputs = InputTables(spark, folder)
    return checks.score_coverage(inputs.scores(), inputs.training_rows)


def prediction_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each delivered prediction file is complete and has only valid probabilities."""
    inputs = InputTables(spark, folder)
    return checks.prediction_files(inputs.predictions, inputs.template)
