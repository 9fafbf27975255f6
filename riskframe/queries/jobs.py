"""End-to-end jobs with default settings. Each writes to a new subfolder of the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.models import presets
from riskframe.operators.metrics import METRICS
from riskframe.plans.audit import run_audit
from riskframe.plans.evaluate import run_evaluation
from riskframe.plans.explain import run_explanation, run_shap
from riskframe.plans.predict import run_prediction
from riskframe.plans.profile import run_profile
from riskframe.plans.promote import run_promotion
from riskframe.plans.quality import run_quality_check
from riskframe.plans.recalibrate import run_recalibration
from riskframe.plans.site_effects import run_site_effects
from riskframe.plans.study import run_review, run_study
from riskframe.plans.train import TrainingOptions, run_training, run_tuning
from riskframe.queries.explanation import PRIOR_MODELS
from riskframe.roles import FOLD, MODEL, SITE_AND_DIAGNOSIS_CODES
from riskframe.session import new_shared_path
from riskframe.sources.inputs import InputTables

_SUMMARY_COLUMNS = [
    f"{metric}_{statistic}" for metric in METRICS for statistic in ("mean", "std")
]


def profile_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all cohort profiling tables and return the summary by outcome."""
    return run_profile(InputTables(spark, folder), new_shared_path(spark, "profile"))


def train_run(spark: SparkSession, folder: str) -> DataFrame:
    """Train the four logistic models and return their row counts, feature counts and CV metrics."""
    tables = run_training(
        InputTables(spark, folder),
        new_shared_path(spark, "train"),
        presets.LOGISTIC_MODELS,
    )
    summary = tables["cv_summary_metrics"].join(tables["feature_accounting"], MODEL)
    return summary.select(
        MODEL, "n", "deaths", "transformed_feature_count", *_SUMMARY_COLUMNS
    )


def train_run_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Train the random forest and boosted tree models and return their per-fold metrics."""
    tables = run_training(
        InputTables(spark, folder), new_shared_path(spark, "train"), presets.TREE_MODELS
    )
    return tables["cv_fold_metrics"].select(MODEL, FOLD, "n", "deaths", *METRICS)


def train_run_reduced(spark: SparkSession, folder: str) -> DataFrame:
    """Train the five models without codes, tuning two; return feature counts and CV metrics."""
    tables = run_training(
        InputTables(spark, folder),
        new_shared_path(spark, "train"),
        presets.REDUCED_MODELS,
    )
    feature_counts = tables["feature_accounting"]
    summary = tables["cv_summary_metrics"].join(feature_counts, MODEL)
    return summary.select(
        MODEL, "n", *feature_counts.drop(MODEL).columns, *_SUMMARY_COLUMNS
    )


def tune_run(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the penalised logistic models; return best parameters per fold and overall (fold 0)."""
    tables = run_tuning(
        InputTables(spark, folder),
        new_shared_path(spark, "tune"),
        presets.LOGISTIC_MODELS,
    )
    best_params = tables["best_params_by_fold"].unionByName(tables["final_best_params"])
    outer_fold_metrics = tables["cv_fold_metrics"].select(MODEL, FOLD, *METRICS)
    return best_params.drop("unconverged_fits").join(
        outer_fold_metrics, [MODEL, FOLD], "left"
    )


def predict_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the saved elastic net's prediction file and return its rows."""
    return run_prediction(
        InputTables(spark, folder), new_shared_path(spark, "predict"), PRIOR_MODELS[0]
    )


def evaluation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all evaluation tables for the logged scores and return the model comparison."""
    return run_evaluation(
        InputTables(spark, folder), new_shared_path(spark, "evaluate")
    )


def explain_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all explanation tables for the main saved models and return per-case contributions."""
    return run_explanation(
        InputTables(spark, folder), new_shared_path(spark, "explain"), PRIOR_MODELS
    )


def shap_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the main saved models' SHAP values for four cases."""
    return run_shap(
        InputTables(spark, folder), new_shared_path(spark, "shap"), PRIOR_MODELS
    )


def audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the audit report for the saved models and return the check results."""
    return run_audit(InputTables(spark, folder), new_shared_path(spark, "audit"))


def full_study_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full study from the raw stays and return the audited model comparison."""
    return run_study(InputTables(spark, folder), new_shared_path(spark, "study"))


def successive_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """Train logistic and tree models, retrain ridge without codes, then review all six together."""
    inputs = InputTables(spark, folder)
    output_dir = new_shared_path(spark, "study")
    run_training(inputs, output_dir, presets.LOGISTIC_MODELS)
    run_training(inputs, output_dir, presets.TREE_MODELS)
    ridge_only = TrainingOptions(
        include=[presets.RIDGE.name], exclude=SITE_AND_DIAGNOSIS_CODES
    )
    run_training(inputs, output_dir, presets.LOGISTIC_MODELS, ridge_only)
    return run_review(inputs, output_dir)


def recalibration_run(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save calibration maps from logged scores; return calibrated risks for new stays."""
    return run_recalibration(
        InputTables(spark, folder), new_shared_path(spark, "recalibration")
    )


def model_promotion_run(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate saved models and three new ones on raw extracts; return the promotion decision."""
    return run_promotion(
        InputTables(spark, folder),
        new_shared_path(spark, "release"),
        presets.FINAL_MODELS,
    )


def site_effects_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return hospital, diagnosis and interaction effects for the boosted model."""
    return run_site_effects(
        InputTables(spark, folder), new_shared_path(spark, "sites"), "prior_boosted"
    )


def stay_quality_run(spark: SparkSession, folder: str) -> DataFrame:
    """Check all stays for inconsistent, out-of-range and outlier values; return the findings."""
    return run_quality_check(
        InputTables(spark, folder), new_shared_path(spark, "quality")
    )
