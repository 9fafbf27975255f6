"""Queries for global (cohort-level) and local (per-stay) model explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.explain import (
    attribution,
    coefficients,
    concepts,
    dependence,
    permutation,
)
from riskframe.explain.attribution import attribute, per_feature
from riskframe.explain.cases import select_cases
from riskframe.models import presets
from riskframe.models.model import LINEAR
from riskframe.operators.cohort import deduplicate_stays
from riskframe.operators.metrics import filter_valid_scores
from riskframe.roles import ICU_ROLES, MODEL
from riskframe.session import new_shared_path
from riskframe.sources.inputs import MODELS, InputTables
from riskframe.sources.model_store import save_models, to_table
from riskframe.sources.run_folder import EXPLANATION, RunFolder, format_report
from riskframe.sources.tables import read_table
from riskframe.training.validation import fit_models

# The saved linear, forest and boosted models that are compared with each other.
PRIOR_MODELS = ("prior_elastic_net", "prior_forest", "prior_boosted")

_SHAP_COLUMNS = (MODEL, ICU_ROLES.key, "raw_feature", "shap_value", "base_value")


def case_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Select each logged model's most confident prediction in each confusion matrix category."""
    return select_cases(filter_valid_scores(InputTables(spark, folder).scores()))


def top_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest and lowest coefficients of each saved linear model."""
    models_df = read_table(spark, InputTables(spark, folder).location(MODELS))
    return coefficients.top_coefficients(coefficients.coefficient_report(models_df))


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved model's ROC AUC decrease per permuted feature on all training rows."""
    inputs = InputTables(spark, folder)
    return permutation.permutation_importance(inputs.training_rows, inputs.models())


def importance_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 features by permutation importance across the three main models."""
    inputs = InputTables(spark, folder)
    importance = permutation.permutation_importance(
        inputs.training_rows, inputs.models(PRIOR_MODELS)
    )
    return permutation.consensus(importance, PRIOR_MODELS)


def concept_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's clinical concept and top-ranked status; write only the top features."""
    inputs = InputTables(spark, folder)
    models = inputs.models(PRIOR_MODELS)
    importance = permutation.permutation_importance(inputs.training_rows, models)
    overlap = concepts.concept_overlap(
        coefficients.coefficient_report(to_table(spark, models[:1])),
        permutation.consensus(importance, PRIOR_MODELS, top=None),
    )
    top_features = format_report(concepts.leading_features(overlap), "raw_feature")
    RunFolder(spark, new_shared_path(spark, "concepts")).write(
        EXPLANATION, {"concept_overlap": top_features}
    )
    return overlap


def partial_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved model's partial dependence on six clinical features."""
    inputs = InputTables(spark, folder)
    return dependence.partial_dependence(inputs.cohort, inputs.models())


def linear_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-feature log-odds contributions for each saved linear model and new stay."""
    inputs = InputTables(spark, folder)
    models = [model for model in inputs.models() if model.family == LINEAR]
    contributions = per_feature(
        attribute(deduplicate_stays(inputs.new_stays), models, [ICU_ROLES.key]),
        "contribution",
    )
    return contributions.select(
        MODEL, ICU_ROLES.key, "raw_feature", "contribution", "base_value"
    )


def linear_shap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SHAP values per saved linear model and new stay, with the cohort as background."""
    inputs = InputTables(spark, folder)
    models = [model for model in inputs.models() if model.family == LINEAR]
    attributions = attribute(
        deduplicate_stays(inputs.new_stays), models, [ICU_ROLES.key], inputs.cohort
    )
    return per_feature(attributions).select(*_SHAP_COLUMNS)


def tree_shap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact SHAP values per saved tree model and new stay."""
    inputs = InputTables(spark, folder)
    models = [model for model in inputs.models() if model.family != LINEAR]
    attributions = attribute(
        deduplicate_stays(inputs.new_stays), models, [ICU_ROLES.key]
    )
    return per_feature(attributions).select(*_SHAP_COLUMNS)


def top_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted risk and top 12 contributing features per saved model and new stay."""
    inputs = InputTables(spark, folder)
    attributions = attribute(
        deduplicate_stays(inputs.new_stays),
        inputs.models(),
        [ICU_ROLES.key],
        inputs.cohort,
    )
    rank = col("factor_rank").alias("driver_rank")
    top_factors = attribution.top_factors(attributions)
    return top_factors.select(
        MODEL, ICU_ROLES.key, "raw_feature", rank, "shap_value", "probability"
    )


def shap_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each saved model's features by mean absolute SHAP value over the cohort."""
    inputs = InputTables(spark, folder)
    return attribution.shap_importance(
        attribute(inputs.cohort, inputs.models(), [], inputs.cohort)
    )


def fitted_model_shap(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the three main models without codes; return SHAP values for new stays."""
    inputs = InputTables(spark, folder)
    models = fit_models(
        inputs.training_rows, [presets.reduced(spec) for spec in presets.FINAL_MODELS]
    )
    save_models(spark, models, new_shared_path(spark, "models"))
    attributions = attribute(
        deduplicate_stays(inputs.new_stays), models, [ICU_ROLES.key], inputs.cohort
    )
    return per_feature(attributions).select(*_SHAP_COLUMNS, "probability")
