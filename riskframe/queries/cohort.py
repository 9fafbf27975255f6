"""Queries for cohort selection, fold assignment, sampling and class weighting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.columns import nan_as_null
from riskframe.operators import cohort, sampling
from riskframe.roles import FOLD, ICU_ROLES, SITE_AND_DIAGNOSIS_CODES
from riskframe.sources.inputs import InputTables

SAMPLE_SIZES = (500, 5_000)

_STAY_COLUMNS = (
    ICU_ROLES.key,
    ICU_ROLES.patient,
    ICU_ROLES.site,
    ICU_ROLES.age,
    ICU_ROLES.label,
)


def stay_summary(stays: DataFrame) -> DataFrame:
    """Select the stay, patient and hospital IDs, age and outcome, replacing NaN with null."""
    return nan_as_null(stays.select(*_STAY_COLUMNS))


def adult_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw stays where the patient is an adult or the age is missing."""
    return stay_summary(cohort.filter_adult_stays(InputTables(spark, folder).stays))


def first_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's first stay, regardless of age."""
    return stay_summary(cohort.select_first_stays(InputTables(spark, folder).stays))


def cohort_select(spark: SparkSession, folder: str) -> DataFrame:
    """Return the study cohort: each patient's first adult stay."""
    return stay_summary(InputTables(spark, folder).cohort)


def min_stay_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return cohort stays with at least four hours in hospital before ICU admission."""
    rules = cohort.CohortRules(require_min_stay=True)
    return stay_summary(InputTables(spark, folder, rules=rules).cohort)


def feature_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Return reduced-model training data, excluding patient IDs, existing risk scores and codes."""
    training_df = InputTables(spark, folder).training_rows
    return nan_as_null(cohort.project_features(training_df, SITE_AND_DIAGNOSIS_CODES))


def cohort_rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which cohort rules each stay passes."""
    return cohort.compute_rule_flags(InputTables(spark, folder).stays)


def cohort_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts at each stage of cohort selection."""
    return cohort.cohort_accounting(InputTables(spark, folder).stays)


def benchmark_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's clinical benchmark scores in the model score schema."""
    return cohort.benchmark_scores(InputTables(spark, folder).cohort)


def seeded_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw reproducible random samples of 500 and 5,000 cohort stays."""
    sampled_df = sampling.seeded_sample(
        InputTables(spark, folder).cohort.select(ICU_ROLES.key), SAMPLE_SIZES
    )
    return sampled_df.select("sample_size", "draw_no", ICU_ROLES.key)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign training rows to the five stratified folds used in every cross-validation run."""
    labels_df = InputTables(spark, folder).training_rows.select(
        ICU_ROLES.key, ICU_ROLES.label
    )
    return sampling.stratified_folds(labels_df).select(
        ICU_ROLES.key, ICU_ROLES.label, FOLD
    )


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sample weights that give both outcome classes equal total weight."""
    labels_df = InputTables(spark, folder).training_rows.select(
        ICU_ROLES.key, ICU_ROLES.label
    )
    return sampling.balanced_weights(labels_df).select(
        ICU_ROLES.key, ICU_ROLES.label, "sample_weight"
    )
