"""Cohort profiling queries: missingness, distributions and collinearity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import correlation, drift, profile, sketches
from riskframe.operators.cohort import deduplicate_stays
from riskframe.roles import ICU_ROLES, NUMERIC
from riskframe.sources.inputs import InputTables


def missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all columns by missing rate."""
    return profile.missingness(InputTables(spark, folder).cohort)


def missingness_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's missing rate per hospital."""
    cohort_df = InputTables(spark, folder).cohort
    return profile.missingness_by(
        cohort_df, ICU_ROLES.site, ICU_ROLES.features(cohort_df, [ICU_ROLES.site]).names
    )


def continuous_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact quartiles, mean and standard deviation of each numeric feature."""
    cohort_df = InputTables(spark, folder).cohort
    return profile.continuous_summary(
        cohort_df, ICU_ROLES.features(cohort_df).of_kind(NUMERIC)
    )


def binary_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the prevalence of each binary feature."""
    cohort_df = InputTables(spark, folder).cohort
    return profile.binary_summary(
        cohort_df, ICU_ROLES.features(cohort_df).of_kind(NUMERIC)
    )


def outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise key clinical variables for survivors and non-survivors."""
    return profile.outcome_summary(InputTables(spark, folder).cohort)


def numeric_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Rank non-constant numeric and code features by completeness."""
    cohort_df = InputTables(spark, folder).cohort
    return profile.numeric_screen(cohort_df, ICU_ROLES.features(cohort_df).numbers)


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact Spearman correlation matrix of the 50 most complete features."""
    cohort_df = InputTables(spark, folder).cohort
    columns = profile.most_complete(cohort_df, ICU_ROLES.features(cohort_df).numbers)
    return correlation.spearman(cohort_df, columns, square=True)


def high_correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all feature pairs whose exact Spearman correlation is at least 0.8 in magnitude."""
    cohort_df = InputTables(spark, folder).cohort
    return correlation.collinear_pairs(cohort_df, ICU_ROLES.features(cohort_df).numbers)


def approx_spearman(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the Spearman correlation of all feature pairs to within 0.03."""
    cohort_df = InputTables(spark, folder).cohort
    return correlation.approximate_spearman(
        cohort_df, ICU_ROLES.features(cohort_df).numbers
    )


def approx_quantile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles of each numeric feature by outcome, using quantile sketches."""
    training_df = InputTables(spark, folder).training_rows
    return sketches.quartile_profile(
        training_df, ICU_ROLES.features(training_df).of_kind(NUMERIC), ICU_ROLES.label
    )


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column."""
    return sketches.distinct_profile(InputTables(spark, folder).stays)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feature's missingness, range and distribution in new stays and training rows."""
    inputs = InputTables(spark, folder)
    new_stays_df = deduplicate_stays(inputs.new_stays)
    return drift.feature_drift(
        inputs.training_rows, new_stays_df, ICU_ROLES.features(inputs.stays)
    )
