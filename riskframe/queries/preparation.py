"""Preprocessing fitted on the training rows and applied to new stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import preprocessing
from riskframe.operators.cohort import deduplicate_stays
from riskframe.roles import ICU_ROLES, Features
from riskframe.session import new_shared_path
from riskframe.sources.inputs import InputTables


def _load_preprocessing_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, Features]:
    inputs = InputTables(spark, folder)
    return (
        deduplicate_stays(inputs.new_stays),
        inputs.training_rows,
        ICU_ROLES.features(inputs.stays),
    )


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute numeric features of new stays with training medians and add missing indicators."""
    return preprocessing.impute_numeric(*_load_preprocessing_inputs(spark, folder))


def impute_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in the text and code features of new stays."""
    return preprocessing.impute_categories(*_load_preprocessing_inputs(spark, folder))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Map text and code values of new stays to one-hot indices of the training categories."""
    return preprocessing.one_hot(*_load_preprocessing_inputs(spark, folder))


def preprocess_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the preprocessing terms shared by all models, and return the saved table."""
    training_df = InputTables(spark, folder).training_rows
    output_path = new_shared_path(spark, "preprocessing")
    preprocessing.fit_terms(training_df, ICU_ROLES.features(training_df)).write.parquet(
        output_path
    )
    return spark.read.parquet(output_path).drop("category", "code", "whole", "is_fill")


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the design matrix for new stays using only training statistics."""
    new_stays_df, training_df, features = _load_preprocessing_inputs(spark, folder)
    return preprocessing.design_matrix(
        new_stays_df, preprocessing.fit_terms(training_df, features), features
    )


def fold_preprocess_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each logged validation fold's fill value, centre and scale from the other folds."""
    inputs = InputTables(spark, folder)
    features = ICU_ROLES.features(inputs.stays)
    return preprocessing.fold_statistics(
        inputs.training_rows, inputs.scores(), features
    )
