"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.queries.cohort import stay_summary
from riskframe.roles import ICU_ROLES
from riskframe.session import new_shared_path
from riskframe.sources.inputs import (
    ENCOUNTER_LINES,
    UNLABELED_ENCOUNTERS,
    SCORES,
    ENCOUNTERS,
    InputTables,
)
from riskframe.streaming import cohort, ingest, monitors, scoring
from riskframe.streaming.runner import read_parquet_stream

STREAMING_MODEL = "prior_boosted"


def _read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, InputTables(spark, folder).location(table))


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of CSV lines and return the line counts per file."""
    schema = InputTables(spark, folder).stays.schema
    output_path = new_shared_path(spark, "ingest")
    ingest.start_ingest(
        _read_stream(spark, folder, ENCOUNTER_LINES), schema, output_path
    ).awaitTermination()
    return ingest.read_file_line_counts(spark, output_path)


def stream_cohort_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming stays into the cohort and return a summary of its stays."""
    output_path = new_shared_path(spark, "cohort")
    cohort.start_cohort_upsert(
        _read_stream(spark, folder, ENCOUNTERS), output_path
    ).awaitTermination()
    return stay_summary(cohort.read_cohort(spark, output_path))


def stream_score_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming stays with the saved boosted model and return one prediction per stay."""
    model = InputTables(spark, folder).model(STREAMING_MODEL)
    output_path = new_shared_path(spark, "scoring")
    stays_df = _read_stream(spark, folder, UNLABELED_ENCOUNTERS)
    scoring.start_scoring(
        stays_df, model, output_path, keep=[ICU_ROLES.site]
    ).awaitTermination()
    return scoring.read_predictions(spark, output_path)


def stream_threshold_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the score log and return each model's daily confusion counts and alert rate."""
    output_path = new_shared_path(spark, "thresholds")
    monitors.start_threshold_monitor(
        _read_stream(spark, folder, SCORES), output_path
    ).awaitTermination()
    return monitors.current_state(spark, output_path)


def stream_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the score log and return each model's running Brier score and ROC AUC."""
    output_path = new_shared_path(spark, "metrics")
    monitors.start_metrics_monitor(
        _read_stream(spark, folder, SCORES), output_path
    ).awaitTermination()
    return monitors.current_state(spark, output_path)
