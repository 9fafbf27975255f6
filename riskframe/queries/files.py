"""Queries for CSV ingestion and export of stays and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.queries.explanation import PRIOR_MODELS
from riskframe.roles import ICU_ROLES
from riskframe.session import new_shared_path
from riskframe.sources import csv_text
from riskframe.sources.inputs import InputTables
from riskframe.sources.score_files import read_scores, score_schema, write_score_files
from riskframe.sources.tables import read_csv, write_csv


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each column's type from all raw lines and count the values that require that type."""
    inputs = InputTables(spark, folder)
    return csv_text.infer_line_types(inputs.lines, inputs.stays.columns)


def _lines_with_status(spark: SparkSession, folder: str, status: str) -> DataFrame:
    inputs = InputTables(spark, folder)
    parsed_df = csv_text.parse_lines(inputs.lines, inputs.stays.schema, ICU_ROLES.key)
    return parsed_df.filter(col("status") == status)


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid CSV lines into typed stay records."""
    return _lines_with_status(spark, folder, csv_text.ACCEPTED).select("stay.*")


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID, file name, line number and rejection reason for each rejected CSV line."""
    rejected_df = _lines_with_status(spark, folder, csv_text.REJECTED)
    return rejected_df.select("line_id", "file_name", "line_no", "reason")


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all stays to CSV with a header and read them back; markers like "NA" become null."""
    stays = InputTables(spark, folder).stays
    path = new_shared_path(spark, "stays")
    write_csv(stays, path)
    return read_csv(spark, path, stays.schema)


def score_files_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write logged scores partitioned by model and read back those of the three main models."""
    path = new_shared_path(spark, "scores")
    write_score_files(InputTables(spark, folder).scores(), path)
    return read_scores(spark, path, PRIOR_MODELS).select(*score_schema().names)
