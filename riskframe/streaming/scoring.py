"""Streaming inference for incoming ICU stays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.models.model import Model
from riskframe.operators.scoring import score
from riskframe.roles import ICU_ROLES, MODEL, ColumnRoles
from riskframe.streaming.runner import start


def start_scoring(
    stays_df: DataFrame,
    model: Model,
    output_dir: str,
    keep: Sequence[str] = (),
    every: str | None = None,
    roles: ColumnRoles = ICU_ROLES,
) -> StreamingQuery:
    """Append each stay's key, ``keep`` columns and ``probability`` to a table, exactly once.

    Duplicates can arrive arbitrarily late, so the state store retains every key seen (keys only).
    Scoring runs before deduplication so that the shuffle moves predictions rather than full rows.
    A forest too large for one task scores each micro-batch in one stage per group of trees.
    """
    scored_df = (
        score(stays_df, [model], [roles.key, *keep])
        .drop(MODEL)
        .dropDuplicates([roles.key])
    )
    writer = scored_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/predictions"
    )
    return start(writer, output_dir, every)


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions from all committed micro-batches."""
    return spark.read.parquet(f"{output_dir}/predictions")
