"""Ingest a stream of raw CSV lines into the typed stays table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskframe.roles import ICU_ROLES, ColumnRoles
from riskframe.session import cached
from riskframe.sources.csv_text import (
    ACCEPTED,
    REJECTED,
    SKIPPED,
    parse_lines,
    text_to_lines,
)
from riskframe.streaming.runner import BATCH, MAX_BATCH_BYTES, start, write_batch


def read_line_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream lines from CSV files arriving in ``folder``, up to ``max_batch_bytes`` per trigger."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    return text_to_lines(reader.text(folder), schema.names)


def start_ingest(
    lines: DataFrame,
    schema: StructType,
    output: str,
    every: str | None = None,
    roles: ColumnRoles = ICU_ROLES,
) -> StreamingQuery:
    """Append valid lines to ``stays``, rejected lines to ``quarantine`` and counts to ``tallies``.

    Quarantined lines include the rejection reason. Lines are parsed independently, so a file's
    lines may arrive in any order and in any micro-batch.
    """
    status = col("status")
    count_exprs = [count("*").alias("n_lines")]
    for status_value in (ACCEPTED, REJECTED, SKIPPED):
        count_exprs.append(count_if(status == status_value).alias(f"n_{status_value}"))
    is_death = (status == ACCEPTED) & (col("stay")[roles.label] == 1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(batch_df, schema, roles.key)) as parsed_df:
            counts_df = parsed_df.groupBy("file_name").agg(
                *count_exprs, count_if(is_death).alias("deaths")
            )
            tables = {
                "stays": parsed_df.filter(status == ACCEPTED).select("stay.*"),
                "quarantine": parsed_df.filter(status == REJECTED).select(
                    *batch_df.columns, "reason"
                ),
                "tallies": counts_df,
            }
            for name, df in tables.items():
                write_batch(df, f"{output}/{name}", batch_id)

    return start(lines.writeStream.foreachBatch(process_batch), output, every)


def read_file_line_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the cumulative counts of accepted, rejected and skipped lines for each file."""
    counts_df = spark.read.parquet(f"{output}/tallies").drop(BATCH)
    sum_exprs = (
        F.sum(name).alias(name) for name in counts_df.columns if name != "file_name"
    )
    return counts_df.groupBy("file_name").agg(*sum_exprs)
