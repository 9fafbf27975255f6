"""Helpers for reading file sources as streams and running streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskframe.sources import storage

BATCH = "batch"
MAX_BATCH_BYTES = 4 << 30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``path``. If ``schema`` is omitted, a file must already exist.

    Each micro-batch reads up to ``batch_bytes``, or a single file if that file exceeds the limit.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if storage.is_file(spark, path):
        # File sources accept only directories and globs, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``output_dir`` so it can resume on restart.

    ``every`` is the trigger interval (e.g. ``"1 minute"``). If it is omitted, the query processes
    all available data and then stops.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition, overwriting it so that replays are idempotent."""
    df.write.parquet(f"{table_path}/{BATCH}={batch_id}", mode="overwrite")
