"""Spark session setup and storage of intermediate results that survives executor loss."""

from __future__ import annotations

import logging
import math
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.sources.storage import ManagedFolders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2 << 20
MIN_TASK_ROWS = 512
MAX_TASK_ROWS = 200_000
CONCURRENT_ACTIONS = 6

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Plans over wide tables generate more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; any other session also works."""
    builder = SparkSession.builder.appName("riskframe")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The folder may be left unset only in local mode, where a temporary one is created in Spark's
    scratch space, ``spark.local.dir``.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        local_dir = sc.getConf().get("spark.local.dir", "").split(",")[0]
        folder = tempfile.mkdtemp(prefix="riskframe-", dir=local_dir or None)
    folder = folder.rstrip("/")
    if checkpoint_dir is None or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, logging it so the output can be found."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    logging.getLogger(__name__).info("Writing to %s", path)
    return path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as a reliable checkpoint, preserving partitions and row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def release_shuffles(frame: DataFrame) -> None:
    """Delete the shuffle files of ``frame`` after it has been collected or checkpointed.

    By default, Spark keeps them until garbage collection runs on the driver.
    """
    frame.rdd.cleanShuffleDependencies(blocking=True)


def pin_and_release(frame: DataFrame) -> DataFrame:
    """Run :func:`checkpoint` on a shuffle-heavy result, then delete its shuffle files."""
    checkpointed_df = checkpoint(frame)
    release_shuffles(frame)
    return checkpointed_df


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        # When overrides overlap, only the one that changed the setting restores it.
        if previous_value != value:
            spark.conf.set(key, previous_value)


def write_and_release(frame: DataFrame, path: str) -> None:
    """Write ``frame`` to a new Parquet path with shuffle file cleanup enabled."""
    with _override_setting(frame.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        frame.write.parquet(path)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size within a ``with`` block that sends large binary values to Python.

    By default each task first grows its buffers to 64 MB, which takes longer than most scans.
    """
    return _override_setting(spark, BATCH_BYTES_SETTING, str(SMALL_BATCH_BYTES))


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage a wide ``frame`` as Parquet within a ``with`` block to enable column pruning."""
    spark = frame.sparkSession
    folders = ManagedFolders(spark)
    path = folders.new(f"{get_shared_folder(spark)}/staged")
    try:
        write_and_release(frame, path)
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        folders.discard(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def broadcast_if_small(frame: DataFrame, max_rows: int) -> DataFrame:
    """Checkpoint ``frame``; hint a broadcast join up to ``max_rows`` rows, else sort-merge."""
    frame = checkpoint(frame)
    return broadcast(frame) if frame.count() <= max_rows else frame.hint("merge")


class _SelfContainedPickle:
    """Wrapper that unpickles as ``value``, even where this package is not installed."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size so it is sent once per executor rather than per task."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def task_count(
    spark: SparkSession, row_count: int, min_rows: int = MIN_TASK_ROWS
) -> int:
    """Return the task count for CPU-bound work: one per core, subject to rows-per-task limits."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows)
    )
    return max(1, parallelism, math.ceil(row_count / MAX_TASK_ROWS))


def partition_per_core(frame: DataFrame) -> DataFrame:
    """Coalesce ``frame`` to at most one partition per core to limit costly per-task setup."""
    return frame.coalesce(frame.sparkSession.sparkContext.defaultParallelism)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of small results, such as coefficients, from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    table = pa.table(
        [list(column) for column in columns], schema=to_arrow_schema(struct_type)
    )
    return spark.createDataFrame(table, struct_type)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
