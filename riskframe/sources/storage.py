"""Path utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, with the scheme that Spark would use."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert ``location`` to a URI or local path that tasks can open with PyArrow."""
    scheme, _, path = qualify_path(spark, location).partition(":")
    return path if scheme == "file" else f"{'s3' if scheme == 's3a' else scheme}:{path}"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether any path matches ``location``, which may be a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return bool(file_system.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file rather than a folder or a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def is_complete(spark: SparkSession, location: str) -> bool:
    """Return whether the dataset at ``location`` has Spark's ``_SUCCESS`` marker."""
    return exists(spark, f"{location}/_SUCCESS")


def list_subfolders(spark: SparkSession, location: str, prefix: str) -> list[str]:
    """List the entry names that start with ``prefix``; empty if the folder does not exist."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{location}/{prefix}*")
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(pattern) or ()
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    folder, name = location.rsplit("/", 1)
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{folder}/.{name}.{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if exists(spark, location) or not file_system.rename(
        temp_path, _resolve_hadoop_path(spark, location)[1]
    ):
        raise FileExistsError(f"Another writer has already made {location}")


class ManagedFolders:
    """Generates unique folder paths and restricts deletion to those folders."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._named = spark, set()

    def new(self, prefix: str) -> str:
        """Register and return a unique path that starts with ``prefix``."""
        self._named.add(path := f"{prefix}-{uuid.uuid4().hex}")
        return path

    def discard(self, folder: str, entry: str = "") -> None:
        """Delete a managed folder, or one ``entry`` in it. Unmanaged folders are ignored."""
        if folder in self._named:
            file_system, path = _resolve_hadoop_path(self._spark, f"{folder}/{entry}")
            file_system.delete(path, True)


def find_first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the name of the first data file found at or under ``location``, or None."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stack = [file_system.listStatusIterator(path)]
    while stack:
        if not stack[-1].hasNext():
            stack.pop()
            continue
        status = stack[-1].next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isFile():
            return name
        stack.append(file_system.listStatusIterator(status.getPath()))
    return None
