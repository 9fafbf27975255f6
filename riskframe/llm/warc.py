"""Write and read web pages as WARC records in seekable Zstandard bundles.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index``, which maps each
``record_id`` to a ``bundle``, a ``frame`` and the record's ``offset`` and ``length`` in that frame.
Tasks name bundles by content hash, and Spark commits the index last. Readers rely only on the
index, so failed or retried tasks cannot lose or duplicate records. The folder must be on storage
accessible to both Spark and PyArrow, such as HDFS, S3 or a shared filesystem.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.llm.rows import column, text_or_empty
from riskframe.llm.seekable import BundleBuilder, BundleReader
from riskframe.llm.warc_records import RECORD_SCHEMA, format_record, parse_record
from riskframe.llm.words import iter_chunk_slices
from riskframe.operators.joins import salted_join
from riskframe.session import broadcast_if_small, checkpoint
from riskframe.sources import storage

INDEX_SCHEMA = "record_id string, page_id string, bundle string, frame int, offset long, length long"

_BROADCAST_REVISITS = 100_000
_FRAMES_PER_READ = 16
_BYTES_PER_TASK = 128 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Frames target ``frame_bytes`` of records; bundles roll over at the byte or record limit."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 64 << 20
    bundle_records: int = 100_000
    level: int = 3


DEFAULT_LAYOUT = ArchiveLayout()


def _write_bundle_atomically(data: bytearray, location: str) -> str:
    """Write a bundle atomically via a temporary file and return its file name."""
    fs, path = pyarrow.fs.FileSystem.from_uri(location)
    name = f"{hashlib.sha256(data).hexdigest()[:32]}.warc.zst"
    temp_path = f"{path}/.{uuid.uuid4().hex}.part"
    fs.create_dir(path)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(data)
    fs.move(temp_path, f"{path}/{name}")
    return name


def _record_id() -> Column:
    """Build a name-based version 8 UUID from the page's id, URL and payload digest."""
    name_hash = sha2(to_json(struct("id", "url", "digest")), 256)
    return regexp_replace(
        name_hash, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``record_id`` with a duplicate payload to the original record it ``refers_to``."""
    sort_key = struct(col("id").isNull(), "id", "record_id").alias("own")
    eligible_df = checkpoint(
        records.where(col("size") >= min_bytes).select("digest", sort_key)
    )
    originals = eligible_df.groupBy("digest").agg(
        F.min("own").alias("first"), count("*").alias("n")
    )
    return (
        salted_join(eligible_df, originals.where("n > 1"), ["digest"])
        .selectExpr("own.record_id", "first.record_id AS refers_to")
        .where("record_id != refers_to")
        .distinct()
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to a new archive at ``folder`` and return the archive's index.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last) becomes the
    response record and the others become revisit records. Rows with the same id, URL and payload
    are written as copies of the same record. Null ids and URLs are read back as null, and
    whitespace in ids and URLs is percent-encoded. Records are timestamped with ``captured_at``,
    which defaults to the current time. Other columns are not archived.
    """
    spark = pages.sparkSession
    payload = text_or_empty(html_column).cast("binary")
    records = pages.select(
        column(id_column).alias("id"),
        column(url_column).cast("string").alias("url"),
        payload.alias("payload"),
        length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    ).withColumn("record_id", _record_id())
    revisits = broadcast_if_small(
        _find_revisits(records, min_revisit_bytes), _BROADCAST_REVISITS
    )
    records = records.join(revisits, "record_id", "left")

    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    location = storage.to_arrow_uri(spark, f"{folder}/bundles")
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_bundle(rows: Iterator[dict]) -> pa.RecordBatch | None:
        bundle = BundleBuilder(layout.frame_bytes, layout.level)
        entries = []
        for row in rows:
            record = format_record(row, warc_date)
            entries.append(
                (row["record_id"], row["page_id"], *bundle.add(record), len(record))
            )
            if (
                bundle.size >= layout.bundle_bytes
                or len(entries) >= layout.bundle_records
            ):
                break
        if not entries:
            return None
        record_ids, page_ids, *position_columns = map(list, zip(*entries))
        bundle_names = [_write_bundle_atomically(bundle.finish(), location)] * len(
            entries
        )
        return pa.record_batch(
            [record_ids, page_ids, bundle_names, *position_columns], schema
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["payload"])
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        while (entries := write_bundle(rows)) is not None:
            yield entries

    records = records.withColumn("page_id", col("id").cast("string")).drop("id")
    records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record locations for the archive at ``folder``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_warc(
    spark: SparkSession, folder: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read all records of an archive, or only those in ``entries``, a subset of its index.

    Returns the columns of ``RECORD_SCHEMA``. A revisit record has a null ``payload`` and the id of
    its response record in ``refers_to``. Only frames containing requested records are fetched, once
    each, and large bundles are split across tasks. A corrupt bundle raises an error.
    """
    entries = read_index(spark, folder) if entries is None else entries
    location = storage.to_arrow_uri(spark, f"{folder}/bundles")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = pyarrow.fs.FileSystem.from_uri(location)
        rows = (row for batch in batches for row in batch.to_pylist())
        for name, bundle_entries in groupby(rows, itemgetter("bundle")):
            with fs.open_input_file(f"{path}/{name}") as file:
                bundle = BundleReader(file)
                for frame_idx, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = bundle.frame(frame_idx)
                    records = [
                        parse_record(content[entry["offset"] : entry["end"]])
                        for entry in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    # The index is much smaller than the records, so Spark cannot infer a suitable partition count.
    total_bytes = entries.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    return (
        entries.selectExpr("bundle", "frame", "offset", "offset + length AS end")
        .repartition(n_partitions, "bundle", expr(f"frame DIV {_FRAMES_PER_READ}"))
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )
