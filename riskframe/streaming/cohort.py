"""Incrementally upsert the cohort from stays that may arrive out of order.

The target table always has one row per patient and is bucketed by a hash of the patient ID. Each
micro-batch reads keys only from the affected buckets and usually just appends files to them. A
bucket is rewritten if one of its stays is replaced, or compacted if it has too many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators.cohort import filter_adult_stays, select_first_stays
from riskframe.roles import ICU_ROLES, ColumnRoles
from riskframe.session import cached
from riskframe.sources import storage
from riskframe.streaming.runner import start
from riskframe.streaming.table import VersionedTable

BUCKETS = 16
MAX_VERSIONS = 8
MAX_BROADCAST_PATIENTS = 2_000_000


def _find_upserts(
    source_df: DataFrame, source_count: int, target_df: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Return the incoming stays that belong to a new patient or precede the patient's stored stay.

    ``_replaced`` holds the key of the stored stay, if any. For typical batch sizes, a broadcast
    semi join filters the target keys as they are scanned, which avoids shuffling them.
    """
    target_keys_df = target_df.select(
        col(roles.patient).alias("_patient"), col(roles.key).alias("_replaced")
    )
    same_patient = col(roles.patient).eqNullSafe(col("_patient"))
    if source_count <= MAX_BROADCAST_PATIENTS:
        target_keys_df = target_keys_df.join(
            broadcast(source_df.select(roles.patient)), same_patient, "semi"
        )
    is_new_or_earlier = col("_replaced").isNull() | (col(roles.key) < col("_replaced"))
    return (
        source_df.join(target_keys_df, same_patient, "left")
        .filter(is_new_or_earlier)
        .drop("_patient")
    )


def upsert_batch(
    batch_df: DataFrame,
    batch_id: int,
    table: VersionedTable,
    buckets: int,
    roles: ColumnRoles = ICU_ROLES,
) -> None:
    """Upsert the batch's adult stays into ``table``, skipping batches already committed."""
    if batch_id <= table.manifest.batch:
        return
    bucket_col = pmod(xxhash64(roles.patient), lit(buckets)).cast("string")
    with cached(
        select_first_stays(filter_adult_stays(batch_df, roles), roles)
    ) as source_df:
        bucket_counts = dict(source_df.groupBy(bucket_col).count().collect())
        upserts_df = _find_upserts(
            source_df,
            sum(bucket_counts.values()),
            table.read(bucket_counts, batch_df),
            roles,
        )
        buckets_to_rewrite = [
            bucket
            for bucket, replaced_count in upserts_df.groupBy(bucket_col)
            .agg(count("_replaced"))
            .collect()
            if replaced_count
            or len(table.manifest.parts.get(bucket, ())) >= MAX_VERSIONS
        ]
        replaced_keys_df = upserts_df.select(col("_replaced").alias(roles.key)).dropna()
        unchanged_df = table.read(buckets_to_rewrite, batch_df).join(
            replaced_keys_df, roles.key, "left_anti"
        )
        table.commit(
            batch_id,
            upserts_df.drop("_replaced").unionByName(unchanged_df),
            bucket_col,
            buckets_to_rewrite,
        )


def start_cohort_upsert(
    stays: DataFrame,
    output: str,
    every: str | None = None,
    roles: ColumnRoles = ICU_ROLES,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Upsert each micro-batch of ``stays``, with all columns, into the cohort under ``output``.

    The number of ``buckets`` is fixed on the first run; aim for about 1 GB of stays per bucket.
    """
    spark = stays.sparkSession
    bucket_count_path = f"{output}/cohort/buckets"
    if not storage.exists(spark, bucket_count_path):
        storage.write_text_atomic(spark, bucket_count_path, str(buckets))
    table = VersionedTable(spark, f"{output}/cohort")
    buckets = int(storage.read_text(spark, bucket_count_path))
    writer = stays.writeStream.foreachBatch(
        lambda batch_df, batch_id: upsert_batch(
            batch_df, batch_id, table, buckets, roles
        )
    )
    return start(writer, output, every)


def read_cohort(spark: SparkSession, output: str) -> DataFrame:
    """Read the current cohort: one row per patient, as if selected from all stays ingested."""
    return VersionedTable(spark, f"{output}/cohort").read()
