"""Skew-tolerant joins between a large DataFrame and a lookup table with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from riskframe.functions.columns import quoted
from riskframe.session import checkpoint


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on salted keys to spread skew, replicating each lookup row for the salts its key uses.

    ``df`` is evaluated twice, so it should be cheap to compute or checkpointed.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64(*map(quoted, df.columns)), lit(num_partitions))
    salted = df.withColumn("_salt", salt)
    replicated = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    max_broadcast_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join ``lookup_df`` up to ``max_broadcast_rows``; otherwise use :func:`salted_join`."""
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)
