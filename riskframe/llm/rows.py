"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from riskframe.functions.columns import quoted, with_column_evaluated_once
from riskframe.session import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Return the column ``name``, quoted to allow special characters."""
    return col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns without re-evaluating it in downstream filters."""
    name = unique_column_name(df, "fields")
    df = with_column_evaluated_once(df, name, struct)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def sample_labels(
    labels: DataFrame, id_column: str, label_column: str, max_rows: int
) -> DataFrame:
    """Hash-sample up to ``max_rows`` rows of ``id`` and 0/1 ``label``, with a broadcast hint.

    Rows with a null id or any other label are dropped. Conflicting labels for an id resolve to 1.
    """
    valid_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("double").alias("label"),
    ).filter("id IS NOT NULL AND label IN (0, 1)")
    valid_labels = valid_labels.groupBy("id").agg(
        F.max("label").cast("int").alias("label")
    )
    sample_key = uniform(lit("labels"), col("id"))
    # Prefilter to keep the final top-k merge small regardless of the partition count.
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_rows + 100
    )
    return broadcast(checkpoint(candidates.orderBy(sample_key, "id").limit(max_rows)))
