"""Compute per-fold value counts for each feature directly from the serialized training batches.

Aggregating unpacked rows would cost one hash lookup per stay and feature, plus one addition per
fold. Each serialized batch (bundle) is already dictionary-encoded, so tasks pre-aggregate whole
columns at once and Spark sums only one row per batch and distinct value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskframe.functions.batches import Batch, get_feature_indices, deserialize_batches
from riskframe.operators.preprocessing import ValueCounts
from riskframe.roles import NUMERIC, TEXT, Features

# Yields each feature's dictionary encoding: distinct-value columns and each row's index into them.
DistinctCounter = Callable[
    [pa.RecordBatch], Iterator[tuple[dict[str, pa.Array], np.ndarray]]
]

_CATEGORY_FIELDS = "category string, code double, rest double"
_CATEGORY = "struct(category, nanvl(code, NULL) AS code, try_cast(code AS BIGINT) + bigint(rest) AS whole)"


def _count_values(
    bundles: DataFrame,
    fold_masks: np.ndarray,
    encode: DistinctCounter,
    value_schema: str,
    value_expr: str,
) -> DataFrame:
    """Count rows per feature, fold and ``value_expr``, a SQL expression on ``encode``'s columns."""
    count_cols = [f"rows_{i}" for i in range(len(fold_masks))]
    period = fold_masks.shape[1]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in deserialize_batches(batches):
            residues = batch["position"].to_numpy() % period
            values = []
            counts = []
            for columns, indices in encode(batch):
                values.append(pa.record_batch(columns))
                cardinality = len(values[-1])
                by_residue = np.bincount(
                    residues * cardinality + indices, minlength=period * cardinality
                )
                counts.append(
                    fold_masks @ by_residue.reshape(period, cardinality).astype(float)
                )
            if values:
                feature_ids = np.arange(len(values), dtype=np.int32).repeat(
                    [*map(len, values)]
                )
                table = pa.Table.from_batches(values)
                fold_counts = np.hstack(counts).astype(np.int64)
                column_names = ["variable_no", *table.column_names, *count_cols]
                partial_counts = pa.table(
                    [feature_ids, *table.columns, *fold_counts], column_names
                )
                yield from partial_counts.combine_chunks().to_batches()

    schema = ", ".join(
        ["variable_no int", value_schema, *(f"{name} bigint" for name in count_cols)]
    )
    grouped = bundles.mapInArrow(count_partition, schema).groupBy(
        "variable_no", expr(f"{value_expr} AS value")
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in count_cols))


def count_bundle_values(
    bundles: DataFrame,
    features: Features,
    long_codes: frozenset[str],
    fold_masks: np.ndarray,
) -> ValueCounts:
    """Return exact value counts for each row of ``fold_masks``, a mask of ``position`` residues."""
    feature_indices = get_feature_indices(features)

    def encode_numeric(batch: pa.RecordBatch) -> Iterator[tuple]:
        for name in features.of_kind(NUMERIC):
            encoded = batch["numbers"].field(feature_indices[name])
            yield {"number": encoded.dictionary}, encoded.indices.to_numpy()

    def encode_categorical(batch: pa.RecordBatch) -> Iterator[tuple]:
        stays = Batch.read(batch["numbers"], batch["texts"])
        for name in features.categorical:
            if features.kinds[name] == TEXT:
                vocab_ids, indices = np.unique(
                    stays.texts[feature_indices[name]], return_inverse=True
                )
                categories = stays.vocabulary.take(vocab_ids)
                codes = np.full(len(vocab_ids), np.nan)
            else:
                values = (
                    stays.codes(feature_indices[name])
                    if name in long_codes
                    else stays.numbers[feature_indices[name]]
                )
                codes, indices = np.unique(values, return_inverse=True)
                categories = pa.nulls(len(codes), stays.vocabulary.type)
            yield {
                "category": categories,
                "code": codes.real,
                "rest": codes.imag,
            }, indices

    return ValueCounts(
        _count_values(
            bundles, fold_masks, encode_numeric, "number double", "nanvl(number, NULL)"
        ),
        _count_values(
            bundles, fold_masks, encode_categorical, _CATEGORY_FIELDS, _CATEGORY
        ),
    )
