"""Evaluate a forest that is too large for one task by splitting it into tree groups.

Scores, Shapley values and feature permutation effects are all additive over trees. Each task loads
one group once and evaluates it on its partition of the stays, so the cost of loading the forest is
independent of the number of stays. Groups are summed in a fixed order, so identical stays get
identical floating-point results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    zip_with,
)

from riskframe.functions.batches import (
    Batch,
    serialize_batches,
    from_bytes,
    pack_features,
    deserialize_batches,
)
from riskframe.functions.columns import quoted
from riskframe.functions.scoring import output
from riskframe.models.model import Model, shared_features
from riskframe.session import partition_per_core, checkpoint, pin_and_release


def select_model_inputs(
    stays: DataFrame, models: Sequence[Model], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and the models' feature columns."""
    return stays.select(
        *map(quoted, dict.fromkeys([*keep_cols, *shared_features(models).names]))
    )


def _with_row_id(stays: DataFrame) -> DataFrame:
    return pin_and_release(stays.withColumn("_row", monotonically_increasing_id()))


def _add_arrays(total: Column, share: Column) -> Column:
    return zip_with(total, share, lambda acc, x: acc + x)


def _sum_groups_in_parallel(
    indexed: DataFrame, name: str, partials: Sequence[Column]
) -> DataFrame:
    """Evaluate the groups in parallel and sum them per ``_row``, shuffling only their results."""
    stays = partition_per_core(indexed)
    group_dfs = (
        stays.select(
            "_row", struct(lit(group_index), partial.alias("values")).alias("share")
        )
        for group_index, partial in enumerate(partials)
    )
    sorted_partials = sort_array(collect_list("share"))["values"].alias("shares")
    collected = reduce(DataFrame.union, group_dfs).groupBy("_row").agg(sorted_partials)
    total = aggregate(
        F.slice("shares", 2, len(partials)), col("shares")[0], _add_arrays
    )
    return collected.select("_row", total.alias(name))


def _sum_groups_sequentially(
    stays: DataFrame, name: str, partials: Sequence[Column]
) -> DataFrame:
    """Add one group per stage to a running sum column, avoiding a stateful aggregation."""
    n_tasks = stays.sparkSession.sparkContext.defaultParallelism
    stays = partition_per_core(stays).withColumn(name, partials[0])
    for partial in partials[1:]:
        stays = stays.repartition(n_tasks).withColumn(
            name, _add_arrays(col(name), partial)
        )
    return stays


def with_group_sums(
    stays: DataFrame, partials_by_name: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Add a column for each name with the element-wise sum of its arrays, one per tree group.

    Each task evaluates at most one group of a forest. Duplicate rows are preserved, and ``stays``
    may be a streaming DataFrame.
    """
    if stays.isStreaming or not partials_by_name:
        for name, partials in partials_by_name.items():
            stays = _sum_groups_sequentially(stays, name, partials)
        return stays
    stays = indexed = _with_row_id(stays)
    for name, partials in partials_by_name.items():
        stays = stays.join(
            _sum_groups_in_parallel(indexed, name, partials).hint("merge"), "_row"
        )
    return stays.drop("_row")


def _group_outputs(serialized: DataFrame, group_index: int, group: Model) -> DataFrame:
    """Compute a tree group's packed ``outputs`` per batch; only group 0 emits IDs in ``rows``."""
    encoder = group.encoder(group.features)

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in deserialize_batches(batches):
            chunks = encoder.chunks(Batch.read(batch["numbers"], batch["texts"]))
            outputs = np.concatenate([group.output(design) for _, design in chunks])
            row_ids = batch["_row"].to_numpy()
            payload = {
                "rows": [b"" if group_index else row_ids.tobytes()],
                "outputs": [outputs.tobytes()],
            }
            yield pa.record_batch(
                {"first_row": row_ids[:1], "group": [group_index], **payload}
            )

    return serialized.mapInArrow(
        evaluate_batches, "first_row long, group long, rows binary, outputs binary"
    )


def _forest_output(indexed: DataFrame, name: str, forest: Model) -> DataFrame:
    """Compute the forest's output per ``_row``, shuffling one value per row and tree group."""

    def sum_outputs(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        total = sum(from_bytes(outputs, float) for outputs in table["outputs"])
        return pa.table({"_row": from_bytes(table["rows"][0], np.int64), name: total})

    serialized = partition_per_core(
        checkpoint(
            serialize_batches(indexed.select("_row", *pack_features(forest.features)))
        )
    )
    group_dfs = (
        _group_outputs(serialized, *group) for group in enumerate(forest.parts())
    )
    by_batch = reduce(DataFrame.union, group_dfs).groupBy("first_row")
    return by_batch.applyInArrow(sum_outputs, f"_row long, {quoted(name)} double")


def with_forest_outputs(stays: DataFrame, forests: Mapping[str, Model]) -> DataFrame:
    """Add an output column for each named forest, summed as in :func:`with_group_sums`."""
    if stays.isStreaming:
        for name, forest in forests.items():
            partials = [array(output(group)) for group in forest.parts()]
            stays = _sum_groups_sequentially(stays, name, partials).withColumn(
                name, col(name)[0]
            )
        return stays
    stays = indexed = _with_row_id(stays)
    for name, forest in forests.items():
        stays = stays.join(_forest_output(indexed, name, forest).hint("merge"), "_row")
    return stays.drop("_row")
