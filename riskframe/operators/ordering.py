"""Running totals and ranks that avoid shuffling an entire group to a single task.

A window partitioned only by model or label has that bottleneck. These operators split the sort
order into slices, apply the window per slice, and add offsets from a small table of slice totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    lit,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from riskframe.functions.columns import quoted
from riskframe.session import checkpoint

SLICES_PER_PARTITION = 32
MAX_SLICE_BITS = 20

_SLICE_KEYS = ["_slice", "_group"]
_FROM_START = "ROWS BETWEEN UNBOUNDED PRECEDING AND"


def _sums_within_slices(
    value_exprs: Mapping[str, str], sort_expr: str
) -> Iterator[str]:
    window = f"PARTITION BY _slice, _group ORDER BY {sort_expr}"
    for name, expr in value_exprs.items():
        yield f"sum({expr}) OVER ({window} {_FROM_START} CURRENT ROW) AS {name}_upto"
        yield f"sum({expr}) OVER ({window} {_FROM_START} UNBOUNDED FOLLOWING) AS {name}_total"
        yield f"lead({expr}) OVER ({window}) AS {name}_next"


def _sums_across_slices(
    sliced: DataFrame, value_exprs: Mapping[str, str], order_col: str, descending: bool
) -> DataFrame:
    """Compute the offsets for each slice and group.

    ``before`` is the sum of preceding slices, ``after`` is the next slice's first value, and
    ``overall`` is the group total.
    """
    window = "PARTITION BY _group ORDER BY _slice"
    first_agg = "max_by" if descending else "min_by"
    aggregates, offsets = [], []
    for name, expr in value_exprs.items():
        aggregates.append(f"sum({expr}) AS _{name}")
        aggregates.append(f"{first_agg}({expr}, {quoted(order_col)}) AS _{name}_first")
        offsets += [
            f"sum(_{name}) OVER ({window} {_FROM_START} 1 PRECEDING) AS _{name}_before",
            f"sum(_{name}) OVER ({window} {_FROM_START} UNBOUNDED FOLLOWING) AS _{name}_overall",
            f"lead(_{name}_first) OVER ({window}) AS _{name}_after",
        ]
    totals = sliced.groupBy(*_SLICE_KEYS).agg(*map(F.expr, aggregates))
    return totals.selectExpr(*_SLICE_KEYS, *offsets)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_exprs: Mapping[str, str],
    *,
    descending: bool = False,
) -> DataFrame:
    """Compute per-group running totals of ``value_exprs`` (name to SQL), ordered by ``order_col``.

    Adds ``<name>_upto`` (inclusive cumulative sum), ``<name>_total`` (group total) and
    ``<name>_next`` (next row's value); Spark prunes any that are unused. Callers must first
    aggregate rows that tie on ``order_col``. Slices are range partitions of the actual values, so
    they are balanced under any distribution, and are checkpointed to stay stable on task retry.
    """
    partitioned = df.repartitionByRange(
        *group_cols, desc(order_col) if descending else asc(order_col)
    )
    checkpointed = checkpoint(partitioned.withColumn("_slice", spark_partition_id()))
    # Use a struct as the join key: unlike plain columns, structs match when their fields are null.
    sliced = checkpointed.withColumn(
        "_group", struct(*group_cols or [col("_slice").isNull()])
    )
    sort_expr = f"{quoted(order_col)} {'DESC' if descending else 'ASC'}"
    local_sums = sliced.selectExpr("*", *_sums_within_slices(value_exprs, sort_expr))
    if checkpointed.rdd.getNumPartitions() <= 1:
        return local_sums.drop(*_SLICE_KEYS)

    joined = local_sums.join(
        _sums_across_slices(sliced, value_exprs, order_col, descending), _SLICE_KEYS
    )
    output_exprs = (
        expr
        for name in value_exprs
        for expr in (
            f"coalesce(_{name}_before, 0) + {name}_upto AS {name}_upto",
            f"_{name}_overall AS {name}_total",
            f"coalesce({name}_next, _{name}_after) AS {name}_next",
        )
    )
    return joined.selectExpr(*map(quoted, df.columns), *output_exprs)


def seeded_hash(key_col: str, seed: int, purpose: str) -> Column:
    """Return a deterministic 64-bit hash per key; hashes for different purposes are independent."""
    return xxhash64(lit(f"{purpose}:{seed}"), col(quoted(key_col)))


def shuffled_positions(
    df: DataFrame,
    key_col: str,
    label_col: str,
    seed: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a zero-based ``position``, ordered by label and then in seeded random order.

    Keys must be unique and the label binary. Positions depend only on the keys, labels and seed.
    Slices are the leading bits of the hash, so they are balanced by construction. There are at most
    ``2 ** MAX_SLICE_BITS`` slices with two offsets each, so the offsets can be broadcast.
    """
    num_tasks = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slice_bits = min(MAX_SLICE_BITS, (num_tasks * SLICES_PER_PARTITION).bit_length())
    key_hash = seeded_hash(key_col, seed, "position")
    sliced = df.withColumn("_slice", shiftrightunsigned(key_hash, 64 - slice_bits))
    offset_window = Window.orderBy(label_col, "_slice").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets = (
        sliced.groupBy(label_col, "_slice")
        .count()
        .select(
            label_col,
            "_slice",
            (F.sum("count").over(offset_window) - col("count")).alias("_before"),
        )
    )
    sliced = sliced.withColumn("_task", (col("_slice") % num_tasks).cast("int"))
    if num_partitions:
        sliced = sliced.repartitionById(num_partitions, "_task")
    slice_window = Window.partitionBy("_task", "_slice", label_col).orderBy(
        key_hash, key_col
    )
    return (
        sliced.withColumn("position", row_number().over(slice_window) - 1)
        .join(broadcast(offsets), [label_col, "_slice"])
        .selectExpr(*map(quoted, df.columns), "_before + position AS position")
    )


def select_first_per_group(
    df: DataFrame, group_col: str, *order_cols: str
) -> DataFrame:
    """Return the first row by ``order_cols`` for each value of ``group_col``, including null.

    Spark also applies the one-row limit on the map side, so even a heavily skewed group
    shuffles only one row per input task.
    """
    window = Window.partitionBy(group_col).orderBy(*map(asc_nulls_last, order_cols))
    ranked = df.withColumn("_place", row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")


def report_rank(*order_cols: Column | str, within: Sequence[str] = ()) -> Column:
    """Return a 1-based rank for small reports (a row per column, model or term, never per stay)."""
    return row_number().over(Window.partitionBy(*within).orderBy(*order_cols))
