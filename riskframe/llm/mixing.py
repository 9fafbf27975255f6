"""Mix the sources of a corpus to target weights using systematic sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from riskframe.functions.columns import double_array, with_column_evaluated_once
from riskframe.llm.rows import WORD_PATTERN, column, unique_column_name, text_or_empty
from riskframe.operators.joins import salted_join
from riskframe.operators.ordering import running_totals
from riskframe.session import checkpoint, create_small_dataframe

Weights = Mapping[str | None, float] | Sequence[float]

# Expected copy counts are fixed-point, in units of 2 ** -24, so that their prefix sums are exact.
_FRACTION_BITS = 24


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(value >= 0 for value in values):
        raise ValueError("Give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        weight_rows = zip(weights, map(float, values))
        weights_df = create_small_dataframe(
            sources.sparkSession, weight_rows, "name string, weight double"
        )
        sources = sources.join(
            weights_df, col("source.name").eqNullSafe(weights_df["name"]), "left"
        )
        weight = coalesce("weight", lit(0.0))
    else:
        sources = running_totals(sources, [], "source", {"place": "1"})
        weight = get(
            double_array(values), ((col("place_upto") - 1) % len(values)).cast("int")
        )
    return sources.select("source", "source_size", weight.alias("weight"))


def _with_target_sizes(
    sources: DataFrame, budget: float, max_copies: float
) -> DataFrame:
    """Add ``target``: the source's weight times a common scale factor, limited to its cap.

    Uses water-filling: as the scale grows, sources reach their caps in order of cap / weight.
    Assuming that only a prefix of them is capped never overestimates the scale, so the maximum
    over all prefixes is the scale at which redistributing the excess converges.
    """
    cap = col("source_size") * float(max_copies)
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    breakpoints = (
        sources.filter("weight > 0")
        .groupBy((cap / col("weight")).alias("full_at"))
        .agg(F.sum(cap).alias("cap"), F.sum("weight").alias("weight"))
    )
    sum_exprs = {"cap": "cap", "weight": "weight"}
    uncapped = running_totals(breakpoints, [], "full_at", sum_exprs, descending=True)
    remaining_budget = word_budget - (col("cap_total") - col("cap_upto"))
    scale = uncapped.agg(F.max(remaining_budget / col("weight_upto"))).first()[0] or 0.0
    return sources.withColumn("target", least(cap, scale * col("weight")))


def _plan_slices(
    slices: DataFrame, weights: Weights, budget: float, max_copies: float, seed: int
) -> DataFrame:
    """Return each slice's source stats, ``expected`` copies per row and prefix sum (``before``)."""
    slices = slices.withColumn("source", col("slice.source"))
    sizes = slices.groupBy("source").agg(expr("sum(slice.size * count) AS source_size"))
    targets = _with_target_sizes(
        checkpoint(_with_source_weights(sizes, weights)), budget, max_copies
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    targets = targets.withColumn(
        "expected", F.round(rate * (1 << _FRACTION_BITS)).cast("long")
    )
    prefix_sums = running_totals(
        salted_join(slices, targets, ["source"]),
        ["source"],
        "slice",
        {"sum": "expected * count"},
    )
    offset = shiftrightunsigned(xxhash64(lit(seed), "source"), 64 - _FRACTION_BITS)
    slice_start = (offset + expr("sum_upto - expected * count")).alias("before")
    return prefix_sums.select(
        "slice", struct("source_size", "target", "expected", slice_start)
    )


def _slice(
    source: Column, text: Column, row_hash: Column, num_partitions: int
) -> Column:
    """Build a salted key that preserves (source, size, ``row_hash``) order for any partition count."""
    return struct(
        struct(source.isNull().alias("unnamed"), source.alias("name")).alias("source"),
        regexp_count(text, lit(WORD_PATTERN)).cast("long").alias("size"),
        shiftright(row_hash, 64 - num_partitions.bit_length()).alias("salt"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: float = 2.0,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and ``copies`` to emit.

    ``weights`` is either a mapping of source names to weights, defaulting to 0, or a list that is
    cycled over the sources in name order. A null source is treated as its own source and sorts
    last. ``budget`` times the total word count is allocated by weight. Each source is capped at
    ``max_copies`` times its size, and the excess is redistributed to the others. A source with no
    words gets no copies.

    Within a source, expected copy counts are accumulated in size order from one random offset, and
    a row is sampled once per integer that its interval crosses. Each row's expected count is thus
    rounded up or down, and a source misses its target by less than its longest document. Running
    sums are partitioned by source, document size and salt, to avoid skew from a large source or a
    common document size.
    """
    hash_col, slice_col, plan_col = (
        unique_column_name(docs, prefix) for prefix in ("draw", "slice", "plan")
    )
    source = column(source_column).cast("string")
    text = text_or_empty(text_column)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = docs.withColumn(hash_col, xxhash64(lit(seed), column(id_column), text))
    sliced = with_column_evaluated_once(
        hashed, slice_col, _slice(source, text, col(hash_col), num_partitions)
    )
    slices = checkpoint(sliced.groupBy(col(slice_col).alias("slice")).count())
    plans = _plan_slices(slices, weights, budget, max_copies, seed).toDF(
        slice_col, plan_col
    )

    running_window = (
        Window.partitionBy(slice_col)
        .orderBy(hash_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    expected = col(plan_col)["expected"]
    end = col(plan_col)["before"] + F.sum(expected).over(running_window)
    new_columns = {
        "size": col(slice_col)["size"],
        "source_size": col(plan_col)["source_size"],
        "target": col(plan_col)["target"],
        "copies": shiftright(end, _FRACTION_BITS)
        - shiftright(end - expected, _FRACTION_BITS),
    }
    return (
        sliced.join(plans, slice_col)
        .withColumns(new_columns)
        .drop(hash_col, slice_col, plan_col)
    )


def emit_copies(plan_df: DataFrame) -> DataFrame:
    """Repeat each row of :func:`plan_mix` ``copies`` times, with a zero-based ``copy`` index."""
    sampled = plan_df.filter("copies > 0")
    return sampled.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
