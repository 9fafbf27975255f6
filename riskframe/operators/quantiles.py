"""Exact order statistics for many columns and overlapping row subsets in a single scan.

Spark's ``percentile`` holds every distinct value of a column in one task's memory. This module
instead aggregates equal values map-side and ranks the distinct values with :func:`running_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskframe.functions.columns import as_double, melt, variable_name
from riskframe.operators.ordering import running_totals

ALL_ROWS = ("true",)


def value_counts(
    df: DataFrame, value_exprs: Sequence[str], subsets: Sequence[str]
) -> DataFrame:
    """Count rows per ``variable_no`` and ``value``, with a ``rows_<i>`` column for subset ``i``.

    ``value_exprs`` are SQL expressions and ``subsets`` are SQL conditions.
    """
    names = [f"rows_{i}" for i in range(len(subsets))]
    flags = [
        f"IF({condition}, 1, 0) AS _{name}" for name, condition in zip(names, subsets)
    ]
    melted = melt(
        df.selectExpr("*", *flags), value_exprs, [f"_{name}" for name in names]
    )
    sums = (expr(f"sum(_{name}) AS {name}") for name in names)
    return melted.groupBy("variable_no", "value").agg(*sums)


def _distribution(
    counts: DataFrame, columns: Sequence[str], subsets: Sequence[str]
) -> DataFrame:
    """Compute each value's rank range, ``before`` to ``upto - 1``, per subset and column."""
    subset_indices = range(len(subsets))
    placeholders = counts.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "double(NULL)", *["0L"] * len(subsets)
    )
    counts = counts.union(placeholders)
    sum_exprs = {}
    for i in subset_indices:
        sum_exprs[f"n_{i}"] = f"IF(value IS NULL, 0, rows_{i})"
        sum_exprs[f"sum_{i}"] = f"value * rows_{i}"
        sum_exprs[f"distinct_{i}"] = f"IF(value IS NOT NULL AND rows_{i} > 0, 1, 0)"
    subset_structs = ", ".join(
        f"struct({i} AS subset, rows_{i} AS rows, n_{i}_upto AS upto, n_{i}_total AS n,"
        f" sum_{i}_total AS total, distinct_{i}_total AS n_distinct)"
        for i in subset_indices
    )
    ranked = running_totals(counts, ["variable_no"], "value", sum_exprs)
    return ranked.selectExpr(
        "variable_no", "value", f"inline(array({subset_structs}))"
    ).withColumns(
        {
            "value": expr("IF(rows > 0, value, NULL)"),
            "before": expr("upto - rows"),
            "mean": expr("try_divide(total, n)"),
        }
    )


def quantile(level: float) -> Column:
    """Build a :func:`describe` aggregate for the exact, linearly interpolated ``level`` quantile."""
    position = f"((n - 1) * {level!r}D)"
    lower, upper = (
        f"max(IF(before <= {round_fn}({position}) AND {round_fn}({position}) < upto, value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + max({position} % 1) * ({upper} - {lower})")


def distinct_values(limit: int) -> Column:
    """Build a :func:`describe` aggregate for the sorted distinct values.

    The array is empty if there are ``limit`` or more distinct values.
    """
    return expr(f"sort_array(collect_list(IF(n_distinct < {limit}, value, NULL)))")


def bin_edges(bins: int) -> Column:
    """Build a :func:`describe` aggregate for the upper edges of at most ``bins`` quantile bins.

    Columns with at most ``bins`` distinct values get one bin per value.
    """
    is_bin_edge = (
        f"(upto * {bins}) DIV greatest(n, 1) > (before * {bins}) DIV greatest(n, 1)"
    )
    edge = f"IF(n_distinct <= {bins} OR {is_bin_edge}, value, NULL)"
    return expr(f"sort_array(collect_list({edge}))")


def count_where(condition: str) -> Column:
    """Build a :func:`describe` aggregate that counts rows whose ``value`` meets a SQL condition."""
    return expr(f"sum(IF({condition}, rows, 0))")


def describe(
    df: DataFrame,
    columns: Sequence[str],
    subsets: Sequence[str] = ALL_ROWS,
    counts: DataFrame | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute exact statistics for each numeric column and subset, given as a SQL condition.

    Always returns one row per ``subset`` (its index in ``subsets``) and ``variable``, with
    ``n_nonmissing``, ``n_missing``, ``is_constant``, ``mean``, ``squares`` (the sum of squared
    deviations) and any ``extra_aggs`` built by this module's other functions. Pass ``counts`` to
    reuse precomputed :func:`value_counts` for the columns.
    """
    if counts is None:
        counts = value_counts(df, list(map(as_double, columns)), subsets)
    is_constant = "min(value) = max(value)"
    return (
        _distribution(counts, columns, subsets)
        .groupBy("subset", "variable_no")
        .agg(
            F.max("n").alias("n_nonmissing"),
            count_where("value IS NULL").alias("n_missing"),
            expr(is_constant).alias("is_constant"),
            expr(f"IF({is_constant}, min(value), max(mean))").alias("mean"),
            expr(
                f"IF({is_constant}, 0D, sum(rows * (value - mean) * (value - mean)))"
            ).alias("squares"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .withColumn("variable", variable_name(columns))
    )
