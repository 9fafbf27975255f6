"""Approximate profiles and metrics whose shuffle size does not grow with the row count."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from riskframe.functions.columns import (
    as_double,
    double_array,
    floating_columns,
    melt,
    variable_name,
    nan_as_null_exprs,
)
from riskframe.operators.calibration import DECILES
from riskframe.operators.joins import lookup_join
from riskframe.roles import MODEL, OBSERVED, PREDICTED
from riskframe.session import checkpoint

# Spark falls back to sort-based aggregation when a task has more sketch groups than this.
SKETCHES_PER_TASK = 120
HLL_BITS = 14
QUARTILE_ACCURACY = 2_000
EDGE_ACCURACY = 10_000
EDGE_BITS = 11
MAX_BROADCAST_EDGES = 4_000_000


def _profile_in_column_groups(
    columns: Sequence[str], size: int, profile_fn: Callable[[Sequence[str]], DataFrame]
) -> DataFrame:
    """Profile ``size`` columns at a time; each branch of the union reads only its own columns."""
    profiles = (
        profile_fn(columns[start : start + size])
        for start in range(0, len(columns), size)
    )
    return reduce(DataFrame.unionByName, profiles)


def distinct_profile(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count using HyperLogLog, with a standard error below 1%.

    ``is_constant`` does not depend on the estimate: it compares the values' 64-bit hashes.
    """
    float_columns = floating_columns(df)

    def profile_columns(columns: Sequence[str]) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0.
        hashes = (
            f"IF({value} IS NULL, NULL, xxhash64({value}{' + 0' if name in float_columns else ''}))"
            for name, value in zip(columns, nan_as_null_exprs(df, columns))
        )
        placeholders = df.sparkSession.range(len(columns), numPartitions=1)
        melted = melt(df, hashes).filter("value IS NOT NULL")
        return (
            melted.union(placeholders.selectExpr("int(id)", "bigint(NULL)"))
            .groupBy("variable_no")
            .agg(
                count("value").alias("n_nonmissing"),
                hll_sketch_estimate(hll_sketch_agg("value", HLL_BITS)).alias(
                    "approx_distinct"
                ),
                F.min("value").eqNullSafe(F.max("value")).alias("is_constant"),
            )
            .select(variable_name(columns).alias("variable"), "*")
            .drop("variable_no")
        )

    return _profile_in_column_groups(
        df.columns, SKETCHES_PER_TASK // 2, profile_columns
    )


def quartile_profile(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute exact count, min and max, and quartiles within 0.05% in rank, per label and column.

    ``label`` is expected to be binary.
    """
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)

    def profile_columns(column_group: Sequence[str]) -> DataFrame:
        return (
            melt(df, map(as_double, column_group), [label])
            .groupBy(label, "variable_no")
            .agg(
                count("value").alias("n_nonmissing"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                *(
                    quartiles[i].alias(name)
                    for i, name in enumerate(("q1", "median", "q3"))
                ),
            )
            .withColumn("variable_no", variable_name(column_group))
            .withColumnRenamed("variable_no", "variable")
        )

    return _profile_in_column_groups(columns, SKETCHES_PER_TASK // 2, profile_columns)


def _quantile_edges(value: Column, n_edges: int) -> Column:
    levels = double_array(i / (n_edges + 1) for i in range(1, n_edges + 1))
    return percentile_approx(value, levels, EDGE_ACCURACY)


def _with_edges_below(scores: DataFrame, n_edges: int) -> DataFrame:
    """Add ``below``, the number of sorted ``edges`` that are less than the predicted probability.

    The binary search is unrolled into projections so that it stays in whole-stage codegen.
    """
    scores = scores.withColumn("below", lit(0))
    for bit in reversed(range(n_edges.bit_length())):
        step = 1 << bit
        exceeds_edge = f"get(edges, below + {step - 1}) < {PREDICTED}"
        scores = scores.withColumn(
            "below", expr(f"below + IF({exceeds_edge}, {step}, 0)")
        )
    return scores


def approximate_metrics(
    scores: DataFrame, groups: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Estimate ROC AUC within 0.001 and average precision within 0.01 for any score distribution.

    Bin edges are 2,047 quantiles of the scores of each group's *deaths*, and scores equal to an
    edge get their own bin. Only the order within the other bins is lost, and each has few deaths.
    """
    n_edges = (1 << EDGE_BITS) - 1
    died = col(OBSERVED) == 1
    risk = col(PREDICTED)
    keyed = scores.select(struct(*groups).alias("group"), OBSERVED, PREDICTED)
    edges = (
        keyed.filter(died)
        .groupBy("group")
        .agg(_quantile_edges(risk, n_edges).alias("edges"))
    )
    joined = lookup_join(
        keyed, edges, ["group"], MAX_BROADCAST_EDGES // n_edges, "left"
    )
    bin_index = expr(f"2 * below + IF(get(edges, below) = {PREDICTED}, 1, 0)")
    bins = (
        _with_edges_below(joined, n_edges)
        .groupBy("group", bin_index.alias("bin"))
        .agg(count_if(died).alias("deaths"), count_if(~died).alias("survivors"))
    )
    desc_window = Window.partitionBy("group").orderBy(desc("bin"))
    curve_points = bins.withColumns(
        {
            "tp": F.sum("deaths").over(desc_window),
            "fp": F.sum("survivors").over(desc_window),
        }
    )
    # Assume a death between two edges is ranked at the midpoint of its bin.
    midpoint_precision = (
        "(tp - (deaths - 1) / 2) / (tp - (deaths - 1) / 2 + fp - survivors / 2)"
    )
    precision = f"IF(bin % 2 = 1, tp / (tp + fp), {midpoint_precision})"
    n_pairs = "double(sum(deaths)) * sum(survivors)"
    metrics = curve_points.groupBy("group").agg(
        expr("sum(deaths + survivors)").alias("n"),
        F.sum("deaths").alias("deaths"),
        expr(f"try_divide(sum(survivors * (tp - deaths / 2)), {n_pairs})").alias(
            "roc_auc"
        ),
        expr(f"try_divide(sum(deaths * {precision}), sum(deaths))").alias("pr_auc"),
    )
    return metrics.select("group.*", "n", "deaths", "roc_auc", "pr_auc")


def approximate_calibration(scores: DataFrame, bins: int = DECILES) -> DataFrame:
    """Compute calibration per model in approximate quantile bins; per-bin statistics are exact."""
    risk = col(PREDICTED)
    upper_edges = array_append(_quantile_edges(risk, bins - 1), F.max(risk))
    edges = checkpoint(scores.groupBy(MODEL).agg(upper_edges.alias("edges")))
    bin_stats = (
        _with_edges_below(
            lookup_join(scores, edges, [MODEL], MAX_BROADCAST_EDGES // bins), bins
        )
        .groupBy(MODEL, col("below").alias("risk_decile"))
        .agg(
            count("*").alias("n"),
            avg(risk).alias("mean_predicted_risk"),
            avg(OBSERVED).alias("observed_mortality"),
        )
    )
    deciles = edges.select(
        MODEL, posexplode("edges").alias("risk_decile", "upper_edge")
    )
    return deciles.join(bin_stats, [MODEL, "risk_decile"], "left").fillna({"n": 0})
