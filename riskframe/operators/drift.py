"""Feature drift between a model's training data and new stays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from riskframe.functions.columns import (
    as_double,
    as_nullable_double,
    quoted,
    snap_to_zero,
    variable_name,
)
from riskframe.operators.ordering import running_totals
from riskframe.operators.quantiles import value_counts
from riskframe.roles import NUMERIC, TEXT, Features
from riskframe.session import checkpoint, create_small_dataframe


def _counts(combined: DataFrame, value_exprs: Sequence[str]) -> DataFrame:
    """Count ``old`` and ``new`` rows per feature and value; nulls are counted in ``*_gaps``."""
    return value_counts(combined, value_exprs, ("NOT _is_new", "_is_new")).selectExpr(
        "variable_no",
        "value",
        "IF(value IS NULL, 0, rows_0) AS old",
        "IF(value IS NULL, 0, rows_1) AS new",
        "IF(value IS NULL, rows_0, 0) AS old_gaps",
        "IF(value IS NULL, rows_1, 0) AS new_gaps",
    )


def _summarise_drift(
    counts: DataFrame, names: Sequence[str], unseen_expr: str, distance_expr: str
) -> DataFrame:
    return counts.groupBy(variable_name(names).alias("raw_feature")).agg(
        F.sum("old").alias("n_training"),
        F.sum("new").alias("n_new"),
        F.sum("old_gaps").alias("missing_training"),
        F.sum("new_gaps").alias("missing_new"),
        expr(f"sum(IF({unseen_expr}, new, 0))").alias("n_unseen"),
        snap_to_zero(expr(distance_expr)).alias("distance"),
    )


def _compute_numeric_drift(combined: DataFrame, names: Sequence[str]) -> DataFrame:
    counts = _counts(combined, list(map(as_double, names)))
    cumulative = running_totals(
        counts, ["variable_no"], "value", {"old": "old", "new": "new"}
    )
    out_of_range = "old = 0 AND old_upto IN (0, old_total)"
    ks_statistic = (
        "max(abs(try_divide(old_upto, old_total) - try_divide(new_upto, new_total)))"
    )
    return _summarise_drift(cumulative, names, out_of_range, ks_statistic)


def _compute_categorical_drift(combined: DataFrame, features: Features) -> DataFrame:
    # The BIGINT cast distinguishes codes that collide as doubles; adding zero turns -0.0 into 0.0.
    value_exprs = [
        (
            f"string({quoted(name)})"
            if features.kinds[name] == TEXT
            else f"concat({as_nullable_double(name)} + 0, ' ', coalesce(try_cast({quoted(name)} AS BIGINT), 0))"
        )
        for name in features.categorical
    ]
    counts = checkpoint(_counts(combined, value_exprs))
    totals = (
        counts.groupBy("variable_no")
        .sum("old", "new")
        .toDF("variable_no", "olds", "news")
    )
    total_variation = "sum(abs(try_divide(old, olds) - try_divide(new, news))) / 2"
    with_totals = counts.join(broadcast(totals), "variable_no")
    return _summarise_drift(
        with_totals, features.categorical, "old = 0", total_variation
    )


def feature_drift(
    training_df: DataFrame, new_df: DataFrame, features: Features
) -> DataFrame:
    """Return per-feature non-null, missing and unseen value counts, and a drift ``distance``.

    A numeric value is unseen if it is outside the training range. The distance is the exact
    Kolmogorov-Smirnov statistic for numeric features and the total variation distance for text and
    codes. It is null if either dataset has no values for the feature.
    """
    columns = list(map(quoted, features.names))
    combined = training_df.selectExpr(*columns, "false AS _is_new").union(
        new_df.selectExpr(*columns, "true")
    )
    drift = _compute_numeric_drift(combined, features.of_kind(NUMERIC))
    drift = drift.union(_compute_categorical_drift(combined, features))
    feature_kinds = create_small_dataframe(
        combined.sparkSession, features.kinds.items(), "raw_feature string, kind string"
    )
    return feature_kinds.join(drift, "raw_feature", "left").fillna(
        0, drift.columns[1:-1]
    )
