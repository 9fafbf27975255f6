"""Exact discrimination metrics and curves over a long-format score table.

Models, folds and subgroups are grouping columns, so one query plan handles any number of them. All
operators expect input filtered by :func:`filter_valid_scores`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, stddev_samp, when

from riskframe.functions.columns import category, melt, snap_to_zero, variable_name
from riskframe.operators.ordering import report_rank, running_totals
from riskframe.roles import ICU_ROLES, MODEL, OBSERVED, PREDICTED, ColumnRoles
from riskframe.session import checkpoint, pin_and_release

METRICS = ("roc_auc", "pr_auc", "brier_score")

_IS_HIGHEST = "tp_upto + fp_upto = deaths + survivors"
_IS_CORNER = f"{_IS_HIGHEST} OR NOT (deaths <=> tp_next AND survivors <=> fp_next)"


def is_valid_score() -> Column:
    """Return a nullable predicate: the label is 0 or 1 and the probability is in [0, 1]."""
    return col(OBSERVED).isin(0, 1) & col(PREDICTED).between(0, 1)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a valid label and probability; duplicates are not removed."""
    return scores.filter(is_valid_score())


def count_outcomes_by_score(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``deaths`` and ``survivors`` per group and distinct probability (``threshold``)."""
    label = col(OBSERVED)
    return scores.groupBy(*group_cols, col(PREDICTED).alias("threshold")).agg(
        count_if(label == 1).alias("deaths"), count_if(label == 0).alias("survivors")
    )


class RankedScores:
    """Scores ranked once within each group, from which all metrics and curves are derived."""

    def __init__(self, scores: DataFrame, group_cols: Sequence[str] = (MODEL,)):
        self._groups = list(group_cols)
        self._points = running_totals(
            count_outcomes_by_score(scores, group_cols),
            group_cols,
            "threshold",
            {"tp": "deaths", "fp": "survivors"},
            descending=True,
        )

    def metrics(self) -> DataFrame:
        """Compute ``n``, ``deaths``, mean risk, mortality and the three ``METRICS`` per group.

        ``roc_auc`` counts ties as half and is null unless both outcomes occur. ``pr_auc`` is the
        step-wise average precision and is null if there are no deaths.
        """
        n = "sum(deaths + survivors)"
        pairs = "double(sum(deaths)) * sum(survivors)"
        squared_error = "deaths * pow(1 - threshold, 2) + survivors * pow(threshold, 2)"
        metric_exprs = {
            "n": f"coalesce({n}, 0)",
            "deaths": "coalesce(sum(deaths), 0)",
            "mean_predicted_risk": f"sum((deaths + survivors) * threshold) / {n}",
            "observed_mortality": f"sum(deaths) / {n}",
            "roc_auc": f"try_divide(sum(survivors * (tp_upto - deaths / 2)), {pairs})",
            "pr_auc": "try_divide(sum(deaths * (tp_upto / (tp_upto + fp_upto))), sum(deaths))",
            "brier_score": f"sum({squared_error}) / {n}",
        }
        aggregates = (expr(sql).alias(name) for name, sql in metric_exprs.items())
        return self._points.groupBy(*self._groups).agg(*aggregates)

    def _from_origin(self, points: DataFrame) -> DataFrame:
        """Select ``threshold``, ``tp`` and ``fp``, adding the origin (no predicted positives)."""
        point = "struct(threshold, tp_upto AS tp, fp_upto AS fp)"
        origin = "struct(double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
        return points.selectExpr(
            *self._groups,
            "tp_total",
            "fp_total",
            f"inline(IF({_IS_HIGHEST}, array({origin}, {point}), array({point})))",
        )

    def roc_curve(self) -> DataFrame:
        """Return the ROC curve, dropping intermediate points that lie between identical steps."""
        return self._roc_curve(self._points.filter(_IS_CORNER))

    def pr_curve(self) -> DataFrame:
        """Return precision and recall at every distinct score, ending at recall 0, precision 1."""
        return self._pr_curve(self._points)

    def pinned_curves(self) -> tuple[DataFrame, DataFrame]:
        """Return :meth:`roc_curve` and :meth:`pr_curve` from a shared checkpoint, for reuse."""
        count_cols = (
            "deaths",
            "survivors",
            "tp_upto",
            "fp_upto",
            "tp_total",
            "fp_total",
        )
        is_corner = expr(_IS_CORNER).alias("is_corner")
        points = pin_and_release(
            self._points.select(*self._groups, "threshold", *count_cols, is_corner)
        )
        return checkpoint(self._roc_curve(points.filter("is_corner"))), self._pr_curve(
            points
        )

    def _roc_curve(self, corners: DataFrame) -> DataFrame:
        return self._from_origin(corners).selectExpr(
            *self._groups,
            "threshold",
            "tp",
            "fp",
            "try_divide(fp, fp_total) AS fpr",
            "try_divide(tp, tp_total) AS tpr",
        )

    def _pr_curve(self, points: DataFrame) -> DataFrame:
        return self._from_origin(points).selectExpr(
            *self._groups,
            "threshold",
            "tp + fp AS flagged",
            "tp",
            "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
            "IF(threshold IS NULL, 0D, try_divide(tp, tp_total)) AS recall",
        )


def probability_metrics(
    scores: DataFrame, group_cols: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Shorthand for :meth:`RankedScores.metrics`."""
    return RankedScores(scores, group_cols).metrics()


def summarise_folds(
    fold_metrics: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute each metric's mean and sample stddev across folds; rank models by mean ROC AUC."""
    aggregates = [count("*").cast("int").alias("n_folds")]
    for metric in metrics:
        aggregates.append(avg(metric).alias(f"{metric}_mean"))
        aggregates.append(snap_to_zero(stddev_samp(metric)).alias(f"{metric}_std"))
    auc_desc = F.round("roc_auc_mean", 14).desc_nulls_last()
    summary = fold_metrics.groupBy(MODEL).agg(*aggregates)
    return summary.withColumn("model_rank", report_rank(auc_desc, MODEL))


def subgroup_metrics(
    scores: DataFrame,
    stays: DataFrame,
    attributes: Sequence[str],
    roles: ColumnRoles = ICU_ROLES,
) -> DataFrame:
    """Compute metrics per model for each value of each text attribute of the scored stays."""
    joined = scores.select(MODEL, roles.key, OBSERVED, PREDICTED).join(
        stays.select(roles.key, *attributes).distinct(), roles.key
    )
    long_df = melt(joined, map(category, attributes), [MODEL, OBSERVED, PREDICTED])
    return (
        probability_metrics(long_df, [MODEL, "variable_no", "value"])
        .withColumns({"attribute": variable_name(attributes), "subgroup": col("value")})
        .drop("variable_no", "value")
    )


def paired_comparison(
    scores: DataFrame, benchmark: DataFrame, roles: ColumnRoles = ICU_ROLES
) -> DataFrame:
    """Compare each model with the benchmark on stays both scored, using the benchmark's labels."""
    sources = ("model", "benchmark")
    pairs = scores.select(MODEL, roles.key, col(PREDICTED).alias("own")).join(
        benchmark.select(roles.key, OBSERVED, col(PREDICTED).alias("rival")), roles.key
    )
    long_df = melt(pairs, ["own", "rival"], [MODEL, OBSERVED]).withColumnRenamed(
        "value", PREDICTED
    )
    pivot_exprs = (
        F.max(when(col("variable_no") == index, col(metric))).alias(
            f"{source}_{metric}"
        )
        for metric in METRICS
        for index, source in enumerate(sources)
    )
    metrics_df = probability_metrics(long_df, [MODEL, "variable_no"])
    return metrics_df.groupBy(MODEL).agg(F.max("n").alias("n"), *pivot_exprs)
