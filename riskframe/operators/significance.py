"""DeLong's test for the difference in ROC AUC between two models (DeLong et al., 1988).

A stay's *placement value* under a model is the fraction of stays with the opposite outcome that the
model ranks correctly relative to it. Placement values are computed from running totals over the
distinct scores, which avoids pairwise comparisons of stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    struct,
    try_divide,
    var_samp,
    when,
)

from riskframe.functions.columns import melt, snap_to_zero
from riskframe.operators.joins import lookup_join
from riskframe.operators.metrics import count_outcomes_by_score
from riskframe.operators.ordering import running_totals
from riskframe.roles import ICU_ROLES, MODEL, OBSERVED, PREDICTED, ColumnRoles
from riskframe.session import checkpoint

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96
BROADCAST_SCORES = 1_000_000

_MODEL_PAIR_COLUMNS = ["model_a", "model_b"]
_SIDES = ("a", "b")


def get_latest_scores(
    scores: DataFrame, rows: DataFrame, roles: ColumnRoles = ICU_ROLES
) -> DataFrame:
    """Return the latest probability in [0, 1] per model and stay, joined to its label in ``rows``.

    Timestamp ties are broken by taking the highest score.
    """
    latest = F.max(struct("scored_at", PREDICTED))[PREDICTED].alias(PREDICTED)
    latest_scores = (
        scores.filter(col(PREDICTED).between(0, 1))
        .groupBy(MODEL, roles.key)
        .agg(latest)
    )
    labels = rows.select(roles.key, col(roles.label).cast("int").alias(OBSERVED))
    return latest_scores.join(labels, roles.key)


def _pair_model_scores(scores: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return one row per stay and pair of models that scored it, with scores ``a`` and ``b``.

    Assumes a small number of models.
    """
    model_scores = sort_array(collect_list(struct(MODEL, PREDICTED))).alias("scores")
    return (
        scores.groupBy(roles.key, OBSERVED)
        .agg(model_scores)
        .selectExpr("*", "posexplode(scores) AS (place, one)")
        .selectExpr("*", "explode(slice(scores, place + 2, size(scores))) AS other")
        .select(roles.key, OBSERVED, "one.*", "other.*")
        .toDF("stay", OBSERVED, "model_a", "a", "model_b", "b")
    )


def _placements(paired: DataFrame) -> DataFrame:
    """Compute unnormalized placement values per model pair, side and score.

    ``wins`` holds twice the number of concordant pairs for a survivor (index 0) and a death
    (index 1) with that score, counting ties as half.
    """
    groups = [*_MODEL_PAIR_COLUMNS, "variable_no"]
    melted = melt(paired, _SIDES, [*_MODEL_PAIR_COLUMNS, OBSERVED]).withColumnRenamed(
        "value", PREDICTED
    )
    sum_exprs = {"deaths": "deaths", "survivors": "survivors"}
    return running_totals(
        count_outcomes_by_score(melted, groups), groups, "threshold", sum_exprs
    ).selectExpr(
        *groups,
        "threshold",
        "array(2 * (deaths_total - deaths_upto) + deaths, 2 * survivors_upto - survivors) AS wins",
    )


def auc_differences(
    scores: DataFrame, z: float = Z_95, roles: ColumnRoles = ICU_ROLES
) -> DataFrame:
    """Compute the ROC AUC difference for each pair of models on the stays that both scored.

    ``scores`` must have at most one valid row per model and stay. The difference is null unless
    both outcomes occur. Its standard error and confidence interval are null unless each outcome
    has at least two stays.
    """
    paired = checkpoint(_pair_model_scores(scores, roles))
    placements = checkpoint(_placements(paired))
    for i, side in enumerate(_SIDES):
        lookup = placements.filter(col("variable_no") == i)
        lookup = lookup.selectExpr(
            *_MODEL_PAIR_COLUMNS, f"threshold AS {side}", f"wins AS wins_{side}"
        )
        paired = lookup_join(
            paired, lookup, [*_MODEL_PAIR_COLUMNS, side], BROADCAST_SCORES
        )
    placement_diff = expr(f"wins_a[{OBSERVED}] - wins_b[{OBSERVED}]")
    died = col(OBSERVED) == 1
    moments = paired.groupBy(*_MODEL_PAIR_COLUMNS).agg(
        count("*").alias("n"),
        count_if(died).alias("deaths"),
        avg(when(died, placement_diff)).alias("lead"),
        var_samp(when(died, placement_diff)).alias("among_deaths"),
        var_samp(when(~died, placement_diff)).alias("among_survivors"),
    )
    difference = expr("try_divide(lead, 2 * (n - deaths))")
    unscaled_error = expr(
        "sqrt(among_deaths * deaths + among_survivors * (n - deaths))"
    )
    std_error = try_divide(unscaled_error, expr("2D * deaths * (n - deaths)"))
    metrics = {
        "auc_difference": difference,
        "std_error": std_error,
        "ci_low": difference - z * std_error,
        "ci_high": difference + z * std_error,
    }
    metric_columns = (
        snap_to_zero(value).alias(name) for name, value in metrics.items()
    )
    return moments.select(*_MODEL_PAIR_COLUMNS, "n", "deaths", *metric_columns)
