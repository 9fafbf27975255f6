"""Score stays with fitted models.

A forest too large for one task is scored in tree groups: each task loads one group and scores its
partition of the stays, and the group outputs are then summed per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, get, least, lit, posexplode

from riskframe.functions.columns import texts
from riskframe.functions.scoring import log_odds, probability, to_log_odds
from riskframe.models.model import Model
from riskframe.operators.cohort import deduplicate_stays
from riskframe.operators.tree_groups import select_model_inputs, with_forest_outputs
from riskframe.roles import (
    ICU_ROLES,
    MODEL,
    OBSERVED,
    PREDICTED,
    ColumnRoles,
    require_columns,
)
from riskframe.session import checkpoint, task_count

HEAVY_NODES = 10_000


def prepare_for_scoring(stays: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Validate that ``stays`` has the required columns and repartition it for large ensembles.

    Spark sizes partitions by bytes, which does not reflect the cost of traversing thousands of
    tree nodes. Inputs that are already large enough to use all cores are not shuffled.
    """
    for model in models:
        require_columns(stays, model.features.names, f"the input of {model.name}")
    has_large_model = any(model.node_count >= HEAVY_NODES for model in models)
    if not has_large_model or stays.isStreaming:
        return stays
    spark = stays.sparkSession
    n_tasks = task_count(spark, stays.count())
    return (
        stays
        if n_tasks > spark.sparkContext.defaultParallelism
        else stays.repartition(n_tasks)
    )


def forest_probability() -> Column:
    """Sum a forest's ``output`` in ``part`` order, so identical stays get identical scores."""
    sorted_outputs = "sort_array(collect_list(struct(part, output)))"
    return expr(
        f"least(aggregate({sorted_outputs}, 0D, (total, one) -> total + one.output), 1D)"
    )


def _score_models_wide(
    stays: DataFrame, models: Sequence[Model], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and a ``probabilities`` array with one element per model."""
    stays = prepare_for_scoring(stays, models)
    columns = []
    split_forests = {}
    for i, model in enumerate(models):
        if model.is_divided:
            split_forests[f"_output_{i}"] = model
            columns.append(least(col(f"_output_{i}"), lit(1.0)))
        else:
            columns.append(probability(model))
    if split_forests:
        stays = with_forest_outputs(
            select_model_inputs(stays, models, keep_cols), split_forests
        )
    return stays.select(
        *keep_cols, array(*columns).cast("array<double>").alias("probabilities")
    )


def _unpivot_scores(
    scored: DataFrame, models: Sequence[Model], keep_cols: Sequence[str]
) -> DataFrame:
    exploded = scored.select(
        "*", posexplode(texts(model.name for model in models)).alias("place", MODEL)
    )
    return exploded.select(
        MODEL, *keep_cols, get("probabilities", col("place")).alias("probability")
    )


def score(
    stays: DataFrame, models: Sequence[Model], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per stay and model with ``model``, ``keep_cols`` and ``probability``."""
    return _unpivot_scores(
        _score_models_wide(stays, models, keep_cols), models, keep_cols
    )


def score_log_odds(
    stays: DataFrame, model: Model, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and the model's ``log_odds`` for each stay."""
    if model.is_divided:
        stays = score(stays, [model], keep_cols)
        value = to_log_odds(col("probability"))
    else:
        stays = prepare_for_scoring(stays, [model])
        value = log_odds(model)
    return stays.select(*keep_cols, value.alias("log_odds"))


def score_distinct(
    stays: DataFrame, models: Sequence[Model], roles: ColumnRoles = ICU_ROLES
) -> DataFrame:
    """Like :func:`score`, but deduplicate by key after scoring, so only scores are shuffled."""
    scored = deduplicate_stays(_score_models_wide(stays, models, [roles.key]), roles)
    return _unpivot_scores(scored, models, [roles.key])


def score_table(
    df: DataFrame, models: Sequence[Model], roles: ColumnRoles = ICU_ROLES
) -> DataFrame:
    """Score labelled rows and return them in the schema the evaluation operators expect."""
    scored = score(df, models, [roles.key, roles.label])
    return scored.withColumnsRenamed({roles.label: OBSERVED, "probability": PREDICTED})


def template_predictions(
    template: DataFrame,
    stays: DataFrame,
    models: Sequence[Model],
    roles: ColumnRoles = ICU_ROLES,
) -> DataFrame:
    """Return each model's probability per template row in the label column; null if unmatched.

    The scores are checkpointed so that the join has a plain shuffle on both sides, which lets
    Spark apply its skew join optimization to keys that are heavily repeated in the template.
    """
    scored = checkpoint(
        deduplicate_stays(_score_models_wide(stays, models, [roles.key]), roles)
    )
    joined = template.select(roles.key).join(scored, roles.key, "left")
    return _unpivot_scores(joined, models, [roles.key]).withColumnRenamed(
        "probability", roles.label
    )
