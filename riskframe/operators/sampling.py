"""Sampling, fold assignment and class weights.

Randomness comes from hashing the seed and key, so results do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, broadcast, col, explode, lit, row_number

from riskframe.operators.ordering import seeded_hash, shuffled_positions
from riskframe.roles import FOLD, ICU_ROLES, ColumnRoles

SEED = 42
FOLDS = 5
INNER_FOLDS = 3


def seeded_sample(
    cohort: DataFrame,
    sizes: Sequence[int],
    seed: int = SEED,
    roles: ColumnRoles = ICU_ROLES,
) -> DataFrame:
    """Draw a sample of each exact size without replacement, capped at the cohort size.

    Adds ``sample_size`` and ``draw_no``. Smaller samples are prefixes of larger ones, so a
    single top-k pass covers all sizes.
    """
    sort_keys = (seeded_hash(roles.key, seed, "sample"), col(roles.key))
    sampled = cohort.orderBy(*sort_keys).limit(max(sizes))
    return (
        sampled.withColumn("draw_no", row_number().over(Window.orderBy(*sort_keys)))
        .withColumn("sample_size", explode(lit(list(sizes))))
        .filter("draw_no <= sample_size")
    )


def stratified_folds(
    df: DataFrame,
    n_folds: int = FOLDS,
    seed: int = SEED,
    roles: ColumnRoles = ICU_ROLES,
) -> DataFrame:
    """Add a one-based ``fold``; fold sizes differ by at most one, overall and within each label."""
    shuffled = shuffled_positions(df, roles.key, roles.label, seed)
    return shuffled.withColumn(FOLD, (col("position") % n_folds + 1).cast("int")).drop(
        "position"
    )


def balanced_weights(df: DataFrame, roles: ColumnRoles = ICU_ROLES) -> DataFrame:
    """Add a ``sample_weight`` that balances the two classes and sums to the row count."""
    class_counts = df.filter(col(roles.label).isin(0, 1)).groupBy(roles.label).count()
    mean_count = avg("count").over(Window.partitionBy())
    weights = class_counts.select(
        roles.label, (mean_count / col("count")).alias("sample_weight")
    )
    return df.join(broadcast(weights), roles.label)
