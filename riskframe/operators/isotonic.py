"""Probability calibration by exact isotonic regression on a model's out-of-fold scores.

The pool adjacent violators algorithm (PAVA) is independent of merge order, so each probability
range is pooled in its own task, and only the few remaining pools are merged again per model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from riskframe.functions.columns import snap_to_zero, with_column_evaluated_once
from riskframe.operators.joins import lookup_join
from riskframe.operators.metrics import count_outcomes_by_score
from riskframe.roles import MODEL
from riskframe.session import checkpoint

BROADCAST_KNOTS = 2_000_000

_POOL_SCHEMA = f"{MODEL} string, lowest double, highest double, deaths long, n long"


def _pool_adjacent_violators(rows: Iterable[tuple]) -> list[tuple]:
    """Merge sorted pools of the same model until their death rates are strictly increasing."""
    pools = []
    for model, lowest, highest, deaths, n in rows:
        while (
            pools
            and pools[-1][0] == model
            and pools[-1][3] * n >= deaths * pools[-1][4]
        ):
            _, lowest, _, prev_deaths, prev_n = pools.pop()
            deaths, n = deaths + prev_deaths, n + prev_n
        pools.append((model, lowest, highest, deaths, n))
    return pools


def _pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pools, schema = [], None
    for batch in batches:
        pools = _pool_adjacent_violators([*pools, *zip(*batch.to_pydict().values())])
        schema = batch.schema
    if pools:
        yield pa.record_batch(list(zip(*pools)), schema)


def fit_isotonic(scores: DataFrame) -> DataFrame:
    """Fit a non-decreasing calibration map per model to valid ``scores`` and return its steps.

    A step maps the probabilities from ``lowest`` to ``highest`` to their ``death_rate``.
    """
    points = count_outcomes_by_score(scores, [MODEL]).selectExpr(
        MODEL,
        "threshold AS lowest",
        "threshold AS highest",
        "deaths",
        "deaths + survivors AS n",
    )

    def apply_pava(partitioned: DataFrame) -> DataFrame:
        sorted_df = partitioned.sortWithinPartitions(MODEL, "lowest")
        return sorted_df.mapInArrow(_pool_partition, _POOL_SCHEMA)

    steps = apply_pava(
        apply_pava(points.repartitionByRange(MODEL, "lowest")).repartition(MODEL)
    )
    return steps.withColumn("death_rate", col("deaths") / col("n"))


def _count_knots_up_to(probability: Column, max_knots: int) -> Column:
    """Count the sorted ``_knots`` at or below ``probability`` using binary search."""
    strides = array(*(lit(1 << bit) for bit in reversed(range(max_knots.bit_length()))))
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get("_knots", acc + stride - 1)["x"] <= probability, acc + stride
        ).otherwise(acc),
    )


def recalibrate(predictions: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated_probability`` to predictions with ``model`` and ``probability`` columns.

    Values are linearly interpolated between ``steps`` and clamped outside the first and last.
    The result is null for models without a calibration map.
    """
    endpoints = steps.selectExpr(
        MODEL, "explode(array(lowest, highest)) AS x", "death_rate AS y"
    )
    knots = sort_array(collect_set(struct("x", "y")))
    knots_by_model = checkpoint(endpoints.groupBy(MODEL).agg(knots.alias("_knots")))
    max_knots = knots_by_model.agg(F.max(size("_knots"))).first()[0] or 1
    risk = col("probability")
    joined = lookup_join(
        predictions, knots_by_model, [MODEL], BROADCAST_KNOTS // max_knots, "left"
    )
    joined = with_column_evaluated_once(
        joined, "_passed", _count_knots_up_to(risk, max_knots)
    )
    low = get("_knots", col("_passed") - 1)
    high = get("_knots", col("_passed"))
    interpolated = low["y"] + (high["y"] - low["y"]) * (
        (risk - low["x"]) / (high["x"] - low["x"])
    )
    calibrated = snap_to_zero(
        when(risk.isNotNull(), coalesce(interpolated, low["y"], high["y"]))
    )
    return joined.select(
        *predictions.columns, calibrated.alias("calibrated_probability")
    )
