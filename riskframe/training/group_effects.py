"""L2-regularised effects of crossed groups (e.g. hospital and diagnosis) on top of a model's risk.

A row's log-odds are the sum of its offset, an overall effect, one effect per group code and an
interaction effect for its combination of codes, or *cell*. All effects are fitted jointly to
minimise the total log loss plus half the sum of squared effects.

Rows are keyed only by cell ID, so a scan returns a few sums per cell regardless of skew, without
shuffling any rows. Those sums give the exact Newton step. The penalty makes the objective
1-strongly convex, so the gradient norm bounds each effect's distance from its optimum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct

from riskframe.functions.batches import sum_arrays
from riskframe.functions.columns import quoted, nan_as_null_exprs
from riskframe.models.model import sigmoid
from riskframe.roles import ICU_ROLES, ColumnRoles
from riskframe.session import cached, checkpoint

OVERALL = "overall"
COMBINED = "pair"
TOLERANCE = 1e-4
MAX_SCANS = 200
MAX_CELLS = 2_000_000
MAX_SOLVER_STEPS = 1_000
ROUNDING_TOLERANCE = 1e-12


class _ObjectiveEvaluation(NamedTuple):
    """The objective, gradient and per-cell sums of risk and curvature at ``effects``."""

    effects: np.ndarray
    objective: float
    gradient: np.ndarray
    risks: np.ndarray
    curvatures: np.ndarray


def _group_indices(codes: pa.Table) -> np.ndarray:
    """Return group indices with shape (levels, cells), numbered consecutively across levels."""
    encoded = (
        col.combine_chunks().dictionary_encode("encode").indices
        for col in codes.columns
    )
    local_indices = np.array(
        [np.zeros(len(codes)), *encoded, np.arange(len(codes))], np.intp
    )
    sizes = local_indices.max(axis=1, initial=-1) + 1
    return local_indices + (np.cumsum(sizes) - sizes)[:, None]


def _sum_by_group(groups: np.ndarray, cell_values: np.ndarray) -> np.ndarray:
    return np.bincount(groups.ravel(), np.tile(cell_values, len(groups))).astype(float)


def _conjugate_gradients(
    matvec: Callable, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(MAX_SOLVER_STEPS):
        if sq_norm <= initial_sq_norm * ROUNDING_TOLERANCE**2:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution


def _newton_step(groups: np.ndarray, current: _ObjectiveEvaluation) -> np.ndarray:
    """Compute the Newton step using the Schur complement.

    Each interaction effect applies to a single cell, so these effects can be eliminated, leaving
    a well-conditioned system in the shared effects.
    """
    shared, (shared_grad, cell_grad) = groups[:-1], np.split(
        current.gradient, [groups[-1, 0]]
    )
    weights = current.curvatures / (1 + current.curvatures)
    step = _conjugate_gradients(
        lambda x: x + _sum_by_group(shared, weights * x[shared].sum(axis=0)),
        _sum_by_group(shared, weights * cell_grad) - shared_grad,
        1 + _sum_by_group(shared, weights),
    )
    return np.append(
        step, -cell_grad / (1 + current.curvatures) - weights * step[shared].sum(axis=0)
    )


def _minimise(
    df: DataFrame, groups: np.ndarray, tolerance: float
) -> _ObjectiveEvaluation:
    """Minimise the objective using Newton's method with a backtracking line search.

    ``df`` must have ``cell``, ``label`` and ``offset`` columns.
    """
    num_cells = groups.shape[1]
    num_partitions = df.rdd.getNumPartitions()

    def evaluate(effects: np.ndarray) -> _ObjectiveEvaluation:
        total_effects = effects[groups].sum(axis=0)

        def aggregate_batch(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
            cell, label, offset = (
                batch[name].to_numpy() for name in ("cell", "label", "offset")
            )
            log_odds = offset + total_effects[cell]
            risk = sigmoid(log_odds)
            per_row = {
                "risk": risk,
                "slope": risk - label,
                "curvature": risk * (1 - risk),
            }
            yield from (
                (name, np.bincount(cell, values, num_cells))
                for name, values in per_row.items()
            )
            yield "loss", np.logaddexp(0, (1 - 2 * label) * log_odds).sum(keepdims=True)

        sums = sum_arrays(
            df, aggregate_batch, result_bytes=24 * num_cells, partitions=num_partitions
        )
        objective = sums["loss"][0] + effects @ effects / 2
        gradient = _sum_by_group(groups, sums["slope"]) + effects
        return _ObjectiveEvaluation(
            effects, objective, gradient, sums["risk"], sums["curvature"]
        )

    best = evaluate(np.zeros(groups.max() + 1))
    step = None
    for _ in range(MAX_SCANS):
        if np.linalg.norm(best.gradient) <= tolerance:
            return best
        step = _newton_step(groups, best) if step is None else step / 2
        trial = evaluate(best.effects + step)
        if (
            trial.objective
            <= best.objective * (1 + ROUNDING_TOLERANCE) + best.gradient @ step / 10
        ):
            best, step = trial, None
    raise FloatingPointError(
        f"The group effects did not come within {tolerance} of their optimum"
    )


def fit_group_effects(
    df: DataFrame,
    offset: Column,
    levels: Mapping[str, str],
    tolerance: float = TOLERANCE,
    roles: ColumnRoles = ICU_ROLES,
) -> DataFrame:
    """Fit an ``effect`` for each group in the labelled ``df``, on top of the log-odds ``offset``.

    ``levels`` maps each level name to its code column. Codes are matched exactly, and missing codes
    form one group. Each output row holds the ``level``, its codes (null where they do not apply),
    the group's ``n`` and ``deaths``, and the predicted deaths without the effects
    (``expected_deaths``) and with them (``fitted_deaths``).

    Raises ``FloatingPointError`` unless every effect converges to within ``tolerance`` of its
    optimum. The effects are model coefficients held in memory, so more than ``MAX_CELLS`` code
    combinations raises ``ValueError``.
    """
    spark = df.sparkSession
    group_cols = list(levels.values())
    code_exprs = (
        f"{expr} AS {quoted(name)}"
        for name, expr in zip(group_cols, nan_as_null_exprs(df, group_cols))
    )
    df = df.select(
        struct(*map(F.expr, code_exprs)), F.col(roles.label).cast("int"), offset
    )
    df = checkpoint(df.toDF("codes", "label", "offset"))
    agg_exprs = (
        "count(*) AS n",
        "sum(label) AS deaths",
        "sum(1 / (1 + exp(-offset))) AS expected",
    )
    cell_stats_df = df.groupBy("codes").agg(*map(F.expr, agg_exprs))
    cells = cell_stats_df.limit(MAX_CELLS + 1).orderBy("codes").toArrow()
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"More than {MAX_CELLS} combinations of {', '.join(group_cols)}"
        )

    cell_codes = cells.select(["codes"]).flatten().rename_columns(group_cols)
    groups = _group_indices(cell_codes)
    effects = np.zeros(0)
    risks = np.zeros(0)
    if len(cells):
        cell_lookup = pa.table({"codes": cells["codes"], "cell": np.arange(len(cells))})
        indexed_df = df.join(
            broadcast(spark.createDataFrame(cell_lookup)), "codes"
        ).drop("codes")
        with cached(indexed_df):
            effects, _, _, risks, _ = _minimise(indexed_df, groups, tolerance)

    level_idx, first_cell = np.divmod(
        np.unique(groups, return_index=True)[1], max(len(cells), 1)
    )
    result = {"level": pa.array([OVERALL, *levels, COMBINED]).take(level_idx)}
    for col_level, name in enumerate(group_cols, start=1):
        null_mask = (level_idx != col_level) & (level_idx <= len(group_cols))
        result[name] = cell_codes[name].take(pa.array(first_cell, mask=null_mask))
    for name in ("n", "deaths"):
        result[name] = _sum_by_group(groups, cells[name].to_numpy()).astype(np.int64)
    result["expected_deaths"] = _sum_by_group(groups, cells["expected"].to_numpy())
    result |= {"fitted_deaths": _sum_by_group(groups, risks), "effect": effects}
    return spark.createDataFrame(pa.table(result))
