"""Column expressions for scoring batch and streaming DataFrames with a fitted model.

Linear models compile to SQL arithmetic and run in the JVM. Tree models, which can have millions
of nodes, and high-cardinality linear models are evaluated on Arrow batches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exp, expr, greatest, least, lit, log

from riskframe.functions.batches import Batch, pack_features, to_lists
from riskframe.functions.columns import (
    as_long,
    category,
    double_literal,
    as_nullable_double,
    text_literal,
)
from riskframe.models.design import DesignMatrix
from riskframe.models.model import FOREST, LINEAR, Model
from riskframe.models.terms import INDICATOR, Term
from riskframe.roles import CODE, NUMERIC, TEXT

MAX_SQL_TERMS = 5_000
SUM_GROUP_SIZE = 16
MIN_PROBABILITY = 1e-6


def fits_in_sql(model: Model) -> bool:
    """Return whether the model is linear and small enough to compile to a SQL expression."""
    return (
        model.family == LINEAR and np.count_nonzero(model.coefficients) <= MAX_SQL_TERMS
    )


def _sum_expr(parts: Sequence[str]) -> str:
    """Return SQL that sums ``parts``, grouping them to keep the expression tree shallow."""
    if len(parts) <= SUM_GROUP_SIZE:
        return " + ".join(parts) or "0D"
    return _sum_expr(
        [
            f"({_sum_expr(parts[i : i + SUM_GROUP_SIZE])})"
            for i in range(0, len(parts), SUM_GROUP_SIZE)
        ]
    )


def _contribution_expr(name: str, weighted_terms: Sequence[tuple[Term, float]]) -> str:
    """Return SQL for one raw feature's log-odds contribution, summed over all of its terms."""
    slope_exprs = []
    present_offset = 0.0
    missing_offset = 0.0
    lookups: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for term, coefficient in weighted_terms:
        if term.kind == NUMERIC:
            slope = double_literal(coefficient / term.scale)
            slope_exprs.append(
                f"{slope} * ({as_nullable_double(name)} - {double_literal(term.center)})"
            )
            missing_offset += coefficient / term.scale * (term.fill - term.center)
        elif term.kind == INDICATOR:
            present_offset -= coefficient * term.center / term.scale
            missing_offset += coefficient * (1 - term.center) / term.scale
        elif term.kind == TEXT:
            lookups[category(name)][text_literal(term.category)] += coefficient
        elif term.kind == CODE:
            if term.code == term.fill:
                missing_offset += coefficient
            if abs(term.code) >= 2**53 and -(2**63) <= term.code < 2**63:
                lookups[as_long(name)][f"{int(term.code)}L"] += coefficient
            else:
                lookups[as_nullable_double(name)][
                    double_literal(term.code + 0.0)
                ] += coefficient
    parts = []
    if slope_exprs or present_offset or missing_offset:
        present_expr = _sum_expr(
            [
                *(slope_exprs or [f"0D * {as_nullable_double(name)}"]),
                double_literal(present_offset),
            ]
        )
        parts.append(f"coalesce({present_expr}, {double_literal(missing_offset)})")
    for key_expr, lookup in lookups.items():
        entries = ", ".join(
            f"{key}, {double_literal(weight)}" for key, weight in lookup.items()
        )
        parts.append(f"coalesce(try_element_at(map({entries}), {key_expr}), 0D)")
    return _sum_expr(parts)


def linear_contributions(model: Model) -> list[str]:
    """Return SQL for each feature's log-odds contribution to a linear model, in feature order."""
    terms_by_feature = {name: [] for name in model.features.names}
    for term, coefficient in zip(model.terms, model.coefficients.tolist()):
        if coefficient:
            terms_by_feature[term.raw_feature].append((term, coefficient))
    return [
        _contribution_expr(name, weighted_terms)
        for name, weighted_terms in terms_by_feature.items()
    ]


def map_design_matrix(
    model: Model, func: Callable[[DesignMatrix], np.ndarray]
) -> Column:
    """Apply ``func`` to the design matrix in an Arrow UDF, producing one array per stay.

    ``func`` must return a matrix with one row per array element and one column per stay.
    """
    encoder = model.encoder(model.features)

    def process_batch(numbers: pa.Array, texts: pa.Array) -> pa.Array:
        chunks = encoder.chunks(Batch.read(numbers, texts))
        return to_lists(np.hstack([func(design) for _, design in chunks]))

    return arrow_udf(process_batch, "array<double>")(*pack_features(model.features))


def output(model: Model) -> Column:
    """Return the model's log-odds for a row of raw features, or its probability for a forest."""
    if not fits_in_sql(model):
        return map_design_matrix(model, lambda design: model.output(design)[None])[0]
    return expr(
        _sum_expr([double_literal(model.intercept), *linear_contributions(model)])
    )


def to_log_odds(risk: Column) -> Column:
    """Convert a probability to log-odds.

    Forests can predict exactly 0 or 1, so it is clipped to ``[MIN_PROBABILITY, 1 - MIN_PROBABILITY]``.
    """
    return -log(
        1 / least(greatest(risk, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)) - 1
    )


def log_odds(model: Model) -> Column:
    """Return the model's log-odds for a row of raw features."""
    return to_log_odds(output(model)) if model.family == FOREST else output(model)


def probability(model: Model) -> Column:
    """Return the predicted mortality probability for a row of raw features.

    For a forest with multiple tree groups, :func:`~riskframe.operators.scoring.score` is cheaper.
    """
    if not fits_in_sql(model):
        return map_design_matrix(model, lambda design: model.probability(design)[None])[
            0
        ]
    return 1 / (1 + exp(-output(model)))
