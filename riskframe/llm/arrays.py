"""Helpers for building array-based column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    expr,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)

from riskframe.functions.columns import array_of


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per reference or lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def long_array(values: Iterable[int]) -> Column:
    """Return a literal array of longs."""
    return expr(array_of((f"{value}L" for value in values), "BIGINT"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan using an associative ``combine``, such as addition.

    The stride doubles on each pass, for O(n log n) work; appending to an array would be O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda value, i: coalesce(combine(get(acc, i - stride), value), value)
        )

    def scan(items: Column) -> Column:
        max_level = log2(size(items) + 1).cast("int")
        return aggregate(sequence(lit(0), max_level), items, scan_step)

    return let(values, scan)
