"""Expressions for tables with hundreds of columns.

Per-column expressions are SQL strings, so a wide projection needs only a single JVM call.
Throughout the library a value is *missing* if it is null or NaN.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    try_divide,
    when,
)

MISSING_TEXT = "missing"
ZERO_TOLERANCE = 1e-12


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Return a SQL string literal.

    Strings with special characters are hex-encoded so that parser settings cannot affect them.
    """
    if re.fullmatch(r"[\w ./-]*", value, re.ASCII):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double_literal(value: float) -> str:
    """Return a SQL literal for a finite double, without loss of precision."""
    return f"{float(value)!r}D"


def array_of(exprs: Iterable[str], element_type: str) -> str:
    """Return SQL for an array that keeps its element type even when empty."""
    elements_sql = ", ".join(exprs)
    return (
        f"array({elements_sql})"
        if elements_sql
        else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def as_double(name: str) -> str:
    """Return SQL that casts a column to double."""
    return f"double({quoted(name)})"


def as_long(name: str) -> str:
    """Return SQL that casts a column to a 64-bit integer, or null if the cast fails."""
    return f"try_cast({quoted(name)} AS BIGINT)"


def rounding_residual(name: str) -> str:
    """Return SQL for the rounding error of :func:`as_double` on an integer (0 up to 2 ** 53)."""
    return (
        f"double(coalesce({as_long(name)} - try_cast({as_double(name)} AS BIGINT), 0))"
    )


def as_nullable_double(name: str) -> str:
    """Return SQL that casts a column to double and replaces NaN with null."""
    return f"nanvl({as_double(name)}, NULL)"


def category(name: str) -> str:
    """Return SQL that casts a column to string and fills nulls with a ``MISSING_TEXT`` category."""
    return f"coalesce(string({quoted(name)}), '{MISSING_TEXT}')"


def floating_columns(df: DataFrame) -> set[str]:
    """Return the names of the floating-point columns, which can contain NaN."""
    return {name for name, dtype in df.dtypes if dtype in ("double", "float")}


def nan_as_null_exprs(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return SQL for each named column that replaces NaN with null and preserves its type."""
    float_cols = floating_columns(df)
    return [
        f"nanvl({quoted(name)}, NULL)" if name in float_cols else quoted(name)
        for name in names
    ]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns of ``df``."""
    named_exprs = zip(df.columns, nan_as_null_exprs(df, df.columns))
    return df.selectExpr(*(f"{expr} AS {quoted(name)}" for name, expr in named_exprs))


def double_array(values: Iterable[float]) -> Column:
    """Return a literal array of doubles."""
    return F.expr(array_of(map(double_literal, values), "DOUBLE"))


def texts(values: Iterable[str]) -> Column:
    """Return a literal array of strings."""
    return F.expr(array_of(map(text_literal, values), "STRING"))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator so Spark cannot inline it into filters or lambdas."""
    return df.withColumn(name, explode(array(value)))


def explode_values(
    df: DataFrame, values: Column, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode a non-empty array into ``variable_no`` and ``value`` rows, replacing NaN with null.

    The array is projected first because Spark falls back to interpreted execution for a generator
    over a wide row. Using ``posexplode_outer`` avoids building the array a second time to check
    whether it is empty.
    """
    quoted_ids = [quoted(name) for name in id_cols]
    exploded_df = df.select(*quoted_ids, values.alias("_values")).selectExpr(
        *quoted_ids, "posexplode_outer(_values) AS (variable_no, value)"
    )
    if "value" in floating_columns(exploded_df):
        return exploded_df.withColumn("value", F.expr("nanvl(value, NULL)"))
    return exploded_df


def melt(
    df: DataFrame, value_exprs: Iterable[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a list of SQL expressions to long format using :func:`explode_values`.

    Grouping by ``variable_no`` is cheaper than by name; :func:`variable_name` restores the names.
    """
    value_exprs = list(value_exprs)
    return explode_values(
        df if value_exprs else df.limit(0),
        F.expr(array_of(value_exprs, "DOUBLE")),
        id_cols,
    )


def variable_name(names: Sequence[str]) -> Column:
    """Map the ``variable_no`` index produced by :func:`melt` to its entry in ``names``."""
    return get(texts(names), col("variable_no"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def snap_to_zero(value: Column) -> Column:
    """Round values within ``ZERO_TOLERANCE`` of zero to 0 to suppress floating-point error."""
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)
