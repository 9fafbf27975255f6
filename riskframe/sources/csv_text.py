"""CSV parsing: missing values, numeric casts, type inference and malformed lines.

Spark's CSV reader supports only one null token and silently pads or truncates malformed lines.
These expressions are strict, run in the JVM and support streaming.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    StructType,
)

from riskframe.functions.columns import (
    array_of,
    quoted,
    text_literal,
    texts,
    variable_name,
    with_column_evaluated_once,
)

# Strings treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

# Possessive quantifiers never backtrack, so a line of any length is matched in a single pass.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
# Fast path for most numbers: a match is finite if it can be cast, so it needs no further check.
_SHORT_DECIMAL_PATTERN = r"\A-?[0-9.]{1,30}\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_WHOLE_NUMBER_PATTERN = r"\A *+([+-]?[0-9]++)(?:[.]0*+)? *+\z"
_IS_HEADER = "line_no <=> 1"
_IN_MISSING_TOKENS = f"IN ({', '.join(map(text_literal, MISSING_TOKENS))})"


def null_if_missing(field: str, value: str) -> str:
    """Build SQL that returns ``value``, or null if ``field`` is a missing-value token."""
    return f"IF({field} NOT {_IN_MISSING_TOKENS}, {value}, NULL)"


def cast_field(field: str, data_type: DataType) -> str:
    """Build SQL that casts a string field to ``data_type``, returning null if it is invalid.

    Numeric types accept only finite decimals, so ``Infinity`` and ``1d`` are invalid.
    """
    if isinstance(data_type, IntegralType):
        field = f"regexp_extract({field}, r'{_WHOLE_NUMBER_PATTERN}', 1)"
    elif isinstance(data_type, FractionalType):
        is_finite = f"abs(try_cast({field} AS DOUBLE)) < double('inf')"
        is_valid = f"{field} RLIKE r'{_SHORT_DECIMAL_PATTERN}' OR ({field} RLIKE r'{_DECIMAL_PATTERN}' AND {is_finite})"
        field = f"IF({is_valid}, {field}, NULL)"
    return f"try_cast({field} AS {data_type.simpleString()})"


def text_to_lines(text_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``text`` source rows to lines. Only headers, detected by content, get a ``line_no``."""
    is_header = translate("value", '"\ufeff', "") == ",".join(columns)
    return text_df.select(
        col("_metadata.file_name").alias("file_name"),
        when(is_header, 1).alias("line_no"),
        col("value").alias("line"),
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if a quote is unclosed or misplaced."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    tokens = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    simple_split = when(~line.contains('"'), split(line, ","))
    return simple_split.when(
        line.rlike(_CSV_LINE_PATTERN), transform(tokens, unquote_field)
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` column, which is null for headers and lines with invalid quoting."""
    return with_column_evaluated_once(
        lines, "fields", when(~expr(_IS_HEADER), split_fields(col("line")))
    )


def infer_types(values_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer each column's narrowest type from all ``value`` strings, grouped by ``variable_no``.

    Any non-numeric value makes a column ``string``, and any missing value widens an integer column
    to ``double``.
    """
    is_missing = f"(value IS NULL OR value {_IN_MISSING_TOKENS})"
    kind = expr(
        f"CASE WHEN {is_missing} THEN 'gap'"
        f" WHEN value RLIKE r'{_INTEGER_PATTERN}' AND try_cast(value AS BIGINT) IS NOT NULL THEN 'integer'"
        f" WHEN {cast_field('value', DoubleType())} IS NOT NULL THEN 'decimal' ELSE 'word' END"
    )
    column_indices_df = values_df.sparkSession.range(len(columns), numPartitions=1)
    counts = (
        values_df.groupBy("variable_no", kind.alias("kind"))
        .count()
        .union(column_indices_df.selectExpr("int(id)", "'gap'", "0L"))
        .groupBy("variable_no")
        .pivot("kind", ["gap", "integer", "decimal", "word"])
        .sum("count")
        .fillna(0)
    )
    inferred_type = (
        when(col("word") > 0, "string")
        .when(expr("gap + decimal = 0"), "bigint")
        .otherwise("double")
    )
    return counts.select(
        (col("variable_no") + 1).alias("column_no"),
        variable_name(columns).alias("column_name"),
        col("gap").alias("n_missing"),
        col("word").alias("n_not_numeric"),
        inferred_type.alias("inferred_type"),
    )


def infer_line_types(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run :func:`infer_types` on all well-formed data lines with the expected field count."""
    valid_df = _with_fields(lines).filter(size("fields") == len(columns))
    return infer_types(
        valid_df.select(posexplode("fields").alias("variable_no", "value")), columns
    )


def _with_parsed_stay(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed ``stay`` struct and ``unreadable``, the names of columns that failed to cast.

    Fields are cast in groups by type, which keeps the query plan small regardless of table width.
    """
    indices_by_type = defaultdict(list)
    for index, column in enumerate(schema):
        indices_by_type[column.dataType].append(index)
    array_exprs, failure_exprs, value_exprs = [], [], {}
    for type_index, (data_type, indices) in enumerate(indices_by_type.items()):
        indices_expr, array_col = (
            array_of(map(str, indices), "INT"),
            f"by_type.col{type_index + 1}",
        )
        cast_expr = null_if_missing(
            "get(fields, i)", cast_field("get(fields, i)", data_type)
        )
        array_exprs.append(f"transform({indices_expr}, i -> {cast_expr})")
        cast_failed = (
            f"{array_col}[k] IS NULL AND get(fields, i) NOT {_IN_MISSING_TOKENS}"
        )
        failure_exprs.append(f"filter({indices_expr}, (i, k) -> {cast_failed})")
        value_exprs |= {index: f"{array_col}[{k}]" for k, index in enumerate(indices)}
    stay_fields = ", ".join(
        f"{value_exprs[index]} AS {quoted(name)}"
        for index, name in enumerate(schema.names)
    )
    failed_indices = expr(f"sort_array(concat({', '.join(failure_exprs)}))")
    return with_column_evaluated_once(
        lines, "by_type", expr(f"struct({', '.join(array_exprs)})")
    ).withColumns(
        {
            "stay": expr(f"struct({stay_fields})"),
            "unreadable": transform(
                failed_indices, lambda i: get(texts(schema.names), i)
            ),
        }
    )


def parse_lines(lines: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Parse raw lines, adding a ``status``, a rejection ``reason`` and the typed ``stay`` struct.

    Headers (``line_no`` 1) and empty lines are skipped. A line is rejected for invalid quoting, a
    wrong field count, a value that cannot be cast to its column's type, or a missing ``key``.
    """
    parsed_df = _with_parsed_stay(_with_fields(lines), schema)
    invalid_columns = array_join("unreadable", ", ")
    is_skipped = expr(f"{_IS_HEADER} OR line IS NULL OR line = ''")
    reason = (
        when(is_skipped, None)
        .when(col("fields").isNull(), "unclosed or misplaced quote")
        .when(size("fields") != len(schema), "wrong number of fields")
        .when(invalid_columns != "", concat(lit("bad value in "), invalid_columns))
        .when(col("stay")[key].isNull(), f"missing {key}")
    )
    status = (
        when(is_skipped, SKIPPED)
        .when(col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    validated_df = with_column_evaluated_once(parsed_df, "reason", reason)
    return validated_df.select(*lines.columns, status.alias("status"), "reason", "stay")
