"""Read inputs from Parquet, CSV or the catalog, and write results as CSV.

Every writer overwrites its entire dataset, so rerunning a job never leaves stale or duplicate rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructType

from riskframe.functions.columns import (
    array_of,
    explode_values,
    nan_as_null,
    quoted,
    text_literal,
    with_column_evaluated_once,
)
from riskframe.sources import storage
from riskframe.sources.csv_records import read_csv_fields
from riskframe.sources.csv_text import cast_field, infer_types, null_if_missing

CATALOG_PREFIX = "table:"

_CSV_OPTIONS = {"header": True, "escape": '"'}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def is_csv(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a CSV file or a folder of them, based on file extensions."""
    if location.startswith(CATALOG_PREFIX) or location.endswith(".parquet"):
        return False
    name = storage.find_first_data_file(spark, location) or location.rsplit("/", 1)[-1]
    return "csv" in name.lower().split(".")[1:]


def _cast_columns(
    raw_df: DataFrame, types: Sequence[tuple[str, DataType]]
) -> DataFrame:
    """Cast the strings in each ``row`` array to columns with the given names and types.

    A single ``transform`` casts all columns of each type. With hundreds of columns, one parser per
    column would generate too much code for the JVM to run efficiently.
    """
    indices_by_type, array_exprs, value_exprs = defaultdict(list), [], {}
    for index, (_, data_type) in enumerate(types):
        indices_by_type[data_type].append(index)
    for type_no, (data_type, indices) in enumerate(indices_by_type.items(), start=1):
        fields = f"transform({array_of(map(str, indices), 'INT')}, i -> get(texts, i))"
        array_exprs.append(
            f"transform({fields}, field -> {cast_field('field', data_type)})"
        )
        value_exprs |= {
            index: f"get(by_type.col{type_no}, {k})" for k, index in enumerate(indices)
        }

    def build_strict_cast(index: int, name: str) -> str:
        raw_value = f"get(texts, {index})"
        message = text_literal(f"Bad value in column {name} - ")
        error_expr = (
            f"IF({raw_value} IS NULL, NULL, raise_error({message} || {raw_value}))"
        )
        return f"coalesce({value_exprs[index]}, {error_expr}) AS {quoted(name)}"

    normalize_expr = f"transform(row, field -> IF(field = '', NULL, {null_if_missing('field', 'field')}))"
    normalized_df = with_column_evaluated_once(raw_df, "texts", expr(normalize_expr))
    parsed_df = with_column_evaluated_once(
        normalized_df, "by_type", expr(f"struct({', '.join(array_exprs)})")
    )
    return parsed_df.selectExpr(
        *(build_strict_cast(index, name) for index, (name, _) in enumerate(types))
    )


def read_csv(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with headers, treating the common missing-value tokens as null.

    Columns in ``schema`` are cast to their declared type; a failed cast or a malformed line raises
    an error. The types of other columns are inferred from all rows. Large files are split across
    tasks, even if quoted fields contain line breaks.
    """
    names, raw_df = read_csv_fields(spark, location)
    types = {column.name: column.dataType for column in schema or ()}
    if untyped_columns := {
        index: name for index, name in enumerate(names) if name not in types
    }:
        fields = expr(
            f"transform({array_of(map(str, untyped_columns), 'INT')}, i -> get(row, i))"
        )
        for row in infer_types(
            explode_values(raw_df, fields), [*untyped_columns.values()]
        ).collect():
            types[row.column_name] = DataType.fromDDL(row.inferred_type)
    return _cast_columns(raw_df, [(name, types[name]) for name in names])


def read_table(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a catalog table (``table:NAME``), Parquet files, or CSV files via :func:`read_csv`."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if is_csv(spark, location):
        return read_csv(spark, location, schema)
    return spark.read.parquet(location)


def write_csv(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV with headers, partitioned by ``partition_by``. Null and NaN become empty fields."""
    nan_as_null(df).write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=_TIMESTAMP_FORMAT,
        partitionOverwriteMode="static",
    ).partitionBy(*partition_by).csv(location, mode="overwrite")


def create_output_csv_reader(
    spark: SparkSession, schema: StructType
) -> DataFrameReader:
    """Create a reader for :func:`write_csv` output. Unlike in input CSV, empty strings are kept."""
    options = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options, enforceSchema=False)
