"""Splittable CSV reader that supports multiline quoted fields.

Files are read as lines. A line break is inside a field if and only if an odd number of quotes
precedes it, so an initial scan counts quotes. Files with multiline fields are checkpointed, and
only the affected splits are shuffled to reassemble their lines into records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from riskframe.functions.columns import quoted, texts, with_column_evaluated_once
from riskframe.session import broadcast_if_small, checkpoint
from riskframe.sources.csv_text import split_fields

# A field with more line breaks than this is treated as an unclosed quote.
MAX_FIELD_LINES = 100_000

_MAX_BROADCAST_ROWS = 200_000
_SPLIT_KEYS = ["file", "start"]
_RECORD_COLUMNS = ["file", "folders", "line"]


def _raise_parse_error(reason: str) -> Column:
    return raise_error(format_string(f"{reason} in %s: %.200s", "file", "line"))


def _read_lines(
    spark: SparkSession, path: str, partition_columns: Sequence[str]
) -> DataFrame:
    """Read each line with its input split, position (``place``) and quote parity (``flips``)."""
    # An explicit schema prevents Spark from inferring partition column types.
    schema = ", ".join(
        f"{quoted(name)} string" for name in ("value", *partition_columns)
    )
    text_df = spark.read.schema(schema).text(path, lineSep="\n")
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("place"),
        array(*map(quoted, partition_columns)).cast("array<string>").alias("folders"),
        col("value").alias("line"),
        (quote_count % 2).alias("flips"),
    )


def _summarise_splits(lines_df: DataFrame) -> DataFrame:
    """Summarise the quote state of each input split.

    ``before`` counts the quote state toggles in earlier splits of the same file, and ``plain`` is
    true if every line in the split is a complete record.
    """
    split_stats_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        F.sum("flips").alias("own"), F.min("place").alias("first")
    )
    prior_toggles = F.sum("own").over(
        Window.partitionBy("file").orderBy("start")
    ) - col("own")
    is_single_line = (col("own") == 0) & (prior_toggles % 2 == 0)
    return split_stats_df.select(
        *_SPLIT_KEYS,
        "first",
        prior_toggles.alias("before"),
        is_single_line.alias("plain"),
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines that begin or end inside quotes into records, keeping other lines as they are."""
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("place")
    prior_toggles = col("before") + F.sum("flips").over(split_window) - col("flips")
    quote_start = coalesce(
        F.max(when(col("flips") == 1, col("place"))).over(split_window), "first"
    )
    is_unclosed = (prior_toggles % 2 == 1) & (
        col("place") - quote_start > MAX_FIELD_LINES
    )
    # A multiline record's ID is the index of its open/close toggle pair; other records get null.
    record_id = when(is_unclosed, _raise_parse_error("Unclosed quote")).when(
        (prior_toggles % 2 == 1) | (col("flips") == 1), shiftright(prior_toggles, 1)
    )
    keyed_df = lines_df.select(
        *_RECORD_COLUMNS, struct("start", "place").alias("at"), record_id.alias("pair")
    )
    record_text = array_join(
        sort_array(collect_list(struct("at", "line")))["line"], "\n"
    )
    merged_df = (
        keyed_df.filter("pair IS NOT NULL")
        .groupBy("file", "folders", "pair")
        .agg(record_text.alias("line"), F.min("at").alias("at"))
    )
    records_df = merged_df.unionByName(keyed_df.filter("pair IS NULL"))
    sorted_df = records_df.repartition("file", "at.start").sortWithinPartitions(
        "file", "at"
    )
    return sorted_df.select(*_RECORD_COLUMNS)


def _assemble_records(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return one ``line`` per record, merging multiline records in files flagged by ``breaks``."""
    multiline_files_df = files_df.filter("breaks").select("file")
    if multiline_files_df.isEmpty():
        return lines_df.select(*_RECORD_COLUMNS)
    multiline_files_df = broadcast_if_small(multiline_files_df, _MAX_BROADCAST_ROWS)
    # Checkpoint to keep line positions stable, since a rescan might split the files differently.
    multiline_df = checkpoint(lines_df.join(multiline_files_df, "file", "semi"))
    multiline_df = multiline_df.join(
        broadcast_if_small(_summarise_splits(multiline_df), _MAX_BROADCAST_ROWS),
        _SPLIT_KEYS,
    )
    single_line_dfs = (
        lines_df.join(multiline_files_df, "file", "anti"),
        multiline_df.filter("plain"),
    )
    record_dfs = (
        *single_line_dfs,
        _merge_multiline_records(multiline_df.filter("NOT plain")),
    )
    return reduce(DataFrame.union, (df.select(*_RECORD_COLUMNS) for df in record_dfs))


def _with_fields(records_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Drop blank records and add the parsed ``fields`` and an ``is_header`` flag."""
    trimmed_line = expr("trim(TRAILING '\\r' FROM trim(LEADING '\\uFEFF' FROM line))")
    non_blank_df = records_df.withColumn("line", trimmed_line).filter("line != ''")
    # Spark names columns with an empty header by position: _c0, _c1 and so on.
    raw_header = [
        "" if name == f"_c{index}" else name for index, name in enumerate(column_names)
    ]
    is_header = (
        col("fields").isin(texts(column_names), texts(raw_header)).eqNullSafe(True)
    )
    parsed_df = with_column_evaluated_once(
        non_blank_df, "fields", split_fields(col("line"))
    )
    return parsed_df.withColumn("is_header", is_header)


def read_csv_fields(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Read CSV files with headers, returning the column names and each ``row`` as a string array.

    Partition columns are included. Blank lines and repeated headers are skipped. A misplaced
    quote, a wrong field count or a mismatched file header raises an error.
    """
    partition_columns = spark.read.text(path).columns[1:]
    column_names = spark.read.csv(path, header=True, escape='"').columns
    column_names = [name for name in column_names if name not in partition_columns]
    lines_df = _read_lines(spark, path, partition_columns)
    first_line = min_by("line", struct("start", "place")).alias("line")
    files_df = checkpoint(
        lines_df.groupBy("file").agg(first_line, (F.max("flips") == 1).alias("breaks"))
    )
    if mismatch := _with_fields(files_df, column_names).filter("NOT is_header").first():
        raise ValueError(f"Another header in {mismatch.file}: {mismatch.line:.200}")

    validated_row = (
        when(col("fields").isNull(), _raise_parse_error("Unclosed or misplaced quote"))
        .when(
            size("fields") != len(column_names),
            _raise_parse_error("Wrong number of fields"),
        )
        .otherwise(concat("fields", "folders"))
    )
    records_df = _with_fields(
        _assemble_records(lines_df, files_df), column_names
    ).filter("NOT is_header")
    return column_names + partition_columns, with_column_evaluated_once(
        records_df, "row", validated_row
    ).select("row")
