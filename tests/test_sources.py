import csv
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from riskframe.session import create_small_dataframe
from riskframe.sources.csv_text import infer_line_types, parse_lines
from riskframe.sources.inputs import InputTables
from riskframe.sources.schemas import STAY_TYPES
from riskframe.sources.score_files import read_scores, score_schema, write_score_files
from riskframe.sources.tables import read_table

SCHEMA_DDL = "id long, x double, note string"
LONG_NOTE = 'a "" b, ' * 20_000

# Synthetic lines, some deliberately malformed, mapped to the parsed stay or rejection reason.
LINES = {
    '1, 2.5 ,"a, ""b"""': (1, 2.5, 'a, "b"'),
    '2,"1e2",NA': (2, 100.0, None),
    '+3.0,,""': (3, None, None),
    "4,-.5, NA": (4, -0.5, " NA"),
    f'5,nan,"{LONG_NOTE}"': (5, None, LONG_NOTE.replace('""', '"')),
    '6,1,"open': "unclosed or misplaced quote",
    '6,1,mid"dle"': "unclosed or misplaced quote",
    '6,1,"closed" late': "unclosed or misplaced quote",
    "7,1": "wrong number of fields",
    "7,1,a,": "wrong number of fields",
    "8,>89,a": "bad value in x",
    '8,"71,5",a': "bad value in x",
    "8,1e999,a": "bad value in x",
    "8,1d,a": "bad value in x",
    "8.5,Infinity,a": "bad value in id, x",
    "99999999999999999999,1,a": "bad value in id",
    "None,1,a": "missing id",
}


def make_numbered_lines(spark, lines):
    return create_small_dataframe(
        spark, enumerate(lines, start=1), "line_no int, line string"
    )


def test_lines_are_accepted_rejected_or_skipped(spark):
    lines_df = make_numbered_lines(spark, ["id,x,note", None, "", *LINES])
    parsed = sorted(
        parse_lines(lines_df, StructType.fromDDL(SCHEMA_DDL), "id").collect()
    )
    assert [(row.status, row.reason) for row in parsed[:3]] == [("skipped", None)] * 3
    assert [row.reason or tuple(row.stay) for row in parsed[3:]] == list(LINES.values())
    assert all((row.status == "accepted") == (row.reason is None) for row in parsed[3:])


def test_types_are_inferred_from_every_line(spark):
    columns = ["whole", "gap", "decimal", "huge", "word", "empty"]
    lines = [
        ",".join(columns),
        "1,1,1,1,1,",
        '" 2",N/A,2e0,99999999999999999999,<1,null',
        "cut,short",
    ]
    inferred = sorted(
        infer_line_types(make_numbered_lines(spark, lines), columns).collect()
    )
    assert [row[1:] for row in inferred] == [
        ("whole", 0, 0, "bigint"),
        ("gap", 1, 0, "double"),
        ("decimal", 0, 0, "double"),
        ("huge", 0, 0, "double"),
        ("word", 0, 1, "string"),
        ("empty", 2, 0, "double"),
    ]


def test_csv_is_read_with_or_without_a_schema(spark, tmp_path):
    path = tmp_path / "stays.csv"
    path.write_text('note,id,x\n"two\nlines",1,N/A\nNULL,2,3\n')
    inferred_df = read_table(spark, str(path))
    assert inferred_df.dtypes == [("note", "string"), ("id", "bigint"), ("x", "double")]
    assert inferred_df.collect() == [("two\nlines", 1, None), (None, 2, 3.0)]
    assert (
        dict(read_table(spark, str(path), StructType.fromDDL("x int")).dtypes)["x"]
        == "int"
    )
    with pytest.raises(PySparkException, match="Bad value in column note"):
        read_table(spark, str(path), StructType.fromDDL("note double")).collect()


def test_wide_csv_uses_one_parser_per_type_and_reports_invalid_column(
    spark, tmp_path, capsys
):
    names = [f"x{index}" for index in range(40)]
    path = tmp_path / "wide.csv"
    # Synthetic data; the last value is deliberately malformed.
    path.write_text(f"{','.join(names)}\n{'1.5,NA,,' * 13}>89\n")
    schema = StructType.fromDDL(", ".join(f"{name} double" for name in names))
    df = read_table(spark, str(path), schema)
    df.drop("x39").explain("formatted")
    assert capsys.readouterr().out.count("RLIKE") < 5
    assert df.drop("x39").collect() == [(1.5, None, None) * 13]
    with pytest.raises(PySparkException, match="Bad value in column x39 - >89"):
        df.collect()


@pytest.mark.parametrize(
    ("content", "message"),
    # Synthetic files, deliberately malformed.
    [
        ("id,x,note\n3,71,5,a\n", "Wrong number of fields"),
        ("id,x,note\n2,2\n", "Wrong number of fields"),
        ("id,x,note\n2,1d,a\n", "Bad value in column x"),
        ("id,x,note\n2,Infinity,a\n", "Bad value in column x"),
        ('id,x,note\n2,1,"open\n3,1,a\n', "Unclosed or misplaced quote"),
        ("x,id,note\n2,1,a\n", "Another header"),
    ],
)
def test_malformed_csv_is_rejected(spark, tmp_path, content, message):
    (tmp_path / "a.csv").write_text("id,x,note\n1,1,a\n")
    (tmp_path / "b.csv").write_text(content)
    with pytest.raises((PySparkException, ValueError), match=message):
        read_table(spark, str(tmp_path), StructType.fromDDL(SCHEMA_DDL)).collect()


def test_csv_with_multiline_fields_is_split_across_partitions(spark, tmp_path):
    notes = (
        ["plain"] * 300
        + ['say "a,\nb"', "x\r\n\n9,9,y", "long\n" * 500] * 3
        + ["plain"] * 300
    )
    rows = [(key, note, note[::-1]) for key, note in enumerate(notes)]
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("id", "note", "back"), *rows])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        df = read_table(spark, str(tmp_path / "notes.csv"))
        assert df.rdd.getNumPartitions() > 10
        assert sorted(df.collect()) == rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_new_stays_csv_uses_the_training_schema(spark, tmp_path):
    (tmp_path / "encounters.csv").write_text("encounter_id,pulse,unit\n1,50,a\n")
    (tmp_path / "unlabeled_encounters.csv").write_text(
        "encounter_id,pulse,unit\n2,60.5,007\n"
    )
    assert InputTables(spark, str(tmp_path)).new_stays.collect() == [(2, 60.5, "007")]
    with pytest.raises(FileNotFoundError, match="logged_scores"):
        InputTables(spark, str(tmp_path)).scores()


def test_declared_types_match_the_stay_table_schema(spark, small_tables):
    assert set(STAY_TYPES) == set(InputTables(spark, small_tables).stays.schema)


def test_catalog_tables_can_be_inputs(spark, stays):
    stays.createOrReplaceTempView("ward_stays")
    assert (
        InputTables(spark, locations={"encounters": "table:ward_stays"}).stays.schema
        == stays.schema
    )


def test_score_files_preserve_model_names_and_float_precision(spark, tmp_path):
    location = str(tmp_path / "scores")
    schema = score_schema()
    rows = [
        ("007", 1, 1, None, 0.1 + 0.2),
        ("007", 2, 1, 1, math.nan),
        ("7.0", 3, 2, 0, 5e-324),
    ]
    write_score_files(
        create_small_dataframe(spark, [("a b/c*", 1, 1, 0, 0.5)], schema.toDDL()),
        location,
    )
    assert read_scores(spark, location, ["a b/c*"]).count() == 1
    write_score_files(create_small_dataframe(spark, rows, schema.toDDL()), location)
    loaded = (
        read_scores(spark, location)
        .select(*schema.names)
        .orderBy("encounter_id")
        .collect()
    )
    assert loaded == [rows[0], ("007", 2, 1, 1, None), rows[2]]
    assert read_scores(spark, location, ["7.0"]).count() == 1
    with pytest.raises(ValueError, match="a b/c"):
        read_scores(spark, location, ["007", "a b/c*"])
    write_score_files(create_small_dataframe(spark, [], schema.toDDL()), location)
    with pytest.raises(ValueError, match="No scores"):
        read_scores(spark, location, ["007"])
