"""Streaming tests that feed input over several runs and replay the last batch between runs."""

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from riskframe.models.model import Model
from riskframe.models.terms import Term
from riskframe.operators.cohort import select_cohort
from riskframe.roles import OBSERVED, PREDICTED
from riskframe.streaming import cohort, ingest, scoring
from riskframe.streaming.runner import read_parquet_stream
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.made_up import make_stays, to_spark

AGE_TERM = Term("age", "age", "numeric", fill=60.0, center=60.0, scale=10.0)
AGE_MODEL = Model("by age", "linear", (AGE_TERM,), -2.0, np.array([0.5]))


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a stream for each input table, simulating a crash before the previous batch's commit."""
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def run_stream(input_tables, start_query):
        for batch_id, table in enumerate(input_tables):
            if batch_id:
                commits_dir = output_dir / "checkpoint" / "commits"
                (commits_dir / str(batch_id - 1)).unlink()
                (commits_dir / f".{batch_id - 1}.crc").unlink(missing_ok=True)
            pq.write_table(table, input_dir / f"{batch_id}.parquet")
            # The first run after a restart might only replay the uncommitted batch.
            for _ in range(2 if batch_id else 1):
                start_query(
                    read_parquet_stream(spark, str(input_dir)), str(output_dir)
                ).awaitTermination()
        return str(output_dir)

    return run_stream


def make_score_log(labels, probabilities, timestamps=None, model_name="m"):
    timestamps = timestamps or [datetime(2025, 1, 1, tzinfo=UTC)] * len(labels)
    columns = {
        OBSERVED: pa.array(labels, pa.int32()),
        PREDICTED: probabilities,
        "scored_at": timestamps,
    }
    return pa.table({"model": [model_name] * len(labels), **columns})


def test_cohort_upsert_handles_late_arriving_stays(spark, deliver):
    stays = make_stays(300).sort_by([("encounter_id", "descending")])
    is_odd = stays["encounter_id"].to_numpy() % 2 == 1
    output_dir = deliver(
        [stays.filter(is_odd), stays.filter(~is_odd), stays], cohort.start_cohort_upsert
    )
    expected_df = select_cohort(to_spark(spark, stays))
    assert_same_rows(
        cohort.read_cohort(spark, output_dir).toArrow(), expected_df.toArrow()
    )


def test_each_stay_is_scored_exactly_once(spark, deliver):
    stays = make_stays(60)
    output_dir = deliver(
        [stays[:40], stays[20:]],
        lambda stream_df, path: scoring.start_scoring(stream_df, AGE_MODEL, path),
    )
    predictions = (
        scoring.read_predictions(spark, output_dir)
        .toPandas()
        .sort_values("encounter_id")
    )
    unique_stays = (
        stays.to_pandas().drop_duplicates("encounter_id").sort_values("encounter_id")
    )
    np.testing.assert_allclose(
        predictions.probability, brute_force.probability(AGE_MODEL, unique_stays)
    )


def test_scoring_fails_fast_on_missing_column(spark, tmp_path):
    pq.write_table(make_stays(5).drop_columns("age"), tmp_path / "stays.parquet")
    with pytest.raises(ValueError, match="age"):
        scoring.start_scoring(
            read_parquet_stream(spark, str(tmp_path)),
            AGE_MODEL,
            str(tmp_path / "output"),
        )


def test_ingest_loads_valid_rows_quarantines_invalid_rows_and_counts_lines(
    spark, deliver
):
    schema = StructType.fromDDL("encounter_id long, hospital_death int")
    first_batch = pa.table(
        {
            "file_name": ["a", "a", "b"],
            "line_no": [3, 1, 2],
            "line": ["2,1", "h,h", "x,1"],
        }
    )
    second_batch = pa.table(
        {
            "file_name": ["a", "a", "b"],
            "line_no": [2, 4, 1],
            "line": ["1,0", None, "h,h"],
        }
    )
    output_dir = deliver(
        [first_batch, second_batch],
        lambda lines_df, path: ingest.start_ingest(lines_df, schema, path),
    )
    assert sorted(ingest.read_file_line_counts(spark, output_dir).collect()) == [
        ("a", 4, 2, 0, 2, 1),
        ("b", 2, 0, 1, 1, 0),
    ]
    assert sorted(
        spark.read.parquet(f"{output_dir}/stays").drop("batch").collect()
    ) == [(1, 0), (2, 1)]
    [rejected_row] = spark.read.parquet(f"{output_dir}/quarantine").collect()
    assert (rejected_row.line, rejected_row.reason) == (
        "x,1",
        "bad value in encounter_id",
    )
