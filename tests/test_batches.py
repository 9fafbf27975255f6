import gc

import numpy as np
import pyarrow as pa
import pytest

from riskframe.functions import batches
from riskframe.roles import ICU_ROLES
from tests.made_up import as_batch


@pytest.mark.parametrize(
    "result_bytes", [16, batches.MERGE_BYTES], ids=["collected", "in a tree"]
)
def test_each_aggregate_is_finalized_once_after_full_merge(spark, result_bytes):
    def compute_partials(batch):
        ids = batch["id"].to_numpy()
        yield "moments", np.array([len(ids), ids.sum()])
        yield "unwanted", np.ones(1)

    def finalize(name, total):
        if name == "moments":
            yield "mean", total[1:] / total[0]

    df = spark.range(0, 100, 1, 5)
    options = {"result_bytes": result_bytes, "partitions": 5}
    assert batches.sum_arrays(df, compute_partials, **options)["moments"].tolist() == [
        100,
        4950,
    ]
    finalized = batches.sum_arrays(df, compute_partials, finish=finalize, **options)
    assert {name: total.tolist() for name, total in finalized.items()} == {
        "mean": [49.5]
    }


def test_merge_task_does_not_keep_all_partials_in_memory(spark, request):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    request.addfinalizer(
        lambda saved=spark.conf.get(conf_key): spark.conf.set(conf_key, saved)
    )
    spark.conf.set(conf_key, 2)

    def finalize(name, total):
        gc.collect()
        live_tables = (
            obj for obj in gc.get_objects() if type(obj) in (pa.Table, pa.RecordBatch)
        )
        yield name, np.r_[
            total, sum(len(t) for t in live_tables if "merged" in t.schema.names)
        ]

    df = spark.range(0, 12, 1, 12)
    options = {"result_bytes": 8, "partitions": 12}
    result = batches.sum_arrays(
        df, lambda _: [("parts", np.ones(1))], finish=finalize, **options
    )
    n_merged, n_in_memory = result["parts"]
    assert n_merged == 12 and n_in_memory <= 4


@pytest.mark.parametrize("columns", [["*"], ["age"], ["icu_type"]])
def test_serialization_round_trip_preserves_features(stays, columns):
    sample_df = stays.select(*columns).limit(250).coalesce(1).checkpoint()
    features = ICU_ROLES.features(sample_df)
    serialized = batches.serialize_batches(
        sample_df.select(*batches.pack_features(features))
    ).toArrow()
    [deserialized] = batches.deserialize_batches(serialized.to_batches())
    actual = batches.Batch.read(*deserialized.columns)
    expected = as_batch(sample_df, features)
    np.testing.assert_array_equal(actual.numbers, expected.numbers)
    np.testing.assert_array_equal(actual.texts, expected.texts)
    assert actual.vocabulary == expected.vocabulary


def test_low_cardinality_features_serialize_to_under_one_byte_per_value(spark, request):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    request.addfinalizer(
        lambda saved=spark.conf.get(conf_key): spark.conf.set(conf_key, saved)
    )
    spark.conf.set(conf_key, 10_000)
    exprs = ", ".join(f"{i} + pmod(hash(id, {i}), 20) / 20" for i in range(30))
    df = spark.range(0, 10_000, 1, 1).selectExpr(
        f"array({exprs}) numbers", "array('a') texts"
    )
    serialized = batches.serialize_batches(df)
    assert serialized.toArrow().nbytes < 30 * 10_000
    assert batches.deserialize_rows(serialized, df.schema).collect() == df.collect()
