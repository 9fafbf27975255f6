"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from __future__ import annotations

import time
from dataclasses import replace
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from riskframe.sources.inputs import TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def materialize_models(models):
    """Load the trees of small models into memory, as the reference implementations require."""
    return [
        replace(model, trees=trees)
        for model in models
        for trees in (model.trees.groups() if model.trees else [None])
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then rounded floats, so rounding error does not affect order."""
    exact_columns = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded_columns = {
        name: pa.array(table[name].to_numpy().round(7), from_pandas=True)
        for name in table.column_names
        if name not in exact_columns
    }
    sort_keys = pa.table(
        {**exact_columns, **rounded_columns, "_row": np.arange(len(table))}
    )
    return table.take(
        sort_keys.sort_by([(name, "ascending") for name in sort_keys.column_names])[
            "_row"
        ]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine digits."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"{field.name} has other nulls"
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        else:
            assert left.equals(right), f"{field.name} differs"


def wait_until(condition):
    """Return whether ``condition`` holds within ten seconds, since Spark cleanup is asynchronous."""
    deadline = time.monotonic() + 10
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.05)
    return condition()
