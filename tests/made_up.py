"""Test data generators for small ICU stay tables. All patients and values are synthetic."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.functions.batches import Batch, pack_features

# Covers case and whitespace variants, the missing-value label, and characters that need escaping.
UNITS = [
    "medical",
    "Medical",
    "surgical ",
    "missing",
    'neuro, "stroke"\nunit',
    "café ${x} \\'",
]


def make_stays(count: int, seed: int = 0, first_key: int = 0) -> pa.Table:
    """Generate stays with a known risk signal, nulls, NaNs, duplicates, minors and readmissions."""
    rng = np.random.default_rng(seed)
    age = rng.integers(15, 90, count).astype(float)
    lactate = rng.lognormal(0.5, 0.6, count)
    pressure = rng.normal(70, 15, count).round()
    ventilated = (rng.random(count) < 0.3).astype(float)
    unit = rng.integers(0, len(UNITS), count)
    log_odds = -2.2 + 0.03 * (age - 55) + 0.6 * (lactate - 2) - 0.05 * (pressure - 70)
    risk = 1 / (1 + np.exp(-(log_odds + ventilated + (unit == 0))))
    keys = first_key + np.arange(count)

    def inject_missing(values: np.ndarray, null_rate: float) -> pa.Array:
        if values.dtype == float:
            values = np.where(rng.random(count) < null_rate / 4, np.nan, values)
        return pa.array(values, mask=rng.random(count) < null_rate)

    table = pa.table(
        {
            "encounter_id": keys,
            "patient_id": inject_missing(
                np.where(keys % 25 == 1, keys - 1, keys), 0.005
            ),
            "hospital_id": inject_missing(
                rng.choice([3, 10, 200], count, p=[0.2, 0.5, 0.3]), 0.03
            ),
            "hospital_death": inject_missing(
                (rng.random(count) < risk).astype(np.int32), 0.01
            ),
            "age": inject_missing(age, 0.04),
            "d1_lactate_max": inject_missing(lactate, 0.3),
            "d1_mbp_min": pressure,
            "mbp_copy": pressure,
            "ventilated_apache": inject_missing(ventilated, 0.02),
            "noise": rng.normal(size=count),
            "constant": np.full(count, 0.1),
            "never_recorded": pa.nulls(count, pa.float64()),
            "icu_type": inject_missing(np.array(UNITS)[unit], 0.05),
            "country": ["nowhere"] * count,
            "apache_4a_hospital_death_prob": inject_missing(
                np.where(keys % 50, risk.round(2), -1), 0.05
            ),
        }
    )
    return table.take(
        rng.permutation(np.append(np.arange(count), np.arange(0, count, 40)))
    )


def to_spark(spark, table: pa.Table | pd.DataFrame):
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    return spark.createDataFrame(table).checkpoint()


def as_batch(stays, features) -> Batch:
    """Collect a small DataFrame into a single Batch, the format a Spark task receives."""
    return Batch.read(*stays.select(*pack_features(features)).toArrow().columns)


def _with_all_codes(stays: pa.Table) -> pa.Table:
    keys = stays["encounter_id"].to_numpy()
    for modulus, name in enumerate(
        ("icu_id", "apache_2_diagnosis", "apache_3j_diagnosis"), start=2
    ):
        stays = stays.append_column(
            name, pa.array(keys % modulus, mask=keys % 31 == modulus)
        )
    return stays


def write_study_tables(output_dir: Path) -> str:
    """Write the three tables required for training. The output template has one duplicate key."""
    unlabeled = make_stays(120, seed=1, first_key=10_000).drop_columns("hospital_death")
    tables = {
        "encounters": _with_all_codes(make_stays(900)),
        "unlabeled_encounters": _with_all_codes(unlabeled),
        "output_template": pa.table({"encounter_id": [*range(10_000, 10_110), 10_003]}),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_score_frame(spark, labels, probabilities, model="m"):
    """Build a DataFrame of model scores with one row per label."""
    table = pd.DataFrame(
        {
            "model": model,
            "encounter_id": np.arange(len(labels)),
            "observed_hospital_death": np.asarray(labels, np.int32),
            "predicted_mortality_probability": np.asarray(probabilities, float),
        }
    )
    return to_spark(spark, table)
