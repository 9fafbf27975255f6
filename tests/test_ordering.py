import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from riskframe.operators.ordering import running_totals, shuffled_positions
from riskframe.operators.sampling import (
    balanced_weights,
    seeded_sample,
    stratified_folds,
)
from riskframe.session import create_small_dataframe
from tests.made_up import to_spark


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_span_slices_and_preserve_null_groups(spark, descending):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "site": rng.choice(np.array(["hot", "cold", None]), 600, p=[0.8, 0.1, 0.1]),
            "score": 0.5 + rng.permutation(600) * 1e-15,
            "count": rng.integers(0, 4, 600),
        }
    )
    df = to_spark(spark, pdf)
    totals_df = running_totals(
        df, ["site"], "score", {"n": "count"}, descending=descending
    )
    actual = totals_df.toPandas().sort_values("score", ascending=not descending)
    by_site = actual.groupby("site", dropna=False)["count"]
    assert len(actual) == len(pdf)
    np.testing.assert_array_equal(actual.n_upto, by_site.cumsum())
    np.testing.assert_array_equal(actual.n_total, by_site.transform("sum"))
    np.testing.assert_array_equal(actual.n_next, by_site.shift(-1))


def test_positions_depend_only_on_keys_and_seed(rows):
    def collect_positions(df, seed, num_partitions=None):
        positions_df = shuffled_positions(
            df, "encounter_id", "hospital_death", seed, num_partitions
        )
        return dict(positions_df.select("encounter_id", "position").collect())

    baseline = collect_positions(rows, 42)
    assert sorted(baseline.values()) == list(range(len(baseline)))
    assert (
        collect_positions(rows.repartition(3).sortWithinPartitions(desc("age")), 42, 7)
        == baseline
    )
    assert collect_positions(rows, 43) != baseline


def test_folds_are_balanced_and_uncorrelated_with_keys(rows):
    folds = (
        stratified_folds(rows)
        .select("encounter_id", "hospital_death", "fold")
        .toPandas()
    )
    sizes = pd.crosstab(folds.fold, folds.hospital_death)
    assert list(sizes.index) == [1, 2, 3, 4, 5]
    assert np.ptp(sizes.to_numpy(), axis=0).max() <= 1
    assert np.ptp(sizes.sum(axis=1)) <= 1
    assert abs(folds.encounter_id.corr(folds.fold)) < 0.1


def test_samples_have_exact_sizes(rows, local_rows):
    samples = seeded_sample(rows, [100, 5_000]).toPandas()
    small_sample, full_sample = (
        samples[samples.sample_size == size] for size in (100, 5_000)
    )
    assert sorted(small_sample.draw_no) == list(range(1, 101))
    assert small_sample.encounter_id.is_unique
    assert abs(small_sample.encounter_id.mean() - local_rows.encounter_id.mean()) < 150
    assert sorted(full_sample.encounter_id) == sorted(local_rows.encounter_id)
    repeated = seeded_sample(rows.repartition(5), [100]).toPandas()
    reseeded = seeded_sample(rows, [100], seed=7).toPandas()
    assert (
        set(repeated.encounter_id)
        == set(small_sample.encounter_id)
        != set(reseeded.encounter_id)
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([0, 0, 0, 1], [2 / 3] * 3 + [2]), ([1, 1], [1, 1])]
)
def test_balanced_weights(spark, labels, expected):
    weighted_df = balanced_weights(
        create_small_dataframe(spark, zip(labels), "hospital_death int")
    )
    assert sorted(row.sample_weight for row in weighted_df.collect()) == pytest.approx(
        expected
    )
