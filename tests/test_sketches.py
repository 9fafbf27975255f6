import numpy as np
import pandas as pd
import pytest

from riskframe.operators import sketches
from tests import brute_force
from tests.made_up import make_score_frame


@pytest.fixture(scope="module")
def scores():
    """Generate scores that break fixed binning: narrow range, many ties or one high-ranked death."""
    rng = np.random.default_rng(4)
    risk = rng.random(9_000)
    label = (rng.random(9_000) < risk).astype(int)
    cases = {
        "spread": (label, risk),
        "squeezed": (label, 0.5 + risk * 1e-9),
        "tied": (label, risk.round(1)),
        "one death": (risk == np.sort(risk)[-3], risk),
        "no deaths": (0 * label, risk),
    }
    pdfs = (
        pd.DataFrame({"model": name, "y": 1 * y, "p": p})
        for name, (y, p) in cases.items()
    )
    return pd.concat(pdfs, ignore_index=True)


@pytest.fixture(scope="module")
def frame(spark, scores):
    return make_score_frame(spark, scores.y, scores.p, scores.model)


def rank_error(values, estimate, quantile):
    """Return the rank distance from ``estimate``, which must be in ``values``, to ``quantile``."""
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    assert min_rank <= max_rank
    return max(min_rank - quantile * len(values), quantile * len(values) - max_rank, 0)


def test_approximate_metrics_are_within_error_bounds(frame, scores):
    metrics = {row.model: row for row in sketches.approximate_metrics(frame).collect()}
    assert metrics.pop("no deaths")[1:] == (9_000, 0, None, None)
    assert len(metrics) == 4
    for name, row in metrics.items():
        group = scores[scores.model == name]
        assert (row.n, row.deaths) == (len(group), group.y.sum())
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(group.y, group.p), abs=0.001
        )
        assert row.pr_auc == pytest.approx(
            brute_force.average_precision(group.y, group.p), abs=0.01
        )


def test_calibration_is_exact_given_its_bin_edges(frame, scores):
    deciles = (
        sketches.approximate_calibration(frame).toPandas().sort_values("risk_decile")
    )
    for name, group in scores.groupby("model"):
        actual = deciles[deciles.model == name]
        assert list(actual.risk_decile) == list(range(10))
        assert actual.upper_edge.iloc[-1] == group.p.max()
        for decile, edge in enumerate(actual.upper_edge, start=1):
            assert rank_error(group.p, edge, decile / 10) <= 0.001 * len(group) + 1
        binned = group.groupby(np.searchsorted(actual.upper_edge, group.p)).y
        assert list(actual.n) == list(binned.size().reindex(range(10), fill_value=0))
        np.testing.assert_allclose(
            actual.observed_mortality, binned.mean().reindex(range(10))
        )


def test_quartiles_are_observed_values_within_rank_tolerance(rows, local_rows):
    columns = ["age", "d1_lactate_max", "never_recorded"]
    profile = sketches.quartile_profile(rows, columns, "hospital_death").collect()
    assert len(profile) == 6
    for row in profile:
        values = local_rows[local_rows.hospital_death == row.hospital_death][
            row.variable
        ].dropna()
        if values.empty:
            assert row[2:] == (0, None, None, None, None, None)
            continue
        assert row[2:5] == (len(values), values.min(), values.max())
        for estimate, quantile in zip(row[5:], (0.25, 0.5, 0.75)):
            assert rank_error(values, estimate, quantile) <= 0.001 * len(values) + 1


def test_distinct_counts(spark):
    df = spark.range(50_000).selectExpr(
        "id",
        "IF(id % 2 = 0, 0D, -0D) AS zero",
        "IF(id % 2 = 0, double('NaN'), NULL) AS empty",
        "get(array('a', 'A', 'a ', NULL), int(id % 4)) AS word",
    )
    actual = {row.variable: row[1:] for row in sketches.distinct_profile(df).collect()}
    assert actual == {
        "id": (50_000, pytest.approx(50_000, rel=0.05), False),
        "zero": (50_000, 1, True),
        "empty": (0, 0, True),
        "word": (37_500, 3, False),
    }
