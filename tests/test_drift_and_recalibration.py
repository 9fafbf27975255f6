import math

import numpy as np
import pytest

from riskframe.operators import isotonic
from riskframe.operators.drift import feature_drift
from riskframe.roles import ICU_ROLES
from riskframe.session import create_small_dataframe
from tests import brute_force
from tests.made_up import make_score_frame


def test_computes_drift_for_each_feature_type(spark):
    schema = "x double, unrecorded double, unit string, icu_id long"
    large_id = 2**53
    reference = [
        (1.0, None, "a", large_id),
        (3.0, None, "", large_id),
        (math.nan, None, None, 1),
    ]
    current = [
        (0.0, 1.0, "missing", large_id + 1),
        (2.0, None, "a", large_id),
        (3.0, None, "A", None),
    ]
    reference = create_small_dataframe(spark, reference, schema)
    current = create_small_dataframe(spark, [*current, (4.0, 1.0, "a", 1)], schema)
    assert sorted(
        feature_drift(reference, current, ICU_ROLES.features(reference)).collect()
    ) == [
        ("icu_id", "code", 3, 3, 0, 1, 1, pytest.approx(1 / 3)),
        ("unit", "text", 2, 4, 1, 0, 2, 0.5),
        ("unrecorded", "numeric", 0, 2, 3, 2, 2, None),
        ("x", "numeric", 2, 4, 1, 0, 2, 0.25),
    ]
    empty_df = reference.select("x").limit(0)
    drift_df = feature_drift(empty_df, empty_df, ICU_ROLES.features(empty_df))
    assert drift_df.collect() == [("x", "numeric", 0, 0, 0, 0, 0, None)]


@pytest.mark.parametrize("broadcast_limit", [10_000, 0], ids=["broadcast", "shuffle"])
def test_recalibration_matches_brute_force_isotonic_regression(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(isotonic, "BROADCAST_KNOTS", broadcast_limit)
    rng = np.random.default_rng(4)
    risks = rng.uniform(0.1, 0.9, 3_000).round(4)
    labels = rng.random(3_000) < risks**2
    steps = isotonic.fit_isotonic(make_score_frame(spark, labels, risks))
    input_risks = [0.0, 1.0, *risks[:200].tolist(), *rng.random(200).tolist()]
    records = [("unscored", 0.5), *(("m", risk) for risk in input_risks)]
    predictions_df = create_small_dataframe(
        spark, records, "model string, probability double"
    )
    *calibrated_rows, uncalibrated_row = sorted(
        isotonic.recalibrate(predictions_df, steps).collect()
    )
    assert uncalibrated_row == ("unscored", 0.5, None)
    expected = np.interp(sorted(input_risks), *brute_force.isotonic(labels, risks))
    np.testing.assert_allclose(
        [row.calibrated_probability for row in calibrated_rows], expected, atol=1e-12
    )
