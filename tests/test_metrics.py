import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskframe.functions.batches import to_matrix
from riskframe.operators import bulk_auc
from riskframe.operators.bulk_auc import auc_by_variant
from riskframe.operators.metrics import RankedScores, probability_metrics
from riskframe.roles import OBSERVED
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.made_up import make_score_frame, to_spark


@pytest.fixture(scope="module")
def six(spark):
    return make_score_frame(spark, [0, 0, 1, 0, 1, 1], [0.1, 0.2, 0.35, 0.4, 0.4, 0.8])


def test_metrics_match_hand_computed_values(six):
    metrics = probability_metrics(six).first()
    assert (metrics.roc_auc, metrics.pr_auc) == pytest.approx((5 / 6, 29 / 36))
    assert metrics.brier_score == pytest.approx(0.172083, abs=1e-6)


def test_metrics_handle_no_deaths_and_empty_input(six):
    survivor_metrics = probability_metrics(six.where(f"{OBSERVED} = 0")).first()
    assert (survivor_metrics.n, survivor_metrics.roc_auc, survivor_metrics.pr_auc) == (
        3,
        None,
        None,
    )
    empty_metrics = probability_metrics(six.where(f"{OBSERVED} = 2"), []).first()
    assert (empty_metrics.n, empty_metrics.brier_score) == (0, None)


def test_auc_metrics_match_areas_under_curves(spark):
    rng = np.random.default_rng(5)
    risks = np.where(rng.random(900) < 1 / 3, 0.25, rng.random(900).round(3))
    labels = (rng.random(900) < risks).astype(int)
    ranked = RankedScores(make_score_frame(spark, labels, risks))
    roc_curve = ranked.roc_curve().toPandas().sort_values(["fp", "tp"])
    pr_curve = ranked.pr_curve().toPandas().sort_values("flagged")
    metrics = ranked.metrics().first()
    assert len(roc_curve) < len(pr_curve) == len(set(risks)) + 1
    assert metrics.roc_auc == pytest.approx(brute_force.roc_auc(labels, risks))
    assert metrics.roc_auc == pytest.approx(np.trapezoid(roc_curve.tpr, roc_curve.fpr))
    assert metrics.pr_auc == pytest.approx(brute_force.average_precision(labels, risks))
    assert metrics.pr_auc == pytest.approx(
        (pr_curve.recall.diff() * pr_curve.precision).sum()
    )


def test_materialised_curves_match_and_do_not_recompute_windows(spark, six, capsys):
    risks = np.random.default_rng(6).random(300).round(3)
    ranked = RankedScores(
        six.union(make_score_frame(spark, np.arange(300) % 7 == 0, risks, "other"))
    )
    for materialised, curve in zip(
        ranked.pinned_curves(), (ranked.roc_curve(), ranked.pr_curve())
    ):
        assert_same_rows(materialised.toArrow(), curve.toArrow())
        materialised.explain()
        assert "Window" not in capsys.readouterr().out


@pytest.mark.parametrize("range_rows", [10_000, 100], ids=["one range", "many ranges"])
def test_bulk_auc_is_exact(spark, range_rows):
    rng = np.random.default_rng(8)
    labels = rng.integers(0, 2, 800)
    base = labels + rng.normal(size=800)
    variants = np.array([base, base.round(), np.zeros(800), 0.5 + base * 1e-15, -base])
    df = to_spark(spark, pd.DataFrame({"label": labels, "scores": list(variants.T)}))

    def score_batch(batch):
        yield range(5), np.arange(len(batch)), to_matrix(batch["scores"])

    expected = {
        index: brute_force.roc_auc(labels, scores)
        for index, scores in enumerate(variants)
    }
    assert auc_by_variant(df, 800, score_batch, range_rows) == pytest.approx(expected)


def test_range_partitioned_scores_compress_and_round_trip_losslessly():
    scores = np.append(
        np.random.default_rng(0).random(100_000), [0, 1, -3.5, 1e-300, np.inf]
    )
    chunks = list(bulk_auc._split_into_ranges(np.array([0.5]), scores[:0], scores))
    encoded = pa.table([*zip(*chunks)][-2:], ["death_scores", "survivor_scores"])
    assert sum(len(pa.compress(chunk[-1], "lz4")) for chunk in chunks) < 6 * len(scores)
    np.testing.assert_equal(
        bulk_auc._decode_score_chunks(encoded), [scores[:0], np.sort(scores)]
    )
