import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from riskframe.models.specs import Boosting
from riskframe.session import get_shared_folder
from riskframe.training import boosting
from riskframe.training.binning import Binning
from riskframe.training.boosting import fit_boosting_with_curves
from riskframe.training.dataset import FitRequest
from tests import brute_force
from tests.made_up import make_stays

BASE_LEARNER = Boosting(
    max_iter=12,
    learning_rate=0.2,
    min_samples_leaf=60,
    l2_regularization=1.0,
    class_weight="balanced",
)
OVERFITTING_LEARNER = replace(
    BASE_LEARNER,
    max_iter=150,
    learning_rate=0.8,
    min_samples_leaf=2,
    early_stopping_rows=0,
)
RESEEDED_LEARNER = replace(OVERFITTING_LEARNER, max_iter=1, random_state=7)
UNSPLITTABLE_LEARNER = replace(
    BASE_LEARNER, max_iter=2, min_samples_leaf=10_000, class_weight="none"
)


@pytest.fixture(scope="module")
def fitted(training, design):
    learners = (
        BASE_LEARNER,
        OVERFITTING_LEARNER,
        RESEEDED_LEARNER,
        UNSPLITTABLE_LEARNER,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "REFRESH_TREES", 5)
        patch.setattr(boosting, "HISTOGRAM_ROWS", 512)
        return dict(
            zip(
                learners,
                fit_boosting_with_curves(
                    training, [FitRequest("m", learner, design) for learner in learners]
                ),
            )
        )


def test_generalizes_to_unseen_stays(fitted):
    unseen_pdf = make_stays(1_000, seed=9).to_pandas().dropna(subset="hospital_death")
    risks = brute_force.probability(fitted[BASE_LEARNER][0], unseen_pdf)
    assert brute_force.roc_auc(unseen_pdf.hospital_death, risks) > 0.72


def test_leaves_match_newton_steps_and_curve_matches_log_loss(fitted, local_rows):
    model, curve = fitted[BASE_LEARNER]
    labels = local_rows.hospital_death.to_numpy()
    trees = model.trees
    weights = brute_force.balanced_weights(labels)
    matrix = brute_force.design_matrix(model.terms, local_rows)
    log_odds = np.full(len(labels), model.intercept)
    assert curve[0] == (0, len(labels), 0, pytest.approx(math.log(2)), None)
    assert len(trees.roots) == len(curve) - 1 == BASE_LEARNER.max_iter
    for root, point in zip(trees.roots, curve[1:]):
        risk = 1 / (1 + np.exp(-log_odds))
        leaves = np.array([brute_force.find_leaf(trees, root, row) for row in matrix])
        for leaf in set(leaves):
            leaf_weights = weights * (leaves == leaf)
            step = (
                leaf_weights
                @ (labels - risk)
                / (leaf_weights @ (risk * (1 - risk)) + BASE_LEARNER.l2_regularization)
            )
            assert np.count_nonzero(leaf_weights) >= BASE_LEARNER.min_samples_leaf
            assert trees.value[leaf] == pytest.approx(BASE_LEARNER.learning_rate * step)
            assert trees.cover[leaf] == pytest.approx(leaf_weights.sum())
        assert 2 < len(set(leaves)) <= 8
        log_odds += trees.value[leaves]
        assert point.fit_loss == pytest.approx(
            np.mean(weights * brute_force.log_loss(labels, log_odds))
        )
    assert (np.diff([point.fit_loss for point in curve]) < 0).all()


def test_every_split_maximizes_gain_for_current_gradients(
    fitted, training, design, local_rows
):
    model = fitted[BASE_LEARNER][0]
    labels = local_rows.hospital_death.to_numpy()
    trees = model.trees
    weights = brute_force.balanced_weights(labels)
    matrix = brute_force.design_matrix(model.terms, local_rows)
    binning = Binning(design, training.features)
    candidate_masks = np.vstack(
        [
            matrix[:, term] <= binning.thresholds(term, np.arange(width - 1))[:, None]
            for term, width in enumerate(binning.layout.term_width)
        ]
    )

    def check_subtree(node, node_mask, gradient, hessian):
        if trees.term[node] < 0:
            return
        left_mask = matrix[:, trees.term[node]] <= trees.threshold[node]
        sides = [
            side & node_mask
            for side in (
                np.vstack([left_mask, candidate_masks]),
                ~np.vstack([left_mask, candidate_masks]),
            )
        ]
        gains = sum((side @ gradient) ** 2 / (side @ hessian + 1) for side in sides)
        is_valid = (
            np.minimum(*(side.sum(axis=1) for side in sides))
            >= BASE_LEARNER.min_samples_leaf
        )
        assert gains[0] == pytest.approx(gains[is_valid].max())
        for child, side in zip(trees.children[node], sides):
            check_subtree(child, side[0], gradient, hessian)

    log_odds = np.full(len(labels), model.intercept)
    for root in trees.roots:
        risk = 1 / (1 + np.exp(-log_odds))
        check_subtree(
            root, weights > 0, weights * (risk - labels), weights * risk * (1 - risk)
        )
        log_odds += trees.value[
            [brute_force.find_leaf(trees, root, row) for row in matrix]
        ]


def test_holdout_split_depends_on_seed(fitted):
    original, reseeded = (
        fitted[learner][1][1] for learner in (OVERFITTING_LEARNER, RESEEDED_LEARNER)
    )
    assert original.holdout_loss != reseeded.holdout_loss
    assert fitted[RESEEDED_LEARNER][1][0].holdout_loss == pytest.approx(
        math.log(2), abs=1e-3
    )


def test_stops_early_after_ten_trees_without_improvement(fitted, training):
    model, curve = fitted[OVERFITTING_LEARNER]
    losses = [point.holdout_loss for point in curve]
    stalled = [
        min(losses[end - 9 : end + 1]) >= losses[end - 10] - 1e-7
        for end in range(10, len(losses))
    ]
    assert stalled == [False] * (len(stalled) - 1) + [True]
    assert len(model.trees.roots) == curve[-1].round_no
    assert curve[0].n_fit + curve[0].n_holdout == training.size
    assert abs(curve[0].n_holdout - training.size / 10) <= 1


def test_predicts_base_rate_when_no_split_is_possible(fitted, local_rows):
    risks = brute_force.probability(fitted[UNSPLITTABLE_LEARNER][0], local_rows)
    np.testing.assert_allclose(risks, local_rows.hospital_death.mean())


def test_collected_histogram_count_does_not_grow_with_tasks(
    training, design, monkeypatch
):
    df_class = type(training.rows)
    collected_tables = []
    original_to_arrow = df_class.toArrow
    request = FitRequest("m", replace(BASE_LEARNER, max_iter=2), design)

    def spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    [(baseline_model, _)] = fit_boosting_with_curves(training, [request])
    monkeypatch.setattr(df_class, "toArrow", spy)
    monkeypatch.setattr(boosting, "HISTOGRAM_ROWS", 1)
    [(distributed_model, _)] = fit_boosting_with_curves(training, [request])
    assert training.partitions > boosting.COLLECTED_PARTS_PER_FIT
    assert (
        max(
            table["name"].to_pylist().count("histograms 0")
            for table in collected_tables
        )
        == 1
    )
    np.testing.assert_array_equal(
        distributed_model.trees.threshold, baseline_model.trees.threshold
    )
    np.testing.assert_allclose(
        distributed_model.trees.value, baseline_model.trees.value, rtol=1e-10
    )


def test_disk_usage_does_not_grow_with_rounds(
    spark, training, design, new_shuffle_files, monkeypatch
):
    shared_dir = Path(get_shared_folder(spark))
    original_scan = boosting._scan
    checkpoints = set()
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))

    def spy(*args):
        original_scan(*args)
        checkpoints.update(shared_dir.rglob("rdd-*"))
        assert not new_shuffle_files()

    monkeypatch.setattr(boosting, "_scan", spy)
    monkeypatch.setattr(boosting, "REFRESH_TREES", 1)
    monkeypatch.setattr(boosting, "HISTOGRAM_ROWS", 1)
    fit_boosting_with_curves(
        training,
        [FitRequest("m", replace(BASE_LEARNER, max_iter=3, max_depth=1), design)],
    )
    assert len(checkpoints - existing_checkpoints) == 1


@pytest.fixture
def scans(monkeypatch):
    """Record the aggregates that each scan collects to the driver during the test."""
    totals = []
    original_sum_arrays = boosting.sum_arrays

    def spy(*args, **kwargs):
        totals.append(original_sum_arrays(*args, **kwargs))
        return totals[-1]

    monkeypatch.setattr(boosting, "sum_arrays", spy)
    return totals


def test_loss_is_aggregated_once_per_tree(fitted, training, design, scans, monkeypatch):
    monkeypatch.setattr(boosting, "SWEEP_ROWS", 100)
    [(_, curve)] = fit_boosting_with_curves(
        training, [FitRequest("m", replace(BASE_LEARNER, max_iter=2), design)]
    )
    assert ["loss 0" in totals for totals in scans] == [True, False, False] * 2 + [True]
    expected = [point.fit_loss for point in fitted[BASE_LEARNER][1][:3]]
    np.testing.assert_allclose(
        [point.fit_loss for point in curve], expected, rtol=1e-12
    )


def test_counts_use_narrow_integers_and_root_counts_are_collected_once(
    training, design, scans
):
    fit_boosting_with_curves(
        training,
        [FitRequest("m", replace(BASE_LEARNER, max_iter=2, max_depth=2), design)],
    )
    n_bins = Binning(design, training.features).layout.widths.sum()
    collected_bytes = [
        sum(totals[name].nbytes for name in totals.keys() - {"loss 0", "cover 0"})
        for totals in scans
    ]
    assert collected_bytes == [18 * n_bins, 18 * n_bins, 16 * n_bins, 18 * n_bins, 0]


@pytest.mark.parametrize("rows", [None, np.arange(0, 150_000, 3), np.arange(0)])
def test_feature_grouping_preserves_per_feature_histograms(rows):
    rng = np.random.default_rng(0)
    widths = [256, 2, 70_000, 1, 256, 40, 3, 100, 2, 1]
    bins = rng.integers(0, np.array(widths)[:, None], (len(widths), 150_000), np.uint32)
    grad_hess = rng.normal(size=150_000) + 1j * rng.random(150_000)
    selection = slice(None) if rows is None else rows
    gradient, hessian, expected_counts = (
        np.concatenate(
            [
                np.bincount(feature_bins[selection], weights[selection], n)
                for feature_bins, n in zip(bins, widths)
            ]
        )
        for weights in (grad_hess.real, grad_hess.imag, np.ones(150_000))
    )
    sums, *counts = boosting._build_histograms(bins, widths, grad_hess, rows)
    np.testing.assert_allclose(sums, gradient + 1j * hessian, rtol=1e-11)
    np.testing.assert_array_equal(counts, [] if rows is None else [expected_counts])


def test_features_are_grouped_only_when_row_count_justifies_histogram_size():
    widths = [200] * 6 + [3] * 4
    assert len([*boosting._group_features(widths, 200_000)]) == 4
    assert len([*boosting._group_features(widths, 10)]) == len(widths)
