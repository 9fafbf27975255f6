from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from riskframe.functions import batches
from riskframe.models import presets
from riskframe.models.specs import Boosting, Forest, ModelSpec
from riskframe.operators import preprocessing, quantiles
from riskframe.operators.sampling import stratified_folds
from riskframe.roles import ICU_ROLES, OBSERVED, PREDICTED
from riskframe.training import dataset
from riskframe.training.dataset import EVERY_ROW, FitRequest, training_set
from riskframe.training.validation import REFIT_FOLD, fit_all, cross_validate
from tests import brute_force
from tests.test_logistic import Objective

TUNED = replace(presets.LASSO, grid={"c": (1e-5, 1e-4, 0.1)}, tune=True)
FOREST = ModelSpec("forest", Forest(n_estimators=15, min_samples_leaf=10))
SPECS = (
    TUNED,
    presets.RIDGE,
    FOREST,
    ModelSpec("boosted", Boosting(max_iter=6, learning_rate=0.3)),
)


def index_scores_by_stay(scores):
    return (
        scores.toArrow().to_pandas().set_index(["model", "encounter_id"]).sort_index()
    )


@pytest.fixture(scope="module")
def validated(training):
    return cross_validate(training, SPECS, folds=3, inner_folds=2)


@settings(deadline=None, database=None)
@given(st.integers(0, 200), st.integers(0, 40), st.integers(2, 6), st.integers(2, 4))
def test_nested_folds_partition_their_rows_evenly(survivors, deaths, outer, inner):
    positions = np.arange(survivors + deaths)
    nested = [(fold.train, inner) for fold in EVERY_ROW.folds(outer)]
    for split, count in [(EVERY_ROW, outer), *nested]:
        tests = np.array(
            [fold.test.holds(positions) for fold in split.folds(count)], int
        )
        trains = np.array(
            [fold.train.holds(positions) for fold in split.folds(count)], int
        )
        assert (tests.sum(axis=0) == split.holds(positions)).all()
        assert (tests + trains == split.holds(positions)).all()
        assert split.rows_before(survivors) == tests[:, :survivors].sum()
        for part in (tests, tests[:, :survivors], tests[:, survivors:]):
            assert np.ptp(part.sum(axis=1)) <= 1


def test_every_row_is_scored_once_in_its_fold(validated, rows):
    folds = dict(stratified_folds(rows, 3).select("encounter_id", "fold").collect())
    scores = index_scores_by_stay(validated.scores)
    assert len(scores) == len(SPECS) * len(folds)
    for spec in SPECS:
        own = scores.loc[spec.name]
        assert own.fold.to_dict() == folds
        assert 0.68 < brute_force.roc_auc(own[OBSERVED], own[PREDICTED]) < 0.9
    assert [model.name for model in validated.models] == [spec.name for spec in SPECS]


def test_search_ranks_candidates_by_their_inner_folds(validated, training):
    assert set(validated.searches) == {
        (TUNED.name, fold) for fold in (REFIT_FOLD, 1, 2, 3)
    }
    best, *empty = validated.searches[TUNED.name, REFIT_FOLD]
    assert [(trial.learner.c, trial.roc_auc) for trial in empty] == [
        (1e-5, 0.5),
        (1e-4, 0.5),
    ]

    folds = EVERY_ROW.folds(2)
    stays = training.unpacked().toArrow().to_pandas()
    designs = training.designs([fold.train for fold in folds], with_bins=False)
    models = fit_all(
        training, [FitRequest("m", best.learner, design) for design in designs.values()]
    )
    held_out = [stays[fold.test.holds(stays["_position"])] for fold in folds]
    aucs = [
        brute_force.roc_auc(test["_label"], brute_force.probability(model, test))
        for model, test in zip(models, held_out)
    ]
    assert best.roc_auc == pytest.approx(np.mean(aucs), abs=1e-3)


def test_winners_equal_those_of_an_independent_search(training):
    spec = replace(
        TUNED, learner=replace(TUNED.learner, tol=1e-5), grid={"c": (0.02, 0.06, 5.0)}
    )
    searches = cross_validate(
        training, [spec], folds=2, inner_folds=2, refit=False
    ).searches
    stays = (
        training.unpacked()
        .toArrow()
        .to_pandas()
        .rename(columns={"_label": "hospital_death"})
    )
    inner = [outer.train.folds(2) for outer in EVERY_ROW.folds(2)]
    designs = training.designs(
        [fold.train for folds in inner for fold in folds], with_bins=False
    )

    def held_out_auc(learner, fold):
        seen, unseen = (
            Objective(
                learner,
                designs[fold.train].terms,
                stays[split.holds(stays["_position"])],
            )
            for split in fold
        )
        return brute_force.roc_auc(
            unseen.labels, (unseen.design @ seen.solution()).round(10)
        )

    for number, folds in enumerate(inner, start=1):
        aucs = {
            c: np.mean([held_out_auc(c, fold) for fold in folds])
            for c in spec.candidates()
        }
        assert searches[spec.name, number][0].learner == max(aucs, key=aucs.get)
        found = {trial.learner: trial.roc_auc for trial in searches[spec.name, number]}
        assert found == pytest.approx(aucs, abs=2e-3)


def test_held_out_rows_do_not_leak_into_their_fold(validated, rows):
    before = index_scores_by_stay(validated.scores).query("fold == 1")
    changed = before.loc["forest"].index[::2].tolist()
    is_changed = col("encounter_id").isin(changed)
    wild = {
        "noise": 1e6,
        "d1_mbp_min": None,
        "icu_type": "new unit",
        "hospital_id": 999,
    }
    altered = rows.withColumns(
        {
            name: when(is_changed, value).otherwise(col(name))
            for name, value in wild.items()
        }
    )
    with training_set(altered.repartition(3)) as training:
        again = cross_validate(training, SPECS, folds=3, inner_folds=2, refit=False)
    others = before.drop(changed, level="encounter_id")[PREDICTED]
    np.testing.assert_allclose(
        index_scores_by_stay(again.scores).loc[others.index, PREDICTED],
        others,
        atol=1e-9,
    )
    assert again.searches[TUNED.name, 1] == validated.searches[TUNED.name, 1]


def test_random_labels_cannot_be_predicted(rows):
    coin = pmod(xxhash64("encounter_id"), lit(2)).cast("int")
    with training_set(rows.withColumn("hospital_death", coin)) as training:
        scores = index_scores_by_stay(
            cross_validate(
                training, [presets.RIDGE, FOREST], folds=3, refit=False
            ).scores
        )
    for _, own in scores.groupby("model"):
        assert brute_force.roc_auc(own[OBSERVED], own[PREDICTED]) == pytest.approx(
            0.5, abs=0.07
        )


def test_large_scale_paths_give_the_same_results(training, monkeypatch):
    specs = [presets.RIDGE, replace(FOREST, grid={"max_depth": (3,)}, tune=True)]
    direct = cross_validate(training, specs, folds=2, inner_folds=2, refit=False)
    monkeypatch.setattr(batches, "COLLECT_BYTES", 0)
    monkeypatch.setattr(batches, "MERGE_FAN_IN", 2)
    merged = cross_validate(training, specs, folds=2, inner_folds=2, refit=False)
    np.testing.assert_allclose(
        index_scores_by_stay(merged.scores),
        index_scores_by_stay(direct.scores),
        atol=1e-7,
    )
    assert merged.searches == direct.searches


@pytest.mark.parametrize(
    "kinds", [("numeric", "text", "code"), ("numeric",), ("text",)]
)
def test_folds_are_counted_in_the_bundles_as_in_the_table(rows, kinds, monkeypatch):
    rows = rows.withColumn("icu_id", expr(f"nullif(encounter_id % 4, 3) + {2**60}"))
    unused = {*ICU_ROLES.features(rows).names} - {
        *ICU_ROLES.features(rows).of_kind(*kinds)
    }
    splits = [
        EVERY_ROW,
        EVERY_ROW.folds(3)[1].train.folds(2)[0].train,
        EVERY_ROW.folds(4)[0].test,
    ]
    with training_set(rows, sorted(unused)) as training:
        subsets = [split.sql for split in splits]
        bins = training.tree_bins
        plain = preprocessing.collect_terms(
            training.unpacked(), training.features, subsets, bins
        )
        monkeypatch.setattr(quantiles, "melt", None)
        designs = training.designs(splits, with_bins=True)
    for design, fitted in zip(designs.values(), plain, strict=True):
        terms, *others = zip(*fitted)
        assert [design.varies, design.edges, design.term_rows] == others
        assert [term[:-2] for term in design.terms] == [term[:-2] for term in terms]
        scalings = (
            np.array([term[-2:] for term in own], float)
            for own in (design.terms, terms)
        )
        np.testing.assert_allclose(*scalings, rtol=1e-12)


def test_only_the_bundles_of_the_training_rows_are_stored(
    rows, local_rows, monkeypatch
):
    stored, store = [], dataset.pin_and_release
    monkeypatch.setattr(
        dataset, "pin_and_release", lambda each: stored.append(each) or store(each)
    )
    with training_set(rows) as training:
        opened = (
            training.unpacked().toArrow().to_pandas().set_index("_key").sort_index()
        )
    assert [frame.schema for frame in stored] == [training.bundles.schema]
    given = local_rows.set_index("encounter_id").sort_index()
    names = training.features.numbers
    np.testing.assert_array_equal(opened[names], given[names])
    assert opened.icu_type.to_dict() == given.icu_type.fillna("missing").to_dict()
