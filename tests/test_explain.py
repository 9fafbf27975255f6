import gc
import weakref
from dataclasses import astuple

import numpy as np
import pytest
from riskframe.functions.batches import deserialize_batches
from riskframe.models.design import DesignMatrix
from riskframe.models.model import FOREST, Model
from riskframe.models.specs import Boosting, Forest, Logistic
from riskframe.models.terms import Term
from riskframe.models.trees import LEAF, Trees
from riskframe.operators.scoring import score, template_predictions
from riskframe.session import create_small_dataframe
from riskframe.sources import model_store, tree_store
from riskframe.training.dataset import FitRequest
from riskframe.training.validation import fit_all
from tests.comparison import materialize_models
from tests.made_up import make_stays, to_spark

KEY = "encounter_id"
LEARNERS = {
    "boosted": Boosting(max_iter=4, learning_rate=0.3, min_samples_leaf=20),
    "forest": Forest(
        n_estimators=4, max_depth=7, min_samples_leaf=40, class_weight="balanced"
    ),
    "linear": Logistic(c=0.2, l1_ratio=0.8),
}


@pytest.fixture(scope="module")
def fitted(training, design):
    requests = [FitRequest(name, learner, design) for name, learner in LEARNERS.items()]
    return fit_all(training, requests)


@pytest.fixture(scope="module")
def models(fitted):
    return materialize_models(fitted)


@pytest.fixture(scope="module")
def new():
    """Return new stays, some with unseen categories and missing values where training had none."""
    stays_pdf = (
        make_stays(40, seed=5)
        .to_pandas()
        .drop_duplicates(KEY)
        .set_index(KEY, drop=False)
    )
    stays_pdf.loc[1, ["icu_type", "hospital_id", "d1_mbp_min"]] = ["unseen", 77, np.nan]
    stays_pdf.loc[2, ["icu_type", "hospital_id", "never_recorded"]] = [
        None,
        np.nan,
        4.0,
    ]
    return stays_pdf.sort_index()


def test_scoring_raises_on_missing_feature_column(spark, models, new):
    with pytest.raises(ValueError, match="icu_type"):
        score(to_spark(spark, new).drop("icu_type"), models, [KEY])


def test_predictions_preserve_template_rows(spark, models, new):
    template_df = create_small_dataframe(
        spark, [(1,), (1,), (2,), (999,)], f"{KEY} long"
    )
    stays_df = to_spark(spark, new)
    predictions = sorted(
        template_predictions(
            template_df, stays_df.union(stays_df), models[:1]
        ).collect()
    )
    assert [(row[1], row[2] is None) for row in predictions] == [
        (1, 0),
        (1, 0),
        (2, 0),
        (999, 1),
    ]


@pytest.mark.parametrize("file_nodes", [10_000, 25], ids=["one file", "several"])
def test_saved_models_load_unchanged(
    spark, fitted, models, tmp_path, monkeypatch, file_nodes
):
    monkeypatch.setattr(tree_store, "NODES_PER_FILE", file_nodes)
    model_store.save_models(spark, fitted, str(tmp_path))
    loaded_models = materialize_models(model_store.load_models(spark, str(tmp_path)))
    for saved, loaded in zip(models, loaded_models, strict=True):
        np.testing.assert_equal(astuple(loaded), astuple(saved))
    with pytest.raises(ValueError, match="unknown"):
        model_store.load_models(spark, str(tmp_path), ["linear", "unknown"])


def make_single_tree_forest(splits, n_rows):
    """Build a single-tree forest from ``splits`` (heap index to term), and a random design matrix."""
    rng, n_terms, covers = np.random.default_rng(0), max(splits.values()) + 1, {1: 1.0}
    for node in sorted(splits):
        left_cover = covers[node] * rng.choice([0.001, 0.4, 0.9, 0.999])
        covers |= {2 * node: left_cover, 2 * node + 1: covers[node] - left_cover}
    nodes = [
        (0, node, splits.get(node, LEAF), *rng.random(2), covers[node])
        for node in covers
    ]
    trees = Trees.from_heaps(*map(np.array, zip(*nodes)))
    term_indices = np.arange(n_terms)
    terms = tuple(
        Term(f"x{i}", f"x{i}", "numeric", None, None, 0.0, 0.0, 1.0)
        for i in term_indices
    )
    matrix = DesignMatrix(
        rng.random((n_terms, n_rows)) ** 4, term_indices, term_indices
    )
    return Model("tree", FOREST, terms, trees=trees), matrix
