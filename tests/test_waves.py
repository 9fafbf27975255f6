import weakref
from dataclasses import replace

import pytest

from riskframe.models import presets
from riskframe.models.specs import Boosting, Forest, Logistic, ModelSpec
from riskframe.training import logistic, validation, waves
from riskframe.training.dataset import EVERY_ROW, Design, FitRequest
from riskframe.training.validation import cross_validate


def make_nested_search_fits(n_terms):
    """Build fits for the 84 preset candidates on 18 stub designs with only a realistic term count."""
    designs = [Design(EVERY_ROW, (1, 1), *[(None,) * n_terms] * 4) for _ in range(18)]
    specs = (presets.RIDGE, presets.LASSO, presets.ELASTIC_NET)
    learners = [learner for spec in specs for learner in spec.candidates()]
    return [
        FitRequest("m", learner, design) for learner in learners for design in designs
    ]


@pytest.mark.parametrize(("width", "count"), [(900, 1), (20_000, 3), (200_000, 36)])
def test_batches_stay_within_cell_limit_at_any_width(width, count):
    fits = make_nested_search_fits(width)
    batches = list(waves.batch_fits(fits))
    assert len(batches) == count
    assert sorted(index for batch in batches for index in batch) == list(
        range(len(fits))
    )
    for batch in batches:
        hessian_cells = (
            len({fits[index].design for index in batch}) * logistic.COUPLED_TERMS**2
        )
        assert len(batch) * width + hessian_cells <= waves.WAVE_CELLS


def test_batches_group_by_learner_type_and_limit_tree_fits():
    design = make_nested_search_fits(10)[0].design
    fits = [
        FitRequest("m", learner, design)
        for learner in (Forest(), Logistic(), Boosting()) * 40
    ]
    learner_types = [
        [type(fits[index].learner) for index in batch]
        for batch in waves.batch_fits(fits)
    ]
    forest_batches, boosting_batches = (
        [[learner_type] * size for size in (18, 18, 4)]
        for learner_type in (Forest, Boosting)
    )
    assert learner_types == [*forest_batches, [Logistic] * 40, *boosting_batches]
    assert list(waves.batch_fits([])) == []


def test_batched_search_preserves_ranking_and_releases_models(
    training, design, monkeypatch
):
    lasso = ModelSpec(
        "lasso", Logistic(l1_ratio=1.0), grid={"c": (0.003, 0.1)}, tune=True
    )
    stumps = ModelSpec(
        "stumps", Boosting(max_iter=2), grid={"max_depth": (1, 2)}, tune=True
    )
    baseline_result = cross_validate(
        training, [lasso, stumps], folds=None, inner_folds=2
    )
    original_held_out_aucs = validation._held_out_aucs
    live_models = weakref.WeakSet()
    batch_sizes = []

    def spy_held_out_aucs(training, models, test_splits):
        assert not live_models
        live_models.update(models)
        batch_sizes.append(len(models))
        return original_held_out_aucs(training, models, test_splits)

    monkeypatch.setattr(validation, "_held_out_aucs", spy_held_out_aucs)
    monkeypatch.setattr(waves, "WAVE_CELLS", (len(design.terms) + 4) ** 2)
    monkeypatch.setattr(waves, "WAVE_TREE_FITS", 3)
    batched_result = cross_validate(
        training, [lasso, stumps], folds=None, inner_folds=2
    )
    assert batch_sizes == [2, 2, 3, 1]
    assert batched_result.searches == baseline_result.searches
