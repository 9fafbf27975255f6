"""Group fits into size-limited batches (waves) that share table scans.

A logistic scan sends every fit's coefficients to the tasks and returns a gradient per fit and a
Hessian block per design. A tree fit keeps a binned copy of its rows. Both costs grow with folds
times candidates, so large searches need several batches. The standard searches need only one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched

from riskframe.models.specs import Logistic
from riskframe.training.dataset import Design, FitRequest
from riskframe.training.logistic import COUPLED_TERMS

# Per-batch limits on coefficients plus Hessian entries (128 MB), and on the number of tree fits.
WAVE_CELLS = 16_000_000
WAVE_TREE_FITS = 18


def _group_by_shared_hessian(
    indices_by_design: Mapping[Design, Sequence[int]],
) -> Iterator[tuple[Sequence[int], int]]:
    """Yield the indices and cell count of each group of logistic fits that share a Hessian.

    A design's fits are split into several groups only if they exceed ``WAVE_CELLS``.
    """
    for design, indices in indices_by_design.items():
        width = len(design.terms) + 1
        hessian_cells = min(width, COUPLED_TERMS) ** 2 + 2 * width
        for group in batched(indices, max(1, (WAVE_CELLS - hessian_cells) // width)):
            yield group, hessian_cells + len(group) * width


def _filled(groups: Iterable[tuple[Sequence[int], int]]) -> list[list[int]]:
    batches, remaining_cells = [], 0
    for group, cells in groups:
        if cells > remaining_cells:
            batches.append([])
            remaining_cells = WAVE_CELLS
        batches[-1] += group
        remaining_cells -= cells
    return batches


def batch_fits(fits: Sequence[FitRequest]) -> Iterator[Sequence[int]]:
    """Yield batches of indices into ``fits``, covering each fit once, one learner type per batch."""
    by_learner_type = defaultdict(lambda: defaultdict(list))
    for index, fit in enumerate(fits):
        by_learner_type[type(fit.learner)][fit.design].append(index)
    for learner_type, indices_by_design in by_learner_type.items():
        if learner_type is Logistic:
            yield from _filled(_group_by_shared_hessian(indices_by_design))
        else:
            indices = sorted(
                index for group in indices_by_design.values() for index in group
            )
            yield from batched(indices, WAVE_TREE_FITS)
