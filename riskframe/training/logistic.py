"""Penalised logistic regression that trains any number of folds and candidates in shared scans.

A nested search over the standard grids needs about 1,500 fits. Run sequentially, at about a
hundred scans each, they would read the table 150,000 times. Instead, each scan aggregates the loss
and gradient of every active fit, and Newton steps bring them to convergence in a few dozen scans.
The design matrix is sparse, so scan cost depends on the number of raw columns, not on their
cardinality. Task results grow linearly with the number of terms, apart from one bounded Hessian
block. The task that merges a Hessian's partial sums also computes its eigendecomposition.

On large tables, folds also share per-row work: each row is encoded once and contributes to its
folds' Hessians using their mean curvature. Each fit's loss and gradient remain exact. The penalty
has little effect on the optimum at that size, so a large search first fits one candidate per fold
and class weighting, then warm-starts the others from it. Each fit still runs to its own tolerance.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskframe.functions.batches import PartialSums, sum_arrays, deserialize_batches
from riskframe.models.design import Encoder
from riskframe.models.model import LINEAR, Model
from riskframe.session import use_small_batches
from riskframe.training.dataset import FitRequest, TrainingBatch, Split, TrainingSet
from riskframe.training.newton import HessianFactors, Hessian, ProximalNewton
from riskframe.training.shared_terms import (
    TermMapping,
    partition_splits,
    deduplicate_terms,
)

COUPLED_TERMS = 768
# Minimum rows for folds to share curvature; it varies too much between smaller folds.
SHARING_ROWS = 100_000
# Minimum number of warm-started fits; below this, the initial fits cost more scans than they save.
LEAST_FOLLOWERS = 64
# On large tables, aggregating a Hessian takes about as long as this many gradient-only scans.
HESSIAN_SCANS = 4
# Initial fits converge to this fraction of their tolerance, leaving a margin for other penalties.
WARM_START_TOLERANCE = 0.2


class Solution(NamedTuple):
    """A fitted model with its mean weighted log loss, optimality residual and scan count."""

    model: Model
    loss: float
    residual: float
    scans: int


@dataclass(frozen=True)
class _ScanRequest:
    """Task inputs for evaluating one split. ``points`` has one row per fit, intercept first.

    Only large fits use a ``regrouped`` Hessian, because small, nearly separable fits amplify
    rounding errors.
    """

    split: Split
    encoder: Encoder
    coupled: np.ndarray
    points: np.ndarray
    label_weights: np.ndarray
    curvature_mix: np.ndarray | None
    regrouped: bool = False

    @classmethod
    def joined(cls, requests: Sequence[_ScanRequest], split: Split) -> _ScanRequest:
        """Merge ``requests`` that share an encoder, restricted to a ``split`` they all contain."""
        mix_weights = [request.curvature_mix for request in requests]
        return replace(
            requests[0],
            split=split,
            points=np.vstack([request.points for request in requests]),
            label_weights=np.vstack([request.label_weights for request in requests]),
            curvature_mix=(
                None if mix_weights[0] is None else np.concatenate(mix_weights)
            ),
        )

    def measure(self, rows: TrainingBatch) -> Iterator[tuple[str, np.ndarray]]:
        """Yield per-fit loss, curvature and gradient sums, plus the shared Hessian if requested."""
        for row_indices, design in self.encoder.chunks(
            rows.features, rows.within(self.split)
        ):
            labels = rows.labels[row_indices]
            weights = self.label_weights[:, labels]
            sign = 1.0 - 2 * labels
            neg_margin = (design.times(self.points[:, 1:]) + self.points[:, :1]) * sign
            exp_term = np.exp(-np.minimum(np.abs(neg_margin), 40))
            loss = weights * (np.maximum(neg_margin, 0) + np.log(1 + exp_term))
            weighted_max_prob = weights / (1 + exp_term)
            logit_grad = (
                weighted_max_prob * np.where(neg_margin > 0, 1, exp_term) * sign
            )
            curvature = weighted_max_prob * exp_term / (1 + exp_term)
            totals = [values.sum(axis=1) for values in (loss, curvature, logit_grad)]
            yield "sums", np.column_stack([*totals, design.sums(logit_grad)])
            if self.curvature_mix is not None:
                # Badly misclassified rows have a large gradient but almost no curvature.
                # Inflate their curvature to keep the Newton steps from overshooting.
                curvature = np.where(
                    neg_margin > 0, weights / (4 + np.abs(neg_margin)), curvature
                )
                pooled = self.curvature_mix[None] @ curvature
                moments = (
                    pooled.sum(),
                    design.sums(pooled),
                    design.sums(pooled, squared=True),
                )
                multiply = (
                    design.regrouped_products if self.regrouped else design.products
                )
                products = multiply(pooled[0], self.coupled)
                yield "hessian", np.concatenate([*moments, products], axis=None)

    def unflatten(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split ``flat`` into two per-term vectors and a square matrix over the coupled terms."""
        first, second, matrix = np.split(
            flat, [self.encoder.width, 2 * self.encoder.width]
        )
        return first, second, matrix.reshape(len(self.coupled), len(self.coupled))

    @property
    def result_bytes(self) -> int:
        hessian_size = 0 if self.curvature_mix is None else len(self.coupled) ** 2
        return 8 * (self.points.size + 2 * self.encoder.width + hessian_size)


class _Problem:
    """Solver state for all fits on one design.

    Scans use the terms of ``encoder``, which default to the design's own.
    """

    def __init__(self, training: TrainingSet, fits: Sequence[FitRequest]):
        self.design = design = fits[0].design
        self.rows = sum(design.label_counts)
        self.encoder = Encoder(design.varying_terms, training.features)
        rows_per_term = np.array(design.term_rows)[np.array(design.varies, bool)]
        self.coupled = np.sort(
            np.argsort(-rows_per_term, kind="stable")[:COUPLED_TERMS]
        )
        self.translation = TermMapping.of(design.varying_terms, design.varying_terms)
        self.scanned_coupled = self.coupled
        # The largest residual-to-tolerance ratio across fits, recorded after each scan.
        self.distances: list[float] = []
        learners = [fit.learner for fit in fits]
        self.weights = np.array(
            [learner.label_weights(design.label_counts) for learner in learners]
        )
        weighted_counts = np.maximum(self.weights * design.label_counts, 1e-6)
        reg_strength = np.array([1 / (learner.c * self.rows) for learner in learners])
        l1_ratio = np.array([learner.l1_ratio for learner in learners])
        self.tolerance = np.array([learner.tol for learner in learners])
        self.solver = ProximalNewton(
            intercepts=np.log(weighted_counts[:, 1] / weighted_counts[:, 0]),
            term_sizes=np.sqrt(rows_per_term / self.rows),
            coupled=self.coupled,
            l1=reg_strength * l1_ratio,
            l2=reg_strength * (1 - l1_ratio),
            max_steps=np.array([learner.max_iter for learner in learners]),
            tolerance=self.tolerance,
        )

    def _distinct_trials(self) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate the active fits by trial point and class weights.

        Return one representative fit per group, and the group index of each active fit.
        """
        active, seen = self.solver.active, {}
        trials = np.c_[self.solver.trial[active], self.weights[active]]
        inverse = np.array(
            [seen.setdefault(trial.tobytes(), len(seen)) for trial in trials]
        )
        return active[np.unique(inverse, return_index=True)[1]], inverse

    def probe(self) -> _ScanRequest:
        """Build the next scan request.

        Scans do not depend on the penalty, so duplicate trials are evaluated only once.
        """
        (fits, inverse), mix = self._distinct_trials(), self.solver.curvature_mix()
        points = self.translation.points(self.solver.trial[fits])
        per_fit = (
            points,
            self.weights[fits],
            None if mix is None else np.bincount(inverse, mix),
        )
        is_large = self.rows >= SHARING_ROWS
        return _ScanRequest(
            self.design.split, self.encoder, self.scanned_coupled, *per_fit, is_large
        )

    def step(self, sums: np.ndarray, factors: HessianFactors | None) -> None:
        fits, inverse = self._distinct_trials()
        means = sums.reshape(len(fits), -1)[inverse] / self.rows
        gradient = np.c_[
            means[:, 2], self.translation.sums(means[:, 2:3], means[:, 3:])
        ]
        self.solver.step(means[:, 0], means[:, 1], gradient, factors)
        self.distances.append((self.solver.residual / self.tolerance).max())

    def solution(self, name: str, place: int) -> Solution:
        solver = self.solver
        point = self.solver.best[place]
        coefficients = np.zeros(len(self.design.terms))
        coefficients[np.array(self.design.varies, bool)] = point[1:] + 0.0
        model = Model(name, LINEAR, self.design.terms, float(point[0]), coefficients)
        stats = (
            stat[place].item()
            for stat in (solver.best_loss, solver.residual, solver.scans)
        )
        return Solution(model, *stats)


def _assign_shared_encoders(
    training: TrainingSet, problems: Sequence[_Problem]
) -> None:
    """Share one encoder across large designs with the same features and similar coupled terms."""
    by_features = defaultdict(list)
    for problem in problems:
        if problem.rows >= SHARING_ROWS:
            by_features[
                frozenset(term.raw_feature for term in problem.design.terms)
            ].append(problem)
    for group in by_features.values():
        terms = deduplicate_terms(
            term for problem in group for term in problem.design.varying_terms
        )
        mappings = {
            problem: TermMapping.of(problem.design.varying_terms, terms)
            for problem in group
        }
        required = [
            mapping.places[:, problem.coupled] for problem, mapping in mappings.items()
        ]
        coupled = np.unique(np.hstack(required))
        encoder = Encoder(terms, training.features)
        if len(coupled) <= 1.5 * COUPLED_TERMS:
            for problem, mapping in mappings.items():
                problem.encoder, problem.scanned_coupled = encoder, coupled
                problem.translation = mapping


def _is_near_convergence(problems: Sequence[_Problem]) -> bool:
    """Return whether large fits are expected to converge before a new Hessian would pay off.

    The convergence rate is extrapolated from the last two steps.
    """
    if any(
        problem.rows < SHARING_ROWS or len(problem.distances) < 3
        for problem in problems
    ):
        return False
    earlier, _, current = np.max(
        [problem.distances[-3:] for problem in problems], axis=0
    )
    return (
        current < earlier and current * (current / earlier) ** (HESSIAN_SCANS / 2) <= 1
    )


def _scan(training: TrainingSet, problems: Sequence[_Problem]) -> None:
    """Scan the training data once and advance every active fit by one step."""
    requests, by_encoder = [problem.probe() for problem in problems], defaultdict(dict)
    if _is_near_convergence(problems):
        requests = [replace(request, curvature_mix=None) for request in requests]
    term_mappings = [(problem.translation, problem.coupled) for problem in problems]
    for index, request in enumerate(requests):
        by_encoder[request.encoder][index] = request.split
    subsets = [
        subset
        for splits in by_encoder.values()
        for subset in partition_splits(splits).items()
    ]

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        for rows in map(TrainingBatch.read, deserialize_batches([batch])):
            for indices, split in subsets:
                split_requests = [requests[index] for index in indices]
                offsets = np.cumsum([len(request.points) for request in split_requests])
                for name, array in _ScanRequest.joined(split_requests, split).measure(
                    rows
                ):
                    partials = (
                        np.split(array, offsets[:-1])
                        if name == "sums"
                        else repeat(array)
                    )
                    yield from zip((f"{name} {index}" for index in indices), partials)

    def factorise_hessian(name: str, total: np.ndarray) -> PartialSums:
        kind, index = name.split()
        if kind != "hessian":
            yield name, total
            return
        request, (mapping, coupled) = requests[int(index)], term_mappings[int(index)]
        shared_hessian = Hessian(total[0], *request.unflatten(total[1:]))
        if factors := mapping.hessian(
            shared_hessian, request.coupled, coupled
        ).factored(coupled):
            yield f"factors {index}", np.concatenate(factors, axis=None)

    with_hessian = any(request.curvature_mix is not None for request in requests)
    with use_small_batches(training.bundles.sparkSession):
        totals = sum_arrays(
            training.bundles,
            compute_partial_sums,
            result_bytes=sum(request.result_bytes for request in requests),
            partitions=training.partitions,
            finish=factorise_hessian if with_hessian else None,
        )
    for index, (problem, request) in enumerate(zip(problems, requests)):
        flat = totals.get(f"factors {index}")
        factors = None if flat is None else HessianFactors(*request.unflatten(flat))
        problem.step(totals[f"sums {index}"], factors)


def _group_regularization_paths(fits: Sequence[FitRequest]) -> dict[int, list[int]]:
    """Group the indices of large fits that differ only in penalty, keyed by the median-``c`` fit.

    Return no groups if there are too few fits for warm starts to pay off.
    """
    groups = defaultdict(list)
    for index, (_, learner, design) in sorted(
        enumerate(fits), key=lambda item: item[1].learner.c
    ):
        if sum(design.label_counts) >= SHARING_ROWS:
            groups[design, replace(learner, c=1.0, l1_ratio=0.0)].append(index)
    paths = {path[len(path) // 2]: path for path in groups.values() if len(path) > 1}
    return (
        paths
        if sum(len(path) - 1 for path in paths.values()) >= LEAST_FOLLOWERS
        else {}
    )


def _starts(training: TrainingSet, fits: Sequence[FitRequest]) -> dict[int, np.ndarray]:
    """Compute warm-start points, keyed by fit index.

    Each group from :func:`_group_regularization_paths` starts from the solution of its median
    fit, provided that fit converges.
    """
    paths = _group_regularization_paths(fits)
    warm_starts = {}
    median_fits = [fits[index] for index in paths]
    initial_fits = [
        FitRequest(
            name, replace(learner, tol=WARM_START_TOLERANCE * learner.tol), design
        )
        for name, learner, design in median_fits
    ]
    for index, (model, _, residual, _) in zip(
        paths, _solve_fits(training, initial_fits, {})
    ):
        (_, learner, design), path = fits[index], paths[index]
        if residual <= learner.tol:
            point = np.append(
                model.intercept, model.coefficients[np.array(design.varies, bool)]
            )
            warm_starts |= dict.fromkeys(path, point)
    return warm_starts


def _solve_fits(
    training: TrainingSet,
    fits: Sequence[FitRequest],
    warm_starts: dict[int, np.ndarray],
) -> list[Solution]:
    solutions, by_design = {}, defaultdict(list)
    for index, fit in enumerate(fits):
        by_design[fit.design].append(index)
    problems = [
        _Problem(training, [fits[i] for i in indices]) for indices in by_design.values()
    ]
    for problem, indices in zip(problems, by_design.values()):
        for local_index, index in enumerate(indices):
            if index in warm_starts:
                problem.solver.start_from(local_index, warm_starts[index])
    _assign_shared_encoders(training, problems)
    while active_problems := [
        problem for problem in problems if len(problem.solver.active)
    ]:
        _scan(training, active_problems)
    for problem, indices in zip(problems, by_design.values()):
        for local_index, index in enumerate(indices):
            solutions[index] = problem.solution(fits[index].name, local_index)
    return [solutions[index] for index in range(len(fits))]


def solve_logistic(training: TrainingSet, fits: Sequence[FitRequest]) -> list[Solution]:
    """Fit each model to its ``tol``, logging a warning if it reaches ``max_iter`` first.

    Constant terms and terms eliminated by the penalty get a coefficient of exactly 0.
    """
    solutions = _solve_fits(training, fits, _starts(training, fits))
    for (name, learner, _), solution in zip(fits, solutions):
        if solution.residual > learner.tol:
            message = "%s reached max_iter with an optimality residual of %.2g: %s"
            logging.getLogger(__name__).warning(
                message, name, solution.residual, learner
            )
    return solutions


def fit_logistic(training: TrainingSet, fits: Sequence[FitRequest]) -> list[Model]:
    """Run :func:`solve_logistic` and return only the fitted models."""
    return [solution.model for solution in solve_logistic(training, fits)]
