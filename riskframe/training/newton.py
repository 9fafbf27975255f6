"""The coefficient update between scans of a logistic fit. Its cost depends only on model size.

Implements the proximal Newton method (Lee, Sun and Saunders, 2014) for several fits on the same
rows. The fits share one Hessian, and each rescales it to its most recently observed curvature
(Barzilai and Borwein, 1988). The penalised quadratic model is minimised by warm-started ADMM
(Boyd et al., 2011) in the Hessian's eigenbasis. The result becomes the next trial point only if
it achieves at least half the decrease of a proximal gradient step.

The Hessian couples a bounded number of terms; rare categories keep only their diagonal entries.
This approximation affects the steps but not the solution, which depends only on the exact gradient.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ADMM_ITERATIONS = 8
ADMM_ROUNDS = 2
MAX_ADMM_ROUNDS = 32
ADMM_PROGRESS = 0.3
RELAXATION = 1.6
DAMPING = 1e-6
SCALE_RANGE = 30
EASY_STEPS = 8
MAX_REJECTIONS = 30
ROUNDING_TOLERANCE = 1e-13


class HessianFactors(NamedTuple):
    """A factorised Hessian: term means (``centre``), eigenvalues and coupled-term eigenvectors."""

    centre: np.ndarray
    spectrum: np.ndarray
    basis: np.ndarray


class Hessian(NamedTuple):
    """Curvature-weighted sums of 1, each term, its square, and the products of coupled terms."""

    total: float
    sums: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    def factored(self, coupled: np.ndarray) -> HessianFactors | None:
        """Centre the terms to eliminate the intercept, then compute the eigendecomposition.

        Return None if the total curvature is not positive or any sum is non-finite.
        """
        if not (self.total > 0 and all(np.isfinite(moment).all() for moment in self)):
            return None
        centre = self.sums / self.total
        eigenvalues = self.squares / self.total - centre**2
        covariance = self.products / self.total - np.outer(
            centre[coupled], centre[coupled]
        )
        eigenvalues[coupled], eigenvectors = np.linalg.eigh(covariance)
        return HessianFactors(
            centre, np.maximum(eigenvalues, 0) + DAMPING, eigenvectors
        )


class ProximalNewton:
    """Batched solver that minimises ``loss + l1 * |b|_1 + l2 / 2 * |b|_2 ** 2`` for each fit.

    Matrices have one row per fit, and points start with the unpenalised intercept. The caller
    evaluates the loss at ``trial[active]`` and calls :meth:`step` until no fit is ``active``.
    A fit converges when its ``residual`` is within tolerance. The residual is the largest absolute
    component of the minimum-norm subgradient, after dividing each by its term's size. A trial that
    increases the objective or is non-finite is retried with a shorter step; ``MAX_REJECTIONS``
    consecutive rejections raise an error.
    """

    def __init__(
        self,
        intercepts: np.ndarray,
        term_sizes: np.ndarray,
        coupled: np.ndarray,
        l1: np.ndarray,
        l2: np.ndarray,
        max_steps: np.ndarray,
        tolerance: np.ndarray,
    ):
        n_fits = len(intercepts)
        self._sizes = np.append(1, term_sizes)
        penalised = np.arange(len(self._sizes)) > 0
        self._l1 = np.outer(l1, penalised)
        self._l2 = np.outer(l2, penalised)
        self._coupled = coupled + 1
        self._max_steps = max_steps
        self._tolerance = tolerance
        self.active = np.arange(n_fits)
        self.trial = np.outer(intercepts, ~penalised)
        self.best, (self.best_loss, self.residual) = self.trial.copy(), np.full(
            (2, n_fits), np.inf
        )
        self.scans, self._rejections, self._least_steps = np.zeros((3, n_fits), int)
        self._gradient, self._dual = np.zeros((2, *self.trial.shape))
        self._scale = np.ones(n_fits)

    def start_from(self, fit: int, point: np.ndarray) -> None:
        """Warm-start a fit from another fit's solution and require at least one step."""
        self.trial[fit], self._least_steps[fit] = point, 1

    def curvature_mix(self) -> np.ndarray | None:
        """Return the active fits' curvature weights for a new Hessian, or None if none is due.

        Fits that run beyond ``EASY_STEPS`` have nearly separable labels. Their curvature keeps
        changing, so the Hessian is recomputed more often.
        """
        n_scans = self.scans.max()
        return (
            None
            if n_scans % (4 if n_scans < EASY_STEPS else 2)
            else 1 / self._scale[self.active]
        )

    def step(
        self,
        loss: np.ndarray,
        curvature: np.ndarray,
        gradient: np.ndarray,
        factors: HessianFactors | None,
    ) -> None:
        """Accept or reject the evaluated trial points, then propose the next ones."""
        fits, started = self.active, self.scans.any()
        valid = np.isfinite(np.c_[loss, curvature, gradient]).all(axis=1) & (
            curvature > 0
        )
        threshold = (self.best_loss[fits] + self._penalty(self.best[fits])) * (
            1 + ROUNDING_TOLERANCE
        )
        accepted = valid & (loss + self._penalty(self.trial[fits]) <= threshold)
        self._rejections[fits] = np.where(accepted, 0, self._rejections[fits] + 1)
        if (
            not (started or (valid.all() and factors))
            or self._rejections.max() >= MAX_REJECTIONS
        ):
            raise FloatingPointError(
                "A logistic fit finds no finite point that lowers its loss"
            )
        if factors is not None:
            self._centre, self._spectrum = (
                np.r_[0, factors.centre],
                np.r_[1, factors.spectrum],
            )
            self._basis = factors.basis
        if started:
            gradient = np.where(valid[:, None], gradient, self._gradient[fits])
            delta = self.trial[fits] - self.best[fits]
            scale = self._scale[fits]
            secant_product = np.vecdot(gradient - self._gradient[fits], delta)
            delta[:, 0] += np.vecdot(delta, self._centre)
            lower = np.where(accepted, curvature / SCALE_RANGE, 3 * scale)
            upper = np.where(accepted, curvature * SCALE_RANGE, 10 * scale)
            curvature = (secant_product / (self._squared_length(delta) + 1e-300)).clip(
                lower, upper
            )
        else:
            self._dual = (-gradient).clip(-self._l1, self._l1)
        self._scale[fits], improved = curvature, fits[accepted]
        self.best[improved], self.best_loss[improved] = (
            self.trial[improved],
            loss[accepted],
        )
        self._gradient[improved] = gradient[accepted]
        slope = self._gradient[fits] + self._l2[fits] * self.best[fits]
        self.residual[fits] = self._residual(self.best[fits], slope, self._l1[fits])
        unfinished = (self.residual > self._tolerance) | (
            self.scans < self._least_steps
        )
        still_active = (unfinished & (self.scans < self._max_steps))[fits]
        self.scans[fits] += 1
        self.active = fits[still_active]
        self._propose(slope[still_active] - slope[still_active, :1] * self._centre)

    def _penalty(self, points: np.ndarray) -> np.ndarray:
        l1 = self._l1[self.active]
        l2 = self._l2[self.active]
        return (l1 * np.abs(points) + l2 / 2 * points**2).sum(axis=1)

    def _residual(
        self, points: np.ndarray, slope: np.ndarray, l1: np.ndarray
    ) -> np.ndarray:
        subgrad = np.where(
            points == 0, slope - slope.clip(-l1, l1), slope + l1 * np.sign(points)
        )
        return (np.abs(subgrad) / self._sizes).max(axis=1)

    def _rotated(self, vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
        rotated = vectors.copy()
        rotated[:, self._coupled] = vectors.take(self._coupled, axis=1) @ basis
        return rotated

    def _stretched(self, vectors: np.ndarray, eigenvalues: np.ndarray) -> np.ndarray:
        return self._rotated(
            self._rotated(vectors, self._basis) * eigenvalues, self._basis.T
        )

    def _squared_length(self, delta: np.ndarray) -> np.ndarray:
        return np.vecdot(self._rotated(delta, self._basis) ** 2, self._spectrum)

    def _admm(
        self, fits: np.ndarray, slope: np.ndarray, eigvals: np.ndarray
    ) -> np.ndarray:
        """Refine the trial points with one ADMM round; return a mask of unconverged subproblems."""
        l1, start, sparse, dual = (
            x[fits] for x in (self._l1, self.best, self.trial, self._dual)
        )
        # ADMM converges best when its threshold, l1 / rho, is a fraction of a typical coefficient.
        mean_abs = np.abs(start[:, 1:]).sum(axis=1, keepdims=True) / start.shape[1]
        rho = (
            np.minimum(
                3 * l1 / np.where(mean_abs, mean_abs, 0.02), self._scale[fits, None]
            )
            + 1e-30
        )
        relaxation = np.where(l1, RELAXATION, 1)
        inv_eigvals = 1 / (eigvals + rho)
        threshold = l1 / rho
        for _ in range(ADMM_ITERATIONS if l1.any() else 1):
            smooth = start + self._stretched(
                rho * (sparse - start) - slope - dual, inv_eigvals
            )
            shifted = sparse + relaxation * (smooth - sparse) + dual / rho
            shrinkage = shifted.clip(-threshold, threshold)
            sparse = shifted - shrinkage
            dual = rho * shrinkage
        self.trial[fits], self._dual[fits] = sparse, dual
        residual = self._residual(
            sparse, slope + self._stretched(sparse - start, eigvals), l1
        )
        return residual > ADMM_PROGRESS * self.residual[fits]

    def _propose(self, slope: np.ndarray) -> None:
        """Set the next trial points from ``slope``, the centred gradient excluding the L1 term."""
        fits = self.active
        l1 = self._l1[self.active]
        start = self.best[self.active]
        eigvals = self._scale[fits, None] * self._spectrum + self._l2[fits]

        def predict_change(points: np.ndarray, mask: np.ndarray) -> np.ndarray:
            delta = points - start[mask]
            magnitude_change = np.abs(points) - np.abs(start[mask])
            quadratic_term = eigvals[mask] * self._rotated(delta, self._basis) ** 2 / 2
            return (
                slope[mask] * delta + quadratic_term + l1[mask] * magnitude_change
            ).sum(axis=1)

        lipschitz = eigvals.max(axis=1, keepdims=True)
        descent_point = start - slope / lipschitz
        shrinkage = descent_point.clip(-l1 / lipschitz, l1 / lipschitz)
        pending, unconverged, fallback = np.ones((3, len(fits)), bool)
        self.trial[fits], target = (
            start,
            predict_change(descent_point - shrinkage, pending) / 2,
        )
        for n_rounds in range(1, MAX_ADMM_ROUNDS + 1):
            unconverged[pending] = self._admm(
                fits[pending], slope[pending], eigvals[pending]
            )
            fallback[pending] = ~(
                predict_change(self.trial[fits[pending]], pending) <= target[pending]
            )
            if not (
                pending := fallback | (unconverged & (n_rounds < ADMM_ROUNDS))
            ).any():
                break
        self.trial[fits[fallback]] = (descent_point - shrinkage)[fallback]
        self._dual[fits[fallback]] = (lipschitz * shrinkage)[fallback]
        self.trial[fits, 0] -= np.vecdot(self.trial[fits] - start, self._centre)
