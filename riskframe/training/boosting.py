"""Histogram-based gradient boosting with weighted log loss.

Trees are grown sequentially, with one scan per level shared by all folds: tasks sum the current
gradients per bin, and splits are chosen from the totals. Per-row log-odds are recomputed from the
single checkpoint of the bins and cached every few trees, so scans only traverse recent trees.
With more than a few tasks, histograms are reduced on the executors, so the data collected to the
driver does not grow with the row count. Within a task, two or more features are aggregated at once
using a joint histogram over their bins.

MLlib's booster is not used because it applies no shrinkage to its first tree, takes plain gradient
steps and has no patience setting for early stopping.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskframe.functions.batches import PartialSums, from_bytes, sum_arrays
from riskframe.models.model import BOOSTED, Model, sigmoid
from riskframe.models.trees import LEAF, Trees
from riskframe.session import cached, use_small_batches
from riskframe.training.binning import BinLayout, Binning, Block, binned_blocks
from riskframe.training.dataset import FitRequest, Split, TrainingSet
from riskframe.training.gini import uniform

HOLDOUT_PERIOD = 10
EARLY_STOPPING_ROUNDS = 10
MIN_IMPROVEMENT = 1e-7
MIN_HESSIAN = 1e-3
REFRESH_TREES = 16
# Minimum rows per task, since a task's histograms are the same size regardless of its row count.
HISTOGRAM_ROWS = 32_768
COLLECTED_PARTS_PER_FIT = 2
# Rows per chunk, sized so that cell indices stay in the CPU cache during accumulation.
SWEEP_ROWS = 16_384
# Limits for grouping features into a joint histogram: maximum cells and minimum rows per cell.
MAX_JOINT_CELLS = 1 << 16
ROWS_PER_JOINT_CELL = 2

_GRADIENT, _CURVATURE, _ROWS = range(3)


class LearningCurvePoint(NamedTuple):
    """Weighted mean training and holdout log loss after ``round_no`` trees."""

    round_no: int
    n_fit: int
    n_holdout: int
    fit_loss: float
    holdout_loss: float | None


@dataclass(frozen=True)
class _Holdout:
    """Stratified holdout of one random row per ten consecutive rows; empty if ``seed`` is None."""

    split: Split
    label_counts: tuple[int, int]
    seed: int | None

    def _chosen(self, labels: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return (uniform(self.seed, labels, buckets) * HOLDOUT_PERIOD).astype(int)

    def holds(self, block: Block) -> np.ndarray:
        if self.seed is None:
            return np.zeros(len(block.labels), bool)
        ranks = self.split.ranks(block.positions) - np.where(
            block.labels, self.label_counts[0], 0
        )
        buckets, offsets = np.divmod(ranks, HOLDOUT_PERIOD)
        return offsets == self._chosen(block.labels, buckets)

    @property
    def counts(self) -> np.ndarray:
        """Number of holdout rows per label (survivors, deaths)."""
        if self.seed is None:
            return np.zeros(2, int)
        full_buckets, remainders = np.divmod(self.label_counts, HOLDOUT_PERIOD)
        return full_buckets + (self._chosen(np.arange(2), full_buckets) < remainders)


@dataclass
class _Tree:
    """A complete binary tree: each level lists its nodes' ``(term, bin)``, left to right.

    An unsplit node has the term ``LEAF`` and routes all of its rows to the left child.
    """

    levels: list[list[tuple[int, int]]] = field(default_factory=list)
    # The smaller node of each frontier sibling pair; the other's histogram is found by subtracting
    # this one from the parent's.
    measured: Sequence[int] = (0,)
    values: np.ndarray | None = None

    def route(self, bins: np.ndarray, layout: BinLayout) -> np.ndarray:
        """Return the index of the node each row reaches after the last level of splits."""
        nodes = np.zeros(bins.shape[1], np.min_scalar_type(1 << len(self.levels)))
        for level in self.levels:
            goes_right = np.zeros(len(nodes), bool)
            for node, (term, bin_idx) in enumerate(level):
                if term != LEAF:
                    goes_right |= (nodes == node) & layout.above(bins, term, bin_idx)
            nodes = nodes + nodes + goes_right
        return nodes


def _group_features(widths: Sequence[int], rows: int) -> Iterator[dict[int, int]]:
    """Yield ``{feature: width}`` groups, greedily packed with the widest features that fit."""
    remaining = sorted(range(len(widths)), key=widths.__getitem__)
    while remaining:
        group = {}
        capacity = min(MAX_JOINT_CELLS, rows // ROWS_PER_JOINT_CELL)
        num_eligible = len(remaining)
        while num_eligible:
            feature = remaining.pop(num_eligible - 1)
            group[feature], capacity = widths[feature], capacity // widths[feature]
            num_eligible = bisect_right(remaining, capacity, key=widths.__getitem__)
        yield group


def _joint_cell_indices(
    bins: np.ndarray, rows: np.ndarray | None, group: dict[int, int]
) -> np.ndarray:
    """Encode the group's bins as a mixed-radix cell index for each of ``rows`` (all if None)."""
    first, *others = (
        bins[f] if rows is None else bins[f].take(rows, mode="wrap") for f in group
    )
    cells = first.astype(np.min_scalar_type(math.prod(group.values()) - 1))
    for feature_bins, width in zip(others, [*group.values()][1:]):
        cells *= width
        cells += feature_bins
    return cells


def _marginal_histograms(
    joint_hist: np.ndarray, group: dict[int, int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each feature's marginal of a joint histogram indexed by :func:`_joint_cell_indices`."""
    for feature, width in group.items():
        table = joint_hist.reshape(width, -1)
        yield feature, table.sum(axis=1)
        joint_hist = table.sum(axis=0)


def _build_histograms(
    bins: np.ndarray,
    widths: Sequence[int],
    grad_hess: np.ndarray,
    rows: np.ndarray | None,
) -> list[np.ndarray]:
    """Sum ``grad_hess`` per feature bin. If given ``rows``, use only those and also count them."""
    stats = (
        [grad_hess]
        if rows is None
        else [grad_hess.take(rows), np.broadcast_to(1, len(rows))]
    )
    num_rows = len(stats[0])
    histograms = [{} for _ in stats]
    for group in _group_features(widths, num_rows):
        cells = _joint_cell_indices(bins, rows, group)
        joint_hists = [
            np.zeros(math.prod(group.values()), stat.dtype) for stat in stats
        ]
        for start in range(0, num_rows, SWEEP_ROWS):
            chunk = slice(start, start + SWEEP_ROWS)
            indices = cells[chunk].astype(np.intp)
            for joint_hist, stat in zip(joint_hists, stats):
                np.add.at(joint_hist, indices, stat[chunk])
        for by_feature, joint_hist in zip(histograms, joint_hists):
            by_feature.update(_marginal_histograms(joint_hist, group))
    return [
        np.concatenate([by_feature[feature] for feature in sorted(by_feature)])
        for by_feature in histograms
    ]


@dataclass(frozen=True)
class _ScanRequest:
    """State sent to tasks to scan one fit. Stored log-odds exclude the ``recent`` trees."""

    layout: BinLayout
    holdout: _Holdout
    label_weights: np.ndarray
    intercept: float
    recent: Sequence[_Tree]
    newest: _Tree | None
    growing: _Tree | None

    def read(
        self, batch: pa.RecordBatch | pa.Table, rows: Sequence[int]
    ) -> tuple[Block, np.ndarray]:
        """Return the given table rows as one block, with its log-odds after all finished trees."""
        block = Block.read(batch, rows, self.layout)
        stored = np.concatenate(
            [from_bytes(batch["log_odds"][row], float) for row in rows]
        )
        log_odds = stored if len(stored) else np.full(len(block.labels), self.intercept)
        for tree in self.recent:
            log_odds += tree.values.take(tree.route(block.bins, self.layout))
        return block, log_odds

    def measure(
        self, block: Block, log_odds: np.ndarray
    ) -> Iterator[tuple[str, np.ndarray]]:
        """Yield the next level's histograms and, between trees, losses and the latest leaf cover."""
        holdout_mask = self.holdout.holds(block)
        weights = self.label_weights[block.labels]
        if not (self.growing and self.growing.levels):
            if self.newest:
                leaves = self.newest.route(block.bins, self.layout)
                yield "cover", np.bincount(
                    leaves, weights * ~holdout_mask, len(self.newest.values)
                )
            loss = np.logaddexp(0, np.where(block.labels, -log_odds, log_odds))
            yield "loss", np.bincount(holdout_mask, weights * loss, 2)
        if self.growing:
            prob = sigmoid(log_odds)
            # Pack the gradient and Hessian into a complex number to sum both in a single pass.
            grad_hess = weights * (prob - block.labels) + 1j * (
                weights * prob * (1 - prob)
            )
            yield from self._histograms(block.bins, ~holdout_mask, grad_hess)

    def _histograms(
        self, bins: np.ndarray, train_mask: np.ndarray, grad_hess: np.ndarray
    ) -> PartialSums:
        """Yield sums by statistic, node and bin for the growing tree's ``measured`` nodes.

        Every root has the same rows, so root row counts are only computed for the first tree.
        """
        needs_counts = bool(self.growing.levels) or not self.newest
        nodes = self.growing.route(bins, self.layout)
        widths = self.layout.widths.tolist()
        if needs_counts:
            node_rows = (
                np.flatnonzero((nodes == node) & train_mask)
                for node in self.growing.measured
            )
            by_node = [
                _build_histograms(bins, widths, grad_hess, rows) for rows in node_rows
            ]
            sums, counts = map(np.array, zip(*by_node))
        else:
            sums = np.array(
                _build_histograms(bins, widths, grad_hess * train_mask, None)
            )
        yield "histograms", np.array([sums.real, sums.imag])
        if needs_counts:
            yield "counts", counts.astype(
                np.min_scalar_type(sum(self.holdout.label_counts))
            )

    @property
    def result_bytes(self) -> int:
        num_nodes = len(self.growing.measured) if self.growing else 1
        return 24 * num_nodes * int(self.layout.widths.sum())


class _SplitCandidates:
    """All candidate splits of a design, each a bin range plus or minus one special bin."""

    def __init__(self, layout: BinLayout):
        counts = layout.term_width - 1
        self.term = np.repeat(np.arange(len(counts)), counts)
        self.bin = np.arange(counts.sum()) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        column = layout.column[self.term]
        is_ordered = layout.ordered[self.term]
        self._start = (np.cumsum(layout.widths) - layout.widths)[column]
        self._stop = self._start + np.where(
            is_ordered, self.bin + 1, layout.widths[column]
        )
        self._special = self._start + layout.special[self.term]
        self._sign = np.where(is_ordered, layout.special_bin[self.term] <= self.bin, -1)

    def __getitem__(self, place: int) -> tuple[int, int]:
        return int(self.term[place]), int(self.bin[place])

    def left_sums(self, histogram: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumulative_sum(histogram, axis=1, include_initial=True)
        range_sums = prefix_sums.take(self._stop, axis=1) - prefix_sums.take(
            self._start, axis=1
        )
        return range_sums + self._sign * histogram.take(self._special, axis=1)


class _Booster:
    """Driver-side training state for one fit, updated after each scan."""

    def __init__(self, training: TrainingSet, fit: FitRequest):
        self.fit, self.learner = fit, fit.learner
        design = fit.design
        self.binning = Binning(design, training.features)
        self._layout = self.binning.layout
        self._cuts = _SplitCandidates(self._layout)
        early_stopping = sum(design.label_counts) > self.learner.early_stopping_rows
        seed = self.learner.random_state if early_stopping else None
        self._holdout = _Holdout(design.split, design.label_counts, seed)
        self._counts = np.array(
            [design.label_counts - self._holdout.counts, self._holdout.counts]
        )
        self._weights = np.array(self.learner.label_weights(design.label_counts))
        negative_weight, positive_weight = np.maximum(
            self._counts[0] * self._weights, 1e-6
        )
        self._intercept = float(np.log(positive_weight / negative_weight))
        self._finished: list[_Tree] = []
        self.recent: list[_Tree] = []
        self._growing: _Tree | None = _Tree()
        self._parents: list[np.ndarray] = []
        self._root_counts: np.ndarray | None = None
        self._covers: list[np.ndarray] = []
        self.curve: list[LearningCurvePoint] = []
        self.done = False

    def probe(self) -> _ScanRequest:
        trees = (
            self.recent,
            self._finished[-1] if self._finished else None,
            self._growing,
        )
        return _ScanRequest(
            self._layout, self._holdout, self._weights, self._intercept, *trees
        )

    def refresh(self) -> _ScanRequest:
        """Clear ``recent`` and return a scan request that applies all finished trees."""
        self.recent = []
        return replace(self.probe(), recent=[*self._finished])

    def advance(
        self,
        loss: np.ndarray,
        cover: np.ndarray,
        sums: np.ndarray,
        counts: np.ndarray | None,
    ) -> None:
        """Record the loss of the finished trees, then add a level to the growing tree."""
        if len(self.curve) == len(self._finished):
            self._record(loss, cover)
        self.done = not self._growing or self._has_stalled()
        if self.done:
            return
        tree = self._growing
        if self._root_counts is None:
            self._root_counts = counts
        histograms = np.append(sums, counts if tree.levels else self._root_counts)
        node_hists = list(
            histograms.reshape(3, -1, self._layout.widths.sum()).swapaxes(0, 1)
        )
        if tree.levels:
            measured_nodes = zip(tree.measured, node_hists, self._parents)
            sibling_pairs = (
                (parent - child, child) if node % 2 else (child, parent - child)
                for node, child, parent in measured_nodes
            )
            node_hists = [hist for pair in sibling_pairs for hist in pair]
        self._add_level(tree, node_hists)
        self._parents = node_hists
        if len(tree.levels) == self.learner.max_depth:
            self._finished.append(tree)
            self.recent.append(tree)
            self._growing = (
                _Tree() if len(self._finished) < self.learner.max_iter else None
            )

    def _record(self, loss: np.ndarray, cover: np.ndarray | None) -> None:
        (n_fit, n_holdout), weight_sums = (
            self._counts.sum(axis=1).tolist(),
            self._counts @ self._weights,
        )
        holdout_loss = float(loss[1] / weight_sums[1]) if n_holdout else None
        fit_loss = float(loss[0] / weight_sums[0])
        self.curve.append(
            LearningCurvePoint(
                len(self.curve), n_fit, n_holdout, fit_loss, holdout_loss
            )
        )
        if self._finished:
            self._covers.append(cover)

    def _has_stalled(self) -> bool:
        baseline_loss, *recent_losses = (
            point.holdout_loss for point in self.curve[-EARLY_STOPPING_ROUNDS - 1 :]
        )
        if baseline_loss is None or len(recent_losses) < EARLY_STOPPING_ROUNDS:
            return False
        return not any(loss < baseline_loss - MIN_IMPROVEMENT for loss in recent_losses)

    def _newton_step(self, sums: np.ndarray) -> np.ndarray:
        regularized_hessian = (
            np.maximum(sums[_CURVATURE], MIN_HESSIAN) + self.learner.l2_regularization
        )
        return -sums[_GRADIENT] / regularized_hessian

    def _add_level(self, tree: _Tree, histograms: Sequence[np.ndarray]) -> None:
        level, child_sums = [], []
        for histogram in histograms:
            totals = histogram[:, : self._layout.widths[0]].sum(axis=1, keepdims=True)
            # The last candidate is "no split", which is selected unless a split has higher gain.
            left = np.hstack([self._cuts.left_sums(histogram), totals])
            right = totals - left
            gain = -sum(
                side[_GRADIENT] * self._newton_step(side) for side in (left, right)
            )
            min_child = np.minimum(left, right)
            has_min_samples = min_child[_ROWS] >= self.learner.min_samples_leaf
            gain = np.where(
                has_min_samples & (min_child[_CURVATURE] >= MIN_HESSIAN),
                gain - gain[-1],
                0,
            )
            # Break near-ties by taking the first split, so rounding error cannot affect the choice.
            best = (
                np.argmax(gain >= gain.max() * (1 - 1e-9)) if gain.max() > 1e-9 else -1
            )
            level.append((LEAF, 0) if best < 0 else self._cuts[best])
            child_sums += [left[:, best], right[:, best]]
        sums = np.column_stack(child_sums)
        tree.levels.append(level)
        tree.measured = (
            2 * np.arange(len(level)) + sums[_ROWS].reshape(-1, 2).argmin(1)
        ).tolist()
        tree.values = self.learner.learning_rate * self._newton_step(sums)

    def _nodes(
        self, number: int, depth: int = 0, place: int = 0, node_id: int = 1
    ) -> Iterator[tuple]:
        """Yield a finished tree's nodes with binary heap numbering, skipping pass-through nodes."""
        tree = self._finished[number]
        num_leaves = 1 << (self.learner.max_depth - depth)
        cover = self._covers[number][
            place * num_leaves : (place + 1) * num_leaves
        ].sum()
        if depth == self.learner.max_depth:
            yield number, node_id, LEAF, 0, tree.values[place], cover
            return
        term, bin_idx = tree.levels[depth][place]
        if term == LEAF:
            yield from self._nodes(number, depth + 1, 2 * place, node_id)
            return
        yield number, node_id, term, bin_idx, 0.0, cover
        for side in (0, 1):
            yield from self._nodes(
                number, depth + 1, 2 * place + side, 2 * node_id + side
            )

    def model(self) -> Model:
        nodes = (
            node
            for tree_idx in range(len(self._finished))
            for node in self._nodes(tree_idx)
        )
        tree, node, term, bin_idx, value, cover = map(np.array, zip(*nodes))
        threshold = self.binning.thresholds(term, bin_idx)
        trees = Trees.from_heaps(tree, node, term, threshold, value, cover)
        return Model(
            self.fit.name, BOOSTED, self.fit.design.terms, self._intercept, trees=trees
        )


def _scan(
    blocks: DataFrame, partitions: int, most_parts: int, boosters: dict[int, _Booster]
) -> None:
    requests = {fit_id: booster.probe() for fit_id, booster in boosters.items()}

    def compute_partial_sums(batch: pa.Table) -> Iterator[tuple[str, np.ndarray]]:
        fit_ids = batch["fit"].to_numpy()
        for fit_id in requests.keys() & set(fit_ids.tolist()):
            request = requests[fit_id]
            for name, array in request.measure(
                *request.read(batch, np.flatnonzero(fit_ids == fit_id))
            ):
                yield f"{name} {fit_id}", array

    fits_per_task = min(len(requests), 2 + len(requests) // partitions)
    result_bytes = fits_per_task * max(
        request.result_bytes for request in requests.values()
    )
    limits = {
        "result_bytes": result_bytes,
        "partitions": partitions,
        "most_parts": most_parts,
    }
    with use_small_batches(blocks.sparkSession):
        totals = sum_arrays(blocks, compute_partial_sums, **limits, gather=True)
    stat_names = ("loss", "cover", "histograms", "counts")
    for fit_id, booster in boosters.items():
        booster.advance(*(totals.get(f"{name} {fit_id}") for name in stat_names))


def _with_log_odds(blocks: DataFrame, boosters: dict[int, _Booster]) -> DataFrame:
    """Filter ``blocks`` to the given fits and compute their log-odds from all finished trees.

    The input's ``log_odds`` values must be empty.
    """
    requests = {fit_id: booster.refresh() for fit_id, booster in boosters.items()}

    def update_log_odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_fit_ids = enumerate(batch["fit"].to_pylist())
            log_odds = pa.array(
                [
                    requests[fit_id].read(batch, [row])[1].tobytes()
                    for row, fit_id in row_fit_ids
                ]
            )
            yield batch.drop_columns("log_odds").append_column("log_odds", log_odds)

    return blocks.filter(col("fit").isin(*requests)).mapInArrow(
        update_log_odds, blocks.schema
    )


def fit_boosting_with_curves(
    training: TrainingSet, fits: Sequence[FitRequest]
) -> list[tuple[Model, list[LearningCurvePoint]]]:
    """Fit the requested models and return each with its learning curve.

    A fit with a holdout set stops early once its holdout loss has not improved for
    ``EARLY_STOPPING_ROUNDS`` consecutive trees.
    """
    boosters = [_Booster(training, fit) for fit in fits]
    binnings = [booster.binning for booster in boosters]
    num_rows = sum(sum(fit.design.label_counts) for fit in fits)
    num_tasks = min(training.partitions, math.ceil(num_rows / HISTOGRAM_ROWS))
    with ExitStack() as cache_stack:
        blocks = cache_stack.enter_context(
            binned_blocks(training, [fit.design for fit in fits], binnings, num_tasks)
        )
        blocks = base_blocks = blocks.withColumn("log_odds", lit(b""))
        while active := {
            fit_id: booster
            for fit_id, booster in enumerate(boosters)
            if not booster.done
        }:
            if any(len(booster.recent) >= REFRESH_TREES for booster in active.values()):
                cache_stack.close()
                blocks = cache_stack.enter_context(
                    cached(_with_log_odds(base_blocks, active))
                )
            _scan(blocks, num_tasks, COLLECTED_PARTS_PER_FIT * len(fits), active)
    return [(booster.model(), booster.curve) for booster in boosters]


def fit_boosting(training: TrainingSet, fits: Sequence[FitRequest]) -> list[Model]:
    """Run :func:`fit_boosting_with_curves` and return only the models."""
    return [model for model, _ in fit_boosting_with_curves(training, fits)]
