"""Discretize training rows into the integer bin indices used by both tree learners.

Each *raw* feature is stored as one column of bin indices: a quantile or missing-value bin for
numeric features, and a category index for text and code features. All terms derived from a feature
share that column, so a row takes one byte per feature regardless of the number of terms.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskframe.functions.batches import (
    Batch,
    EncodedBatch,
    get_feature_indices,
    from_bytes,
    coalesce_batches,
    deserialize_batches,
)
from riskframe.models.design import CategoryLookup
from riskframe.roles import NUMERIC, Features
from riskframe.session import cached, pin_and_release
from riskframe.training.dataset import Design, TrainingBatch, TrainingSet

BLOCK_SCHEMA = "fit int, task int, first_position bigint, positions binary, labels binary, bins binary"


@dataclass(frozen=True)
class BinLayout:
    """Mapping from raw feature bins to each term's bins.

    ``widths`` holds the number of raw bins per feature. Each term reads one ``column`` and has one
    ``special`` raw bin: the missing-value bin or the term's own category. An ``ordered`` term remaps
    that bin to ``special_bin`` and leaves the rest unchanged. Any other term is an indicator that
    is 1 for the special bin and 0 otherwise.
    """

    widths: np.ndarray
    column: np.ndarray
    ordered: np.ndarray
    special: np.ndarray
    special_bin: np.ndarray

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.widths.max() - 1)

    @property
    def term_width(self) -> np.ndarray:
        return np.where(self.ordered, self.special, 2)

    def above(
        self,
        bins: np.ndarray,
        term: int,
        bin_idx: int,
        rows: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Return a mask of the ``rows`` whose bin for ``term`` is greater than ``bin_idx``."""
        raw_bins = bins[self.column[term]][rows]
        special = int(self.special[term])
        if not self.ordered[term]:
            return raw_bins == special
        is_above = raw_bins > bin_idx
        return (
            is_above
            if self.special_bin[term] > bin_idx
            else is_above & (raw_bins != special)
        )


class _Intervals(NamedTuple):
    """A numeric feature's index within a batch and its bin edges.

    The last two bins hold values above the highest edge and missing values, respectively.
    """

    line: int
    edges: np.ndarray

    def places(self, batch: Batch | EncodedBatch) -> np.ndarray:
        return batch.mapped(self.line, self._bins)

    def _bins(self, values: np.ndarray) -> np.ndarray:
        return np.where(
            np.isnan(values), len(self.edges) + 1, np.searchsorted(self.edges, values)
        )


class Binning:
    """Maps a design's raw values to bins, and split bins back to term thresholds."""

    def __init__(self, design: Design, features: Features):
        feature_indices = get_feature_indices(features)
        columns = {}
        intervals = {}
        categories = defaultdict(list)
        widths, term_layouts, cuts = {}, [], []
        for term, edges in zip(design.terms, design.edges):
            name, is_ordered = term.raw_feature, term.kind == NUMERIC
            thresholds, special_bin = np.array([0.5]), 1
            if features.kinds[name] == NUMERIC:
                intervals[name] = _Intervals(
                    feature_indices[name], inner_edges := np.array(edges[:-1])
                )
                if is_ordered:
                    thresholds = inner_edges
                    special_bin = np.searchsorted(inner_edges, term.fill)
                thresholds, widths[name] = (thresholds - term.center) / term.scale, len(
                    inner_edges
                ) + 2
            else:
                categories[name].append(term)
                widths[name] = len(categories[name])
            column = columns.setdefault(name, len(columns))
            term_layouts.append((column, is_ordered, widths[name] - 1, special_bin))
            cuts.append(np.append(thresholds, np.inf))
        self._sources = [
            intervals.get(name)
            or CategoryLookup(categories[name], feature_indices[name])
            for name in columns
        ]
        self.layout = BinLayout(
            np.array([*widths.values()]), *map(np.array, zip(*term_layouts))
        )
        self._cuts = np.concatenate(cuts)

    def bins(self, batch: Batch | EncodedBatch) -> np.ndarray:
        """Return raw bins of shape ``(features, rows)`` for rows from the design's own split."""
        return np.array(
            [source.places(batch) for source in self._sources], self.layout.dtype
        )

    def thresholds(self, terms: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the split thresholds, as term values, that separate ``bins`` from higher bins."""
        widths = self.layout.term_width
        return self._cuts[(np.cumsum(widths) - widths)[terms] + bins]


class Block(NamedTuple):
    """Binned rows for one fit, serialized as a single ``BLOCK_SCHEMA`` row."""

    positions: np.ndarray
    labels: np.ndarray
    bins: np.ndarray

    @classmethod
    def read(
        cls, table: pa.Table | pa.RecordBatch, rows: Sequence[int], layout: BinLayout
    ) -> Block:
        """Deserialize the given table rows and concatenate them into one block."""

        def read_chunks(name: str, dtype: type) -> list[np.ndarray]:
            return [from_bytes(table[name][row], dtype) for row in rows]

        bins = [
            chunk.reshape(len(layout.widths), -1)
            for chunk in read_chunks("bins", layout.dtype)
        ]
        columns = (
            read_chunks("positions", np.int64),
            read_chunks("labels", np.int8),
            bins,
        )
        return cls(*(np.concatenate(column, axis=-1) for column in columns))

    def take(self, rows: np.ndarray) -> Block:
        return Block(*(column.take(rows, axis=-1) for column in self))

    def to_row(self, fit_id: int, task_id: int) -> pa.RecordBatch:
        keys = {
            "fit": pa.array([fit_id], pa.int32()),
            "task": pa.array([task_id], pa.int32()),
        }
        data = {name: [column.tobytes()] for name, column in self._asdict().items()}
        return pa.record_batch({**keys, "first_position": self.positions[:1], **data})


def iter_blocks(
    batches: Iterable[pa.RecordBatch], layouts: dict[int, BinLayout]
) -> Iterator[tuple[int, Block]]:
    """Yield ``(fit_id, block)`` for the fits in ``layouts``, coalescing small batches first."""
    for table in coalesce_batches(batches):
        fit_ids = table["fit"].to_numpy()
        for fit_id in sorted(layouts.keys() & set(fit_ids.tolist())):
            yield fit_id, Block.read(
                table, np.flatnonzero(fit_ids == fit_id), layouts[fit_id]
            )


@contextmanager
def binned_blocks(
    training: TrainingSet,
    designs: Sequence[Design],
    binnings: Sequence[Binning],
    num_tasks: int | None = None,
) -> Iterator[DataFrame]:
    """Bin each design's rows and yield them as a cached DataFrame of blocks.

    The result has ``num_tasks`` partitions (default: ``training.partitions``). Blocks are
    co-located by fit, so each task processes many rows from few fits and emits few histograms.
    """
    splits = [design.split for design in designs]
    num_partitions = training.partitions
    num_tasks = num_tasks or num_partitions

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch in map(TrainingBatch.read, deserialize_batches(batches)):
            for fit_id, (split, binning) in enumerate(zip(splits, binnings)):
                indices = batch.within(split)
                if len(indices):
                    bins = binning.bins(batch.features.take(indices))
                    block = Block(
                        batch.positions[indices],
                        batch.labels[indices].astype(np.int8),
                        bins,
                    )
                    task_id = (
                        (fit_id * num_partitions + partition_id)
                        * num_tasks
                        // (len(splits) * num_partitions)
                    )
                    yield block.to_row(fit_id, task_id)

    blocks = training.bundles.mapInArrow(to_blocks, BLOCK_SCHEMA)
    if len(designs) > 1 or num_tasks != num_partitions:
        blocks = blocks.repartitionById(num_tasks, "task")
        blocks = blocks.sortWithinPartitions("fit", "first_position")
    with cached(pin_and_release(blocks)) as blocks:
        yield blocks
