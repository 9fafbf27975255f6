"""Two-phase random forest training based on PLANET (Panda et al., 2009).

All folds are trained together in both phases.

1. While a node has more than ``task_rows`` rows, each task builds partial histograms, which are
   shuffled by node to find the best split. This grows the top levels of each tree.
2. The rows of the remaining, size-bounded nodes are shuffled to tasks that grow their subtrees
   locally. Nodes from different trees with largely overlapping rows share a task, which receives
   each row only once.

Nearly all nodes of a deep tree are grown in the second phase, which needs one shuffle. Using only
distributed histograms, as MLlib does, needs a scan for every few thousand nodes. Trees are grown
in groups to bound the size of the partial forests and of that shuffle. A group's shuffle files are
released before the next group starts, so disk usage does not scale with the number of trees.
Executors write the nodes to storage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.batches import from_bytes, group_by_key
from riskframe.models.model import FOREST, Model
from riskframe.models.trees import LEAF
from riskframe.session import (
    new_shared_path,
    pin_and_release,
    release_shuffles,
    use_small_batches,
    write_and_release,
)
from riskframe.sources.tree_store import (
    MAX_NODES,
    NODE_TYPE,
    NODES_PER_ROW,
    repartition_by_tree,
    locate_trees,
)
from riskframe.training.binning import (
    BLOCK_SCHEMA,
    Binning,
    Block,
    binned_blocks,
    iter_blocks,
)
from riskframe.training.dataset import FitRequest, TrainingSet
from riskframe.training.gini import (
    CELL_DTYPE,
    MOST_ROWS,
    NODE_DTYPE,
    COUNT_FIELDS,
    BinReader,
    NodeMembers,
    Splitter,
    uniform,
)

# A node goes to a single task once it has at most a quarter of the rows, and at most this many.
ROWS_PER_TASK = 250_000
# Per-task limits, as multiples of ``task_rows``: distinct rows, and total rows across all nodes.
TASK_SIZE_FACTOR = 3
TASK_WORK_FACTOR = 100
SAMPLED_ROWS_PER_TASK = 1_024
# Upper bound on trees * rows for one group of trees.
TREE_ROWS_AT_ONCE = 64_000_000
MEMBERS_PER_BATCH = 100_000
ROUTING_CELLS = 32_000_000

_NODES_SCHEMA = "fit bigint, tree bigint, nodes binary"


@dataclass(frozen=True)
class _PartialForest:
    """The top levels of a forest.

    ``nodes`` is sorted by tree and node ID. ``is_open`` marks the nodes still to be split.
    """

    splitter: Splitter
    rows: int
    nodes: np.ndarray
    is_open: np.ndarray

    @classmethod
    def of_roots(cls, splitter: Splitter, rows: int, trees: slice) -> _PartialForest:
        tree_ids = np.arange(splitter.learner.n_estimators)[trees]
        roots = np.zeros(len(tree_ids), NODE_DTYPE)
        roots["tree"], roots["node"], roots["term"] = tree_ids, 1, LEAF
        roots["rows"] = math.ceil(rows * (1 - math.exp(-1)))
        return cls(splitter, rows, roots, np.ones(len(roots), bool))

    def larger_than(self, rows: int) -> np.ndarray:
        return self.is_open & (self.nodes["rows"] > rows)

    def extended(
        self, replace_mask: np.ndarray, splits: Sequence[np.ndarray]
    ) -> _PartialForest:
        """Return a copy with the masked nodes replaced by ``splits``.

        Each split holds the finalised node followed by its children, if any.
        """
        open_masks = [
            self.splitter.can_split(split) & (np.arange(len(split)) > 0)
            for split in splits
        ]
        nodes = np.concatenate([self.nodes[~replace_mask], *splits])
        is_open = np.concatenate([self.is_open[~replace_mask], *open_masks])
        order = np.lexsort((nodes["node"], nodes["tree"]))
        return _PartialForest(self.splitter, self.rows, nodes[order], is_open[order])

    def _ends(
        self, block: Block, tree: int, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route ``rows`` down the tree, yielding the index and rows of each leaf reached."""
        start, stop = np.searchsorted(self.nodes["tree"], [tree, tree + 1]).tolist()
        tree_nodes = self.nodes[["node", "term", "bin"]][start:stop].tolist()
        rows_by_node = {1: rows}
        for node_idx, (node, term, split_bin) in enumerate(tree_nodes, start):
            rows = rows_by_node.pop(node, ())
            if len(rows) and term == LEAF:
                yield node_idx, rows
            elif len(rows):
                right = self.splitter.layout.above(block.bins, term, split_bin, rows)
                rows_by_node |= {
                    2 * node: rows.compress(~right),
                    2 * node + 1: rows.compress(right),
                }

    def members(
        self, block: Block, node_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, NodeMembers]]:
        """Yield batches of the selected nodes' indices and their bootstrap rows in ``block``."""
        pending_trees = np.unique(self.nodes["tree"][node_mask]).tolist()
        buffer = []
        buffered_rows = 0
        while pending_trees:
            draws = self.splitter.draws(tree := pending_trees.pop(), block.positions)
            for node_idx, rows in self._ends(block, tree, np.flatnonzero(draws > 0)):
                if node_mask[node_idx]:
                    buffer.append((node_idx, rows, draws.take(rows)))
                    buffered_rows += len(rows)
            if buffered_rows >= MEMBERS_PER_BATCH or (
                buffered_rows and not pending_trees
            ):
                node_indices, rows, draws = zip(*buffer)
                owner = np.arange(len(node_indices)).repeat([*map(len, rows)])
                yield np.array(node_indices), NodeMembers(
                    np.concatenate(rows), owner, np.concatenate(draws)
                )
                buffer, buffered_rows = [], 0

    def counts(
        self, block: Block, node_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the selected nodes' indices and their histogram cells for ``block``."""
        for start in range(0, len(block.labels), MOST_ROWS):
            reader = BinReader(
                Block(*(array[..., start : start + MOST_ROWS] for array in block))
            )
            for node_indices, members in self.members(reader.block, node_mask):
                candidates = self.splitter.candidates(self.nodes[node_indices])
                yield node_indices, self.splitter.count(reader, members, candidates)


def _serialize_nodes(fit: int, parts: Sequence[np.ndarray]) -> pa.RecordBatch:
    nodes = np.concatenate(parts)
    by_tree = {
        tree: group.tobytes()
        for tree, group in group_by_key(nodes["tree"], nodes).items()
    }
    return pa.record_batch(
        {
            "fit": [fit] * len(by_tree),
            "tree": list(by_tree),
            "nodes": list(by_tree.values()),
        }
    )


def _deserialize_nodes(table: pa.Table) -> list[np.ndarray]:
    return [from_bytes(nodes, NODE_DTYPE) for nodes in table["nodes"]]


def _split_large_nodes(
    blocks: DataFrame, forests: Sequence[_PartialForest], task_rows: int
) -> list[_PartialForest]:
    """Run one level of phase one, splitting the open nodes with more than ``task_rows`` rows."""
    layouts = {fit: forest.splitter.layout for fit, forest in enumerate(forests)}

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit, block in iter_blocks(batches, layouts):
            for node_indices, cells in forests[fit].counts(
                block, forests[fit].larger_than(task_rows)
            ):
                per_node = [
                    group.tobytes()
                    for group in group_by_key(cells["owner"], cells).values()
                ]
                yield pa.record_batch(
                    {
                        "fit": [fit] * len(node_indices),
                        "place": node_indices,
                        "cells": per_node,
                    }
                )

    def find_best_split(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fit, node_idx = (part.as_py() for part in key)
        splitter = forests[fit].splitter
        node = forests[fit].nodes[[node_idx]]
        candidates = splitter.candidates(node)
        cells = np.zeros(
            (len(candidates), splitter.layout.term_width.max()), CELL_DTYPE
        )
        cells["slot"], cells["bin"] = np.indices(cells.shape)
        for partial in (
            from_bytes(blob, CELL_DTYPE) for batch in batches for blob in batch["cells"]
        ):
            for name in COUNT_FIELDS:
                cells[name][partial["slot"], partial["bin"]] += partial[name]
        children = splitter.split(node, candidates, cells[cells["rows"] > 0])
        yield _serialize_nodes(fit, [node, children])

    histograms_df = blocks.mapInArrow(
        build_histograms, "fit bigint, place bigint, cells binary"
    )
    splits_df = histograms_df.groupBy("fit", "place").applyInArrow(
        find_best_split, _NODES_SCHEMA
    )
    splits_table = splits_df.toArrow()
    release_shuffles(splits_df)
    by_fit = (
        _deserialize_nodes(splits_table.filter(pc.field("fit") == fit))
        for fit in layouts
    )
    return [
        forest.extended(forest.larger_than(task_rows), splits)
        for forest, splits in zip(forests, by_fit)
    ]


def _sample_node_members(
    blocks: DataFrame, forests: Sequence[_PartialForest], fraction: float
) -> pa.Table:
    """Sample rows and pair each ``position`` with the index (``place``) of its open nodes."""
    layouts = {fit: forest.splitter.layout for fit, forest in enumerate(forests)}

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit, block in iter_blocks(batches, layouts):
            sample = block.take(np.flatnonzero(uniform(block.positions) < fraction))
            for node_indices, (rows, owners, _) in forests[fit].members(
                sample, forests[fit].is_open
            ):
                columns = [
                    np.full(len(rows), fit),
                    node_indices[owners],
                    sample.positions[rows],
                ]
                yield pa.record_batch(columns, ["fit", "place", "position"])

    return blocks.mapInArrow(
        sample_partition, "fit bigint, place bigint, position bigint"
    ).toArrow()


def pack_by_overlap(
    sizes: np.ndarray,
    node_indices: np.ndarray,
    rows: np.ndarray,
    most_rows: int,
    most_work: float,
) -> np.ndarray:
    """Bin-pack nodes into tasks by row overlap; return each node's task ID, or -1 for size zero.

    ``node_indices`` and ``rows`` hold sampled (node, row) pairs. A task greedily adds the node with
    the smallest fraction of unseen rows, until it holds about ``most_rows`` distinct rows or its
    node sizes sum to ``most_work``. Unseen counts use add-one smoothing, so that a node's estimated
    cost is never zero.
    """
    rows_by_node = group_by_key(node_indices, rows)
    nodes_by_row = group_by_key(rows, node_indices)
    sampled = np.bincount(node_indices, minlength=len(sizes)) + 1
    tasks = np.full(len(sizes), -1)
    unassigned = sizes > 0
    while unassigned.any():
        task = tasks.max() + 1
        unseen = sampled.copy()
        seen_rows = set()
        capacity = most_rows
        work = 0
        eligible = unassigned
        while eligible.any() and work < most_work:
            node = int(np.where(eligible, unseen / sampled, np.inf).argmin())
            capacity = capacity - sizes[node] * unseen[node] / sampled[node]
            work = work + sizes[node]
            tasks[node], unassigned[node] = task, False
            for row in set(rows_by_node.get(node, ())) - seen_rows:
                seen_rows.add(row)
                unseen[nodes_by_row[row]] -= 1
            eligible = unassigned & (sizes * unseen <= capacity * sampled)
    return tasks


def _assign_tasks(
    blocks: DataFrame, forests: Sequence[_PartialForest], task_rows: int
) -> list[np.ndarray]:
    """Assign each fit's open nodes to tasks with :func:`pack_by_overlap`.

    The collected sample has a few hundred entries per open node.
    """
    most_rows = TASK_SIZE_FACTOR * task_rows
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    sample = _sample_node_members(blocks, forests, SAMPLED_ROWS_PER_TASK / most_rows)
    sizes_by_fit = [
        np.where(forest.is_open, forest.nodes["rows"], 0) for forest in forests
    ]
    most_work = min(
        TASK_WORK_FACTOR * task_rows,
        sum(sizes.sum() for sizes in sizes_by_fit) / (2 * cores),
    )
    assignments, task_offset = [], 0
    for fit, sizes in enumerate(sizes_by_fit):
        _, node_indices, rows = map(
            np.array, sample.filter(pc.field("fit") == fit).columns
        )
        tasks = pack_by_overlap(sizes, node_indices, rows, most_rows, most_work)
        assignments.append(np.where(tasks < 0, -1, task_offset + tasks))
        task_offset += tasks.max(initial=-1) + 1
    return assignments


def _routed(
    blocks: DataFrame, forests: Sequence[_PartialForest], tasks: Sequence[np.ndarray]
) -> DataFrame:
    """Return the rows each task needs, deduplicated across that task's nodes."""
    layouts = {fit: forest.splitter.layout for fit, forest in enumerate(forests)}

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit, full_block in iter_blocks(batches, layouts):
            task_ids, task_idx = np.unique(tasks[fit], return_inverse=True)
            num_rows = len(full_block.labels)
            for chunk in np.array_split(
                np.arange(num_rows), 1 + num_rows * len(task_ids) // ROUTING_CELLS
            ):
                block = full_block.take(chunk)
                row_masks = np.zeros((len(task_ids), len(chunk)), bool)
                for node_indices, members in forests[fit].members(
                    block, forests[fit].is_open
                ):
                    row_masks[task_idx[node_indices][members.owner], members.row] = True
                for task, rows in zip(
                    task_ids.tolist(), map(np.flatnonzero, row_masks)
                ):
                    if len(rows):
                        yield block.take(rows).to_row(fit, task)

    return blocks.mapInArrow(route_partition, BLOCK_SCHEMA)


def _grow_subtrees(
    blocks: DataFrame, forests: Sequence[_PartialForest], task_rows: int
) -> DataFrame:
    """Run phase two, growing the subtree rooted at each open node."""
    layouts = {fit: forest.splitter.layout for fit, forest in enumerate(forests)}
    tasks = _assign_tasks(blocks, forests, task_rows)

    def grow_task_subtrees(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        task, fit = (part.as_py() for part in key)
        forest = forests[fit]
        block = Block.read(table, range(len(table)), layouts[fit])
        reader = BinReader(block)
        subtree_nodes = [
            nodes
            for node_indices, members in forest.members(block, tasks[fit] == task)
            for nodes in forest.splitter.grow(
                reader, forest.nodes[node_indices], members
            )
        ]
        return pa.Table.from_batches([_serialize_nodes(fit, subtree_nodes)])

    num_tasks = max(1, 1 + max(int(task_ids.max(initial=0)) for task_ids in tasks))
    routed_df = _routed(blocks, forests, tasks).repartitionById(num_tasks, "task")
    return routed_df.groupBy("task", "fit").applyInArrow(
        grow_task_subtrees, _NODES_SCHEMA
    )


def _grow(
    blocks: DataFrame, forests: Sequence[_PartialForest], task_rows: int
) -> DataFrame:
    """Grow complete trees from the roots in ``forests`` and return all their nodes."""
    while any(forest.larger_than(task_rows).any() for forest in forests):
        forests = _split_large_nodes(blocks, forests, task_rows)
    nodes_df = _grow_subtrees(blocks, forests, task_rows)
    closed_nodes = (
        (fit, forest.nodes[~forest.is_open]) for fit, forest in enumerate(forests)
    )
    if batches := [
        _serialize_nodes(fit, [nodes]) for fit, nodes in closed_nodes if len(nodes)
    ]:
        nodes_df = nodes_df.union(
            blocks.sparkSession.createDataFrame(pa.Table.from_batches(batches))
        )
    return pin_and_release(nodes_df.hint("rebalance"))


def _build_node_table(
    packed_df: DataFrame, binnings: Sequence[Binning], splitters: Sequence[Splitter]
) -> DataFrame:
    """Convert packed nodes to the tree store schema, using the fit index as ``model``."""
    schema = StructType.fromDDL(f"model string, nodes array<{NODE_TYPE}>")
    fields = list(to_arrow_schema(schema).field("nodes").type.value_type)

    def convert_nodes(fit: int, nodes: np.ndarray) -> pa.RecordBatch:
        survivor_weight, death_weight = splitters[fit].label_weights
        deaths = nodes["deaths"] * death_weight
        is_leaf = nodes["term"] == LEAF
        cover = nodes["survivors"] * survivor_weight + deaths
        threshold = binnings[fit].thresholds(nodes["term"], nodes["bin"])
        split = (nodes["term"], threshold, 2 * nodes["node"] - 1, 2 * nodes["node"])
        columns = [
            *map(pa.array, (nodes["tree"], nodes["node"] - 1)),
            *(pa.array(values, mask=is_leaf) for values in split),
            pa.array(deaths / cover, mask=~is_leaf),
            pa.array(cover),
        ]
        typed = [column.cast(field.type) for column, field in zip(columns, fields)]
        offsets = [*range(0, len(nodes), NODES_PER_ROW), len(nodes)]
        rows = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(typed, fields=fields)
        )
        return pa.record_batch([pa.repeat(str(fit), len(rows)), rows], schema.names)

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                convert_nodes, batch["fit"].to_pylist(), _deserialize_nodes(batch)
            )

    return packed_df.mapInArrow(convert_partition, schema)


def fit_forests(
    training: TrainingSet,
    fits: Sequence[FitRequest],
    task_rows: int | None = None,
    max_nodes: int = MAX_NODES,
) -> list[Model]:
    """Fit one random forest per request.

    ``task_rows`` and ``max_nodes`` only control partitioning; they do not affect the trees.
    """
    binnings = [Binning(fit.design, training.features) for fit in fits]
    splitters = [
        Splitter(learner, binning.layout, learner.label_weights(design.label_counts))
        for (_, learner, design), binning in zip(fits, binnings)
    ]
    row_counts = [sum(fit.design.label_counts) for fit in fits]
    task_rows = min(
        task_rows or min(math.ceil(min(row_counts) / 4), ROWS_PER_TASK), MOST_ROWS
    )
    trees_per_group = max(1, TREE_ROWS_AT_ONCE // sum(row_counts))
    group_dfs = []
    spark = training.rows.sparkSession
    designs = [fit.design for fit in fits]
    with use_small_batches(spark), binned_blocks(training, designs, binnings) as blocks:
        for start in range(
            0, max(fit.learner.n_estimators for fit in fits), trees_per_group
        ):
            trees = slice(start, start + trees_per_group)
            roots = [
                _PartialForest.of_roots(*args, trees)
                for args in zip(splitters, row_counts)
            ]
            group_dfs.append(_grow(blocks, roots, task_rows))
    packed_df = reduce(DataFrame.union, group_dfs)
    node_count = packed_df.agg(F.sum(length("nodes"))).first()[0] // NODE_DTYPE.itemsize
    nodes_df = _build_node_table(packed_df, binnings, splitters)
    path = new_shared_path(spark, "trees")
    write_and_release(repartition_by_tree(nodes_df, node_count), path)
    stored_trees = locate_trees(
        spark.read.schema(nodes_df.schema).parquet(path), path, max_nodes
    )
    return [
        Model(fit.name, FOREST, fit.design.terms, trees=stored_trees[str(fit_idx)])
        for fit_idx, fit in enumerate(fits)
    ]
