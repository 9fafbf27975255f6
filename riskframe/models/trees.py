"""Flat-array representation of a tree ensemble with vectorised traversal."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from riskframe.models.design import DesignMatrix, Reader
from riskframe.roles import MODEL

LEAF = -1
MAX_TRAVERSALS_PER_BATCH = 65_536
NODE_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class Trees:
    """An in-memory ensemble whose nodes are sorted by tree, with each tree's root first.

    A row goes to ``children[node, 0]`` if its value of ``term`` is at most ``threshold``, else to
    ``children[node, 1]``. Leaves have the term ``LEAF`` and a ``value``. ``cover`` is the training
    weight that reached a node.
    """

    tree: np.ndarray
    term: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def from_nodes(
        cls,
        tree: np.ndarray,
        node: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        term: np.ndarray,
        threshold: np.ndarray,
        value: np.ndarray,
        cover: np.ndarray,
    ) -> Trees:
        """Build an ensemble from unordered nodes; each tree's root has its lowest ``node`` ID."""
        tree = np.unique(tree, return_inverse=True)[1].astype(np.int64)
        order = np.lexsort((node, tree))
        tree = tree[order]
        term = term[order].astype(np.intp)
        keys = (tree << 32) + node[order]
        children = np.searchsorted(
            keys, (tree << 32)[:, None] + np.c_[left[order], right[order]]
        )
        children[term == LEAF] = LEAF
        value = np.where(term == LEAF, value[order], 0.0)
        threshold = np.where(term == LEAF, 0.0, threshold[order])
        return cls(tree, term, threshold, children, value, cover[order].astype(float))

    @classmethod
    def from_heaps(
        cls, tree: np.ndarray, node: np.ndarray, *node_fields: np.ndarray
    ) -> Trees:
        """Build from heap-indexed nodes: the root is 1; ``n`` has children ``2n`` and ``2n + 1``."""
        node = node.astype(np.int64)
        return cls.from_nodes(tree, node, 2 * node, 2 * node + 1, *node_fields)

    @classmethod
    def from_table(cls, nodes: pa.Table) -> Trees:
        """Build an ensemble from a saved model's node table using :meth:`from_nodes`."""
        columns = "tree_no node_no left_node right_node term_no threshold leaf_value cover".split()
        return cls.from_nodes(
            *(nodes[name].fill_null(LEAF).to_numpy() for name in columns)
        )

    def groups(self) -> Iterator[Trees]:
        """Yield the whole ensemble as a single group."""
        yield self

    @property
    def count(self) -> int:
        return int(self.tree[-1]) + 1

    @property
    def node_count(self) -> int:
        return len(self.term)

    @property
    def split_terms(self) -> np.ndarray:
        return np.unique(self.term[self.term != LEAF])

    @property
    def expected_total(self) -> float:
        """The sum of each tree's cover-weighted mean leaf value."""
        return float(
            (self.value * self.cover / self.cover[self.roots][self.tree]).sum()
        )

    @property
    def roots(self) -> np.ndarray:
        return np.searchsorted(self.tree, np.arange(self.tree[-1] + 1))

    def step(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the child each internal node selects for the corresponding entry in ``values``."""
        return self.children.take(2 * nodes + (values > self.threshold.take(nodes)))

    def walk(
        self, nodes: np.ndarray, reader: Reader
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse from each of ``nodes`` to a leaf, updating ``nodes`` in place.

        After each step, yields the indices of the traversals that advanced and their previous nodes.
        """
        active = np.arange(len(nodes))
        current = nodes.copy()
        while True:
            terms = self.term.take(current)
            internal = np.flatnonzero(terms != LEAF)
            if not len(internal):
                return
            if len(internal) < len(active):
                active = active[internal]
                current = current[internal]
                terms = terms[internal]
            next_nodes = self.step(current, reader(terms, active))
            nodes[active] = next_nodes
            yield active, current
            current = next_nodes

    def leaves(self, nodes: np.ndarray, reader: Reader) -> np.ndarray:
        """Return the leaf reached from each of ``nodes``."""
        nodes = nodes.copy()
        for _ in self.walk(nodes, reader):
            pass
        return nodes

    def total(self, design: DesignMatrix) -> np.ndarray:
        """Sum the leaf values across trees for each stay (column) of the design matrix."""
        num_stays, roots = design.stays, self.roots
        total = np.zeros(num_stays)
        trees_per_batch = max(1, MAX_TRAVERSALS_PER_BATCH // num_stays)
        for start in range(0, len(roots), trees_per_batch):
            batch_roots = roots[start : start + trees_per_batch]
            reader = design.reader(np.tile(np.arange(num_stays), len(batch_roots)))
            for leaves in self.leaves(
                np.repeat(batch_roots, num_stays), reader
            ).reshape(len(batch_roots), num_stays):
                total += self.value.take(leaves)
        return total


class TreeGroup(NamedTuple):
    """Trees ``first`` to ``last`` (inclusive) of a saved ``model`` and their Parquet files."""

    model: str
    first: int
    last: int
    files: tuple[str, ...]

    def read(self) -> Trees:
        in_group = (pc.field("tree_no") >= self.first) & (
            pc.field("tree_no") <= self.last
        )
        tables = []
        for path in self.files:
            with pq.ParquetFile(path) as file:
                columns = [MODEL, "nodes"]
                for batch in file.iter_batches(
                    NODE_ROWS_PER_BATCH, None, columns, use_threads=False
                ):
                    nodes = (
                        batch["nodes"]
                        .filter(pc.equal(batch[MODEL], self.model))
                        .flatten()
                    )
                    tables.append(
                        pa.table(pa.RecordBatch.from_struct_array(nodes)).filter(
                            in_group
                        )
                    )
        return Trees.from_table(pa.concat_tables(tables))


@dataclass(frozen=True)
class StoredTrees:
    """An ensemble that tasks load lazily from the table at ``location``, one group at a time.

    The other fields mirror the summary properties of :class:`Trees`. They describe the
    whole ensemble, even when ``parts`` lists only some of its groups.
    """

    location: str
    parts: tuple[TreeGroup, ...]
    count: int
    node_count: int
    split_terms: np.ndarray
    expected_total: float

    @cached_property
    def _only_group(self) -> Trees:
        return self.parts[0].read()

    def groups(self) -> Iterator[Trees]:
        """Yield each group. A single group is cached per task; multiple are reread on each call."""
        if len(self.parts) == 1:
            yield self._only_group
        else:
            yield from (part.read() for part in self.parts)
