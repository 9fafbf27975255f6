"""Training data, materialized once so that all folds and candidates can share each scan."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from riskframe.functions.batches import (
    Batch,
    EncodedBatch,
    get_feature_indices,
    serialize_batches,
    deserialize_rows,
    pack_features,
)
from riskframe.functions.columns import quoted
from riskframe.models.specs import Learner
from riskframe.models.terms import Term
from riskframe.operators.ordering import shuffled_positions
from riskframe.operators.preprocessing import collect_terms
from riskframe.operators.sampling import SEED
from riskframe.roles import CODE, ICU_ROLES, TEXT, Features, ColumnRoles
from riskframe.session import cached, pin_and_release, task_count
from riskframe.training.counting import count_bundle_values

TREE_BINS = 255
# With fewer rows, a task would spend longer sending its partial sums than computing them.
MIN_SCAN_ROWS = 2_048


@dataclass(frozen=True)
class Split:
    """The subset of training rows where ``position % period`` is in ``residues``.

    Positions are ordered by label (survivors, then deaths) and randomized within each label.
    Round-robin assignment therefore gives stratified folds at any nesting depth, without an extra
    column or shuffle for each.
    """

    period: int = 1
    residues: tuple[int, ...] = (0,)

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(positions % self.period, self.residues)

    @property
    def sql(self) -> str:
        """SQL predicate that selects this split from :meth:`TrainingSet.unpacked`."""
        return f"_position % {self.period} IN ({', '.join(map(str, self.residues))})"

    def rows_before(self, position: int) -> int:
        cycles, remainder = divmod(position, self.period)
        return cycles * len(self.residues) + sum(
            residue < remainder for residue in self.residues
        )

    def ranks(self, positions: np.ndarray) -> np.ndarray:
        """Vectorized version of :meth:`rows_before`."""
        cycles, remainders = np.divmod(positions, self.period)
        return cycles * len(self.residues) + np.searchsorted(self.residues, remainders)

    def folds(self, count: int) -> list[Fold]:
        """Return stratified folds whose sizes differ by at most one, overall and per label."""
        if count < 2:
            raise ValueError("At least two folds are needed")
        period = self.period * count
        residues = [
            start + r for start in range(0, period, self.period) for r in self.residues
        ]
        return [
            Fold(
                train=Split(
                    period, tuple(r for i, r in enumerate(residues) if i % count != k)
                ),
                test=Split(period, tuple(residues[k::count])),
            )
            for k in range(count)
        ]


class Fold(NamedTuple):
    """The train and test splits of one cross-validation fold."""

    train: Split
    test: Split


EVERY_ROW = Split()


@dataclass(frozen=True, eq=False)
class Design:
    """Preprocessing fitted on one split, with the ``FittedTerm`` fields as parallel tuples."""

    split: Split
    label_counts: tuple[int, int]
    terms: tuple[Term, ...]
    varies: tuple[bool, ...]
    edges: tuple[Sequence[float] | None, ...]
    term_rows: tuple[int, ...]

    @property
    def varying_terms(self) -> list[Term]:
        return list(compress(self.terms, self.varies))

    def without(self, excluded: Iterable[str]) -> Design:
        excluded = set(excluded)
        keep_mask = [term.raw_feature not in excluded for term in self.terms]
        if not any(keep_mask):
            raise ValueError("No feature is left to train on")
        fields = (self.terms, self.varies, self.edges, self.term_rows)
        filtered_fields = (tuple(compress(values, keep_mask)) for values in fields)
        return Design(self.split, self.label_counts, *filtered_fields)


class FitRequest(NamedTuple):
    """A request to fit one model."""

    name: str
    learner: Learner
    design: Design


class TrainingBatch(NamedTuple):
    """Executor-side view of one Arrow batch of a :class:`TrainingSet`."""

    positions: np.ndarray
    labels: np.ndarray
    features: Batch | EncodedBatch

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> TrainingBatch:
        batch_cls = EncodedBatch if pa.types.is_struct(batch["numbers"].type) else Batch
        features = batch_cls.read(batch["numbers"], batch["texts"])
        return cls(batch["position"].to_numpy(), batch["label"].to_numpy(), features)

    def within(self, split: Split) -> np.ndarray:
        return np.flatnonzero(split.holds(self.positions))


@dataclass(frozen=True)
class TrainingSet:
    """Rows of ``key``, ``label``, ``position`` and the packed features, in random order.

    Only ``bundles``, the serialized batches that tasks scan, is persisted; ``rows`` deserializes
    it lazily.
    """

    rows: DataFrame
    bundles: DataFrame
    features: Features
    roles: ColumnRoles
    survivors: int
    size: int
    partitions: int
    tree_bins: int
    long_codes: frozenset[str]

    def label_counts(self, split: Split) -> tuple[int, int]:
        num_survivors = split.rows_before(self.survivors)
        return num_survivors, split.rows_before(self.size) - num_survivors

    def unpacked(self) -> DataFrame:
        """Return one named column per feature, plus ``_key``, ``_label`` and ``_position``."""
        columns = []
        for name, feature_idx in get_feature_indices(self.features).items():
            expr = f"{'texts' if self.features.kinds[name] == TEXT else 'numbers'}[{feature_idx}]"
            if name in self.long_codes:
                expr = (
                    f"bigint(nanvl({expr}, NULL)) + bigint(numbers[{feature_idx + 1}])"
                )
            columns.append(f"{expr} AS {quoted(name)}")
        return self.rows.selectExpr(
            "key AS _key", "label AS _label", "position AS _position", *columns
        )

    def designs(self, splits: Sequence[Split], with_bins: bool) -> dict[Split, Design]:
        """Fit each split's preprocessing on its own rows only, sharing scans across splits."""
        if not all(sum(self.label_counts(split)) for split in splits):
            raise ValueError(f"{self.size} training rows are too few for these folds")
        residues = np.arange(math.lcm(*(split.period for split in splits)))
        fold_masks = np.array([split.holds(residues) for split in splits])
        counts = count_bundle_values(
            self.bundles, self.features, self.long_codes, fold_masks
        )
        predicates = [split.sql for split in splits]
        num_bins = self.tree_bins * with_bins
        terms_by_split = collect_terms(
            self.unpacked(), self.features, predicates, num_bins, counts
        )
        if not all(terms_by_split):
            raise ValueError("No feature is left to train on")
        return {
            split: Design(split, self.label_counts(split), *zip(*fitted_terms))
            for split, fitted_terms in zip(splits, terms_by_split)
        }


@contextmanager
def training_set(
    rows: DataFrame,
    excluded: Iterable[str] = (),
    seed: int = SEED,
    roles: ColumnRoles = ICU_ROLES,
    tree_bins: int = TREE_BINS,
) -> Iterator[TrainingSet]:
    """Build a training set from labelled cohort rows and cache it until the context exits.

    The data is checkpointed before caching, so losing an executor only requires rereading its
    partitions. ``tree_bins`` is the maximum number of bins per numeric feature for tree splits.
    """
    features = roles.features(rows, excluded)
    dtypes = dict(rows.dtypes)
    long_codes = frozenset(
        name for name in features.of_kind(CODE) if dtypes[name] == "bigint"
    )
    num_rows, num_survivors = rows.agg(
        F.count("*"), count_if(col(roles.label) == 0)
    ).first()
    if not num_rows:
        raise ValueError("There are no labelled rows to train on")
    num_partitions = task_count(rows.sparkSession, num_rows, MIN_SCAN_ROWS)
    packed_df = rows.select(
        col(roles.key).alias("key"),
        col(roles.label).cast("int").alias("label"),
        *pack_features(features),
    )
    shuffled_df = shuffled_positions(packed_df, "key", "label", seed, num_partitions)
    with cached(pin_and_release(serialize_batches(shuffled_df))) as bundles:
        deserialized_df = deserialize_rows(bundles, shuffled_df.schema)
        yield TrainingSet(
            deserialized_df,
            bundles,
            features,
            roles,
            num_survivors,
            num_rows,
            num_partitions,
            tree_bins,
            long_codes,
        )
