"""Pack documents into training sequences using multi-dimensional best-fit bin packing.

Each task tokenizes its documents and packs them in bounded shards of consecutive rows. Full
sequences are left in place. Only underfilled sequences are shuffled and repacked, along with enough
full sequences to fill their gaps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from riskframe.llm.rows import column, uniform
from riskframe.llm.tokens import TOKEN_TYPE, Vocabulary, prepare_tokenization
from riskframe.session import checkpoint

SHARD_BYTES = 16 << 20
SHARD_PIECES = 50_000
# A sequence is considered full if at most this fraction of its token capacity is unused.
SLACK = 0.001
# Tokens to unpack from full sequences for each unused token in the underfilled sequences.
FILLERS_PER_GAP = 2

_PLACEMENT_SCHEMA = "sequence_id long, offset long, _free long"
_FIRST_REPACKED_ID = 1 << 62


@dataclass(frozen=True)
class BestFit:
    """Sequence capacity limits and the heuristic used to assign pieces to sequences.

    A piece consumes its length in tokens, one document slot, and its squared length in attention
    cost. The attention capacity defaults to the cost of one full-length document. With all three
    dimensions normalized by capacity, the ``norm`` rule minimizes the weighted norm of the capacity
    remaining after placement, and ``dot`` minimizes the weighted dot product of the available
    capacity and the piece's demand.
    """

    max_tokens: int = 4096
    max_documents: int = 1024
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if self.capacity.min() < 1 or self.rule not in ("norm", "dot"):
            raise ValueError("Capacities must be positive, and the rule norm or dot")

    @property
    def capacity(self) -> np.ndarray:
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention])

    @property
    def piece_tokens(self) -> int:
        """Maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.max_tokens, math.isqrt(self.capacity[2]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each piece, in order, a sequence and offset. Ties go to the earliest sequence."""
        capacity = self.capacity.astype(np.float64)
        weights = np.array(self.weights) / capacity**2
        demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
        remaining = np.tile(capacity, (len(lengths), 1))
        sequences, offsets = np.empty((2, len(lengths)), np.int64)
        num_sequences = 0
        for i, demand in enumerate(demands):
            feasible = np.flatnonzero(remaining[:num_sequences, 0] >= demand[0])
            feasible = feasible[
                (remaining[feasible, 1] >= 1) & (remaining[feasible, 2] >= demand[2])
            ]
            if len(feasible):
                available = remaining[feasible]
                costs = (
                    (available - demand) ** 2
                    if self.rule == "norm"
                    else available * demand
                )
                best = feasible[(costs @ weights).argmin()]
            else:
                best = num_sequences
                num_sequences = num_sequences + 1
            sequences[i], offsets[i] = best, capacity[0] - remaining[best, 0]
            remaining[best] -= demand
        return sequences, offsets


DEFAULT_FIT = BestFit()


def _coalesce_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Buffer consecutive batches into shards, flushing at ``shard_bytes`` or ``SHARD_PIECES``."""
    buffer, num_bytes, num_pieces = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_bytes = num_bytes + batch["ids"].nbytes
        num_pieces = num_pieces + len(batch)
        if num_bytes >= shard_bytes or num_pieces >= SHARD_PIECES:
            yield pa.Table.from_batches(buffer)
            buffer, num_bytes, num_pieces = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _packed(
    shards: Iterable[pa.Table], fit: BestFit, first_id: int = 0
) -> Iterator[pa.RecordBatch]:
    """Pack each shard independently and append the ``_PLACEMENT_SCHEMA`` columns.

    Pieces are placed longest first, with ties broken by document id, piece number and token ids.
    """
    next_id = first_id + (TaskContext.get().partitionId() << 32)
    for shard in shards:
        tie_breakers = [
            (name, "ascending") for name in (shard.column_names[0], "piece", "ids")
        ]
        order = pc.sort_indices(
            shard, [("length", "descending"), *tie_breakers]
        ).to_numpy()
        lengths, (sequences, offsets) = shard["length"].to_numpy(), np.empty(
            (2, len(shard)), np.int64
        )
        sequences[order], offsets[order] = fit.place(lengths[order])
        free = fit.max_tokens - np.bincount(sequences, lengths).astype(np.int64)
        placements = {
            "sequence_id": next_id + sequences,
            "offset": offsets,
            "_free": free[sequences],
        }
        for name, values in placements.items():
            shard = shard.append_column(name, [values])
        next_id += len(free)
        yield from shard.to_batches(max_chunksize=1024)


def _plan_repacking(
    packed: DataFrame, fit: BestFit, shard_bytes: int
) -> tuple[Column, int]:
    """Return a predicate selecting whole sequences to repack, and the number of shards to use."""
    is_underfilled = col("_free") > SLACK * fit.max_tokens
    is_repackable = col("length") < fit.max_tokens
    aggs = count("*"), F.sum("length"), F.sum(when(col("offset") == 0, col("_free")))
    fill_stats = packed.filter(is_repackable).groupBy(is_underfilled).agg(*aggs)
    totals = {row[0]: row[1:] for row in fill_stats.collect()}
    pieces, tokens, free_tokens = totals.get(True, (0, 0, 0))
    full_pieces, full_tokens, _ = totals.get(False, (0, 0, 0))
    sample_rate = min(1.0, FILLERS_PER_GAP * free_tokens / max(full_tokens, 1))
    shards_by_size = (
        (tokens + sample_rate * full_tokens) * TOKEN_TYPE.itemsize / shard_bytes
    )
    num_shards = math.ceil(
        max(1, shards_by_size, (pieces + sample_rate * full_pieces) / SHARD_PIECES)
    )
    return (
        is_repackable & (is_underfilled | (uniform(col("sequence_id")) < sample_rate)),
        num_shards,
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    fit: BestFit = DEFAULT_FIT,
    *,
    ids_as: Callable[[Column], Column] | None = None,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the pieces from :func:`tokenize_pieces` with their ``sequence_id`` and ``offset``.

    Only documents that do not fit in one sequence are split. About ``shard_bytes`` of token ids are
    packed at a time. Shuffle volume is low if lengths are mixed within partitions, but can reach
    the whole table if it is sorted by length. The shuffle uses round-robin partitioning, so
    duplicates do not cause skew. If only a digest of the token ids is needed, pass ``ids_as`` to
    compute it before checkpointing.

    Null or empty text produces only the end token. Duplicate rows are all packed, other columns are
    dropped, and empty input returns no rows.
    """
    tokenization = prepare_tokenization(
        docs, vocabulary, fit.piece_tokens, id_column, text_column
    )
    to_pieces = tokenization.to_pieces

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(_coalesce_into_shards(to_pieces(batches), shard_bytes), fit)

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard := list(batches):
            yield from _packed([pa.Table.from_batches(shard)], fit, _FIRST_REPACKED_ID)

    packed = tokenization.texts.mapInArrow(
        pack, StructType([*tokenization.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    )
    packed = checkpoint(
        packed.withColumn("ids", ids_as(col("ids"))) if ids_as else packed
    )
    needs_repack, num_shards = _plan_repacking(packed, fit, shard_bytes)
    to_repack = (
        packed.filter(needs_repack)
        .select(*map(column, tokenization.schema.names))
        .repartition(num_shards)
    )
    return (
        packed.filter(~needs_repack)
        .union(to_repack.mapInArrow(repack, packed.schema))
        .drop("_free")
    )


def assemble_sequences(packed: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``documents`` and ``offsets``."""
    piece = struct("offset", column(id_column).alias("document"), "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("all")
    )
    ids = aggregate("all.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id",
        ids.alias("ids"),
        col("all.document").alias("documents"),
        col("all.offset").alias("offsets"),
    )
