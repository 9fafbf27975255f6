"""Exact ROC AUC for hundreds of score variants over the same rows.

Grid search and permutation importance score every row about a thousand times. Shuffling one row per
score would be too expensive, so scores are packed into arrays, grouped by variant and score range.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from riskframe.functions.batches import from_bytes, deserialize_batches
from riskframe.session import release_shuffles

ROWS_PER_RANGE = 1_000_000
SAMPLE_ROWS_PER_RANGE = 32
MAX_BUFFERED_SCORES = 24_000_000
VARIANTS_PER_BATCH = 64

# Given an Arrow batch, yields variant IDs, row indices and a score matrix with one row per variant.
Scorer = Callable[
    [pa.RecordBatch], Iterable[tuple[Iterable[int], np.ndarray, np.ndarray]]
]
BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch] | None

_CHUNK_SCHEMA = (
    "variant bigint, range bigint, deaths bigint, survivors bigint,"
    " death_scores binary, survivor_scores binary"
)
_CHUNK_COLUMNS = [column.split()[0] for column in _CHUNK_SCHEMA.split(",")]


def count_concordant_pairs(deaths: np.ndarray, survivors: np.ndarray) -> float:
    """Count pairs where a death scores higher than a survivor, by sorting; ties count as half."""
    deaths, survivors = np.sort(deaths), np.sort(survivors)
    return (
        sum(
            np.searchsorted(survivors, deaths, side).sum() for side in ("left", "right")
        )
        / 2
    )


def _encode_scores(scores: np.ndarray) -> bytes:
    """Losslessly delta-encode the scores' bit patterns and group the bytes by position.

    Sorted scores have small deltas, so their high bytes form runs that compress well in the shuffle.
    """
    deltas = np.diff(np.asarray(scores, float).view(np.int64), prepend=0)
    return np.ascontiguousarray(deltas.view(np.uint8).reshape(-1, 8).T).tobytes()


def _decode_scores(cell: pa.BinaryScalar) -> np.ndarray:
    deltas = np.column_stack([*from_bytes(cell, np.uint8).reshape(8, -1)])
    return deltas.view(np.int64).cumsum().view(float)


def _split_into_ranges(
    edges: np.ndarray | None, deaths: np.ndarray, survivors: np.ndarray
) -> Iterator[tuple]:
    """Split scores into ranges. Odd-numbered ranges hold ties at an edge and emit only counts."""
    deaths, survivors = np.sort(deaths), np.sort(survivors)
    if edges is None:
        yield 0, len(deaths), len(survivors), _encode_scores(deaths), _encode_scores(
            survivors
        )
        return
    bounds = np.column_stack([edges, np.nextafter(edges, np.inf)]).ravel()
    splits = (
        np.split(scores, np.searchsorted(scores, bounds))
        for scores in (deaths, survivors)
    )
    for range_id, parts in enumerate(zip(*splits)):
        if any(map(len, parts)):
            encoded = (b"" if range_id % 2 else _encode_scores(part) for part in parts)
            yield range_id, *map(len, parts), *encoded


def _sample_batches(
    batches: Iterator[pa.RecordBatch], fraction: float
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(TaskContext.get().partitionId())
    return filter(
        len, (batch.filter(rng.random(len(batch)) < fraction) for batch in batches)
    )


def _build_score_chunks(
    df: DataFrame,
    scorer: Scorer,
    preprocess: BatchTransform,
    edges: dict[int, np.ndarray],
    fraction: float = 1.0,
) -> DataFrame:
    """Return scores as ``_CHUNK_SCHEMA`` rows; each task buffers them before splitting by range."""

    def flush(buffer: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for group in itertools.batched(buffer.items(), VARIANTS_PER_BATCH):
            chunks = (
                (variant, *chunk)
                for variant, parts in group
                for chunk in _split_into_ranges(
                    edges.get(variant), *map(np.concatenate, zip(*parts))
                )
            )
            yield pa.record_batch(
                [list(column) for column in zip(*chunks)], _CHUNK_COLUMNS
            )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = defaultdict(list)
        num_buffered = 0
        batches = deserialize_batches(batches)
        batches = map(preprocess, batches) if preprocess else batches
        for batch in _sample_batches(batches, fraction) if fraction < 1 else batches:
            for variants, row_indices, scores in scorer(batch):
                died = batch["label"].to_numpy()[row_indices] == 1
                by_outcome = (scores.compress(mask, axis=1) for mask in (died, ~died))
                for variant, *outcome_scores in zip(variants, *by_outcome):
                    buffer[int(variant)].append(outcome_scores)
                num_buffered += scores.size
            if num_buffered >= MAX_BUFFERED_SCORES:
                yield from flush(buffer)
                buffer, num_buffered = defaultdict(list), 0
        yield from flush(buffer)

    return df.mapInArrow(score_partition, _CHUNK_SCHEMA)


def _decode_score_chunks(table: pa.Table) -> list[np.ndarray]:
    return [
        np.concatenate([*map(_decode_scores, table[name])])
        for name in _CHUNK_COLUMNS[-2:]
    ]


def _estimate_range_edges(
    df: DataFrame,
    scorer: Scorer,
    preprocess: BatchTransform,
    num_ranges: int,
    fraction: float,
) -> dict[int, np.ndarray]:
    """Estimate each variant's quantiles from a sample; they affect load balancing, not results."""

    def compute_quantiles(table: pa.Table) -> pa.Table:
        levels = np.arange(1, num_ranges) / num_ranges
        edges = np.unique(
            np.quantile(
                np.concatenate(_decode_score_chunks(table)), levels, method="lower"
            )
        )
        return pa.table({"variant": table["variant"][:1], "edges": [edges.tobytes()]})

    grouped_sample = _build_score_chunks(df, scorer, preprocess, {}, fraction).groupBy(
        "variant"
    )
    edge_table = grouped_sample.applyInArrow(
        compute_quantiles, "variant bigint, edges binary"
    ).toArrow()
    return {
        variant.as_py(): from_bytes(edges, float)
        for variant, edges in zip(*edge_table.columns)
    }


def auc_by_variant(
    df: DataFrame,
    row_count: int,
    scorer: Scorer,
    rows_per_range: int = ROWS_PER_RANGE,
    preprocess: BatchTransform = None,
) -> dict[int, float | None]:
    """Return the ROC AUC of each variant ``scorer`` yields, or None if it lacks either outcome.

    ``df`` holds plain rows or serialised batches with a ``label``, and no variant scores more than
    ``row_count`` rows. A table-wide sample is used to split each variant into ranges of about
    ``rows_per_range`` scores. The scores' shuffle files are released afterwards. ``preprocess`` may
    add columns to each full batch before it is sampled or scored.
    """
    num_ranges = math.ceil(row_count / rows_per_range)
    fraction = SAMPLE_ROWS_PER_RANGE / rows_per_range
    edges = (
        _estimate_range_edges(df, scorer, preprocess, num_ranges, fraction)
        if num_ranges > 1
        else {}
    )

    def summarise_range(table: pa.Table) -> pa.Table:
        keys = {name: table[name][:1] for name in ("variant", "range")}
        counts = {
            name: [float(table[name].to_numpy().sum())]
            for name in ("deaths", "survivors")
        }
        return pa.table(
            {
                **keys,
                **counts,
                "within": [count_concordant_pairs(*_decode_score_chunks(table))],
            }
        )

    schema = (
        "variant bigint, range bigint, deaths double, survivors double, within double"
    )
    by_range = _build_score_chunks(df, scorer, preprocess, edges).groupBy(
        "variant", "range"
    )
    range_stats = by_range.applyInArrow(summarise_range, schema)
    window = Window.partitionBy("variant").orderBy("range")
    survivors_below = F.sum("survivors").over(window) - col("survivors")
    pairs_in_range = expr("IF(range % 2 = 1, deaths * survivors / 2, within)")
    concordant = range_stats.withColumn(
        "pairs", pairs_in_range + col("deaths") * survivors_below
    )
    auc = expr("try_divide(sum(pairs), sum(deaths) * sum(survivors))")
    by_variant = concordant.groupBy("variant").agg(auc)
    aucs = dict(by_variant.collect())
    release_shuffles(by_variant)
    return aucs
