"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The fit never forms the covariance matrix, since squaring would halve the significant digits of
low-variance components. Each task reduces its centred rows to an R factor by blockwise QR,
executors tree-reduce the factors, and only the final width x width factor is decomposed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, posexplode, when
from pyspark.sql.types import IntegralType

from riskframe.functions.batches import from_bytes, sum_arrays, to_lists
from riskframe.llm.bidiagonal import leading_directions
from riskframe.llm.rows import column
from riskframe.llm.vectors import is_finite, to_padded_matrix
from riskframe.session import checkpoint
from riskframe.sources import storage

TRIANGLES_PER_MERGE = 16
MERGE_BYTES = 256 << 20

_TRIANGLE_SCHEMA = "part long, triangle binary"


@dataclass(frozen=True)
class Centre:
    """The vector count and per-dimension sums. The sums are exact for integer vectors."""

    count: int
    sums: tuple[Fraction, ...]

    def centred(self, vectors: pa.Array) -> np.ndarray:
        """Subtract the mean from the vectors, in two steps to keep precision when it is large."""
        means = [total / self.count for total in self.sums]
        rounded_means = [float(mean) for mean in means]
        residuals = [
            float(mean - Fraction(rounded))
            for mean, rounded in zip(means, rounded_means)
        ]
        return to_padded_matrix(vectors, len(means)) - rounded_means - residuals


@dataclass(frozen=True, eq=False)
class Whitening:
    """A fitted whitening transform for vectors centred on ``centre``.

    ``directions`` holds one unit vector per row, in descending order of ``variances``.
    ``identity_error`` is the maximum absolute difference between the whitened covariance of the
    training vectors and the identity matrix.
    """

    centre: Centre
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def _project(
    centred: np.ndarray, directions: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Whiten with one dot product per row and component, so equal rows stay bitwise identical."""
    return np.vecdot(centred[:, None], directions) / np.sqrt(variances)


def _centre(vectors_df: DataFrame) -> Centre:
    is_int = isinstance(vectors_df.schema["vector"].dataType.elementType, IntegralType)
    items = vectors_df.select(posexplode("vector"))
    sums = items.groupBy("pos").agg(
        F.sum(col("col").cast("decimal(28)" if is_int else "double"))
    )
    return Centre(
        vectors_df.count(),
        tuple(Fraction(total) for _, total in sorted(sums.collect())),
    )


def _compute_r_factor(df: DataFrame, centre: Centre) -> np.ndarray:
    """Compute the R factor of the QR decomposition of the centred vectors."""
    width = len(centre.sums)

    def reduce_blocks(
        blocks: Iterable[np.ndarray], partition_id: int
    ) -> pa.RecordBatch:
        r_factor = np.zeros((width, width))
        for block in blocks:
            r_factor = np.linalg.qr(np.vstack([r_factor, block]), mode="r")
        return pa.record_batch(
            {"part": [partition_id], "triangle": [r_factor.tobytes()]}
        )

    def factorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (centre.centred(batch["vector"]) for batch in batches)
        yield reduce_blocks(blocks, TaskContext.get().partitionId())

    def decode(serialized: pa.BinaryScalar) -> np.ndarray:
        return from_bytes(serialized, float).reshape(width, width)

    def merge(key: tuple[pa.Scalar], tbl: pa.Table) -> pa.Table:
        return pa.table(
            reduce_blocks(map(decode, tbl.sort_by("part")["triangle"]), key[0].as_py())
        )

    factors_df = df.mapInArrow(factorize, _TRIANGLE_SCHEMA)
    n_factors = df.rdd.getNumPartitions()
    fan_in = max(2, min(TRIANGLES_PER_MERGE, MERGE_BYTES // (8 * width**2)))
    while n_factors > 1:
        keyed_df = factors_df.withColumn("merged", expr(f"part DIV {fan_in}"))
        factors_df = keyed_df.groupBy("merged").applyInArrow(merge, _TRIANGLE_SCHEMA)
        n_factors = math.ceil(n_factors / fan_in)
    return decode(factors_df.toArrow()["triangle"][0])


def _identity_error(
    vectors_df: DataFrame, centre: Centre, directions: np.ndarray, variances: np.ndarray
) -> float:
    def compute_moments(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
        whitened = _project(centre.centred(batch["vector"]), directions, variances)
        yield "sums", whitened.sum(axis=0)
        yield "products", whitened.T @ whitened

    dim = len(variances)
    partitions = vectors_df.rdd.getNumPartitions()
    totals = sum_arrays(
        vectors_df, compute_moments, result_bytes=8 * dim**2, partitions=partitions
    )
    mean = totals["sums"] / centre.count
    covariance = totals["products"].reshape(dim, dim) / centre.count - np.outer(
        mean, mean
    )
    return float(np.abs(covariance - np.eye(dim)).max(initial=0))


def fit_whitening(
    embeddings_df: DataFrame,
    components: int | None = None,
    *,
    distinct: bool = True,
    vector_column: str = "embedding",
) -> Whitening:
    """Fit the top ``components`` (default: all) on every vector, using population covariance.

    If ``distinct`` is set, vectors are deduplicated so that a large group of duplicates cannot
    dominate a component. Vectors that are null or contain a null or non-finite element are ignored,
    and short vectors are zero-padded. Zero-variance directions cannot be whitened and are dropped,
    so n vectors yield at most n - 1 components and an empty DataFrame yields none. When variances
    tie, the choice of orthogonal directions is arbitrary.
    """
    if components is not None and components < 1:
        raise ValueError("At least one component is needed")
    vectors_df = embeddings_df.select(column(vector_column).alias("vector"))
    vectors_df = vectors_df.filter(is_finite(col("vector")))
    vectors_df = checkpoint(vectors_df.distinct() if distinct else vectors_df)
    centre = _centre(vectors_df)
    r_factor = (
        _compute_r_factor(vectors_df, centre) if centre.sums else np.zeros((0, 0))
    )
    singular_values, directions = leading_directions(r_factor, components)
    if not len(singular_values):
        return Whitening(centre, directions, singular_values, 0.0, 0.0)
    variances = singular_values**2 / centre.count
    total = float((r_factor**2).sum()) / centre.count
    error = _identity_error(vectors_df, centre, directions, variances)
    return Whitening(centre, directions, variances, total, error)


def whiten(
    embeddings_df: DataFrame, whitening: Whitening, vector_column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` array column with one value per component, without a shuffle.

    The result is null if the vector is null or contains a null or non-finite element. Short vectors
    are zero-padded; a vector longer than every training vector raises an error.
    """

    def project(vectors: pa.Array) -> pa.Array:
        centred = whitening.centre.centred(vectors)
        whitened = to_lists(
            _project(centred, whitening.directions, whitening.variances).T
        )
        return pc.if_else(vectors.is_valid(), whitened, None)

    vector = column(vector_column)
    whitened = arrow_udf(project, "array<double>")(when(is_finite(vector), vector))
    return embeddings_df.withColumn("whitened", whitened)


def unwhiten(
    rows: DataFrame, whitening: Whitening, whitened_column: str = "whitened"
) -> DataFrame:
    """Add a ``restored`` column by inverting the whitening transform, without a shuffle.

    With all components this is the original vector; with fewer, it is the projection onto those
    components. Trailing components may be truncated beforehand. The result is null if the array is
    null or contains a null or non-finite element.
    """
    mean = [float(total / whitening.centre.count) for total in whitening.centre.sums]
    axes = whitening.directions.T * np.sqrt(whitening.variances)

    def restore(whitened: pa.Array) -> pa.Array:
        vectors = (
            np.vecdot(to_padded_matrix(whitened, axes.shape[1])[:, None], axes) + mean
        )
        return pc.if_else(whitened.is_valid(), to_lists(vectors.T), None)

    whitened = column(whitened_column)
    restored = arrow_udf(restore, "array<double>")(when(is_finite(whitened), whitened))
    return rows.withColumn("restored", restored)


def save_whitening(spark: SparkSession, whitening: Whitening, location: str) -> None:
    """Save the transform to a new JSON file, so later runs give bitwise identical results."""
    payload = {
        "count": whitening.centre.count,
        "sums": [str(total) for total in whitening.centre.sums],
        "directions": whitening.directions.tolist(),
        "variances": whitening.variances.tolist(),
        "total_variance": whitening.total_variance,
        "identity_error": whitening.identity_error,
    }
    storage.write_text_atomic(spark, location, json.dumps(payload))


def load_whitening(spark: SparkSession, location: str) -> Whitening:
    """Load a transform saved by :func:`save_whitening`."""
    payload = json.loads(storage.read_text(spark, location))
    centre = Centre(payload["count"], tuple(map(Fraction, payload["sums"])))
    variances = np.array(payload["variances"])
    directions = np.reshape(payload["directions"], (len(variances), len(centre.sums)))
    metrics = payload["total_variance"], payload["identity_error"]
    return Whitening(centre, directions, variances, *metrics)
