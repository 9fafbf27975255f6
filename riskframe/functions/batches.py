"""Helpers for converting features to NumPy on executors and aggregating the resulting arrays."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from riskframe.functions.columns import array_of, as_double, category, rounding_residual
from riskframe.roles import CODE, TEXT, Features
from riskframe.session import release_shuffles

COLLECT_BYTES = 64 << 20
COALESCE_BYTES = 64 << 20
MERGE_BYTES = 1 << 30
MERGE_FAN_IN = 32

PartialSums = Iterable[tuple[str, np.ndarray]]
Finalizer = Callable[[str, np.ndarray], PartialSums]

_BUNDLE = "_bundle"
_PARTIAL_SCHEMA = "name string, part int, dtype string, data binary"
_PARTIAL_FIELDS = pa.schema(
    {"name": pa.string(), "part": pa.int32(), "dtype": pa.string(), "data": pa.binary()}
)


def pack_numeric_columns(names: Sequence[str]) -> Column:
    """Pack the named columns into a ``numbers`` array; tasks read missing values as NaN."""
    return F.expr(array_of(map(as_double, names), "DOUBLE")).alias("numbers")


def _numeric_feature_exprs(features: Features) -> list[str]:
    """Return SQL casting numeric and code features to double, with a residual after each code."""
    exprs = []
    for name in features.numbers:
        exprs.append(as_double(name))
        if features.kinds[name] == CODE:
            exprs.append(rounding_residual(name))
    return exprs


def pack_features(features: Features) -> tuple[Column, Column]:
    """Pack all features into the ``numbers`` and ``texts`` arrays read by :class:`Batch`."""
    numbers_sql = array_of(_numeric_feature_exprs(features), "DOUBLE")
    texts_sql = array_of(map(category, features.of_kind(TEXT)), "STRING")
    return F.expr(numbers_sql).alias("numbers"), F.expr(texts_sql).alias("texts")


def get_feature_indices(features: Features) -> dict[str, int]:
    """Map each feature to its index in the :func:`pack_features` array that contains it."""
    index_by_expr = {expr: i for i, expr in enumerate(_numeric_feature_exprs(features))}
    numeric_indices = {
        name: index_by_expr[as_double(name)] for name in features.numbers
    }
    return numeric_indices | {name: i for i, name in enumerate(features.of_kind(TEXT))}


def code_key(code: int | float) -> complex:
    """Convert a code to the complex representation returned by :meth:`Batch.codes`."""
    residual = code - min(int(float(code)), 2**63 - 1) if isinstance(code, int) else 0
    return complex(float(code), residual)


def _flatten(lists: pa.Array | pa.ChunkedArray) -> pa.Array:
    return (
        lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    ).flatten()


def _reshape_transposed(flat: np.ndarray, rows: int) -> np.ndarray:
    return np.ascontiguousarray(flat.reshape(rows, len(flat) // max(rows, 1)).T)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length arrays, plain or encoded, to a matrix with one *column* per table row."""
    if not pa.types.is_struct(lists.type):
        return _reshape_transposed(
            _flatten(lists).to_numpy(zero_copy_only=False), len(lists)
        )
    matrix = np.empty((lists.type.num_fields, len(lists)))
    for row, encoded in zip(matrix, lists.flatten()):
        encoded.dictionary.to_numpy().take(
            encoded.indices.to_numpy(), out=row, mode="clip"
        )
    return matrix


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of :func:`to_matrix`."""
    width, num_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.T.ravel()
    )


def _dictionary_encode(values: pa.Array) -> pa.DictionaryArray:
    encoded = values.dictionary_encode()
    indices = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    return encoded.from_arrays(indices, encoded.dictionary, safe=False)


def _dictionary_encode_lists(lists: pa.ListArray) -> pa.Array:
    """Dictionary-encode arrays using the smallest index type; missing numbers become NaN.

    Numeric arrays become a struct with one field per array position, because values of the same
    feature compress best together.
    """
    if lists.type.value_type == pa.float64():
        fields = [_dictionary_encode(pa.array(row)) for row in to_matrix(lists)]
        return (
            pa.StructArray.from_arrays(fields, [*map(str, range(len(fields)))])
            if fields
            else lists
        )
    offsets = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        offsets - offsets[0], _dictionary_encode(lists.flatten())
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``key`` so that no key spans batches; assumes small groups."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch]).combine_chunks()
        keys = table[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        yield from filter(len, table.slice(0, last_group_start).to_batches())
        pending = table.slice(last_group_start).to_batches()
    yield from pending


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into zero-copy tables of about ``COALESCE_BYTES`` to amortize fixed costs."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= COALESCE_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def serialize_batches(
    frame: DataFrame,
    dictionary_cols: Sequence[str] = ("numbers", "texts"),
    together: str | None = None,
) -> DataFrame:
    """Serialize each Arrow batch of ``frame`` to one binary value, for data that is read repeatedly.

    Spark transfers the bytes without per-value conversion. The :func:`pack_features` arrays named
    in ``dictionary_cols`` are dictionary-encoded and compress to roughly their Parquet size. Tasks
    read the result with :func:`deserialize_batches`. If partitions are sorted by the ``together``
    column, rows with the same key stay in the same batch.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in (
            rebatch_by_key(batches, together) if together else filter(len, batches)
        ):
            columns = dict(zip(batch.schema.names, batch.columns))
            encoded = pa.record_batch(
                columns
                | {
                    name: _dictionary_encode_lists(batch[name])
                    for name in dictionary_cols
                }
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
                writer.write_batch(encoded)
            yield pa.record_batch({_BUNDLE: [sink.getvalue().to_pybytes()]})

    return frame.mapInArrow(serialize_partition, f"{_BUNDLE} binary")


def deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of :func:`serialize_batches`; other batches pass through unchanged."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        if batch.schema.names == [_BUNDLE]:
            for payload in batch[_BUNDLE]:
                yield from pa.ipc.open_stream(payload.as_buffer(), options=options)
        else:
            yield batch


def deserialize_rows(serialized_df: DataFrame, schema: StructType) -> DataFrame:
    """Restore :func:`serialize_batches` output to rows of ``schema``; missing ``numbers`` are NaN."""

    def deserialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in deserialize_batches(batches):
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["numbers"] = to_lists(to_matrix(batch["numbers"]))
            columns["texts"] = batch["texts"].cast(pa.list_(pa.string()))
            yield pa.record_batch(columns)

    return serialized_df.mapInArrow(deserialize_partition, schema)


def from_bytes(cell: pa.BinaryScalar, dtype: np.dtype | type | str) -> np.ndarray:
    """Return a read-only NumPy view of a binary scalar's buffer."""
    return np.frombuffer(cell.as_buffer(), dtype)


def group_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    """Group values by key, sorting the keys and preserving input order within each group."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], starts[1:])))


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = _flatten(texts).dictionary_encode()
    return (
        _reshape_transposed(encoded.indices.to_numpy(), len(texts)),
        encoded.dictionary,
    )


@dataclass(frozen=True)
class Batch:
    """Raw features for a batch of stays, as matrices with a row per feature and a column per stay.

    ``texts`` holds indices into ``vocabulary``.
    """

    numbers: np.ndarray
    texts: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def read(cls, numbers: pa.Array, texts: pa.Array) -> Batch:
        return cls(to_matrix(numbers), *_encode_texts(texts))

    def __len__(self) -> int:
        return self.numbers.shape[1]

    def codes(self, line: int) -> np.ndarray:
        """Return codes with the rounding residual as the imaginary part, preserving all 64 bits."""
        return self.numbers[line] + 1j * self.numbers[line + 1]

    def mapped(self, line: int, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply the element-wise ``func`` to row ``line`` of ``numbers``."""
        return func(self.numbers[line])

    def take(self, rows: np.ndarray) -> Batch:
        return Batch(
            self.numbers.take(rows, axis=1),
            self.texts.take(rows, axis=1),
            self.vocabulary,
        )


@dataclass(frozen=True)
class EncodedBatch:
    """A variant of :class:`Batch` that keeps numeric features dictionary-encoded.

    ``places`` holds indices into each feature's ``distinct`` values, so functions are evaluated
    once per distinct value and the results are looked up per stay.
    """

    places: np.ndarray
    distinct: Sequence[np.ndarray]
    texts: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def read(cls, numbers: pa.StructArray, texts: pa.Array) -> EncodedBatch:
        """Build an instance from the two dictionary-encoded columns of a deserialized batch."""
        fields = numbers.flatten()
        indices = np.array([field.indices.to_numpy() for field in fields])
        return cls(
            indices,
            [field.dictionary.to_numpy() for field in fields],
            *_encode_texts(texts),
        )

    def __len__(self) -> int:
        return self.places.shape[1]

    def codes(self, line: int) -> np.ndarray:
        return self.mapped(line, np.asarray) + self.mapped(
            line + 1, lambda residual: 1j * residual
        )

    def mapped(self, line: int, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return func(self.distinct[line]).take(self.places[line], mode="wrap")

    def take(self, rows: np.ndarray) -> EncodedBatch:
        indices, texts = (
            matrix.take(rows, axis=1, mode="wrap")
            for matrix in (self.places, self.texts)
        )
        return EncodedBatch(indices, self.distinct, texts, self.vocabulary)


def _sum_partials(partials: PartialSums) -> dict[str, np.ndarray]:
    totals: dict[str, np.ndarray] = {}
    for name, array in partials:
        if name in totals:
            totals[name] += array.ravel()
        else:
            totals[name] = array.flatten()
    return totals


def _serialize_partials(
    totals: dict[str, np.ndarray], part: int
) -> Iterator[pa.RecordBatch]:
    for name, array in totals.items():
        row = (name, part, array.dtype.str, array.tobytes())
        yield pa.record_batch([[value] for value in row], _PARTIAL_FIELDS)


def _deserialize_partials(table: pa.Table) -> PartialSums:
    """Yield partial sums in partition order so that totals are bitwise reproducible."""
    names = table["name"].to_pylist()
    dtypes = table["dtype"].to_pylist()
    for i in np.argsort(table["part"].to_numpy(), kind="stable"):
        yield names[i], from_bytes(table["data"][i], dtypes[i])


def _merge_partials(
    sums: DataFrame, target_part: Column, finish: Finalizer | None = None
) -> DataFrame:
    """Merge partial sums by name and ``target_part``, applying ``finish`` to each result if given.

    The input is sorted and summed incrementally, so a task never holds a whole group in memory.
    """

    def get_group_key(row: pa.StructScalar) -> tuple[str, int]:
        return row["name"].as_py(), row["merged"].as_py()

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for (name, part), group in groupby(rows, get_group_key):
            totals = _sum_partials(
                (name, from_bytes(row["data"], row["dtype"].as_py())) for row in group
            )
            yield from _serialize_partials(
                dict(finish(name, totals[name])) if finish else totals, part
            )

    partitioned_df = sums.withColumn("merged", target_part).repartition(
        "name", "merged"
    )
    return partitioned_df.sortWithinPartitions("name", "merged", "part").mapInArrow(
        merge_partition, _PARTIAL_SCHEMA
    )


def sum_arrays(
    frame: DataFrame,
    measure: Callable[[pa.RecordBatch | pa.Table], PartialSums],
    *,
    result_bytes: int,
    partitions: int,
    finish: Finalizer | None = None,
    most_parts: int | None = None,
    gather: bool = False,
) -> dict[str, np.ndarray]:
    """Sum, by name, the arrays that ``measure`` yields for each Arrow batch of ``frame``.

    Array sizes must depend on the model, not on the data volume; ``result_bytes`` estimates their
    total size. Each task emits one partial sum per name. If these exceed ``COLLECT_BYTES`` across
    all ``partitions``, or the partition count exceeds ``most_parts``, executors first run a tree
    aggregation, whose shuffle files are cleaned up afterwards. Totals are returned flattened.

    If ``finish`` is given, it runs on each total on the executor and its output is returned instead.
    If ``gather`` is set, ``measure`` receives tables from :func:`coalesce_batches`, not batches.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = coalesce_batches(batches) if gather else batches
        totals = _sum_partials(
            partial for batch in batches for partial in measure(batch)
        )
        return _serialize_partials(totals, TaskContext.get().partitionId())

    partial_bytes = max(result_bytes, 1)
    fan_in = min(MERGE_FAN_IN, max(2, MERGE_BYTES // partial_bytes))
    max_final_parts = fan_in if finish else max(1, COLLECT_BYTES // partial_bytes)
    sums = frame.mapInArrow(sum_partition, _PARTIAL_SCHEMA)
    num_parts = partitions
    while num_parts > min(max_final_parts, most_parts or max_final_parts):
        sums = _merge_partials(sums, F.expr(f"part DIV {fan_in}"))
        num_parts = math.ceil(num_parts / fan_in)
    if finish:
        sums = _merge_partials(sums, lit(0), finish)
    totals = _sum_partials(_deserialize_partials(sums.toArrow()))
    if finish or num_parts < partitions:
        release_shuffles(sums)
    return totals
