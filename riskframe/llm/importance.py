"""Importance resampling to select documents that resemble a target corpus.

Target and raw text are each modelled as a bag of hashed word unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and keeping the top k gives a weighted sample without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, nanvl

from riskframe.llm.rows import column, text_or_empty, uniform, with_struct_fields
from riskframe.llm.words import Words, map_texts, iter_chunk_slices
from riskframe.operators.ordering import running_totals
from riskframe.session import broadcast_object

PRIOR_COUNT = 10

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bucket of each unigram and bigram; punctuation runs are tokens."""
    words = Words.split(texts)
    padded = pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM\pN]+", r" \0 ")
    words = words.replace(pc.ascii_split_whitespace(padded))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
    unigrams = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    same_row = words.rows[1:] == words.rows[:-1]
    bigrams = (unigrams[:-1] * _HASH_MULTIPLIER + unigrams[1:])[same_row]
    hashes = (np.concatenate([unigrams, bigrams]) >> np.uint64(32)).astype(np.uint32)
    return np.concatenate([words.rows, words.rows[1:][same_row]]), hashes % buckets


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's n-gram count and log weight (the sum of its n-grams' log ratios)."""
        rows, buckets = _hash_ngrams(texts, len(self.log_ratios))
        counts = pa.array(np.bincount(rows, minlength=len(texts)), pa.int64())
        log_weights = pa.array(
            np.bincount(rows, self.log_ratios[buckets], len(texts)), pa.float64()
        )
        return pa.StructArray.from_arrays(
            [counts, log_weights], ["n_grams", "log_weight"]
        )


def _bucket_counts(docs: DataFrame, text_column: str, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                _, bucket_ids = _hash_ngrams(batch["text"][chunk], buckets)
                counts += np.bincount(bucket_ids, minlength=buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    texts = docs.select(text_or_empty(text_column).alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "bucket long, n long")
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def fit_importance(
    raw: DataFrame,
    target: DataFrame,
    *,
    buckets: int = 1 << 16,
    text_column: str = "text",
) -> ImportanceModel:
    """Fit an importance model from both tables' n-gram counts in ``buckets`` hash buckets.

    The target model is smoothed towards the raw one, most strongly in buckets with fewer than
    ``PRIOR_COUNT`` n-grams. An empty target gives every document a weight of 1.
    """
    raw_counts = _bucket_counts(raw, text_column, buckets)
    target_counts = _bucket_counts(target, text_column, buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    ratios = (target_counts + PRIOR_COUNT) / (
        raw_probs * target_counts.sum() + PRIOR_COUNT
    )
    return ImportanceModel(np.log(ratios / (ratios @ raw_probs)))


def add_importance_weights(
    docs: DataFrame, model: ImportanceModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_grams`` and ``log_weight``; both are 0 for a text without words."""
    broadcast_model = broadcast_object(docs.sparkSession, model)
    weights = map_texts(
        lambda texts: broadcast_model.value.weigh(texts),
        "n_grams long, log_weight double",
        text_or_empty(text_column),
    )
    return with_struct_fields(docs, weights)


def gumbel_top_k(
    weighted: DataFrame, k: int, *, seed: int = 42, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``gumbel_key`` (``log_weight`` plus Gumbel noise) and flag the top ``k`` as ``selected``.

    The k-th key is found by a distributed count over the keys alone, so ``k`` may cover any
    fraction of the table. The input rows are read twice but not shuffled. Rows with the same id and
    weight share a key and are selected together; only such ties can make the sample larger than
    ``k``. Rows with a null or NaN weight are never selected.
    """
    log_weight = nanvl(col("log_weight"), lit(None).cast("double"))
    key = log_weight - log(
        -log(uniform(lit(seed), column(id_column), log_weight.cast("float")))
    )
    counts = weighted.groupBy(key.alias("key")).count().filter("key IS NOT NULL")
    ranked = running_totals(counts, [], "key", {"rows": "count"}, descending=True)
    threshold = (
        ranked.filter(col("rows_upto") - col("count") < k).agg(F.min("key")).first()[0]
    )
    selected = coalesce(
        key >= (math.inf if threshold is None else threshold), lit(False)
    )
    return weighted.withColumns({"gumbel_key": key, "selected": selected})
