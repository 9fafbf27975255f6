"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its typical n-grams. The filters are interleaved, so that
each slot is a bitmask of languages, and the AND of an n-gram's slots gives all languages that
contain it. The predicted language is the one whose bit is set most often, after correcting for
its filter's false-positive rate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    explode,
    expr,
    get,
    shiftright,
)

from riskframe.functions.columns import double_array, texts
from riskframe.llm.rows import column, text_or_empty, with_struct_fields
from riskframe.llm.words import Words, map_texts, iter_chunk_slices
from riskframe.session import checkpoint, broadcast_object

UNDETERMINED = "und"
NUM_PROBES = 3
FALSE_POSITIVE_RATE = 0.011
MAX_LANGUAGES = 4096
MAX_FILTER_BYTES = 512 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = 0xFFFFFFFF


def _hash_ngrams(
    vocabulary: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the word indices and hashes of the space-padded words' n-grams."""
    padded = "".join(f" {word} " for word in vocabulary.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    word_ids = np.repeat(np.arange(len(vocabulary), dtype=np.int32), lengths)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for order in range(1, max(orders) + 1):
        hashes = (hashes[:-1] + code_points[order - 1 :]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        if order in orders:
            same_word = word_ids[: len(hashes)] == word_ids[order - 1 :]
            yield word_ids[order - 1 :][same_word], hashes[same_word].view(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[slot]`` holds a bit per language; ``chance`` is each filter's false-positive rate."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray
    chance: np.ndarray

    def containing(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram hash, the bitmask of languages that may contain it."""
        start = ngrams & _LOW_32_BITS_MASK
        stride = ngrams >> 32 | 1
        slots = (
            (start + probe * stride) & (len(self.masks) - 1)
            for probe in range(NUM_PROBES)
        )
        return np.bitwise_and.reduce([self.masks.take(slot, axis=0) for slot in slots])

    def coverage(self, batch: pa.Array) -> np.ndarray:
        """Return the n-gram hit rate per language and text, corrected for false positives."""
        words = Words.letters(batch)
        word_ids, ngrams = map(
            np.concatenate, zip(*_hash_ngrams(words.vocabulary, self.orders))
        )
        matches = self.containing(ngrams)

        def count_per_text(ngram_word_ids: np.ndarray) -> np.ndarray:
            counts_per_word = np.bincount(
                ngram_word_ids, minlength=len(words.vocabulary)
            )
            return np.bincount(words.rows, counts_per_word[words.codes], len(batch))

        total = np.maximum(count_per_text(word_ids), 1)
        hit_rates = np.empty((len(self.languages), len(batch)))
        for bit, fp_rate in enumerate(self.chance):
            hits = count_per_text(word_ids[matches[:, bit // 8] & (1 << bit % 8) != 0])
            hit_rates[bit] = (hits / total - fp_rate) / max(1 - fp_rate, 1e-9)
        return hit_rates.clip(0, 1)

    def predict(self, batch: pa.Array) -> pa.StructArray:
        """Return the predicted language of each text and its coverage score."""
        has_letter = pc.match_substring_regex(batch, r"\pL").to_numpy(
            zero_copy_only=False
        )
        hit_rates = np.vstack([self.coverage(batch), np.zeros(len(batch))])
        best_indices = np.where(
            has_letter, hit_rates.argmax(axis=0), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        score = pa.array(hit_rates[best_indices, np.arange(len(batch))])
        return pa.StructArray.from_arrays([labels, score], ["lang_pred", "score"])


def _count_ngrams(examples: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count the occurrences (``n``) of each ``gram`` per ``lang``."""

    def count_batch(language: pa.Scalar, batch: pa.Array) -> Iterator[pa.RecordBatch]:
        words = Words.letters(batch)
        word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
        for word_ids, ngrams in _hash_ngrams(words.vocabulary, orders):
            encoded = pa.array(ngrams).dictionary_encode()
            counts = np.bincount(
                encoded.indices.to_numpy(), word_counts[word_ids]
            ).astype(np.int64)
            labels = pa.repeat(language, len(counts))
            yield pa.record_batch(
                {"lang": labels, "gram": encoded.dictionary, "n": counts}
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_chunk_slices(language_texts):
                    yield from count_batch(language, language_texts[chunk])

    partial_counts = examples.mapInArrow(
        count_partition, "lang string, gram long, n long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _build_bloom_filters(
    ngrams: DataFrame, n_languages: int, false_positives: float
) -> np.ndarray:
    """Set bit ``language`` in each ``gram``'s slots, collecting only the filters to the driver."""
    slot_bytes = (n_languages + 7) // 8
    max_ngrams = ngrams.groupBy("language").count().agg(F.max("count")).first()[0] or 0
    slots_per_ngram = math.ceil(
        -NUM_PROBES / math.log1p(-(false_positives ** (1 / NUM_PROBES)))
    )
    n_slots = 1 << (max_ngrams * slots_per_ngram).bit_length()
    if n_slots * slot_bytes > MAX_FILTER_BYTES:
        raise ValueError(
            "The language filters are too large: raise min_share or false_positives"
        )

    start = col("gram").bitwiseAND(_LOW_32_BITS_MASK)
    stride = shiftright("gram", 32).bitwiseOR(1)
    slots = array(
        *(
            (start + probe * stride).bitwiseAND(n_slots - 1)
            for probe in range(NUM_PROBES)
        )
    )
    sparse_bitmap = (
        ngrams.select("language", explode(slots).alias("slot"))
        .selectExpr(f"slot * {8 * slot_bytes} + language AS bit")
        .groupBy(expr("bit DIV 64").alias("place"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    packed = np.zeros(n_slots * slot_bytes // 8 + 1, "<i8")
    packed[sparse_bitmap["place"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
    return packed.view(np.uint8)[: n_slots * slot_bytes].reshape(n_slots, slot_bytes)


def fit_language_filters(
    docs: DataFrame,
    *,
    orders: Sequence[int] = (2, 3, 4),
    min_share: float = 1e-6,
    min_ratio: float = 0.2,
    false_positives: float = FALSE_POSITIVE_RATE,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageFilters:
    """Count the n-grams of all rows with a language label, and build a Bloom filter per language.

    An n-gram is typical of a language if its relative frequency is at least ``min_share``, which
    bounds the filter's size, and at least ``min_ratio`` times that in any other language, which
    excludes quotations and mislabelled text. Languages are sorted by descending n-gram count.
    Filters are sized for a false-positive rate of at most ``false_positives``; a ``ValueError`` is
    raised if that requires more than ``MAX_FILTER_BYTES``.
    """
    examples = docs.select(
        column(lang_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    ).filter("lang IS NOT NULL")
    counts = checkpoint(_count_ngrams(examples, orders))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    totals = totals.orderBy(desc("n"), "lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {lang_column} names more than {MAX_LANGUAGES} languages"
        )
    languages = tuple(row.lang for row in totals)
    if not languages:
        return LanguageFilters(
            (), tuple(orders), np.zeros((1, 1), np.uint8), np.zeros(0)
        )

    language_index = (array_position(texts(languages), col("lang")) - 1).cast("int")
    ngrams = (
        counts.withColumn("language", language_index)
        .withColumn(
            "share", col("n") / get(double_array(row.n for row in totals), "language")
        )
        .filter(col("share") >= min_share)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(col("share") >= min_ratio * col("highest"))
    )
    masks = _build_bloom_filters(
        checkpoint(ngrams.select("language", "gram")), len(languages), false_positives
    )
    fill_ratios = [
        np.mean(masks[:, bit // 8] >> bit % 8 & 1) for bit in range(len(languages))
    ]
    return LanguageFilters(
        languages, tuple(orders), masks, np.array(fill_ratios) ** NUM_PROBES
    )


def identify_language(
    docs: DataFrame, filters: LanguageFilters, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams typical of that language.

    Texts without letters get ``und`` and 0, as do all texts if no language was fitted. Ties go to
    the language with more training text. No shuffle is needed, and the broadcast filters never
    exceed ``MAX_FILTER_BYTES``.
    """
    broadcast_filters = broadcast_object(docs.sparkSession, filters)
    prediction = map_texts(
        lambda batch: broadcast_filters.value.predict(batch),
        "lang_pred string, score double",
        text_or_empty(text_column),
    )
    return with_struct_fields(docs, prediction)
