"""Tokenize documents and split the token ids into pieces of bounded length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from riskframe.llm.rows import column, text_or_empty
from riskframe.llm.words import Words, group_into_lists, iter_chunk_slices
from riskframe.session import broadcast_object

WORD_CACHE_BYTES = 64 << 20
TOKEN_TYPE = np.dtype("<u4")

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_ENCODE_BYTES = 1 << 18
_WORDS_PER_CALL = 512
_PROBE_TEXT = "It's  3.50,\tisn't it?\n\nÜber  naïve_code(x) --  Unmistakably OK!!"
_TRAILING_PUNCTUATION_PATTERN = r"([A-Za-z])([!#$%&*,.:;?]+)$"


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration, where ``path`` is a ``tokenizers`` file on the driver.

    ``end_id`` is appended to every document. Set ``wordwise`` if the tokenizer is case-insensitive,
    discards whitespace and splits words from punctuation. Each distinct word is then encoded only
    once, which is several times faster.
    """

    path: str
    end_id: int
    wordwise: bool = False


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z, except in possible special tokens, and split off trailing punctuation."""
    lowercased = pc.if_else(
        pc.match_substring(words, "<"), words, pc.ascii_lower(words)
    )
    return pc.replace_substring_regex(
        lowercased, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
    )


def _concat_token_ids(words: Words, token_ids: pa.Array, n_texts: int) -> pa.Array:
    """Concatenate the per-word ``token_ids`` into one list per text, in word order."""
    word_tokens = token_ids.take(words.codes)
    word_offsets = np.searchsorted(
        words.rows, np.arange(n_texts + 1, dtype=words.rows.dtype)
    )
    return pa.ListArray.from_arrays(
        word_tokens.offsets.take(word_offsets), word_tokens.values
    )


class _Encoder:
    """Text encoder, broadcast so that workers reuse the tokenizer and word cache across tasks."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._words: list[pa.Array] = []
        self._ids: list[pa.Array] = []
        self._remembered_bytes = 0

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def whole(self, texts: pa.Array) -> pa.Array:
        """Encode each full text into a list of token ids."""
        id_chunks = []
        for chunk_slice in iter_chunk_slices(texts, _ENCODE_BYTES):
            strings = texts[chunk_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_chunks)

    def wordwise(self, texts: pa.Array) -> pa.Array:
        """Encode each text by concatenating the token ids of its words."""
        words = Words.split(texts)
        parts = Words.split(_normalize_words(words.vocabulary.cast(pa.string())))
        ids_per_word = _concat_token_ids(
            parts, self._recall(parts.vocabulary), len(words.vocabulary)
        )
        return _concat_token_ids(words, ids_per_word, len(texts))

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, caching new words until the cache is full."""
        vocab_indices = pc.index_in(
            pa.chunked_array(self._words, pa.string()), vocabulary
        )
        cached_ids = pa.chunked_array(self._ids, _TOKEN_IDS_TYPE).filter(
            vocab_indices.is_valid()
        )
        hits = vocab_indices.drop_null().to_numpy()
        is_miss = np.ones(len(vocabulary), bool)
        is_miss[hits] = False
        is_alpha = pc.ascii_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
        misses = [np.flatnonzero(is_miss & mask) for mask in (is_alpha, ~is_alpha)]
        words = [vocabulary.take(indices) for indices in misses]
        ids = [self._spell_plain(words[0]), self._spell(words[1])]
        if is_miss.any() and self._remembered_bytes < WORD_CACHE_BYTES:
            self._words += words
            self._ids += ids
            self._remembered_bytes += sum(array.nbytes for array in words + ids)
        return pa.concat_arrays([*cached_ids.chunks, *ids]).take(
            np.r_[hits, *misses].argsort()
        )

    def _spell_plain(self, words: pa.Array) -> pa.Array:
        """Encode a-z words directly with the model; they need no normalization or splitting."""
        tokenized = map(self._tokenizer.model.tokenize, words.to_pylist())
        return pa.array(
            [[token.id for token in tokens] for tokens in tokenized], _TOKEN_IDS_TYPE
        )

    def _spell(self, words: pa.Array) -> pa.Array:
        word_indices, ids = [np.zeros(0, np.int64)], []
        for batch_idx, batch in enumerate(batched(words.to_pylist(), _WORDS_PER_CALL)):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            word_indices.append(
                np.array(encoding.word_ids, np.int64) + batch_idx * _WORDS_PER_CALL
            )
            ids.append(encoding.ids)
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        return group_into_lists(np.concatenate(word_indices), flat_ids, len(words))


def _split_into_pieces(
    doc_ids: pa.Array, tokens: pa.Array, end_id: int, piece_tokens: int
) -> list[pa.Array]:
    """Build the output columns of :func:`tokenize_pieces` from each document's token list."""
    token_counts = tokens.value_lengths().to_numpy().astype(np.int64)
    stream = np.insert(
        tokens.flatten().to_numpy(), np.cumsum(token_counts), end_id
    ).astype(TOKEN_TYPE)
    piece_counts = token_counts // piece_tokens + 1
    doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    start = piece_idx * piece_tokens
    length = np.minimum(token_counts[doc_idx] + 1 - start, piece_tokens)
    offsets = np.concatenate([[0], np.cumsum(length) * TOKEN_TYPE.itemsize])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(stream)]
    data = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
        pa.binary()
    )
    return [
        doc_ids.take(doc_idx),
        pa.array(piece_idx, pa.int32()),
        pa.array(start),
        pa.array(length),
        data,
    ]


class TokenizationStep(NamedTuple):
    """Components of :func:`tokenize_pieces`, for processing the pieces within the same task."""

    texts: DataFrame
    to_pieces: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: StructType


def prepare_tokenization(
    docs: DataFrame,
    vocabulary: Vocabulary,
    piece_tokens: int,
    id_column: str,
    text_column: str,
) -> TokenizationStep:
    """Validate and broadcast the vocabulary, then build the tokenization step for ``docs``."""
    tokenizer_json = Path(vocabulary.path).read_text(encoding="utf-8")
    if vocabulary.wordwise:
        probe_encoder = _Encoder(tokenizer_json)
        probe = pa.array([_PROBE_TEXT])
        if not probe_encoder.wordwise(probe).equals(probe_encoder.whole(probe)):
            raise ValueError(
                f"{vocabulary.path} cannot be wordwise: it heeds spacing or case"
            )
    encoder_bc = broadcast_object(docs.sparkSession, _Encoder(tokenizer_json))
    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType(
        [StructField(id_column, texts.schema["id"].dataType), *piece_schema]
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = (
            encoder_bc.value.wordwise if vocabulary.wordwise else encoder_bc.value.whole
        )
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                tokens = encode(batch["text"][chunk_slice])
                columns = _split_into_pieces(
                    batch["id"][chunk_slice], tokens, vocabulary.end_id, piece_tokens
                )
                yield pa.record_batch(columns, schema.names)

    return TokenizationStep(texts, tokenize, schema)


def tokenize_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    piece_tokens: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append the end id, and split into pieces of up to ``piece_tokens`` ids.

    Returns the document id, ``piece`` (0-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (packed little-endian uint32). An empty text yields only the end id.
    """
    texts, to_pieces, schema = prepare_tokenization(
        docs, vocabulary, piece_tokens, id_column, text_column
    )
    return texts.mapInArrow(to_pieces, schema)
