import os
from collections import defaultdict
from dataclasses import replace
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import packing, tokens
from riskframe.llm.packing import BestFit, assemble_sequences, pack_documents
from riskframe.llm.tokens import Vocabulary
from tests.llm.made_up import ODD_TEXTS, make_documents, make_text

WORD_VOCABULARY = Vocabulary(
    os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1, wordwise=True
)
BYTE_VOCABULARY = Vocabulary(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 50256
)

CHARACTERS = st.characters(codec="utf-8") | st.sampled_from("A.<É \n's\u0301Σ")
ROWS = [
    *enumerate(ODD_TEXTS),
    *((10 + seed, make_text(seed, seed % 37, "bb")) for seed in range(150)),
    *((200 + count, "a " * count) for count in (127, 128, 255)),
    (600, make_text(3, 20_000)),
    (601, "it's<|endoftext|>over <|ENDOFTEXT|>"),
    *[(700, "the same row")] * 3,
    (None, "no id"),
]


@pytest.mark.parametrize(
    "vocabulary", [WORD_VOCABULARY, BYTE_VOCABULARY], ids=["wordwise", "whole texts"]
)
def test_packs_every_token_exactly_once_without_gaps(spark, vocabulary):
    packer = BestFit(max_tokens=128)
    packed_df = pack_documents(
        make_documents(spark, ROWS), vocabulary, packer, shard_bytes=50_000
    ).checkpoint()
    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected = []
    sequences = defaultdict(list)
    for doc_id, text in ROWS:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        for piece_index, piece_tokens in enumerate(batched(token_ids, 128)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    128 * piece_index,
                    len(piece_tokens),
                    np.array(piece_tokens, "<u4").tobytes(),
                )
            )
    pieces = sorted(packed_df.collect(), key=lambda row: row.offset)
    assert sorted((row[:5] for row in pieces), key=repr) == sorted(expected, key=repr)

    for row in pieces:
        sequences[row.sequence_id].append(row)
    assert len(sequences) <= sum(row.length for row in pieces) / 128 + 6
    for sequence in assemble_sequences(packed_df).collect():
        piece_tokens = sequences.pop(sequence.sequence_id)
        *starts, end = accumulate((row.length for row in piece_tokens), initial=0)
        assert sequence.offsets == starts and end <= 128
        assert sequence.ids == b"".join(row.ids for row in piece_tokens)
    assert not sequences


def make_texts_with_lengths(spark, length_expr, num_docs):
    """Create documents in eight partitions, with token counts from SQL expression ``length_expr``."""
    ids_df = spark.range(0, num_docs, 1, 8)
    return ids_df.selectExpr(
        "id AS doc_id", f"repeat('a ', int({length_expr}) - 1) AS text"
    )


def test_packs_mixed_lengths_with_minimal_shuffle(spark):
    docs_df = make_texts_with_lengths(
        spark, "1 + pow(pmod(xxhash64(id), 100), 2) / 100", 6_000
    )
    packed_pdf = pack_documents(
        docs_df, WORD_VOCABULARY, BestFit(max_tokens=128), shard_bytes=30_000
    ).toPandas()
    shuffled_tokens = packed_pdf.length[
        packed_pdf.sequence_id >= packing._FIRST_REPACKED_ID
    ].sum()
    assert (
        0 < shuffled_tokens < 0.15 * packed_pdf.length.sum()
        and len(packed_pdf) == 6_000
    )
    seq_lengths = packed_pdf.groupby("sequence_id").length.sum()
    assert (
        seq_lengths.max() == 128 and len(seq_lengths) <= 1.003 * seq_lengths.sum() / 128
    )


def test_length_sorted_input_does_not_reduce_packing_efficiency(spark):
    docs_df = make_texts_with_lengths(spark, "if(id < 200, 72, 8)", 1_600)
    packed_pdf = pack_documents(
        docs_df, WORD_VOCABULARY, BestFit(max_tokens=128)
    ).toPandas()
    assert packed_pdf.groupby("sequence_id").length.sum().tolist() == [128] * 200


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(make_documents(spark, []), WORD_VOCABULARY).collect() == []


def test_wordwise_mode_rejects_whitespace_preserving_tokenizer(spark):
    docs_df = spark.sql("SELECT 1L AS doc_id, '' AS text")
    with pytest.raises(ValueError, match="cannot be wordwise"):
        tokens.tokenize_pieces(docs_df, replace(BYTE_VOCABULARY, wordwise=True), 8)


@pytest.fixture(scope="module")
def encoder():
    return tokens._Encoder(Tokenizer.from_file(WORD_VOCABULARY.path).to_str())


@settings(deadline=None, database=None)
@given(st.lists(st.text(CHARACTERS), min_size=1))
def test_cached_wordwise_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.wordwise(pa.array(texts)).equals(encoder.whole(pa.array(texts)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=80), st.sampled_from(["norm", "dot"]))
def test_respects_capacity_and_opens_sequences_only_when_needed(lengths, rule):
    packer = BestFit(max_tokens=64, max_documents=4, max_attention=1_600, rule=rule)
    assert packer.piece_tokens == 40
    loads = defaultdict(int)
    for length, sequence_id in zip(lengths, packer.place(np.array(lengths))[0]):
        demand = np.array([length, 1, length**2])
        assert sequence_id in loads or all(
            (load + demand > packer.capacity).any() for load in loads.values()
        )
        loads[sequence_id] += demand
        assert (loads[sequence_id] <= packer.capacity).all()


def test_weights_control_which_capacity_dimension_is_scored():
    lengths = np.array([8, 3, 3, 1])
    by_tokens, by_documents = (
        BestFit(10, 3, weights=weights).place(lengths)[0]
        for weights in ((1, 0, 0), (0, 1, 0))
    )
    assert (by_tokens.tolist(), by_documents.tolist()) == ([0, 1, 1, 0], [0, 1, 1, 1])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 11), max_size=40), st.sampled_from(["norm", "dot"]))
def test_placement_matches_best_fit_reference(lengths, rule):
    packer = BestFit(
        max_tokens=16, max_documents=4, max_attention=128, weights=(4, 2, 1), rule=rule
    )
    capacity, residuals, expected = (16, 4, 128), [], []
    for demand in ((length, 1, length**2) for length in lengths):
        costs = {
            sequence_id: sum(
                weight
                * ((free - required) ** 2 if rule == "norm" else free * required)
                / limit**2
                for weight, free, required, limit in zip(
                    packer.weights, residual, demand, capacity
                )
            )
            for sequence_id, residual in enumerate(residuals)
            if all(free >= required for free, required in zip(residual, demand))
        }
        best_id = min(costs, key=costs.get, default=len(residuals))
        residuals += [] if costs else [capacity]
        expected.append((best_id, 16 - residuals[best_id][0]))
        residuals[best_id] = [
            free - required for free, required in zip(residuals[best_id], demand)
        ]
    assert list(zip(*packer.place(np.array(lengths, int)))) == expected
