"""Tests for the predefined queries and the corpus pipeline, using the smallest bundled datasets."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskframe.llm import queries, queries_sql
from tests.comparison import assert_same_rows
from tests.llm.made_up import ODD_TEXTS, make_documents, make_text, untouched
from tests.llm.test_packing import WORD_VOCABULARY
from tests.llm.test_secret_scan import HEX, reference_spans
from tests.llm.test_simhash import reference_fingerprint

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def run(spark, small_tables):
    """Return a function that runs a query and joins its result to the documents and labels."""
    docs, labels = (
        pd.read_parquet(f"{small_tables}/{n}.parquet") for n in ("documents", "labels")
    )

    def run_and_join(query):
        result = query(spark, small_tables).toPandas()
        assert set(result.doc_id) == set(docs.doc_id)
        if "held_out" in result:
            hash_buckets = result.doc_id.map(
                lambda key: zlib.crc32(str(key).encode()) % 4
            )
            assert result.held_out.equals(hash_buckets == 2)
        return result.merge(docs).merge(labels, how="left")

    return run_and_join


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (queries.nearest_embeddings, "embeddings", queries_sql.NEAREST_EMBEDDINGS),
        (queries.archived_pages, "pages", queries_sql.ARCHIVED_PAGES),
        (queries.infilling_examples, "documents", queries_sql.INFILLING_EXAMPLES),
    ],
    ids=["nearest embeddings", "archived pages", "infilling examples"],
)
def test_query_matches_sql_with_duplicates(
    spark, small_tables, tmp_path, query, table, statement
):
    with duckdb.connect() as connection:
        source = connection.read_parquet(f"{small_tables}/{table}.parquet")
        key = source.columns[0]
        source.union(
            source.limit(20).select(f"* REPLACE ({key} - 10000 AS {key})")
        ).create(table)
        connection.table(table).write_parquet(str(tmp_path / f"{table}.parquet"))
        assert_same_rows(
            query(spark, str(tmp_path)).toArrow(), pa.table(connection.sql(statement))
        )


def test_near_duplicates_returns_hex_fingerprints(run):
    result = run(queries.near_duplicates)
    assert result.fingerprint.equals(
        result.text.map(lambda text: f"{reference_fingerprint(text):016x}")
    )
    assert (result.component_id <= result.groupby("text").doc_id.transform("min")).all()


def test_language_id_held_out_accuracy(run):
    held_out = run(queries.languages).query("held_out")
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97


def test_toxicity_held_out_precision_and_recall(spark, small_tables):
    data_dir = Path(small_tables).with_name("sf0.1")
    scored = queries.toxicity_scores(spark, str(data_dir)).toPandas()
    held_out = scored.query("held_out").merge(
        pd.read_parquet(data_dir / "labels.parquet")
    )
    true_pos = (held_out.predicted * held_out.toxic).sum()
    assert (
        true_pos / held_out.toxic.sum() > 0.85
        and true_pos / held_out.predicted.sum() > 0.85
    )


def test_quality_sample_keeps_high_quality_documents(run):
    labelled = run(queries.quality_sample).dropna()
    assert (labelled.keep == labelled.quality).mean() > 0.9


def test_packed_piece_checksums_match_token_ids(run):
    pieces = run(queries.packed_pieces)
    tokenizer = Tokenizer.from_file(WORD_VOCABULARY.path)
    for piece in pieces.itertuples():
        ids = np.array(
            [*tokenizer.encode(piece.text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][:4096])
    assert pieces.sequence_id.nunique() == np.ceil(pieces.length.sum() / 4096)


def test_secret_digests_match_reference_spans(run):
    for row in run(queries.secret_spans).itertuples():
        spans = reference_spans(row.text, whole_matches=True)
        encoded = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(encoded).encode()).hexdigest()
        assert set(encoded) <= set(row.spans.split(","))
        assert Counter(
            assign=row.n_assign, access=row.n_access, hex=row.n_hex
        ) == Counter(kinds)


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # Fake test credentials; the second value is one character below the minimum length.
    rows = [(1, f'😀 Token = "{HEX}" password=made-up-one', None, None, None)]
    make_documents(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    [row], spans = (
        queries.secret_spans(spark, str(tmp_path)).collect(),
        "assign:2:27,hex:11:27",
    )
    assert row == (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_each_pipeline_stage_applies_its_transformation(spark):
    texts = {key: make_text(key, 60) for key in range(10, 70)}
    # The password and the gibberish text below are both synthetic test data.
    texts |= {
        70: f"{make_text(70, 60)} password={HEX}",
        71: texts[10].upper(),
        72: make_text(72, 9_000),
    }
    rows = [(key, text, "aa", "ab"[key % 2], len(text)) for key, text in texts.items()]
    rows += [
        rows[1],
        *((None, text, None, None, None) for text in [*ODD_TEXTS[:3], "qxzj 123"]),
    ]
    docs = make_documents(spark, rows, DOCUMENT_SCHEMA)
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = stage(spark, docs, "").checkpoint()
        outputs.append(docs.collect())
        assert docs.dtypes == input_dtypes and all(map(untouched, outputs[-1]))
    identified, deduped, redacted, mixed = (
        Counter(row.doc_id for row in out) for out in outputs
    )
    assert identified == Counter([*texts, 11])
    assert deduped == redacted == Counter(texts.keys() - {71})
    changed = [
        (row.text, row.n_chars) for row in outputs[2] if row.text != texts[row.doc_id]
    ]
    assert changed == [(texts[70].replace(HEX, "[SECRET]"), len(texts[70]) - 8)]
    assert mixed.keys() <= redacted.keys() and max(mixed.values()) == 2
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert Counter(row.doc_id for row in packed if row.piece == 0) == mixed


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, stage):
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "12 + 34",
        5: make_text(5, 40),
        6: make_text(6, 30_000, "bb"),
    }
    rows = [(key, text, None, None, None) for key, text in texts.items()]
    result = stage(
        spark, make_documents(spark, [*rows, rows[4]], DOCUMENT_SCHEMA), ""
    ).collect()
    counts = Counter(row.doc_id for row in result)
    assert name == "best_fit_packing" or all(map(untouched, result))
    if name == "language_id":
        assert counts == {5: 2, 6: 1}
    elif name == "simhash_near_dedup":
        assert counts == {1: 1, 4: 1, 5: 1, 6: 1}
    elif name == "secret_scan":
        lengths = {
            key: None if text is None else len(text) for key, text in texts.items()
        }
        assert (
            len(result) == 7 and {row.doc_id: row.n_chars for row in result} == lengths
        )
    elif name == "source_mixing":
        assert 2 <= counts.pop(5) <= 4 and counts[6] >= 1 and max(counts.values()) <= 2
    else:
        assert counts[5] == 2 and [row.length for row in result if row.doc_id <= 2] == [
            1,
            1,
        ]


def test_standard_packing_is_limited_only_by_token_count(spark):
    packed = queries.standard_packing(
        make_documents(spark, [(key, None) for key in range(4_096)])
    )
    assert packed.select("sequence_id").distinct().count() == 1


def test_pipeline_handles_empty_table(spark, tmp_path):
    make_documents(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
