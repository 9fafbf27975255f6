from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import language
from riskframe.llm.language import NUM_PROBES, fit_language_filters, identify_language
from tests.llm.made_up import SYLLABLES, make_documents, make_text, untouched

SCHEMA = "doc_id long, text string, lang string"

# Extra languages, each with its own script, so the language bitmask needs more than one byte.
SCRIPTS = {
    f"x{n}": "".join(chr(0x4E00 + 50 * n + i * i % 7) for i in range(40))
    for n in range(7)
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (seed, make_text(seed, 80, lang), lang)
        for seed in range(40)
        for lang in SYLLABLES
    ]
    rows += [(1, text, lang) for lang, text in SCRIPTS.items()]
    rows += [
        (None, None, "aa"),
        (2, "", "mute"),
        (3, "qqq", None),
        (4, make_text(0, 80, "bb"), "aa"),
    ]
    return fit_language_filters(make_documents(spark, rows, SCHEMA))


def test_identifies_language_of_unseen_texts(spark, filters):
    expected_langs = {
        make_text(seed, 4, lang): lang for seed in range(100, 140) for lang in SYLLABLES
    }
    expected_langs |= {text[3:20]: lang for lang, text in SCRIPTS.items()}
    expected_langs |= {
        f"{make_text(0, 500)} {make_text(1, 50_000, 'cc').upper()}": "cc"
    }
    non_alpha_texts = [None, "", " \n", "12 + 34 😀", "\u0301"]
    rows = [
        (None, text, "wrong")
        for text in [*expected_langs, *non_alpha_texts, "qxzj jzxq"]
    ] * 2
    result_rows = identify_language(
        make_documents(spark, rows, SCHEMA), filters
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert untouched(row, "score")
        if row.text in expected_langs:
            assert row.lang_pred == expected_langs[row.text] and 0.7 < row.score <= 1
        elif row.text in non_alpha_texts:
            assert (row.lang_pred, row.score) == ("und", 0)
        else:
            assert row.lang_pred in filters.languages and row.score < 0.2


def test_estimates_and_corrects_for_false_positive_rate(filters):
    unseen_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 200_000)
    hit_rates = np.unpackbits(
        filters.containing(unseen_hashes), axis=1, bitorder="little"
    ).mean(axis=0)
    np.testing.assert_allclose(
        hit_rates[: len(filters.languages)], filters.chance, atol=1e-3
    )

    masks = filters.masks.copy()
    fp_rates = filters.chance.copy()
    masks[:, 0] |= np.random.default_rng(1).random(len(masks)) < 0.9
    fp_rates[0] = np.mean(masks[:, 0] & 1) ** NUM_PROBES
    majority_lang, minority_lang = filters.languages[1:3]
    mixed_text = pa.array(
        [f"{make_text(7, 600, majority_lang)} {make_text(8, 400, minority_lang)}"]
    )
    saturated_filters = replace(filters, masks=masks)
    assert (
        saturated_filters.predict(mixed_text)[0]["lang_pred"].as_py()
        == filters.languages[0]
    )
    assert (
        replace(saturated_filters, chance=fp_rates)
        .predict(mixed_text)[0]["lang_pred"]
        .as_py()
        == majority_lang
    )


def test_sparse_filters_match_exact_sets_of_typical_ngrams(spark, monkeypatch):
    def extract_ngrams(text):
        words = [f" {word} " for word in text.split()]
        return [
            w[i : i + n]
            for w in words
            for n in (2, 3, 4)
            for i in range(len(w) - n + 1)
        ]

    rows = [
        (seed, make_text(seed, 30, lang), lang)
        for seed in range(3)
        for lang in SYLLABLES
    ]
    docs_df = make_documents(spark, rows, SCHEMA)
    ngram_counts = defaultdict(Counter)
    for _, text, lang in rows:
        ngram_counts[lang].update(extract_ngrams(text))

    def is_typical(ngram, lang):
        frequencies = {
            other: counts[ngram] / counts.total()
            for other, counts in ngram_counts.items()
        }
        return frequencies[lang] >= max(1e-6, 0.2 * max(frequencies.values()))

    sparse_filters = fit_language_filters(docs_df, false_positives=1e-7)
    texts = [
        f"{make_text(seed, 9, lang)} {make_text(seed, 5)}"
        for seed in (8, 9)
        for lang in SYLLABLES
    ]
    expected = [
        [
            np.mean([is_typical(ngram, lang) for ngram in extract_ngrams(text)])
            for text in texts
        ]
        for lang in sparse_filters.languages
    ]
    assert sparse_filters.chance.max() <= 1e-7
    np.testing.assert_allclose(
        sparse_filters.coverage(pa.array(texts)), expected, atol=1e-6
    )
    monkeypatch.setattr(language, "MAX_FILTER_BYTES", sparse_filters.masks.nbytes - 1)
    with pytest.raises(ValueError, match="too large"):
        fit_language_filters(docs_df, false_positives=1e-7)


def test_tie_break_prefers_language_with_more_training_text(filters):
    empty_filters = replace(filters, masks=np.zeros_like(filters.masks))
    assert empty_filters.predict(pa.array(["a"])).to_pylist() == [
        {"lang_pred": filters.languages[0], "score": 0}
    ]


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_documents(spark, [], SCHEMA)
    filters = fit_language_filters(empty_df)
    assert (
        filters.predict(pa.array(["word", ""])).field("lang_pred").to_pylist()
        == ["und"] * 2
    )
    assert filters.predict(pa.array([""])).field("score").to_pylist() == [0]
    assert identify_language(empty_df, filters).collect() == []
