import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.importance import (
    fit_importance,
    gumbel_top_k,
    add_importance_weights,
)
from tests.llm.made_up import ODD_TEXTS, make_documents, make_text, untouched


def text(seed):
    """Generate synthetic text, corrupted with junk symbols for every third seed."""
    return (
        make_text(seed, 80) if seed % 3 else make_text(seed, 80).replace(" ", "### | ")
    )


def test_weights_match_unhashed_ngram_reference(spark):
    def extract_ngrams(*texts):
        return [
            ngram
            for words in map(str.split, texts)
            for ngram in (*words, *pairwise(words))
        ]

    texts = [text(seed % 2)[: 20 + 9 * seed] for seed in range(9)]
    num_buckets = 1 << 20
    raw_df = make_documents(spark, enumerate(texts))
    model = fit_importance(raw_df, raw_df.filter("doc_id % 2 = 1"), buckets=num_buckets)
    spaced_texts = [re.sub("(#+)", r" \1", doc_text) for doc_text in texts]
    raw_counts = Counter(extract_ngrams(*spaced_texts))
    target_counts = Counter(extract_ngrams(*spaced_texts[1::2]))

    def raw_probability(ngram):
        return (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)

    def smoothed_ratio(ngram):
        return (target_counts[ngram] + 10) / (
            raw_probability(ngram) * target_counts.total() + 10
        )

    empty_bucket_mass = (
        (num_buckets - len(raw_counts)) * smoothed_ratio(None) * raw_probability(None)
    )
    normalizer = empty_bucket_mass + sum(
        smoothed_ratio(ngram) * raw_probability(ngram) for ngram in raw_counts
    )
    for row in add_importance_weights(raw_df, model).collect():
        log_ratios = [
            math.log(smoothed_ratio(ngram) / normalizer)
            for ngram in extract_ngrams(spaced_texts[row.doc_id])
        ]
        assert (row.n_grams, row.log_weight) == pytest.approx(
            (len(log_ratios), sum(log_ratios))
        )


def test_resampling_selects_unseen_texts_similar_to_target(spark):
    raw_df = make_documents(
        spark, [*((seed, text(seed)) for seed in range(300)), (None, None)]
    )
    model = fit_importance(raw_df, raw_df.filter("doc_id % 3 = 1"), buckets=512)
    rows = [(seed, text(seed)) for seed in range(300, 360)]
    rows += [(None, None), (0, " "), (1, make_text(0, 50_000))]
    result_rows = gumbel_top_k(
        add_importance_weights(make_documents(spark, rows), model), 41
    ).collect()
    assert len(result_rows) == len(rows) and all(map(untouched, result_rows))
    assert all(row.selected == bool((row.doc_id or 0) % 3) for row in result_rows)
    assert {(row.n_grams, row.log_weight) for row in result_rows if not row.doc_id} == {
        (0, 0)
    }

    batch = pa.array(
        [doc_text or "" for doc_text in ODD_TEXTS] + ["a b, c", "a b", "b, c", "b"]
    )
    batch_results = model.weigh(batch).to_pylist()
    assert batch_results == [
        model.weigh(batch[i : i + 1])[0].as_py() for i in range(len(batch))
    ]
    total, left, right, overlap = (
        result["log_weight"] for result in batch_results[-4:]
    )
    assert batch_results[-4]["n_grams"] == 7 and total == pytest.approx(
        left + right - overlap
    )


def test_samples_rows_in_proportion_to_weight(spark):
    weighted_df = spark.range(90_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 3) AS log_weight"
    )
    sampled_ids = (
        gumbel_top_k(weighted_df, 3_000)
        .filter("selected")
        .toArrow()["doc_id"]
        .to_numpy()
    )
    assert len(sampled_ids) == 3_000
    np.testing.assert_allclose(
        np.bincount(sampled_ids % 3), [500, 1_000, 1_500], rtol=0.12
    )


@pytest.mark.parametrize(("k", "expected"), [(0, []), (1, [1, 1]), (9, [1, 1, 2])])
def test_selects_duplicates_together_and_skips_null_or_nan_weights(spark, k, expected):
    rows = [(1, 99.0), (1, 99.0), (2, 0.0), (3, None), (4, math.nan)]
    result_rows = gumbel_top_k(
        make_documents(spark, rows, "doc_id long, log_weight double"), k
    ).collect()
    assert sorted(row.doc_id for row in result_rows if row.selected) == expected


def test_empty_input_yields_zero_log_ratios(spark):
    empty_df = make_documents(spark, [])
    model = fit_importance(empty_df, empty_df)
    assert not model.log_ratios.any()
    assert gumbel_top_k(add_importance_weights(empty_df, model), 5).collect() == []
