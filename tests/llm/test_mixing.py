import math
import re
from collections import Counter
from itertools import cycle

import pytest

from riskframe.llm.mixing import emit_copies, plan_mix
from tests.llm.made_up import ODD_TEXTS, make_documents, make_text, untouched

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web", "web", "web", "Zoo", "books", "été", None, "web", "code", "books"]
ROWS = [
    *(
        (doc_id, make_text(doc_id, 1 + doc_id % 23), source)
        for doc_id, source in zip(range(600), cycle(SOURCES))
    ),
    *((None, text, "code") for text in ODD_TEXTS),
    *[(700, "the same row", "web")] * 40,
    (701, make_text(0, 30_000), "long"),
    (702, None, "silent"),
]


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(source_sizes, weights, budget):
    capped = {}
    while True:
        remaining = budget * sum(source_sizes.values()) - sum(capped.values())
        uncapped = {
            source: weights[source] for source in source_sizes if source not in capped
        }
        targets = {
            source: remaining * weight / (sum(uncapped.values()) or 1)
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_valid_mixing_plan(plan_rows, weights, budget):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan_rows:
        source_sizes[row.source] += count_words(row.text)
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(source_sizes, weights, budget)
    assert Counter(row[:3] for row in plan_rows) == Counter(ROWS)
    for row in plan_rows:
        assert (row.size, row.source_size) == (
            count_words(row.text),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        sampling_rate = row.target / max(row.source_size, 1)
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 2
        assert abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source]
        assert untouched(row, "size", "copies")


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(spark, ROWS, SCHEMA)


@pytest.fixture(scope="module")
def planned(docs):
    return plan_mix(docs, (5, 2, 1), budget=0.4).checkpoint()


def test_sources_meet_targets_after_budget_redistribution(planned):
    sources = [*sorted({source for *_, source in ROWS} - {None}), None]
    assert_valid_mixing_plan(
        planned.collect(), dict(zip(sources, cycle((5, 2, 1)))), 0.4
    )


def test_named_weights_with_budget_exceeding_all_caps(docs):
    weights = {"web": 3, None: 1, "absent": 9}
    assert_valid_mixing_plan(
        plan_mix(docs, weights, budget=3).collect(), Counter(weights), 3
    )


def test_mix_is_independent_of_partitioning(spark, docs, planned):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        result_rows = emit_copies(
            plan_mix(docs.coalesce(1), (5, 2, 1), budget=0.4)
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    expected = [row[:3] for row in planned.collect() for _ in range(row.copies)]
    assert Counter(row[:3] for row in result_rows) == Counter(expected)


def test_empty_input_returns_empty_mix(spark):
    assert emit_copies(plan_mix(make_documents(spark, [], SCHEMA), [1])).collect() == []


def test_copy_counts_follow_systematic_sampling(spark):
    plan_pdf = plan_mix(
        make_documents(spark, ROWS, SCHEMA), (3, 2), budget=0.9
    ).toPandas()
    for _, source_pdf in plan_pdf.query("source_size > 0").groupby(
        "source", dropna=False
    ):
        by_size = source_pdf.assign(
            expected=source_pdf.target / source_pdf.source_size
        ).groupby("size")
        cumulative = by_size[["expected", "copies"]].sum().cumsum()
        # floor(offset + expected) = copies constrains the offset to [residual, residual + 1).
        residuals = [0, *(cumulative.copies - cumulative.expected)]
        assert max(residuals) < min(residuals) + 1 + 1e-4
