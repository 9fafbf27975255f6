import hashlib
from collections import Counter

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm import fill_in_middle as infill
from riskframe.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    restore_text,
    find_unit_end_offsets,
)
from tests.llm.made_up import (
    ODD_TEXTS,
    make_documents,
    get_physical_plan,
    make_text,
    untouched,
)

UNITS = [infill.CODE_POINT, infill.GRAPHEME, infill.WORD, infill.LINE, r"(\d)+"]
# Markers, partial markers that could combine at a split point, and multi-code-point graphemes.
EDGE_CASE_TEXTS = [
    "a<P>b",
    "<S>",
    "x <M>",
    "<<P",
    "S><S",
    "M>P><",
    "<>" * 9,
    "🇫🇷🇩🇪👩‍👩‍👧é\r\n\n\nz",
]


def reference_units(text, unit):
    pattern = regex.compile(unit, regex.DOTALL)
    units = []
    offset = 0
    while offset < len(text):
        match = pattern.match(text, offset)
        units.append(match[0] if match else text[offset])
        offset += len(units[-1])
    return units


def reference_example(doc_id, text, config):
    text, (prefix_marker, suffix_marker, middle_marker) = text or "", config.markers
    units = text if config.unit == "." else reference_units(text, config.unit)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    if (
        not text
        or any(m in text for m in config.markers)
        or draws[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "psm"
    output = prefix_marker + prefix + suffix_marker + suffix + middle_marker + middle
    if draws[3] % 100 < config.spm_percent:
        form = "spm"
        output = (
            suffix_marker + suffix + prefix_marker + prefix + middle_marker + middle
        )
    return len(units), form, len(prefix), len(middle), output


def assert_matches_reference(spark, rows, config):
    examples_df = fill_in_middle(make_documents(spark, rows), config)
    result_rows = examples_df.withColumn("restored", restore_text(config)).collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(rows)
    for row in result_rows:
        actual = (row.units, row.form, row.prefix_chars, row.middle_chars, row.output)
        assert actual == reference_example(row.doc_id, row.text, config)
        assert row.restored == (row.text or "") and untouched(row)
    return result_rows


@pytest.mark.parametrize("unit", UNITS)
def test_matches_reference_and_round_trips(spark, unit):
    texts = [
        *ODD_TEXTS,
        *EDGE_CASE_TEXTS,
        make_text(1, 30).replace("th ", "\n"),
        make_text(2, 30, "cc"),
    ] * 25
    rows = [
        *enumerate(texts, -50),
        (None, "no id"),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    assert {
        row.form for row in assert_matches_reference(spark, rows, InfillingConfig(unit))
    } == {"plain", "psm", "spm"}


def test_percentages_seed_and_markers_are_configurable(spark):
    markers = ("<|prefix|>", "[é]", "<|😀|>")
    config = InfillingConfig(percent=50, spm_percent=100, seed=9, markers=markers)
    form_counts = Counter(
        row.form
        for row in assert_matches_reference(
            spark, [*enumerate(EDGE_CASE_TEXTS * 50)], config
        )
    )
    assert form_counts.keys() == {"plain", "spm"} and 170 < form_counts["spm"] < 230


def test_splits_text_longer_than_matching_window(spark):
    assert_matches_reference(
        spark,
        [(doc_id, "é😀 line\n" * 300_000) for doc_id in range(2)],
        InfillingConfig(percent=100),
    )


@given(st.text("ab1 \r\ń🇫🇷‍👩"), st.sampled_from(UNITS), st.integers(1, 9))
def test_unit_end_offsets_are_independent_of_window_size(text, unit, window_size):
    end_offsets = list(
        find_unit_end_offsets(InfillingConfig(unit).repeated_unit, text, window_size)
    )
    assert [
        text[start:stop] for start, stop in zip([0, *end_offsets], end_offsets)
    ] == reference_units(text, unit)


def test_overwrites_existing_output_columns_without_shuffle(spark):
    docs_df = make_documents(
        spark, [(3, "some text", 1)], "units long, output string, form int"
    )
    examples_df = fill_in_middle(
        docs_df, id_column="units", text_column="output"
    ).filter("units > 0")
    assert (
        examples_df.first().output
        == reference_example(3, "some text", InfillingConfig())[-1]
    )
    assert (
        "Exchange" not in get_physical_plan(examples_df)
        and get_physical_plan(examples_df).count("ArrowEvalPython") == 1
    )


def test_empty_input_returns_no_examples(spark):
    assert assert_matches_reference(spark, [], InfillingConfig()) == []


@pytest.mark.parametrize(
    "settings",
    [
        {"percent": 101},
        {"unit": "a*"},
        {"markers": ("<P>", "<P>", "<M>")},
        {"markers": ("", "<S>", "<M>")},
        {"markers": ("ab", "bc", "<M>")},
        {"markers": ("##", "<S>", "<M>")},
    ],
)
def test_rejects_invalid_or_irreversible_config(settings):
    with pytest.raises(ValueError):
        InfillingConfig(**settings)
