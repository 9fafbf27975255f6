"""Test documents in artificial languages. All text here is synthetic."""

from __future__ import annotations

import random

from riskframe.session import create_small_dataframe

SYLLABLES = {
    "aa": "th er on an ing ly ou st wh ed".split(),
    "bb": "sch ü keit ung ö pf ge ver ß ei".split(),
    "cc": "ми ла ро ст ны ко ва же ду пя".split(),
}

# Edge cases: null, empty and blank text, unusual whitespace, non-ASCII letters, and no letters.
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "É\u00a0é \x1c 😀 İi\x00ΑΣ e\u0301",
    "12 + 34 = 46",
]

# Extra columns whose names collide with output or intermediate columns, or require quoting.
CLASHING_COLUMNS = [
    "score",
    "Size",
    "copies",
    "count",
    "id",
    "row",
    "_key",
    "_fields",
    "_slice",
    "a.b`c",
]


def make_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents(spark, rows, schema: str = "doc_id long, text string"):
    """Create a three-partition DataFrame with each of ``CLASHING_COLUMNS`` set to ``"extra"``."""
    extra_fields = "".join(
        f", `{name.replace('`', '``')}` string" for name in CLASHING_COLUMNS
    )
    padded_rows = [(*row, *["extra"] * len(CLASHING_COLUMNS)) for row in rows]
    return (
        create_small_dataframe(spark, padded_rows, schema + extra_fields)
        .repartition(3)
        .checkpoint()
    )


def untouched(row, *output_columns: str) -> bool:
    return all(
        row[name] == "extra"
        for name in CLASHING_COLUMNS
        if name.lower() not in output_columns
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
