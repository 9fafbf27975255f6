"""The fill-in-the-middle transform for training examples (Bavarian et al., 2022) and its inverse.

A text is split at two unit boundaries (code points, graphemes, words or lines), and the middle
part moves to the end. One ``fullmatch`` of ``(unit)*`` captures every repetition of the group, so
their end offsets give the unit count and both split points by indexing. Only those three numbers
are returned from the Python UDF; sampling, slicing and restoring are column expressions, and no
shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    conv,
    left,
    lit,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from riskframe.llm.arrays import let
from riskframe.llm.rows import column, text_or_empty, with_struct_fields

# Regex patterns for common units.
CODE_POINT = r"."
GRAPHEME = r"\X"
WORD = r"\S+\s*|\s+"
LINE = r"[^\n]+\n?|\n"

# Output formats: unchanged, prefix-suffix-middle or suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

# Code points per match. Limits memory, as the regex engine needs about 100 bytes per repetition.
MATCH_WINDOW = 1 << 20


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling rates, split unit and markers for the fill-in-the-middle transform.

    ``percent`` of the texts are transformed, and ``spm_percent`` of those put the suffix first. A
    code point that ``unit`` does not match is treated as its own unit. The prefix, suffix and
    middle ``markers`` must not overlap, so that no spurious marker can form at a part boundary.
    """

    unit: str = CODE_POINT
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("A percentage must lie between 0 and 100")
        if regex.fullmatch(self.unit, ""):
            raise ValueError("A unit may not be empty")
        has_nested_marker = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        has_partial_overlap = any(
            second.startswith(first[start:])
            for first, second in product(self.markers, repeat=2)
            for start in range(1, len(first))
        )
        if has_nested_marker or has_partial_overlap:
            raise ValueError(f"The markers overlap: {self.markers}")

    @property
    def repeated_unit(self) -> regex.Pattern:
        unit = self.unit if self.unit == CODE_POINT else f"(?>{self.unit}|.)"
        return regex.compile(f"({unit})*", regex.DOTALL)


DEFAULT_INFILLING = InfillingConfig()


def find_unit_end_offsets(
    repeated_unit: regex.Pattern, text: str, window: int = MATCH_WINDOW
) -> Sequence[int]:
    """Return the end offset of each unit in ``text``, matching ``window`` code points at a time.

    A window's last unit may be truncated, so the next window restarts at that unit.
    """
    offset_chunks, start, stop = [], 0, window
    while stop < len(text):
        if complete_ends := repeated_unit.fullmatch(text, start, stop).ends(1)[:-1]:
            offset_chunks.append(np.array(complete_ends, np.int32))
            start = complete_ends[-1]
        stop += window
    ends = repeated_unit.fullmatch(text, start).ends(1)
    return (
        np.concatenate([*offset_chunks, ends], dtype=np.int32)
        if offset_chunks
        else ends
    )


def _cuts(text: Column, draws: Sequence[Column], infilling: InfillingConfig) -> Column:
    """Return an array column of the unit count, prefix end offset and middle end offset."""
    repeated_unit = infilling.repeated_unit

    def find_splits(text_scalar: pa.StringScalar, *row_draws: int) -> list[int]:
        ends = find_unit_end_offsets(repeated_unit, text_scalar.as_py())
        counts = sorted(draw % (len(ends) + 1) for draw in row_draws)
        return [len(ends), *(ends[count - 1] if count else 0 for count in counts)]

    def find_batch_splits(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        splits = map(
            find_splits, texts, first_draws.to_pylist(), second_draws.to_pylist()
        )
        return pa.array(list(splits), pa.list_(pa.int32()))

    return arrow_udf(find_batch_splits, "array<int>")(text, *draws)


def fill_in_middle(
    docs: DataFrame,
    infilling: InfillingConfig = DEFAULT_INFILLING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each text's number of ``units``, its ``form`` and the transformed text as ``output``.

    ``prefix_chars`` and ``middle_chars`` count code points, and are null for the plain form. Null
    text is treated as empty. Texts that are empty or contain a marker stay plain. Split points and
    form are derived from the SHA-256 of the seed and the id, so results are deterministic, and rows
    without an id share the same random values. Long texts are never truncated.
    """
    text = text_or_empty(text_column)
    digest = sha2(concat(lit(f"{infilling.seed}:"), text_or_empty(id_column)), 256)
    draws = [
        conv(substring(digest, pos, 8), 16, 10).cast("long") for pos in (1, 9, 17, 25)
    ]
    is_plain = (text == "") | (draws[2] % 100 >= infilling.percent)
    for marker in infilling.markers:
        is_plain |= text.contains(marker)
    is_spm = draws[3] % 100 < infilling.spm_percent
    form = when(is_plain, PLAIN).when(is_spm, SPM).otherwise(PSM)

    def build_example(plan: Column) -> Column:
        form, (units, prefix_end, middle_end) = plan["form"], (
            plan["cuts"][i] for i in range(3)
        )
        parts = left(text, prefix_end), substr(text, middle_end + 1)
        parts += (substr(text, prefix_end + 1, middle_end - prefix_end),)
        prefix, suffix, middle = map(concat, map(lit, infilling.markers), parts)
        output = (
            when(form == PSM, concat(prefix, suffix, middle))
            .when(form == SPM, concat(suffix, prefix, middle))
            .otherwise(text)
        )
        return struct(
            units.cast("long").alias("units"),
            form.alias("form"),
            when(form != PLAIN, prefix_end).cast("long").alias("prefix_chars"),
            when(form != PLAIN, middle_end - prefix_end)
            .cast("long")
            .alias("middle_chars"),
            output.alias("output"),
        )

    plan = struct(form.alias("form"), _cuts(text, draws[:2], infilling).alias("cuts"))
    return with_struct_fields(docs, let(plan, build_example))


def restore_text(
    infilling: InfillingConfig = DEFAULT_INFILLING,
    output_column: str = "output",
    form_column: str = "form",
) -> Column:
    """Reconstruct the exact input text of :func:`fill_in_middle` from its output and form."""
    output = column(output_column)
    form = column(form_column)
    prefix_marker, suffix_marker, middle_marker = infilling.markers

    def extract_parts(first_marker: str, second_marker: str) -> list[Column]:
        context = substr(
            substring_index(output, middle_marker, 1), lit(len(first_marker) + 1)
        )
        first, second = (
            substring_index(context, second_marker, side) for side in (1, -1)
        )
        return [first, substring_index(output, middle_marker, -1), second]

    return (
        when(form == PSM, concat(*extract_parts(prefix_marker, suffix_marker)))
        .when(
            form == SPM, concat(*reversed(extract_parts(suffix_marker, prefix_marker)))
        )
        .otherwise(output)
    )
