"""Detect and redact credentials in text using only native column expressions.

Regex rules detect secrets with known formats. Other secrets are detected as long strings containing
a window with high Shannon entropy for its character class. Spans are zero-based code point offsets
with an exclusive end. No shuffle is required.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    element_at,
    exists,
    flatten,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from riskframe.functions.columns import with_column_evaluated_once
from riskframe.llm.arrays import let, long_array, prefix_scan
from riskframe.llm.rows import column, text_or_empty


@dataclass(frozen=True)
class Rule:
    """A regex rule that captures a secret of at least ``min_length`` characters in ``group``.

    The capture group must extend to the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its entropy threshold, in bits per character.

    A run of ``alphabet`` characters is reported if any window in it reaches ``min_entropy``.
    """

    kind: str
    alphabet: str
    min_entropy: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Each threshold is about two standard deviations below the mean entropy of 20 random characters
# from the class.
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + string.digits, 3.45),
    CharacterClass("entropy_base36", string.ascii_lowercase + string.digits, 3.45),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.75
    ),
)

# Don't treat 20+ lowercase alphanumeric characters as a word if they contain multiple digit runs.
_NOT_KEY_LOOKAHEAD = r"(?!(?=[a-z0-9]{20})[a-z]*+[0-9]++[a-z]++[0-9])"
_WORDS_PATTERN = (
    _NOT_KEY_LOOKAHEAD
    + r"(?:[A-Z][a-z]++|[a-z]{3,}+|[0-9]++|[-_/+]"
    + _NOT_KEY_LOOKAHEAD
    + r"[a-z]*+)++"
)

# Common false positives for entropy-based detection.
ALLOW_LIST = (
    _WORDS_PATTERN,  # words, numbers, names and paths
    r"[A-Z_/+-]++",  # uppercase words
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r".*\p{Alnum}EXAMPLE(?:KEY)?",  # example keys in documentation
)

# Substrings that mark the surrounding alphanumeric run as a placeholder.
PLACEHOLDER_MARKERS = (
    "example",
    "sample",
    "placeholder",
    "dummy",
    "abcdefgh",
    "01234567",
)

# Long runs are scanned in batches of this many windows, stopping at the first high-entropy batch.
WINDOWS_PER_BATCH = 256

_FIXED_POINT = 1 << 30


def _find_match_spans(
    text: Column,
    pattern: str,
    predicate: Callable[[Column], Column],
    group: int = 0,
    whole_match: bool = False,
) -> Column:
    """Return ``start``, ``end`` and ``value`` for each match whose value satisfies ``predicate``.

    Matches are leftmost and non-overlapping. ``value`` is the captured ``group``; the span covers
    that group, or the entire match if ``whole_match`` is set. Spark does not return match offsets,
    so they are computed as a cumulative sum of match and gap lengths. Text with no qualifying match
    is scanned only once.
    """

    def build_spans(values: Column, matches: Column, ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            start = ends[i] - length(matches[i] if whole_match else value)
            return struct(
                start.alias("start"), ends[i].alias("end"), value.alias("value")
            )

        return F.filter(
            transform(values, build_span), lambda span: predicate(span["value"])
        )

    def locate_matches(values: Column, matches: Column) -> Column:
        lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        return let(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda ends: build_spans(values, matches, ends),
        )

    def extract_spans(values: Column) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 0) if group else values
        spans = let(matches, lambda full_matches: locate_matches(values, full_matches))
        return when(exists(values, predicate), spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), group), extract_spans)


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits, over all sliding windows of ``window`` characters.

    ``value`` must be at least ``window`` characters long. Character counts are updated
    incrementally as the window slides. Entropy is derived from the sum of c * log2(c) over the
    counts c, which is stored in fixed point to avoid accumulating rounding error.
    """
    terms = [
        round(count * math.log2(count or 1) * _FIXED_POINT)
        for count in range(window + 1)
    ]
    deltas = long_array(terms[count + 1] - terms[count] for count in range(window))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def scan_windows(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = symbols[i]
            outgoing = coalesce(get(symbols, i - window), lit(-1))
            counts = acc["counts"]
            decrement = coalesce(get(deltas, get(counts, outgoing) - 1), lit(0))
            increment = get(
                deltas, counts[incoming] - (incoming == outgoing).cast("int")
            )
            total = acc["total"] - decrement + increment
            new_counts = transform(
                counts,
                lambda n, symbol: n
                + (symbol == incoming).cast("int")
                - (symbol == outgoing).cast("int"),
            )
            return make_state(
                new_counts, total, when(i >= window - 1, least(acc["lowest"], total))
            )

        zero = lit(0).cast("long")
        null_long = lit(None).cast("long")
        return aggregate(
            sequence(lit(0), size(symbols) - 1),
            make_state(array_repeat(lit(0), len(alphabet)), zero, null_long),
            slide_window,
            lambda acc: math.log2(window)
            - acc["lowest"] / float(window * _FIXED_POINT),
        )

    symbols = transform(split(value, ""), lambda char: instr(lit(alphabet), char) - 1)
    return let(symbols, scan_windows)


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret detector combining regex rules and entropy checks.

    Entropy checks skip strings that fully match an ``allow_list`` pattern. They also skip
    alphanumeric runs containing a placeholder marker from ``stand_ins``, though text beyond the
    next separator is checked independently. Matches of ``rules`` are always reported. Their spans
    cover only the secret unless ``whole_matches`` is set, which also includes the variable name.
    """

    rules: Sequence[Rule] = RULES
    classes: Sequence[CharacterClass] = CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    window: int = 20
    stand_ins: Sequence[str] = PLACEHOLDER_MARKERS
    whole_matches: bool = False

    def _run_of(self, alphabet: str) -> str:
        return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{self.window},}}"

    def _suspect(self, value: Column) -> Column:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in self.allow_list)
        return ~value.rlike(rf"\A(?:{allow_pattern})\z")

    def _without_stand_ins(self, value: Column) -> Column:
        """Replace placeholders in ``value`` with spaces, preserving character offsets."""
        markers = "|".join(map(re.escape, self.stand_ins)) or "(?!)"
        run_start = rf"(?<!\p{{Alnum}})(?=\p{{Alnum}}*?(?i:{markers}))"
        return regexp_replace(value, rf"(?:\G(?!\A)|{run_start})\p{{Alnum}}", " ")

    @staticmethod
    def _ranked(spans: Column, rank: int, offset: Column | int = 0) -> Column:
        return transform(
            spans,
            lambda span: struct(
                (span["start"] + offset).alias("start"),
                lit(rank).alias("rank"),
                (span["end"] + offset).alias("end"),
            ),
        )

    def _by_rule(self, text: Column, rule: Rule) -> Column:
        def meets_min_length(value: Column) -> Column:
            return length(value) >= rule.min_length

        return _find_match_spans(
            text, rule.pattern, meets_min_length, rule.group, self.whole_matches
        )

    def _by_class(self, candidate: Column, char_class: CharacterClass) -> Column:
        def meets_threshold(chunk: Column) -> Column:
            return (
                peak_entropy(chunk, char_class.alphabet, self.window)
                >= char_class.min_entropy
            )

        def has_high_entropy(run: Column) -> Column:
            lookahead = (
                f"(?=(.{{{self.window},{WINDOWS_PER_BATCH + self.window - 1}}}))"
            )
            chunks = regexp_extract_all(
                run["value"], lit(f"{lookahead}.{{1,{WINDOWS_PER_BATCH}}}")
            )
            return exists(chunks, meets_threshold)

        runs = _find_match_spans(
            candidate, self._run_of(char_class.alphabet), self._suspect
        )
        return F.filter(runs, has_high_entropy)

    def _by_entropy(self, text: Column) -> Column:
        """Extract candidates once, then search them for high-entropy runs of each class."""

        def scan_classes(value: Column, start: Column) -> Column:
            class_spans = (
                self._ranked(self._by_class(value, char_class), rank, start)
                for rank, char_class in enumerate(self.classes, len(self.rules))
            )
            return concat(*class_spans)

        def scan_candidate(candidate: Column) -> Column:
            cleaned = self._without_stand_ins(candidate["value"])
            return let(cleaned, lambda value: scan_classes(value, candidate["start"]))

        pattern = self._run_of(
            "".join(char_class.alphabet for char_class in self.classes)
        )
        return flatten(
            transform(_find_match_spans(text, pattern, self._suspect), scan_candidate)
        )

    def spans(self, text: Column) -> Column:
        """Return the ``kind``, ``start`` and ``end`` of each detected secret.

        Spans are sorted by start offset, then by the configured order of rules and classes. Spans
        of different kinds may overlap. Null text returns an empty array.
        """
        kinds = array(
            *(lit(detector.kind) for detector in (*self.rules, *self.classes))
        )

        def scan_text(value: Column) -> Column:
            rule_spans = [
                self._ranked(self._by_rule(value, rule), rank)
                for rank, rule in enumerate(self.rules)
            ]
            return concat(
                *rule_spans, *([self._by_entropy(value)] if self.classes else [])
            )

        return transform(
            sort_array(let(coalesce(text, lit("")), scan_text)),
            lambda span: struct(
                kinds[span["rank"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )


DEFAULT_SCANNER = SecretScanner()


def redact(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span with ``mask``, merging overlaps. ``spans`` must be sorted by start."""

    def rebuild_text(sorted_spans: Column, max_ends: Column, chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            sliced = transform(sequence(start, end - 1), lambda i: chars[i])
            return when(start < end, array_join(sliced, "")).otherwise("")

        def build_segment(span: Column, i: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(slice_text(start, span["start"]), lit(mask))
            return when(start <= span["start"], segment)

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def apply_mask(sorted_spans: Column) -> Column:
        # A character array allows random access; substring would rescan from the start each time.
        redacted = let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: let(
                split(text, ""),
                lambda chars: rebuild_text(sorted_spans, max_ends, chars),
            ),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    return let(spans, apply_mask)


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner = DEFAULT_SCANNER,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column containing the result of :meth:`SecretScanner.spans`."""
    return with_column_evaluated_once(
        docs, "secrets", scanner.spans(text_or_empty(text_column))
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = DEFAULT_SCANNER,
    *,
    mask: str = "[SECRET]",
    text_column: str = "text",
) -> DataFrame:
    """Replace secrets in ``text_column`` with ``mask``, preserving all rows and null values."""
    text = column(text_column).cast("string")
    return docs.withColumn(text_column, redact(text, scanner.spans(text), mask))
