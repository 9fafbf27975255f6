"""Tests for secret detection and redaction. All credentials in this file are fake."""

import base64
import math
import random
import re
import string
import time
from collections import Counter

import pytest
from pyspark.sql.functions import col

from riskframe.llm.secret_scan import (
    ALLOW_LIST,
    SecretScanner,
    find_secrets,
    peak_entropy,
    redact_secrets,
)
from tests.llm.made_up import (
    ODD_TEXTS,
    make_documents,
    get_physical_plan,
    make_text,
    untouched,
)

RANDOM_KEY = "qZ3vT8xLm1KdR7wYb2Nf5HgJ"
HEX = "0f1e2d3c4b5a6978"
FRAGMENTS = [
    *"Password passwd SECRET token apikey Api_Key = : ' \" . é 😀 AKIA ſecret toKen".split(),
    *(
        " ",
        "  ",
        "\n",
        "short",
        "MADEUPMADEUP0",
        "MADEUPMADEUP00",
        "made-up-value",
        HEX,
        HEX[1:],
    ),
    *("token=", "secret': \"", "API_KEY = "),
]
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts, *scanner):
    result_df = find_secrets(
        make_documents(spark, [(None, text) for text in texts]), *scanner
    )
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    rows = result_df.collect()
    assert len(rows) == len(texts) and all(map(untouched, rows))
    return {row.text: row.secrets for row in rows}


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    texts += [
        *ODD_TEXTS,
        *ODD_TEXTS,
        f"{make_text(0, 50_000, 'cc')} {HEX}",
        f"é {HEX} " * 20_000,
    ]
    for text, spans in scan(spark, texts).items():
        assert [span for span in spans if span.kind in RULES] == reference_spans(text)
        assert [span.start for span in spans] == sorted(span.start for span in spans)
    assert scan(spark, []) == {}


def test_whole_match_spans_match_reference_regexes(spark):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300))]
    for text, spans in scan(spark, texts, SecretScanner(whole_matches=True)).items():
        expected = reference_spans(text, whole_matches=True)
        assert [span for span in spans if span.kind in RULES] == expected


def test_peak_entropy_is_max_over_sliding_windows(spark):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(1)
    values = ["".join(rng.choices("aaaabbcdef"[:n], k=8 + n * n)) for n in range(1, 11)]
    df = make_documents(spark, enumerate([*values, "abcdefab"]))
    for value, peak in df.select(
        "text", peak_entropy(col("text"), "abcdef", 8)
    ).collect():
        windows = (value[i : i + 8] for i in range(len(value) - 7))
        assert peak == pytest.approx(max(map(entropy, windows)), abs=1e-8)


def test_entropy_detects_unknown_keys_and_skips_allowlisted_strings(spark):
    allowed = RANDOM_KEY[::-1]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft getElementsByTagNameQuickly2 QUICK_BROWN_FOX_JUMPS",
        "https://site.test/article/2020/quick-brown-fox-jumps 123e4567-e89b-42d3-a456-9f6c14174000",
        f"{string.ascii_letters} EXAMPLE{RANDOM_KEY} {'xY' * 30} {'word-' * 30_000} {allowed}",
    ]
    secrets = {
        f"😀 {RANDOM_KEY}.": [("entropy_base64", 2, 26)],
        f"{'x' * 3_000}{RANDOM_KEY}{'x' * 3_000}": [("entropy_base64", 0, 6_024)],
        "id 0F1E2D3C4B0F1E2D3C4B": [("entropy_hex", 3, 23)],
    }
    spans = scan(
        spark,
        [*non_secrets, *secrets],
        SecretScanner(allow_list=(*ALLOW_LIST, allowed)),
    )
    assert spans == {**dict.fromkeys(non_secrets, []), **secrets}


def test_placeholder_word_exempts_only_its_own_segment(spark):
    key = f"{RANDOM_KEY[:12]}/{RANDOM_KEY[12:]}"
    templates = [
        "https://api.test/samples/{}",
        "EXAMPLE_CO_KEY_{}",
        "{}-dummy",
        "myExampleApp/{}/v1",
    ]
    placeholders = [
        f"sk_sample{RANDOM_KEY}",
        f"{key}/x1EXAMPLEKEY",
        "your-placeholder-Key9-goesHere",
    ]
    texts = [*(template.format(key) for template in templates), *placeholders]
    redacted = sorted(
        redact_secrets(make_documents(spark, enumerate(texts)), mask="#").collect()
    )
    expected = ["https://api.test/samples#", "EXAMPLE#", "#dummy", "myExampleApp#"]
    assert [row.text for row in redacted] == expected + placeholders


def test_long_token_scan_covers_all_offsets_and_stops_at_first_match(spark):
    padded = [
        f"{'j' * offset}{RANDOM_KEY[:16]}{'j' * 30}" for offset in range(230, 270)
    ]
    assert all(
        spans == [("entropy_base64", 0, len(t))]
        for t, spans in scan(spark, padded).items()
    )
    blob = base64.b64encode(random.Random(0).randbytes(750_000)).decode()
    durations = []
    for text in (blob[:100], blob):
        start = time.perf_counter()
        assert ("entropy_base64", 0, len(text)) in scan(spark, [text])[text]
        durations.append(time.perf_counter() - start)
    assert durations[1] < 2 * durations[0] + 2


def test_detects_lowercase_alphanumeric_keys(spark):
    # Fake keys: one with 3.62 bits of entropy, and one that resembles words separated by digits.
    plain = "q7z3v8x1k7q3zw8vm1yt"
    wordlike = "qzv38xlm1kdr7wyb2nfh"
    non_secrets = [
        "internationalization2024",
        "quickbrown2020foxjumps",
        "base64url2json-parser-v2",
    ]
    spans = scan(spark, [plain, wordlike, f"key_{wordlike}", *non_secrets])
    assert spans[plain] == [("entropy_base36", 0, 20)]
    assert ("entropy_base36", 0, 20) in spans[wordlike]
    assert ("entropy_base36", 4, 24) in spans[f"key_{wordlike}"]
    assert not any(spans[text] for text in non_secrets)

    rng = random.Random(0)
    alphabet = string.ascii_lowercase + string.digits
    keys = ["".join(rng.choices(alphabet, k=24)) for _ in range(1_000)]
    redacted = redact_secrets(
        make_documents(spark, enumerate(keys)), mask="#"
    ).collect()
    assert sum(row.text == "#" for row in redacted) >= 970


def test_redaction_masks_overlapping_spans_once(spark):
    expected = {text: text for text in ODD_TEXTS} | {
        f"😀 token='x{HEX}-{HEX}z' é": "😀 token='#' é",
        f"{HEX},AKIAMADEUPMADEUP00\n{RANDOM_KEY}": "#,#\n#",
        f"é {HEX} " * 20_000: "é # " * 20_000,
    }
    rows = sorted(
        redact_secrets(make_documents(spark, enumerate(expected)), mask="#").collect()
    )
    assert [row.text for row in rows] == list(expected.values())
    assert all(map(untouched, rows))
