import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from riskframe.llm.minhash import MinHash, to_hex
from tests.llm.made_up import ODD_TEXTS, make_documents, get_physical_plan, make_text


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def spark_hash(*parts):
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed


def reference_fingerprint(text, num_bins=256):
    min_hashes, digits = {}, []
    for value in sorted(
        (spark_hash(*shingle) >> 1 for shingle in shingles(text)), reverse=True
    ):
        min_hashes[value * num_bins >> 63] = value
    for bin_index in range(num_bins):
        seed = spark_hash(struct.pack("<i", bin_index))
        probes = [
            bin_index,
            *(
                (seed + attempt * (seed >> 40 | 1)) % num_bins
                for attempt in range(num_bins)
            ),
        ]
        value = next(min_hashes[probe] for probe in probes if probe in min_hashes)
        digits.append(
            f"{spark_hash(struct.pack('<q', value), struct.pack('<i', bin_index)) % 16:x}"
        )
    return "".join(digits)


def test_fingerprint_matches_reference_without_python_udf_or_shuffle(spark):
    texts = [
        *ODD_TEXTS,
        *(make_text(1, num_words) for num_words in (4, 5, 6, 30, 30, 400, 60_000)),
    ]
    docs_df = make_documents(spark, [(None, text) for text in texts])
    result_df = docs_df.select("text", to_hex(MinHash().fingerprint(col("text"))))
    assert dict(result_df.collect()) == {
        text: reference_fingerprint(text) for text in texts
    }
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert result_df.limit(0).collect() == []


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=512, bits=1)], ids=["4 bits", "1 bit"]
)
def test_jaccard_similarity_estimate_is_unbiased(spark, minhash):
    pairs = [
        [
            f"{make_text(seed, prefix_words)} {make_text(suffix_seed, suffix_words)}"
            for suffix_seed in (seed + 100, -1)
        ]
        for seed in range(2, 22)
        for prefix_words, suffix_words in (
            (20, 8),
            (600, 300),
            (300, 0),
            (0, 1),
            (0, 400),
        )
    ]
    pairs_df = make_documents(spark, [*pairs, (None, " ")], "one string, other string")
    left, right = (minhash.fingerprint(col(name)) for name in ("one", "other"))
    null_similarity = minhash.likeness(left, lit(None).cast("array<long>"))
    rows = pairs_df.select(
        "one", "other", minhash.likeness(left, right), null_similarity
    ).collect()
    exact = np.array(
        [
            len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
            for a, b, *_ in rows
        ]
    )
    estimates = np.array([row[2] for row in rows])
    assert all(row[3] is None for row in rows)
    assert (estimates[exact == 1] == 1).all() and estimates.min() >= 0
    assert np.abs(estimates - exact).max() < 0.17
    assert abs((estimates - exact)[exact > 0.2].mean()) < 0.015


def test_rejects_formats_not_aligned_to_64_bits():
    for settings in ({"bins": 100}, {"bits": 3}, {"bins": 8, "bits": 4}):
        with pytest.raises(ValueError):
            MinHash(**settings)
