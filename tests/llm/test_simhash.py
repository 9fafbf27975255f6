import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskframe.llm import hamming
from riskframe.llm.components import connected_components
from riskframe.llm.simhash import drop_near_duplicates, near_duplicate_groups
from riskframe.session import create_small_dataframe
from tests.llm.made_up import ODD_TEXTS, make_documents, make_text, untouched

LONG = make_text(1, 2_000)
ROWS = [
    *enumerate(ODD_TEXTS),
    *((10 + seed, make_text(seed, 3 + 20 * seed)) for seed in range(20)),
    *((50 + edit, f"{LONG} {make_text(edit, edit)}") for edit in range(6)),
    (60, LONG.upper().replace(" ", "\n ")),
    (61, make_text(2, 40_000)),
    (62, "a b c d e"),
    *[(70, "the very same row")] * 3,
    (70, "another text under the same id"),
    (None, "the very same row"),
    (None, "a text that has no id at all"),
]


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(edges):
    components = {}
    for edge in edges:
        merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return components


def brute_force_pairs(hashes, max_distance):
    return [
        (a, b)
        for a in hashes
        for b in hashes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(key, reference_fingerprint(text)) for key, text in ROWS]
    groups = reference_components(brute_force_pairs({fp for _, fp in fingerprints}, 4))
    keyed = [(key, fp) for key, fp in fingerprints if key is not None]
    return [
        (
            key,
            fp,
            min(
                (other for other, other_fp in keyed if other_fp in groups[fp]),
                default=None,
            ),
        )
        for key, fp in fingerprints
    ]


def test_groups_match_brute_force(spark, expected):
    actual = near_duplicate_groups(make_documents(spark, ROWS)).collect()
    unsigned = [
        (key, fingerprint % 2**64, group_id) for key, fingerprint, group_id in actual
    ]
    assert sorted(unsigned, key=repr) == sorted(expected, key=repr)
    assert (
        len({fingerprint for _, fingerprint, group_id in actual if group_id == 50}) > 1
    )


def test_deduplication_keeps_one_row_per_group(spark, expected):
    docs = make_documents(spark, ROWS)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    deduped = deduped.collect()
    expected_ids = [key for key, _, group_id in set(expected) if key == group_id]
    assert sorted((row.doc_id for row in deduped), key=repr) == sorted(
        expected_ids, key=repr
    )
    assert all(map(untouched, deduped))


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 63), max_size=5), st.sampled_from([1, 10**6, 10**10]))
def test_at_least_one_grid_mask_excludes_all_flipped_bits(bits, n_points):
    flipped = sum(1 << bit for bit in bits)
    assert any(mask & flipped == 0 for mask in hamming.grid_masks(len(bits), n_points))


def test_splitting_skewed_cells_preserves_connectivity(spark):
    rng = random.Random(5)
    fingerprints = {rng.getrandbits(64) - 2**63 for _ in range(100)}
    for centre, n_flips in ((0, 7), (-77, 2)):
        fingerprints |= {
            centre ^ sum(1 << b for b in rng.sample(range(40), n_flips))
            for _ in range(150)
        }
    df = create_small_dataframe(spark, zip(fingerprints), "fingerprint long")
    edges = hamming.find_hamming_edges(df, 4, block_points=8).collect()
    pairs = [(a, b) for a, b in brute_force_pairs(fingerprints, 4) if a < b]
    assert reference_components(edges) == reference_components(pairs)
    assert len(edges) < len(pairs) / 4

    points = df.withColumn("point", hamming.embed(col("fingerprint")))
    tiles = hamming.build_tiles(
        points, hamming.grid_masks(4, len(fingerprints)), 8
    ).collect()
    assert max(len(tile.members) for tile in tiles) <= 32
    raw, embedded = np.array(tiles[0].members, np.int64).T.copy()
    counts = [
        np.unpackbits(arr.view(np.uint8)).reshape(-1, 2).sum(1)
        for arr in (raw, embedded)
    ]
    np.testing.assert_array_equal(*counts)


def test_connected_components_of_chain_star_and_self_loop(spark):
    edges = [
        *zip(range(120), range(1, 121)),
        *((-1, leaf) for leaf in range(500, 800)),
        (999, 999),
    ]
    roots = connected_components(
        create_small_dataframe(spark, edges * 2, "a long, b long")
    ).collect()
    assert len(roots) == len(reference_components(edges))
    assert len({root for _, root in roots}) == 3
    assert reference_components(roots) == reference_components(edges)
