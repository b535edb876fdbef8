"""Tests for SimHash near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    preserves_conflicting_columns,
    make_prose,
    with_conflicting_columns,
)
from tickloom.llm.simhash import (
    Grid,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_pairs_within_distance(fingerprints, max_distance):
    unsigned = np.array(fingerprints, dtype=np.int64).view(np.uint64)
    return [
        (fingerprints[i], fingerprints[j])
        for i, j in np.argwhere(
            np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
        )
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize(
    "grid",
    [
        Grid(),
        Grid(cell_points=40),
        Grid(segment_bits=8, cell_points=40),
        Grid(max_distance=5, segment_bits=4),
    ],
    ids=["default", "crowded cells", "undividable cells", "five bits"],
)
def test_fingerprint_links_yield_same_components_as_brute_force(spark, grid):
    rng, fingerprints = random.Random(0), {0, 2**64 - 1, 2**63}
    for cluster_size, max_flips in [(500, 6), *[(4, 5)] * 150]:
        center = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, max_flips))
            for _ in range(cluster_size)
        )
        fingerprints.update(
            center ^ sum(1 << bit for bit in bits) for bits in bit_flips
        )
    fingerprints = sorted(map(signed, fingerprints))
    edges = fingerprint_links(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        grid,
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, grid.max_distance)
    )


def test_distinguishes_fingerprints_with_same_grid_point(spark):
    rng = random.Random(0)
    fingerprints = {
        sum(rng.choice([1, 2]) << offset for offset in range(0, 62, 2))
        for _ in range(300)
    }
    fingerprints = sorted(
        fingerprints | {value ^ 3 for value in sorted(fingerprints)[:50]}
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = fingerprint_links(fingerprints_df, Grid(cell_points=20)).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )


@pytest.mark.parametrize("segment_bits", [2, 4, 16])
def test_grid_point_encodes_popcount_of_each_segment(spark, segment_bits):
    mask = 2**segment_bits - 1
    hashes_df = spark.range(200).select(F.xxhash64("id").alias("value"))
    for value, point in hashes_df.select(
        "value", Grid(segment_bits=segment_bits).point("value")
    ).collect():
        assert all(
            point >> offset & mask == 2 ** (value >> offset & mask).bit_count() - 1
            for offset in range(0, 64, segment_bits)
        )


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(
    spark, short_segments
):
    near_duplicates = [
        make_prose(seed, 900) + " more" * extra_words
        for seed in range(6)
        for extra_words in range(0, 12, 2)
    ]
    texts = [
        *near_duplicates,
        *[near_duplicates[0].upper()] * 40,
        *EDGE_CASE_TEXTS,
        "two words",
        "É é",
        make_prose(9, 70_000),
    ]
    rows = [
        *enumerate(texts),
        (None, near_duplicates[7]),
        (None, "only without an id"),
        (3, near_duplicates[3]),
        (3, "a reused id"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    doc_fingerprints = [
        (doc_id, fingerprint) for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    member_ids = {
        fingerprint: [
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint] and doc_id is not None
        ]
        for fingerprint in fingerprints
    }
    expected = [
        (doc_id, fingerprint, min(member_ids[fingerprint], default=None))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert max(map(len, components.values())) > 2
    result_df = near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, make_prose(0)),
        (2, make_prose(0)),
        (2, make_prose(0)),
        (None, make_prose(0)),
        *[(None, make_prose(1))] * 2,
        (5, make_prose(2)),
    ]
    input_df = with_conflicting_columns(documents(spark, [*rows, (8, None), (9, "")]))
    deduplicated = drop_near_duplicates(input_df)
    assert deduplicated.dtypes == input_df.dtypes and preserves_conflicting_columns(
        deduplicated := deduplicated.collect()
    )
    expected = [
        (2, make_prose(0)),
        (None, make_prose(1)),
        (5, make_prose(2)),
        (8, None),
    ]
    assert sort_rows((row.doc_id, row.text) for row in deduplicated) == sort_rows(
        expected
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
