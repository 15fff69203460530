"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelhouse.llm.bit_slices import find_near_pairs
from reelhouse.llm.components import connected_components
from reelhouse.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_corpus,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_pairs(fingerprints, radius=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def generate_clustered_fingerprints(size, seed):
    rng = Random(seed)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = [
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(44, 64), 6))
        for _ in range(size)
    ]
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8, 40])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(200, radius)
    rng = np.random.default_rng(radius)
    starts, stops = np.sort([rng.choice(201, 2, replace=False) for _ in fingerprints]).T
    within_radius = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    expected = {
        (i, j)
        for i in range(200)
        for j in range(starts[i], stops[i])
        if within_radius[i, j]
    }
    assert (
        set(
            zip(
                *find_near_pairs(fingerprints, fingerprints, starts, stops, radius),
                strict=True
            )
        )
        == expected
    )


def test_tiling_large_buckets_preserves_connectivity(spark):
    fingerprints = sorted(set(generate_clustered_fingerprints(500, 0).tolist()))
    edges_df = build_fingerprint_edges(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        tile_size=4,
    )
    assert groups(fingerprints, edges_df.collect()) == groups(
        fingerprints, brute_force_near_pairs(fingerprints)
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    edges = [
        *((n, n + 1) for n in range(300)),
        *((-1, 1000 + n) for n in range(300)),
        (5000, 5001),
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "left long, right long").repartition(8)
    ).collect()
    actual = {
        frozenset(node for node, label in labels if label == component_id)
        for _, component_id in labels
    }
    assert actual == set(
        groups({node for edge in edges for node in edge}, edges).values()
    )


def test_groups_match_brute_force_on_duplicates_and_edge_cases(spark):
    words = generate_text("original", 400).split()
    edited_texts = [
        " ".join([*words[: 9 * n], "EDIT", *words[9 * n + n % 5 :]]) for n in range(40)
    ]
    rows = [
        *enumerate(
            [
                *edited_texts,
                *[generate_text("copy", 50)] * 30,
                "a B c",
                "A\tb\nC",
                "a b c d e",
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = groups(
        distinct_fingerprints, brute_force_near_pairs(distinct_fingerprints)
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[fingerprint]
            ),
            key=lambda n: (n is not None, n or 0),
        )

    actual = near_duplicate_groups(make_corpus(spark, rows)).collect()
    assert to_sorted_tuples(
        (a, b % 2**64, c) for a, b, c in actual
    ) == to_sorted_tuples((a, b, get_min_doc_id(b)) for a, b in doc_fingerprints)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, generate_text(1, 50)),
        (2, generate_text(1, 50)),
        (2, generate_text(1, 50)),
        (2, generate_text(2, 50)),
        (8, None),
        (9, ""),
    ]
    docs_df = make_corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        make_corpus(spark, [rows[1], rows[3], rows[4]])
    )


def test_handles_empty_corpus(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []
