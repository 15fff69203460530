"""Test graph algorithms and the similarity join against brute-force implementations."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction
from unittest.mock import Mock

import pytest

from reelhouse.operators import joins, similarity
from reelhouse.operators.communities import bipartite_communities
from reelhouse.operators.graphs import connected_components, page_rank
from reelhouse.queries import audience
from reelhouse.reports.audience import detect_communities
from tests.support import assert_same_rows, get_reference_records, create_df


def reference_page_rank(nodes, weights):
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for u, v in edges:
        merged = components[u] | components[v]
        components.update(dict.fromkeys(merged, merged))
    return components


def build_channel_graph(data_dir):
    owners = {
        row["channel_id"]: row["user_id"]
        for row in get_reference_records(data_dir, "silver_channels")
    }
    edges = [
        (row["author_channel_id"], row["channel_id"])
        for row in get_reference_records(data_dir, "channel_visits")
    ]
    return owners, Counter(
        (a, b) for a, b in edges if a != b and a in owners and b in owners
    )


def test_page_rank_is_uniform_without_edges(spark):
    edges_df = create_df(spark, "source string, target string, weight bigint", [])
    ranks_df = page_rank(
        create_df(spark, "node string", [("a",), ("b",)]), edges_df, iterations=2
    )
    assert_same_rows(ranks_df.collect(), [("a", 0.5), ("b", 0.5)])


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(300), 300)
    edges = [
        *itertools.pairwise(path),
        *((399, leaf) for leaf in range(300, 399)),
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    components_df = connected_components(
        spark.range(404).toDF("node"),
        create_df(spark, "one bigint, other bigint", edges),
    )
    assert_same_rows(
        components_df.collect(),
        [
            (node, min(component))
            for node, component in reference_connected_components(
                range(404), edges
            ).items()
        ],
    )


def make_memberships_df(spark, sets):
    return create_df(
        spark,
        "set_id int, item string",
        [(key, item) for key, items in sets.items() for item in items],
    )


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(3, Fraction(1, 10)), (1, Fraction(1, 3))]
)
def test_similar_sets_match_brute_force(spark, monkeypatch, min_shared, min_jaccard):
    monkeypatch.setattr(joins, "BLOCK_SIZE", 7)
    rng = random.Random(4)
    sets = {
        key: {
            str(int(rng.paretovariate(0.3)) % 400)
            for _ in range(rng.choice([1, 4, 15, 90]))
        }
        for key in range(150)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if len(sets[a] & sets[b])
        >= max(min_shared, min_jaccard * len(sets[a] | sets[b]))
    ]
    assert_same_rows(
        similarity.find_similar_sets(
            make_memberships_df(spark, sets), min_shared, min_jaccard
        ).collect(),
        expected,
    )


def test_items_in_every_set_count_toward_overlap_without_join_explosion(spark):
    """A naive self-join on the two bot items would produce ten billion rows."""
    memberships_df = spark.range(100_000).selectExpr(
        "id as set_id", "explode(array('bot', 'spam', string(id div 2))) as item"
    )
    pairs_df = similarity.find_similar_sets(memberships_df, 3, Fraction(1, 10))
    assert pairs_df.groupBy(
        pairs_df.set_b - pairs_df.set_a, "shared"
    ).count().collect() == [(1, 3, 50_000)]


def test_pairs_below_overlap_threshold_are_pruned_before_item_lookup(
    spark, monkeypatch
):
    """Each pair of sets shares one item, but the Jaccard threshold requires four."""
    grid_join_spy = Mock(wraps=similarity.grid_join)
    monkeypatch.setattr(similarity, "grid_join", grid_join_spy)
    memberships = [
        (str(set_id), str(pair))
        for pair in itertools.combinations(range(20), 2)
        for set_id in pair
    ]
    pairs_df = similarity.find_similar_sets(
        create_df(spark, "set_id string, item string", memberships), 3, Fraction(1, 10)
    )
    assert pairs_df.collect() == grid_join_spy.call_args.args[0].collect() == []


def test_detects_planted_communities_despite_bot_activity(spark):
    rng = random.Random(6)
    planted = [[f"{group}{i}" for i in range(8)] for group in "abcde"]
    interactions = [
        (f"fan{author}", channel)
        for author in range(400)
        for channel in rng.sample(planted[author % 5], 3)
    ]
    interactions += [("bot", channel) for group in planted for channel in group] + [
        ("hermit", "alone")
    ] * 2
    rows = detect_communities(
        create_df(spark, "author_channel_id string, channel_id string", interactions)
    ).collect()
    communities = defaultdict(list)
    for row in sorted(rows):
        communities[row.community_id].append(row.channel_id)
    assert communities == {group[0]: group for group in [*planted, ["alone"]]}
    assert all(
        row.staying_share > 0.9
        and row.community_size == len(communities[row.community_id])
        for row in rows
    )


def test_horizon_prevents_merging_small_communities_in_large_graph(spark):
    ring = [[f"{group:03d}{letter}" for letter in "abc"] for group in range(200)]
    edges = [
        (node, f"fan{member} of {group[0]}")
        for group in ring
        for node in group
        for member in range(8)
    ]
    edges += [
        (ring[i - step][step], f"bridge{i}")
        for i in range(len(ring))
        for step in (0, 1)
    ]
    communities = defaultdict(list)
    for row in sorted(
        bipartite_communities(
            create_df(spark, "node string, member string", edges), horizon=200
        ).collect()
    ):
        communities[row.community].append(row.node)
    assert sorted(communities.values()) == ring


def test_intra_community_share_exceeds_random_baseline(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = audience.audience_communities(spark, str(data_dir)).collect()
    expected_channels = {
        row["channel_id"] for row in get_reference_records(data_dir, "channel_visits")
    }
    assert sorted(row.channel_id for row in rows) == sorted(expected_channels)
    total_volume = sum(row.audience for row in rows)
    volumes = Counter()
    for row in rows:
        volumes[row.community_id] += row.audience
    random_baseline = sum((volume / total_volume) ** 2 for volume in volumes.values())
    assert sum(row.audience * row.staying_share for row in rows) / total_volume > max(
        0.5, 2 * random_baseline
    )
