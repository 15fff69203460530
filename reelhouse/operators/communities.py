"""Community detection on a bipartite graph, without building a one-mode projection.

Optimizes Barber's bipartite modularity: the fraction of edges within communities minus the fraction
expected at random. Each side in turn is reassigned to its best communities while the other is held fixed
(Barber, "Modularity and community detection in bipartite networks", 2007). Whole communities are then
merged, since single-node moves alone get stuck in a local optimum with many small communities.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.session import materialize_and_clean_up, materialize


def bipartite_communities(
    memberships: DataFrame, min_gain: float = 0.01, horizon: int | None = None
) -> DataFrame:
    """Assign a ``community`` to each node that shares a member, given distinct (``node``, ``member``) rows.

    Members linked to only one node do not indicate which nodes belong together and are ignored.
    Iteration stops at the first pass that improves modularity by less than ``min_gain``.

    Expected edge counts shrink as a graph grows, so larger graphs yield larger communities (Fortunato and
    Barthelemy, "Resolution limit in community detection", 2007). Setting ``horizon`` fixes the total edge count
    used by the null model, which makes the resolution independent of graph size.
    """
    return materialize_and_clean_up(
        memberships.sparkSession,
        partial(_optimize_modularity, memberships, min_gain, horizon),
    )


def _optimize_modularity(
    memberships: DataFrame, min_gain: float, horizon: int | None
) -> DataFrame:
    edges = materialize(
        _with_degree(
            _with_degree(memberships, "member").filter("member_degree > 1"), "node"
        )
    )
    edge_count = max(edges.count(), 1)
    horizon = horizon or edge_count
    nodes = edges.selectExpr(
        "node", "node_degree as degree", "node as community"
    ).distinct()
    best_assignment, best_modularity = nodes, -1.0
    while True:
        members = materialize(_best_moves(edges, "member", nodes, "node", horizon))
        nodes = materialize(_best_moves(edges, "node", members, "member", horizon))
        modularity = (nodes.agg(F.sum("gain")).first()[0] or 0) / edge_count
        if modularity < best_modularity + min_gain:
            return (nodes if modularity > best_modularity else best_assignment).select(
                "node", "community"
            )
        best_assignment = nodes
        best_modularity = modularity
        merged = lookup_join(
            nodes,
            _find_community_merges(edges, nodes, members, horizon),
            ["community"],
            "left",
        )
        nodes = materialize(
            merged.selectExpr(
                "node", "degree", "coalesce(merged, community) as community"
            )
        )


def _with_degree(edges: DataFrame, vertex_key: str) -> DataFrame:
    return lookup_join(
        edges,
        edges.groupBy(vertex_key).agg(F.count("*").alias(f"{vertex_key}_degree")),
        [vertex_key],
    )


def _community_volumes(vertices: DataFrame, output_col: str) -> DataFrame:
    return vertices.groupBy("community").agg(
        F.sum("degree").cast("double").alias(output_col)
    )


def _best_moves(
    edges: DataFrame,
    vertex_key: str,
    fixed_side: DataFrame,
    fixed_key: str,
    horizon: int,
) -> DataFrame:
    """Return each vertex's best community and its ``gain``: observed minus expected edges to that community."""
    labeled = lookup_join(edges, fixed_side.select(fixed_key, "community"), [fixed_key])
    edge_counts = labeled.groupBy(
        vertex_key, F.col(f"{vertex_key}_degree").alias("degree"), "community"
    ).count()
    candidates = lookup_join(
        edge_counts, _community_volumes(fixed_side, "volume"), ["community"]
    )
    gain = (F.col("count") - F.col("degree") * F.col("volume") / horizon).alias("gain")
    return (
        candidates.groupBy(vertex_key, "degree")
        .agg(F.max(F.struct(gain, "community")).alias("best"))
        .select(vertex_key, "degree", "best.*")
    )


def _find_community_merges(
    edges: DataFrame, nodes: DataFrame, members: DataFrame, horizon: int
) -> DataFrame:
    """Map each pair of mutual best partners, and any community whose best partner is in the pair, to one label."""
    labeled = lookup_join(edges, nodes.select("node", "community"), ["node"])
    labeled = lookup_join(
        labeled, members.selectExpr("member", "community as partner"), ["member"]
    )
    cross_edge_counts = (
        labeled.filter("community != partner")
        .selectExpr(
            "stack(2, community, partner, partner, community) as (community, partner)"
        )
        .groupBy("community", "partner")
        .count()
    )
    # Exclude communities with no nodes left, or a single leftover member could merge two other communities.
    volumes = (
        _community_volumes(nodes, "nodes")
        .join(_community_volumes(members, "members"), "community", "left")
        .fillna(0)
    )
    partner_volumes = volumes.toDF("partner", "their_nodes", "their_members")
    expected_edges = (
        F.col("nodes") * F.col("their_members")
        + F.col("members") * F.col("their_nodes")
    ) / horizon
    # The sort key is symmetric, so the best pair in every neighbourhood is mutual.
    sort_key = F.struct(
        "gain", F.least("community", "partner"), F.greatest("community", "partner")
    )
    best_partners = materialize(
        lookup_join(
            lookup_join(cross_edge_counts, volumes, ["community"]),
            partner_volumes,
            ["partner"],
        )
        .withColumn("gain", F.col("count") - expected_edges)
        .filter("gain > 0")
        .groupBy("community")
        .agg(F.max_by("partner", sort_key).alias("partner"))
    )
    mutual_pairs = best_partners.join(
        best_partners.toDF("partner", "community"),
        ["community", "partner"],
        "left_semi",
    )
    merge_targets = mutual_pairs.selectExpr(
        "partner", "least(community, partner) as merged"
    )
    return lookup_join(best_partners, merge_targets, ["partner"]).select(
        "community", "merged"
    )
