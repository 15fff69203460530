"""Graph algorithms implemented as iterative joins and aggregations.

No step collects adjacency lists, so the cost of a high-degree node is linear in its edge count. Every
iteration is checkpointed to shared storage, so losing an executor recomputes at most one iteration.
"""

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.session import (
    checkpoint,
    materialize_and_clean_up,
    materialize,
    repartition_for_fanout,
)

LINKS_PER_BLOCK = 100_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add the weighted PageRank ``score`` to each ``node``, given ``edges`` of ``source``, ``target`` and ``weight``.

    Dangling nodes (no outgoing edges) distribute their score evenly over all nodes. That contribution and
    the teleport term are uniform, and together equal the score not propagated along edges. Each iteration
    therefore stores only the score each node received and tracks the total with an ``Observation``.
    """
    node_count = max(nodes.count(), 1)
    transitions = _partition_transition_weights(edges).persist()
    received = nodes.selectExpr("node", "1 as blocks", "0d as received").limit(0)
    score = F.lit(1 / node_count)
    try:
        for _ in range(iterations):
            source_scores = received.selectExpr(
                "node", "explode(sequence(0, blocks - 1)) as block", "received"
            )
            contributions = (
                transitions.join(source_scores, ["node", "block"], "left")
                .groupBy(
                    F.col("target").alias("node"),
                    F.col("target_blocks").alias("blocks"),
                )
                .agg(F.sum(score * F.col("share")).alias("received"))
            )
            observation = Observation()
            received = checkpoint(
                contributions.observe(observation, F.sum("received").alias("value"))
            )
            base_score = (1 - damping * (observation.get["value"] or 0)) / node_count
            score = F.coalesce("received", F.lit(0)) * damping + base_score
    finally:
        transitions.unpersist()
    return nodes.join(received, "node", "left").select(
        *nodes.columns, score.alias("score")
    )


def _partition_transition_weights(edges: DataFrame) -> DataFrame:
    """Normalize edge weights per source and partition them once, so that iterations shuffle only scores.

    The edges of a high-degree node are salted into blocks. Each edge carries its target's block count,
    which the next iteration uses to replicate that target's score to every block.
    """
    source_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("sent"),
        F.ceil(F.count("*") / LINKS_PER_BLOCK).cast("int").alias("blocks"),
    )
    targets = source_stats.selectExpr("source as target", "blocks as target_blocks")
    transitions = lookup_join(
        lookup_join(edges, source_stats, ["source"]), targets, ["target"], "left"
    ).selectExpr(
        "source as node",
        "pmod(hash(target), blocks) as block",
        "target",
        "coalesce(target_blocks, 1) as target_blocks",
        "weight / sent as share",
    )
    return repartition_for_fanout(transitions, "node", "block").sortWithinPartitions(
        "node", "block"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable via ``edges`` (``one``, ``other``).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), so a long chain converges in a logarithmic number of iterations.
    """
    roots = materialize_and_clean_up(
        edges.sparkSession, partial(_find_component_roots, edges)
    )
    return nodes.join(roots, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_component_roots(undirected_edges: DataFrame) -> DataFrame:
    oriented = undirected_edges.selectExpr(
        "greatest(one, other) as high", "least(one, other) as low"
    )
    edges = materialize(oriented.filter("high != low"))
    while True:
        observation = Observation()
        edges = materialize(
            _small_star(_large_star(edges)).observe(
                observation, F.count_if("moved").alias("moved")
            )
        )
        if observation.get["moved"] == 0:
            return edges.selectExpr("high as node", "low as component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(
        edges.select("high", "low"), min_neighbours, ["low"], "left"
    ).selectExpr("high", "coalesce(least, low) as low", "least is not null as moved")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    rewired = lookup_join(edges, _min_neighbours(edges), ["high"]).selectExpr(
        "if(low = least, high, low) as high",
        "least as low",
        "moved or low != least as moved",
    )
    return rewired.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
