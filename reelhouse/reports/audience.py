"""Audience reports based on comment activity: overlap, influence, channel networks, communities and reach."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numeric import safe_divide
from reelhouse.operators.communities import bipartite_communities
from reelhouse.operators.graphs import connected_components, page_rank
from reelhouse.operators.joins import semi_join_parents, lookup_join
from reelhouse.operators.similarity import find_similar_sets
from reelhouse.session import materialize
from reelhouse.sources.store import Table

# HyperLogLog uses at most one byte per register. The standard error is 1.6% with 2^12 registers and 0.8% with 2^14.
AUDIENCE_PRECISION = 12
REACH_PRECISION = 14

REACH_SKETCHES = Table(
    "reach_sketches",
    "batch_id string, batch_at timestamp_ntz, comments bigint, authors binary",
)


def channel_visits(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Add the video's ``channel_id`` to each comment, dropping comments with no author or channel."""
    video_channels = videos.filter("channel_id is not null").select(
        "video_id", "channel_id"
    )
    return lookup_join(
        comments.filter("author_channel_id is not null"), video_channels, ["video_id"]
    )


def audience_overlap(
    comments: DataFrame, min_shared: int = 3, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Find channel pairs with similar commenter sets. The result is exact and includes even the most active authors."""
    audiences = materialize(
        comments.selectExpr(
            "channel_id as set_id", "author_channel_id as item"
        ).distinct()
    )
    return find_similar_sets(audiences, min_shared, min_jaccard).selectExpr(
        "set_a as channel_a",
        "set_b as channel_b",
        "shared as shared_authors",
        "size_a as audience_a",
        "size_b as audience_b",
        "shared / (size_a + size_b - shared) as jaccard",
    )


def build_comment_edges(comments: DataFrame, channels: DataFrame) -> DataFrame:
    """Build directed edges between distinct known channels; ``weight`` counts comments by ``source`` on ``target``."""
    edges = (
        comments.selectExpr("author_channel_id as source", "channel_id as target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return semi_join_parents(
        semi_join_parents(edges, "source", channels, "channel_id"),
        "target",
        channels,
        "channel_id",
    )


def influence_rank(comments: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute each channel's PageRank and in-degree in the channel-to-channel comment graph."""
    channel_ids = materialize(channels.select("channel_id"))
    edges = materialize(build_comment_edges(comments, channel_ids))
    in_degrees = edges.groupBy(F.col("target").alias("node")).count()
    return (
        page_rank(channel_ids.toDF("node"), edges)
        .join(in_degrees, "node", "left")
        .selectExpr(
            "node as channel_id", "score", "coalesce(count, 0) as linking_channels"
        )
    )


def mutual_groups(comments: DataFrame, channels: DataFrame) -> DataFrame:
    """Find connected components of channels linked by a shared owner or reciprocal comments."""
    channel_owners = materialize(channels.select("channel_id", "user_id"))
    # Linking each channel to its owner's minimum channel ID yields the same components as linking all pairs.
    owner_min_ids = channel_owners.groupBy("user_id").agg(
        F.min("channel_id").alias("other")
    )
    owner_edges = lookup_join(channel_owners, owner_min_ids, ["user_id"]).selectExpr(
        "channel_id as one", "other"
    )
    mutual_edges = (
        build_comment_edges(comments, channel_owners)
        .groupBy(
            F.least("source", "target").alias("one"),
            F.greatest("source", "target").alias("other"),
        )
        .count()
        .filter("count = 2")
        .drop("count")
    )
    components = connected_components(
        channel_owners.selectExpr("channel_id as node"),
        owner_edges.unionByName(mutual_edges),
    )
    groups = components.selectExpr("node as channel_id", "component as group_id")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_join(groups, sizes, ["group_id"])


def detect_communities(comments: DataFrame) -> DataFrame:
    """Detect channel communities based on shared commenters, excluding channels with no commenters.

    Each community is identified by its minimum channel ID. ``staying_share`` is the fraction of an author's
    channels that belong to the community, averaged over the channel's distinct commenters (``audience``).
    """
    memberships = materialize(
        comments.selectExpr(
            "channel_id as node", "author_channel_id as member"
        ).distinct()
    )
    labeled = materialize(
        lookup_join(
            memberships, bipartite_communities(memberships), ["node"], "left"
        ).withColumn("community", F.coalesce("community", "node"))
    )
    internal_degrees = labeled.groupBy("member", "community").agg(
        F.count("*").alias("inside")
    )
    total_degrees = labeled.groupBy("member").agg(F.count("*").alias("overall"))
    channel_stats = materialize(
        lookup_join(
            lookup_join(labeled, internal_degrees, ["member", "community"]),
            total_degrees,
            ["member"],
        )
        .groupBy("node", "community")
        .agg(
            F.count("*").alias("audience"),
            F.avg(safe_divide(F.col("inside"), F.col("overall"))).alias(
                "staying_share"
            ),
        )
    )
    communities = channel_stats.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    return lookup_join(channel_stats, communities, ["community"]).selectExpr(
        "node as channel_id",
        "community_id",
        "community_size",
        "audience",
        "staying_share",
    )


def estimate_audience_sizes(comments: DataFrame) -> DataFrame:
    """Count each channel's comments and estimate its distinct authors with a fixed-size HyperLogLog sketch."""
    approx_authors = F.hll_sketch_estimate(
        F.hll_sketch_agg("author_channel_id", AUDIENCE_PRECISION)
    )
    return comments.groupBy("channel_id").agg(
        F.count("*").alias("comments"), approx_authors.alias("audience_estimate")
    )


def build_reach_sketches(staged_comments: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of each batch's commenters, to be stored in :data:`REACH_SKETCHES`."""
    return (
        staged_comments.filter("author_channel_id is not null")
        .groupBy("batch_id", "batch_at")
        .agg(
            F.count("*").alias("comments"),
            F.hll_sketch_agg("author_channel_id", REACH_PRECISION).alias("authors"),
        )
    )


def cumulative_reach(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct commenters using only the sketches."""
    cumulative_sketch = F.hll_union_agg("authors").over(Window.orderBy("batch_at"))
    return sketches.select(
        "batch_at",
        "comments",
        F.hll_sketch_estimate("authors").alias("batch_authors"),
        F.hll_sketch_estimate(cumulative_sketch).alias("authors_to_date"),
    )
