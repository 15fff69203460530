"""Audience graphs, sketches and ML models computed directly from the raw log."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.learning.categories import predict_categories
from reelhouse.learning.likes import predict_likes
from reelhouse.learning.recommendations import recommend_channels
from reelhouse.learning.segments import segment_channels
from reelhouse.model.feeds import CHANNELS, COMMENTS, VIDEOS
from reelhouse.model.history import History
from reelhouse.model.marts import channel_performance
from reelhouse.reports import audience
from reelhouse.sources.store import TableStore


def channel_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find channel pairs with at least three shared commenters and a Jaccard similarity of at least 0.1."""
    return audience.audience_overlap(
        _load_channel_visits(History.read(spark, folder, VIDEOS, COMMENTS))
    )


def channel_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score channels by PageRank on the channel-to-channel comment graph."""
    history = History.read(spark, folder)
    return audience.influence_rank(
        _load_channel_visits(history), history.current(CHANNELS)
    )


def channel_mutual_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of channels linked by a shared owner or reciprocal comments."""
    history = History.read(spark, folder)
    return audience.mutual_groups(
        _load_channel_visits(history), history.current(CHANNELS)
    )


def audience_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect channel communities based on shared commenters."""
    return audience.detect_communities(
        _load_channel_visits(History.read(spark, folder, VIDEOS, COMMENTS))
    )


def approx_channel_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct commenters per channel."""
    return audience.estimate_audience_sizes(
        _load_channel_visits(History.read(spark, folder, VIDEOS, COMMENTS))
    )


def approx_cumulative_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct commenters from one stored HyperLogLog sketch per batch."""
    sketches = audience.build_reach_sketches(
        History.read(spark, folder, COMMENTS).staged(COMMENTS)
    )
    store = TableStore.scratch(spark)
    with store.publishing() as draft:
        draft.write_parts(audience.REACH_SKETCHES, sketches)
    return audience.cumulative_reach(store.read(audience.REACH_SKETCHES))


def category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict categories for uncategorized and newly ingested videos from their text."""
    return predict_categories(History.read(spark, folder, VIDEOS).current(VIDEOS))


def expected_likes_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the like count of each newly ingested video from its views and video type."""
    return predict_likes(History.read(spark, folder, VIDEOS).current(VIDEOS))


def channel_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster channels into five segments by size, reach and engagement."""
    return segment_channels(channel_performance(History.read(spark, folder).catalog))


def channel_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new channels to each commenter using collaborative filtering on comment activity."""
    history = History.read(spark, folder, VIDEOS, COMMENTS)
    return recommend_channels(history.current(COMMENTS), history.current(VIDEOS))


def _load_channel_visits(history: History) -> DataFrame:
    return audience.channel_visits(history.current(COMMENTS), history.current(VIDEOS))
