"""Reports about the current comments. The data may be heavily skewed toward one video or author."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.numeric import widen_to_decimal
from reelhouse.functions.parsing import parse_age
from reelhouse.functions.times import START_OF_TIME, timestamp_literal
from reelhouse.model.star import with_channel_version
from reelhouse.operators.dimensions import UNKNOWN_ID
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ordering import top_n_per_group


def top_comments(comments: DataFrame, videos: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` most liked comments for each known video, with the video's total comment count."""
    top_n = top_n_per_group(
        comments, ["video_id"], [F.desc("like_count"), "comment_id"], n
    )
    comment_counts = comments.groupBy("video_id").agg(
        F.count("*").alias("video_comments")
    )
    return top_n.join(
        comment_counts.join(videos, "video_id", "left_semi"), "video_id"
    ).select(
        "video_id",
        "place",
        "comment_id",
        "author_name",
        "text",
        "like_count",
        "video_comments",
    )


def commenter_profiles(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Return each author's activity, likes received and most commented channel, aggregating by video, then channel."""
    aggregations = [
        *(F.sum(name).alias(name) for name in ("comments", "likes")),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    comments_with_author = comments.filter("author_channel_id is not null").withColumns(
        {
            "comments": F.lit(1),
            "likes": widen_to_decimal("like_count"),
            "first_seen": F.col("grab_date"),
            "last_seen": F.col("grab_date"),
        }
    )
    per_video = comments_with_author.groupBy("author_channel_id", "video_id").agg(
        *aggregations
    )
    per_channel = (
        lookup_join(
            per_video, videos.select("video_id", "channel_id"), ["video_id"], "left"
        )
        .groupBy("author_channel_id", "channel_id")
        .agg(*aggregations, F.count("video_id").alias("videos"))
    )
    channel_sort_key = F.when(
        F.col("channel_id").isNotNull(), F.struct(-F.col("comments"), "channel_id")
    )
    per_author = per_channel.groupBy("author_channel_id").agg(
        *aggregations,
        F.sum("videos").alias("videos"),
        F.count("channel_id").alias("channels"),
        F.min_by("channel_id", channel_sort_key).alias("favorite_channel_id"),
    )
    return per_author.select(
        "author_channel_id",
        "comments",
        F.col("likes").try_cast("bigint").alias("likes_received"),
        "videos",
        "channels",
        "favorite_channel_id",
        "first_seen",
        "last_seen",
    )


def posting_timeline(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Aggregate comments and likes by category and estimated posting date (scrape time minus the stated age)."""
    posted_at = F.col("posted")
    per_video = (
        comments.withColumn(
            "posted", F.col("grab_date") - parse_age(F.col("published_time"))
        )
        .withColumn(
            "posted_date",
            F.when(
                posted_at >= timestamp_literal(START_OF_TIME), posted_at.cast("date")
            ),
        )
        .groupBy("video_id", "posted_date")
        .agg(
            F.count("*").alias("comments"),
            F.sum(widen_to_decimal("like_count")).alias("likes"),
        )
    )
    return (
        lookup_join(
            per_video, videos.select("video_id", "category_id"), ["video_id"], "left"
        )
        .fillna(UNKNOWN_ID, "category_id")
        .groupBy("category_id", "posted_date")
        .agg(
            F.sum("comments").alias("comments"),
            F.sum("likes").try_cast("bigint").alias("total_likes"),
        )
    )


def join_channels_as_of(
    comments: DataFrame, videos: DataFrame, versions: DataFrame
) -> DataFrame:
    """Join each comment to its video and to the channel version in effect at scrape time.

    Comments with no matching video fall back to the unknown video member, whose channel a feed may have overwritten.
    """
    video_lookup = videos.select(
        "video_id", F.struct("video_id", "channel_id").alias("home")
    )
    unknown_override = (
        video_lookup.filter(F.col("video_id") == UNKNOWN_ID).agg(F.max("home")).scalar()
    )
    unknown_default = F.struct(
        F.lit(UNKNOWN_ID).alias("video_id"), F.lit(UNKNOWN_ID).alias("channel_id")
    )
    resolved_comments = (
        lookup_join(comments, video_lookup, ["video_id"], "left")
        .withColumn("home", F.coalesce("home", unknown_override, unknown_default))
        .select("comment_id", "grab_date", "home.*")
    )
    return with_channel_version(resolved_comments, versions, as_loaded=False).drop(
        "channel_sk"
    )
