"""The star schema: two dimensions and a snapshot fact table with one row per video and batch."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reelhouse.functions.numeric import rounded_ratio, widen_to_decimal
from reelhouse.functions.times import END_OF_TIME, format_seconds, timestamp_literal
from reelhouse.operators.dimensions import (
    UNKNOWN_ID,
    UNKNOWN_KEY,
    Type1Dimension,
    Type2Dimension,
)
from reelhouse.operators.joins import semi_join_parents, lookup_join, point_in_time_join
from reelhouse.operators.ordering import first_per_group

RATE = DecimalType(10, 4)
MONEY = DecimalType(15, 2)

# Two dollars per thousand views.
REVENUE_PER_VIEW = Decimal("0.002")

CHANNEL_DIMENSION = Type2Dimension(
    "channel_sk",
    "channel_id",
    {"name": "Unknown Channel", "keywords": UNKNOWN_ID, "tags": UNKNOWN_ID},
)
VIDEO_DIMENSION = Type1Dimension(
    "video_sk",
    "video_id",
    {
        "title": "Unknown Video",
        "description": UNKNOWN_ID,
        "category_id": UNKNOWN_ID,
        "is_live_content": False,
        "channel_id": UNKNOWN_ID,
    },
)

# Columns copied from a staged video row into its snapshot.
SNAPSHOT_COLUMNS = (
    "batch_at",
    "channel_id",
    "views_count",
    "likes_count",
    "dislikes_count",
    "grab_date",
)


def with_string_effective_dates(versions: DataFrame) -> DataFrame:
    """Format the effective dates as strings for clients such as pandas, which cannot represent the year 9999."""
    return versions.withColumns(
        {
            column: format_seconds(F.col(column))
            for column in ("effective_start", "effective_end")
        }
    )


def with_channel_version(
    df: DataFrame, versions: DataFrame, as_loaded: bool = True
) -> DataFrame:
    """Join each row to the version of its ``channel_id`` that was effective at its ``grab_date``.

    Adds ``channel_sk``, ``channel_version`` and ``channel_name``. Unmatched rows map to the unknown
    member. If ``as_loaded``, each row is matched against the dimension as of its own batch.
    """
    channel_lookup = versions.selectExpr(
        "channel_id",
        "channel_sk",
        "version as channel_version",
        "name as channel_name",
        "effective_start",
        "effective_end",
        "created_at",
    )
    joined_df = point_in_time_join(
        df,
        channel_lookup,
        "channel_id",
        F.col("grab_date"),
        F.col("batch_at") if as_loaded else None,
    )
    unknown_member = {
        "channel_id": UNKNOWN_ID,
        "channel_sk": UNKNOWN_KEY,
        "channel_version": 1,
        "channel_name": CHANNEL_DIMENSION.attributes["name"],
    }
    is_unmatched = F.col("channel_version").isNull()
    return joined_df.withColumns(
        {
            name: F.when(is_unmatched, value).otherwise(F.col(name))
            for name, value in unknown_member.items()
        }
    )


def comment_count_history(
    comments: DataFrame, unique_comments: DataFrame | None = None
) -> DataFrame:
    """Compute each video's ``comments_count`` per batch interval [``counted_from``, ``counted_until``).

    ``comments`` holds the staged rows from all batches. A comment redelivered for a different video increments
    that video's count and decrements the previous video's. Rows whose ``comment_id`` is known to occur only once
    can be passed in ``unique_comments`` instead, to avoid shuffling them by comment.
    """
    previous_video_id = F.lag("video_id").over(
        Window.partitionBy("comment_id").orderBy("batch_at")
    )
    transitions = comments.select(
        "batch_at", "video_id", previous_video_id.alias("former")
    ).where("not video_id <=> former")
    if unique_comments is not None:
        transitions = transitions.unionByName(
            unique_comments.select("batch_at", "video_id"), allowMissingColumns=True
        )
    deltas = (
        transitions.selectExpr(
            "batch_at", "stack(2, video_id, 1, former, -1) as (video_id, change)"
        )
        .where("video_id is not null")
        .groupBy("video_id", "batch_at")
        .agg(F.sum("change").alias("change"))
    )
    video_window = Window.partitionBy("video_id").orderBy("batch_at")
    return deltas.select(
        "video_id",
        F.sum("change").over(video_window).alias("comments_count"),
        F.col("batch_at").alias("counted_from"),
        F.lead("batch_at").over(video_window).alias("counted_until"),
    )


def current_comment_counts(comments: DataFrame) -> DataFrame:
    """Like :func:`comment_count_history`, but uses the current comments, so it is only valid for the latest batch."""
    return comments.groupBy("video_id").agg(
        F.count("*").alias("comments_count"),
        F.max("batch_at").alias("counted_from"),
        F.lit(None).cast("timestamp_ntz").alias("counted_until"),
    )


def with_revenue(snapshots: DataFrame) -> DataFrame:
    """Add ``virtual_revenue``, rounded per snapshot before any aggregation."""
    return snapshots.withColumn(
        "virtual_revenue",
        (widen_to_decimal("views_count") * F.lit(REVENUE_PER_VIEW)).try_cast(MONEY),
    )


def total_reactions() -> Column:
    """Return the sum of a snapshot's likes, dislikes and comments."""
    return (
        widen_to_decimal("likes_count")
        + widen_to_decimal("dislikes_count")
        + widen_to_decimal("comments_count")
    )


def with_engagement(snapshots: DataFrame, comment_counts: DataFrame) -> DataFrame:
    """Add ``comments_count`` as of the snapshot's batch, and ``engagement_rate`` (reactions per view)."""
    batch_at = F.col("batch_at")
    is_effective = (F.col("counted_from") <= batch_at) & (
        F.col("counted_until").isNull() | (batch_at < F.col("counted_until"))
    )
    counts = comment_counts.withColumnRenamed("video_id", "counted_video")
    return (
        snapshots.join(
            counts, (F.col("video_id") == F.col("counted_video")) & is_effective, "left"
        )
        .drop("counted_video", "counted_from", "counted_until")
        .withColumn("comments_count", F.coalesce("comments_count", F.lit(0)))
        .withColumn(
            "engagement_rate",
            rounded_ratio(total_reactions(), widen_to_decimal("views_count"), RATE),
        )
    )


def build_snapshots(
    videos: DataFrame, versions: DataFrame, comment_counts: DataFrame
) -> DataFrame:
    """Build snapshots from staged video rows, each as of its own batch."""
    return with_channel_version(
        with_revenue(with_engagement(videos, comment_counts)), versions
    )


def recency_sort_key() -> Column:
    """Return the key that orders snapshots by scrape time, treating null as the latest, then by batch."""
    return F.struct(
        F.coalesce("grab_date", timestamp_literal(END_OF_TIME)).alias("scraped"),
        "batch_at",
    )


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each video's latest snapshot. Counts are cumulative, so snapshots must never be summed over time."""
    return first_per_group(snapshots, ["video_id"], [recency_sort_key().desc()])


def current_attributes() -> dict[str, Column]:
    """Return the attributes that reports read from a video's current row rather than from its snapshot."""
    return {
        "title": F.col("title"),
        "category_id": F.coalesce("category_id", F.lit(UNKNOWN_ID)),
        "length": F.col("length"),
        "is_live_content": F.col("is_live_content"),
        "keywords": F.col("keywords"),
        "current_channel_id": F.col("channel_id"),
    }


def build_video_catalog(facts: DataFrame, videos: DataFrame) -> DataFrame:
    """Return one row per stored video, with its latest snapshot and current attributes."""
    attributes = videos.select(
        "video_id", *(value.alias(name) for name, value in current_attributes().items())
    )
    return latest_snapshots(facts).join(attributes, "video_id")


def channel_names(snapshots: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the ``channel_id`` and ``channel_name`` of each version referenced by a snapshot."""
    names = versions.selectExpr("channel_sk", "channel_id", "name as channel_name")
    return semi_join_parents(names, "channel_sk", snapshots, "channel_sk")


def flatten_star(
    facts: DataFrame, versions: DataFrame, dim_videos: DataFrame, videos: DataFrame
) -> DataFrame:
    """Denormalize each fact with its video's current attributes and its channel's historical and current names."""
    current_name = F.max_by("name", "version").over(Window.partitionBy("channel_id"))
    names = versions.select(
        "channel_sk",
        F.col("name").alias("channel_name_then"),
        current_name.alias("channel_name_now"),
    )
    video_details = dim_videos.join(videos.select("video_id", "length"), "video_id")
    attributes = ("title", "category_id", "is_live_content", "length")
    return lookup_join(
        facts.join(video_details.select("video_sk", *attributes), "video_sk"),
        names,
        ["channel_sk"],
    ).select(
        "video_id",
        "batch_at",
        *attributes,
        "channel_id",
        "channel_name_then",
        "channel_name_now",
        "views_count",
        "engagement_rate",
        "virtual_revenue",
    )
