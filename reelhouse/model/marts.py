"""The three data marts. Each is a single aggregation over the video catalog, which has one row per video.

All aggregates support partial aggregation, so data skew towards one channel or category
adds no extra cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reelhouse.functions.numeric import rounded_mean, rounded_ratio, widen_to_decimal
from reelhouse.model.star import MONEY, RATE, total_reactions
from reelhouse.operators.dimensions import UNKNOWN_ID
from reelhouse.operators.stacking import union_tables

NO_TITLE = "N/A"

# Catalog columns read by the marts.
CATALOG_COLUMNS = (
    "video_id",
    "title",
    "category_id",
    "length",
    "channel_id",
    "channel_name",
    "views_count",
    "likes_count",
    "dislikes_count",
    "comments_count",
    "engagement_rate",
    "virtual_revenue",
)


def sum_measures(*measures: str) -> list[Column]:
    """Sum each ``<measure>_count`` as ``total_<measure>``, returning null on bigint overflow."""
    return [
        F.try_sum(f"{measure}_count").alias(f"total_{measure}") for measure in measures
    ]


def total_revenue() -> Column:
    """Sum ``virtual_revenue``, which is already rounded per snapshot."""
    return F.try_sum("virtual_revenue").try_cast(MONEY)


def most_viewed_value(column: str) -> Column:
    """Return ``column`` for the most viewed video in each group, breaking ties by the smallest id."""
    return F.min_by(column, F.struct(-F.col("views_count"), "video_id"))


def channel_performance(
    catalog: DataFrame, names: DataFrame | None = None
) -> DataFrame:
    """Aggregate video count, views, reactions, revenue and mean engagement per channel, across its versions.

    The channel name is the maximum over the versions referenced by the snapshots, so it may not be the current one.
    If the catalog lacks ``channel_name``, pass those versions' ``names``; they are joined per channel, not per video.
    """
    channel_name = F.max("channel_name").alias("channel_name")
    metrics = (
        F.count("*").try_cast("int").alias("total_videos"),
        *sum_measures("views", "likes", "dislikes", "comments"),
        total_revenue().alias("estimated_revenue"),
        rounded_mean("engagement_rate", RATE).alias("average_engagement_rate"),
    )
    if names is None:
        return catalog.groupBy("channel_id").agg(channel_name, *metrics)
    return (
        names.groupBy("channel_id")
        .agg(channel_name)
        .join(catalog.groupBy("channel_id").agg(*metrics), "channel_id")
    )


def category_insights(catalog: DataFrame) -> DataFrame:
    """Aggregate video count, views, likes, mean length and most viewed title per category."""
    return catalog.groupBy("category_id").agg(
        F.count("*").try_cast("int").alias("total_videos"),
        *sum_measures("views", "likes"),
        rounded_mean("length", DecimalType(12, 2)).alias("average_length"),
        F.coalesce(most_viewed_value("title"), F.lit(NO_TITLE)).alias(
            "top_video_title"
        ),
    )


def kpi_summary(
    catalog: DataFrame, versions: DataFrame, videos: DataFrame | None = None
) -> DataFrame:
    """Build the single-row KPI summary. Channels and videos without facts are counted; engagement is a ratio of sums.

    ``videos`` is the video dimension. It can be omitted when every video has a snapshot, as in a raw log.
    """
    dimension_keys = [versions.filter("is_current").selectExpr("channel_id as member")]
    if videos is not None:
        dimension_keys.append(videos.select("video_id"))
        catalog = catalog.drop("video_id")
    return union_tables([catalog, *dimension_keys]).agg(
        F.lit(1).alias("kpi_id"),
        F.count_if(F.col("member") != UNKNOWN_ID).alias("total_channels"),
        F.count_if(F.col("video_id") != UNKNOWN_ID).alias("total_videos"),
        *sum_measures("views", "likes", "comments"),
        total_revenue().alias("total_virtual_revenue"),
        rounded_ratio(
            F.sum(total_reactions()), F.sum(widen_to_decimal("views_count")), RATE
        ).alias("overall_engagement_rate"),
    )
