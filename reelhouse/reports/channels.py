"""Reports about channels and their versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numeric import safe_divide, widen_to_decimal
from reelhouse.model.marts import total_revenue
from reelhouse.model.star import (
    CHANNEL_DIMENSION,
    MONEY,
    total_reactions,
    recency_sort_key,
)
from reelhouse.operators.dimensions import UNKNOWN_ID
from reelhouse.operators.merge import has_changed
from reelhouse.operators.ordering import first_per_group, with_running_totals


def change_report(staged: DataFrame) -> DataFrame:
    """Classify each staged channel as new, changed or unchanged, and flag the tracked attributes that changed."""
    return CHANNEL_DIMENSION.detect_changes(staged).select(
        "channel_id",
        "batch_at",
        "change_type",
        *(
            has_changed(name).alias(f"{name}_changed")
            for name in CHANNEL_DIMENSION.attributes
        ),
        F.col("previous.name").alias("old_name"),
        F.col("name").alias("new_name"),
    )


def revenue_concentration(catalog: DataFrame) -> DataFrame:
    """Rank channels by descending revenue, with the running total and its share of overall revenue."""
    channel_revenue = (
        catalog.filter(F.col("channel_id") != UNKNOWN_ID)
        .groupBy("channel_id")
        .agg(
            F.coalesce(total_revenue(), F.lit(0).cast(MONEY)).alias("estimated_revenue")
        )
    )
    measures = {"channels": F.lit(1), "revenue": F.col("estimated_revenue")}
    return with_running_totals(
        channel_revenue, [], [F.desc("estimated_revenue"), "channel_id"], measures
    ).select(
        "channel_id",
        F.col("running_channels").alias("place"),
        "estimated_revenue",
        F.col("running_revenue").cast("decimal(25,2)"),
        safe_divide(F.col("running_revenue"), F.col("overall_revenue")).alias(
            "running_share"
        ),
    )


def version_performance(versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return video count, views and engagement rate per channel version, with the previous version's rate."""
    version_key = ["channel_id", "version"]
    is_known = F.col("channel_id") != UNKNOWN_ID
    versioned_snapshots = snapshots.withColumnRenamed(
        "channel_version", "version"
    ).filter(is_known)
    version_totals = (
        first_per_group(
            versioned_snapshots, [*version_key, "video_id"], [recency_sort_key().desc()]
        )
        .groupBy(*version_key)
        .agg(
            F.count("*").alias("videos"),
            F.sum(widen_to_decimal("views_count")).alias("views"),
            F.sum(total_reactions()).alias("reactions"),
        )
    )
    engagement_rate = safe_divide(F.col("reactions"), F.col("views"))
    return (
        versions.filter(is_known)
        .join(version_totals, version_key, "left")
        .select(
            *version_key,
            "name",
            F.coalesce("videos", F.lit(0)).alias("videos"),
            F.coalesce("views", F.lit(0)).try_cast("bigint").alias("total_views"),
            engagement_rate.alias("engagement_rate"),
            F.lag(engagement_rate)
            .over(Window.partitionBy("channel_id").orderBy("version"))
            .alias("previous_rate"),
        )
    )
