"""Reports about videos. A ``catalog`` has one row per video; ``staged`` has one per video and batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.numeric import safe_divide, widen_to_decimal
from reelhouse.functions.text import strip
from reelhouse.functions.times import seconds_between, week_start
from reelhouse.model.feeds import VIDEOS
from reelhouse.model.marts import NO_TITLE, most_viewed_value, sum_measures
from reelhouse.model.star import total_reactions
from reelhouse.operators.dimensions import UNKNOWN_ID
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.merge import has_changed, with_previous_row
from reelhouse.operators.ordering import (
    first_per_group,
    compute_order_statistics,
    top_n_per_group,
)
from reelhouse.session import materialize

SECONDS_PER_DAY = 86_400


def top_videos(catalog: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most viewed videos in each category."""
    top_n = top_n_per_group(
        catalog, ["category_id"], [F.desc("views_count"), "video_id"], n
    )
    title = F.coalesce("title", F.lit(NO_TITLE)).alias("title")
    return top_n.select("category_id", "place", "video_id", title, "views_count")


def change_feed(staged: DataFrame) -> DataFrame:
    """Classify each staged row's effect on the validated table as insert, update or unchanged.

    ``is_late`` flags late-arriving rows that overwrite a newer scrape.
    """
    value_columns = [column for column in VIDEOS.columns if column != VIDEOS.key]
    changed_columns = F.concat_ws(
        ",", *(F.when(has_changed(column), column) for column in value_columns)
    )
    operation = F.when(F.col("previous").isNull(), "insert").when(
        F.col("changed_columns") != "", "update"
    )
    return (
        with_previous_row(staged, ["video_id"], ["batch_at"], value_columns)
        .withColumn("changed_columns", changed_columns)
        .select(
            "video_id",
            "batch_at",
            operation.otherwise("unchanged").alias("operation"),
            "changed_columns",
            F.coalesce(
                F.col("grab_date") < F.col("previous.grab_date"), F.lit(False)
            ).alias("is_late"),
        )
    )


def compute_growth(staged: DataFrame) -> DataFrame:
    """Compute the views and likes each video gained between consecutive scrapes, ordered by scrape time."""
    dated_scrapes = staged.filter("grab_date is not null").repartition("video_id")
    deduplicated = first_per_group(
        dated_scrapes, ["video_id", "grab_date"], [F.desc("batch_at")]
    )
    views_gained = F.col("views_count") - F.col("previous.views_count")
    elapsed_days = (
        seconds_between(F.col("previous.grab_date"), F.col("grab_date")).cast("double")
        / SECONDS_PER_DAY
    )
    return (
        with_previous_row(
            deduplicated,
            ["video_id"],
            ["grab_date"],
            ["grab_date", "views_count", "likes_count"],
        )
        .filter("previous is not null")
        .select(
            "video_id",
            "grab_date",
            "batch_at",
            F.col("previous.grab_date").alias("previous_grab_date"),
            views_gained.alias("views_gained"),
            (F.col("likes_count") - F.col("previous.likes_count")).alias(
                "likes_gained"
            ),
            safe_divide(views_gained, elapsed_days).alias("views_per_day"),
        )
    )


def trending(growth: DataFrame, catalog: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` videos by views gained per category and week, from the output of :func:`compute_growth`."""
    weekly_growth = (
        growth.groupBy("video_id", week_start(F.col("grab_date")).alias("week_start"))
        .agg(
            F.sum(widen_to_decimal("views_gained"))
            .try_cast("bigint")
            .alias("views_gained")
        )
        .filter("views_gained > 0")
        .join(catalog.select("video_id", "category_id"), "video_id")
    )
    top_n = top_n_per_group(
        weekly_growth,
        ["week_start", "category_id"],
        [F.desc("views_gained"), "video_id"],
        n,
    )
    return top_n.select(
        "week_start", "category_id", "place", "video_id", "views_gained"
    )


def category_cube(catalog: DataFrame) -> DataFrame:
    """Compute totals for every combination of category, live flag and length band; null means all values."""
    length = F.col("length")
    length_band = (
        F.when(length == 0, "none")
        .when(length < 240, "short")
        .when(length < 1200, "medium")
        .otherwise("long")
    )
    dimensions = ("category_id", "is_live_content", "length_band")
    # The cube expands each input row eight times, so pre-aggregate videos to one row per channel and cube cell.
    pre_aggregated = (
        catalog.withColumn("length_band", length_band)
        .groupBy(
            *dimensions, F.nullif("channel_id", F.lit(UNKNOWN_ID)).alias("channel")
        )
        .agg(
            F.count("*").alias("videos"),
            F.sum(widen_to_decimal("views_count")).alias("views"),
            F.sum(total_reactions()).alias("reactions"),
        )
    )
    return pre_aggregated.cube(*dimensions).agg(
        F.sum("videos").alias("total_videos"),
        F.count_distinct("channel").alias("total_channels"),
        F.sum("views").try_cast("bigint").alias("total_views"),
        safe_divide(F.sum("reactions"), F.sum("views")).alias("engagement_rate"),
    )


def keyword_totals(catalog: DataFrame) -> DataFrame:
    """Aggregate videos, channels and views per keyword, after trimming, lowercasing and deduplicating keywords."""
    keywords = F.array_except(
        F.transform(F.split("keywords", ","), lambda token: F.lower(strip(token))),
        F.lit([""]),
    )
    return (
        catalog.select(
            "video_id",
            "current_channel_id",
            "views_count",
            F.explode(keywords).alias("keyword"),
        )
        .groupBy("keyword")
        .agg(
            F.count("*").alias("videos"),
            F.count_distinct("current_channel_id").alias("channels"),
            *sum_measures("views"),
            most_viewed_value("video_id").alias("top_video_id"),
        )
    )


def engagement_outliers(catalog: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find videos whose engagement rate exceeds ``Q3 + iqr_multiplier * IQR`` for their category."""
    engagement = materialize(
        catalog.select("video_id", "category_id", "views_count", "engagement_rate")
    )
    ranks = {
        "lower_quartile": lambda size: F.ceil(size / 4),
        "upper_quartile": lambda size: F.ceil(size * 3 / 4),
    }
    quartiles = compute_order_statistics(
        engagement, ["category_id"], "engagement_rate", ranks
    )
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    return lookup_join(engagement, quartiles, ["category_id"]).filter(
        F.col("engagement_rate") > q3 + (q3 - q1) * iqr_multiplier
    )


def view_quantiles(
    catalog: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate view percentiles per category from a mergeable sketch, with at most 0.1% rank error."""
    estimates = F.percentile_approx(
        "views_count", [percentile / 100 for percentile in percentiles], 1_000
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percentiles)), "estimates")).alias(
        "percentile", "views_estimate"
    )
    return (
        catalog.groupBy("category_id")
        .agg(F.count("*").alias("videos"), estimates.alias("estimates"))
        .select("category_id", "videos", pairs)
        .select("category_id", "percentile", "videos", "views_estimate")
    )
