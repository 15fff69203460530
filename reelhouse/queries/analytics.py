"""Video, channel and comment reports computed directly from the raw log."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.model import star
from reelhouse.model.feeds import CHANNELS, COMMENTS, VIDEOS
from reelhouse.model.history import History
from reelhouse.reports import backfill, channels, comments, videos


def top_videos_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most viewed videos in each category."""
    return videos.top_videos(History.read(spark, folder, VIDEOS).latest_counts)


def video_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change data feed for the video upsert."""
    return videos.change_feed(History.read(spark, folder, VIDEOS).staged(VIDEOS))


def video_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the views and likes each video gained between consecutive scrapes."""
    return videos.compute_growth(History.read(spark, folder, VIDEOS).staged(VIDEOS))


def trending_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five videos by views gained per category and week."""
    history = History.read(spark, folder, VIDEOS)
    return videos.trending(
        videos.compute_growth(history.staged(VIDEOS)), history.latest_counts
    )


def category_live_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dashboard totals and subtotals by category, live flag and length bucket."""
    return videos.category_cube(History.read(spark, folder).catalog)


def keyword_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate video, channel and view counts by keyword."""
    return videos.keyword_totals(History.read(spark, folder, VIDEOS).latest_counts)


def engagement_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find videos with unusually high engagement for their category, suggesting bought likes or a stale view count."""
    history = History.read(spark, folder, VIDEOS, COMMENTS)
    return videos.engagement_outliers(
        star.with_engagement(history.latest_counts, history.comment_counts)
    )


def approx_view_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of views per category."""
    return videos.view_quantiles(History.read(spark, folder, VIDEOS).latest_counts)


def channel_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each incoming channel as new, changed or unchanged based on its tracked attributes."""
    return channels.change_report(
        History.read(spark, folder, CHANNELS).staged(CHANNELS)
    )


def channel_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative revenue share of the top channels."""
    history = History.read(spark, folder, CHANNELS, VIDEOS)
    video_revenue = star.with_channel_version(
        star.with_revenue(history.latest_counts), history.channel_versions
    )
    return channels.revenue_concentration(video_revenue)


def channel_version_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's engagement before and after every change to its name, keywords or tags."""
    history = History.read(spark, folder)
    return channels.version_performance(history.channel_versions, history.snapshots)


def kpi_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the KPIs as of each historical batch."""
    history = History.read(spark, folder)
    return backfill.kpi_history(
        history.snapshots, history.channel_versions, history.batch_times
    )


def channel_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's rank by views and its rank change after each batch."""
    history = History.read(spark, folder)
    snapshots = star.with_channel_version(
        history.staged(VIDEOS), history.channel_versions
    )
    return backfill.channel_rank_history(snapshots, history.batch_times)


def top_comments_per_video(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most liked comments on each video."""
    history = History.read(spark, folder, VIDEOS, COMMENTS)
    return comments.top_comments(history.current(COMMENTS), history.current(VIDEOS))


def commenter_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each commenter's activity, likes received and favorite channel."""
    history = History.read(spark, folder, VIDEOS, COMMENTS)
    return comments.commenter_profiles(
        history.current(COMMENTS), history.current(VIDEOS)
    )


def comment_posting_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments by category and estimated posting date."""
    history = History.read(spark, folder, VIDEOS, COMMENTS)
    return comments.posting_timeline(history.current(COMMENTS), history.current(VIDEOS))


def comment_channel_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each comment to its video and to the channel version in effect when the comment was scraped."""
    history = History.read(spark, folder)
    return comments.join_channels_as_of(
        history.current(COMMENTS), history.current(VIDEOS), history.channel_versions
    )
