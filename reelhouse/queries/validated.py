"""Cleansing, validation and silver layer loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import exceeds_width
from reelhouse.model.feeds import CHANNELS, COMMENTS, VIDEOS, Feed, failed_to_parse
from reelhouse.model.history import History
from reelhouse.model.tables import SILVER
from reelhouse.plans.bronze import load_bronze
from reelhouse.plans.replay import upsert_batches
from reelhouse.plans.silver import load_silver
from reelhouse.reports.loads import validation_totals
from reelhouse.sources.store import TableStore


def clean_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize each raw comment's text fields and flag rows whose ID or author name was truncated."""
    was_truncated = exceeds_width(F.col("raw_comment_id")) | exceeds_width(
        F.col("raw_author_name")
    )
    return _cleansed(spark, folder, COMMENTS).select(
        "row_no",
        "comment_id",
        "text",
        "author_name",
        "published_time",
        was_truncated.alias("was_cut"),
    )


def parse_abbreviated_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw video's view, like and dislike counts into integers."""
    return _cleansed(spark, folder, VIDEOS).select(
        "row_no", "views_count", "likes_count", "dislikes_count"
    )


def coerce_video_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each raw video's length, scrape time and live flag, distinguishing parse failures from missing values."""
    return _cleansed(spark, folder, VIDEOS).select(
        "row_no",
        "length",
        failed_to_parse("length").alias("length_failed"),
        "grab_date",
        failed_to_parse("grab_date").alias("date_failed"),
        "is_live_content",
    )


def validate_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reject reason for each raw channel row (empty for valid rows)."""
    return _get_validation_results(spark, folder, CHANNELS)


def validate_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reject reasons for each raw video row (empty for valid rows)."""
    return _get_validation_results(spark, folder, VIDEOS)


def validate_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reject reasons for each raw comment row (empty for valid rows)."""
    return _get_validation_results(spark, folder, COMMENTS)


def stage_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's valid channel rows in the silver schema."""
    return _staged(spark, folder, CHANNELS)


def stage_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's valid video rows in the silver schema."""
    return _staged(spark, folder, VIDEOS)


def stage_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's valid comment rows in the silver schema."""
    return _staged(spark, folder, COMMENTS)


def silver_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each batch into the silver table and return the current state of every channel."""
    return _build_silver_table(spark, folder, CHANNELS)


def silver_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each batch into the silver table and return the current state of every video."""
    return _build_silver_table(spark, folder, VIDEOS)


def silver_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each batch into the silver table and return the current state of every comment."""
    return _build_silver_table(spark, folder, COMMENTS)


def stats_only_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert videos, updating their statistics while keeping descriptive attributes as first loaded."""
    stats_columns = (
        "views_count",
        "likes_count",
        "dislikes_count",
        "grab_date",
        "batch_at",
    )
    videos = _build_silver_table(
        spark, folder, VIDEOS, update=[*stats_columns, "batch_id", "cleansed_at"]
    )
    return videos.select(
        "video_id", "title", "category_id", "channel_id", "length", *stats_columns
    )


def silver_stage_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver layer one batch at a time and report raw, valid, rejected and stored row counts."""
    history = History.read(spark, folder)
    store = TableStore.scratch(spark)
    snapshots = {}
    load_bronze(store, history.raw, history.batches, csv_copies=False)
    for batch in history.batches:
        load_silver(store, [batch], run_id=batch.id)
        snapshots[batch] = store.pinned()
    return validation_totals(store, snapshots)


def _cleansed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return feed.cleanse(History.read(spark, folder, feed).raw[feed])


def _get_validation_results(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return (
        History.read(spark, folder, feed)
        .checked(feed)
        .select("row_no", "batch_at", feed.key, "reject_reason")
    )


def _staged(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return (
        History.read(spark, folder, feed).staged(feed).select(*feed.columns, "batch_at")
    )


def _build_silver_table(
    spark: SparkSession, folder: str, feed: Feed, update: Sequence[str] | None = None
) -> DataFrame:
    store = TableStore.scratch(spark)
    upsert_batches(store, History.read(spark, folder, feed), feed, update)
    return store.read(SILVER[feed]).select(*feed.columns, "batch_at")
