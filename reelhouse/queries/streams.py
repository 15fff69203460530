"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from reelhouse.model.feeds import CHANNELS, COMMENTS, VIDEOS
from reelhouse.model.star import with_string_effective_dates
from reelhouse.model.tables import (
    CHANNEL_MART,
    DIM_CHANNELS,
    FEED_FILES,
    FEED_LOG,
    RUN_EVENTS,
    SILVER,
)
from reelhouse.reports.loads import ingested_volumes
from reelhouse.sources.parquet import stream_input
from reelhouse.sources.store import TableStore
from reelhouse.streaming import comments, runs, warehouse


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest CSV files into the bronze tables as they arrive and report volumes per batch and feed."""
    store = TableStore.scratch(spark)
    warehouse.ingest_arriving_files(
        stream_input(spark, folder, FEED_FILES), store
    ).awaitTermination()
    return ingested_volumes(store)


def stream_silver_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the silver video table with streaming upserts."""
    store = TableStore.scratch(spark)
    warehouse.maintain_videos(
        stream_input(spark, folder, FEED_LOG[VIDEOS]), store
    ).awaitTermination()
    return store.read(SILVER[VIDEOS]).select(*VIDEOS.columns, "batch_at")


def stream_channel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the SCD Type 2 channel dimension from the channel stream."""
    store = TableStore.scratch(spark)
    warehouse.maintain_channel_history(
        stream_input(spark, folder, FEED_LOG[CHANNELS]), store
    ).awaitTermination()
    return with_string_effective_dates(store.read(DIM_CHANNELS)).drop(
        "channel_sk", "created_at", "updated_at"
    )


def stream_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the channel mart by loading each batch through all layers as it arrives."""
    store = TableStore.scratch(spark)
    streams = {
        feed: stream_input(spark, folder, table) for feed, table in FEED_LOG.items()
    }
    warehouse.maintain_star(streams, store).awaitTermination()
    return store.read(CHANNEL_MART).drop("updated_at")


def stream_comment_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the comment stream, keeping one row per observation of a comment."""
    store = TableStore.scratch(spark)
    comments.deduplicate(
        stream_input(spark, folder, FEED_LOG[COMMENTS]), store
    ).awaitTermination()
    return store.read(comments.OBSERVATIONS)


def stream_comment_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts of scraped comments per video in daily event-time windows."""
    store = TableStore.scratch(spark)
    comments.count_daily(
        stream_input(spark, folder, FEED_LOG[COMMENTS]), store
    ).awaitTermination()
    return store.read(comments.DAILY_COUNTS)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Track per-batch reject counts for the comment feed as rows arrive."""
    store = TableStore.scratch(spark)
    comments.monitor_quality(
        stream_input(spark, folder, FEED_LOG[COMMENTS]), store
    ).awaitTermination()
    return store.read(comments.QUALITY_METRICS)


def stream_comment_video_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join streaming comments to scrapes of their video taken within one day, regardless of which came first."""
    store = TableStore.scratch(spark)
    streams = (
        stream_input(spark, folder, FEED_LOG[feed]) for feed in (COMMENTS, VIDEOS)
    )
    comments.join_video_scrapes(*streams, store).awaitTermination()
    return store.read(comments.SCRAPE_PAIRS)


def stream_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the run status table, handling late, out-of-order and duplicate events."""
    store = TableStore.scratch(spark)
    runs.maintain_run_status(
        stream_input(spark, folder, RUN_EVENTS), store
    ).awaitTermination()
    return store.read(runs.RUN_STATUS)
