"""Warehouse tables derived directly from the raw feed logs."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.model import star
from reelhouse.model.batches import Batch, batch_times, list_batches, add_lineage
from reelhouse.model.feeds import CHANNELS, COMMENTS, FEEDS, VIDEOS, Feed
from reelhouse.model.tables import BRONZE, FEED_LOG
from reelhouse.sources.parquet import read_input
from reelhouse.sources.store import StoreSnapshot


@dataclass(frozen=True, eq=False)
class History:
    """Lazy views equivalent to loading all raw rows batch by batch.

    All batches are processed in one pass, so cost scales with the number of rows rather than the number
    of loads. Nothing is persisted, and no surrogate keys are assigned.
    """

    raw: Mapping[Feed, DataFrame]

    @classmethod
    def from_feed_logs(cls, logs: Mapping[Feed, DataFrame]) -> "History":
        """Create a history from tables containing ``row_no``, ``batch_at`` and each feed's string columns."""
        return cls(
            {feed: add_lineage(df, F.lit(feed.file_name)) for feed, df in logs.items()}
        )

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str, *feeds: Feed) -> "History":
        """Read the logs of ``feeds`` from ``input_dir``, defaulting to all three feeds."""
        return cls.from_feed_logs(
            {
                feed: read_input(spark, input_dir, FEED_LOG[feed])
                for feed in feeds or FEEDS
            }
        )

    @classmethod
    def from_store(cls, snapshot: StoreSnapshot) -> "History":
        """Create a history from the bronze layer of a stored warehouse."""
        return cls({feed: snapshot.read(BRONZE[feed]) for feed in FEEDS})

    @cached_property
    def batch_times(self) -> DataFrame:
        """The distinct ``batch_at`` values."""
        return batch_times(self.raw.values())

    @cached_property
    def batches(self) -> list[Batch]:
        """The batches, oldest first."""
        return list_batches(self.raw.values())

    def checked(self, feed: Feed) -> DataFrame:
        """Return every raw row with its validation result."""
        return feed.check(self.raw[feed])

    def staged(self, feed: Feed) -> DataFrame:
        """Return the valid rows from all batches."""
        return feed.stage(self.raw[feed])

    def current(self, feed: Feed) -> DataFrame:
        """Return the silver table as of the latest batch."""
        return feed.current(self.staged(feed))

    @cached_property
    def channel_versions(self) -> DataFrame:
        """The SCD Type 2 channel dimension."""
        channels = self.staged(CHANNELS)
        return star.CHANNEL_DIMENSION.extend(
            star.CHANNEL_DIMENSION.unknown_member(channels.sparkSession), channels
        )

    @cached_property
    def comment_counts(self) -> DataFrame:
        """Each video's comment count as of each batch."""
        return star.comment_count_history(self.staged(COMMENTS))

    @cached_property
    def snapshots(self) -> DataFrame:
        """The fact table."""
        videos = self.staged(VIDEOS).select("video_id", *star.SNAPSHOT_COLUMNS)
        return star.build_snapshots(videos, self.channel_versions, self.comment_counts)

    @cached_property
    def latest_counts(self) -> DataFrame:
        """The :attr:`catalog` columns that depend only on the video feed: current attributes and latest counts."""
        recency = star.recency_sort_key()
        return (
            self.staged(VIDEOS)
            .groupBy("video_id")
            .agg(
                *(
                    F.max_by(value, "batch_at").alias(name)
                    for name, value in star.current_attributes().items()
                ),
                *(
                    F.max_by(name, recency).alias(name)
                    for name in star.SNAPSHOT_COLUMNS
                ),
            )
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per video: its latest snapshot, that snapshot's channel name and its current attributes."""
        return star.build_snapshots(
            self.latest_counts, self.channel_versions, self.comment_counts
        )
