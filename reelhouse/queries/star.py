"""Build dimensions, facts and marts, and publish them for dashboards."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.model import marts, star
from reelhouse.model.batches import INCREMENTAL, INITIAL, Batch, latest_batch_time
from reelhouse.model.feeds import CHANNELS, VIDEOS
from reelhouse.model.history import History
from reelhouse.model.tables import (
    CATEGORY_MART,
    CHANNEL_MART,
    DIM_CHANNELS,
    DIM_VIDEOS,
    FACT_VIDEO_STATS,
    FEED_FILES,
    IMPORTED_STAR,
    KPI_MART,
)
from reelhouse.operators import dimensions
from reelhouse.plans.bronze import load_bronze
from reelhouse.plans.chain import Trigger, run_chain
from reelhouse.plans.file_ingest import ingest_files, build_ingested_history
from reelhouse.plans.gold import Validated, build_gold, load_gold, load_star
from reelhouse.plans.publish import publish_gold, verify_published
from reelhouse.plans.replay import merge_batches, refresh_by_diff
from reelhouse.plans.silver import load_silver
from reelhouse.plans.warehouse import run_backlog
from reelhouse.reports.loads import export_volumes, star_sizes
from reelhouse.reports.star_faults import find_integrity_violations
from reelhouse.reports.star_health import count_star_violations
from reelhouse.session import materialize, new_scratch_path, working_copies
from reelhouse.sources.exports import exporting
from reelhouse.sources.jdbc import Database
from reelhouse.sources.parquet import read_input
from reelhouse.sources.store import Table, TableStore


def dim_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each batch into the SCD Type 2 channel dimension, tracking changes to name, keywords and tags."""
    store = TableStore.scratch(spark)
    merge_batches(store, History.read(spark, folder, CHANNELS), CHANNELS, DIM_CHANNELS)
    return star.with_string_effective_dates(store.read(DIM_CHANNELS)).drop(
        "created_at", "updated_at"
    )


def dim_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each batch into the SCD Type 1 video dimension, keeping surrogate keys stable."""
    store = TableStore.scratch(spark)
    merge_batches(store, History.read(spark, folder, VIDEOS), VIDEOS, DIM_VIDEOS)
    return store.read(DIM_VIDEOS)


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive surrogate keys ordered by first batch, then ID, so later batches never renumber a video."""
    staged = (
        History.read(spark, folder, VIDEOS)
        .staged(VIDEOS)
        .filter(F.col("video_id") != dimensions.UNKNOWN_ID)
    )
    first_seen = staged.groupBy("video_id").agg(
        F.min("batch_at").alias("first_batch_at")
    )
    keyed = dimensions.assign_surrogate_keys(
        first_seen, "video_sk", ["first_batch_at", "video_id"]
    )
    return keyed.select("video_id", "video_sk", "first_batch_at")


def fact_video_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table: one snapshot per video and batch, linked to the channel version as of scrape time."""
    store, _ = _build_star_store(spark, folder)
    return store.read(FACT_VIDEO_STATS).drop("batch_id")


def star_join_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize the star schema into one wide table with both historical and current channel names."""
    store, source = _build_star_store(spark, folder)
    return star.flatten_star(
        *map(store.read, (FACT_VIDEO_STATS, DIM_CHANNELS, DIM_VIDEOS)),
        source.current_videos,
    )


def star_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema and count rows violating each key, referential integrity and date range constraint."""
    store, _ = _build_star_store(spark, folder)
    return count_star_violations(
        *map(store.read, (DIM_CHANNELS, DIM_VIDEOS, FACT_VIDEO_STATS))
    )


def imported_star_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows in an imported star schema with a missing, duplicate or orphaned key, or an invalid date range."""
    return find_integrity_violations(
        *(read_input(spark, folder, table) for table in IMPORTED_STAR)
    )


def latest_video_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest statistics for each video, from which all marts are built."""
    return History.read(spark, folder).catalog.select(
        "video_id",
        "batch_at",
        "channel_id",
        "channel_version",
        "views_count",
        "likes_count",
        "dislikes_count",
        "comments_count",
        "engagement_rate",
        "virtual_revenue",
        "grab_date",
    )


def mart_channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of video count, views, reactions, revenue and mean engagement per channel."""
    return _materialize_mart(
        CHANNEL_MART, marts.channel_performance(History.read(spark, folder).catalog)
    )


def mart_category_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of video count, views, likes, mean length and most viewed title per category."""
    return _materialize_mart(
        CATEGORY_MART,
        marts.category_insights(History.read(spark, folder, VIDEOS).latest_counts),
    )


def mart_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the single-row KPI summary of channels, videos, views, likes, comments, revenue and engagement."""
    history = History.read(spark, folder)
    return _materialize_mart(
        KPI_MART, marts.kpi_summary(history.catalog, history.channel_versions)
    )


def channel_mart_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a channel mart that is one batch behind and return the resulting inserts, updates and deletes."""
    history = History.read(spark, folder)
    store = TableStore.scratch(spark)
    snapshots = materialize(history.snapshots)

    def build_mart_as_of(batches: list[Batch]) -> DataFrame:
        cutoff = latest_batch_time(batches)
        latest = star.latest_snapshots(snapshots.filter(F.col("batch_at") <= cutoff))
        return marts.channel_performance(latest).withColumn("updated_at", cutoff)

    store.save(CHANNEL_MART, build_mart_as_of(history.batches[:-1]))
    changes = refresh_by_diff(
        store,
        CHANNEL_MART,
        build_mart_as_of(history.batches),
        ["channel_id"],
        stamps=["updated_at"],
    )
    return changes.selectExpr(
        "channel_id",
        "action",
        "old.total_videos as old_videos",
        "new.total_videos as new_videos",
        "old.total_views as old_views",
        "new.total_views as new_views",
    )


def gold_stage_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the gold layer one batch at a time and report its table sizes after each batch."""
    history = History.read(spark, folder)
    store = TableStore.scratch(spark)
    snapshots = {}
    load_bronze(store, history.raw, history.batches, csv_copies=False)
    load_silver(store, history.batches, run_id="backlog", csv_copies=False)
    for batch in history.batches:
        load_gold(store, [batch])
        snapshots[batch] = store.pinned()
    return star_sizes(spark, snapshots)


def gold_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema and marts as CSV, then read the files back and report their volumes."""
    return export_volumes(_build_gold_store(spark, folder, csv_copies=True))


def gold_database_publish(
    spark: SparkSession, folder: str, url: str | None = None
) -> DataFrame:
    """Publish the gold tables to the database at ``url`` (embedded by default) and read them back to verify."""
    database = Database(url) if url else Database.embedded(spark)
    store = _build_gold_store(spark, folder, csv_copies=False)
    publish_gold(store, database)
    return verify_published(store, database)


def warehouse_scheduled_run(spark: SparkSession, folder: str) -> DataFrame:
    """Trigger the four-task pipeline for the initial and incremental loads, and return the category mart."""
    warehouse = new_scratch_path(spark, "warehouse")
    if batches := History.read(spark, folder).batches:
        initial_batch = batches[0]
        incremental_batch = Batch.from_time(batches[-1].at + timedelta(days=1))
        run_chain(spark, Trigger(folder, warehouse, initial_batch, INITIAL, reset=True))
        run_chain(spark, Trigger(folder, warehouse, incremental_batch, INCREMENTAL))
    return TableStore(spark, warehouse).read(CATEGORY_MART).drop("updated_at")


def warehouse_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source files through all layers, tolerating header variations, and return the channel mart."""
    store = TableStore.scratch(spark)
    with store.publishing() as draft:
        ingest_files(draft, read_input(spark, folder, FEED_FILES))
    history = build_ingested_history(store)
    run_backlog(store, history.raw, history.batches, csv_copies=False)
    return store.read(CHANNEL_MART).drop("updated_at")


def _build_star_store(spark: SparkSession, folder: str) -> tuple[TableStore, Validated]:
    store = TableStore.scratch(spark)
    source = Validated.from_history(History.read(spark, folder))
    with store.publishing() as draft:
        load_star(draft, source)
    return store, source


def _build_gold_store(spark: SparkSession, folder: str, csv_copies: bool) -> TableStore:
    store = TableStore.scratch(spark)
    with exporting(
        spark, store.root, csv_copies
    ) as exports, store.publishing() as draft, working_copies(spark):
        build_gold(draft, Validated.from_history(History.read(spark, folder)), exports)
    return store


def _materialize_mart(table: Table, df: DataFrame) -> DataFrame:
    timestamped = df.withColumn("updated_at", F.localtimestamp())
    return (
        TableStore.scratch(df.sparkSession).save(table, timestamped).drop("updated_at")
    )
