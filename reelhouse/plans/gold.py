"""Gold layer: merge both dimensions, load the facts and rebuild the marts in a single transaction."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.model import marts, star
from reelhouse.model.batches import Batch, batch_ids, latest_batch_time
from reelhouse.model.feeds import CHANNELS, COMMENTS, VIDEOS
from reelhouse.model.history import History
from reelhouse.model.tables import (
    CATEGORY_MART,
    CHANNEL_MART,
    CLOSED_VERSIONS,
    DIM_CHANNELS,
    DIM_VIDEOS,
    FACT_VIDEO_STATS,
    KPI_MART,
    SILVER,
    export_folder,
)
from reelhouse.operators.dimensions import UNKNOWN_KEY
from reelhouse.operators.merge import upsert
from reelhouse.operators.sifting import prefilter_duplicates
from reelhouse.plans.progress import Layer, register_layer_load, get_loaded_batches
from reelhouse.plans.silver import read_staged_rows, read_silver_as_of
from reelhouse.session import (
    checkpoint,
    map_concurrently,
    materialize,
    run_concurrently,
)
from reelhouse.sources.exports import Exports, exporting
from reelhouse.sources.store import Transaction, Table, StoreSnapshot, TableStore

DIMENSIONS = {DIM_CHANNELS: star.CHANNEL_DIMENSION, DIM_VIDEOS: star.VIDEO_DIMENSION}


class Validated(NamedTuple):
    """The silver inputs required to load ``batches`` into the gold layer."""

    batches: Sequence[Batch]
    staged_channels: DataFrame
    staged_videos: DataFrame
    comment_counts: DataFrame
    current_videos: DataFrame
    as_of: Column

    @classmethod
    def from_store(
        cls, snapshot: StoreSnapshot, batches: Sequence[Batch]
    ) -> "Validated":
        """Read the stored silver layer. Loading only its latest batch avoids scanning the comment history."""
        loaded_batches = get_loaded_batches(snapshot, Layer.SILVER)
        as_of_batches = [
            batch for batch in loaded_batches if not batches or batch <= max(batches)
        ]
        if list(batches) == loaded_batches[-1:]:
            counts = star.current_comment_counts(snapshot.read(SILVER[COMMENTS]))
        else:
            counts = star.comment_count_history(
                *prefilter_duplicates(
                    read_staged_rows(snapshot, COMMENTS, as_of_batches), [COMMENTS.key]
                )
            )
        channels, videos = (
            read_staged_rows(snapshot, feed, batches) for feed in (CHANNELS, VIDEOS)
        )
        current_videos = read_silver_as_of(snapshot, VIDEOS, as_of_batches)
        return cls(
            sorted(batches),
            channels,
            videos,
            counts,
            current_videos,
            latest_batch_time(as_of_batches),
        )

    @classmethod
    def from_history(cls, history: History) -> "Validated":
        """Validate the full raw history once, to build the star schema without persisting upstream layers."""
        input_dfs = (
            history.staged(CHANNELS),
            history.staged(VIDEOS),
            history.comment_counts,
        )
        batches, channels, videos, counts = run_concurrently(
            input_dfs[0].sparkSession,
            lambda: history.batches,
            *(partial(materialize, df) for df in input_dfs),
        )
        return cls(
            batches,
            channels,
            videos,
            counts,
            VIDEOS.current(videos),
            latest_batch_time(batches),
        )


def load_gold(
    store: TableStore, batches: Sequence[Batch], csv_copies: bool = True
) -> None:
    """Load ``batches`` from silver into gold. On failure, existing tables and exports are left unchanged."""
    with exporting(
        store.spark, store.root, csv_copies
    ) as exports, store.publishing() as txn:
        register_layer_load(txn, Layer.GOLD, batches)
        build_gold(txn, Validated.from_store(txn, batches), exports)


def build_gold(
    txn: Transaction, source: Validated, exports: Exports | None = None
) -> None:
    """Load the star schema, fully refresh the three marts from it and optionally export all six tables."""
    load_star(txn, source)
    run_concurrently(
        txn.spark,
        partial(_rebuild_marts, txn, source, exports),
        *(
            partial(_export_table, txn, table, exports)
            for table in (DIM_CHANNELS, DIM_VIDEOS, FACT_VIDEO_STATS)
        ),
    )


def load_star(txn: Transaction, source: Validated) -> None:
    """Merge both dimensions, then overwrite the facts for the source batches."""
    run_concurrently(
        txn.spark,
        partial(merge_dimension, txn, DIM_CHANNELS, source.staged_channels),
        partial(merge_dimension, txn, DIM_VIDEOS, source.staged_videos),
    )
    load_facts(txn, source)


def merge_dimension(txn: Transaction, table: Table, staged_df: DataFrame) -> None:
    """Merge staged rows into a dimension, preserving surrogate keys. Seed a new dimension with its unknown member."""
    if table == DIM_CHANNELS:
        _merge_versions(txn, staged_df)
    else:
        members = (
            txn.read(table)
            if txn.parts(table)
            else DIMENSIONS[table].unknown_member(txn.spark)
        )
        txn.replace(
            table, DIMENSIONS[table].merge(members, staged_df, txn.last_key(table))
        )


def _merge_versions(txn: Transaction, staged_df: DataFrame) -> None:
    """Merge SCD Type 2 channel versions. Closed versions are append-only; current ones are rewritten only on change."""
    dimension = star.CHANNEL_DIMENSION
    table_exists = bool(txn.parts(DIM_CHANNELS))
    open_partitions = [
        partition
        for partition in txn.parts(DIM_CHANNELS)
        if partition != CLOSED_VERSIONS
    ]
    current_df = (
        txn.read(DIM_CHANNELS, open_partitions)
        if table_exists
        else dimension.unknown_member(txn.spark)
    )
    changes = dimension.changes(current_df, staged_df, txn.last_key(DIM_CHANNELS))
    if changes.size or not table_exists:
        txn.drop_parts(DIM_CHANNELS, open_partitions)
        txn.write_parts(
            DIM_CHANNELS, upsert(current_df, changes.rows, [dimension.surrogate_key])
        )


def seed_unknown_members(txn: Transaction) -> None:
    """Insert the unknown member into each dimension that lacks one."""

    def seed_dimension(table: Table) -> None:
        txn.replace(table, DIMENSIONS[table].ensure_unknown_member(txn.read(table)))

    map_concurrently(txn.spark, seed_dimension, DIMENSIONS)


def load_facts(txn: Transaction, source: Validated) -> None:
    """Overwrite the facts for the source batches. Both dimension key lookups fall back to the unknown member."""
    videos = source.staged_videos.select("video_id", "batch_id", *star.SNAPSHOT_COLUMNS)
    keyed_videos = star.VIDEO_DIMENSION.attach_keys(videos, txn.read(DIM_VIDEOS))
    facts = star.build_snapshots(
        keyed_videos, txn.read(DIM_CHANNELS), source.comment_counts
    )
    ids = batch_ids(source.batches)
    txn.write_parts(
        FACT_VIDEO_STATS,
        facts.withColumn("fact_key", _fact_key(txn, ids)),
        replacing=ids,
    )


def _export_table(
    snapshot: StoreSnapshot, table: Table, exports: Exports | None
) -> None:
    if exports:
        exports.replace(export_folder(table), snapshot.read(table))


def _fact_key(snapshot: StoreSnapshot, ids: Sequence[str]) -> Column:
    """Build the fact key by allocating a new key range per batch and using the video's surrogate key as the offset.

    Keys are unique because a batch has one fact per video. They are deterministic and need no sort, but have gaps.
    """
    block_size = snapshot.last_key(DIM_VIDEOS) - UNKNOWN_KEY + 1
    block_index = (
        F.array_position(F.lit(list(ids)).cast("array<string>"), F.col("batch_id")) - 1
    )
    return (
        block_index * block_size
        + F.col("video_sk")
        + (snapshot.last_key(FACT_VIDEO_STATS, without=ids) - UNKNOWN_KEY + 1)
    )


def _rebuild_marts(
    txn: Transaction, source: Validated, exports: Exports | None
) -> None:
    channel_versions = txn.read(DIM_CHANNELS)
    catalog = star.build_video_catalog(
        txn.read(FACT_VIDEO_STATS), source.current_videos
    )
    columns = (name for name in marts.CATALOG_COLUMNS if name != "channel_name")
    catalog = checkpoint(catalog.select("channel_sk", *columns))
    builders = {
        CHANNEL_MART: partial(
            marts.channel_performance,
            names=star.channel_names(catalog, channel_versions),
        ),
        CATEGORY_MART: marts.category_insights,
        KPI_MART: partial(
            marts.kpi_summary, versions=channel_versions, videos=txn.read(DIM_VIDEOS)
        ),
    }

    def rebuild_mart(table: Table) -> None:
        txn.replace(
            table, builders[table](catalog).withColumn("updated_at", source.as_of)
        )
        _export_table(txn, table, exports)

    map_concurrently(txn.spark, rebuild_mart, builders)
