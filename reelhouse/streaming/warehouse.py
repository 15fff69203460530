"""Streaming queries that load the warehouse layers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.text import clean_and_cut
from reelhouse.model.batches import Batch, batch_ids, list_batches, add_lineage
from reelhouse.model.feeds import CHANNELS, VIDEOS, Feed
from reelhouse.model.history import History
from reelhouse.model.tables import BRONZE, CHECKED, DIM_CHANNELS, QUARANTINE, SILVER
from reelhouse.operators.dimensions import assign_surrogate_keys
from reelhouse.operators.joins import semi_join_parents, lookup_join
from reelhouse.operators.merge import build_upsert_rows, upsert
from reelhouse.operators.quality import filter_valid_rows
from reelhouse.operators.stacking import union_with_source_label
from reelhouse.plans.bronze import load_bronze
from reelhouse.plans.corrections import restate_batches
from reelhouse.plans.file_ingest import ingest_files
from reelhouse.plans.gold import merge_dimension
from reelhouse.plans.progress import Layer, get_loaded_batches
from reelhouse.plans.silver import write_quarantine
from reelhouse.plans.upserts import upsert_stored
from reelhouse.plans.warehouse import run_backlog
from reelhouse.session import materialize, run_concurrently
from reelhouse.sources.store import Transaction, Table, TableStore
from reelhouse.streaming.runner import start_exactly_once_stream, start_stream

SEEN_KEYS = Table(
    "channel_keys_seen",
    "channel_id string, batch_at timestamp_ntz, row_no bigint, batch_id string",
)


def ingest_arriving_files(
    files: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming file's records to the bronze tables and quarantine rejected files."""
    return start_exactly_once_stream(files, store, "files", ingest_files, interval)


def maintain_videos(
    videos: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the silver video table and quarantine from raw rows that may arrive out of order.

    A stateful aggregation tracks the first row per video and batch, so new rows are validated without reading history.
    """
    rows = _with_video_key(add_lineage(videos, F.lit(VIDEOS.file_name)))
    key_state = rows.dropna(subset=VIDEOS.key).groupBy(VIDEOS.key, "batch_at")
    key_state = key_state.agg(
        F.min("row_no").alias("row_no"), F.count("*").alias("copies")
    )
    return start_exactly_once_stream(
        union_with_source_label({"row": rows, "claim": key_state}, "kind"),
        store,
        "videos",
        _process_video_batch,
        interval,
    )


def maintain_channel_history(
    channels: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the channel dimension. Raw rows must arrive in batch and file order."""
    return start_exactly_once_stream(
        add_lineage(channels, F.lit(CHANNELS.file_name)),
        store,
        "channels",
        _process_channel_batch,
        interval,
    )


def maintain_star(
    feeds: Mapping[Feed, DataFrame],
    store: TableStore,
    interval: str | None = None,
    csv_copies: bool = False,
) -> StreamingQuery:
    """Load batches from the three feeds through all layers. Batches must arrive oldest first.

    A trigger may fire before all files of a batch have arrived. Late rows for an already loaded batch are upserted
    into bronze, and the batch is restated.
    """

    def process_micro_batch(rows: DataFrame, epoch_id: int) -> None:
        incoming_df = materialize(rows, store.spark)
        batches = list_batches([incoming_df])
        raw = History.from_feed_logs(
            {feed: incoming_df.filter(F.col("feed") == feed.name) for feed in feeds}
        ).raw
        batches_to_restate = _find_incomplete_batches(store, Layer.SILVER, raw, batches)
        if partial_batches := _find_incomplete_batches(
            store, Layer.BRONZE, raw, batches
        ):
            existing = {
                feed: store.read(BRONZE[feed], batch_ids(partial_batches))
                for feed in feeds
            }
            merged = {
                feed: upsert(existing[feed], raw[feed], ["batch_at", "row_no"])
                for feed in feeds
            }
            load_bronze(store, merged, partial_batches, csv_copies)
        if set(batches) - set(get_loaded_batches(store, Layer.GOLD)):
            run_backlog(store, raw, batches, csv_copies)
        if batches_to_restate:
            restate_batches(store, batches_to_restate, csv_copies)

    combined_df = union_with_source_label(
        {feed.name: rows for feed, rows in feeds.items()}, "feed"
    )
    return start_stream(combined_df, store, "star", process_micro_batch, interval)


def _find_incomplete_batches(
    store: TableStore, layer: Layer, raw: Mapping[Feed, DataFrame], batches: list[Batch]
) -> list[Batch]:
    """Return the ``batches`` loaded in ``layer`` that are missing some ``raw`` rows. An exact replay returns none."""
    loaded_ids = batch_ids(set(batches) & set(get_loaded_batches(store, layer)))
    if not loaded_ids:
        return []
    tables = BRONZE if layer is Layer.BRONZE else CHECKED
    return list_batches(
        rows.filter(F.col("batch_id").isin(loaded_ids)).join(
            store.read(tables[feed], loaded_ids), ["batch_at", "row_no"], "left_anti"
        )
        for feed, rows in raw.items()
    )


def _with_video_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn(VIDEOS.key, clean_and_cut(F.col("id")))


def _process_video_batch(txn: Transaction, rows: DataFrame) -> None:
    """Upsert valid rows and quarantine the rest. Bronze is read only when a late row displaces a processed one."""
    table, key = SILVER[VIDEOS], VIDEOS.key
    updates_df = materialize(rows, txn.spark)
    incoming_df = updates_df.filter("kind = 'row'")
    key_state_df = updates_df.filter("kind = 'claim'").select(
        key, "batch_at", "row_no", "copies"
    )
    checked_df = materialize(VIDEOS.check(incoming_df, earlier=key_state_df))
    stored_times_df = txn.read(table).selectExpr(key, "batch_at as stored_at")
    valid_df = VIDEOS.current(filter_valid_rows(checked_df))
    upserts_df = lookup_join(
        valid_df, stored_times_df, [key], "left_anti", F.expr("stored_at > batch_at")
    )
    run_concurrently(
        txn.spark,
        partial(txn.append, BRONZE[VIDEOS], VIDEOS.normalize(incoming_df)),
        partial(
            write_quarantine,
            txn,
            {VIDEOS: VIDEOS.rejects(checked_df)},
            F.col("batch_id"),
        ),
        partial(upsert_stored, txn, table, upserts_df, [key]),
    )
    first_rows_df = incoming_df.groupBy(key, "batch_at").agg(
        F.min("row_no").alias("row_no"), F.count("*").alias("arrived")
    )
    affected_keys_df = (
        key_state_df.join(first_rows_df, [key, "batch_at", "row_no"])
        .filter("copies > arrived")
        .select(key)
        .distinct()
    )
    if not affected_keys_df.isEmpty():
        _revalidate_videos(txn, affected_keys_df)


def _revalidate_videos(txn: Transaction, videos: DataFrame) -> None:
    """Revalidate all bronze rows for ``videos`` after a late row has made an already processed row a duplicate."""
    key = VIDEOS.key
    checked_df = materialize(
        VIDEOS.check(
            semi_join_parents(
                _with_video_key(txn.read(BRONZE[VIDEOS])), key, videos, key
            )
        )
    )
    run_concurrently(
        txn.spark,
        partial(
            upsert_stored,
            txn,
            SILVER[VIDEOS],
            VIDEOS.current(filter_valid_rows(checked_df)),
            [key],
            touched=videos,
        ),
        partial(_upsert_quarantine, txn, checked_df),
    )


def _upsert_quarantine(txn: Transaction, checked_df: DataFrame) -> None:
    """Upsert rejected rows. Existing rows stay quarantined and keep their IDs, but may also be flagged as duplicates."""
    existing_df = txn.read(QUARANTINE)
    merge_keys = ["source_table", "batch_at", "row_no"]
    id_columns = {"run_id": F.col("batch_id"), "rejected_id": F.lit(None)}
    rejected_df = VIDEOS.quarantine(VIDEOS.rejects(checked_df)).withColumns(id_columns)
    upserts_df = build_upsert_rows(
        existing_df,
        QUARANTINE.conform(rejected_df),
        merge_keys,
        update=["failure_reason"],
    )
    keyed_df = assign_surrogate_keys(
        upserts_df, "rejected_id", merge_keys, txn.last_key(QUARANTINE)
    )
    upsert_stored(txn, QUARANTINE, keyed_df, merge_keys)


def _process_channel_batch(txn: Transaction, rows: DataFrame) -> None:
    """Merge valid rows into the channel dimension. Rows arrive in order, so only the latest batch's keys can be duplicated."""
    checked_df = materialize(
        CHANNELS.check(rows, txn.read(SEEN_KEYS, txn.parts(SEEN_KEYS)[-1:])), txn.spark
    )
    run_concurrently(
        txn.spark,
        partial(txn.write_parts, SEEN_KEYS, checked_df),
        partial(merge_dimension, txn, DIM_CHANNELS, filter_valid_rows(checked_df)),
    )
