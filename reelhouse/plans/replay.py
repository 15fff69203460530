"""Maintain a single stored table independently of the rest of the warehouse."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from reelhouse.model.feeds import Feed
from reelhouse.model.history import History
from reelhouse.model.tables import SILVER
from reelhouse.operators.merge import apply_diff, diff_tables
from reelhouse.plans.gold import merge_dimension
from reelhouse.plans.upserts import upsert_batch
from reelhouse.session import checkpoint, run_concurrently
from reelhouse.sources.store import Table, TableStore


def upsert_batches(
    store: TableStore,
    history: History,
    feed: Feed,
    update_columns: Sequence[str] | None = None,
) -> None:
    """Upsert each batch into the feed's silver table, overwriting only ``update_columns`` if given."""
    for ids, batch_df in _iter_validated_batches(history, feed):
        with store.publishing() as txn:
            upsert_batch(txn, SILVER[feed], batch_df, [feed.key], ids, update_columns)


def merge_batches(
    store: TableStore, history: History, feed: Feed, dimension: Table
) -> None:
    """Merge each batch into a stored dimension."""
    for _, batch_df in _iter_validated_batches(history, feed):
        with store.publishing() as txn:
            merge_dimension(txn, dimension, batch_df)


def refresh_by_diff(
    store: TableStore,
    table: Table,
    rebuilt_df: DataFrame,
    key: Sequence[str],
    stamps: Sequence[str] = (),
) -> DataFrame:
    """Sync a table to ``rebuilt_df`` and return the diff. Unchanged rows keep their audit columns (``stamps``)."""
    existing_df = store.read(table)
    diff = checkpoint(
        diff_tables(existing_df, table.conform(rebuilt_df), key, ignore=stamps)
    )
    store.save(table, apply_diff(existing_df, diff, key))
    return diff


def _iter_validated_batches(
    history: History, feed: Feed
) -> Iterator[tuple[list[str], DataFrame]]:
    """Validate all batches at once and yield their ids and rows, oldest first. Yield one empty batch if none exist."""
    staging_table = SILVER[feed]
    spark = history.raw[feed].sparkSession
    with TableStore.scratch(spark).publishing() as staging_txn:
        batches, _ = run_concurrently(
            spark,
            lambda: history.batches,
            partial(
                staging_txn.write_parts,
                staging_table,
                feed.stage_stored(history.raw[feed]),
            ),
        )
    for ids in [[batch.id] for batch in batches] or [[]]:
        yield ids, staging_txn.read(staging_table, ids)
