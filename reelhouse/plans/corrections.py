"""Roll back or restate previously loaded batches that turn out to be incorrect or incomplete.

Bronze rows and each batch's validation results are persisted, so no source files are needed. The silver tables
are rebuilt from them, the dimensions are reverted to their state before the batch, and later batches are replayed.
Facts and surrogate keys from before the batch are preserved, and all changes are committed atomically.
"""

from collections.abc import Sequence
from functools import partial

from reelhouse.functions.times import timestamp_literal
from reelhouse.model.batches import INCREMENTAL, Batch
from reelhouse.model.feeds import FEEDS, VIDEOS, Feed
from reelhouse.model.star import CHANNEL_DIMENSION, VIDEO_DIMENSION
from reelhouse.model.tables import (
    CHECKED,
    DIM_CHANNELS,
    DIM_VIDEOS,
    FACT_VIDEO_STATS,
    SILVER,
)
from reelhouse.plans.gold import Validated, build_gold
from reelhouse.plans.progress import (
    Layer,
    check_gold_up_to_date,
    get_loaded_batches,
    mark_batches_complete,
    record_rollback,
    get_rolled_back_ids,
)
from reelhouse.plans.run_log import recorded
from reelhouse.plans.silver import (
    RunCounters,
    audit_batches,
    validate_batches,
    read_staged_rows,
)
from reelhouse.session import run_concurrently
from reelhouse.sources.exports import Exports, exporting
from reelhouse.sources.store import Transaction, TableStore


def roll_back_batch(store: TableStore, batch: Batch, csv_copies: bool = True) -> None:
    """Rebuild the silver and gold layers as if ``batch`` had never been loaded.

    The bronze and audit tables retain the batch. The rollback is idempotent and is logged as a separate run
    named ``<batch id>.withdrawal``.
    """
    if batch.id in get_rolled_back_ids(store):
        return

    def roll_back() -> RunCounters:
        check_gold_up_to_date(store, [batch])
        with exporting(
            store.spark, store.root, csv_copies
        ) as exports, store.publishing() as txn:
            record_rollback(txn, batch)
            for table in (*CHECKED.values(), FACT_VIDEO_STATS):
                txn.drop_parts(table, [batch.id])
            _replay_batches(txn, batch, exports)
        return RunCounters()

    recorded(store, f"{batch.id}.withdrawal", INCREMENTAL, roll_back)


def restate_batches(
    store: TableStore, batches: Sequence[Batch], csv_copies: bool = True
) -> None:
    """Revalidate loaded ``batches`` whose bronze rows have changed, and rebuild the downstream tables."""
    run_id = f"{min(batches).id}.restatement"

    def restate() -> RunCounters:
        check_gold_up_to_date(store, batches)
        with exporting(
            store.spark, store.root, csv_copies
        ) as exports, store.publishing() as txn:
            mark_batches_complete(txn, batches)
            counters = validate_batches(txn, batches)
            audit_batches(txn, batches, run_id, exports)
            _replay_batches(txn, min(batches), exports)
        return counters

    recorded(store, run_id, INCREMENTAL, restate)


def _replay_batches(
    txn: Transaction, start_batch: Batch, exports: Exports | None
) -> None:
    loaded_batches = get_loaded_batches(txn, Layer.SILVER)
    cutoff = timestamp_literal(start_batch.at)
    earlier_batches = [batch for batch in loaded_batches if batch < start_batch]

    def rebuild_silver(feed: Feed) -> None:
        txn.replace_parts(
            SILVER[feed],
            feed.current_stored(read_staged_rows(txn, feed, loaded_batches)),
        )

    reverted_videos = VIDEO_DIMENSION.before(
        txn.read(DIM_VIDEOS), cutoff, read_staged_rows(txn, VIDEOS, earlier_batches)
    )
    run_concurrently(
        txn.spark,
        *(partial(rebuild_silver, feed) for feed in FEEDS),
        partial(
            txn.replace_parts,
            DIM_CHANNELS,
            CHANNEL_DIMENSION.before(txn.read(DIM_CHANNELS), cutoff),
        ),
        partial(txn.replace, DIM_VIDEOS, reverted_videos),
    )
    build_gold(
        txn, Validated.from_store(txn, loaded_batches[len(earlier_batches) :]), exports
    )
