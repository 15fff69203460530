"""Silver layer: validate bronze rows, quarantine the invalid ones and upsert the rest."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelhouse.model.batches import Batch, batch_ids, batch_table
from reelhouse.model.feeds import FEEDS, Feed
from reelhouse.model.tables import (
    BRONZE,
    CHECKED,
    QUARANTINE,
    RULE_RESULTS,
    SILVER,
    batch_folders,
)
from reelhouse.operators.dimensions import assign_surrogate_keys
from reelhouse.operators.quality import filter_valid_rows
from reelhouse.operators.sifting import prefilter_matches
from reelhouse.operators.stacking import union_tables, union_with_source_label
from reelhouse.plans.progress import Layer, register_layer_load, get_loaded_batches
from reelhouse.plans.upserts import upsert_batch
from reelhouse.session import map_concurrently, run_concurrently
from reelhouse.sources.exports import Exports, exporting
from reelhouse.sources.store import Transaction, StoreSnapshot, TableStore


class RunCounters(NamedTuple):
    """Row counts for a run. All valid rows count as inserted; those with an existing key also count as updated."""

    records_processed: int = 0
    records_inserted: int = 0
    records_updated: int = 0
    records_rejected: int = 0


def load_silver(
    store: TableStore, batches: Sequence[Batch], run_id: str, csv_copies: bool = True
) -> RunCounters:
    """Load ``batches`` from bronze into silver. Data quality rule failures are logged and never abort the load.

    With ``csv_copies``, each feed's valid and rejected rows are also exported as CSV, for batches that have any.
    """
    with exporting(
        store.spark, store.root, csv_copies
    ) as exports, store.publishing() as txn:
        register_layer_load(txn, Layer.SILVER, batches)
        counters = validate_batches(txn, batches)
        *new_key_counts, _ = run_concurrently(
            store.spark,
            *(partial(_upsert_feed, txn, batches, feed) for feed in FEEDS),
            partial(audit_batches, txn, batches, run_id, exports),
        )
        counters = counters._replace(
            records_updated=counters.records_inserted - sum(new_key_counts)
        )
        txn.progress["counters"] = dict.fromkeys(batch_ids(batches), counters)
    return counters


def validate_batches(txn: Transaction, batches: Sequence[Batch]) -> RunCounters:
    """Validate the bronze rows of ``batches``, store them with their validation results, and return row counts."""
    counts_by_feed = map_concurrently(
        txn.spark, partial(_validate_feed, txn, batch_ids(batches)), FEEDS
    )
    processed, rejected = map(sum, zip(*counts_by_feed.values(), strict=True))
    return RunCounters(processed, processed - rejected, records_rejected=rejected)


def audit_batches(
    txn: Transaction, batches: Sequence[Batch], run_id: str, exports: Exports | None
) -> None:
    """Overwrite the quarantined rows, rule results and CSV exports for validated ``batches``."""
    ids = batch_ids(batches)
    checked_by_feed = {feed: txn.read(CHECKED[feed], ids) for feed in FEEDS}
    rejected_by_feed = {feed: feed.rejects(df) for feed, df in checked_by_feed.items()}
    write_tasks = [
        partial(write_quarantine, txn, rejected_by_feed, F.lit(run_id), ids),
        partial(
            write_rule_results,
            txn,
            checked_by_feed,
            batch_table(txn.spark, batches),
            F.lit(run_id),
            ids,
        ),
    ]
    for feed in FEEDS if exports else ():
        for layer, df in (
            ("silver", read_staged_rows(txn, feed, batches)),
            ("rejected", rejected_by_feed[feed]),
        ):
            write_tasks.append(
                partial(exports.replace_batches, batch_folders(layer, feed, ids), df)
            )
    run_concurrently(txn.spark, *write_tasks)


def get_latest_counters(snapshot: StoreSnapshot, batch: Batch) -> RunCounters:
    """Return the counters of the latest silver load if it included ``batch``, otherwise zeros."""
    return RunCounters(*snapshot.progress.get("counters", {}).get(batch.id, ()))


def read_staged_rows(
    snapshot: StoreSnapshot, feed: Feed, batches: Sequence[Batch]
) -> DataFrame:
    """Read the feed's valid rows for ``batches``."""
    return filter_valid_rows(
        snapshot.read(CHECKED[feed], batch_ids(batches))
    ).selectExpr(*SILVER[feed].schema.names)


def read_silver_as_of(
    snapshot: StoreSnapshot, feed: Feed, batches: Sequence[Batch]
) -> DataFrame:
    """Read a silver table as of its first ``batches``, rebuilding it from staged rows if later batches were loaded."""
    if list(batches) == get_loaded_batches(snapshot, Layer.SILVER):
        return snapshot.read(SILVER[feed])
    return feed.current(read_staged_rows(snapshot, feed, batches))


def write_quarantine(
    txn: Transaction,
    rejected_by_feed: Mapping[Feed, DataFrame],
    run_id: Column,
    replacing: Collection[str] = (),
) -> None:
    """Write the rejected rows of all feeds to the quarantine table with new surrogate keys."""
    rejected_df = union_tables(
        feed.quarantine(df) for feed, df in rejected_by_feed.items()
    ).withColumn("run_id", run_id)
    order_by = ["batch_at", "source_table", "row_no"]
    keyed_df = assign_surrogate_keys(
        rejected_df,
        "rejected_id",
        order_by,
        txn.last_key(QUARANTINE, without=replacing),
    )
    txn.write_parts(QUARANTINE, keyed_df, replacing)


def write_rule_results(
    txn: Transaction,
    checked_by_feed: Mapping[Feed, DataFrame],
    batches: DataFrame,
    run_id: Column,
    replacing: Collection[str] = (),
) -> None:
    """Write the result of every logged rule for each ``batch_id`` and ``batch_at`` in ``batches``."""
    results = {
        feed.audit_name: feed.rules.summarize(df, batches)
        for feed, df in checked_by_feed.items()
    }
    txn.write_parts(
        RULE_RESULTS,
        union_with_source_label(results, "table_name").withColumn("run_id", run_id),
        replacing,
    )


def _validate_feed(txn: Transaction, ids: Sequence[str], feed: Feed) -> tuple[int, int]:
    """Validate and store a feed's bronze rows, and return the processed and rejected row counts."""
    observation = Observation()
    checked_df = feed.check_stored(txn.read(BRONZE[feed], ids))
    checked_df = checked_df.observe(
        observation, F.expr("count_if(reject_reason != '') as n")
    )
    raw_if_rejected = {
        f"raw_{name}": F.expr(f"if(reject_reason != '', raw_{name}, null)")
        for name in feed.columns
    }
    return (
        txn.write_parts(
            CHECKED[feed], checked_df.withColumns(raw_if_rejected), replacing=ids
        ),
        observation.get["n"],
    )


def _upsert_feed(txn: Transaction, batches: Sequence[Batch], feed: Feed) -> int:
    """Upsert a feed's valid rows into silver, and return the number of keys not staged by any earlier batch."""
    ids = batch_ids(batches)
    if not txn.folders(CHECKED[feed], ids):
        return 0
    table = SILVER[feed]
    staged_df = read_staged_rows(txn, feed, batches)
    latest_df = staged_df if len(batches) == 1 else feed.current_stored(staged_df)
    existing_partitions = txn.parts(table)
    new_key_count = upsert_batch(txn, table, latest_df, [feed.key], ids)
    if set(existing_partitions).isdisjoint(ids):
        return new_key_count
    # On a rerun the table already contains this batch's keys, so compare against earlier batches instead.
    earlier_batches = [
        batch for batch in get_loaded_batches(txn, Layer.SILVER) if batch < min(batches)
    ]
    candidates = prefilter_matches(
        read_staged_rows(txn, feed, earlier_batches), staged_df, [feed.key]
    ).suspects
    return latest_df.join(candidates, feed.key, "left_anti").count()
