"""Start streaming queries that commit each micro-batch as a table store release.

Each job returns its started query. Without an ``interval``, it processes the available data and stops; with one,
such as ``"1 minute"``, it keeps running on that trigger. In both cases, a restart resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelhouse.session import default_setting, working_copies
from reelhouse.sources.store import Transaction, TableStore

# There is no watermark to evict state, so keep it on disk rather than on the heap.
_ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` at least once with each micro-batch and its ID, checkpointing in the store.

    Materialized intermediates are freed at the end of each micro-batch. Superseded files are reclaimed at the
    start of the next one, so the previous release stays readable until then.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        store.reclaim()
        with working_copies(store.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .trigger(**trigger)
    )
    with default_setting(
        store.spark,
        "spark.sql.streaming.stateStore.providerClass",
        _ROCKSDB_STATE_PROVIDER,
    ):
        return writer.option(
            "checkpointLocation", store.log_folder(f"stream_{name}")
        ).start()


def start_exactly_once_stream(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Process each micro-batch exactly once by committing its ID in the same transaction as its writes."""

    def process_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.progress.get("streams", {}).get(name, -1):
            # A replayed micro-batch must still be consumed, or stateful operators would not commit.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.publishing() as txn:
            process_batch(txn, batch_df)
            txn.progress.setdefault("streams", {})[name] = batch_id

    return start_stream(stream, store, name, process_once, interval)
