"""Audit tables and health reports for the feeds, star schema and pipeline runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.model import runs, star
from reelhouse.model.batches import batch_id_from_time, batch_ids
from reelhouse.model.feeds import CHANNELS, COMMENTS, FEEDS, VIDEOS, Feed
from reelhouse.model.history import History
from reelhouse.model.tables import (
    ERROR_LOG,
    QUARANTINE,
    RULE_RESULTS,
    RUN_EVENTS,
    RUN_LEDGER,
    batch_folders,
)
from reelhouse.operators.stacking import union_tables
from reelhouse.plans.silver import write_quarantine, write_rule_results
from reelhouse.reports import feed_health, star_health
from reelhouse.session import checkpoint, map_concurrently, run_concurrently
from reelhouse.sources.exports import exporting
from reelhouse.sources.parquet import read_input
from reelhouse.sources.store import TableStore


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected raw rows as JSON with lineage and reasons, and export them as CSV per feed and batch."""
    history = History.read(spark, folder)
    store = TableStore.scratch(spark)
    rejects = map_concurrently(
        spark, lambda feed: checkpoint(feed.rejects(history.checked(feed))), FEEDS
    )
    with exporting(spark, store.root) as exports, store.publishing() as draft:
        folders = {
            feed: batch_folders("rejected", feed, batch_ids(history.batches))
            for feed in FEEDS
        }
        run_concurrently(
            spark,
            partial(write_quarantine, draft, rejects, run_id=F.col("batch_id")),
            *(
                partial(exports.replace_batches, folders[feed], df)
                for feed, df in rejects.items()
            ),
        )
    return store.read(QUARANTINE).drop("batch_id", "run_id")


def dq_rule_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the result of each logged data quality rule for every batch."""
    history = History.read(spark, folder)
    store = TableStore.scratch(spark)
    batches = history.batch_times.withColumn(
        "batch_id", batch_id_from_time(F.col("batch_at"))
    )
    with store.publishing() as draft:
        write_rule_results(
            draft, _validate_all_feeds(history), batches, run_id=F.col("batch_id")
        )
    return store.read(RULE_RESULTS).drop("batch_id", "run_id")


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate run events, including restarts, and write one status record per run."""
    return TableStore.scratch(spark).save(
        RUN_LEDGER, runs.run_ledger(read_input(spark, folder, RUN_EVENTS))
    )


def error_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the error message and stack trace of every failed attempt."""
    return TableStore.scratch(spark).save(
        ERROR_LOG, runs.error_log(read_input(spark, folder, RUN_EVENTS))
    )


def run_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report each load job's outcomes, median duration and reject rate per day."""
    return feed_health.daily_run_health(
        runs.run_ledger(read_input(spark, folder, RUN_EVENTS))
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows that would violate each constraint if the feeds were loaded without validation."""
    return feed_health.raw_constraint_violations(History.read(spark, folder).raw)


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column per batch for nulls, padding, distinct values and maximum length."""
    return feed_health.column_profile(History.read(spark, folder).raw)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the video, author and channel keys that account for at least 1% of a raw feed."""
    return feed_health.hot_keys(History.read(spark, folder, VIDEOS, COMMENTS).raw)


def reject_reason_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each reject reason per batch, including rules that are not logged."""
    return feed_health.reject_reason_trend(
        _validate_all_feeds(History.read(spark, folder))
    )


def quarantine_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each rejected ID was recovered by a valid record."""
    return feed_health.quarantine_recovery(
        _validate_all_feeds(History.read(spark, folder))
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find channel and video keys that are referenced by validated rows but missing from the warehouse."""
    history = History.read(spark, folder)
    return union_tables(
        feed_health.orphan_keys(history.current(child), parent, history.checked(parent))
        for child, parent in ((VIDEOS, CHANNELS), (COMMENTS, VIDEOS))
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile control totals across the silver layer, fact table and marts."""
    history = History.read(spark, folder)
    return star_health.reconcile_layers(
        history.current(VIDEOS),
        history.current(COMMENTS),
        history.catalog,
        history.channel_versions,
    )


def late_channel_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Report why facts map to the unknown channel, and resolve the correct version for late-arriving channels."""
    history = History.read(spark, folder, CHANNELS, VIDEOS)
    return star_health.late_channel_repairs(
        history.staged(VIDEOS), history.channel_versions
    )


def comment_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find videos whose reported comment count is stale."""
    history = History.read(spark, folder, VIDEOS, COMMENTS)
    counts = history.comment_counts
    return star_health.comment_count_drift(
        star.with_engagement(history.latest_counts, counts), counts
    )


def _validate_all_feeds(history: History) -> dict[Feed, DataFrame]:
    return {feed: history.checked(feed) for feed in FEEDS}
