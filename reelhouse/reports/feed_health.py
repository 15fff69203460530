"""Reports about source data quality and load job health."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numeric import safe_divide, widen_to_decimal
from reelhouse.functions.parsing import parse_count
from reelhouse.functions.text import clean, clean_and_cut, exceeds_width
from reelhouse.model.feeds import CHANNELS, COMMENTS, VIDEOS, Feed
from reelhouse.operators.constraints import (
    count_foreign_key_violations,
    count_key_violations,
    count_row_violations,
)
from reelhouse.operators.dimensions import UNKNOWN_ID
from reelhouse.operators.ordering import compute_order_statistics
from reelhouse.operators.profiling import find_heavy_hitters, profile_text_columns
from reelhouse.operators.quality import MESSAGE_TERMINATOR
from reelhouse.operators.stacking import union_tables, union_with_source_label
from reelhouse.session import materialize

# Raw columns checked for max length, non-negative and foreign key constraints.
LENGTH_LIMITED_COLUMNS = {
    CHANNELS: ["name"],
    VIDEOS: ["title"],
    COMMENTS: ["authorname", "publishedtime"],
}
NON_NEGATIVE_COLUMNS = {CHANNELS: [], VIDEOS: ["viewscount"], COMMENTS: ["likecount"]}
FOREIGN_KEYS = {
    CHANNELS: {},
    VIDEOS: {"channelid": CHANNELS},
    COMMENTS: {"videoid": VIDEOS},
}

# Raw columns that the load jobs use as join and grouping keys.
SHUFFLE_KEYS = {"videoid": COMMENTS, "authorchannelid": COMMENTS, "channelid": VIDEOS}


def raw_constraint_violations(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the raw rows that violate each key, not-null, length, foreign key and non-negative constraint."""

    def clean_keys(feed: Feed) -> DataFrame:
        return raw_feeds[feed].withColumns(
            {name: clean(F.col(name)) for name in ("id", *FOREIGN_KEYS[feed])}
        )

    def count_violations(feed: Feed) -> DataFrame:
        df = clean_keys(feed)
        checks = {
            ("id", "not_null"): F.col("id").isNull(),
            **{
                (name, "max_length"): exceeds_width(F.col(name))
                for name in LENGTH_LIMITED_COLUMNS[feed]
            },
            **{
                (name, "non_negative"): parse_count(F.col(name)) < 0
                for name in NON_NEGATIVE_COLUMNS[feed]
            },
        }
        orphan_counts = (
            count_foreign_key_violations(df, name, clean_keys(parent), "id")
            for name, parent in FOREIGN_KEYS[feed].items()
        )
        return union_tables(
            [
                count_row_violations(df, checks),
                count_key_violations(df, "id", ["batch_at"]),
                *orphan_counts,
            ]
        )

    return union_with_source_label(
        {feed.name: count_violations(feed) for feed in raw_feeds}, "feed"
    )


def column_profile(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Profile each raw column per batch to detect source data drift before it reaches the marts."""
    profiles = {
        feed.name: profile_text_columns(df, ["batch_at"], feed.sources)
        for feed, df in raw_feeds.items()
    }
    return union_with_source_label(profiles, "feed")


def hot_keys(raw_feeds: Mapping[Feed, DataFrame], min_share: float = 0.01) -> DataFrame:
    """Find skewed video, author and channel keys in the raw feeds."""
    heavy_hitters = {
        name: find_heavy_hitters(raw_feeds[feed], clean_and_cut(F.col(name)), min_share)
        for name, feed in SHUFFLE_KEYS.items()
    }
    return union_with_source_label(heavy_hitters, "column_name")


def reject_reason_trend(checked_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each reject message per feed and batch, and how often it is a row's only reject reason."""
    reasons = {
        feed.name: df.select("batch_at", "reject_reason")
        for feed, df in checked_feeds.items()
    }
    return (
        union_with_source_label(reasons, "feed")
        .groupBy("batch_at", "feed", "reject_reason")
        .count()
        .withColumn(
            "raw_rows", F.sum("count").over(Window.partitionBy("batch_at", "feed"))
        )
        .withColumn(
            "messages", F.array_remove(F.split("reject_reason", MESSAGE_TERMINATOR), "")
        )
        .withColumn("message", F.explode("messages"))
        .groupBy("batch_at", "feed", "message")
        .agg(
            F.sum("count").alias("failed_rows"),
            F.sum(F.when(F.size("messages") == 1, F.col("count")).otherwise(0)).alias(
                "sole_reason_rows"
            ),
            safe_divide(F.sum("count"), F.max("raw_rows")).alias("failed_share"),
        )
    )


def delivery_outcomes(feed: Feed, checked: DataFrame) -> DataFrame:
    """Return each ``record_id``'s rejected row count and the latest batches that rejected and accepted it."""
    is_rejected = F.col("reject_reason") != ""
    return (
        checked.groupBy(F.col(feed.key).alias("record_id"))
        .agg(
            F.count_if(is_rejected).alias("rejected_rows"),
            F.max(F.when(is_rejected, F.col("batch_at"))).alias("last_rejected_at"),
            F.max(F.when(~is_rejected, F.col("batch_at"))).alias("last_valid_at"),
        )
        .filter("record_id is not null")
    )


def quarantine_recovery(checked_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Classify each rejected id as never loaded, stale, duplicate only or recovered by a later valid record."""
    valid_at = F.col("last_valid_at")
    rejected_at = F.col("last_rejected_at")
    outcome = (
        F.when(valid_at.isNull(), "never_loaded")
        .when(valid_at < rejected_at, "stale")
        .when(valid_at == rejected_at, "duplicate_only")
        .otherwise("recovered")
    )
    outcomes = union_with_source_label(
        {feed.name: delivery_outcomes(feed, df) for feed, df in checked_feeds.items()},
        "feed",
    )
    return outcomes.filter("rejected_rows > 0").withColumn("outcome", outcome)


def orphan_keys(
    children: DataFrame, parent_feed: Feed, checked_parents: DataFrame
) -> DataFrame:
    """Find parent keys referenced by validated ``children`` but missing from the warehouse, for refetching."""
    referenced_keys = children.groupBy(F.col(parent_feed.key).alias("record_id")).agg(
        F.count("*").alias("child_rows"), F.max("batch_at").alias("last_batch_at")
    )
    return (
        referenced_keys.join(
            delivery_outcomes(parent_feed, checked_parents), "record_id", "left"
        )
        .filter("record_id is not null and last_valid_at is null")
        .select(
            F.lit(parent_feed.name).alias("parent_feed"),
            F.col("record_id").alias("missing_id"),
            "child_rows",
            "last_batch_at",
            F.col("last_rejected_at").isNotNull().alias("was_rejected"),
        )
    )


def daily_run_health(ledger: DataFrame) -> DataFrame:
    """Return run counts by status, exact median duration and reject rate per job and day."""
    group_keys = ["job_name", "run_date"]
    runs = materialize(
        ledger.fillna(UNKNOWN_ID, "job_name").withColumn(
            "run_date", F.col("start_time").cast("date")
        )
    )
    status = F.col("status")
    median_ranks = {
        "low": lambda size: F.ceil(size / 2),
        "high": lambda size: F.floor(size / 2) + 1,
    }
    median_bounds = compute_order_statistics(
        runs.filter(status == "success"), group_keys, "duration_seconds", median_ranks
    )
    succeeded_with_counts = (
        (status == "success")
        & F.col("records_processed").isNotNull()
        & F.col("records_rejected").isNotNull()
    )
    rejected, processed = (
        F.sum(F.when(succeeded_with_counts, widen_to_decimal(name)))
        for name in ("records_rejected", "records_processed")
    )
    daily_stats = runs.groupBy(*group_keys).agg(
        F.count("*").alias("runs"),
        F.count_if(status == "success").alias("succeeded"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "running").alias("running"),
        safe_divide(rejected, processed).alias("reject_rate"),
    )
    median = ((F.col("low") + F.col("high")) / 2).cast("double").alias("median_seconds")
    return daily_stats.join(median_bounds, group_keys, "left").select(
        *group_keys, "runs", "succeeded", "failed", "running", median, "reject_rate"
    )
