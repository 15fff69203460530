"""Streaming jobs for incoming comments.

Arbitrarily late data is accepted, so history can never be evicted. It is therefore partitioned by
event-time week, and each micro-batch reads and rewrites only the affected partitions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.numeric import safe_divide
from reelhouse.functions.parsing import parse_count, parse_timestamp
from reelhouse.functions.text import clean_and_cut
from reelhouse.model.batches import add_lineage
from reelhouse.model.feeds import COMMENTS
from reelhouse.operators.joins import grid_join
from reelhouse.operators.merge import upsert
from reelhouse.operators.stacking import union_tables, union_with_source_label
from reelhouse.session import materialize, run_concurrently
from reelhouse.sources.store import Transaction, Table, TableStore, weekly_partition
from reelhouse.streaming.runner import start_exactly_once_stream

OBSERVATIONS = Table(
    "comment_observations",
    "comment_id string, video_id string, grab_date timestamp_ntz",
    part=weekly_partition("grab_date"),
)
DAILY_COUNTS = Table(
    "comment_daily_counts",
    "video_id string, window_start timestamp_ntz, deliveries bigint, max_likes bigint",
    part=weekly_partition("window_start"),
)
SCRAPES = Table(
    "scrapes",
    "side string, row_no bigint, video_id string, grab_date timestamp_ntz",
    part=weekly_partition("grab_date"),
)
SCRAPE_PAIRS = Table(
    "comment_video_pairs",
    """comment_row_no bigint, video_row_no bigint, video_id string,
    comment_grab_date timestamp_ntz, video_grab_date timestamp_ntz""",
)
SEEN_KEYS = Table(
    "comment_keys_seen",
    "comment_id string, batch_at timestamp_ntz, row_no bigint, batch_id string",
)
QUALITY_METRICS = Table(
    "comment_quality",
    """batch_at timestamp_ntz, raw_rows bigint, rejected_rows bigint, duplicate_rows bigint, cast_failures bigint,
    reject_rate double""",
)


def deduplicate(
    comments: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append comments to :data:`OBSERVATIONS`, deduplicated by comment ID, video ID and scrape time."""

    def append_new_rows(txn: Transaction, batch_df: DataFrame) -> None:
        # Unlike streaming deduplication, a batch ``distinct`` drops duplicates map-side, before the shuffle.
        incoming = materialize(batch_df.distinct(), txn.spark).dropna()
        existing = txn.read(OBSERVATIONS, OBSERVATIONS.parts_of(incoming))
        txn.write_parts(
            OBSERVATIONS, incoming.join(existing, incoming.columns, "left_anti")
        )

    observations = comments.select(
        _clean_key("id", "comment_id"),
        _clean_key("videoid", "video_id"),
        _parse_scrape_time(),
    )
    return start_exactly_once_stream(
        observations, store, "observations", append_new_rows, interval
    )


def count_daily(
    comments: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain the row count and maximum like count per video and scrape date in :data:`DAILY_COUNTS`."""

    def upsert_counts(txn: Transaction, batch_df: DataFrame) -> None:
        updates = materialize(batch_df, txn.spark)
        partitions = DAILY_COUNTS.parts_of(updates)
        counts = upsert(
            txn.read(DAILY_COUNTS, partitions), updates, ["video_id", "window_start"]
        )
        txn.write_parts(DAILY_COUNTS, counts, replacing=partitions)

    likes = F.col("likes")
    running_counts = (
        comments.select(
            _clean_key("videoid", "video_id"),
            _parse_scrape_time(),
            parse_count(F.col("likecount")).alias("likes"),
        )
        .filter("video_id is not null")
        .groupBy("video_id", F.window("grab_date", "1 day"))
        .agg(
            F.count("*").alias("deliveries"),
            F.max(F.when(likes >= 0, likes)).alias("max_likes"),
        )
        .selectExpr(
            "video_id", "window.start as window_start", "deliveries", "max_likes"
        )
    )
    return start_exactly_once_stream(
        running_counts, store, "daily_counts", upsert_counts, interval
    )


def monitor_quality(
    comments: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain per-batch rejection counts in :data:`QUALITY_METRICS`. Rows must arrive in batch and file order."""

    def violates_rule(rule_type: str) -> Column:
        return F.array_contains("broken_rules.rule_type", rule_type)

    metric_conditions = {
        "raw_rows": F.lit(True),
        "rejected_rows": F.col("reject_reason") != "",
        "duplicate_rows": violates_rule("duplicate_check"),
        "cast_failures": violates_rule("type_check"),
    }

    def update_metrics(txn: Transaction, batch_df: DataFrame) -> None:
        # Rows arrive in order, so of the source batches already seen only the latest can receive more rows.
        seen_keys = txn.read(SEEN_KEYS, txn.parts(SEEN_KEYS)[-1:])
        check_results = COMMENTS.check(batch_df, seen_keys).select(
            *SEEN_KEYS.schema.names,
            *(
                cond.cast("bigint").alias(name)
                for name, cond in metric_conditions.items()
            ),
        )
        check_results = materialize(check_results, txn.spark)
        totals = (
            union_tables([txn.read(QUALITY_METRICS), check_results])
            .groupBy("batch_at")
            .agg(*(F.sum(name).alias(name) for name in metric_conditions))
            .withColumn(
                "reject_rate", safe_divide(F.col("rejected_rows"), F.col("raw_rows"))
            )
        )
        run_concurrently(
            txn.spark,
            partial(txn.replace, QUALITY_METRICS, totals),
            partial(txn.write_parts, SEEN_KEYS, check_results),
        )

    return start_exactly_once_stream(
        add_lineage(comments, F.lit(COMMENTS.file_name)),
        store,
        "quality",
        update_metrics,
        interval,
    )


def join_video_scrapes(
    comments: DataFrame,
    videos: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Join comments to scrapes of their video within 24 hours and append the pairs to :data:`SCRAPE_PAIRS`.

    Each pair is written by the micro-batch in which its second row arrives.
    """

    def append_pairs(txn: Transaction, batch_df: DataFrame) -> None:
        incoming = materialize(batch_df, txn.spark).dropna()
        time_bounds = incoming.selectExpr(
            "stack(2, grab_date - interval 1 day, grab_date + interval 1 day) as grab_date"
        )
        existing = txn.read(SCRAPES, SCRAPES.parts_of(time_bounds))
        pairs = _join_within_one_day(
            incoming, incoming.unionByName(existing)
        ).unionByName(_join_within_one_day(existing, incoming))
        run_concurrently(
            txn.spark,
            partial(txn.append, SCRAPE_PAIRS, pairs),
            partial(txn.write_parts, SCRAPES, incoming),
        )

    streams = {
        "comment": comments.select(
            "row_no", _clean_key("videoid", "video_id"), _parse_scrape_time()
        ),
        "video": videos.select(
            "row_no", _clean_key("id", "video_id"), _parse_scrape_time()
        ),
    }
    return start_exactly_once_stream(
        union_with_source_label(streams, "side"), store, "pairs", append_pairs, interval
    )


def _clean_key(source_column: str, alias: str) -> Column:
    return clean_and_cut(F.col(source_column)).alias(alias)


def _parse_scrape_time() -> Column:
    return parse_timestamp(F.col("grabdate")).alias("grab_date")


def _join_within_one_day(
    comment_source: DataFrame, video_source: DataFrame
) -> DataFrame:
    """Range join on video ID and a two-day bucket, exploding each video scrape into both buckets its range overlaps."""

    def select_side(scrapes: DataFrame, side: str, bucket: Column) -> DataFrame:
        prefixed_columns = (
            F.col(column).alias(f"{side}_{column}")
            for column in ("row_no", "grab_date")
        )
        return scrapes.filter(F.col("side") == side).select(
            "video_id", bucket.alias("period"), *prefixed_columns
        )

    day = F.unix_date(F.col("grab_date").cast("date"))
    comments = select_side(comment_source, "comment", F.floor(day / 2))
    videos = select_side(
        video_source,
        "video",
        F.explode(F.array(F.floor((day - 1) / 2), F.floor((day + 1) / 2))),
    )
    within_one_day = F.expr(
        "abs(comment_grab_date - video_grab_date) <= interval 24 hours"
    )
    return grid_join(
        comments, videos, ["video_id", "period"], "comment_row_no", "video_row_no"
    ).filter(within_one_day)
