"""Tests that streaming output is independent of micro-batch boundaries, input order, restarts and replays."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reelhouse.model import tables
from reelhouse.model.feeds import CHANNELS, COMMENTS, VIDEOS
from reelhouse.model.history import History
from reelhouse.model.star import with_string_effective_dates
from reelhouse.operators import joins
from reelhouse.plans.gold import merge_dimension
from reelhouse.sources.parquet import stream_input
from reelhouse.streaming import comments, warehouse
from tests.awkward import BATCH_TIMES
from tests.support import session_settings, write_inputs

NUM_SPLITS = 3


def sort_and_split(table):
    return split(table.sort_by([("batch_at", "ascending"), ("row_no", "ascending")]))


def split_shuffled(table):
    return split(table.take(random.Random(5).sample(range(len(table)), len(table))))


def split_by_batch(table):
    groups = (BATCH_TIMES[:1], BATCH_TIMES[1:3], BATCH_TIMES[3:])
    return [
        table.filter(pc.field("batch_at").isin(batch_times)) for batch_times in groups
    ]


def split(table):
    split_size = len(table) // NUM_SPLITS + 1
    return [table.slice(index * split_size, split_size) for index in range(NUM_SPLITS)]


def maintain_star(channels, videos, comment_stream, store):
    return warehouse.maintain_star(
        {CHANNELS: channels, VIDEOS: videos, COMMENTS: comment_stream}, store
    )


def split_with_late_rows(table):
    """Split in batch order, moving some rows from the second split to the third to simulate late arrivals."""
    first, second, third = split_by_batch(table)
    is_late = pc.bit_wise_and(pc.field("row_no"), 2) == 0
    return [
        first,
        second.filter(~is_late),
        pa.concat_tables([second.filter(is_late), third]),
    ]


def test_channel_versions_are_rewritten_only_when_current_and_changed(
    spark, store, tmp_path
):
    def merge_channel(day, name):
        input_dir = write_inputs(
            tmp_path,
            channel_feed=[
                {"id": "A", "name": name, "batch_at": datetime(2024, 1, day)}
            ],
        )
        with store.publishing() as txn:
            merge_dimension(
                txn,
                tables.DIM_CHANNELS,
                History.read(spark, input_dir).staged(CHANNELS),
            )
        return set(store.folders(tables.DIM_CHANNELS))

    merge_channel(1, "first")
    paths_after_rename = merge_channel(2, "second")
    closed_paths = store.folders(tables.DIM_CHANNELS, [tables.CLOSED_VERSIONS])
    assert merge_channel(3, "second") == paths_after_rename
    assert merge_channel(4, "third") & paths_after_rename == set(closed_paths) != set()


def test_video_scrape_join_distributes_hot_key_across_tasks(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BLOCK_SIZE", 20)
    keys = [str(n) if n % 3 else "hot" for n in range(600)]
    rows = [{"id": key, "videoid": key, "grabdate": "2024-01-01"} for key in keys]
    input_dir = write_inputs(tmp_path, video_feed=rows, comment_feed=rows)
    input_streams = (
        stream_input(spark, input_dir, tables.FEED_LOG[feed])
        for feed in (COMMENTS, VIDEOS)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        comments.join_video_scrapes(*input_streams, store).awaitTermination()
    rows_per_task = [
        count
        for _, count in store.read(comments.SCRAPE_PAIRS)
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert (
        sum(rows_per_task) == 200 * 200 + 400
        and max(rows_per_task) < sum(rows_per_task) / 4
    )
