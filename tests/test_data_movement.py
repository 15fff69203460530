"""Test that loads shuffle and rewrite only changed rows, not the full table. All IDs and texts are synthetic."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from reelhouse.learning import recommendations
from reelhouse.model import tables
from reelhouse.model.feeds import COMMENTS
from reelhouse.model.history import History
from reelhouse.operators import sifting
from reelhouse.plans.replay import upsert_batches
from reelhouse.session import materialize
from reelhouse.sources.store import Table
from tests.support import assert_same_rows, session_settings, create_df, write_inputs

DAYS = [datetime(2024, 1, day) for day in (1, 2, 3)]
ROWS, TEXT_BYTES = 3_000, 600
# 10% of the bytes needed to shuffle the first day's comment text once.
SMALL_BYTES_THRESHOLD = ROWS * TEXT_BYTES // 10


@contextmanager
def shuffles(spark):
    """Measure shuffle bytes written inside the block, with automatic broadcast joins disabled."""
    sc = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    metrics = SimpleNamespace()
    initial_bytes = get_shuffle_write_bytes()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield metrics
    metrics.bytes = get_shuffle_write_bytes() - initial_bytes


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Build a large initial comment batch with one duplicate, then daily batches of one update and one insert."""
    rng = Random(0)
    batches = zip(DAYS, ([*range(ROWS), 0], [1, ROWS], [2, ROWS + 1]), strict=True)
    comments = [
        {
            "id": Random(id_seed).randbytes(100).hex(),
            "text": rng.randbytes(TEXT_BYTES // 2).hex(),
            "videoid": f"v{day.day}",
            "batch_at": day,
        }
        for day, id_seeds in batches
        for id_seed in id_seeds
    ]
    return History.read(
        spark, write_inputs(tmp_path_factory.mktemp("feeds"), comment_feed=comments)
    )


def count_comments_per_video(comments_df):
    return dict(comments_df.groupBy("video_id").count().collect())


@pytest.mark.parametrize("words", [1, sifting.FILTER_WORDS])
@pytest.mark.parametrize("other_type", ["bigint", "int"])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, other_type
):
    monkeypatch.setattr(sifting, "FILTER_WORDS", words)
    rows = [(key,) for key in (*range(500), 7, None)]
    other_rows = [(key,) for key in range(0, 900, 7)]
    split_dfs = sifting.prefilter_matches(
        create_df(spark, "id bigint", rows),
        create_df(spark, f"id {other_type}", other_rows),
        ["id"],
    )
    candidates, non_matches = (df.collect() for df in split_dfs)
    assert_same_rows(candidates + non_matches, rows)
    assert set(non_matches).isdisjoint(other_rows)


def test_upsert_avoids_full_shuffle_and_rewrite(spark, history, store):
    comments_table = tables.SILVER[COMMENTS]
    with shuffles(spark) as shuffle_metrics:
        upsert_batches(store, history, COMMENTS)
    assert count_comments_per_video(store.read(comments_table)) == {
        "v1": ROWS - 2,
        "v2": 2,
        "v3": 2,
    }
    assert 0 < shuffle_metrics.bytes < len(DAYS) * SMALL_BYTES_THRESHOLD
    assert store.read_all_files(comments_table).count() == ROWS + 4


def get_input_file_bytes(df):
    return sum(Path(urlparse(path).path).stat().st_size for path in df.inputFiles())


def test_stored_texts_are_compressed(history, store):
    stored_df = store.save(Table("texts", "text string"), history.raw[COMMENTS])
    assert get_input_file_bytes(stored_df) < 0.6 * ROWS * TEXT_BYTES


def test_recommendations_use_numeric_keys_and_break_ties_by_smallest_id(
    spark, monkeypatch
):
    communities_spy = Mock(wraps=recommendations.bipartite_communities)
    monkeypatch.setattr(recommendations, "bipartite_communities", communities_spy)
    interactions = [
        ("ann", "c9", DAYS[0]),
        ("c10", "é", DAYS[0]),
        ("bob", "c10", DAYS[0]),
        ("ann", "é", DAYS[1]),
    ]
    comments_df = create_df(
        spark,
        "author_channel_id string, video_id string, batch_at timestamp_ntz",
        interactions,
    )
    videos_df = create_df(
        spark,
        "video_id string, channel_id string",
        [(name, name) for name in ("c9", "c10", "é")],
    )
    assert_same_rows(
        recommendations.recommend_channels(comments_df, videos_df).collect(),
        [
            ("ann", 1, "c10"),
            ("ann", 2, "é"),
            ("bob", 1, "c9"),
            ("bob", 2, "é"),
            ("c10", 1, "c9"),
        ],
    )
    assert communities_spy.call_args.args[0].dtypes == [
        ("member", "bigint"),
        ("node", "bigint"),
    ]


def test_materialized_dataframes_are_compressed(history):
    assert (
        get_input_file_bytes(materialize(history.raw[COMMENTS].select("text")))
        < 0.6 * ROWS * TEXT_BYTES
    )
