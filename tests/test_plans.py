"""Tests for physical plan properties that only affect performance at scale."""

import re
from unittest.mock import Mock

import pytest

from reelhouse.model.feeds import CHANNELS, VIDEOS
from reelhouse.model.history import History
from reelhouse.model.star import CHANNEL_DIMENSION, VIDEO_DIMENSION
from reelhouse.operators import dimensions
from reelhouse.queries import analytics, audit, raw, star, validated
from tests.support import get_executed_plan, session_settings

LAZY_QUERIES = [
    validated.validate_videos,
    validated.stage_videos,
    validated.stage_comments,
    star.latest_video_snapshot,
    raw.high_water_scan,
    audit.orphan_keys,
    audit.late_channel_repair,
    audit.constraint_violations,
    analytics.comment_channel_as_of,
    analytics.commenter_profiles,
    analytics.kpi_history_backfill,
    analytics.video_change_feed,
]


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_no_nested_loop_joins_python_udfs_or_forced_broadcasts(spark, sample, query):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.findall(
            "Cartesian|Broadcast|Python", get_executed_plan(query(spark, sample))
        )


def test_initial_dimension_merge_avoids_nested_loop_join(spark, sample):
    initial_df = CHANNEL_DIMENSION.unknown_member(spark)
    merged_df = CHANNEL_DIMENSION.merge(
        initial_df, History.read(spark, sample).staged(CHANNELS), last_key=0
    )
    assert "NestedLoop" not in get_executed_plan(merged_df)


@pytest.mark.parametrize(
    "query",
    [validated.validate_videos, validated.stage_videos, star.latest_video_snapshot],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample, capsys, query):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        query(spark, sample).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_snapshot_prunes_free_text_columns(spark, sample, capsys):
    star.latest_video_snapshot(spark, sample).explain("formatted")
    schemas = re.findall("ReadSchema: (.*)", capsys.readouterr().out)
    assert len(schemas) == 3 and not re.findall(
        "description|title|text|authorname", " ".join(schemas)
    )


def test_partial_deduplication_runs_before_single_shuffle(spark, sample):
    _, pre_shuffle_plan = get_executed_plan(
        validated.stage_comments(spark, sample)
    ).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_files_are_parsed_without_a_shuffle(spark, sample):
    assert "Exchange" not in get_executed_plan(raw.dump_nullable_scan(spark, sample))


def test_surrogate_key_assignment_sorts_only_new_business_keys(
    spark, sample, monkeypatch
):
    number_rows_spy = Mock(wraps=dimensions.number_rows)
    monkeypatch.setattr(dimensions, "number_rows", number_rows_spy)
    staged_df = History.read(spark, sample).staged(VIDEOS)
    merged_df = VIDEO_DIMENSION.merge(
        VIDEO_DIMENSION.unknown_member(spark), staged_df, last_key=0
    )
    assert number_rows_spy.call_args.args[0].columns == [
        "video_id",
        "created_at",
        "video_sk",
    ]
    assert not re.search("rangepartitioning|NestedLoop", get_executed_plan(merged_df))
