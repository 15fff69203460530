"""Tests for report queries on small inputs with hand-computed expected rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from reelhouse.queries import analytics, audit, raw, star, streams
from tests.support import assert_same_rows, write_inputs

B1, B2, B3 = (datetime(2024, 1, day) for day in (8, 15, 22))


def at(seconds):
    return datetime(2024, 3, 1) + timedelta(seconds=seconds)


def january(day, hour=0):
    return datetime(2024, 1, day, hour)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    def make_event(
        event_id, run_id, event_type, seconds, job=None, processed=None, rejected=None
    ):
        columns = (
            "event_id",
            "run_id",
            "event_type",
            "event_at",
            "job_name",
            "records_processed",
            "records_rejected",
        )
        return dict(
            zip(
                columns,
                (event_id, run_id, event_type, at(seconds), job, processed, rejected),
                strict=True,
            )
        )

    events = [
        make_event(1, "restarted", "start", 0, "load"),
        make_event(2, "restarted", "success", 10.005, processed=7, rejected=1),
        make_event(3, "restarted", "start", 60, "renamed"),
        make_event(4, "early end", "success", 0, processed=9, rejected=9),
        make_event(5, "early end", "failure", 1),
        make_event(6, "early end", "start", 5),
        make_event(7, "tie, ended", "start", 0, "load"),
        make_event(8, "tie, ended", "success", 0, processed=10, rejected=1),
        make_event(9, "tie, open", "failure", 0),
        make_event(10, "tie, open", "start", 0),
        make_event(11, "relapsed", "start", 0, "load"),
        make_event(12, "relapsed", "success", 2, processed=4, rejected=4),
        *[make_event(13, "relapsed", "failure", 3)] * 2,
        make_event(14, "slow", "start", 0, "load"),
        make_event(15, "slow", "success", 31, processed=30),
        make_event(16, "slow", "FAILURE", 40),
        make_event(17, "never started", "success", 1),
    ]
    return write_inputs(tmp_path_factory.mktemp("runs"), run_events=events[::-1])


def test_run_ledger(spark, runs):
    ledger_df = audit.run_ledger(spark, runs).drop(
        "batch_type", "records_inserted", "records_updated"
    )
    assert_same_rows(
        ledger_df.collect(),
        [
            ("restarted", "load", at(60), None, "running", Decimal("10.01"), 7, 1),
            ("early end", None, at(5), None, "running", None, 0, 0),
            ("tie, ended", "load", at(0), at(0), "success", Decimal(0), 10, 1),
            ("tie, open", None, at(0), None, "running", None, 0, 0),
            ("relapsed", "load", at(0), at(3), "failed", Decimal(3), 4, 4),
            ("slow", "load", at(0), at(31), "success", Decimal(31), 30, None),
        ],
    )


def test_run_health(spark, runs):
    day = date(2024, 3, 1)
    expected = [
        ("load", day, 4, 2, 1, 1, 15.5, 0.1),
        ("UNKNOWN", day, 2, 0, 0, 2, None, None),
    ]
    assert_same_rows(audit.run_health_daily(spark, runs).collect(), expected)


def test_stream_run_status(spark, runs):
    status_df = streams.stream_run_status(spark, runs).filter(
        "attempts > 1 or failures > 0"
    )
    attempts_df = status_df.select("run_id", "attempts", "failures")
    assert_same_rows(attempts_df.collect(), [("restarted", 2, 0), ("relapsed", 1, 1)])


def make_video_records(*rows):
    columns = (
        "batch_at",
        "id",
        "channelid",
        "categoryid",
        "viewscount",
        "likescount",
        "grabdate",
    )
    return [dict(zip(columns, row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Write feeds where channel C arrives after its video, v1's scrapes are out of order, and v2 moves from B to C."""
    channels = [
        (B1, "A", "Alpha"),
        (B1, "B", "Beta"),
        (B2, "C", "Gamma"),
        (B3, "C", "Gamma 2"),
    ]
    watermarks = [
        ("videos", january(3)),
        ("videos", january(10)),
        ("videos", None),
        ("Comments", january(1)),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("feeds"),
        channel_feed=[
            {"batch_at": batch_at, "id": key, "name": name}
            for batch_at, key, name in channels
        ],
        video_feed=make_video_records(
            (B1, "v1", "A", "Music", "1000", "10", "2024-01-02 00:00:00"),
            (B1, "v2", "B", "Music", "1K", "30", "2024-01-02 00:00:00"),
            (B1, "v3", "C", None, "500", "0", "2024-01-03 00:00:00"),
            (B2, "v1", "A", "Music", "3000", "20", "2024-01-10 00:00:00"),
            (B2, "v4", "X", None, "0", "0", "2024-01-11 00:00:00"),
            (B3, "v1", "A", "News", "1500", "25", "2024-01-04 12:00:00"),
            (B3, "v2", "C", "Music", "5000", "30", "2024-01-18 00:00:00"),
            (B3, "v5", "A", None, "0", "0", None),
            (B3, "v6", " ", None, "0", "0", "2024-01-10 00:00:00"),
        ),
        comment_feed=[{"batch_at": B2, "id": "c1", "videoid": "v1"}],
        load_marks=[
            {"feed": feed, "last_loaded": watermark} for feed, watermark in watermarks
        ],
    )


def test_video_growth(spark, feeds):
    assert_same_rows(
        analytics.video_growth(spark, feeds).collect(),
        [
            ("v1", january(4, 12), B3, january(2), 500, 15, 200.0),
            ("v1", january(10), B2, january(4, 12), 1500, -5, 1500 / 5.5),
            ("v2", january(18), B3, january(2), 4000, 0, 250.0),
        ],
    )


def test_trending_videos(spark, feeds):
    assert_same_rows(
        analytics.trending_videos(spark, feeds).collect(),
        [
            (date(2024, 1, 1), "News", 1, "v1", 500),
            (date(2024, 1, 8), "News", 1, "v1", 1500),
            (date(2024, 1, 15), "Music", 1, "v2", 4000),
        ],
    )


def test_channel_rank_history(spark, feeds):
    assert_same_rows(
        analytics.channel_rank_history(spark, feeds).collect(),
        [
            (B1, "A", 1000, 1, None),
            (B1, "B", 1000, 1, None),
            (B2, "A", 3000, 1, 0),
            (B2, "B", 1000, 2, -1),
            (B3, "C", 5000, 1, None),
            (B3, "A", 3000, 2, -1),
        ],
    )


def test_kpi_history(spark, feeds):
    assert_same_rows(
        analytics.kpi_history_backfill(spark, feeds).collect(),
        [
            (B1, 2, 3, 2500, 40, 0, Decimal(5), Decimal("0.0160")),
            (B2, 3, 4, 4500, 50, 1, Decimal(9), Decimal("0.0113")),
            (B3, 3, 6, 8500, 50, 1, Decimal(17), Decimal("0.0060")),
        ],
    )


def test_channel_mart_delta(spark, feeds):
    assert_same_rows(
        star.channel_mart_delta(spark, feeds).collect(),
        [
            ("B", "delete", 1, None, 1000, None),
            ("C", "insert", None, 1, None, 5000),
            ("UNKNOWN", "update", 2, 4, 500, 500),
        ],
    )


def test_late_channel_repair(spark, feeds):
    assert_same_rows(
        audit.late_channel_repair(spark, feeds).collect(),
        [
            ("v3", B1, "C", "late_channel", 1, "Gamma"),
            ("v4", B2, "X", "never_loaded", None, None),
            ("v5", B3, "A", "no_date", None, None),
            ("v6", B3, None, "no_channel", None, None),
        ],
    )


def test_high_water_scan(spark, feeds):
    assert_same_rows(
        raw.high_water_scan(spark, feeds).collect(),
        [
            ("videos", 4, january(11), january(18)),
            ("videos", 6, january(18), january(18)),
            ("comments", 0, None, None),
        ],
    )


def test_only_rates_above_upper_iqr_fence_are_outliers(spark, tmp_path):
    """Q1 and Q3 are the second and sixth of eight rates (0.02 and 0.04), so the upper fence is 0.10."""
    rows = [
        (B1, f"v{n}", "A", None, "100", str(likes), None)
        for n, likes in enumerate([1, 2, 3, 3, 3, 4, 10, 11])
    ]
    input_dir = write_inputs(
        tmp_path,
        video_feed=make_video_records(
            *rows, (B1, "unseen", "A", None, "0", "99", None)
        ),
    )
    expected = [
        ("v7", "UNKNOWN", 100, Decimal("0.11"), Decimal("0.02"), Decimal("0.04"))
    ]
    assert analytics.engagement_outliers(spark, input_dir).collect() == expected
