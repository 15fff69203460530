"""Test that models outperform their baselines on held-out rows without label leakage."""

import math
from collections import Counter, defaultdict
from random import Random
from statistics import fmean

import pytest

from reelhouse.learning import recommendations
from reelhouse.learning.segments import segment_channels
from reelhouse.queries import audience
from tests.support import assert_same_rows, get_reference_records, create_df


@pytest.fixture(scope="module")
def larger(data_root):
    return str(data_root / "sf0.01")


def split_videos(data_dir, is_trainable):
    videos = get_reference_records(data_dir, "silver_videos")
    latest_batch_at = max(video["batch_at"] for video in videos)
    training = [
        video
        for video in videos
        if is_trainable(video) and video["batch_at"] < latest_batch_at
    ]
    return training, [
        video
        for video in videos
        if not (is_trainable(video) and video["batch_at"] < latest_batch_at)
    ]


def test_category_model_beats_majority_class_baseline(spark, larger):
    training, held_out = split_videos(
        larger, lambda video: video["category_id"] not in (None, "UNKNOWN")
    )
    label_counts = Counter(video["category_id"] for video in training)
    rows = audience.category_prediction(spark, larger).collect()
    assert sorted(row.video_id for row in rows) == sorted(
        video["video_id"] for video in held_out
    )
    assert {row.predicted_category for row in rows} <= label_counts.keys()
    labeled_rows = [row for row in rows if row.known_category]
    baseline = fmean(
        row.known_category == label_counts.most_common(1)[0][0] for row in labeled_rows
    )
    assert (
        fmean(row.known_category == row.predicted_category for row in labeled_rows)
        >= baseline + 0.2
    )


def test_likes_model_beats_training_mean_baseline(spark, larger):
    def has_views_and_likes(video):
        return video["views_count"] > 0 and video["likes_count"] > 0

    training, held_out = split_videos(larger, has_views_and_likes)
    rows = audience.expected_likes_model(spark, larger).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (video["video_id"], video["views_count"], math.log(video["likes_count"]))
            for video in filter(has_views_and_likes, held_out)
        ],
    )
    training_mean = fmean(math.log(video["likes_count"]) for video in training)
    mse = fmean((row.log_likes - row.predicted_log_likes) ** 2 for row in rows)
    assert mse <= fmean((row.log_likes - training_mean) ** 2 for row in rows) / 3


def test_segments_are_compact_and_ordered_by_views(spark, larger):
    rows = audience.channel_segments(spark, larger).collect()
    mart = [
        row
        for row in get_reference_records(larger, "mart_channel_performance")
        if row["channel_id"] != "UNKNOWN"
    ]
    measures = ("total_videos", "total_views", "total_likes", "total_comments")
    assert_same_rows(
        [row[:5] for row in rows],
        [(row["channel_id"], *(math.log1p(row[m]) for m in measures)) for row in mart],
    )

    def compute_centroid(members):
        return [fmean(row[axis] for row in members) for axis in range(1, 5)]

    centroids = [
        compute_centroid([row for row in rows if row.segment == segment])
        for segment in range(1, 6)
    ]
    assert [centroid[1] for centroid in centroids] == sorted(
        centroid[1] for centroid in centroids
    )
    assigned_distances = [
        math.dist(row[1:5], centroids[row.segment - 1]) for row in rows
    ]
    nearest_distances = [
        min(math.dist(row[1:5], centroid) for centroid in centroids) for row in rows
    ]
    assert (
        fmean(
            a <= b for a, b in zip(assigned_distances, nearest_distances, strict=True)
        )
        >= 0.95
    )
    global_centroid = compute_centroid(rows)
    assert (
        sum(d**2 for d in assigned_distances)
        <= sum(math.dist(row[1:5], global_centroid) ** 2 for row in rows) / 2
    )


@pytest.mark.parametrize(
    ("views", "segments"),
    [([], 0), ([None, 0, 9, 5], 3), ([1] * 200 + [2, 3, 4, 5, 6], 5)],
)
def test_segmentation_handles_few_distinct_points(spark, views, segments):
    ddl = "channel_id string, total_videos int, total_views bigint, total_likes bigint, total_comments bigint"
    rows = segment_channels(
        create_df(
            spark, ddl, [(str(key), 1, count, 0, 0) for key, count in enumerate(views)]
        )
    ).collect()
    segment_ids = [
        segment for _, segment in sorted({(row.log_views, row.segment) for row in rows})
    ]
    assert len(segment_ids) == len({count or 0 for count in views})
    assert segment_ids == sorted(segment_ids) and set(segment_ids) == set(
        range(1, segments + 1)
    )


def validate_recommendations(spark, data_dir):
    """Assert that recommendations are complete and eligible; return model and popularity-baseline hit counts."""
    latest_batch_at = max(
        comment["batch_at"]
        for comment in get_reference_records(data_dir, "silver_comments")
    )
    training = defaultdict(set)
    held_out = defaultdict(set)
    for row in get_reference_records(data_dir, "channel_visits"):
        (training if row["batch_at"] < latest_batch_at else held_out)[
            row["author_channel_id"]
        ].add(row["channel_id"])
    audience_sizes = Counter(
        channel for channels in training.values() for channel in channels
    )
    popularity_ranking = sorted(
        audience_sizes, key=lambda channel: (-audience_sizes[channel], channel)
    )
    recommended = defaultdict(dict)
    for author, rank, channel in audience.channel_recommendations(
        spark, data_dir
    ).collect():
        recommended[author][rank] = channel
    assert recommended.keys() <= training.keys()
    hits = baseline_hits = 0
    for author, seen_channels in training.items():
        eligible = [
            channel
            for channel in popularity_ranking
            if channel not in seen_channels and channel != author
        ]
        assert sorted(recommended[author]) == list(range(1, len(eligible[:5]) + 1))
        assert len(set(recommended[author].values()) & set(eligible)) == len(
            eligible[:5]
        )
        hits += not held_out[author].isdisjoint(recommended[author].values())
        baseline_hits += not held_out[author].isdisjoint(eligible[:5])
    return hits, baseline_hits


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_beat_popularity_baseline(
    spark, data_root, scale, record_property
):
    hits, baseline_hits = validate_recommendations(spark, str(data_root / scale))
    record_property("hits", f"{hits} against {baseline_hits}")
    assert hits > 1.2 * baseline_hits


def test_top_n_recommendations_match_brute_force(spark):
    rng = Random(0)
    interactions = {
        (str(rng.randrange(40)), str(int(60 * rng.random() ** 2))) for _ in range(300)
    }
    community_by_channel = {str(channel): str(channel % 4) for channel in range(50)}
    audience_sizes = Counter(c for _, c in interactions)
    volumes = Counter(community_by_channel.get(c) for _, c in interactions)
    expected = []
    for author in {author for author, _ in interactions}:
        community_counts = Counter(
            community_by_channel[c]
            for a, c in interactions
            if a == author and c in community_by_channel
        )
        prior_weight = recommendations.PRIOR_VISITS / len(interactions)
        weights = {
            key: community_counts[key] / volume + prior_weight
            for key, volume in volumes.items()
        }
        eligible = [
            c for c in audience_sizes if c != author and (author, c) not in interactions
        ]
        ranked = sorted(
            (-audience_sizes[c] * weights[community_by_channel.get(c)], c)
            for c in eligible
        )
        expected += [
            (author, rank, channel) for rank, (_, channel) in enumerate(ranked[:3], 1)
        ]
    actual_df = recommendations.top_unvisited_channels(
        create_df(spark, "author string, channel_id string", interactions),
        create_df(
            spark, "channel_id string, community string", community_by_channel.items()
        ),
        n=3,
    )
    assert_same_rows(
        actual_df.select("author", "place", "channel_id").collect(), expected
    )
