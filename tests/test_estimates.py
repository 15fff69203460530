"""Test that sketch estimates stay within their error bounds."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.profiling import find_heavy_hitters
from reelhouse.queries import audience
from reelhouse.reports.audience import estimate_audience_sizes
from reelhouse.reports.videos import view_quantiles


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def group_values_by_key(records, key_col, value_col):
    groups = defaultdict(list)
    for record in records:
        if record[value_col] is not None:
            groups[record[key_col]].append(record[value_col])
    return groups


def test_audience_estimate_is_accurate_at_high_cardinality(spark):
    interactions_df = spark.range(600_000).selectExpr(
        "'c' as channel_id", "string(id % 200000) as author_channel_id"
    )
    assert tuple(estimate_audience_sizes(interactions_df).first()) == (
        "c",
        600_000,
        approx_count(200_000),
    )


def assert_quantiles(rows, views):
    assert {(row.category_id, row.percentile) for row in rows} == {
        (c, p) for c in views for p in (25, 50, 75, 90, 99)
    }
    for category, percentile, video_count, estimate in rows:
        values = views[category]
        assert video_count == len(values) and estimate in values
        assert (
            100 * sum(value <= estimate for value in values)
            >= (percentile - 1) * video_count
        )
        assert (
            100 * sum(value < estimate for value in values)
            <= (percentile + 1) * video_count
        )


def test_quantiles_are_within_rank_error_for_large_category(spark):
    catalog_df = spark.range(200_000).selectExpr(
        "'c' as category_id", "id * id % 1000003 as views_count"
    )
    assert_quantiles(
        view_quantiles(catalog_df).collect(),
        {"c": [n * n % 1_000_003 for n in range(200_000)]},
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key = F.expr(
        "case when id % 100 = 0 then 'hot' when id % 250 = 1 then 'warm' else string(id) end"
    )
    ((value, estimate, total),) = find_heavy_hitters(
        spark.range(500_000), key, 0.01
    ).collect()
    assert (value, total) == ("hot", 500_000) and abs(estimate - 5_000) <= 2_500
