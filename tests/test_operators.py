"""Tests for the ordering, join, merge, dimension and data quality operators against brute-force results."""

import random
from datetime import datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions.times import END_OF_TIME, START_OF_TIME
from reelhouse.operators import ordering
from reelhouse.operators.dimensions import (
    Type1Dimension,
    Type2Dimension,
    assign_surrogate_keys,
)
from reelhouse.operators.joins import semi_join_parents, lookup_join, point_in_time_join
from reelhouse.operators.merge import apply_diff, diff_tables, upsert
from reelhouse.operators.quality import Rule, RuleSet, filter_valid_rows
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    session_settings,
    create_df,
)

JAN, FEB, MAR = (datetime(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small tables still exercise cross-partition logic."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def lopsided():
    """Return skewed (group, id, value) rows with one dominant group and many duplicate values."""
    rng = random.Random(3)
    return [
        (rng.choice(["big"] * 8 + ["small", None]), row_id, rng.randrange(12))
        for row_id in rng.sample(range(999), 300)
    ]


def test_rows_are_numbered_across_partitions(spark, many_partitions, lopsided):
    numbered = ordering.number_rows(
        create_df(spark, "g string, id int, v int", lopsided), [F.desc("v"), "id"], "n"
    )
    sorted_rows = sorted(lopsided, key=lambda row: (-row[2], row[1]))
    assert numbered.size == 300 and numbered.rows.rdd.getNumPartitions() > 1
    assert numbered.rows.collect() == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize("unlucky_sample", [False, True])
@pytest.mark.parametrize("n", [0, 100, 900, 5_000, None])
def test_limit_is_exact_regardless_of_sampling(
    spark, many_partitions, monkeypatch, unlucky_sample, n
):
    df = spark.range(999, -1, -1)
    if unlucky_sample:
        monkeypatch.setattr(type(df), "sample", lambda self, fraction, seed: self)
    limited = ordering.limit_with_row_numbers(df, ["id"], n, "n")
    expected = [(index, index + 1) for index in range(1_000)][:n]
    assert (limited.rows.collect(), limited.size) == (expected, len(expected))


def test_running_totals(spark, many_partitions, lopsided):
    totals_df = ordering.with_running_totals(
        create_df(spark, "g string, id int, v int", lopsided),
        ["g"],
        ["id"],
        {"v": F.col("v")},
    )
    expected = [
        (
            group,
            key,
            value,
            *(
                sum(v for g, k, v in lopsided if g == group and k <= bound)
                for bound in (key, 999)
            ),
        )
        for group, key, value in lopsided
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_order_statistics(spark, many_partitions, lopsided):
    df = create_df(spark, "g string, id int, v int", [*lopsided, ("big", -1, None)])
    stats_df = ordering.compute_order_statistics(
        df,
        ["g"],
        "v",
        {"third": lambda size: F.ceil(size / 3), "last": lambda size: size},
    )
    values = {
        group: sorted(v for g, _, v in lopsided if g == group)
        for group in ("big", "small", None)
    }
    assert_same_rows(
        stats_df.collect(),
        [(group, v[(len(v) + 2) // 3 - 1], v[-1]) for group, v in values.items()],
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1_000).withColumn("g", F.col("id") % 2)
    assert (
        "Partial"
        in get_executed_plan(ordering.top_n_per_group(df, ["g"], ["id"], 3)).split(
            "Exchange"
        )[1]
    )


def test_lookup_join_enables_skew_optimization_unlike_plain_join(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) as k", "sha(string(id)) as v"
    )
    lookup_df = spark.range(5_000).groupBy((F.col("id") % 500).alias("k")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "40",
    }
    with session_settings(spark, skew_join_conf):
        optimized_df, plain_df = (
            joined_df.groupBy("k").agg(F.max("v"), F.sum("count"))
            for joined_df in (
                lookup_join(skewed_df, lookup_df, ["k"], "left"),
                skewed_df.join(lookup_df, "k", "left"),
            )
        )
        assert_same_rows(optimized_df.collect(), plain_df.collect())
    assert "skew=true" in get_executed_plan(
        optimized_df
    ) and "skew=true" not in get_executed_plan(plain_df)


def test_semi_join_does_not_duplicate_rows_or_match_null_keys(spark):
    child_df = create_df(spark, "parent string", [("a",), ("a",), ("A",), (None,)])
    parent_df = create_df(spark, "id string", [("a",), ("a",), (None,)])
    assert semi_join_parents(child_df, "parent", parent_df, "id").collect() == [
        ("a",),
        ("a",),
    ]


def test_point_in_time_join_ignores_versions_created_later(spark):
    versions_df = create_df(
        spark,
        "k string, version int, effective_start timestamp_ntz, effective_end timestamp_ntz, created_at timestamp_ntz",
        [("a", 1, START_OF_TIME, MAR, FEB), ("a", 2, MAR, END_OF_TIME, MAR)],
    )
    cases = {
        ("a", JAN, JAN): None,
        ("a", JAN, FEB): 1,
        ("a", MAR, FEB): 1,
        ("a", MAR, MAR): 2,
        ("a", None, MAR): None,
    }
    df = create_df(spark, "k string, at timestamp_ntz, known timestamp_ntz", cases)
    joined_df = point_in_time_join(df, versions_df, "k", F.col("at"), F.col("known"))
    assert_same_rows(
        joined_df.collect(), [(*case, version) for case, version in cases.items()]
    )


@pytest.mark.parametrize(
    ("update", "merged"), [(None, ("a", "new", None)), (["y"], ("a", None, None))]
)
def test_upsert_overwrites_with_nulls_and_is_idempotent(spark, update, merged):
    target_df = create_df(
        spark, "k string, x string, y int", [("a", None, 1), ("b", "kept", 2)]
    )
    batch_df = create_df(
        spark, "k string, x string, y int", [("a", "new", None), ("c", "whole", 3)]
    )
    upserted_df = upsert(target_df, batch_df, ["k"], update)
    for result_df in (upserted_df, upsert(upserted_df, batch_df, ["k"], update)):
        assert_same_rows(
            result_df.collect(), [merged, ("b", "kept", 2), ("c", "whole", 3)]
        )


def test_apply_diff_updates_ignored_columns_only_for_changed_rows(spark):
    old_df = create_df(
        spark, "k int, v int, stamp int", [(1, None, 1), (2, None, 1), (3, 3, 1)]
    )
    new_df = create_df(
        spark, "k int, v int, stamp int", [(1, None, 2), (2, 2, 2), (4, None, 2)]
    )
    diff_df = diff_tables(old_df, new_df, ["k"], ignore=["stamp"])
    assert_same_rows(
        diff_df.select("k", "action").collect(),
        [(2, "update"), (3, "delete"), (4, "insert")],
    )
    assert_same_rows(
        apply_diff(old_df, diff_df, ["k"]).collect(),
        [(1, None, 1), (2, 2, 2), (4, None, 2)],
    )


def test_surrogate_keys_continue_from_last_key_and_preserve_existing_keys(
    spark, many_partitions
):
    df = create_df(
        spark,
        "id string, sk bigint",
        [("😀", None), ("\uffff", None), ("a", 3), ("B", None), ("?", -1)],
    )
    keyed_df = assign_surrogate_keys(df, "sk", ["id"], last_key=7)
    assert dict(keyed_df.collect()) == {"?": -1, "a": 3, "B": 8, "\uffff": 9, "😀": 10}


DELIVERIES = st.dictionaries(
    st.tuples(st.sampled_from(["a", "b", "UNKNOWN"]), st.sampled_from([JAN, FEB, MAR])),
    st.sampled_from(["x", "X", None]),
)


def merge_and_assert_consistent(spark, dimension, deliveries):
    """Return the rows from merging all batches at once, asserting they match incremental merges with a replay."""
    source_df = create_df(
        spark,
        "id string, batch_at timestamp_ntz, name string",
        [(*key, name) for key, name in deliveries.items()],
    )
    incremental_df = initial_df = dimension.ensure_unknown_member(
        dimension.unknown_member(spark).limit(0)
    )
    for month in (1, 2, 3, 3):
        last_key = max([0, *(row.sk for row in incremental_df.collect())])
        incremental_df = dimension.merge(
            incremental_df, source_df.filter(F.month("batch_at") == month), last_key
        ).checkpoint()
    full_load_rows = dimension.merge(initial_df, source_df, 0).collect()
    assert_same_rows(full_load_rows, incremental_df.collect())
    assert sorted(row.sk for row in full_load_rows) == [
        -1,
        *range(1, len(full_load_rows)),
    ]
    return full_load_rows


@given(DELIVERIES)
@example(
    {
        ("a", JAN): "x",
        ("a", FEB): None,
        ("a", MAR): "x",
        ("UNKNOWN", FEB): "x",
        ("b", JAN): None,
        ("b", MAR): None,
    }
)
def test_scd2_versions_are_contiguous_regardless_of_batching(spark, deliveries):
    versions = merge_and_assert_consistent(
        spark, Type2Dimension("sk", "id", {"name": "?"}), deliveries
    )
    for key in {row.id for row in versions}:
        history = sorted(
            (row for row in versions if row.id == key), key=lambda row: row.version
        )
        assert [row.version for row in history] == list(range(1, len(history) + 1))
        starts = [row.effective_start for row in history]
        ends = [row.effective_end for row in history]
        assert [*starts, END_OF_TIME] == [START_OF_TIME, *ends]
        assert [row.is_current for row in history] == [False] * (len(history) - 1) + [
            True
        ]
        assert all(
            before.name != after.name
            for before, after in zip(history, history[1:], strict=False)
        )


def test_scd1_overwrite_preserves_surrogate_key_and_created_at(spark):
    deliveries = {
        ("b", JAN): "x",
        ("a", FEB): "x",
        ("b", MAR): None,
        ("UNKNOWN", FEB): "fed",
    }
    members = merge_and_assert_consistent(
        spark, Type1Dimension("sk", "id", {"name": "?"}), deliveries
    )
    assert_same_rows(
        members,
        [
            (-1, "UNKNOWN", "fed", None, FEB),
            (1, "b", None, JAN, MAR),
            (2, "a", "x", FEB, FEB),
        ],
    )


def test_rule_set_validates_arbitrary_table(spark):
    rules = RuleSet(
        [
            Rule("sku", "required", "No SKU", F.col("sku").isNull()),
            Rule("sku", "unique", "Repeated"),
            Rule("price", "positive", "Free", F.col("price") <= 0, logged=False),
        ],
        key="sku",
        scope="day",
        order="line",
    )
    expected = {
        (1, 1, "a", 0): "Free; ",
        (1, 2, "a", 5): "Repeated; ",
        (1, 3, None, 0): "No SKU; Free; ",
        (1, 4, None, 5): "No SKU; ",
        (2, 0, "a", None): "",
    }
    df = create_df(spark, "day int, line int, sku string, price int", expected)
    checked_df = rules.check(df)
    assert {row[:4]: row.reject_reason for row in checked_df.collect()} == expected
    assert (
        rules.keep_valid(df).collect()
        == filter_valid_rows(checked_df).select(*df.columns).collect()
    )
    summary_df = rules.summarize(checked_df, create_df(spark, "day int", [(1,), (3,)]))
    with_data = [(1, "required", 2, "failed"), (1, "unique", 1, "failed")]
    without_data = [(3, "required", 0, "passed"), (3, "unique", 0, "passed")]
    assert_same_rows(summary_df.drop("column_name").collect(), with_data + without_data)
