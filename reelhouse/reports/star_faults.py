"""Row-level integrity checks for a star schema written by another loader without enforced constraints.

Duplicate keys and orphans are found with aggregations and joins that can split a skewed key. The only window
runs over one row per channel version.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ordering import first_per_group
from reelhouse.operators.stacking import union_tables, union_with_source_label


def find_integrity_violations(
    channels: DataFrame, videos: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return one row per ``table_name``, ``row_no`` and ``fault``. A key's first row is not flagged as a duplicate."""
    version_key = ["channel_id", "version"]
    is_valid_interval = F.coalesce(
        F.col("effective_start") < F.col("effective_end"), F.lit(False)
    )
    violations_by_table = {
        "channels": [
            *_find_key_violations(channels, "channel_sk", version_key),
            _explode_violations(channels, {"bad_interval": ~is_valid_interval}),
            _find_interval_violations(
                first_per_group(
                    channels.dropna(subset=version_key), version_key, ["row_no"]
                )
            ),
        ],
        "videos": _find_key_violations(videos, "video_sk", ["video_id"]),
        "facts": [
            *_find_key_violations(
                facts, "fact_key", ["video_sk", "batch_at"], "channel_sk"
            ),
            _find_orphan_facts(facts, videos, "video_sk"),
            _find_orphan_facts(facts, channels, "channel_sk"),
        ],
    }
    return union_with_source_label(
        {table: union_tables(dfs) for table, dfs in violations_by_table.items()},
        "table_name",
    )


def _explode_violations(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    violation_names = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in checks.items()))
    )
    return df.select("row_no", F.explode(violation_names).alias("fault"))


def _find_key_violations(
    df: DataFrame,
    surrogate_key: str,
    business_key: Sequence[str],
    *required_columns: str,
) -> list[DataFrame]:
    def find_duplicates(key: Sequence[str], violation_name: str) -> DataFrame:
        duplicate_keys = (
            df.groupBy(*key)
            .agg(F.min("row_no").alias("first"), F.count("*").alias("n"))
            .filter("n > 1")
        )
        return _explode_violations(
            lookup_join(df, duplicate_keys, key),
            {violation_name: F.col("row_no") > F.col("first")},
        )

    has_null_key = reduce(
        or_,
        (
            F.col(name).isNull()
            for name in (surrogate_key, *business_key, *required_columns)
        ),
    )
    return [
        _explode_violations(df, {"missing_key": has_null_key}),
        find_duplicates([surrogate_key], "repeated_surrogate_key"),
        find_duplicates(business_key, "repeated_business_key"),
    ]


def _find_orphan_facts(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    orphans = lookup_join(
        facts.dropna(subset=key), dimension.select(key).distinct(), [key], "left_anti"
    )
    return orphans.select("row_no", F.lit(f"orphan_{key}").alias("fault"))


def _find_interval_violations(versions: DataFrame) -> DataFrame:
    channel_window = Window.partitionBy("channel_id").orderBy("version")
    previous_end = F.lag("effective_end").over(channel_window)
    checks = {
        "version_out_of_sequence": F.col("version")
        != F.lag("version", default=0).over(channel_window).cast("bigint") + 1,
        "overlaps_previous": F.col("effective_start") < previous_end,
        "gap_after_previous": F.col("effective_start") > previous_end,
        "wrong_current_flag": ~F.col("is_current").eqNullSafe(
            F.lead("version").over(channel_window).isNull()
        ),
    }
    return _explode_violations(
        versions.withColumns(checks), {name: F.col(name) for name in checks}
    )
