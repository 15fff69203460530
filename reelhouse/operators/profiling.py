"""Column profiling: exact statistics and sketch-based heavy hitter detection."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import clean

_DIGEST_LENGTH = 64


def profile_text_columns(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute row, null, padded and distinct counts and the maximum length after cleaning, per group and column.

    Values longer than a SHA-256 digest are replaced by their digest and length before the shuffle.
    """
    value, length = F.col("value"), F.col("length")
    value_key = F.when(length > _DIGEST_LENGTH, F.sha2(value, 256)).otherwise(value)
    return (
        df.unpivot(list(group_cols), list(columns), "column_name", "raw")
        .withColumn("value", clean(F.col("raw")))
        .withColumn("length", F.length(value))
        .groupBy(*group_cols, "column_name", "length", value_key)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(value != F.col("raw")).alias("padded"),
        )
        .groupBy(*group_cols, "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.when(length.isNull(), F.col("copies")).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum("padded").alias("padded_rows"),
            F.count(length).alias("distinct_values"),
            F.max(length).alias("max_length"),
        )
    )


def find_heavy_hitters(df: DataFrame, key: Column, min_fraction: float) -> DataFrame:
    """Return every ``key`` value covering at least ``min_fraction`` of non-null rows, and none below half of that.

    A single scan builds a frequent-items sketch whose error is at most 3.5 / capacity of the row count. With a
    capacity of 100 / ``min_fraction``, the error is well within the margin on either side of the threshold.
    """
    top_k = math.ceil(2 / min_fraction)
    top_items = F.call_function(
        "approx_top_k", F.col("key"), F.lit(top_k), F.lit(50 * top_k)
    )
    return (
        df.select(key.alias("key"))
        .filter("key is not null")
        .agg(top_items.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("key_value", "rows_estimate"), "total_rows")
        .filter(F.col("rows_estimate") >= F.col("total_rows") * (0.75 * min_fraction))
    )
