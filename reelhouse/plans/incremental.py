"""Incremental row selection using a high-water mark on event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.times import timestamp_literal


def filter_after_watermark(
    df: DataFrame, time_column: str, watermarks: DataFrame, feed_name: str
) -> DataFrame:
    """Return rows newer than the feed's latest ``last_loaded`` watermark, or all rows if it has none.

    Adds ``next_mark``, the maximum timestamp of the returned rows. The watermark is applied as a literal, so
    predicate pushdown can skip whole files when the source stores the time column.
    """
    (watermark,) = (
        watermarks.filter(F.col("feed") == feed_name).agg(F.max("last_loaded")).first()
    )
    filtered_df = (
        df
        if watermark is None
        else df.filter(F.col(time_column) > timestamp_literal(watermark))
    )
    return filtered_df.withColumn(
        "next_mark", filtered_df.agg(F.max(time_column)).scalar()
    )
