"""Train/holdout split by batch load time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.times import timestamp_literal


def before_newest_batch(df: DataFrame) -> Column:
    """Return a predicate matching rows whose ``batch_at`` is earlier than the latest in ``df``."""
    (latest_batch_at,) = df.agg(F.max("batch_at")).first()
    return (
        F.lit(False)
        if latest_batch_at is None
        else F.col("batch_at") < timestamp_literal(latest_batch_at)
    )
