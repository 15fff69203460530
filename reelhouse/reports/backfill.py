"""Reconstruct mart values as of each past batch without rebuilding the marts per batch.

A snapshot is included in the marts from its own batch, if it is the video's latest at that point, until a
newer one supersedes it. Emitting a positive delta at the first batch and a negative delta at the second
gives all historical totals as running sums.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numeric import rounded_ratio, widen_to_decimal
from reelhouse.model.star import MONEY, RATE, total_reactions, recency_sort_key
from reelhouse.operators.dimensions import UNKNOWN_ID
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.merge import with_previous_row
from reelhouse.operators.ordering import rank_distinct_values
from reelhouse.operators.stacking import union_tables
from reelhouse.session import materialize


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Return snapshot deltas: ``sign`` is 1 at the ``batch_at`` where one became the latest and -1 when superseded."""
    video_window = Window.partitionBy("video_id").orderBy("batch_at")
    latest_snapshots = snapshots.withColumn(
        "leads", recency_sort_key() == F.max(recency_sort_key()).over(video_window)
    ).filter("leads")
    value_columns = [column for column in snapshots.columns if column != "batch_at"]
    return (
        latest_snapshots.withColumn(
            "replaced_at", F.lead("batch_at").over(video_window)
        )
        .selectExpr(
            *value_columns, "stack(2, batch_at, 1, replaced_at, -1) as (batch_at, sign)"
        )
        .filter("batch_at is not null")
    )


def kpi_history(
    snapshots: DataFrame, versions: DataFrame, batch_times: DataFrame
) -> DataFrame:
    """Return the summary KPIs as of each batch."""
    measures = {
        "videos": (F.col("video_id") != UNKNOWN_ID).cast("int"),
        "views": widen_to_decimal("views_count"),
        "likes": widen_to_decimal("likes_count"),
        "comments": widen_to_decimal("comments_count"),
        "reactions": total_reactions(),
        "revenue": F.col("virtual_revenue"),
        "revenues": F.col("virtual_revenue").isNotNull().cast("int"),
    }
    video_deltas = snapshot_changes(snapshots).select(
        "batch_at",
        *((measure * F.col("sign")).alias(name) for name, measure in measures.items()),
    )
    new_channels = versions.filter(
        (F.col("version") == 1) & (F.col("channel_id") != UNKNOWN_ID)
    )
    deltas = union_tables(
        [
            video_deltas,
            new_channels.selectExpr("created_at as batch_at", "1 as channels"),
            batch_times,
        ]
    )
    measure_names = [*measures, "channels"]
    per_batch = deltas.groupBy("batch_at").agg(
        *(F.sum(name).alias(name) for name in measure_names)
    )
    running_totals = per_batch.withColumns(
        {name: F.sum(name).over(Window.orderBy("batch_at")) for name in measure_names}
    )

    def to_decimal(name: str) -> Column:
        return F.col(name).try_cast("decimal(31,0)")

    return running_totals.select(
        "batch_at",
        *(
            F.coalesce(name, F.lit(0)).alias(f"total_{name}")
            for name in ("channels", "videos")
        ),
        *(
            F.col(name).try_cast("bigint").alias(f"total_{name}")
            for name in ("views", "likes", "comments")
        ),
        F.when(F.col("revenues") > 0, F.col("revenue").try_cast(MONEY)).alias(
            "total_virtual_revenue"
        ),
        rounded_ratio(to_decimal("reactions"), to_decimal("views"), RATE).alias(
            "overall_engagement_rate"
        ),
    )


def channel_rank_history(snapshots: DataFrame, batch_times: DataFrame) -> DataFrame:
    """Rank channels by views as of each batch, with the rank gain since the previous batch. Ties share a rank."""
    sign = F.col("sign")
    channel_window = Window.partitionBy("channel_id").orderBy("batch_at")
    intervals = (
        snapshot_changes(snapshots)
        .filter(F.col("channel_id") != UNKNOWN_ID)
        .groupBy("channel_id", "batch_at")
        .agg(
            F.sum(sign).alias("videos"),
            F.sum(widen_to_decimal("views_count") * sign).alias("views"),
        )
        .select(
            "channel_id",
            F.col("batch_at").alias("since"),
            F.lead("batch_at").over(channel_window).alias("until"),
            *(
                F.sum(name).over(channel_window).alias(name)
                for name in ("videos", "views")
            ),
        )
        .filter("videos > 0")
    )
    last_batch_no = F.coalesce(
        F.array_position("batches", F.col("until")) - 1, F.size("batches")
    )
    channel_totals = materialize(
        intervals.withColumn(
            "batches",
            batch_times.agg(F.sort_array(F.collect_list("batch_at"))).scalar(),
        )
        .withColumn(
            "batch_no",
            F.explode(
                F.sequence(F.array_position("batches", F.col("since")), last_batch_no)
            ),
        )
        .select(
            "channel_id",
            "batch_no",
            F.expr("element_at(batches, int(batch_no)) as batch_at"),
            "views",
        )
    )
    ranked = lookup_join(
        channel_totals,
        rank_distinct_values(channel_totals, ["batch_at"], "views", descending=True),
        ["batch_at", "views"],
    )
    ranked_in_previous_batch = F.col("previous.batch_no") == F.col("batch_no") - 1
    return with_previous_row(
        ranked, ["channel_id"], ["batch_no"], ["batch_no", "first_rank"]
    ).select(
        "batch_at",
        "channel_id",
        F.col("views").try_cast("bigint").alias("total_views"),
        F.col("first_rank").alias("view_rank"),
        F.when(
            ranked_in_previous_batch, F.col("previous.first_rank") - F.col("first_rank")
        ).alias("places_gained"),
    )
