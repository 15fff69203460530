"""Reports that reconcile the star schema and its marts against the validated layer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.times import START_OF_TIME, timestamp_literal
from reelhouse.model import marts
from reelhouse.model.star import with_channel_version
from reelhouse.operators.constraints import (
    count_foreign_key_violations,
    count_key_violations,
    count_row_violations,
)
from reelhouse.operators.dimensions import UNKNOWN_ID
from reelhouse.operators.merge import with_previous_row
from reelhouse.operators.stacking import (
    combine_single_row_tables,
    union_tables,
    union_with_source_label,
)
from reelhouse.session import checkpoint


def reconcile_layers(
    videos: DataFrame, comments: DataFrame, catalog: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return control totals for the validated layer, the latest snapshots and each mart.

    ``views_gap`` is each layer's view total minus that of the snapshots.
    """

    def compute_control_totals(df: DataFrame, **measures: str) -> DataFrame:
        def sum_or_zero(measure: Column) -> Column:
            return F.when(F.count(measure) > 0, F.try_sum(measure)).otherwise(0)

        return df.agg(
            *(
                sum_or_zero(F.expr(measure)).alias(name)
                for name, measure in measures.items()
            )
        )

    catalog = checkpoint(catalog.select(*marts.CATALOG_COLUMNS))
    video_measures = {"videos": "1", "views": "views_count", "likes": "likes_count"}
    mart_measures = {
        "videos": "total_videos",
        "views": "total_views",
        "likes": "total_likes",
    }
    layer_totals = {
        "silver": combine_single_row_tables(
            compute_control_totals(videos, **video_measures),
            compute_control_totals(comments, comments="1"),
        ),
        "snapshot": compute_control_totals(
            catalog, **video_measures, comments="comments_count"
        ),
        "channel_mart": compute_control_totals(
            marts.channel_performance(catalog),
            **mart_measures,
            comments="total_comments"
        ),
        "category_mart": compute_control_totals(
            marts.category_insights(catalog), **mart_measures
        ),
        "kpi_mart": compute_control_totals(
            marts.kpi_summary(catalog, versions),
            **mart_measures,
            comments="total_comments"
        ),
    }
    snapshot_views = F.max(F.when(F.col("layer") == "snapshot", F.col("views"))).over(
        Window.partitionBy()
    )
    return union_with_source_label(layer_totals, "layer").withColumn(
        "views_gap", F.col("views") - snapshot_views
    )


def late_channel_repairs(staged_videos: DataFrame, versions: DataFrame) -> DataFrame:
    """Report why facts resolved to the unknown channel, with the correct version for late-arriving channels."""
    source_channel_id = F.col("wanted_channel_id")
    facts = staged_videos.selectExpr(
        "video_id",
        "batch_at",
        "grab_date",
        "channel_id",
        "channel_id as wanted_channel_id",
    )
    orphans = (
        with_channel_version(facts, versions)
        .filter(F.col("channel_id") == UNKNOWN_ID)
        .select(*facts.columns)
    )
    retried = with_channel_version(
        orphans.withColumn("channel_id", source_channel_id), versions, as_loaded=False
    )
    is_resolved = F.col("channel_id") != UNKNOWN_ID
    cause = (
        F.when(is_resolved, "late_channel")
        .when(
            source_channel_id.isNull() | (source_channel_id == UNKNOWN_ID), "no_channel"
        )
        .when(F.col("grab_date") >= timestamp_literal(START_OF_TIME), "never_loaded")
        .otherwise("no_date")
    )
    return retried.select(
        "video_id",
        "batch_at",
        source_channel_id,
        cause.alias("cause"),
        F.when(is_resolved, F.col("channel_version")).alias("repaired_version"),
        F.when(is_resolved, F.col("channel_name")).alias("repaired_name"),
    )


def comment_count_drift(catalog: DataFrame, comment_counts: DataFrame) -> DataFrame:
    """Find videos whose reported comment count is stale because comments arrived or moved after the snapshot."""
    current_counts = comment_counts.filter("counted_until is null").selectExpr(
        "video_id", "comments_count as current_comments"
    )
    return (
        catalog.selectExpr(
            "video_id",
            "batch_at as snapshot_batch_at",
            "comments_count as reported_comments",
        )
        .join(current_counts, "video_id", "left")
        .fillna(0, "current_comments")
        .withColumn("drift", F.col("current_comments") - F.col("reported_comments"))
        .filter("drift != 0")
    )


def count_star_violations(
    versions: DataFrame, dim_videos: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count uniqueness, not-null, foreign key and version contiguity violations in a stored star schema."""
    intervals = with_previous_row(
        versions, ["channel_id"], ["version"], ["effective_end"]
    )
    expected_start = F.coalesce(
        "previous.effective_end", timestamp_literal(START_OF_TIME)
    )
    checks = {
        "dim_channels": [
            count_key_violations(versions, "channel_sk"),
            count_key_violations(
                versions.filter("is_current"),
                "channel_id",
                constraint_type="one_current",
            ),
            count_row_violations(
                intervals,
                {
                    ("channel_sk", "not_null"): F.col("channel_sk").isNull(),
                    ("effective_start", "contiguous"): ~F.col(
                        "effective_start"
                    ).eqNullSafe(expected_start),
                },
            ),
        ],
        "dim_videos": [
            count_key_violations(dim_videos, "video_sk"),
            count_key_violations(dim_videos, "video_id", constraint_type="unique"),
            count_row_violations(
                dim_videos, {("video_sk", "not_null"): F.col("video_sk").isNull()}
            ),
        ],
        "fact_video_stats": [
            count_key_violations(facts, "fact_key"),
            count_key_violations(
                facts, "video_sk", ["batch_at"], constraint_type="unique"
            ),
            count_foreign_key_violations(facts, "video_sk", dim_videos, "video_sk"),
            count_foreign_key_violations(facts, "channel_sk", versions, "channel_sk"),
            count_row_violations(
                facts,
                {
                    (key, "not_null"): F.col(key).isNull()
                    for key in ("fact_key", "video_sk", "channel_sk")
                },
            ),
        ],
    }
    return union_with_source_label(
        {table: union_tables(results) for table, results in checks.items()},
        "table_name",
    )
