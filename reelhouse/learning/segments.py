"""K-means segmentation of channels by size, reach and engagement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.dimensions import UNKNOWN_ID
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ordering import number_rows
from reelhouse.session import materialize

MEASURES = ("videos", "views", "likes", "comments")
FEATURE_COLUMNS = [f"log_{measure}" for measure in MEASURES]

# K-means can produce an empty cluster, in which case it is retried with the next seed.
SEEDS = range(20)


def segment_channels(channel_mart: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each channel's log-scaled features and ``segment``, numbered by ascending mean log views.

    If there are at most ``num_segments`` distinct feature vectors, each gets its own segment.
    """
    log_features = (
        F.log1p(F.coalesce(f"total_{measure}", F.lit(0))).alias(f"log_{measure}")
        for measure in MEASURES
    )
    channels = materialize(
        channel_mart.filter(F.col("channel_id") != UNKNOWN_ID).select(
            "channel_id", *log_features
        )
    )
    points = channels.select(*FEATURE_COLUMNS).distinct()
    if points.count() <= num_segments:
        clustered = lookup_join(
            channels,
            number_rows(points, FEATURE_COLUMNS, "cluster").rows,
            FEATURE_COLUMNS,
        )
        return _assign_segment_numbers(
            clustered, _sort_clusters_by_mean_views(clustered)
        )
    assembled = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(channels)
    for seed in SEEDS:
        model = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
        ).fit(assembled)
        clustered = model.transform(assembled)
        if len(cluster_ids := _sort_clusters_by_mean_views(clustered)) == num_segments:
            return _assign_segment_numbers(clustered, cluster_ids)
    raise RuntimeError(
        f"K-means left a segment empty from each of {len(SEEDS)} starts."
    )


def _sort_clusters_by_mean_views(clustered: DataFrame) -> list[int]:
    means = clustered.groupBy("cluster").agg(F.avg("log_views").alias("mean")).collect()
    return [
        row.cluster for row in sorted(means, key=lambda row: (row.mean, row.cluster))
    ]


def _assign_segment_numbers(clustered: DataFrame, cluster_ids: list[int]) -> DataFrame:
    segment = F.array_position(
        F.lit(cluster_ids).cast("array<bigint>"), F.col("cluster")
    ).cast("int")
    return clustered.select("channel_id", *FEATURE_COLUMNS, segment.alias("segment"))
