"""Channel recommendations for commenters, based on a mixture model over audience communities.

Channels are clustered into communities using all training visits. The model weights each community by the author's
past visits to it, and each channel within it by audience size. A few pseudo-counts add a global popularity prior.
All authors therefore rank a community's channels in the same order, so the exact top recommendations come from
the top of a few rankings, without scoring every author against every channel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.learning.holdout import before_newest_batch
from reelhouse.operators.communities import bipartite_communities
from reelhouse.operators.joins import BLOCK_SIZE, lookup_join
from reelhouse.operators.ordering import (
    number_rows,
    with_running_totals,
    top_n_per_group,
)
from reelhouse.reports.audience import channel_visits
from reelhouse.session import materialize, repartition_for_fanout

# Both hyperparameters were tuned by validating on the last training batch after training on earlier ones.
PRIOR_VISITS = 10
COMMUNITY_HORIZON = 1_000


def recommend_channels(comments: DataFrame, videos: DataFrame, n: int = 5) -> DataFrame:
    """Recommend ``n`` channels that each author has not visited and does not own, training on all but the latest batch.

    Visits are shuffled many times, so ids are dictionary-encoded as compact integers that preserve sort order.
    """
    comments = materialize(comments.select("author_channel_id", "video_id", "batch_at"))
    train_df = channel_visits(comments.filter(before_newest_batch(comments)), videos)
    visits = materialize(
        train_df.selectExpr("author_channel_id as author", "channel_id").distinct()
    )
    ids = visits.select(
        F.explode(F.array("author", "channel_id")).alias("id")
    ).distinct()
    id_mapping = materialize(number_rows(ids, ["id"], "number").rows)
    encoded_visits = materialize(_remap_ids(visits, id_mapping.select("id", "number")))
    communities = bipartite_communities(
        encoded_visits.toDF("member", "node"), horizon=COMMUNITY_HORIZON
    )
    recommendations = top_unvisited_channels(
        encoded_visits, communities.toDF("channel_id", "community"), n
    )
    recommendations = _remap_ids(
        recommendations.select("author", "place", "channel_id"),
        id_mapping.select("number", "id"),
    )
    return recommendations.withColumnRenamed("author", "author_channel_id")


def _remap_ids(rows: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Map ``channel_id`` and ``author`` from the first column of ``id_mapping`` to its second."""
    for column in ("channel_id", "author"):
        rows = lookup_join(
            rows, id_mapping.toDF(column, "_translated"), [column]
        ).withColumn(column, F.col("_translated"))
        rows = rows.drop("_translated")
    return rows


def top_unvisited_channels(
    visits: DataFrame, communities: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` unvisited channels per ``author``, ranked in ``place`` with ties broken by lowest id.

    Builds one popularity ranking (``chart``) per community, plus a global ranking whose community is null.
    """
    global_key = F.struct(
        F.lit(None).cast(communities.schema["community"].dataType).alias("community")
    )
    channels = (
        visits.groupBy("channel_id")
        .agg(F.count("*").alias("audience"))
        .join(communities, "channel_id", "left")
    )
    memberships = channels.withColumn(
        "chart", F.explode(F.array_distinct(F.array(global_key, F.struct("community"))))
    )
    measures = {"channels": F.lit(1), "visits": F.col("audience")}
    rankings = materialize(
        with_running_totals(
            memberships, ["chart"], [F.desc("audience"), "channel_id"], measures
        )
    )
    total_visits = max(visits.count(), 1)

    affinities = (
        lookup_join(visits, rankings, ["channel_id"])
        .groupBy("author", "chart", "overall_channels", "overall_visits")
        .agg(F.count("*").alias("visits"))
    )
    ranked_channels = rankings.selectExpr(
        "chart", "running_channels as position", "channel_id", "audience"
    )
    community_weight = F.when(
        F.col("chart.community").isNotNull(), F.col("visits") / F.col("overall_visits")
    ).otherwise(0)
    # The global ranking underestimates scores for channels in the author's communities, but those communities'
    # rankings supply every such channel that can reach the top n.
    scored = (
        lookup_join(
            _required_ranking_depth(affinities, n),
            ranked_channels,
            ["chart", "position"],
        )
        .filter("author != channel_id")
        .groupBy("author", "channel_id")
        .agg(
            F.max(
                F.col("audience") * (community_weight + PRIOR_VISITS / total_visits)
            ).alias("score")
        )
        .join(visits, ["author", "channel_id"], "left_anti")
    )
    return top_n_per_group(scored, ["author"], [F.desc("score"), "channel_id"], n)


def _required_ranking_depth(affinities: DataFrame, n: int) -> DataFrame:
    """Generate enough top positions per ranking to leave ``n`` after excluding the author's visited and own channels."""
    depth, start = F.col("depth"), F.col("start")
    blocks = affinities.withColumn(
        "depth", F.least(F.col("visits") + (n + 1), "overall_channels")
    ).withColumn("start", F.explode(F.sequence(F.lit(1), depth, F.lit(BLOCK_SIZE))))
    position = F.explode(F.sequence(start, F.least(start + (BLOCK_SIZE - 1), depth)))
    return repartition_for_fanout(blocks, "author", "chart", "start").withColumn(
        "position", position
    )
