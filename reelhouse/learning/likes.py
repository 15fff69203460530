"""Regression model that predicts a video's likes from its views and attributes."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.learning.holdout import before_newest_batch
from reelhouse.operators.joins import lookup_join
from reelhouse.session import materialize

FEATURES = ("log_views", "log_length", "live")

# Pseudo-count of zero-residual videos added to each group, which shrinks the effects of small groups toward zero.
PRIOR_VIDEOS = 3


def predict_likes(videos: DataFrame) -> DataFrame:
    """Predict log likes for videos in the latest batch, training on all earlier batches.

    Fits a linear regression on views, length and the live flag, then adds the smoothed mean residual per category
    and then per channel. Unseen or null categories and channels get no adjustment.
    """
    features_df = materialize(
        videos.select(
            "video_id",
            "batch_at",
            "category_id",
            "channel_id",
            "views_count",
            F.log("likes_count").alias("log_likes"),
            F.log("views_count").alias("log_views"),
            F.log1p("length").alias("log_length"),
            F.col("is_live_content").cast("double").alias("live"),
        )
    )
    is_training = before_newest_batch(features_df)
    valid_df = features_df.dropna(subset=["log_likes", "log_views"])
    scored = valid_df.withColumn(
        "predicted_log_likes", _fit_trend(valid_df.filter(is_training))
    )
    prediction = F.col("predicted_log_likes")
    for group_key in ("category_id", "channel_id"):
        effect = F.sum(F.col("log_likes") - prediction) / (F.count("*") + PRIOR_VIDEOS)
        group_effects = (
            scored.filter(is_training).groupBy(group_key).agg(effect.alias("effect"))
        )
        scored = (
            lookup_join(scored, group_effects, [group_key], "left")
            .withColumn(
                "predicted_log_likes", prediction + F.coalesce("effect", F.lit(0))
            )
            .drop("effect")
        )
    return scored.filter(~is_training).select(
        "video_id", "views_count", "log_likes", "predicted_log_likes"
    )


def _fit_trend(train_df: DataFrame) -> Column:
    """Fit a linear regression and return its prediction as a column expression, or null if ``train_df`` is empty."""
    if train_df.isEmpty():
        return F.lit(None).cast("double")
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(labelCol="log_likes", solver="normal", regParam=1e-4).fit(
        assembled
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients.toArray(), strict=True)
    )
    return sum(terms, F.lit(model.intercept))
