"""Naive Bayes text classifier for video categories.

The model is a DataFrame with one row per observed (word, category) pair, so neither the vocabulary
nor the set of categories has to fit on a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.learning.holdout import before_newest_batch
from reelhouse.operators.dimensions import UNKNOWN_ID
from reelhouse.operators.joins import lookup_join
from reelhouse.session import materialize, repartition_for_fanout

TEXT_COLUMNS = ("title", "keywords", "description")

# Interpolation weight of per-category word frequencies against corpus-wide frequencies.
CATEGORY_MODEL_WEIGHT = 0.5


def predict_categories(videos: DataFrame) -> DataFrame:
    """Train on labeled videos from before the latest batch, and predict a category for all remaining videos."""
    label = F.nullif("category_id", F.lit(UNKNOWN_ID))
    tokenized = materialize(
        videos.select(
            "video_id", "batch_at", label.alias("label"), _words().alias("words")
        )
    )
    is_training = F.col("label").isNotNull() & before_newest_batch(tokenized)
    train_df = tokenized.filter(is_training)
    test_df = tokenized.filter(~is_training)
    label_stats = train_df.groupBy("label").agg(
        F.count("*").alias("videos"), F.sum(F.size("words")).alias("label_words")
    )

    words = repartition_for_fanout(test_df, "video_id").select(
        "video_id", F.explode("words").alias("word")
    )
    word_weights = lookup_join(
        words, materialize(_compute_word_weights(train_df, label_stats)), ["word"]
    )
    # Categories that share no words with a video are scored by their prior alone, so only the majority class can win.
    majority_label = label_stats.agg(
        F.max_by("label", F.struct("videos", "label"))
    ).scalar()
    prior_candidates = test_df.select(
        "video_id", majority_label.alias("label"), F.lit(0.0).alias("weight")
    )
    candidates = prior_candidates.unionByName(word_weights.drop("word"))
    scores = candidates.groupBy("video_id", "label").agg(F.sum("weight").alias("score"))
    predictions = (
        lookup_join(scores, label_stats, ["label"])
        .groupBy("video_id")
        .agg(
            F.max_by(
                "label", F.struct(F.col("score") + F.log("videos"), "label")
            ).alias("predicted_category")
        )
    )
    return test_df.selectExpr("video_id", "label as known_category").join(
        predictions, "video_id", "left"
    )


def _words() -> Column:
    """Tokenize each text column in full and deduplicate, so a word counts at most once per column."""
    word_pattern = F.lit(r"[\p{L}\p{M}\p{N}]+")
    texts = (F.lower(F.coalesce(column, F.lit(""))) for column in TEXT_COLUMNS)
    return F.concat(
        *(
            F.array_distinct(F.regexp_extract_all(text, word_pattern, 0))
            for text in texts
        )
    )


def _compute_word_weights(train_df: DataFrame, label_stats: DataFrame) -> DataFrame:
    """Compute a log-likelihood ratio for each (word, category) pair with Jelinek-Mercer smoothing.

    The ratio is relative to a category in which the word never occurs.
    """
    counts = materialize(
        train_df.select("label", F.explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("word_count"))
    category_frequency = F.col("count") / F.col("label_words")
    corpus_frequency = F.col("word_count") / counts.agg(F.sum("count")).scalar()
    weight = F.log1p(
        category_frequency
        * CATEGORY_MODEL_WEIGHT
        / (corpus_frequency * (1 - CATEGORY_MODEL_WEIGHT))
    )
    return lookup_join(
        lookup_join(counts, word_totals, ["word"]), label_stats, ["label"]
    ).select("word", "label", weight.alias("weight"))
