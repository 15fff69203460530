"""Exact set similarity join that avoids generating every pair of sets with a common item."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.joins import grid_join, lookup_join, salted_join
from reelhouse.session import materialize


def find_similar_sets(
    memberships: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return all set pairs with at least ``min_shared`` common items and a Jaccard index of at least ``min_jaccard``.

    ``memberships`` must contain distinct (``set_id``, ``item``) rows. The result has the columns ``set_a``,
    ``set_b``, ``shared``, ``size_a`` and ``size_b``, with ``set_a < set_b``.

    Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). Items are ordered by ascending frequency. If two sets need an overlap of ``t``, both
    must have at least ``t`` items at or after their rarest common item. Only these prefix items generate
    candidate pairs, which excludes each set's most frequent items (its suffix). Suffixes are checked only
    for candidates that can still reach the threshold.
    """

    def required_overlap(size: Column, other_size: Column) -> Column:
        return _min_overlap(
            min_shared, size + other_size, min_jaccard / (1 + min_jaccard)
        )

    size = F.col("size")
    remaining_items = F.col("onward")
    ranked_items = materialize(
        _rank_items_by_frequency(memberships).filter(size >= min_shared)
    )
    sized_set = F.struct("size", "set_id")
    smaller_prefixes = ranked_items.filter(
        remaining_items >= required_overlap(size, size)
    ).select("item", "popularity", sized_set.alias("a"), remaining_items)
    larger_prefixes = ranked_items.filter(
        remaining_items >= _min_overlap(min_shared, size, min_jaccard)
    ).select(
        "item",
        "popularity",
        sized_set.alias("b"),
        remaining_items.alias("other_onward"),
    )
    pair_threshold = required_overlap(F.col("a.size"), F.col("b.size"))
    candidates = (
        salted_join(
            smaller_prefixes, larger_prefixes, "item", key_size="popularity", row_id="a"
        )
        .filter(
            (F.col("a") < F.col("b"))
            & (F.least("onward", "other_onward") >= pair_threshold)
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
        .withColumn("needed", pair_threshold)
    )
    viable_pairs = materialize(
        _with_suffixes(candidates, ranked_items).filter("shared + tail >= needed")
    )
    counts = viable_pairs.select("a", "b", "needed", "shared").unionByName(
        _count_suffix_overlap(viable_pairs, ranked_items)
    )
    by_id = [F.struct(f"{side}.set_id", f"{side}.size") for side in "ab"]
    first = F.least(*by_id)
    second = F.greatest(*by_id)
    return (
        counts.groupBy("a", "b", "needed")
        .agg(F.sum("shared").alias("shared"))
        .filter("shared >= needed")
        .select(
            first["set_id"].alias("set_a"),
            second["set_id"].alias("set_b"),
            "shared",
            first["size"].alias("size_a"),
            second["size"].alias("size_b"),
        )
    )


def _min_overlap(lower_bound: int, size: Column, part: Fraction) -> Column:
    """Return ``max(lower_bound, ceil(size * part))``, computed with integer arithmetic."""
    rounded_up = F.call_function(
        "div", size * part.numerator + (part.denominator - 1), F.lit(part.denominator)
    )
    return F.greatest(F.lit(lower_bound), rounded_up)


def _rank_items_by_frequency(memberships: DataFrame) -> DataFrame:
    """Return shared-item memberships with the set's ``size`` and its count of items at least as frequent (``onward``).

    The window runs over one row per frequency rather than per item, so it stays small even for the largest set.
    """
    item_frequencies = memberships.groupBy("item").agg(F.count("*").alias("popularity"))
    with_frequency = materialize(lookup_join(memberships, item_frequencies, ["item"]))
    set_window = Window.partitionBy("set_id")
    frequency_levels = (
        with_frequency.groupBy("set_id", "popularity")
        .count()
        .select(
            "set_id",
            "popularity",
            F.sum("count")
            .over(set_window.orderBy(F.desc("popularity")))
            .alias("onward"),
            F.sum("count").over(set_window).alias("size"),
        )
    )
    return lookup_join(
        with_frequency.filter("popularity > 1"),
        frequency_levels,
        ["set_id", "popularity"],
    )


def _with_suffixes(candidates: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Add the ``set_id`` and length (``tail``) of the suffix that contains all of a pair's uncounted common items.

    Items too close to the end of either set were excluded from candidate generation. All are at least as frequent
    as the rarest excluded item, so they fall in the suffix of that item's set. ``tail`` is 0 if there is no suffix.
    """
    frequency_levels = ranked_items.groupBy("set_id").agg(
        F.collect_set(F.struct("popularity", "onward", "set_id")).alias("levels")
    )
    for side in "ab":
        suffix_start = F.array_min(
            F.filter("levels", lambda level: level["onward"] < F.col("needed"))
        )
        with_levels = lookup_join(
            candidates.withColumn("set_id", F.col(f"{side}.set_id")),
            frequency_levels,
            ["set_id"],
        )
        candidates = with_levels.withColumn(f"tail_{side}", suffix_start).drop(
            "set_id", "levels"
        )
    earliest_suffix = F.least("tail_a", "tail_b")
    suffix_columns = {
        "set_id": earliest_suffix["set_id"],
        "tail": F.coalesce(earliest_suffix["onward"], F.lit(0)),
    }
    return candidates.withColumns(suffix_columns).drop("tail_a", "tail_b")


def _count_suffix_overlap(pairs: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Count each pair's suffix items that also appear in the other set."""
    other_set_id = F.expr("if(set_id = a.set_id, b.set_id, a.set_id) as other")
    probes = pairs.filter("tail > 0").select(
        "a", "b", "needed", "tail", "set_id", other_set_id
    )
    max_suffix_lengths = probes.groupBy("set_id").agg(F.max("tail").alias("longest"))
    suffix_items = lookup_join(
        ranked_items,
        max_suffix_lengths,
        ["set_id"],
        "left_semi",
        F.expr("onward <= longest"),
    )
    pair_items = grid_join(
        probes,
        suffix_items.select("set_id", "item", "onward"),
        ["set_id"],
        "other",
        "item",
    )
    other_items = ranked_items.selectExpr("set_id as other", "item")
    shared_items = lookup_join(
        pair_items.filter("onward <= tail"), other_items, ["other", "item"], "left_semi"
    )
    return shared_items.groupBy("a", "b", "needed").agg(F.count("*").alias("shared"))
