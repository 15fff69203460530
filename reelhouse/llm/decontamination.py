"""Detect benchmark contamination in a corpus, tolerating word substitutions. Uses only native Spark expressions.

A *mask* such as ``1111101`` selects words from a short window, and their hash is a *seed*. A seed shared by a
document and a benchmark item gives a candidate alignment, which is verified by comparing the surrounding words.
Words are lowercased runs of letters, marks and digits, so matching ignores case, spacing and punctuation.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.binding import let
from reelhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    original_id,
    checkpoint,
    text_or_empty,
)
from reelhouse.operators.joins import lookup_join

MAX_BROADCAST_BYTES = 4 << 20


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items under ``min_words`` are too short to show
    contamination and never match. The masks are rejected unless they detect every possible overlap.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111101", "1011000111")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"No mask hits an overlap whose words {mismatches} differ."
                )
        if self.min_words < min(map(len, self.masks)):
            raise ValueError(f"No mask fits an item of {self.min_words} words.")


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per document, benchmark item (``item_id``, ``text``) and alignment at which they overlap.

    ``start`` and ``end`` are word offsets in the document, spanning its first through last overlap, and
    ``item_start`` is the item offset aligned with ``start``. A benchmark with at most ``max_broadcast_bytes`` of
    text is broadcast to avoid shuffling the corpus; a larger one gives the same rows via a shuffle join on seeds.
    Null and empty texts never match, long texts are not truncated, duplicate rows count once, and null ids are kept.
    """
    overlaps = _compute_overlaps(docs, benchmark, rule, max_broadcast_bytes)
    return overlaps.select(original_id(), "item_id", "start", "end", "item_start")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each input row's ``contaminated`` flag, matched item count (``n_items``) and ``longest_overlap``."""
    overlap_stats = (
        _compute_overlaps(docs, benchmark, rule)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.count_distinct(F.struct("item_id")).alias("items"),
            F.max(F.col("end") - F.col("start")).alias("words"),
        )
    )
    return lookup_join(
        docs.select(*doc_key_columns()), overlap_stats, DOC_KEY_COLUMNS, "left"
    ).select(
        original_id(),
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.lit(0)).alias("n_items"),
        F.coalesce("words", F.lit(0)).alias("longest_overlap"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that overlap the benchmark according to :func:`find_overlaps`."""
    contaminated_keys = checkpoint(
        _compute_overlaps(docs, benchmark, rule).select(*DOC_KEY_COLUMNS).distinct()
    )
    keyed_docs = docs.select(*doc_key_columns(), F.struct("*").alias("row"))
    return lookup_join(
        keyed_docs, contaminated_keys, DOC_KEY_COLUMNS, "left_anti"
    ).select("row.*")


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    ).alias("words")


def _with_seeds(df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode to one row per ``position`` in ``words`` and mask, with a ``seed`` wherever the mask fits.

    Using ``explode_outer`` stops Spark from inferring a filter that would tokenize every text a second time.
    """
    position = F.col("position")
    seeds = [
        F.when(
            position + len(mask) <= F.size("words"),
            F.xxhash64(
                F.lit(mask_index),
                *(F.get("words", position + offset) for offset in _mask_offsets(mask)),
            ),
        )
        for mask_index, mask in enumerate(rule.masks)
    ]
    positions = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))
    return df.withColumn("position", F.explode_outer(positions)).withColumn(
        "seed", F.explode(F.array(*seeds))
    )


def _compute_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    corpus = docs.select(*doc_key_columns(), _words())
    keyed_items = benchmark.select(
        F.struct("item_id", F.xxhash64(text_or_empty())).alias("item"), _words()
    )
    items = keyed_items.filter(F.size("words") >= rule.min_words).distinct()
    seed_index = _with_seeds(items, rule).select(
        "seed", "item", F.col("position").alias("item_position")
    )
    item_words = items.toDF("item", "item_words")
    if (
        benchmark.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    ) <= max_broadcast_bytes:
        hits = _with_seeds(corpus, rule).join(F.broadcast(seed_index), "seed")
        item_words = F.broadcast(item_words)
    else:
        seed_matches = lookup_join(
            _with_seeds(corpus, rule).drop("words"), seed_index, ["seed"]
        )
        hit_positions = F.collect_set(F.struct("position", "item", "item_position"))
        hits_by_doc = seed_matches.groupBy(*DOC_KEY_COLUMNS).agg(
            hit_positions.alias("at")
        )
        hits = lookup_join(corpus, hits_by_doc, DOC_KEY_COLUMNS).select(
            *DOC_KEY_COLUMNS, "words", F.inline("at")
        )

    # A window containing the whole seed starts at most this many words before it.
    lookback = F.least(
        "position", "item_position", F.lit(rule.window - min(map(len, rule.masks)))
    )
    candidates = hits.select(
        *DOC_KEY_COLUMNS,
        "item",
        (F.col("position") - lookback).alias("position"),
        (F.col("position") - F.col("item_position")).alias("shift"),
        F.slice(
            "words", F.col("position") - lookback + 1, lookback + rule.window
        ).alias("context"),
    )
    width = F.least(F.size("item_words"), F.lit(rule.window))
    verified = lookup_join(candidates, item_words, ["item"]).withColumn(
        "starts", _matching_starts(width, rule)
    )
    return (
        verified.groupBy(*DOC_KEY_COLUMNS, "item", "shift")
        .agg(
            F.min(F.array_min("starts")).alias("start"),
            F.max(F.array_max("starts") + width).alias("end"),
        )
        .filter(F.col("start").isNotNull())
        .select(
            *DOC_KEY_COLUMNS,
            "item.item_id",
            "start",
            "end",
            (F.col("start") - F.col("shift")).alias("item_start"),
        )
    )


def _matching_starts(width: Column, rule: OverlapRule) -> Column:
    """Return the document offsets of ``width``-word windows in ``context`` that match the item under ``rule``."""
    item_context = F.slice(
        "item_words", F.col("position") - F.col("shift") + 1, F.size("context")
    )
    max_mismatches = F.when(width == rule.window, rule.substitutions).otherwise(0)

    def find_starts(is_equal: Column) -> Column:
        def is_match(start: Column) -> Column:
            num_mismatches = F.size(
                F.array_remove(F.slice(is_equal, start + 1, width), True)
            )
            return (start + width <= F.size(is_equal)) & (
                num_mismatches <= max_mismatches
            )

        return F.transform(
            F.filter(F.sequence(F.lit(0), F.size(is_equal)), is_match),
            lambda i: i + F.col("position"),
        )

    return let(
        F.array_compact(F.zip_with("context", item_context, lambda x, y: x == y)),
        find_starts,
    )
