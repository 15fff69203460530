"""Heuristic quality filtering: threshold rules compiled into one Spark expression over the text, with no shuffle."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.binding import let
from reelhouse.llm.corpus import text_or_empty

REPEAT_WINDOW = 5

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au ce dans de du en est et la le les par pas pour que qui sur un une
    con del el es las lo los no para por se su una y
    """.split())


class Threshold(NamedTuple):
    """A quality rule requiring ``count / per`` to be between ``low`` and ``high``, inclusive.

    ``count`` and ``per`` name fields of :func:`compute_text_stats`. Without ``per``, the bounds apply to the raw
    count. Texts with fewer than ``from_words`` words pass, as they are too short for the ratio to be meaningful.
    A ratio of 0/0 also passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0


THRESHOLDS = (
    Threshold("too_short", "n_words", low=10),
    Threshold("repeated_words", "n_repeat_words", "n_words", high=0.2),
    Threshold("word_length", "word_chars", "n_words", low=2, high=14),
    Threshold("symbols", "n_symbols", "n_words", high=0.25),
    Threshold("few_stop_words", "n_stop_words", "n_words", low=0.03, from_words=50),
    Threshold("few_letters", "n_letters", "word_chars", low=0.5, from_words=20),
    Threshold("shouting", "n_capitals", "n_letters", high=0.5),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", high=0.4),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, from_words=50),
    Threshold("cut_off_lines", "n_ellipsis_lines", "n_lines", high=0.5, from_words=50),
    Threshold("short_lines", "n_words", "n_lines", low=2, from_words=50),
)


def compute_text_stats(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Compute statistics for non-null text as a struct of longs. Words are split on ASCII whitespace.

    Characters are counted as code points. Lines are split on line feeds, and blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by an
    n-gram of :data:`REPEAT_WINDOW` words that occurs more than once. Stop words match in lowercase or capitalized form.
    """
    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )

    def filter_by_regex(values: Column, pattern: str) -> Column:
        return F.filter(values, lambda value: value.rlike(pattern))

    def build_stats(words: Column, lines: Column) -> Column:
        joined_words = F.array_join(words, "")
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(joined_words),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_letters": F.length(
                F.regexp_replace(joined_words, r"[^\p{L}\p{M}]+", "")
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(filter_by_regex(lines, r"^\s*[-*•‣▪]")),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    all_lines = filter_by_regex(F.split(text, "\n"), _WORD)
    return let(
        all_words, lambda words: let(all_lines, lambda lines: build_stats(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    A cheap hash check rules out duplicates in most texts. Only the rest need their n-grams sorted and compared.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = F.transform(
        starts,
        lambda pos: F.xxhash64(
            *(words[pos + offset] for offset in range(REPEAT_WINDOW))
        ),
    )
    ngrams = F.transform(
        starts,
        lambda pos: F.struct(
            F.array_join(F.slice(words, pos + 1, REPEAT_WINDOW), " ").alias("text"),
            pos.alias("at"),
        ),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, idx - 1)["text"],
                F.get(sorted_ngrams, idx + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, idx: F.least(
                pos - F.get(positions, idx - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def failed_rules(stats: Column, thresholds: Sequence[Threshold] = THRESHOLDS) -> Column:
    """Return the names of the rules that a :func:`compute_text_stats` result violates, in ``thresholds`` order."""

    def is_violated(rule: Threshold) -> Column:
        value = (
            F.try_divide(stats[rule.count], stats[rule.per])
            if rule.per
            else stats[rule.count]
        )
        return (stats["n_words"] >= rule.from_words) & (
            (value < F.lit(rule.low)) | (value > F.lit(rule.high))
        )

    return F.array_compact(
        F.array(*(F.when(is_violated(rule), rule.name) for rule in thresholds)).cast(
            "array<string>"
        )
    )


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``failed_rules`` and a ``kept`` flag for each input row.

    Each row is evaluated independently on its full text, so duplicate rows and null ids need no special handling.
    Null or empty text has all-zero counts and fails ``too_short``. Thresholds are inclusive.
    """

    def add_failed_rules(stats: Column) -> Column:
        return stats.withField("failed_rules", failed_rules(stats, thresholds))

    report_df = docs.select(
        "doc_id",
        F.inline(
            F.transform(
                F.array(compute_text_stats(text_or_empty(), stop_words)),
                add_failed_rules,
            )
        ),
    )
    return report_df.withColumn("kept", F.size("failed_rules") == 0)


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every quality rule; see :func:`assess_quality`."""
    violations = let(
        compute_text_stats(text_or_empty(), stop_words),
        lambda stats: failed_rules(stats, thresholds),
    )
    return docs.filter(F.size(violations) == 0)
