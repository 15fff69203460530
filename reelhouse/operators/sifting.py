"""Prefilter the few rows that a join or window can affect, so that the remaining rows avoid a shuffle.

Only key hashes are shuffled. Matching or duplicate hashes are added to a bounded-size Bloom filter, which splits
the rows into candidates (``suspects``) and non-candidates (``cleared``). The false positive rate grows with the
number of keys in the filter, but there are no false negatives, so running the exact operation on the candidates
gives an exact result at any scale.

The input is scanned once for its keys and once for each output DataFrame, so it should be read from storage.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the broadcast filter. The false positive rate is about 2% at three million keys.
FILTER_WORDS = 2**19

# Each key sets three bits in a single word. shiftleft uses only the lowest six bits of the shift amount.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(_hash, {offset})))"
    for offset in (46, 52, 58)
)


class PrefilterResult(NamedTuple):
    """All input rows, split into candidates and non-candidates. Rows with equal keys are in the same DataFrame."""

    suspects: DataFrame
    cleared: DataFrame


def prefilter_matches(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> PrefilterResult:
    """Split ``rows`` into possible matches and rows whose ``keys`` are guaranteed absent from ``other_df``."""
    left_keys_df = rows.select(*keys)
    right_keys_df = other_df.select(*keys)
    if left_keys_df.dtypes != right_keys_df.dtypes:
        # Equal values of different types hash differently, so treat every row as a candidate.
        return PrefilterResult(rows, rows.limit(0))
    return _split_by_bloom_filter(
        rows,
        keys,
        _hash_keys(left_keys_df, keys).join(
            _hash_keys(right_keys_df, keys), "_hash", "left_semi"
        ),
    )


def prefilter_duplicates(
    rows: DataFrame, keys: Sequence[Column | str]
) -> PrefilterResult:
    """Split ``rows`` into possible duplicates and rows whose ``keys`` are guaranteed unique. Nulls compare equal."""
    return _split_by_bloom_filter(
        rows, keys, _hash_keys(rows, keys).groupBy("_hash").count().filter("count > 1")
    )


def _hash_keys(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return rows.select(F.xxhash64(*keys).alias("_hash"))


def _split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[Column | str], hashes_df: DataFrame
) -> PrefilterResult:
    word_index = F.expr(f"pmod(_hash, {FILTER_WORDS})")
    bloom_df = hashes_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({_BLOOM_MASK_SQL}) as _bits")
    )
    joined_df = rows.withColumn("_hash", F.xxhash64(*keys)).join(
        F.broadcast(bloom_df), word_index == F.col("_word"), "left"
    )
    is_candidate = F.expr(f"(({_BLOOM_MASK_SQL}) & ~coalesce(_bits, 0L)) = 0")
    return PrefilterResult(
        *(
            joined_df.filter(condition).drop("_hash", "_word", "_bits")
            for condition in (is_candidate, ~is_candidate)
        )
    )
