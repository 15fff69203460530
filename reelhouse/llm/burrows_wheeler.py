"""Longest common prefix (LCP) arrays, computed by backward search on a Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013), stopping early at a maximum prefix length. The text is treated as cyclic, so it
needs no sentinel and may contain any byte.
"""

import numpy as np

from reelhouse.llm.tasks import expand_ranges, run_start_mask


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of a non-empty text, sorted by at least the first ``depth`` bytes of each suffix."""
    ranks = text.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        ranks_per_key = min(64 // rank_bits, -(-depth // sorted_depth))
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= np.uint64(rank_bits)
            keys |= np.roll(ranks, -i * sorted_depth)
        order = np.argsort(keys)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order]), dtype=np.uint64)
        rank_bits = int(ranks[order[-1]]).bit_length()


def bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the number of leading bytes each sorted suffix shares with its predecessor, capped at ``limit``.

    Level ``n`` holds the suffix intervals of ``n``-byte strings. Extending them one byte to the left yields
    intervals whose end boundaries, if still unresolved, have an LCP of exactly ``n``. Only those are extended further.
    """
    size = len(bwt)
    byte_order = np.argsort(bwt, kind="stable")
    is_bucket_start = run_start_mask(bwt[byte_order])
    lf_mapping, prev_occurrence, next_occurrence = (
        np.empty(size, np.int64) for _ in range(3)
    )
    lf_mapping[byte_order] = np.arange(size)
    prev_occurrence[byte_order] = np.where(is_bucket_start, -1, np.roll(byte_order, 1))
    next_occurrence[byte_order] = np.where(
        np.roll(is_bucket_start, -1), size, np.roll(byte_order, -1)
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, stops = np.array([0]), np.array([size])
    for level in range(limit):
        interval_ids, rows = expand_ranges(starts, stops)
        # Intervals within a level are disjoint, so starts and stops stay paired when sorted separately.
        starts = np.sort(lf_mapping[rows[prev_occurrence[rows] < starts[interval_ids]]])
        stops = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= stops[interval_ids]]]) + 1
        )
        is_unresolved = lcp[stops] == limit
        starts = starts[is_unresolved]
        stops = stops[is_unresolved]
        if not len(stops):
            break
        lcp[stops] = level
    return lcp[:size]


def find_repeat_starts(
    text: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of ``eligible`` positions that start the same ``length`` bytes as an earlier eligible position."""
    order = suffix_array(text, length)
    group_ids = np.cumsum(bounded_lcp(text[order - 1], length) < length)
    sorted_mask = eligible[order]
    first_occurrences = np.minimum.reduceat(
        order[sorted_mask], np.flatnonzero(run_start_mask(group_ids[sorted_mask]))
    )
    is_repeat = eligible.copy()
    is_repeat[first_occurrences] = False
    return is_repeat
