"""Exact substring deduplication: remove passages that occurred earlier in the corpus.

A *window* is any ``min_length`` consecutive bytes of a document. The corpus is too large for a single suffix array,
so windows are first partitioned into small shards, with identical windows always in the same shard:

1. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings. Adjacent windows usually share
   an anchor, and a window whose anchor is unique cannot be a duplicate.
2. Each repeated anchor gets a partition key, ``home``, that identifies one document block containing it. The windows
   of a duplicated passage all get the key of one copy, so they are shuffled as a passage rather than individually.
3. Each shard holds the passages of a few keys, and a Burrows-Wheeler transform finds its duplicate windows.

To bound shard size, hot anchors (more than ``crowd`` occurrences) get no partition key. A partial aggregation
deduplicates their passages, keeping the earliest, and the next pass anchors those on longer substrings. In the last
pass an anchor covers a whole window, so the aggregation removes all remaining duplicates.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.burrows_wheeler import find_repeat_starts
from reelhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    checkpoint_and_cleanup,
    doc_key_columns,
    original_id,
    checkpoint,
    text_or_empty,
)
from reelhouse.llm.tasks import (
    Columns,
    Slices,
    concat_bytes,
    map_rows,
    map_slices,
    run_start_mask,
    find_true_runs,
    iter_rows,
)
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.stacking import union_tables
from reelhouse.session import repartition_for_fanout

_LOCATION_COLUMNS = [*DOC_KEY_COLUMNS, "offset"]
_LOCATION_FIELDS = "id long, variant int, offset int"
# Anchor length in each pass, as a fraction of the window length.
_ANCHOR_LENGTH_RATIOS = (0.4, 0.8, 1)
_HOME_BYTES = 8 << 10
_SHARD_BYTES = 48 << 10
_SCAN_BYTES = 32 << 10
# During a scan, the low bits of a hash hold its position.
_POSITION_BITS = 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_repeats(
    docs: DataFrame, min_length: int = 100, crowd: int = 32
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Returns one row per input
    row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges and the ``kept`` bytes, which may end
    mid-character. Nothing is removed from null or short texts, and long texts are not truncated. Null ids sort first,
    different texts with the same id are ordered by hash, and rows with the same id and text are treated as one
    document and get the same result.
    """
    if not 2 <= min_length <= _SCAN_BYTES:
        raise ValueError(f"min_length must lie between 2 and {_SCAN_BYTES}")
    full_docs = docs.select(
        *doc_key_columns(),
        F.lit(0).alias("offset"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    passages = full_docs
    keyed_passages = []
    votes = []
    for weight, ratio in enumerate(_ANCHOR_LENGTH_RATIOS, 2):
        anchor_length = max(1, int(ratio * min_length))
        routed = checkpoint_and_cleanup(
            docs.sparkSession,
            partial(_route_passages, passages, min_length, anchor_length, crowd),
        )
        keyed_passages.append(routed.filter(F.col("home").isNotNull()))
        hot_passages = routed.filter(F.col("home").isNull())
        earliest = hot_passages.groupBy("bytes").agg(
            F.min(F.struct(*_LOCATION_COLUMNS)).alias("place")
        )
        passages = checkpoint(earliest.select("place.*", "bytes"))
        votes += [
            _emit_votes(hot_passages, min_length, weight),
            _emit_votes(passages, min_length, -weight),
        ]
        if passages.isEmpty():
            break
    shards = repartition_for_fanout(
        union_tables(keyed_passages), "home"
    ).sortWithinPartitions("home")
    shard_votes = map_slices(
        shards,
        partial(_search_shards, window=min_length),
        f"{_LOCATION_FIELDS}, windows int, vote int",
    )
    distinct_votes = F.collect_set(F.array("offset", "windows", "vote")).alias("votes")
    votes_by_doc = (
        union_tables([shard_votes, *votes])
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(distinct_votes)
    )
    return map_rows(
        full_docs.join(checkpoint(votes_by_doc), DOC_KEY_COLUMNS, "left").select(
            original_id(), "bytes", "votes"
        ),
        partial(_remove_repeated_bytes, window=min_length),
        "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary",
    )


def _emit_votes(passages: DataFrame, window: int, vote: int) -> DataFrame:
    """Emit one vote covering all windows of each passage. A window is a duplicate if its vote total is positive.

    Each step uses a distinct weight, so identical votes can only come from duplicate rows and are counted once.
    """
    return passages.select(
        *_LOCATION_COLUMNS,
        (F.length("bytes") - window + 1).alias("windows"),
        F.lit(vote).alias("vote"),
    )


def _route_passages(
    passages: DataFrame, window: int, anchor_length: int, crowd: int
) -> DataFrame:
    """Return the sub-passages with repeated anchors and their partition key ``home``, which is null for hot anchors."""
    scan = partial(_scan_anchors, window=window, anchor_length=anchor_length)
    runs = checkpoint(
        map_slices(
            passages,
            scan,
            f"{_LOCATION_FIELDS}, start int, windows int, anchor long, places int",
        )
    )
    block_index = F.floor((F.col("offset") + F.col("start")) / _HOME_BYTES)
    partition_keys = (
        runs.groupBy("anchor")
        .agg(
            F.sum("places").alias("places"),
            F.min(F.col("id").bitwiseXOR(F.shiftleft(block_index, 40))).alias("home"),
        )
        .filter(F.col("places") > 1)
        .select("anchor", F.when(F.col("places") <= crowd, F.col("home")).alias("home"))
    )
    candidates = lookup_join(
        runs.drop("places"), checkpoint(partition_keys), ["anchor"]
    )
    passage_runs = candidates.groupBy(*_LOCATION_COLUMNS).agg(
        F.sort_array(F.collect_set(F.array("start", "windows", "home")))
    )
    extract = partial(_extract_passages, window=window)
    return checkpoint(
        map_rows(
            passages.join(checkpoint(passage_runs), _LOCATION_COLUMNS),
            extract,
            f"{_LOCATION_FIELDS}, bytes binary, home long",
        )
    )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining progressively longer ranges, which may overlap."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:])
        covered += shift
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(_HASH_MULTIPLIER)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _scan_anchors(
    batches: Slices, window: int, anchor_length: int
) -> Iterator[Columns]:
    """Emit one row per run of windows sharing an anchor. ``places`` is 2 if the anchor repeats within the run."""
    shift = np.uint64(_POSITION_BITS)
    for batch in batches:
        data, bounds = concat_bytes(batch["bytes"])
        run_chunks = []
        for base in range(0, len(data) - window + 1, _SCAN_BYTES):
            hashes = _rolling_reduce(
                data[base : base + _SCAN_BYTES + window - 1].astype(np.uint64),
                anchor_length,
                _mix_hashes,
            )
            packed_hashes = hashes * np.uint64(
                _HASH_MULTIPLIER
            ) >> shift << shift | np.arange(len(hashes), dtype=np.uint64)
            minimizers = _rolling_reduce(
                packed_hashes, window - anchor_length + 1, np.minimum
            )
            is_run_start = run_start_mask(minimizers)
            is_run_start[
                bounds[slice(*np.searchsorted(bounds, [base, base + len(minimizers)]))]
                - base
            ] = True
            starts = np.flatnonzero(is_run_start) + base
            anchors = (minimizers[is_run_start] >> shift).astype(np.int64)
            rows = np.searchsorted(bounds, starts, "right") - 1
            runs = np.flatnonzero(
                run_start_mask(rows, anchors if anchor_length < window else starts)
            )
            occurrences = np.minimum(np.diff(runs, append=len(starts)), 2)
            rows, starts, anchors = rows[runs], starts[runs], anchors[runs]
            n_windows = (
                np.minimum(
                    np.append(starts[1:], base + len(minimizers)),
                    bounds[rows + 1] - window + 1,
                )
                - starts
            )
            run_chunks.append(
                np.stack(
                    [rows, starts - bounds[rows], n_windows, anchors, occurrences]
                )[:, n_windows > 0]
            )
        if run_chunks:
            rows, *values = np.concatenate(run_chunks, axis=1)
            yield [*(batch[name].take(rows) for name in _LOCATION_COLUMNS), *values]


def _extract_passages(
    doc_id: int, variant: int, offset: int, data: bytes, runs: list[list], window: int
) -> Iterator[tuple]:
    """Yield the bytes covered by the sorted window runs, merging adjacent runs with the same partition key."""
    merged_runs: list[list] = []
    for start, n_windows, partition_key in runs:
        if (
            merged_runs
            and partition_key is not None
            and merged_runs[-1][1:] == [start, partition_key]
        ):
            merged_runs[-1][1] += n_windows
        else:
            merged_runs.append([start, start + n_windows, partition_key])
    for start, stop, partition_key in merged_runs:
        yield doc_id, variant, offset + start, data[
            start : stop + window - 1
        ], partition_key


def _search_shards(batches: Slices, window: int) -> Iterator[Columns]:
    """Group passages into shards without splitting a partition key, and emit votes for their duplicate windows."""
    shard, shard_bytes = [], 0
    for _, group in groupby(
        (row for batch in batches for row in iter_rows(batch)), itemgetter(4)
    ):
        for passage in group:
            shard.append(passage)
            shard_bytes += len(passage[3])
        if shard_bytes >= _SHARD_BYTES:
            yield _search_shard(shard, window)
            shard, shard_bytes = [], 0
    if shard:
        yield _search_shard(shard, window)


def _search_shard(passages: list[tuple], window: int) -> Columns:
    ids, variants, offsets, contents, _ = zip(*sorted(set(passages)), strict=True)
    sizes = np.array([len(content) for content in contents])
    ends = np.cumsum(sizes)
    within_passage = np.arange(ends[-1]) + window <= np.repeat(ends, sizes)
    starts, stops = find_true_runs(
        find_repeat_starts(
            np.frombuffer(b"".join(contents), np.uint8), within_passage, window
        )
    )
    passage_indices = np.searchsorted(ends, starts, "right")
    doc_offsets = starts + (np.array(offsets) - ends + sizes)[passage_indices]
    return [
        np.array(ids)[passage_indices],
        np.array(variants)[passage_indices],
        doc_offsets,
        stops - starts,
        np.ones_like(starts),
    ]


def _remove_repeated_bytes(
    doc_id: int | None, data: bytes, votes: list[list[int]] | None, window: int
) -> Iterator[tuple]:
    """Sum a document's votes and remove the bytes covered by its duplicate windows."""
    events = sorted(
        event
        for start, n_windows, vote in votes or ()
        for event in ((start, vote), (start + n_windows, -vote))
    )
    removed: list[tuple[int, int]] = []
    vote_total = prev_position = 0
    for position, delta in events:
        if vote_total > 0 and position > prev_position:
            start = (
                removed.pop()[0]
                if removed and removed[-1][1] >= prev_position
                else prev_position
            )
            removed.append((start, position + window - 1))
        vote_total = vote_total + delta
        prev_position = position
    bounds = [0, *(bound for span in removed for bound in span), len(data)]
    yield doc_id, len(data), removed, b"".join(
        data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
    )
