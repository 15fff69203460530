"""Near-duplicate document detection by Hamming distance between SimHash fingerprints.

Identical fingerprints are deduplicated first. The bits are split round-robin into ``radius + 2`` blocks. Two
fingerprints within the radius match on at least two full blocks, so they share a *bucket* in the hash table for
that block pair. Buckets are range-partitioned, sorted and split into *tiles* of bounded size. Each tile is compared
with itself and with the other tiles in its bucket that cannot be pruned by their constant bits. Tasks emit
spanning forests rather than every edge.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelhouse.llm.bit_slices import unpack_bits, find_near_pairs, pack_bits
from reelhouse.llm.components import connected_components, min_reachable_nodes
from reelhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    checkpoint_and_cleanup,
    doc_key_columns,
    original_id,
    checkpoint,
    text_or_empty,
)
from reelhouse.llm.tasks import Columns, Slices, map_rows, map_slices, run_start_mask
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ordering import first_per_group
from reelhouse.session import repartition_for_fanout

HASH_SEED = 42

_BUCKET_COLUMNS = ["table", "key"]
_SHINGLE_BATCH_SIZE = 1 << 15
_COMPARISON_SLICE_BYTES = 64 << 10


def fingerprint(data: bytes, shingle_words: int = 4) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: the bitwise majority of its word shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. Text shorter than ``shingle_words``
    forms a single shingle, and text with no words hashes to 0. Tied bits are set to 0.
    """
    normalized = b" ".join(data.lower().split())
    if not normalized:
        return 0
    boundaries = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == 32),
            [len(normalized)],
        ]
    )
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width] + 1
    ends = boundaries[width:]
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist(), strict=True)
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], HASH_SEED) for start, end in spans],
            np.uint64,
        )
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.uint16)
    return int(pack_bits(2 * bit_counts > len(starts)).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in the group) for each input row.

    Groups are the connected components of fingerprints within Hamming distance ``radius``. Null and empty texts
    have fingerprint 0 and are grouped like any other. Long texts are not truncated. Null ids sort first, and rows
    that share an id are grouped independently by their own text.
    """
    component_id = F.nullif(F.col("leader.id"), F.lit(NULL_ID_SENTINEL)).alias(
        "component_id"
    )
    return _with_group_representatives(docs, shingle_words, radius).select(
        original_id(), "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group: the minimum id, with ties broken by hash."""
    members_df = _with_group_representatives(docs, shingle_words, radius)
    representatives_df = members_df.filter(
        F.struct(*DOC_KEY_COLUMNS) == F.col("leader")
    ).select(*DOC_KEY_COLUMNS)
    keyed_df = docs.select(*doc_key_columns(), F.struct("*").alias("row"))
    deduplicated_df = first_per_group(
        keyed_df, DOC_KEY_COLUMNS, [F.xxhash64(F.col("row").cast("string"))]
    )
    return deduplicated_df.join(
        representatives_df, DOC_KEY_COLUMNS, "left_semi"
    ).select("row.*")


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's document key and ``fingerprint``, with the minimum key in its group as ``leader``."""
    fingerprints_df = checkpoint(
        map_rows(
            docs.select(*doc_key_columns(), text_or_empty().cast("binary")),
            lambda doc_id, variant, data: [
                (doc_id, variant, fingerprint(data, shingle_words))
            ],
            "id long, variant int, fingerprint long",
        )
    )
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
        )
    )

    def assign_components() -> DataFrame:
        components_df = connected_components(
            build_fingerprint_edges(distinct_df, radius)
        )
        return distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )

    connected_df = checkpoint_and_cleanup(docs.sparkSession, assign_components)
    min_keys_df = connected_df.groupBy("component").agg(F.min("first").alias("least"))
    representatives_df = distinct_df.join(
        lookup_join(connected_df.drop("first"), min_keys_df, ["component"]),
        "fingerprint",
        "left",
    )
    return lookup_join(
        fingerprints_df,
        representatives_df.select(
            "fingerprint", F.coalesce("least", "first").alias("leader")
        ),
        ["fingerprint"],
    )


def build_fingerprint_edges(
    distinct_df: DataFrame, radius: int = 4, tile_size: int = 1024
) -> DataFrame:
    """Build edges (``left``, ``right``) between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``radius``.
    """
    if not 0 <= radius <= 62:
        raise ValueError("radius must lie between 0 and 62")
    bucket_keys = F.array(
        *(
            F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))
            for mask in _table_masks(radius)
        )
    )
    entries_df = distinct_df.select(
        F.posexplode(bucket_keys).alias(*_BUCKET_COLUMNS), "fingerprint"
    )
    tiles_df = checkpoint(
        map_slices(
            entries_df.repartitionByRange(*entries_df.columns).sortWithinPartitions(
                *entries_df.columns
            ),
            partial(_split_into_tiles, tile_size=tile_size),
            "table int, key long, first long, in_all long, in_any long, partial boolean, members array<long>",
        )
    )
    self_pairs_df = tiles_df.filter(F.size("members") > 1).select(
        F.col("members").alias("probes"), "members"
    )
    comparisons_df = self_pairs_df.union(
        _candidate_tile_pairs(tiles_df.filter("partial"), radius)
    )
    repartitioned_df = repartition_for_fanout(
        comparisons_df, F.xxhash64("probes", "members")
    )
    return map_slices(
        repartitioned_df,
        partial(_compare_tiles, radius=radius),
        "left long, right long",
        _COMPARISON_SLICE_BYTES,
    )


def _table_masks(radius: int) -> list[int]:
    block_ids = np.arange(64) % (radius + 2)
    return [
        int(pack_bits(np.isin(block_ids, pair)).view("<i8")[0])
        for pair in combinations(range(radius + 2), 2)
    ]


def _split_into_tiles(batches: Slices, tile_size: int) -> Iterator[Columns]:
    """Split sorted bucket entries into tiles. A tile is ``partial`` if its bucket may contain other tiles."""
    for batch in batches:
        tables, keys, fingerprints = (column.to_numpy() for column in batch.columns)
        is_bucket_start = run_start_mask(tables, keys)
        bucket_ids = np.cumsum(is_bucket_start) - 1
        starts = np.flatnonzero(
            (np.arange(len(batch)) - np.flatnonzero(is_bucket_start)[bucket_ids])
            % tile_size
            == 0
        )
        is_partial = np.bincount(bucket_ids) > tile_size
        is_partial[[0, -1]] = True
        offsets = np.append(starts, len(batch))
        bit_summaries = [
            np.bitwise_and.reduceat(fingerprints, starts),
            np.bitwise_or.reduceat(fingerprints, starts),
        ]
        columns = [
            tables[starts],
            keys[starts],
            fingerprints[starts],
            *bit_summaries,
            is_partial[bucket_ids[starts]],
        ]
        keep_mask = columns[-1] | (np.diff(offsets) > 1)
        yield [
            *(values[keep_mask] for values in columns),
            pa.ListArray.from_arrays(offsets, fingerprints).filter(keep_mask),
        ]


def _candidate_tile_pairs(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Return the members of each same-bucket tile pair that may contain fingerprints within ``radius``.

    The self-join uses only tile summaries; member arrays are joined back after pruning.
    """

    def count_guaranteed_mismatches(all_bits_col: str, any_bits_col: str) -> Column:
        return F.bit_count(F.col(all_bits_col).bitwiseAND(F.bitwise_not(any_bits_col)))

    left_df = tiles_df.select(*_BUCKET_COLUMNS, "first", "in_all", "in_any")
    right_df = left_df.toDF(*_BUCKET_COLUMNS, "second", "other_all", "other_any")
    min_distance = count_guaranteed_mismatches(
        "in_all", "other_any"
    ) + count_guaranteed_mismatches("other_all", "in_any")
    pairs_df = lookup_join(
        left_df,
        right_df,
        _BUCKET_COLUMNS,
        "inner",
        (F.col("first") < F.col("second")) & (min_distance <= radius),
    )
    members_df = tiles_df.select(*_BUCKET_COLUMNS, "first", "members")
    with_probes_df = lookup_join(
        pairs_df,
        members_df.toDF(*_BUCKET_COLUMNS, "first", "probes"),
        [*_BUCKET_COLUMNS, "first"],
    )
    candidates_df = lookup_join(
        with_probes_df,
        members_df.toDF(*_BUCKET_COLUMNS, "second", "members"),
        [*_BUCKET_COLUMNS, "second"],
    )
    return candidates_df.select("probes", "members")


def _compare_tiles(batches: Slices, radius: int) -> Iterator[Columns]:
    """Compare each row's probes with its members and yield a spanning forest of the pairs within ``radius``."""
    for batch in batches:
        probes, targets = (column.flatten().to_numpy() for column in batch.columns)
        probe_counts, target_counts = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        stops = np.cumsum(target_counts, dtype=np.int64)
        target_bounds = [
            np.repeat(bound, probe_counts) for bound in (stops - target_counts, stops)
        ]
        probe_idx, target_idx = find_near_pairs(probes, targets, *target_bounds, radius)
        nodes, node_ids = np.unique(
            np.concatenate([probes, targets]), return_inverse=True
        )
        roots = nodes[
            min_reachable_nodes(
                node_ids[probe_idx], node_ids[len(probes) + target_idx], len(nodes)
            )
        ]
        yield [roots[roots != nodes], nodes[roots != nodes]]
