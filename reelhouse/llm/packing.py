"""Pack documents into fixed-length training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, as in Ding et al., "Fewer truncations improve language
modeling" (2024). Chunks are hash-partitioned into shards, each with a representative length distribution, and
each shard is packed independently. Compared with global packing, this wastes about one extra sequence per shard.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tasks import Columns, Slices, map_slices
from reelhouse.llm.tokenizing import ID_BYTES, tokenize
from reelhouse.session import repartition_for_fanout

DOCUMENTS_PER_SHARD = 4096


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by remaining capacity in a max segment tree."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._with_room: defaultdict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting sequence, or to a new one, and return the sequence id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self._capacity}."
            )
        if self._most[1] < length:
            sequence_id = self._opened
            remaining = self._capacity
            self._opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._most[2 * node] < length)
            remaining = node - self._leaves
            sequence_id = self._with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(sequence_id)
            self._refresh(remaining - length)
        return sequence_id, self._capacity - remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 2048,
    keep_ids: bool = True,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Tokenize and pack a corpus. Returns one row per chunk; every token belongs to exactly one chunk.

    A chunk covers ``length`` tokens from ``start`` in document ``doc_id``, which has ``doc_tokens`` in total, and is
    placed at ``offset`` in ``sequence_id``. Each row includes the token ``ids`` and their checksum ``ids_crc32``. If
    ``keep_ids`` is false, ``ids`` is dropped before the shuffle. Null or empty text yields only ``end_id``. Every row
    is packed, including duplicates and rows with a null ``doc_id``. Ties in length are broken by ``doc_id``, so the
    result does not depend on partitioning.
    """
    num_tokens = (F.length("ids") / ID_BYTES).cast("long")
    starts = F.sequence(
        F.lit(0).cast("long"), num_tokens - 1, F.lit(capacity).cast("long")
    )
    windows = F.transform(
        starts,
        lambda i: F.substring(
            "ids", (i * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
        ),
    )
    exploded = tokenize(docs, vocabulary, end_id).select(
        "doc_id",
        num_tokens.alias("doc_tokens"),
        F.posexplode(windows).alias("number", "ids"),
    )
    chunks = exploded.select(
        "doc_id",
        (F.col("number").cast("long") * capacity).alias("start"),
        num_tokens.alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *(["ids"] if keep_ids else []),
    )
    shards = max(1, -(-docs.count() // documents_per_shard))
    key_cols = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    sharded = repartition_for_fanout(
        chunks.withColumn("shard", F.pmod(F.xxhash64(*key_cols), F.lit(shards))),
        "shard",
    )
    return map_slices(
        sharded.sortWithinPartitions("shard", F.desc("length"), *key_cols),
        partial(_place_pieces, capacity=capacity, shards=shards),
        ", ".join(
            [
                *(f"{name} {dtype}" for name, dtype in chunks.dtypes),
                "sequence_id long",
                "offset long",
            ]
        ),
    )


def _place_pieces(batches: Slices, capacity: int, shards: int) -> Iterator[Columns]:
    """Pack chunks that are sorted by shard and descending length. Only open sequences are kept in memory."""
    current_shard, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["shard"].to_pylist(), batch["length"].to_pylist(), strict=True
        ):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(capacity)
            local_id, offset = packer.place(length)
            sequence_ids.append(local_id * shards + shard)
            offsets.append(offset)
        yield [*batch.drop_columns("shard").columns, sequence_ids, offsets]


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, padded to ``capacity``, and its chunk ``offsets``."""
    grouped = chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return grouped.select(
        "sequence_id", padded.alias("ids"), F.col("parts.offset").alias("offsets")
    )
