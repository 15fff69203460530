"""Store a tokenized corpus as binary files that support random access to individual tokens.

``<folder>/shards`` holds the files. ``<folder>/index`` is a Parquet table listing each ``file``, its ``n_tokens`` and
its ``start`` token offset in the corpus. The index is written last, so its presence marks the output as complete.

A file consists of :data:`MAGIC`, a sequence of sections and a trailing line feed. Each section is a 64-bit byte length
followed by the payload, padded to a multiple of eight bytes. All integers are little-endian. The sections are: the
file's sort rank and token count; its document ids; their token offsets; and the arrays of
:class:`~reelhouse.llm.addressable_codes.AddressableCodes`.

Files are written with Spark's text writer, which copies the bytes unchanged and appends the line feed. As a result,
their names end in ``.txt``, and they are committed safely on any file system even if tasks are retried.
"""

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.addressable_codes import encode, from_sections
from reelhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    original_id,
    checkpoint,
    text_or_empty,
)
from reelhouse.llm.tasks import (
    SLICE_BYTES,
    Columns,
    Slices,
    map_rows,
    map_slices,
    run_start_mask,
    split_bytes,
    iter_rows,
)
from reelhouse.llm.tokenizing import ID_BYTES, broadcast_encoder
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ordering import with_running_totals

MAGIC = b"TOKDAC01"
MAX_BROADCAST_FILES = 200_000

_HEADER_BYTES = 32
_TOKENS_PER_READ = 1 << 18


class TokenFile:
    """A view over a token file's bytes, which may be memory-mapped. Opening it reads only the section sizes."""

    def __init__(self, content: bytes | np.ndarray) -> None:
        data = np.frombuffer(content, np.uint8)
        if data[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError("Not a token file.")
        sections, offset = [], len(MAGIC)
        while offset + 8 <= len(data):
            size = int.from_bytes(data[offset : offset + 8], "little")
            sections.append(data[offset + 8 : offset + 8 + size])
            offset += 8 + size + -size % 8
        if offset + 1 != len(data):
            raise ValueError("The token file is cut short.")
        self.doc_ids = sections[1].view("<i8")
        self.bounds = sections[2].view("<i8")
        self.codes = from_sections(sections[3:])

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions in the file."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.bounds[-1])).any():
            raise IndexError(f"The file has {self.bounds[-1]} tokens.")
        return self.codes.take(positions)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocab_path: str,
    end_id: int,
    tokens_per_file: int = 1 << 22,
) -> None:
    """Tokenize a corpus and write its token ids to a new ``folder``, sorted by ascending ``doc_id``.

    Every document ends with ``end_id``, the only token for a null or empty text. Files roll over soon after reaching
    ``tokens_per_file``, but a document is never split across files. Every row is written: null ids sort first,
    and rows that share an id are ordered by a hash of their text. An empty corpus produces an empty index.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, vocab_path, end_id)

    def build_files(batches: Slices) -> Iterator[Columns]:
        chunks, rank = [], TaskContext.get().partitionId() << 32
        for batch in batches:
            token_ids, offsets = get_encoder().encode(batch["text"])
            chunks.append((batch["id"].to_numpy(), np.diff(offsets), token_ids))
            if sum(len(chunk[2]) for chunk in chunks) >= tokens_per_file:
                yield [[_serialize_file(rank, chunks)]]
                chunks, rank = [], rank + 1
        if chunks:
            yield [[_serialize_file(rank, chunks)]]

    keyed_docs = docs.select(*doc_key_columns(), text_or_empty().alias("text"))
    sorted_docs = keyed_docs.repartitionByRange(*DOC_KEY_COLUMNS).sortWithinPartitions(
        *DOC_KEY_COLUMNS
    )
    files = map_slices(
        sorted_docs, build_files, "content binary", min(SLICE_BYTES, tokens_per_file)
    )
    writer = files.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{folder}/shards", compression="none", lineSep="\n")

    headers = map_rows(
        _read_files(spark, folder).select(
            "file", F.substring("content", _HEADER_BYTES - 15, 16)
        ),
        lambda file_name, header: [(file_name, *np.frombuffer(header, "<i8").tolist())],
        "file string, rank long, n_tokens long",
    )
    running_totals = with_running_totals(
        checkpoint(headers), [], ["rank"], {"tokens": F.col("n_tokens")}
    )
    start = F.col("running_tokens") - F.col("n_tokens")
    running_totals.select("file", start.alias("start"), "n_tokens").write.parquet(
        f"{folder}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its ``start`` token offset in the corpus, ``n_tokens`` and ``ids``."""
    index = spark.read.parquet(f"{folder}/index").select(
        "file", F.col("start").alias("file_start")
    )
    if index.count() <= MAX_BROADCAST_FILES:
        index = F.broadcast(index)
    documents = map_slices(
        _read_files(spark, folder),
        _decode_documents,
        "file string, id long, start long, ids binary",
    )
    return lookup_join(documents, index, ["file"]).select(
        original_id(),
        (F.col("file_start") + F.col("start")).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        "ids",
    )


def _serialize_file(
    rank: int, chunks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> bytes:
    doc_ids, lengths, token_ids = (
        np.concatenate(arrays) for arrays in zip(*chunks, strict=True)
    )
    metadata = [
        np.asarray(values, "<i8")
        for values in (
            [rank, len(token_ids)],
            doc_ids,
            np.append(0, np.cumsum(lengths)),
        )
    ]
    content = [MAGIC]
    for section in (*metadata, *encode(token_ids).sections()):
        content += [
            section.nbytes.to_bytes(8, "little"),
            section.tobytes(),
            bytes(-section.nbytes % 8),
        ]
    return b"".join(content)


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .load(f"{folder}/shards")
        .filter(F.col("length") > 0)
    )
    return files.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _decode_documents(batches: Slices) -> Iterator[Columns]:
    """Decode the documents of each file in chunks of bounded size."""
    for file_name, content in (row for batch in batches for row in iter_rows(batch)):
        token_file = TokenFile(content)
        chunk_starts = np.flatnonzero(
            run_start_mask(token_file.bounds[:-1] // _TOKENS_PER_READ)
        )
        for start, stop in zip(
            chunk_starts, [*chunk_starts[1:], len(token_file.doc_ids)], strict=True
        ):
            offsets = token_file.bounds[start : stop + 1]
            token_ids = split_bytes(
                token_file.codes.between(offsets[0], offsets[-1]),
                (offsets - offsets[0]) * ID_BYTES,
            )
            yield [
                [file_name] * len(token_ids),
                token_file.doc_ids[start:stop],
                offsets[:-1],
                token_ids,
            ]
