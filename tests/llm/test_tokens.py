"""Tests for sequence packing and token files, using whole-text tokenization as the reference."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from reelhouse.llm.addressable_codes import encode, from_sections
from reelhouse.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from reelhouse.llm.token_files import TokenFile, read_token_files, write_token_files
from reelhouse.llm.tokenizing import Encoder, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_corpus,
    generate_text,
)

BYTES = vocabulary_path("byte_bpe_50k.json")
WORDS = vocabulary_path("word_bpe_49k.json")
ROWS = [
    *((200 - n, generate_text(n, n * 7 % 150)) for n in range(200)),
    *EDGE_CASE_ROWS,
]
FRAGMENTS = [*"  \n\n\t\r\x0b\x1c\x85  　́aZé1.'漢😀Σя"]
FRAGMENTS += ["'s", "the", "a, ", " é", " İß", "ǅ", "#", "×", "<|endoftext|>"]


def expected_ids(path, eos_id):
    tokenizer = Tokenizer.from_file(path)
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id])
        for doc_id, text in ROWS
    ]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module", params=["bytes", "words", "prefixing"])
def encoders(request):
    tokenizer = Tokenizer.from_file(WORDS if request.param == "words" else BYTES)
    if request.param == "prefixing":
        tokenizer.normalizer = normalizers.Prepend("_")
    return tokenizer, Encoder(tokenizer.to_str(), 7)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=100)
@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from([16, 23]))
def test_packer_places_each_chunk_in_best_fit_sequence(lengths, capacity):
    packer = BestFitPacker(capacity)
    sequence_lengths = defaultdict(int)
    for length in lengths:
        best_fit_length = max(
            (size for size in sequence_lengths.values() if size + length <= capacity),
            default=0,
        )
        sequence_id, offset = packer.place(length)
        assert offset == sequence_lengths[sequence_id] == best_fit_length
        sequence_lengths[sequence_id] += length


def test_packing_preserves_all_tokens_with_bounded_padding(spark):
    chunks_df = pack_documents(
        make_corpus(spark, ROWS), BYTES, 1, capacity=128, documents_per_shard=100
    ).cache()
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(chunks_df, 60_000, 128).collect()
    }
    actual, lengths = [], defaultdict(int)
    for chunk in chunks_df.orderBy("offset").collect():
        assert chunk.offset == lengths[
            chunk.sequence_id
        ] and chunk.ids_crc32 == zlib.crc32(chunk.ids)
        lengths[chunk.sequence_id] += chunk.length
        packed_ids = sequences[chunk.sequence_id][chunk.offset :][: chunk.length]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, packed_ids))
    documents = expected_ids(BYTES, 1)
    expected = [
        (doc_id, i, len(ids), ids[i : i + 128])
        for doc_id, ids in documents
        for i in range(0, len(ids), 128)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert all(
        ids[lengths[seq_id] :] == [60_000] * (128 - lengths[seq_id])
        for seq_id, ids in sequences.items()
    )
    assert len(sequences) <= sum(lengths.values()) / 128 + 12
    repacked_df = pack_documents(
        make_corpus(spark, ROWS[::-1], 1),
        BYTES,
        1,
        128,
        keep_ids=False,
        documents_per_shard=100,
    )
    assert to_sorted_tuples(repacked_df) == to_sorted_tuples(chunks_df.drop("ids"))


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 200_000])
def test_addressable_codes_support_random_access(size):
    rng = np.random.default_rng(size)
    elements = np.where(
        rng.random(size) < 0.5,
        rng.integers(9, size=size),
        rng.integers(300_000, size=size),
    )
    codes = from_sections(
        [
            section.view(np.uint8)
            for section in encode(elements.astype(np.uint32)).sections()
        ]
    )
    indices = rng.permutation(size)
    assert np.array_equal(codes.take(indices), elements[indices])
    for start, stop in ((0, size), (size // 3, size // 2), (size, size)):
        assert np.array_equal(codes.between(start, stop), elements[start:stop])


def test_token_files_round_trip_in_id_order(spark, tmp_path):
    write_token_files(
        make_corpus(spark, ROWS), str(tmp_path), WORDS, 2, tokens_per_file=1_000
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert to_sorted_tuples(
        (row.doc_id, unpack_token_ids(row.ids)) for row in stored
    ) == to_sorted_tuples(expected_ids(WORDS, 2))
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0, *(row.n_tokens for row in stored[:-1])]
    ).tolist()

    token_ids = unpack_token_ids(b"".join(row.ids for row in stored))
    index = spark.read.parquet(str(tmp_path / "index")).collect()
    assert len(index) > 1
    for name, start, size in index:
        content = np.memmap(Path(tmp_path, "shards", name), mode="r")
        assert TokenFile(content).tokens_at([size - 1, 0]).tolist() == [
            token_ids[start + size - 1],
            token_ids[start],
        ]
        with pytest.raises(ValueError):
            TokenFile(content[:-5])


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert pack_documents(make_corpus(spark, []), BYTES, 1).collect() == []
    write_token_files(make_corpus(spark, []), str(tmp_path), WORDS, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
