"""Tokenize whole documents using a vocabulary file from the ``tokenizers`` library.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers.
"""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from reelhouse.llm.corpus import texts
from reelhouse.llm.tasks import Columns, Slices, concat_bytes, map_slices, split_bytes

ID_BYTES = 4

_CACHE_BYTES = 48 << 20
_CACHE_CHUNKS = 200
# Latin, Greek and Cyrillic letters. Normalization never merges two of them.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# In UTF-8, every non-ASCII whitespace character starts with one of the last four bytes listed here.
_BEGINS_VISIBLE = ~np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])
# Lookup table indexed by the last two bytes of a text.
_ENDS_LETTER = np.zeros((256, 256), bool)
_ENDS_LETTER[:, list(string.ascii_letters.encode())] = True
_ENDS_LETTER[
    *zip(*(letter.encode() for letter in _LETTERS if not letter.isascii()), strict=True)
] = True
_IS_MARK = np.isin(np.arange(256), list(b".,:;!?#$%&*)"))
_PROBE_TEXT = "It's  a\ttest of the\n\n word, camelCase wörd. Cuts:\nÉté 12 345 , ΣΑΣ 漢字 ́x   y\r\n  end \n"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """A tokenizer wrapper that caches token ids per word and produces the same ids as tokenizing the full text.

    Most tokenizers never merge a word with the text before its leading space or with trailing punctuation, so texts
    are split at those boundaries. If a probe text shows otherwise, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._model, self._spelling = (
            end_id,
            self._tokenizer.model,
            _spelling(self._tokenizer),
        )
        self._plain_word = re.compile(
            f" ?[a{''.join(map(chr, self._spelling)).strip()}]+"
        )
        self._known = empty_cache = self._entries(pa.array([], pa.binary()))
        self._by_word = True
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        if self.encode(pa.array([probe]))[0][:-1].tolist() != self._ask_whole(probe):
            self._known, self._by_word = empty_cache, False

    def encode(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-null texts, appending the end id to each. Return the concatenated ids and document offsets."""
        data, doc_offsets = concat_bytes(documents)
        split_offsets = (
            _word_bounds(data, doc_offsets) if self._by_word else doc_offsets
        )
        words = split_bytes(data, split_offsets).dictionary_encode()
        id_bytes, word_offsets = concat_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        token_offsets = (
            word_offsets[np.searchsorted(split_offsets, doc_offsets)] // ID_BYTES
        )
        return np.insert(
            id_bytes.view("<u4"), token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(doc_offsets))

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Look up each word's token ids, tokenizing and caching any misses. A full cache evicts its newer half."""
        if self._known.nbytes > _CACHE_BYTES:
            self._known = self._known[: len(self._known) // 2]
        if self._known["word"].num_chunks > _CACHE_CHUNKS:
            self._known = self._known.combine_chunks()
        match_indices = pc.index_in(self._known["word"], distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_entries = self._entries(distinct_words.take(miss_indices))
        token_ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(match_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        self._known = pa.concat_tables([self._known, new_entries])
        return token_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _entries(self, words: pa.Array) -> pa.Table:
        token_ids = [
            array("I", self._ask(word.decode(errors="replace"))).tobytes()
            for word in words.to_numpy(False)
        ]
        return pa.table({"word": words, "ids": pa.array(token_ids, pa.binary())})

    def _ask(self, word: str) -> list[int]:
        """Tokenize a word, calling the model directly if it is only letters with an optional leading space.

        Such a word is a single pre-token whose normalized form is already known.
        """
        if self._by_word and self._plain_word.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._ask_whole(word)

    def _ask_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that never splits a word, to its normalized, pre-tokenized form."""

    def to_single_pretoken(text: str) -> str | None:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pretokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else []
        )
        return pretokens[0][0] if len(pretokens) == 1 else None

    letter_pretokens = {
        ord(letter): to_single_pretoken(f"a{letter}a") for letter in _LETTERS
    }
    return {ord(" "): (to_single_pretoken(" a") or "")[:-1]} | {
        code_point: text[1:-1] for code_point, text in letter_pretokens.items() if text
    }


def _word_bounds(data: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
    """Return ``doc_offsets`` plus the word boundaries at leading spaces or line feeds and at trailing punctuation."""
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[2:-1] < ord("@")) + 2
    chars = data[candidates]
    spaces = candidates[chars == ord(" ")]
    line_feeds = candidates[chars == ord("\n")]
    punctuation = candidates[_IS_MARK[chars]]
    is_boundary[punctuation] = _ENDS_LETTER[
        data[punctuation - 2], data[punctuation - 1]
    ]
    is_boundary[spaces] = _BEGINS_VISIBLE[data[spaces + 1]]
    line_feeds = line_feeds[_BEGINS_VISIBLE[data[line_feeds + 1]]]
    is_boundary[np.concatenate([line_feeds, line_feeds + 1, doc_offsets])] = True
    return np.flatnonzero(is_boundary)


def broadcast_encoder(
    spark: SparkSession, vocab_path: str, end_id: int
) -> Callable[[], Encoder]:
    """Read and broadcast the vocabulary file, and return a function that gets the current worker's encoder.

    Workers reuse their copy of a broadcast variable across tasks, so the encoder and its word cache are reused too.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(vocab_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], end_id
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def tokenize(docs: DataFrame, vocab_path: str, end_id: int) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row. The ids end with ``end_id``, the only token for a null text."""
    get_encoder = broadcast_encoder(docs.sparkSession, vocab_path, end_id)

    def encode_batches(batches: Slices) -> Iterator[Columns]:
        for batch in batches:
            token_ids, offsets = get_encoder().encode(batch["text"])
            yield [batch["doc_id"], split_bytes(token_ids, offsets * ID_BYTES)]

    return map_slices(texts(docs), encode_batches, "doc_id long, ids binary")
