"""Directly addressable codes (DACs): a compressed integer array that supports random access.

Based on Brisaboa, Ladra and Navarro, "DACs: bringing direct access to variable-length codes" (2013).
Values are assigned codes by descending frequency, and each code is split into chunks. Level ``k`` holds the
``k``-th chunk of every code that has one, plus a continuation bitmap. An element's rank (the number of set bits
before it) is its index in the next level; a directory of prefix counts answers rank queries in constant time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Bits per chunk at each level. Each width divides 8 evenly, and they sum to 32.
CHUNK_BITS = (8, 2, 2, 4, 8, 8)

_WORDS_PER_BLOCK = 8


class Level(NamedTuple):
    """One DAC level: packed ``chunks``, a continuation bitmap (``more``) and its per-block rank directory (``before``)."""

    chunks: np.ndarray
    more: np.ndarray
    before: np.ndarray

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the elements before each index that continue to the next level."""
        block, bit_offset = np.divmod(indices, 64 * _WORDS_PER_BLOCK)
        mask_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            mask_bits == 64,
            ~np.uint64(0),
            (np.uint64(1) << mask_bits % np.uint64(64)) - np.uint64(1),
        )
        words = self.more.reshape(-1, _WORDS_PER_BLOCK)[block]
        return self.before[block] + np.bitwise_count(words & masks).sum(
            axis=1, dtype=np.int64
        )


class AddressableCodes(NamedTuple):
    """An encoded array: distinct ``values`` by descending frequency and one :class:`Level` per :data:`CHUNK_BITS` entry."""

    values: np.ndarray
    levels: Sequence[Level]

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the elements at ``indices``. Each lookup reads only its own chunks and one block per bitmap."""
        codes = np.zeros(len(indices), np.int64)
        active = np.arange(len(indices))
        shift = 0
        for bits, level in zip(CHUNK_BITS, self.levels, strict=True):
            codes[active] |= (
                level.chunks[indices * bits >> 3] >> (indices * bits & 7)
                & (1 << bits) - 1
            ) << shift
            has_more = level.more.view(np.uint8)[indices >> 3] >> (indices & 7) & 1 == 1
            active = active[has_more]
            indices = level.rank(indices[has_more])
            shift = shift + bits
        return self.values[codes]

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the slice ``[start, stop)``. It is contiguous in every level, so two rank queries locate it."""
        return self.values[self._numbers(0, start, stop)]

    def _numbers(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self.levels[depth]
        bits = CHUNK_BITS[depth]
        codes = _unpack(level.chunks, bits, start, stop).astype(np.uint32)
        next_start, next_stop = level.rank(np.array([start, stop]))
        if next_stop > next_start:
            continuation_indices = np.flatnonzero(
                _unpack(level.more.view(np.uint8), 1, start, stop).view(bool)
            )
            codes[continuation_indices] |= (
                self._numbers(depth + 1, next_start, next_stop) << bits
            )
        return codes

    def sections(self) -> list[np.ndarray]:
        """Return the arrays to serialize. :func:`from_sections` restores the codes from their bytes."""
        return [self.values, *(array for level in self.levels for array in level)]


def encode(elements: np.ndarray) -> AddressableCodes:
    """Encode an array of unsigned 32-bit integers as directly addressable codes."""
    distinct, counts = np.unique(elements, return_counts=True)
    values = distinct[np.argsort(-counts, kind="stable")].astype("<u4")
    value_to_code = np.zeros(int(distinct.max(initial=0)) + 1, np.uint32)
    value_to_code[values] = np.arange(len(values))
    codes, levels = value_to_code[elements], []
    for bits in CHUNK_BITS:
        chunks = codes.astype(np.uint8) & (1 << bits) - 1
        high_bits = codes >> bits
        has_more = high_bits > 0
        block_bits = 64 * _WORDS_PER_BLOCK
        bitmap = np.packbits(
            np.pad(has_more, (0, block_bits - len(has_more) % block_bits)),
            bitorder="little",
        ).view("<u8")
        block_counts = (
            np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_BLOCK).sum(axis=1)
        )
        levels.append(
            Level(
                _pack(chunks, bits),
                bitmap,
                (np.cumsum(block_counts) - block_counts).astype("<u4"),
            )
        )
        codes = high_bits[has_more]
    return AddressableCodes(values, levels)


def from_sections(sections: Sequence[np.ndarray]) -> AddressableCodes:
    """Wrap serialized byte arrays as codes without copying or decoding them."""
    level_sections = zip(sections[1::3], sections[2::3], sections[3::3], strict=True)
    levels = [
        Level(chunks, bitmap.view("<u8"), ranks.view("<u4"))
        for chunks, bitmap, ranks in level_sections
    ]
    return AddressableCodes(sections[0].view("<u4"), levels)


def _pack(chunks: np.ndarray, bits: int) -> np.ndarray:
    chunks_per_byte = 8 // bits
    padded = np.pad(chunks, (0, -len(chunks) % chunks_per_byte))
    return np.bitwise_or.reduce(
        [
            padded[slot::chunks_per_byte] << slot * bits
            for slot in range(chunks_per_byte)
        ]
    )


def _unpack(packed: np.ndarray, bits: int, start: int, stop: int) -> np.ndarray:
    chunks_per_byte = 8 // bits
    byte_slice = packed[start // chunks_per_byte : -(-stop // chunks_per_byte)]
    chunks = np.stack(
        [
            byte_slice >> slot * bits & (1 << bits) - 1
            for slot in range(chunks_per_byte)
        ],
        axis=1,
    )
    return chunks.ravel()[start % chunks_per_byte :][: stop - start]
