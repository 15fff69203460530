"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 fingerprints at a time."""

import numpy as np

from reelhouse.llm.tasks import expand_ranges

_ALL_ONES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words."""
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        "<u8"
    )


def find_near_pairs(
    probes: np.ndarray,
    targets: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find (probe, target) indices ``(i, j)`` with ``starts[i] <= j < stops[i]`` within Hamming distance ``radius``.

    Bit plane ``b`` holds bit ``b`` of every target, so one word covers a block of 64 targets. Each (probe, block)
    pair tracks its 64 distances in bit-sliced counters, with one word per counter bit. A carry-save adder
    accumulates two planes at a time. The counters are initialized to overflow as soon as the distance exceeds
    the radius, and a block is pruned once all of its counters have overflowed.
    """
    planes = pack_bits(unpack_bits(np.pad(targets, (0, -len(targets) % 64))).T)
    probe_idx, block_idx = expand_ranges(starts >> 6, (stops + 63) >> 6)
    start_shift = np.clip(starts[probe_idx] - 64 * block_idx, 0, 63).astype(np.uint64)
    stop_shift = np.clip(64 * (block_idx + 1) - stops[probe_idx], 0, 63).astype(
        np.uint64
    )
    active_mask = (_ALL_ONES << start_shift) & (_ALL_ONES >> stop_shift)
    width = max(radius.bit_length(), 1)
    initial_count = 2**width - 1 - radius
    counters = [
        np.full(len(active_mask), _ALL_ONES if initial_count >> i & 1 else 0, np.uint64)
        for i in range(width)
    ]
    for first_plane in range(0, 64, _PLANES_BETWEEN_CHECKS):
        probe_bits = probes[probe_idx].astype(np.uint64)
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[bit][block_idx] ^ -(probe_bits >> np.uint64(bit) & np.uint64(1))
                for bit in (plane, plane + 1)
            )
            partial_sum = counters[0] ^ diff_a
            carry = (counters[0] & diff_a) | (partial_sum & diff_b)
            counters[0] = partial_sum ^ diff_b
            for i in range(1, width):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            active_mask &= ~carry
        candidates = np.flatnonzero(active_mask)
        probe_idx, block_idx, active_mask, *counters = (
            values[candidates]
            for values in (probe_idx, block_idx, active_mask, *counters)
        )
    match_idx, lane = np.nonzero(unpack_bits(active_mask))
    return probe_idx[match_idx], 64 * block_idx[match_idx] + lane
