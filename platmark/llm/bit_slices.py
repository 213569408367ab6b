"""Bit-sliced Hamming distance computation over 64 fingerprints at a time.

Fingerprints are transposed into bit planes: plane ``b`` of a block is one machine word holding bit
``b`` of each of the block's 64 fingerprints. Distances from a query to the block are accumulated by
carry-save adders in bit-sliced counters, one word per binary digit. The counters are initialized
to overflow as soon as the radius is exceeded, and a block is pruned once all its lanes overflow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from platmark.llm.ragged import lengths_to_offsets, concat_ranges, iter_row_slices

LANES = 64

_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_LOW_LANE_MASKS = np.array([2**lanes - 1 for lanes in range(LANES + 1)], np.uint64)
_PLANES_PER_TEST = 8
_COMPARISON_BATCH_SIZE = 2**15


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    ``planes[b, k]`` holds bit ``b`` of fingerprints ``64 k`` to ``64 k + 63``, lowest first.
    """
    padded = np.zeros(-(-len(fingerprints) // LANES) * LANES, "<u8")
    padded[: len(fingerprints)] = fingerprints
    bits = _unpack_bits(padded).reshape(-1, LANES, 64).transpose(2, 0, 1)
    return np.ascontiguousarray(np.packbits(bits, axis=2, bitorder="little")).view(
        "<u8"
    )[:, :, 0]


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs ``i < j < stops[i]`` within Hamming distance ``radius``, in bounded batches."""
    planes = to_bit_planes(fingerprints)
    query_indices = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    first_blocks = (query_indices + 1) // LANES
    block_counts = (stops[query_indices] - 1) // LANES - first_blocks + 1
    for batch in iter_row_slices(
        lengths_to_offsets(block_counts), _COMPARISON_BATCH_SIZE
    ):
        rows = np.repeat(query_indices[batch], block_counts[batch])
        blocks = np.repeat(first_blocks[batch], block_counts[batch]) + concat_ranges(
            block_counts[batch]
        )
        before_start, before_stop = (
            _LOW_LANE_MASKS[np.clip(end - blocks * LANES, 0, LANES)]
            for end in (rows + 1, stops[rows])
        )
        matches, lane_masks = _match_within_radius(
            planes, fingerprints[rows], blocks, before_start | ~before_stop, radius
        )
        match_indices, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield rows[matches[match_indices]], blocks[
            matches[match_indices]
        ] * LANES + lanes


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    excluded: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block; return matching query indices and their lane masks."""
    num_digits = max(radius.bit_length(), 1)
    initial_count = 2**num_digits - 1 - radius
    counters = np.zeros((num_digits, len(queries)), np.uint64)
    counters[[digit for digit in range(num_digits) if initial_count >> digit & 1]] = (
        _ALL_LANES_MASK
    )
    candidates = np.arange(len(queries))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(queries >> bit & 1) for bit in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for counter in counters[1:]:
            counter[:], carry = counter ^ carry, counter & carry
        excluded = excluded | carry
        if (plane + 2) % _PLANES_PER_TEST == 0:
            active = np.flatnonzero(excluded != _ALL_LANES_MASK)
            candidates, queries, blocks = (
                candidates[active],
                queries[active],
                blocks[active],
            )
            counters = counters[:, active]
            excluded = excluded[active]
            if not len(active):
                break
    return candidates, ~excluded


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    byte_view = words.astype("<u8", copy=False).view(np.uint8)
    return np.unpackbits(byte_view, bitorder="little").reshape(-1, 64)
