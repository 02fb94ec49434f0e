"""Bit-sliced Hamming distance computation, comparing one fingerprint with 64 others at once.

Fingerprints are stored as bit planes: a *block* of 64 has one machine word per bit position, in which
each fingerprint occupies one *lane*. Distance counters use the same layout, one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from debutcast.llm.batches import concat_ranges, slice_by_size

LANES = BITS = 64
ALL_LANES = np.uint64(2**LANES - 1)

# Number of planes accumulated between block pruning checks. Must be a power of two.
PLANES_PER_STEP = 8

# Number of fingerprint-to-block comparisons processed per batch.
COMPARISONS_PER_BATCH = 1 << 13


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into one word per bit position and block, zero-padding the last block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.ascontiguousarray(
        np.packbits(_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all index pairs ``i < j < stops[i]`` with Hamming distance at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    first_block = (indices + 1) // LANES
    block_counts = np.where(
        indices + 1 < stops, (stops - 1) // LANES - first_block + 1, 0
    )
    for batch in slice_by_size(block_counts, COMPARISONS_PER_BATCH):
        query_ids = np.repeat(indices[batch], block_counts[batch])
        block_ids = concat_ranges(first_block[batch], block_counts[batch])
        candidate_lanes = _lane_mask_from(
            query_ids + 1 - block_ids * LANES
        ) & ~_lane_mask_from(stops[query_ids] - block_ids * LANES)
        matches, lane_masks = _filter_lanes_within_radius(
            planes, fingerprints[query_ids], block_ids, candidate_lanes, radius
        )
        match_idx, lane_idx = np.nonzero(_bits(lane_masks))
        yield query_ids[matches[match_idx]], block_ids[
            matches[match_idx]
        ] * LANES + lane_idx


def _filter_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    block_ids: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of comparisons with an active lane within ``radius``, and masks of the matching lanes."""
    counter_bits = max(radius.bit_length(), PLANES_PER_STEP.bit_length() - 1)
    # Bias the counters so they overflow as soon as the distance exceeds the radius.
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(block_ids), ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(counter_bits)
    ]
    candidates = np.arange(len(block_ids))
    for first_plane in range(0, BITS, PLANES_PER_STEP):
        carries = [
            planes[bit].take(block_ids)
            ^ (queries >> np.uint64(bit) & np.uint64(1)) * ALL_LANES
            for bit in range(first_plane, first_plane + PLANES_PER_STEP)
        ]
        for digit in range(counter_bits):
            counters[digit], carries = _carry_save_add(counters[digit], carries)
        active_lanes = active_lanes & ~carries[0]
        active_idx = np.flatnonzero(active_lanes)
        candidates, queries, block_ids, active_lanes, *counters = (
            values[active_idx]
            for values in (candidates, queries, block_ids, active_lanes, *counters)
        )
        if not len(active_idx):
            break
    return candidates, active_lanes


def _carry_save_add(
    digit: np.ndarray, addends: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add words pairwise to one binary digit of the counters. Return the sum and the carries for the next digit."""
    if len(addends) == 1:
        return digit ^ addends[0], [digit & addends[0]]
    carries = []
    for left, right in zip(addends[::2], addends[1::2]):
        partial_sum = left ^ right
        carries.append(left & right | digit & partial_sum)
        digit = digit ^ partial_sum
    return digit, carries


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    return np.where(
        start_lane < LANES,
        ALL_LANES << np.clip(start_lane, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
