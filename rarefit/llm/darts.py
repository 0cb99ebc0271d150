"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each element's weight axis starts at 0 and is split into regions that double in width. Darts arrive in each region
according to a Poisson process seeded only by the element's hash. A dart hits a weighted set if its position is below
the element's weight. Each hit is assigned to one signature coordinate, which keeps the earliest dart. The probability
that two sets agree in a coordinate then equals their weighted Jaccard similarity, and a signature of k coordinates
costs about one dart per element plus k log k, rather than k hashes per element.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rarefit.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_ROW_BITS,
    count_hashes,
    lowercase_buffers,
    lengths_to_offsets,
    non_whitespace_mask,
    offsets_to_parent_indices,
    concat_ranges,
    splitmix64,
    word_hashes,
)

DART_BATCH_SIZE = 1 << 13
MAX_DARTS_PER_ROUND = 256
NO_DART = np.iinfo(np.uint64).max
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class WeightedSets:
    """Sets of hashed elements with positive weights; ``offsets`` holds the start index of each set."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def masses(self) -> np.ndarray:
        return np.bincount(
            offsets_to_parent_indices(self.offsets), self.weights, len(self.offsets) - 1
        )

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint of each set as two 64-bit hashes."""
        hashes = splitmix64(
            splitmix64(self.elements) + self.weights.astype(np.float64).view(np.uint64)
        )
        prefix_sums = np.zeros((len(hashes) + 1, 2), np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(hashes), np.cumsum(
            splitmix64(hashes + GOLDEN_GAMMA)
        )
        return np.diff(prefix_sums[self.offsets], axis=0)


def shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Return the shingles of ``width`` lower-case words for each text in a slice, weighted by frequency in that text.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    data, byte_offsets = lowercase_buffers(texts)
    hashes, word_offsets = word_hashes(data, byte_offsets, non_whitespace_mask(data))
    word_counts = np.diff(word_offsets)
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashes
    rolling_hashes = padded[: starts[-1]].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : starts[-1] + shift]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_hashes = splitmix64(
        rolling_hashes[concat_ranges(starts[:-1], shingle_counts)]
    )
    return WeightedSets(
        *count_hashes(
            shingle_hashes, lengths_to_offsets(shingle_counts), 64 - SLICE_ROW_BITS
        )
    )


def minhash_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return one signature row per set, holding the ID of the earliest dart in each of ``size`` coordinates."""
    total_weights = sets.masses
    set_indices = offsets_to_parent_indices(sets.offsets)
    earliest = np.full((len(total_weights), size), NO_DART)
    expected_darts = size * (np.log(size) + 2)
    is_incomplete = total_weights > 0
    while is_incomplete.any():
        pending = np.flatnonzero(is_incomplete[set_indices])
        max_times = expected_darts / total_weights[set_indices[pending]]
        _update_earliest_darts(
            sets.elements[pending],
            sets.weights[pending],
            set_indices[pending],
            max_times,
            earliest,
        )
        is_incomplete &= (earliest == NO_DART).any(axis=1)
        expected_darts *= 2
    return earliest & LOW_32_BITS_MASK


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive coordinates. Equal values in different bands produce different keys."""
    position_salts = np.arange(1, signatures.shape[1] + 1, dtype=np.uint64) << 32
    return (
        splitmix64(signatures | position_salts)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
    )


def _update_earliest_darts(
    elements: np.ndarray,
    weights: np.ndarray,
    set_indices: np.ndarray,
    max_times: np.ndarray,
    earliest: np.ndarray,
) -> None:
    """Update ``earliest`` in place with the darts that hit before ``max_times``, packed as (time, ID) in 64 bits."""
    region_counts = np.ceil(np.log2(weights + 1.0)).astype(np.int64)
    element_idx = np.repeat(np.arange(len(elements)), region_counts)
    level = concat_ranges(0, region_counts)
    state = splitmix64(elements[element_idx] + level.astype(np.uint64) * GOLDEN_GAMMA)
    width = np.exp2(level)
    time = np.zeros(len(element_idx))
    while len(element_idx):
        # A short text has few regions that each need many darts, so generate the darts in batches.
        darts_per_region = min(
            MAX_DARTS_PER_ROUND, max(1, DART_BATCH_SIZE // len(element_idx))
        )
        states = (
            state
            + np.arange(1, darts_per_region + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        dart_hashes = splitmix64(states)
        intervals = np.log(((dart_hashes >> 11).view(np.int64) + 1) * 2.0**-53) / -width
        intervals[0] += time
        times = np.cumsum(intervals, axis=0) if darts_per_region > 1 else intervals
        within_limit = times < max_times[element_idx]

        valid = np.flatnonzero(within_limit)
        dart = dart_hashes.ravel()[valid]
        region = valid % len(element_idx)
        position_hash = splitmix64(dart)
        span = width[region]
        source_idx = element_idx[region]
        is_hit = (
            span
            - 1
            + span * ((position_hash & LOW_32_BITS_MASK).view(np.int64) * 2.0**-32)
            < weights[source_idx]
        )
        coordinate = ((position_hash >> 32) * earliest.shape[1] >> 32).view(np.int64)
        # Positive floats sort in the same order as their bit patterns.
        key = (
            times.ravel()[valid].astype(np.float32).view(np.uint32).astype(np.uint64)
            << 32
            | dart & LOW_32_BITS_MASK
        )
        key[~is_hit] = NO_DART
        np.minimum.at(
            earliest.reshape(-1),
            set_indices[source_idx] * earliest.shape[1] + coordinate,
            key,
        )

        active = np.flatnonzero(within_limit[-1])
        element_idx = element_idx[active]
        state = states[-1, active]
        width = width[active]
        time = times[-1, active]
