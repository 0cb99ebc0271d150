"""NumPy helpers for processing Arrow batches inside tasks.

Nested lists use Arrow's flat layout: one array of values, plus ``offsets`` marking the start of each list and the
end of the last one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROW_BITS = 12
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes (zero-copy) and offsets of a string array, which must not contain nulls."""
    large_texts = texts.cast(pa.large_string())
    _, offsets, data = large_texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_texts.offset : large_texts.offset + len(large_texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of whole texts, sized to bound memory use. A text over ``max_bytes`` gets its own slice."""
    _, offsets = utf8_buffers(texts)
    start = 0
    while start < len(texts):
        max_rows = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right"))
            - 1
            - start
        )
        n_rows = min(max(max_rows, 1), 1 << SLICE_ROW_BITS)
        yield texts.slice(start, n_rows)
        start += n_rows


def lowercase_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the lowercased texts, appending a space to each so no word spans two texts."""
    return utf8_buffers(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """True for all bytes except ASCII whitespace."""
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def letter_mask(data: np.ndarray) -> np.ndarray:
    """True for bytes of lowercase ASCII letters and of non-ASCII characters outside punctuation and symbol blocks."""
    mask = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    lead_indices = np.flatnonzero(data >= 0xC2)
    prefixes = data[lead_indices].astype(np.int32) << 8 | data[lead_indices + 1]
    # Two-byte prefix range and UTF-8 length of: Latin-1 symbols, general punctuation to arrows, CJK punctuation, emoji.
    for low, high, length in (
        (0xC280, 0xC2BF, 2),
        (0xE280, 0xE2AF, 3),
        (0xE380, 0xE380, 3),
        (0xF09F, 0xF09F, 4),
    ):
        mask[
            lead_indices[(prefixes >= low) & (prefixes <= high), None]
            + np.arange(length)
        ] = False
    return mask


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each run of bytes selected by ``word_mask``, and per-text offsets into the hashes."""
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)
        return splitmix64(
            (uint64_windows[positions] << unused_bits)
            + remaining.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_indices] - 1) // 8
    word_idx = np.repeat(long_word_indices, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return hashes, np.searchsorted(starts, offsets)


def count_hashes(
    hashes: np.ndarray, offsets: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket a slice's hashes by their top ``bits`` and return the distinct buckets, counts and offsets per text."""
    keys, counts = np.unique(
        offsets_to_parent_indices(offsets).astype(np.uint64) << bits
        | hashes >> (64 - bits),
        return_counts=True,
    )
    return (
        keys & ((1 << bits) - 1),
        counts,
        np.searchsorted((keys >> bits).astype(np.int64), np.arange(len(offsets))),
    )


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to the minimum node of its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = roots != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[roots[non_root_mask]]
