"""Find the keys in a shard that may also occur in other shards of the same host, using under two bytes per key.

This is a distributed single-shot Bloom filter (Sanders, Schlag and Müller, 2013). Keys are hashed to cells, whose
number scales with host size, and each shard sends only its occupied cells. Equal keys map to the same cell, so there
are no false negatives. Hash collisions cause a few false positives, which an exact count of the candidates must remove.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SKETCH_SCHEMA = "host string, shard bigint, bucket bigint, cells binary"
CELLS_PER_BUCKET = 1 << 25

_HEADER = "<IB"


class Sketch:
    """Bloom filter over one shard's ``keys`` (duplicates allowed), sized per host by the ``cells`` column."""

    def __init__(self, shard: pa.Table, keys: np.ndarray):
        self._shard = shard
        self._cells = (keys % np.uint64(shard["cells"][0].as_py())).astype(np.int64)

    def notes(self) -> pa.Table:
        """Build the outgoing messages: one row per bucket in which this shard occupies a cell."""
        cells = np.sort(self._cells)
        buckets, cell_offsets = np.divmod(
            cells[np.diff(cells, prepend=-1) > 0], CELLS_PER_BUCKET
        )
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        sender = self._shard.select(["host", "shard"]).take(
            np.zeros(len(starts), np.int64)
        )
        packed = pa.array(
            [_encode_elias_fano(chunk) for chunk in np.split(cell_offsets, starts)[1:]],
            pa.binary(),
        )
        return pa.table(
            [*sender.columns, buckets[starts], packed],
            ["host", "shard", "bucket", "cells"],
        )

    def read(self, replies: pa.Table) -> np.ndarray:
        """Return a mask of the keys whose cell is also occupied by another shard."""
        cells, cell_indices = np.unique(self._cells, return_inverse=True)
        sizes = np.unique(cells // CELLS_PER_BUCKET, return_counts=True)[1]
        bitmaps = zip(
            replies.sort_by("bucket")["amounts"].to_pylist(), sizes, strict=True
        )
        shared = (
            np.unpackbits(np.frombuffer(bits, np.uint8), count=size).view(bool)
            for bits, size in bitmaps
        )
        return np.concatenate([np.zeros(0, bool), *shared])[cell_indices]


def shared_cells(messages: DataFrame) -> DataFrame:
    """Return one reply per shard message, with a bitmap marking which of its cells occur in another message."""

    def build_bucket_replies(bucket: pa.Table) -> pa.Table:
        cells_by_shard = [
            _decode_elias_fano(packed) for packed in bucket["cells"].to_pylist()
        ]
        shard_counts = np.zeros(
            max(cells[-1] for cells in cells_by_shard) + 1, np.uint8
        )
        for cells in cells_by_shard:
            shard_counts[cells] = np.minimum(shard_counts[cells], 1) + 1
        shared = pa.array(
            [np.packbits(shard_counts[cells] > 1).tobytes() for cells in cells_by_shard]
        )
        return bucket.select(["host", "shard", "bucket"]).append_column(
            "amounts", shared
        )

    schema = "host string, shard bigint, bucket bigint, amounts binary"
    return messages.groupBy("host", "bucket").applyInArrow(build_bucket_replies, schema)


def _encode_elias_fano(cells: np.ndarray) -> bytes:
    """Elias-Fano encode ascending integers, storing the low bits verbatim and the high bits as unary deltas."""
    count = len(cells)
    low_bits = (int(cells[-1]) // len(cells) // 2).bit_length()
    low = np.unpackbits(
        cells.astype("<u4").view(np.uint8).reshape(count, 4),
        axis=1,
        count=low_bits,
        bitorder="little",
    )
    high = np.zeros((cells[-1] >> low_bits) + count, np.uint8)
    high[(cells >> low_bits) + np.arange(count)] = 1
    return (
        struct.pack(_HEADER, count, low_bits)
        + np.packbits(np.append(low, high)).tobytes()
    )


def _decode_elias_fano(packed: bytes) -> np.ndarray:
    count, low_bits = struct.unpack_from(_HEADER, packed)
    bits = np.unpackbits(
        np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER))
    )
    low, high = np.split(bits, [count * low_bits])
    remainders = low.reshape(count, low_bits) @ (
        1 << np.arange(low_bits, dtype=np.int32)
    )
    return (np.flatnonzero(high.view(bool)) - np.arange(count)) << low_bits | remainders
