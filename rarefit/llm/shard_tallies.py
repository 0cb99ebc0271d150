"""Aggregate counts across the shards of a host, so that each shard can work with host-wide totals.

Each shard partitions its keys and counts into buckets, whose number scales with host size, and receives the other
shards' totals for those keys. Keys are shuffled as one binary row per shard and bucket; replies omit the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rarefit.llm.arrays import lengths_to_offsets

MESSAGE_SCHEMA = "host string, shard bigint, bucket bigint, keys binary, amounts binary"
SHARDS_PER_BUCKET = 4

# Reserved bucket for votes. Its replies flag the key with the highest total.
_VOTE_BUCKET = -1


class Tally:
    """One shard's distinct ``keys`` with their ``counts``, and its ``votes`` for optional ``candidates``.

    Replies are matched by position, so key order must be deterministic given the shard's content.
    """

    def __init__(
        self,
        shard: pa.Table,
        keys: np.ndarray,
        counts: np.ndarray,
        candidates: Sequence = (),
        votes: Sequence = (),
    ):
        self._shard = shard
        self._shards = shard["shards"][0].as_py()
        self._count = len(keys)
        self._keys = np.append(keys, np.array(candidates, keys.dtype))
        self._amounts = np.append(counts, np.array(votes, counts.dtype))
        buckets = (keys % np.uint64(-(-self._shards // SHARDS_PER_BUCKET))).astype(
            np.int64
        )
        self._buckets = np.append(buckets, np.full(len(votes), _VOTE_BUCKET)).astype(
            np.min_scalar_type(-self._shards)
        )
        self._order = np.argsort(self._buckets, kind="stable")

    def notes(self) -> pa.Table:
        """Build the outgoing messages, one row per bucket. The result is empty if the host has only one shard."""
        order = self._order if self._shards > 1 else self._order[:0]
        buckets, sizes = np.unique(self._buckets[order], return_counts=True)
        sender = self._shard.select(["host", "shard"]).take(
            np.zeros(len(buckets), np.int64)
        )
        columns = [
            buckets.astype(np.int64),
            _to_binary_array(self._keys[order], sizes),
            _to_binary_array(self._amounts[order], sizes),
        ]
        return pa.table(
            [*sender.columns, *columns], ["host", "shard", "bucket", "keys", "amounts"]
        )

    def read(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's total in the host's other shards, and whether each candidate won the host-wide vote."""
        results = np.zeros(len(self._keys), np.int64)
        if self._shards > 1:
            results[self._order] = _from_binary_array(
                replies.sort_by("bucket")["amounts"], self._amounts.dtype
            )
        else:
            results[self._count :] = _compute_reply(
                _VOTE_BUCKET, self._keys[self._count :], self._amounts[self._count :]
            )
        return results[: self._count], results[self._count :] > 0


def replies_to(messages: DataFrame) -> DataFrame:
    """Return one reply per shard message. Sums saturate at the maximum value of their dtype."""

    def build_bucket_replies(bucket: pa.Table) -> pa.Table:
        keys = _from_binary_array(bucket["keys"], np.uint64)
        sizes = [blob.as_buffer().size // 8 for blob in bucket["keys"]]
        count_bytes = _from_binary_array(bucket["amounts"], np.uint8)
        results = _compute_reply(
            bucket["bucket"][0].as_py(),
            keys,
            count_bytes.view(f"u{len(count_bytes) // len(keys)}"),
        )
        return bucket.select(["host", "shard", "bucket"]).append_column(
            "amounts", _to_binary_array(results, np.array(sizes))
        )

    schema = "host string, shard bigint, bucket bigint, amounts binary"
    return messages.groupBy("host", "bucket").applyInArrow(build_bucket_replies, schema)


def _compute_reply(bucket: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, counts, 1)
    results = (
        key_indices == totals.argmax()
        if bucket == _VOTE_BUCKET
        else totals[key_indices] - counts
    )
    return np.minimum(results, float(np.iinfo(counts.dtype).max)).astype(counts.dtype)


def _to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = (lengths_to_offsets(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _from_binary_array(blobs: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)
