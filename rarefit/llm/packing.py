"""Best-fit packing of documents into training sequences (Ding et al., 2024), improved by bin completion.

``tokenize_into_pieces`` splits only documents that exceed the sequence length. ``pack_pieces`` assigns pieces by
length alone, which avoids shuffling the token ids. ``assemble_sequences`` then concatenates each sequence's ids.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.llm import bin_completion
from rarefit.llm.arrays import lengths_to_offsets, concat_ranges, iter_text_slices
from rarefit.llm.frames import limit_arrow_batch_size, text_or_empty, with_offsets
from rarefit.llm.tokens import Encoder, Vocabulary
from rarefit.operators.joins import hint_sort_merge
from rarefit.sources.folders import checkpoint

ENCODED_BYTES = 5 << 19
PIECE_KEY = ("doc_id", "piece", "length", "ids_crc32")


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each row's ``text``, append ``eos_id`` and split it into pieces of at most ``capacity`` tokens.

    Longer documents are split so that all pieces but the first are full. The columns are ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (unsigned 32-bit, little-endian).
    Null or empty text yields only ``eos_id``. Every row yields its own pieces, even if its id is null or duplicated;
    other columns are ignored.
    """
    vocabulary = Vocabulary.load(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"], ENCODED_BYTES):
                ids, offsets = encoder.encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )
                row_offset += len(texts)

    rows = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return limit_arrow_batch_size(rows).mapInArrow(encode, schema)


def replace_ids_with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, keeping only what is needed to pack the pieces and join their ids back."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack_pieces(
    pieces: DataFrame, capacity: int, batch_size: int = 8192, steps_per_piece: int = 100
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece, aiming to minimise the number of sequences.

    Expects the output of ``replace_ids_with_checksum``. Pieces are sorted by length and distributed round-robin into
    batches of at most ``batch_size``, so each batch has the corpus's length distribution and packing batches
    independently loses little. Each batch may search ``steps_per_piece`` steps per piece to improve on best fit;
    every piece is assigned regardless of the outcome. Length ties are broken by id and piece index, so the result
    does not depend on row order or partitioning. Empty input yields no rows.
    """
    metadata = checkpoint(
        pieces.select("doc_id", "piece", "start", "length", "ids_crc32")
    )
    num_batches = max(1, -(-metadata.count() // batch_size))
    ranked = with_offsets(
        metadata, ["length", "doc_id", "piece", "start", "ids_crc32"], F.lit(1), "rank"
    )

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("rank")
        sequences, offsets = _assign_positions(
            batch["length"].to_pylist(), capacity, steps_per_piece * batch_size
        )
        sequence_ids = sequences * num_batches + batch["batch"].to_numpy()
        packed = batch.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )
        return packed.drop_columns(["rank", "batch"])

    schema = (
        f"{metadata.schema.toNullable().toDDL()}, sequence_id bigint, offset bigint"
    )
    return (
        ranked.withColumn("batch", F.col("rank") % num_batches)
        .groupBy("batch")
        .applyInArrow(pack_batch, schema)
    )


def assemble_sequences(pieces: DataFrame, layout: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its ``ids``, and its pieces' ``doc_ids`` and ``lengths``."""
    join_key = F.struct(*PIECE_KEY).alias("key")
    piece_tokens = (
        pieces.withColumn("ids_crc32", F.crc32("ids"))
        .select(join_key, "ids")
        .distinct()
    )
    joined = layout.select(join_key, "sequence_id", "offset").join(
        hint_sort_merge(piece_tokens), "key"
    )
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "key.doc_id", "key.length", "ids"))
    )
    return (
        joined.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.reduce(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    piece_tokens = pa.Array.from_buffers(
        pa.large_binary(), len(doc_indices), buffers
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        ends - starts,
        piece_tokens,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _assign_positions(lengths: list[int], capacity: int, max_steps: int) -> np.ndarray:
    """Return each piece's sequence index within the batch and its offset within that sequence."""
    if max(lengths) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} ids does not fit a sequence of {capacity}"
        )
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    positions = np.zeros((2, len(lengths)), np.int64)
    for sequence, piece_lengths in enumerate(
        bin_completion.pack(lengths, capacity, max_steps)
    ):
        offset = 0
        for length in piece_lengths:
            positions[:, rows_by_length[length].pop()] = sequence, offset
            offset += length
    return positions
