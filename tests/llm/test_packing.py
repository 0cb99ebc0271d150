import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rarefit.llm import bin_completion, queries, tokens
from rarefit.llm.packing import (
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
    replace_ids_with_checksum,
)
from rarefit.llm.tokens import Encoder, Vocabulary
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Synthetic fragments that exercise word-boundary edge cases in pre-tokenization.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "中",
    "7",
    "!",
    "\0",
]


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both_encoders(name: str = queries.TOKENIZER_FILE) -> tuple[Encoder, Tokenizer]:
    return Encoder(Vocabulary.load(tokenizer_path(name))), Tokenizer.from_file(
        tokenizer_path(name)
    )


def reference_token_ids(text: str | None) -> list[int]:
    return [*both_encoders()[1].encode(text or "", add_special_tokens=False).ids, 2]


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count by dynamic programming, minimizing (bin count, last bin's load) per subset."""
    best = [(1, 0)]
    for mask in range(1, 1 << len(sizes)):
        previous = [
            (*best[mask ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if mask >> item & 1
        ]
        candidates = (
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for bins, load, size in previous
        )
        best.append(min(candidates))
    return best[-1][0]


def assert_contiguous_layout(layout: pd.DataFrame, capacity: int) -> None:
    ordered = layout.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ordered.offset == ends - ordered.length).all() and ends.max() <= capacity


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=14).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder, reference = both_encoders(name)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_token_ids_are_correct_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_BYTES", 1000)
    for text in (generate_text(n, 60) for n in range(9)):
        assert [
            *both_encoders()[0].encode(pa.array([text]))[0],
            2,
        ] == reference_token_ids(text)


def test_bin_completion_is_optimal_on_small_problems_and_often_beats_best_fit():
    rng, improved_count = random.Random(0), 0
    for _ in range(500):
        capacity = rng.choice([10, 31, 100])
        low, high = rng.choice([(1, capacity), (capacity // 6, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(6, 10))]
        bins = bin_completion.pack(sizes, capacity, 10**6)
        assert (
            sorted(size for items in bins for size in items) == sorted(sizes)
            and max(map(sum, bins)) <= capacity
        )
        assert (
            bin_completion.bin_count_lower_bound(sizes, capacity)
            <= len(bins)
            == optimal_bin_count(sizes, capacity)
        )
        improved_count += len(bins) < len(bin_completion.best_fit(sizes, capacity))
    assert improved_count > 10


@pytest.mark.parametrize("steps", [0, 1, 50, 700, 5000, 100_000])
def test_packs_every_item_when_step_budget_is_exhausted(steps):
    sizes = random.Random(steps).choices(range(200, 480), k=400)
    bins = bin_completion.pack(sizes, 1024, steps)
    assert (
        sorted(size for items in bins for size in items) == sorted(sizes)
        and max(map(sum, bins)) <= 1024
    )
    assert len(bins) <= len(bin_completion.best_fit(sizes, 1024)) - 3 * (
        steps == 100_000
    )


def test_sample_pieces_match_tokenizer_and_pack_near_optimally(spark, medium_dir):
    layout = queries.packed_sequences(spark, medium_dir).toPandas()
    assert_contiguous_layout(layout, 1024)
    lengths = list(layout.length)
    sequence_count = layout.sequence_id.nunique()
    assert sequence_count <= len(bin_completion.best_fit(lengths, 1024))
    assert sequence_count <= bin_completion.bin_count_lower_bound(lengths, 1024) + 2
    texts = pd.read_parquet(f"{medium_dir}/documents.parquet").set_index("doc_id").text
    assert set(layout.doc_id) == set(texts.index)
    for doc_id, pieces in layout.sort_values("piece").groupby("doc_id"):
        ids = np.array(reference_token_ids(texts[doc_id]), "<u4")
        assert (
            list(pieces.piece) == list(range(len(pieces)))
            and (pieces.length[1:] == 1024).all()
        )
        assert list(pieces.start) == list(
            pieces.length.cumsum() - pieces.length
        ) and pieces.length.sum() == len(ids)
        checksums = [
            zlib.crc32(ids[start : start + size])
            for start, size in zip(pieces.start, pieces.length)
        ]
        assert list(pieces.ids_crc32) == checksums


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "a" + " a" * 62),
        (3, "a" + " a" * 63),
        (4, generate_text(4, 30_000)),
        (None, "no id"),
    ]
    rows += [(5, "five equal rows")] * 5 + [
        (n, generate_text(n, n % 19)) for n in range(6, 120)
    ]
    docs_df = spark.createDataFrame(
        [(*row, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    docs_df = with_conflicting_columns(docs_df, "length", "ids", "piece")
    pieces_df = tokenize_into_pieces(docs_df, tokenizer_path(), 64, 2)
    layout_df = pack_pieces(replace_ids_with_checksum(pieces_df), 64, batch_size=300)
    assert_contiguous_layout(layout_df.toPandas(), 64)
    assert_same_rows(
        pack_pieces(
            replace_ids_with_checksum(pieces_df).repartition(5), 64, batch_size=300
        ),
        layout_df,
    )

    unpacked = Counter()
    for sequence in assemble_sequences(pieces_df, layout_df).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        unpacked.update(
            (doc_id, tuple(part.tolist()))
            for doc_id, part in zip(sequence.doc_ids, parts, strict=True)
        )
    encoded = [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    expected = [
        (doc_id, tuple(ids[max(end - 64, 0) : end]))
        for doc_id, ids in encoded
        for end in range(len(ids), 0, -64)
    ]
    assert unpacked == Counter(expected)


def test_accepts_empty_table_and_rejects_oversized_piece(spark):
    assert queries.standard_layout(documents(spark, [])).count() == 0
    pieces_df = replace_ids_with_checksum(
        tokenize_into_pieces(
            documents(spark, [generate_text(0, 50)]), tokenizer_path(), 64, 2
        )
    )
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(pieces_df, 8).collect()
