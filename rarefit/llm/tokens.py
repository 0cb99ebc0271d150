"""Tokenize full texts with a ``tokenizers`` file, caching token IDs so each distinct word is encoded once per task."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rarefit.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    utf8_buffers,
)

WORDS_PER_CALL = 256
MAX_KNOWN_BYTES = 8 << 20
# UTF-8 lead bytes of all non-ASCII whitespace characters.
SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition that is serialized with each task, so executors do not need the tokenizer file.

    A plain byte-level BPE never merges a word's leading space with the preceding text, so texts can be split there.
    ``token_bytes`` recovers the boundaries of words that are encoded together. Other tokenizers encode whole texts.
    """

    definition: str
    token_bytes: np.ndarray | None
    starts_word: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        config = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        starts_word = np.arange(256) > ord(" ")
        starts_word[
            [*SPACE_LEAD_BYTES, *(content[0] for content in added_tokens.values())]
        ] = False
        token_bytes = None
        if _is_plain_byte_level(config):
            lengths = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            lengths |= {
                token_id: len(content) for token_id, content in added_tokens.items()
            }
            token_bytes = np.zeros(max(lengths) + 1, np.int32)
            token_bytes[list(lengths)] = list(lengths.values())
        return cls(json.dumps(config), token_bytes, starts_word)


class Encoder:
    """Per-task tokenizer that caches token IDs by word and clears the cache when it is full."""

    def __init__(self, vocabulary: Vocabulary):
        # Disable parallelism: a task has one core, and the library's threads would keep their caches after it ends.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets, without adding special tokens."""
        if self._vocabulary.token_bytes is None:
            return self._encode_each(texts)
        data, offsets = utf8_buffers(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[spaces] = self._vocabulary.starts_word[data[spaces + 1]]
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits.astype(np.int32)), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        cache_indices = self._numbers_of(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(splits, offsets)],
        )

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.string()),
            np.zeros(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any that are missing."""
        if self._words.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(words, self._words).fill_null(-1).to_numpy().astype(np.int64)
        )
        data, offsets = utf8_buffers(words)
        sizes = np.diff(offsets)
        batched = (cache_indices < 0) & (sizes > 1) & (data[offsets[:-1]] == ord(" "))
        batched[batched] = self._vocabulary.starts_word[data[offsets[:-1][batched] + 1]]
        unbatched = (cache_indices < 0) & ~batched

        # Words that start at a split point keep their token IDs when concatenated, which saves most tokenizer calls.
        batch_bounds = np.append(
            np.arange(0, batched.sum(), WORDS_PER_CALL), batched.sum()
        )
        batched_ids, _ = self._encode_each(
            pc.binary_join(list_array(words.filter(batched), batch_bounds), "")
        )
        batched_offsets = np.searchsorted(
            lengths_to_offsets(self._vocabulary.token_bytes[batched_ids]),
            lengths_to_offsets(sizes[batched]),
        )
        for mask, ids, id_offsets in (
            (batched, batched_ids, batched_offsets),
            (unbatched, *self._encode_each(words.filter(unbatched))),
        ):
            cache_indices[mask] = len(self._words) + np.arange(mask.sum())
            self._words = pa.concat_arrays([self._words, words.filter(mask)])
            self._offsets = np.append(self._offsets, len(self._ids) + id_offsets[1:])
            self._ids = np.append(self._ids, ids)
        return cache_indices

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for batch in iter_text_slices(texts, 1 << 18):
            id_lists = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    batch.to_pylist(), add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths += map(len, id_lists)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(" " in token["content"] for token in config["added_tokens"])
    )
