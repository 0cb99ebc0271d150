"""Ziv-Merhav cross-parsing: count the phrases of a reference sample needed to encode another text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rarefit.llm.arrays import (
    letter_mask,
    lowercase_buffers,
    lengths_to_offsets,
    concat_ranges,
)

BLOCK_BYTES = 256
PADDING, UNSEEN = 0, 1


def normalise_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts to lower-case words, each followed by one space, and return the bytes and text offsets."""
    data, offsets = lowercase_buffers(texts)
    is_letter = letter_mask(data)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    normalised = data * is_letter + np.uint8(ord(" ")) * ~is_letter
    return normalised[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def interleave_blocks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Split texts into padded blocks for vectorised parsing, and return them with each block's text index.

    The bytes are interleaved: the first byte of every block, then the second byte of every block, and so on.
    """
    block_counts = -(-np.diff(offsets) // BLOCK_BYTES)
    text_indices = np.repeat(np.arange(len(block_counts)), block_counts)
    starts = offsets[text_indices] + BLOCK_BYTES * concat_ranges(0, block_counts)
    blocks = sliding_window_view(
        np.concatenate([data, np.zeros(BLOCK_BYTES, np.uint8)]), BLOCK_BYTES
    )[starts]
    last_idx = lengths_to_offsets(block_counts)[1:][block_counts > 0] - 1
    blocks[last_idx] *= (
        np.arange(BLOCK_BYTES)
        < (offsets[text_indices[last_idx] + 1] - starts[last_idx])[:, None]
    )
    return blocks.T.tobytes(), text_indices


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the transitions of the suffix automaton of ``sample``. Paths from state 0 match its substrings."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class PhraseCounter:
    """Counts phrases with a suffix automaton whose transitions are stored as (row, column, target) in ``edges``.

    ``columns`` maps bytes to columns. The automaton's ``states`` rows are followed by one restart row per column,
    which represents a new phrase starting with that byte.
    """

    columns: bytes
    edges: np.ndarray
    states: int
    width: int
    bits_per_phrase: float

    @classmethod
    def of(cls, sample: bytes) -> PhraseCounter:
        alphabet = {
            symbol: column
            for column, symbol in enumerate(sorted(set(sample)), start=UNSEEN + 1)
        }
        columns = bytes(
            [PADDING, *(alphabet.get(symbol, UNSEEN) for symbol in range(1, 256))]
        )
        states = suffix_automaton(sample.translate(columns))
        width = len(alphabet) + 2
        restarts = [
            states[states[0][column]] if column in states[0] else {}
            for column in range(width)
        ]
        edges = [
            (row, *edge)
            for row, state in enumerate([*states[1:], *restarts], start=1)
            for edge in state.items()
        ]
        # A phrase is encoded as its position in the sample, or as one of 256 literal bytes.
        bits_per_phrase = float(np.log2(len(sample) + 256))
        return cls(
            columns,
            np.array(edges, np.int32).reshape(-1, 3),
            len(states),
            width,
            bits_per_phrase,
        )

    @cached_property
    def table(self) -> np.ndarray:
        """The flattened transition table, built lazily in each task. A missing transition starts a new phrase.

        Entries are row offsets, so each step costs one addition and one lookup.
        """
        restarts = (
            np.arange(self.states, self.states + self.width, dtype=np.int32)
            * self.width
        )
        restarts[PADDING] = 0
        table, (rows, columns, targets) = (
            np.tile(restarts, (self.states + self.width, 1)),
            self.edges.T,
        )
        table[rows, columns] = targets * self.width
        return table.ravel()

    def phrases(self, blocks: bytes) -> np.ndarray:
        """Count the longest-match phrases in each block returned by ``interleave_blocks``."""
        steps = np.frombuffer(blocks.translate(self.columns), np.uint8).reshape(
            BLOCK_BYTES, -1
        )
        states = np.zeros(steps.shape[1], np.int32)
        counts = np.zeros(steps.shape[1], np.int16)
        for columns in steps:
            states = self.table.take(states + columns)
            counts += states >= self.states * self.width
        return counts
