"""Find long repeated token sequences in a set of pages using a suffix array."""

from __future__ import annotations

import numpy as np


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes, using prefix doubling. Each pass re-sorts only the ties."""
    size = len(tokens)
    order = np.argsort(tokens)
    keys = tokens[order]
    unresolved = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    prefix_length = 1
    while len(unresolved):
        is_first = np.append(True, keys[1:] != keys[:-1])
        ranks[order[unresolved]] = np.maximum.accumulate(unresolved * is_first) + 1
        unresolved = unresolved[~(is_first & np.append(is_first[1:], True))]
        suffixes = order[unresolved]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        key_order = np.argsort(keys)
        order[unresolved], keys, prefix_length = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order


class RepeatIndex:
    """Index of repeated sequences of at least ``min_length`` tokens. Sequences never cross a page boundary.

    Suffixes that start with the same n-gram of ``min_length`` tokens form a contiguous interval in the suffix array.
    Longer repeats consist of overlapping n-grams, so marking those covers the whole repeat. Single-suffix intervals are
    kept because their n-gram may recur in pages outside this index. ``firsts`` holds one start offset per interval.
    """

    def __init__(self, tokens: np.ndarray, page_indices: np.ndarray, min_length: int):
        self._tokens = tokens
        self._page_of = page_indices
        self._min_length = min_length
        order = suffix_array(tokens)
        order = order[
            np.append(page_indices, np.full(min_length, -1))[order + min_length - 1]
            == page_indices[order]
        ]
        matches = np.arange(1, len(order))
        for offset in reversed(range(min_length)):
            matches = matches[
                tokens[order[matches] + offset] == tokens[order[matches - 1] + offset]
            ]
        same_prefix = np.zeros(len(order), bool)
        same_prefix[matches] = True
        self._starts = order
        self._intervals = np.cumsum(~same_prefix) - 1
        self.firsts = order[~same_prefix]

    def spread(self, page_mask: np.ndarray) -> np.ndarray:
        """Return the document frequency of each interval's n-gram among the pages selected by ``page_mask``."""
        pages = self._page_of[self._starts]
        occurrences = np.sort(
            (self._intervals * len(page_mask) + pages)[page_mask[pages]]
        )
        distinct = occurrences[np.diff(occurrences, prepend=-1) > 0]
        return np.bincount(distinct // len(page_mask), minlength=len(self.firsts))

    def covered(
        self,
        page_mask: np.ndarray,
        min_pages: float,
        external_counts: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return a mask of the tokens covered by an n-gram that occurs in at least ``min_pages`` selected pages.

        ``external_counts`` adds, per interval, the number of selected pages outside this index that contain its n-gram.
        """
        starts = self._starts[
            (self.spread(page_mask) + external_counts >= min_pages)[self._intervals]
        ]
        deltas = np.zeros(len(self._page_of) + 1, np.int32)
        deltas[starts] = 1
        deltas[starts + self._min_length] -= 1
        return np.cumsum(deltas[:-1]) > 0
