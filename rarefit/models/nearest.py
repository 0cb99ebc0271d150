"""Nearest-neighbour search between a batch of queries and a block of training rows within a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rarefit.models.points import Points

# Squared distances equal to this many decimal places are tied; ties are broken by lowest id.
TIE_DECIMALS = 9
MAX_PAIRS_PER_BATCH = 1 << 21
ROWS_PER_RUN = 256


class Matches(NamedTuple):
    """Parallel arrays of (query, training row) pairs."""

    query: np.ndarray
    squared: np.ndarray
    neighbour_id: np.ndarray
    label: np.ndarray

    @classmethod
    def concat(cls, parts: Sequence[Matches]) -> Matches:
        empty = cls(
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int64),
            np.empty(0, np.int32),
        )
        return cls(*(np.concatenate(field) for field in zip(empty, *parts)))

    def best(self, k: int) -> Matches:
        """Return the ``k`` nearest matches per query, sorted by query and then by distance."""
        order = np.lexsort(
            (
                self.neighbour_id,
                np.minimum(self.squared, 1e290).round(TIE_DECIMALS),
                self.query,
            )
        )
        queries = self.query[order]
        top_k_idx = np.concatenate([order[:k], order[k:][queries[k:] != queries[:-k]]])
        return Matches(*(field[top_k_idx] for field in self))

    def radii(self, rank: int, num_queries: int) -> np.ndarray:
        """Return a squared radius per query covering its top ``rank`` matches and ties. Call on ``best`` output."""
        positions = np.searchsorted(self.query, np.arange(num_queries)) + rank - 1
        has_enough = np.bincount(self.query, minlength=num_queries) >= rank
        radii = np.full(num_queries, np.inf)
        radii[has_enough] = (
            self.squared[positions[has_enough]] * (1 + 1e-12) + 2 * 10.0**-TIE_DECIMALS
        )
        return radii


class Block(NamedTuple):
    """Training rows with their ids and labels."""

    numbers: np.ndarray
    codes: np.ndarray
    ids: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, k: int) -> Block:
        """Build a block, dropping duplicate points beyond the ``k`` lowest ids, as they can never be neighbours."""
        points = Points.of(batch)
        ids = np.asarray(batch["neighbour_id"])
        values = np.hstack(points)
        order = np.lexsort(
            (ids, (values * np.sqrt(np.arange(values.shape[1]) + np.pi)).sum(axis=1))
        )
        keep_idx = np.concatenate(
            [
                order[:k],
                order[k:][(values[order[k:]] != values[order[:-k]]).any(axis=1)],
            ]
        )
        return cls(
            *points.take(keep_idx), ids[keep_idx], np.asarray(batch["label"])[keep_idx]
        )


def nearest(
    queries: Points, block: Block, k: int, sq_radii: np.ndarray | None = None
) -> Matches:
    """Find each query's ``k`` nearest rows in ``block``. Rows beyond its squared radius may be skipped.

    A single-precision matrix product prunes rows that are too far away even after allowing for rounding error.
    Exact distances are computed for the few remaining candidates, so identical rows have distance 0 and ties are exact.
    """
    if not queries.size or not len(block.ids):
        return Matches.concat([])
    left, right, query_norms, error_bound = _product_form(
        queries, Points(block.numbers, block.codes)
    )
    parts = []
    chunk_size = max(16, MAX_PAIRS_PER_BATCH // len(block.ids))
    for start in range(0, queries.size, chunk_size):
        chunk = slice(start, start + chunk_size)
        approx_dists = left[chunk] @ right
        cutoff = (
            np.full(len(approx_dists), np.inf)
            if sq_radii is None
            else sq_radii[chunk] - query_norms[chunk]
        )
        if approx_dists.shape[1] > k and not np.isfinite(cutoff).all():
            cutoff = np.minimum(
                cutoff, np.partition(approx_dists, k - 1, axis=1)[:, k - 1]
            )
        candidates = np.flatnonzero(
            ~(approx_dists > (cutoff + error_bound[chunk]).astype(np.float32)[:, None])
        )
        query_idx = start + candidates // approx_dists.shape[1]
        train_idx = candidates % approx_dists.shape[1]
        query_codes = queries.codes[query_idx]
        train_codes = block.codes[train_idx]
        cat_dists = (
            (query_codes != train_codes)
            * ((query_codes >= 0).view(np.int8) + (train_codes >= 0))
        ).sum(axis=1)
        sq_dists = ((queries.numbers[query_idx] - block.numbers[train_idx]) ** 2).sum(
            axis=1
        ) + cat_dists
        parts.append(
            Matches(
                query_idx, sq_dists, block.ids[train_idx], block.labels[train_idx]
            ).best(k)
        )
    return Matches.concat(parts)


def nearest_within(
    queries: Points, block: Block, k: int, sq_radii: np.ndarray
) -> Matches:
    """Run ``nearest`` with extra pruning, for queries whose ``sq_radii`` cover only a small part of the block.

    The block is sorted by category codes, most varied column first, and split into runs. A query is compared with a
    run only if the distance lower bound from the run's levels and numeric ranges is within the query's radius.
    """
    columns = sorted(
        block.codes.T, key=lambda codes: -np.bincount(codes + 1).max(initial=0)
    )
    order = np.lexsort((block.ids, *block.numbers.T, *columns))
    parts = []
    code_map = _remap_codes(queries.codes, block.codes)
    query_masks = _level_masks(code_map[queries.codes])
    train_masks = _level_masks(code_map[block.codes])
    num_unseen = ((queries.codes >= 0) & (code_map[queries.codes] < 0)).sum(axis=1)
    for train_idx in (
        order[start : start + ROWS_PER_RUN]
        for start in range(0, len(order), ROWS_PER_RUN)
    ):
        run = Block(*(field[train_idx] for field in block))
        # Two distinct levels differ in two one-hot columns; a level and a null differ in one.
        num_missing = num_unseen + np.bitwise_count(
            query_masks & ~np.bitwise_or.reduce(train_masks[train_idx])
        )
        min_cat_dists = num_missing * (1.0 if (run.codes < 0).any() else 2.0)
        query_idx = np.flatnonzero(min_cat_dists <= sq_radii)
        numbers = queries.numbers[query_idx]
        deltas = numbers - np.clip(
            numbers, run.numbers.min(axis=0), run.numbers.max(axis=0)
        )
        query_idx = query_idx[
            (deltas**2).sum(axis=1) + min_cat_dists[query_idx] <= sq_radii[query_idx]
        ]
        matches = nearest(queries.take(query_idx), run, k, sq_radii[query_idx])
        parts.append(matches._replace(query=query_idx[matches.query]))
    return Matches.concat(parts).best(k)


def _remap_codes(query_codes: np.ndarray, train_codes: np.ndarray) -> np.ndarray:
    """Return a lookup array mapping each code to its index among the levels in ``train_codes``, or -1 if absent."""
    is_present = np.zeros(
        max(query_codes.max(initial=0), train_codes.max(initial=0)) + 2, bool
    )
    is_present[train_codes] = True
    is_present[-1] = False
    return np.where(is_present, is_present.cumsum() - 1, -1)


def _level_masks(codes: np.ndarray) -> np.ndarray:
    """Return a bitmask of each row's levels. Bit collisions can only underestimate distances."""
    return np.bitwise_or.reduce(
        (codes >= 0).astype(np.uint64) << (codes % 64).astype(np.uint64), axis=1
    )


def _product_form(
    queries: Points, train: Points
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return matrices whose product is squared distance minus squared query norm, those norms, and an error bound."""
    code_map = _remap_codes(queries.codes, train.codes)
    width = queries.numbers.shape[1] + code_map.max() + 1
    left, right = (
        Points(side.numbers, code_map[side.codes]).dense(width, np.float32)
        for side in (queries, train)
    )
    query_norms = _squared_norms(queries)
    train_norms = _squared_norms(train)
    right *= -2
    right[:, -1] = train_norms
    num_terms = queries.numbers.shape[1] + queries.codes.shape[1] + 4
    error_bound = (
        2
        * num_terms
        * float(np.finfo(np.float32).eps)
        * (query_norms + train_norms.max() + 1)
    )
    return (
        left,
        np.ascontiguousarray(right.T),
        query_norms,
        np.where(error_bound < 1e30, error_bound, np.inf),
    )


def _squared_norms(points: Points) -> np.ndarray:
    return (points.numbers**2).sum(axis=1) + (points.codes >= 0).sum(axis=1)
