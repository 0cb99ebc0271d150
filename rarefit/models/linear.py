"""Batch training of logistic regressions and linear support vector machines on tables of any size.

Rows are packed into compact blocks and cached. In every pass, each task sums the loss and its derivatives for
all unconverged models, Spark aggregates the partial sums, and each model takes one Newton step. A search over 50
candidates and folds therefore scans the table about as often as a single fit. Tasks are stateless, so losing an
executor only requires repacking its blocks. A fit that does not converge raises an error.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.features import Features
from rarefit.models.newton import LinearFit, NewtonSearch, Objective, loss_sums
from rarefit.models.samples import Sample
from rarefit.models.sparse import (
    DENSE_LEVELS,
    DesignMatrix,
    SparseSumAccumulator,
    SparseSums,
)
from rarefit.operators.encoding import Encoder
from rarefit.runtime import cached_blocks, run_concurrently, rebatch_as_tables

INTERCEPT = "(intercept)"

# A block's dense matrix should fit in a core's cache. Tables under ROWS_PER_TASK rows per core are repartitioned first.
ROWS_PER_BLOCK = 2048
ROWS_PER_TASK = 1 << 20
ROWS_PACKED_AT_ONCE = 1 << 15

# Size limits for the partial sums held per task and collected per pass, and the number merged per step.
MAX_BYTES_PER_PASS = 128 << 20
MAX_COLLECTED_BYTES = 64 << 20
FAN_IN = 32

# A wide model's sums are sharded so that each merge handles roughly this many bytes at most.
BYTES_PER_MERGE = 16 << 20

PILOT_TOLERANCE = 0.01

_SUM_SCHEMA = "group bigint, part bigint, shard bigint, sums binary"


def balanced_weights(class_counts: Sequence[int]) -> tuple[float, float]:
    """Return per-class row weights that give both classes equal total weight and sum to the row count."""
    negatives, positives = map(int, class_counts)
    if not negatives or not positives:
        raise ValueError(
            f"training needs both classes, but has {negatives} negatives and {positives} positives"
        )
    return (negatives + positives) / (2 * negatives), (negatives + positives) / (
        2 * positives
    )


def class_sizes(rows: DataFrame) -> list[int]:
    """Return the row counts for ``label`` 0 and 1."""
    return list(rows.selectExpr("count_if(label = 0)", "count_if(label = 1)").first())


def encoder_and_class_sizes(
    rows: DataFrame, features: Features
) -> tuple[Encoder, list[int]]:
    return tuple(
        run_concurrently(
            rows.sparkSession,
            [lambda: Encoder.fit(rows, features), lambda: class_sizes(rows)],
        )
    )


def fit_balanced(
    rows: DataFrame,
    features: Features,
    objectives: Sequence[Objective],
    learned: tuple[Encoder, Sequence[int]] | None = None,
) -> tuple[Encoder, list[LinearFit]]:
    """Fit an encoder on labelled ``rows``, then fit each objective with balanced class weights.

    Pass the fitted encoder and class counts as ``learned`` to avoid the scans that compute them.
    """
    encoder, class_counts = learned or encoder_and_class_sizes(rows, features)
    weighted_objectives = [
        replace(objective, class_weights=balanced_weights(class_counts))
        for objective in objectives
    ]
    return encoder, fit_linear(
        encoder.encode(rows, "label"),
        encoder.width,
        weighted_objectives,
        sum(class_counts),
    )


def fit_linear(
    encoded_df: DataFrame, width: int, objectives: Sequence[Objective], size: int
) -> list[LinearFit]:
    """Fit one model per objective to ``size`` rows of ``label``, ``numbers``, ``codes`` and, if needed, ``fold``."""
    num_cores = encoded_df.sparkSession.sparkContext.defaultParallelism
    if size < num_cores * ROWS_PER_TASK:
        encoded_df = encoded_df.repartition(num_cores)

    with PackedRows(encoded_df.withColumn("group", F.lit(0)), {0: width}) as packed:
        # Logistic fits take similar first steps, so one pilot fit warm-starts them all. A warm start only slows an SVM.
        logistic_objectives = [
            objective for objective in objectives if objective.loss == "logistic"
        ]
        pilots = [
            NewtonSearch(replace(obj, tolerance=PILOT_TOLERANCE), width)
            for obj in logistic_objectives[:1]
        ]
        svms = {
            i: NewtonSearch(obj, width)
            for i, obj in enumerate(objectives)
            if obj not in logistic_objectives
        }
        while not all(pilot.done for pilot in pilots):
            packed.advance(
                [(0, solver) for solver in (*pilots, *svms.values()) if not solver.done]
            )
        solvers = [
            svms.get(i) or pilots[0].branch(obj) for i, obj in enumerate(objectives)
        ]
        packed.finish([(0, solver) for solver in solvers])
    return [solver.fit for solver in solvers]


def fit_in_task(sample: Sample, width: int, objective: Objective) -> LinearFit:
    """Run the Newton solver locally on a sample small enough for a single task."""
    solver = NewtonSearch(objective, width)
    blocks = [
        (DesignMatrix(block.points, width), block)
        for block in _split_into_blocks(sample)
    ]
    while not solver.done:
        indices, (totals,) = SparseSums.total(
            [loss_sums(*block, [(objective, solver.path)]) for block in blocks]
        )
        solver.advance(indices, totals)
    return solver.fit


class PackedRows:
    """Encoded rows for one or more ``group`` values, cached as binary blocks to avoid per-value serialization."""

    def __init__(self, encoded_df: DataFrame, widths: Mapping[int, int]):
        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group, block in _blocks_by_group(batches, widths):
                yield pa.record_batch(
                    {"group": [group], "block": [pickle.dumps(tuple(block))]}
                )

        self._widths = widths
        # Size in bytes of one request's sums; an estimate until measured in the first pass.
        self._sum_bytes = {
            group: 8 * (width + 3) * min(width + 3, 2 * DENSE_LEVELS)
            for group, width in widths.items()
        }
        self._guessed = set(widths)
        self._blocks = encoded_df.mapInArrow(
            serialize, "group bigint, block binary"
        ).withColumn("part", F.spark_partition_id())

    def __enter__(self) -> PackedRows:
        self._cache = ExitStack()
        self._parts = self._cache.enter_context(
            cached_blocks(self._blocks)
        ).rdd.getNumPartitions()
        return self

    def __exit__(self, *_: object) -> None:
        self._cache.close()

    def finish(self, solvers: Sequence[tuple[int, NewtonSearch]]) -> None:
        """Run each (group, solver) pair to completion."""
        while solvers := [
            (group, solver) for group, solver in solvers if not solver.done
        ]:
            self.advance(solvers)

    def advance(self, solvers: Sequence[tuple[int, NewtonSearch]]) -> None:
        """Run one pass for the unfinished (group, solver) pairs, deduplicating requests for the same sums."""
        solvers_by_request = defaultdict(list)
        for group, solver in solvers:
            solvers_by_request[group, solver.request].append(solver)
        requests = [
            (group, requesters[0])
            for (group, _), requesters in solvers_by_request.items()
        ]
        # Defer requests whose sums would not fit in a task's memory to the next pass.
        limit = np.searchsorted(
            np.cumsum([self._sum_bytes[group] for group, _ in requests]),
            MAX_BYTES_PER_PASS,
        )
        for requesters, (indices, totals) in zip(
            solvers_by_request.values(), self._totals(requests[: max(1, limit)])
        ):
            for solver in requesters:
                solver.advance(indices, totals)

    def _totals(
        self, requests: Sequence[tuple[int, NewtonSearch]]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Compute the totals in one pass, tree-aggregating partial sums until they are small enough to collect."""
        widths, by_group = self._widths, defaultdict(list)
        for group, solver in requests:
            by_group[group].append((solver.objective, solver.path))
        sizes = {
            group: self._most_bytes(group, len(group_requests))
            for group, group_requests in by_group.items()
        }
        num_shards = {
            group: math.ceil(min(self._parts, FAN_IN) * size / BYTES_PER_MERGE)
            for group, size in sizes.items()
        }

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[tuple, SparseSums]]:
            for group, block, part_id in _iter_rows(batches):
                if group in by_group:
                    sample = Sample(*pickle.loads(block))
                    sums = loss_sums(
                        DesignMatrix(sample.points, widths[group]),
                        sample,
                        by_group[group],
                    )
                    yield from (
                        ((group, part_id, i), shard)
                        for i, shard in enumerate(sums.shards(num_shards[group]))
                    )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key, rows in groupby(_iter_rows(batches), lambda row: tuple(row[:-1])):
                yield from _accumulate_sums(
                    (key, SparseSums(*pickle.loads(row[-1]))) for row in rows
                )

        sums_df = self._blocks.mapInArrow(
            lambda batches: _accumulate_sums(compute_partial_sums(batches)), _SUM_SCHEMA
        )
        # Even a single task may flush its partial sums more than once.
        num_parts = max(2, self._parts)
        while num_parts > 1 and num_parts * sum(sizes.values()) > MAX_COLLECTED_BYTES:
            shuffled_df = sums_df.withColumn(
                "part", F.expr(f"part div {FAN_IN}")
            ).repartition("group", "part", "shard")
            sums_df = shuffled_df.sortWithinPartitions(*sums_df.columns).mapInArrow(
                merge_partial_sums, _SUM_SCHEMA
            )
            num_parts = math.ceil(num_parts / FAN_IN)
        collected = defaultdict(list)
        for group, *_, payload in sorted(sums_df.collect()):
            collected[group].append(pickle.loads(payload))
        totals = {
            group: SparseSums.total(partial_sums)
            for group, partial_sums in collected.items()
        }
        self._sum_bytes |= {
            group: 8 * len(total.places) for group, total in totals.items()
        }
        self._guessed -= set(totals)
        value_iters = {group: iter(total.values) for group, total in totals.items()}
        return [
            (totals[group].places, next(value_iters[group])) for group, _ in requests
        ]

    def _most_bytes(self, group: int, num_requests: int) -> int:
        """Estimate the maximum bytes for a group's sums. Until measured, assume any two levels can co-occur."""
        if group in self._guessed:
            return min(
                num_requests * 8 * (self._widths[group] + 3) ** 2, MAX_BYTES_PER_PASS
            )
        return num_requests * self._sum_bytes[group]


def _blocks_by_group(
    batches: Iterator[pa.RecordBatch], widths: Mapping[int, int]
) -> Iterator[tuple[int, Sample]]:
    """Batch unordered rows into single-group blocks. Only the last block of each group may be partially filled."""
    buffers = {}
    for table in rebatch_as_tables(batches, ROWS_PACKED_AT_ONCE):
        sample = Sample.of(table)
        groups = np.asarray(table["group"])
        order = np.argsort(groups, kind="stable")
        group_ids, starts = np.unique(groups[order], return_index=True)
        for group, row_idx in zip(group_ids.tolist(), np.split(order, starts[1:])):
            group_rows = sample.take(row_idx)
            group_rows = group_rows._replace(
                codes=group_rows.codes.astype(np.min_scalar_type(-1 - widths[group]))
            )
            if group in buffers:
                group_rows = Sample(
                    *map(np.concatenate, zip(buffers[group], group_rows))
                )
            *full_blocks, last_block = _split_into_blocks(group_rows)
            buffers[group] = Sample(*map(np.copy, last_block))
            yield from ((group, block) for block in full_blocks)
    yield from buffers.items()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Iterate over rows as Python values, copying only one row's block out of its batch at a time."""
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _accumulate_sums(
    sums: Iterable[tuple[tuple, SparseSums]],
) -> Iterator[pa.RecordBatch]:
    """Aggregate sums by (group, part, shard), flushing whenever they exceed the task's memory budget."""
    accumulators = defaultdict(SparseSumAccumulator)
    buffered_bytes = 0
    for key, partial_sums in sums:
        if buffered_bytes + partial_sums.nbytes > 2 * MAX_BYTES_PER_PASS:
            for acc in accumulators.values():
                acc.add_up()
            buffered_bytes = sum(acc.nbytes for acc in accumulators.values())
            if buffered_bytes + partial_sums.nbytes > MAX_BYTES_PER_PASS:
                yield from _flush_totals(accumulators)
                buffered_bytes = 0
        buffered_bytes -= accumulators[key].nbytes
        accumulators[key].add(partial_sums)
        buffered_bytes += accumulators[key].nbytes
    yield from _flush_totals(accumulators)


def _flush_totals(
    accumulators: dict[tuple, SparseSumAccumulator],
) -> Iterator[pa.RecordBatch]:
    """Drain ``accumulators``, yielding one row per total."""
    while accumulators:
        (group, part_id, shard_id), acc = accumulators.popitem()
        total = _packed_total(acc.parts)
        yield pa.record_batch(
            {"group": [group], "part": [part_id], "shard": [shard_id], "sums": [total]}
        )


def _packed_total(parts: Sequence[tuple[np.ndarray, np.ndarray]]) -> bytes:
    return pickle.dumps(tuple(SparseSums.total(parts)))


def _split_into_blocks(sample: Sample) -> list[Sample]:
    return [
        sample.take(slice(start, start + ROWS_PER_BLOCK))
        for start in range(0, len(sample.labels), ROWS_PER_BLOCK)
    ]
