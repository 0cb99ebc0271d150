"""Exact row numbers and running totals within groups that are too large for one task.

A plain window sends an entire class or run to a single task. This module first splits the sort order into
buckets, sorts each bucket independently, and then adds the totals of the preceding buckets as an offset. The
result does not depend on the bucket boundaries.

``StratifiedOrder`` supports a small number of classes and ``with_running_totals`` any number of groups. Both
read their input more than once, so it must be deterministic.
"""

from __future__ import annotations

import copy
import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarefit.functions.chance import DEFAULT_SEED, seeded_hash
from rarefit.functions.values import constant
from rarefit.runtime import task_count

BUCKET = "_bucket"
BUCKETS_PER_TASK = 8
MAX_BUCKET_BITS = 16
SAMPLES_PER_BUCKET = 16


def bucket_bits(spark: SparkSession) -> int:
    """Return log2 of the bucket count, which scales with the session's parallelism."""
    return min(MAX_BUCKET_BITS, (BUCKETS_PER_TASK * task_count(spark) - 1).bit_length())


def compute_range_boundaries(rows: DataFrame, name: str) -> list:
    """Estimate boundaries for evenly sized ranges of a finite numeric or string column, from a bounded sample."""
    sample_size = SAMPLES_PER_BUCKET << bucket_bits(rows.sparkSession)
    sample_df = rows.select(name).sample(
        min(1.0, sample_size / max(1, rows.count())), seed=DEFAULT_SEED
    )
    values = sorted(value for (value,) in sample_df.collect())
    return sorted(set(values[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET]))


def with_range_bucket(rows: DataFrame, name: str, cuts: Sequence) -> DataFrame:
    """Add the bucket column: the number of boundaries in ``cuts`` at or below the value, found by binary search."""
    if not cuts:
        return rows.withColumn(BUCKET, F.lit(0))
    if isinstance(cuts[0], str):
        boundaries = constant(cuts, "array<string>")
        steps = constant(
            [1 << bit for bit in reversed(range(len(cuts).bit_length()))], "array<int>"
        )

        def advance_search(index: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, index + step - 1) <= F.col(name), index + step
            ).otherwise(index)

        return rows.withColumn(BUCKET, F.reduce(steps, F.lit(0), advance_search))
    bucketed_df = Bucketizer(
        splits=[-math.inf, *cuts, math.inf], inputCol=name, outputCol=BUCKET
    ).transform(rows)
    return bucketed_df.withColumn(BUCKET, F.col(BUCKET).cast("int"))


def _hash_bucket(row_hash: Column, buckets: int) -> Column:
    """Map a hash to a bucket using its leading bits. ``buckets`` must be a power of two."""
    num_bits = buckets.bit_length() - 1
    return (F.shiftright(row_hash, 64 - num_bits) + (1 << (num_bits - 1))).cast("int")


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add per-group running totals of the integer ``value_cols``, sorted by the bucket column and then ``order``.

    For each column ``x``, adds ``x_so_far``, which includes the current row, and the group total ``x_total``.
    ``order`` must be unique within a bucket.

    Each bucket gets an extra offset row that sorts first and holds the other buckets' contribution. This avoids
    a join, so nothing is broadcast and null group keys need no special handling.
    """
    bucket_totals_df = rows.groupBy(*by, BUCKET).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    window_prefix = f"PARTITION BY {', '.join(by)} ORDER BY {BUCKET} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    offsets_df = bucket_totals_df.selectExpr(
        *by,
        BUCKET,
        "true AS _carry",
        *(
            f"sum({name}) OVER ({window_prefix} 1 PRECEDING) AS {name}"
            for name in value_cols
        ),
        *(
            f"sum({name}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {name}_total"
            for name in value_cols
        ),
    )
    bucket_window = (
        Window.partitionBy(*by, BUCKET)
        .orderBy(F.col("_carry").asc_nulls_last(), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": F.sum(name).over(bucket_window) for name in value_cols
    }
    group_totals = {
        f"{name}_total": F.first(f"{name}_total").over(bucket_window)
        for name in value_cols
    }
    totals_df = rows.unionByName(offsets_df, allowMissingColumns=True).withColumns(
        running_totals | group_totals
    )
    return totals_df.filter("_carry IS NULL").drop("_carry")


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 0-based row number per group as ``name``, sorted by the bucket column and then ``order``."""
    counts_df = with_running_totals(
        rows.withColumn("_rows", F.lit(1)), by, order, ["_rows"]
    )
    return counts_df.withColumn(name, F.expr("_rows_so_far - 1")).drop(
        "_rows", "_rows_so_far", "_rows_total", BUCKET
    )


def with_lead_values(
    rows: DataFrame, by: Sequence[str], order: str, names: Sequence[str]
) -> DataFrame:
    """Add ``is_first`` and, for each ``x`` in ``names``, the lead value ``x_next`` (null in a group's last row).

    Each bucket's first row is copied to the preceding bucket, where it sorts last. The copy from the group's
    first bucket stays in place and identifies the group's first row.
    """
    first_df = rows.groupBy(*by, BUCKET).agg(
        F.min(order).alias(order), *(F.min_by(n, order).alias(n) for n in names)
    )
    previous_bucket = F.lag(BUCKET).over(Window.partitionBy(*by).orderBy(BUCKET))
    copies_df = first_df.withColumns(
        {BUCKET: F.coalesce(previous_bucket, BUCKET), "_copy": F.lit(True)}
    )
    bucket_window = Window.partitionBy(*by, BUCKET).orderBy(
        order, F.col("_copy").asc_nulls_last()
    )
    lead_cols = {f"{name}_next": F.lead(name).over(bucket_window) for name in names}
    combined_df = rows.unionByName(copies_df, allowMissingColumns=True)
    flagged_df = combined_df.withColumns(
        {"is_first": F.lag("_copy").over(bucket_window).isNotNull(), **lead_cols}
    )
    return flagged_df.filter("_copy IS NULL").drop("_copy")


class StratifiedOrder:
    """A deterministic row order within each of a small number of classes, numbered from 0.

    One narrow scan counts the rows in each cell, i.e. each (class, bucket) pair. The counts identify the buckets
    that contain the requested positions, so only those buckets are shuffled and sorted.
    """

    def __init__(
        self,
        rows: DataFrame,
        stratum: Column,
        num_classes: int,
        buckets: int,
        order: Sequence[Column],
    ):
        self._rows = rows.withColumn("_cell", stratum * buckets + F.col(BUCKET)).drop(
            BUCKET
        )
        self._stratum = stratum
        self._order = list(order)
        self._buckets = buckets
        counts = np.zeros(num_classes * buckets, np.int64)
        for cell, count in self._rows.groupBy("_cell").count().collect():
            counts[cell] = count
        self._ends = counts.reshape(num_classes, buckets).cumsum(axis=1)
        self._starts = self._ends.ravel() - counts
        self.sizes: list[int] = self._ends[:, -1].tolist()

    @classmethod
    def by_value(
        cls, rows: DataFrame, name: str, stratum: Column, num_classes: int
    ) -> StratifiedOrder:
        """Create an ascending order on a column with unique values."""
        cuts = compute_range_boundaries(rows, name)
        return cls(
            with_range_bucket(rows, name, cuts),
            stratum,
            num_classes,
            len(cuts) + 1,
            [F.col(name)],
        )

    @classmethod
    def at_random(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        stratum: Column,
        num_classes: int,
        seed: int,
        purpose: str,
    ) -> StratifiedOrder:
        """Create a uniformly random order, determined by the seed and each row's unique ``key``."""
        buckets = 1 << bucket_bits(rows.sparkSession)
        row_hash = seeded_hash(seed, purpose, stratum, *key)
        bucket = _hash_bucket(row_hash, buckets)
        return cls(
            rows.withColumn(BUCKET, bucket),
            stratum,
            num_classes,
            buckets,
            [row_hash, *map(F.col, key)],
        )

    def only(self, classes: Iterable[int]) -> StratifiedOrder:
        """Return a copy filtered to the given classes, reusing the existing counts."""
        subset = copy.copy(self)
        subset._rows = self._rows.filter(self._stratum.isin(list(classes)))
        return subset

    def numbered(self, spans: Iterable[tuple[int, range]] | None = None) -> DataFrame:
        """Return the rows with ``stratum`` and ``position``, optionally filtered to (class, position range) pairs."""
        df, filter_sql = self._rows, "true"
        if spans is None:
            # Repartition first; otherwise the window computes its sort keys early and shuffles them too.
            df = df.repartition("_cell")
        else:
            cell_mask = np.zeros(len(self._starts), bool)
            predicates = ["false"]
            for stratum, first, last in (
                (stratum, span[0], span[-1]) for stratum, span in spans if span
            ):
                cell_mask[
                    self._cell(stratum, first) : self._cell(stratum, last) + 1
                ] = True
                predicates.append(
                    f"(stratum = {stratum} AND position BETWEEN {first} AND {last})"
                )
            df = df.filter(
                constant(cell_mask.tolist(), "array<boolean>")[F.col("_cell")]
            )
            filter_sql = " OR ".join(predicates)
        offset = constant(self._starts.tolist(), "array<bigint>")[F.col("_cell")]
        row_no = F.row_number().over(Window.partitionBy("_cell").orderBy(*self._order))
        stratum = F.expr(f"int(_cell div {self._buckets})")
        return (
            df.withColumns({"stratum": stratum, "position": offset + row_no - 1})
            .filter(filter_sql)
            .drop("_cell")
        )

    def matched(
        self, requests_df: DataFrame, payload: Column, keyed_df: DataFrame | None = None
    ) -> DataFrame:
        """Replace each request's ``stratum`` and ``position`` with ``host``, the ``payload`` of the matching row.

        Requests are grouped by ``party``, and each group needs exactly one request per row of any class it targets.
        For a random order, ``keyed_df`` may supply more groups that identify rows by class and key columns instead
        of position. Requests are routed to their row's bucket, so rows are shuffled once for any number of groups.
        """
        routed_df = self._sent_to_positions(requests_df)
        if keyed_df is not None:
            cell = self._stratum * self._buckets + _hash_bucket(
                self._order[0], self._buckets
            )
            routed_df = routed_df.unionByName(
                keyed_df.withColumn("_cell", cell), allowMissingColumns=True
            )
        combined_df = self._rows.unionByName(routed_df, allowMissingColumns=True)
        partitioned_df = combined_df.repartitionById(
            task_count(requests_df.sparkSession), "_cell"
        )

        # Within a bucket, pair each group's n-th request with the n-th row. Unlike a join, this also matches
        # null and duplicate keys one-to-one.
        row_no = F.row_number().over(
            Window.partitionBy("_cell", "party").orderBy("position", *self._order)
        )
        ranked_df = partitioned_df.withColumn(
            "host", F.when(F.isnull("party"), payload)
        ).withColumn("_place", row_no)
        match_window = Window.partitionBy("_cell", "_place").orderBy(
            F.col("party").asc_nulls_first()
        )
        matched_payload = F.first("host").over(
            match_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return ranked_df.select(
            *requests_df.drop("stratum", "position").columns,
            matched_payload.alias("host"),
        ).filter("party IS NOT NULL")

    def part_no(self, starts: Mapping[int, Sequence[int]]) -> Column:
        """Return each row's split index: the number of its class's ``starts`` at or before its position.

        The sort keys at those few positions are collected eagerly. The returned expression compares each row
        with them, producing splits of exact sizes without a shuffle.
        """
        spans = [
            (c, range(p, p + 1))
            for c, positions in starts.items()
            for p in positions
            if p < self.sizes[c]
        ]
        boundaries_df = self.numbered(spans).select("stratum", "position", *self._order)
        boundary_keys = {row[:2]: row[2:] for row in boundaries_df.collect()}
        conditions = (
            (self._stratum == c) & self._at_or_after(boundary_keys[c, span[0]])
            for c, span in spans
        )
        return reduce(
            operator.add, (condition.cast("int") for condition in conditions), F.lit(0)
        )

    def _sent_to_positions(self, requests_df: DataFrame) -> DataFrame:
        """Assign each request to the cell that contains its ``stratum`` and ``position``."""
        offsets = np.cumsum([0, *self.sizes[:-1]])
        nonempty_cells = np.flatnonzero(self._ends.ravel() > self._starts)
        cuts = (self._starts + offsets.repeat(self._buckets))[nonempty_cells[1:]]
        global_position = constant(offsets.tolist(), "array<bigint>")[
            F.col("stratum")
        ] + F.col("position")
        bucketed_df = with_range_bucket(
            requests_df.withColumn("_overall", global_position),
            "_overall",
            cuts.tolist(),
        )
        cell = F.get(constant(nonempty_cells.tolist(), "array<int>"), BUCKET)
        return bucketed_df.withColumn("_cell", cell).drop("stratum", "_overall", BUCKET)

    def _at_or_after(self, key: Sequence) -> Column:
        condition = self._order[-1] >= key[-1]
        for column, value in zip(self._order[-2::-1], key[-2::-1]):
            condition = (column > value) | ((column == value) & condition)
        return condition

    def _cell(self, stratum: int, position: int) -> int:
        return stratum * self._buckets + int(
            np.searchsorted(self._ends[stratum], position, side="right")
        )
