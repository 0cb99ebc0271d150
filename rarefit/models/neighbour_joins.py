"""Nearest-neighbour joins for training sets that are too large to broadcast.

Queries have columns ``(query, numbers, codes)`` and training rows ``(neighbour_id, label, numbers, codes)``. Both
joins return candidate pairs, at most ``k`` per query and task, that are guaranteed to include the nearest neighbours.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rarefit.features import Features
from rarefit.functions.chance import DEFAULT_SEED, uniform
from rarefit.functions.values import array_sql
from rarefit.models.cells import CellTree, Extents, child_cells
from rarefit.models.nearest import Block, Matches, nearest, nearest_within
from rarefit.models.points import Points
from rarefit.operators.joins import broadcast_if_small
from rarefit.runtime import task_count
from rarefit.sources.folders import checkpoint

MATCH_SCHEMA = "query bigint, squared double, neighbour_id bigint, label int"

# Cells are split until they hold about CELL_ROWS training rows. Each tree produces about CELLS_PER_TREE cells.
CELL_ROWS = 4096
CELLS_PER_TREE = 256
SAMPLED_PER_CELL = 128

# Approximate maximum number of rows from either side of the join that a task holds at once.
ROWS_PER_MEETING = 1 << 15

_CELL_CONTENT_SCHEMA = "cell bigint, content binary"
_PROBE_SCHEMA = "query bigint, numbers array<double>, codes array<int>, cell bigint, reach double, limit double"


def scan_for_queries(training_df: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Broadcast a small query set. Each task scans its training rows once, keeping a running top ``k`` per query."""
    queries_bc = training_df.sparkSession.sparkContext.broadcast(
        (np.asarray(queries["query"]), *Points.of(queries))
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids = queries_bc.value[0]
        points = Points(*queries_bc.value[1:])
        top_k = Matches.concat([])
        for batch in batches:
            candidates = nearest(
                points, Block.of(batch, k), k, top_k.radii(k, points.size)
            )
            top_k = Matches.concat([top_k, candidates]).best(k)
        yield pa.record_batch(top_k._replace(query=query_ids[top_k.query])._asdict())

    return training_df.mapInArrow(scan_partition, MATCH_SCHEMA)


class CellIndex:
    """Spatial index that partitions training rows into feature-space cells, for joins where both sides are large.

    Tasks fit a tree for each cell on a bounded sample of its rows, and the leaves become the next level's cells.
    Levels are added while any cell is too large, so the index grows with the data and is itself stored as a table.

    Each query first searches its own cell, which gives an upper bound on its neighbour distances. It is then routed
    down the levels to only the cells within that radius. Their number stays roughly constant as the tables grow.
    """

    def __init__(self, training_df: DataFrame, features: Features, k: int):
        self._k, self._levels = k, []
        rows = checkpoint(
            _drop_excess_duplicates(training_df, k).withColumn(
                "cell", F.lit(0).cast("bigint")
            )
        )
        stats_df = checkpoint(rows.groupBy("cell").agg(F.count("*").alias("rows")))
        prev_num_cells = 0
        while True:
            num_cells, max_cell_rows = stats_df.agg(F.count("*"), F.max("rows")).first()
            if max_cell_rows <= 3 * CELL_ROWS or num_cells == prev_num_cells:
                break
            sized_df = rows.join(
                broadcast_if_small(stats_df.select("cell", "rows"), rows=num_cells),
                "cell",
            )
            trees = _CellContents.of(
                _fit_trees(sized_df, stats_df.select("cell"), k), num_cells
            )
            rows = checkpoint(
                trees.meet(
                    rows.withColumn("parent", F.col("cell")), _route_to_home_cells
                )
            )
            stats_df = checkpoint(_compute_cell_stats(rows, features))
            prev_num_cells = num_cells
            self._levels.append(
                _CellContents.of(_with_extents(trees.table, stats_df), num_cells)
            )

        def serialize_block(cell: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "cell": cell["cell"][:1],
                    "content": [pickle.dumps(tuple(Block.of(cell, k)))],
                }
            )

        self._blocks = _CellContents.of(
            _group_by_cell(rows).applyInArrow(serialize_block, _CELL_CONTENT_SCHEMA),
            num_cells,
        )
        self.sizes = stats_df.select("cell", "rows")

    def probes(self, queries_df: DataFrame, exact_k: int) -> DataFrame:
        """Return one row per query and ``cell`` that may contain one of its ``exact_k`` nearest neighbours."""
        k = self._k

        def add_distance_bounds(visitors: pa.Table, block: tuple) -> pa.Table:
            local_matches = nearest(Points.of(visitors), Block(*block), k)
            with_radius = visitors.append_column(
                "reach", [local_matches.radii(exact_k, len(visitors))]
            )
            return with_radius.append_column(
                "limit", [local_matches.radii(k, len(visitors))]
            )

        root_cell = F.lit(0).cast("bigint")
        routed_df = queries_df.select(
            "query", "numbers", "codes", root_cell.alias("cell")
        )
        for level in self._levels:
            routed_df = level.meet(routed_df, _route_to_home_cells)
        probes_df = self._blocks.meet(
            routed_df, add_distance_bounds, _PROBE_SCHEMA
        ).withColumn("cell", root_cell)
        for level in self._levels:
            probes_df = level.meet(probes_df, _route_to_cells_within_radius)
        return probes_df

    def search(self, queries_df: DataFrame, exact_k: int) -> DataFrame:
        """Return candidate pairs guaranteed to include each query's ``exact_k`` nearest neighbours."""
        k = self._k

        def find_matches(visitors: pa.Table, block: tuple) -> pa.Table:
            matches = nearest_within(
                Points.of(visitors), Block(*block), k, np.asarray(visitors["limit"])
            )
            return pa.table(
                matches._replace(
                    query=np.asarray(visitors["query"])[matches.query]
                )._asdict()
            )

        return self._blocks.meet(
            self.probes(queries_df, exact_k), find_matches, MATCH_SCHEMA
        )


@dataclass(frozen=True)
class _CellContents:
    """The pickled ``content`` of each cell in an index level: either its tree or its training rows."""

    table: DataFrame
    only_content: bytes | None

    @classmethod
    def of(cls, table: DataFrame, cells: int) -> _CellContents:
        table = checkpoint(table)
        return cls(table, table.collect()[0]["content"] if cells == 1 else None)

    def meet(
        self,
        visitors: DataFrame,
        func: Callable[[pa.Table, tuple], pa.Table],
        schema: str = "",
    ) -> DataFrame:
        """Cogroup ``visitors`` with each cell's content and apply ``func``. ``schema`` defaults to the input schema.

        Skewed cells are salted by hashing the first column of ``visitors``, which is the row id. The top level has
        a single cell, so its content is shipped in the task closure instead, avoiding a shuffle.
        """
        output_schema = (
            StructType.fromDDL(schema) if schema else visitors.schema.toNullable()
        )
        empty = to_arrow_schema(output_schema).empty_table()
        only_content = self.only_content

        def apply_to_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from func(
                    pa.table(batch), pickle.loads(only_content)
                ).to_batches()

        def apply_to_group(group: pa.Table, cell: pa.Table) -> pa.Table:
            return (
                func(group, pickle.loads(cell["content"][0].as_py())).cast(empty.schema)
                if len(group)
                else empty
            )

        if only_content:
            return visitors.mapInArrow(apply_to_partition, output_schema)
        visitors = checkpoint(visitors)
        salts_df = visitors.groupBy("cell").agg(
            F.ceil(F.count("*") / ROWS_PER_MEETING).alias("lanes")
        )
        skewed_df = broadcast_if_small(checkpoint(salts_df.where("lanes > 1")))
        num_salts = F.coalesce("lanes", F.lit(1))
        salt = F.pmod(F.xxhash64(visitors.columns[0]), num_salts)
        salted_df = visitors.join(skewed_df, "cell", "left").withColumn("lane", salt)
        replicated_df = self.table.join(skewed_df, "cell", "left").withColumn(
            "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        cogrouped = _group_by_cell(
            salted_df.select(*visitors.columns, "lane"), "lane"
        ).cogroup(_group_by_cell(replicated_df, "lane"))
        return cogrouped.applyInArrow(
            lambda group, cell: apply_to_group(group.drop_columns("lane"), cell),
            output_schema,
        )


def _group_by_cell(rows: DataFrame, *also: str):
    return rows.repartition(task_count(rows.sparkSession), "cell", *also).groupBy(
        "cell", *also
    )


def _drop_excess_duplicates(training_df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per point: duplicates cannot be split across cells, and the rest never match."""
    window = Window.partitionBy(
        F.xxhash64("numbers", "codes"), F.xxhash64("codes", "numbers")
    ).orderBy("neighbour_id")
    return (
        training_df.withColumn("_copy", F.row_number().over(window))
        .where(f"_copy <= {k}")
        .drop("_copy")
    )


def _fit_trees(sized_df: DataFrame, cells_df: DataFrame, k: int) -> DataFrame:
    """Fit one tree per cell, with at least ``k`` rows per leaf. A small enough cell becomes a single leaf."""
    leaf_size = SAMPLED_PER_CELL

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree = CellTree.learn(
            Points.of(sample.sort_by("neighbour_id").drop_null()), leaf_size, max(8, k)
        )
        return pa.table(
            {"cell": sample["cell"][:1], "content": [pickle.dumps((tuple(tree),))]}
        )

    sample_fraction = SAMPLED_PER_CELL / F.greatest(
        F.lit(CELL_ROWS), F.col("rows") / CELLS_PER_TREE
    )
    sampled_df = sized_df.where(
        uniform(DEFAULT_SEED, "cells", "cell", "neighbour_id") < sample_fraction
    )
    # Add a null placeholder row per cell so that cells with no sampled rows still get a tree.
    padded_df = sampled_df.select(
        "cell", "neighbour_id", "numbers", "codes"
    ).unionByName(cells_df, allowMissingColumns=True)
    return _group_by_cell(padded_df).applyInArrow(fit_tree, _CELL_CONTENT_SCHEMA)


def _compute_cell_stats(rows: DataFrame, features: Features) -> DataFrame:
    """Return each cell's ``parent``, row count (``rows``) and ``Extents`` fields."""
    numeric_indices = range(len(features.numeric))
    code_exprs = [f"codes[{i}]" for i in range(len(features.categorical))]
    bitmask_exprs = (
        f"bit_or(shiftleft(1L, if({code} < 0, 63, {code} % 63)))" for code in code_exprs
    )
    return rows.groupBy("parent", "cell").agg(
        F.count("*").alias("rows"),
        F.expr(
            array_sql((f"min(numbers[{i}])" for i in numeric_indices), "double")
        ).alias("low"),
        F.expr(
            array_sql((f"max(numbers[{i}])" for i in numeric_indices), "double")
        ).alias("high"),
        F.expr(array_sql(bitmask_exprs, "bigint")).alias("levels"),
    )


def _with_extents(trees_df: DataFrame, child_stats_df: DataFrame) -> DataFrame:
    def add_extents(parent: pa.Table, cells: pa.Table) -> pa.Table:
        tree = CellTree(*pickle.loads(parent["content"][0].as_py())[0])
        nodes = np.arange(len(tree.axis))
        node_by_cell = dict(zip(child_cells(np.asarray(parent["cell"]), nodes), nodes))
        leaf_extents = {
            node_by_cell[cell]: Extents(
                np.array(low),
                np.array(high),
                np.array(levels, np.int64).view(np.uint64),
            )
            for cell, low, high, levels in zip(
                *(cells[name].to_pylist() for name in ("child", *Extents._fields))
            )
        }
        return pa.table(
            {
                "cell": parent["cell"],
                "content": [
                    pickle.dumps((tuple(tree), tuple(tree.extents(leaf_extents))))
                ],
            }
        )

    children_df = child_stats_df.selectExpr(
        "parent AS cell", "cell AS child", *Extents._fields
    )
    return (
        trees_df.groupBy("cell")
        .cogroup(children_df.groupBy("cell"))
        .applyInArrow(add_extents, _CELL_CONTENT_SCHEMA)
    )


def _route_to_home_cells(visitors: pa.Table, content: tuple) -> pa.Table:
    return _assign_child_cells(
        visitors, CellTree(*content[0]).home_cells(Points.of(visitors))
    )


def _route_to_cells_within_radius(visitors: pa.Table, content: tuple) -> pa.Table:
    tree = CellTree(*content[0])
    extents = Extents(*content[1])
    row_indices, nodes = tree.cells_within(
        Points.of(visitors), np.asarray(visitors["reach"]), extents
    )
    return _assign_child_cells(visitors.take(row_indices), nodes)


def _assign_child_cells(visitors: pa.Table, nodes: np.ndarray) -> pa.Table:
    child_ids = child_cells(np.asarray(visitors["cell"]), nodes)
    return visitors.set_column(visitors.column_names.index("cell"), "cell", [child_ids])
