"""Near-duplicate embedding detection using inverted lists, product quantisation and an exact cosine check.

Identical vectors are deduplicated by hash into a single node, and each node is assigned to one inverted list. Its sketch
(one byte per component) is used to query the nearest few lists, plus all lists of any dense cluster within range. In each
list, table lookups on the members' PQ codes prune vectors that cannot have a match there. Full vectors are fetched and
compared exactly only for the remaining candidates. Each task returns neighbour counts and a spanning set of edges, so
the pairs of a dense cluster are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.functions.chance import DEFAULT_SEED, uniform
from rarefit.llm.arrays import matrix_to_list_array, spanning_edges
from rarefit.llm.components import connected_components
from rarefit.llm.frames import limit_arrow_batch_size, tiles_in_column, tiles_in_row
from rarefit.llm.vector_index import (
    BLOCK_ROWS,
    LOOKUP_TOLERANCE,
    VectorIndex,
    quantise_to_bytes,
    normalise_rows,
)
from rarefit.operators.joins import broadcast_if_small, hint_sort_merge
from rarefit.sources.folders import checkpoint

# The id plus the hash of its vector, which distinguishes rows that share an id.
VERSION_KEY = ["node", "version"]
TILE_KEY = ("width", "list_no", "tile")


@dataclass(frozen=True)
class VectorDuplicates:
    """Links vectors whose double-precision cosine similarity is at least ``threshold``.

    The index is trained on at most ``sample_size`` vectors and then indexes every vector, about ``list_size`` per list, in
    up to (sample_size / 16) ** 2 lists. All links are found for a vector within the match radius of its list's centroid,
    as in a dense cluster, however many lists the cluster spans. For other vectors, the probe count is calibrated to
    achieve ``recall`` both on pairs in the sample and on synthetic pairs exactly at the threshold.
    Pruning accounts for the quantisation error of codes and sketches, so it introduces no false negatives.
    Oversized lists are split into tiles of about ``tile_residents`` members by ``tile_visitors`` queries.
    """

    threshold: float = 0.95
    recall: float = 0.99
    list_size: int = 256
    sample_size: int = 32_768
    tile_residents: int = 512
    tile_visitors: int = 4096
    seed: int = DEFAULT_SEED

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return one row per ``vec_id`` with ``n_links``, ``component_id`` (the component's minimum id) and ``kept``.

        An ``embedding`` that is null, empty or zero, or has a null or non-finite element, gets no links, and vectors of
        different dimensions are never linked. Rows that share an id are deduplicated to the one with the smallest
        vector hash. Rows with a null id are dropped, and other columns are ignored.
        """
        rows = embeddings.select(
            F.col("vec_id").cast("bigint"),
            F.xxhash64("embedding").alias("version"),
            "embedding",
        )
        rows = rows.filter("vec_id IS NOT NULL")
        is_valid = _is_valid_vector(F.col("embedding"))
        fingerprint = F.when(
            is_valid,
            F.struct("version", F.xxhash64(F.lit(1), "embedding").alias("check")),
        )
        min_fingerprint = F.min(F.struct("version", fingerprint.alias("fingerprint")))[
            "fingerprint"
        ]
        fingerprints = checkpoint(
            rows.groupBy("vec_id").agg(min_fingerprint.alias("fingerprint"))
        )
        by_fingerprint = fingerprints.filter("fingerprint IS NOT NULL").groupBy(
            "fingerprint"
        )
        nodes = checkpoint(
            by_fingerprint.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )

        vectors = rows.filter(is_valid).withColumnRenamed("vec_id", "node")
        matches = checkpoint(
            self._search(nodes.select("node", "fingerprint.version", "copies"), vectors)
        )
        degrees = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
        roots = connected_components(matches.filter("root IS NOT NULL"))
        node_stats = (
            nodes.join(hint_sort_merge(degrees), "node", "left")
            .join(hint_sort_merge(roots), "node", "left")
            .selectExpr(
                "fingerprint",
                "copies - 1 + coalesce(partners, 0) AS n_links",
                "coalesce(root, node) AS root",
            )
        )
        return fingerprints.join(
            hint_sort_merge(node_stats), "fingerprint", "left"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
            "coalesce(root, vec_id) = vec_id AS kept",
        )

    def _fit(self, nodes: DataFrame, vectors: DataFrame) -> dict[int, VectorIndex]:
        """Fit one index per vector dimension present in a bounded random sample."""
        num_nodes = nodes.count()
        sample_key = uniform(self.seed, "index", "node")
        sampled = (
            nodes.filter(sample_key < 1.1 * self.sample_size / max(num_nodes, 1))
            .orderBy(sample_key, "node")
            .limit(self.sample_size)
        )
        fetched = _fetch_vectors(vectors, F.broadcast(sampled)).withColumn(
            "draw", sample_key
        )
        sample = fetched.toArrow().sort_by(
            [("draw", "ascending"), ("node", "ascending")]
        )
        lists_per_row = num_nodes / max(len(sample), 1) / self.list_size
        return {
            dim: VectorIndex.fit(
                _to_matrix(group["embedding"]),
                len(group) * lists_per_row,
                self.threshold,
                self.recall,
                self.seed,
            )
            for dim, group in _group_by_width(sample)
        }

    def _index(self, indexes: Mapping[int, VectorIndex], dim: int) -> VectorIndex:
        """Return the index for ``dim``, falling back to a single list for dimensions too rare to be sampled."""
        return indexes.get(dim) or VectorIndex.fit(
            np.ones((1, dim)), 1, self.threshold, self.recall, self.seed
        )

    def _search(self, nodes: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return rows of ``node``, a partial neighbour count (``partners``) and a ``root`` it is connected to."""
        indexes = self._fit(nodes, vectors)
        encoded = checkpoint(
            self._encode(indexes, vectors)
            .join(hint_sort_merge(nodes), VERSION_KEY)
            .dropDuplicates(VERSION_KEY)
        )
        screened = (
            self._tiles(encoded)
            .groupBy(*TILE_KEY)
            .applyInArrow(
                lambda key, tile: self._screen(
                    self._index(indexes, key[0].as_py()), key[1].as_py(), tile
                ),
                "width int, list_no bigint, tile bigint, node bigint, resides boolean, visits boolean",
            )
        )
        assignments = checkpoint(screened)
        candidates = encoded.select(*VERSION_KEY, "copies", "lists", "central")
        candidates = checkpoint(
            candidates.join(hint_sort_merge(assignments.select("node")), "node", "semi")
        )
        full_vectors = _fetch_vectors(
            vectors, broadcast_if_small(candidates.select(*VERSION_KEY))
        ).drop("version")
        joined = assignments.join(
            hint_sort_merge(candidates.drop("version")), "node"
        ).join(hint_sort_merge(full_vectors), "node")
        schema = "node bigint, partners bigint, root bigint"
        return joined.groupBy(*TILE_KEY).applyInArrow(
            lambda tile: self._compare(tile), schema
        )

    def _encode(
        self, indexes: Mapping[int, VectorIndex], vectors: DataFrame
    ) -> DataFrame:
        """Map each vector to its list ids, PQ code, sketch and both quantisation errors, without a shuffle."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                batch.slice(start, BLOCK_ROWS)
                for batch in batches
                for start in range(0, len(batch), BLOCK_ROWS)
            )
            for dim, rows in (
                group for block in blocks for group in _group_by_width(block)
            ):
                index = self._index(indexes, dim)
                unit_vectors = normalise_rows(_to_matrix(rows["embedding"]))
                list_ids = index.probed_lists(unit_vectors)
                (codes, code_errors), (sketches, sketch_errors) = index.encode(
                    unit_vectors, list_ids[:, 0]
                ), quantise_to_bytes(unit_vectors)
                encoded_columns = {
                    "lists": matrix_to_list_array(list_ids),
                    "in_reach": pa.array(
                        index.lists_in_reach(unit_vectors), pa.list_(pa.int64())
                    ),
                    "central": index.is_central(unit_vectors, list_ids[:, 0]),
                    "codes": matrix_to_list_array(codes.view(np.int8)),
                    "error": code_errors,
                    "sketch": matrix_to_list_array(sketches[:, :dim]),
                    "drift": sketch_errors,
                }
                yield pa.record_batch(
                    {name: rows[name] for name in VERSION_KEY} | encoded_columns
                )

        list_schema = "lists array<bigint>, in_reach array<bigint>, central boolean"
        encoded_schema = f"{list_schema}, codes array<tinyint>, error double, sketch array<tinyint>, drift float"
        return limit_arrow_batch_size(vectors).mapInArrow(
            encode_batches, f"node bigint, version bigint, {encoded_schema}"
        )

    def _tiles(self, encoded: DataFrame) -> DataFrame:
        """Return one row per node and tile. Queries carry their sketch, and only list members carry their PQ code."""
        list_id = F.explode(F.array_union("lists", "in_reach")).alias("list_no")
        probes = encoded.select("*", F.size("sketch").alias("width"), list_id).drop(
            "in_reach"
        )
        is_own_list = F.col("list_no") == F.col("lists")[0]
        grids = probes.groupBy("width", "list_no").agg(
            F.greatest(
                F.ceil(F.count_if(is_own_list) / self.tile_residents), F.lit(1)
            ).alias("grid_rows"),
            F.ceil(F.count("*") / self.tile_visitors).alias("grid_columns"),
        )
        oversized_lists = broadcast_if_small(
            checkpoint(grids.filter("grid_rows * grid_columns > 1"))
        )
        num_rows = F.coalesce("grid_rows", F.lit(1))
        num_columns = F.coalesce("grid_columns", F.lit(1))
        row = F.pmod(F.xxhash64("node"), num_rows)
        column = F.pmod(F.xxhash64("node"), num_columns)
        query_tiles = tiles_in_column(column, num_rows, num_columns)
        tiles = F.when(
            is_own_list, F.array_union(tiles_in_row(row, num_columns), query_tiles)
        ).otherwise(query_tiles)
        is_member = is_own_list & (
            F.call_function("div", F.col("tile"), num_columns) == row
        )
        is_query = F.col("tile") % num_columns == column
        return (
            probes.join(oversized_lists, ["width", "list_no"], "left")
            .withColumn("tile", F.explode(tiles))
            .select(
                *TILE_KEY,
                "node",
                *(
                    F.when(is_query, F.col(name)).alias(name)
                    for name in ("sketch", "drift")
                ),
                *(
                    F.when(is_member, F.col(name)).alias(name)
                    for name in ("codes", "error")
                ),
            )
        )

    def _screen(self, index: VectorIndex, list_id: int, tile: pa.Table) -> pa.Table:
        """Return the members and queries for which PQ distance bounds cannot rule out a match in this tile."""
        member_rows, query_rows = (
            np.flatnonzero(tile[name].is_valid().to_numpy())
            for name in ("error", "drift")
        )
        keep_member, keep_query = np.zeros((2, len(tile)), bool)
        if len(member_rows) and len(query_rows):
            codes = _to_matrix(tile["codes"].drop_null()).view(np.uint8)
            queries = normalise_rows(_to_matrix(tile["sketch"].drop_null()))
            sketch_errors = tile["drift"].drop_null().to_numpy()
            radii = (
                math.sqrt(2 - 2 * self.threshold)
                + tile["error"].drop_null().to_numpy()
                + LOOKUP_TOLERANCE
            )
            for block in (
                slice(start, start + BLOCK_ROWS)
                for start in range(0, len(query_rows), BLOCK_ROWS)
            ):
                in_range = (
                    index.distances(queries[block], list_id, codes)
                    - sketch_errors[block]
                    <= radii[:, None]
                )
                in_range &= member_rows[:, None] != query_rows[block]
                keep_member[member_rows] |= in_range.any(axis=1)
                keep_query[query_rows[block]] = in_range.any(axis=0)
        assignments = {name: tile[name] for name in (*TILE_KEY, "node")} | {
            "resides": keep_member,
            "visits": keep_query,
        }
        return pa.table(assignments).filter(keep_member | keep_query)

    def _compare(self, tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        member_rows, query_rows = np.hstack(
            [np.zeros((2, 0), np.int64), *self._pairs(tile)]
        )
        degrees = np.zeros(len(tile), np.int64)
        np.add.at(degrees, member_rows, copies[query_rows])
        np.add.at(degrees, query_rows, copies[member_rows])
        roots = np.arange(len(tile))
        leaves, leaf_roots = spanning_edges(member_rows, query_rows)
        roots[leaves] = leaf_roots
        return pa.table(
            {"node": nodes, "partners": degrees, "root": nodes[roots]}
        ).filter(degrees > 0)

    def _pairs(self, tile: pa.Table) -> Iterator[np.ndarray]:
        """Yield matching (member, query) row indices. Each pair is emitted by only one list, which is guaranteed to compare it."""
        member_rows, query_rows = (
            np.flatnonzero(tile[role].to_numpy()) for role in ("resides", "visits")
        )
        unit_vectors = normalise_rows(_to_matrix(tile["embedding"]))
        nodes = tile["node"].to_numpy()
        list_ids = _to_matrix(tile["lists"])
        is_central = tile["central"].to_numpy()

        def is_probe_guaranteed(members: np.ndarray, queries: np.ndarray) -> np.ndarray:
            guaranteed = is_central[members]
            guaranteed[~guaranteed] = (
                list_ids[queries[~guaranteed]] == list_ids[members[~guaranteed], :1]
            ).any(axis=1)
            return guaranteed

        for start in range(0, len(query_rows), BLOCK_ROWS):
            block = query_rows[start : start + BLOCK_ROWS]
            matches = np.nonzero(
                (unit_vectors[member_rows] @ unit_vectors[block].T >= self.threshold)
                & (member_rows[:, None] != block)
            )
            left = member_rows[matches[0]]
            right = block[matches[1]]
            found_forward = is_probe_guaranteed(left, right)
            found_reverse = is_probe_guaranteed(right, left)
            yield np.array([left, right])[
                :, found_forward & (~found_reverse | (nodes[left] < nodes[right]))
            ]


def _fetch_vectors(vectors: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the deduplicated vectors of the nodes in ``keys``."""
    return vectors.join(keys, VERSION_KEY, "semi").distinct()


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _group_by_width(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    dims = pc.list_value_length(rows["embedding"]).to_numpy()
    return ((int(dim), rows.filter(dims == dim)) for dim in np.unique(dims))
