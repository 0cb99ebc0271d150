"""Detect near-duplicate documents using DartMinHash signatures, LSH banding and exact verification.

Documents that share a signature band fall into the same bucket. Buckets are never expanded into all their pairs:

1. Exact duplicates are collapsed into one node before any join.
2. Members with too many unique shingles to reach the threshold with any other member are pruned. This empties the
   buckets of documents that merely share a passage.
3. Each remaining member is compared with the bucket's pivot, its most representative member. This connects a group
   of near duplicates in linear time.
4. Members still outside their bucket's largest cluster are compared with the whole bucket, in tiles of bounded
   size. Pairs within a cluster need no comparison, so the clusters match those of an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefit.llm import darts
from rarefit.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    matrix_to_list_array,
    iter_text_slices,
    spanning_edges,
)
from rarefit.llm.components import connected_components
from rarefit.llm.frames import (
    limit_arrow_batch_size,
    deduplicate_by_id,
    aggregate_for_skew_join,
    text_or_empty,
    tiles_in_column,
    tiles_in_row,
)
from rarefit.operators.joins import broadcast_if_small, hint_sort_merge
from rarefit.sources.folders import checkpoint

# Fixed load added to each document's shingle count, which bounds the number of short documents per tile.
DOCUMENT_LOAD = 1000


@dataclass(frozen=True)
class NearDuplicates:
    """Links texts whose shingles of ``shingle_words`` lower-case words reach a weighted Jaccard ``threshold``.

    Shingles are weighted by their frequency in the text. A pair with similarity s shares a bucket with probability
    1 - (1 - s ** band_size) ** bands, by default 0.99995 at 0.8. No pair below the threshold is linked.
    ``tile_load`` is the approximate number of shingles on each side of one comparison task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    tile_load: int = 250_000

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with ``class_id`` (its cluster's minimum id) and ``kept`` (true for that id).

        A text shorter than one shingle matches only texts with the same words. Null and blank texts match nothing.
        Rows with the same id are deduplicated by keeping the one with the smallest text hash. Rows with a null id
        are dropped, and columns other than ``doc_id`` and ``text`` are ignored.
        """
        rows = documents.select(
            F.col("doc_id").cast("bigint"),
            F.xxhash64("text").alias("version"),
            text_or_empty().alias("text"),
        ).filter("doc_id IS NOT NULL")
        sketches = checkpoint(self._sketches(rows))
        representative = F.min(
            F.struct(F.col("doc_id").alias("node"), "version", "load", "buckets")
        ).alias("first")
        nodes = checkpoint(
            sketches.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(representative)
            .select("fingerprint", "first.*")
        )
        roots = self._components(nodes, rows)
        fingerprint_roots = nodes.join(
            hint_sort_merge(roots), "node", "left"
        ).selectExpr("fingerprint", "coalesce(root, node) AS root")
        class_id = F.coalesce("root", "doc_id")
        clusters = sketches.join(
            hint_sort_merge(fingerprint_roots), "fingerprint", "left"
        ).withColumn("class_id", class_id)
        return clusters.select(
            "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept")
        )

    def drop(self, documents: DataFrame) -> DataFrame:
        """Deduplicate to the minimum-id row of each cluster, with all its columns. Rows with a null id are all kept."""
        canonical_ids = hint_sort_merge(
            self.classes(documents).filter("kept").select("doc_id")
        )
        deduplicated = deduplicate_by_id(documents, "doc_id", "text").join(
            canonical_ids, "doc_id", "semi"
        )
        return documents.filter("doc_id IS NULL").unionByName(deduplicated)

    def _sketches(self, rows: DataFrame) -> DataFrame:
        @F.arrow_udf(
            "fingerprint array<bigint>, shingles bigint, buckets array<bigint>"
        )
        def sketch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._sketch(chunk) for chunk in iter_text_slices(texts)]
            )

        row = F.struct("version", sketch("text").alias("sketch"))
        sketched = limit_arrow_batch_size(rows).select("doc_id", row.alias("row"))
        return (
            sketched.groupBy("doc_id")
            .agg(F.min("row").alias("row"))
            .selectExpr(
                "doc_id",
                "row.version",
                "if(row.sketch.shingles > 0, row.sketch.fingerprint, NULL) AS fingerprint",
                f"row.sketch.shingles + {DOCUMENT_LOAD} AS load",
                "row.sketch.buckets",
            )
        )

    def _sketch(self, texts: pa.Array) -> pa.Array:
        shingle_sets = darts.shingles(texts, self.shingle_words)
        buckets = darts.band_keys(
            darts.minhash_signatures(shingle_sets, self.bands * self.band_size),
            self.bands,
        )
        fields = {
            "fingerprint": matrix_to_list_array(
                shingle_sets.fingerprints().view(np.int64)
            ),
            "shingles": pa.array(shingle_sets.masses.astype(np.int64)),
            "buckets": matrix_to_list_array(buckets.view(np.int64)),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _components(self, nodes: DataFrame, rows: DataFrame) -> DataFrame:
        banded = nodes.select(F.explode("buckets").alias("bucket"), "node", "load")
        bucket_stats = aggregate_for_skew_join(
            banded,
            "bucket",
            F.count("*").alias("members"),
            F.min("load").alias("least_load"),
        )
        collisions = checkpoint(
            banded.join(bucket_stats.filter("members > 1"), "bucket")
        )

        candidate_keys = nodes.join(
            hint_sort_merge(collisions.select("node").distinct()), "node", "semi"
        ).select("node", "version")
        candidates = broadcast_if_small(checkpoint(candidate_keys))
        candidate_rows = rows.withColumnRenamed("doc_id", "node").join(
            candidates, candidate_keys.columns, "semi"
        )
        texts = checkpoint(candidate_rows.select("node", "text").distinct())

        eligible = checkpoint(self._without_hopeless(collisions, texts))
        pivot = F.min(F.struct("own", "node"))["node"].alias("pivot")
        pivots = aggregate_for_skew_join(
            eligible, "bucket", pivot, F.count("*").alias("members")
        ).filter("members > 1")
        members = checkpoint(
            eligible.join(pivots, "bucket").select("bucket", "node", "load", "pivot")
        )

        pivot_groups = members.selectExpr(
            "pivot AS meeting", "node", "load", "node AS label", "node = pivot AS asks"
        )
        roots = connected_components(self._links(pivot_groups.distinct(), texts))
        unresolved = _unresolved_bucket_members(members.filter("node != pivot"), roots)
        return connected_components(roots.unionByName(self._links(unresolved, texts)))

    def _without_hopeless(self, collisions: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune bucket members that cannot reach the threshold, and add ``own``, the weight of their unique shingles.

        A pair with total weights a and b needs an overlap of (a + b) * t / (1 + t), to which unique shingles cannot
        contribute. Buckets with two members are cheaper to compare than to prune.
        """

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes = np.asarray(batch["node"])
                for chunk in iter_text_slices(batch["text"]):
                    shingle_sets = darts.shingles(chunk, self.shingle_words)
                    columns = [
                        nodes[offsets_to_parent_indices(shingle_sets.offsets)],
                        shingle_sets.elements.view(np.int64),
                        shingle_sets.weights,
                    ]
                    yield pa.record_batch(columns, ["node", "shingle", "weight"])
                    nodes = nodes[len(chunk) :]

        large_bucket_texts = texts.join(
            hint_sort_merge(collisions.filter("members > 2").select("node").distinct()),
            "node",
            "semi",
        )
        by_shingle = large_bucket_texts.mapInArrow(
            explode_shingles, "node long, shingle long, weight long"
        ).groupBy("shingle")
        shingle_stats = by_shingle.agg(
            F.count("*").alias("texts"),
            *(F.max(name).alias(name) for name in ("node", "weight")),
        )
        unique_weights = (
            shingle_stats.filter("texts = 1")
            .groupBy("node")
            .agg(F.sum("weight").alias("own"))
        )

        members = collisions.join(
            hint_sort_merge(unique_weights), "node", "left"
        ).fillna({"own": 0})
        total_weight = F.col("load") - DOCUMENT_LOAD
        min_total_weight = F.col("least_load") - DOCUMENT_LOAD
        similarity_upper_bound = (total_weight - F.col("own")) / (
            min_total_weight + F.col("own")
        )
        eligible = members.filter(
            (F.col("members") == 2) | (similarity_upper_bound >= self.threshold)
        )
        return eligible.select("bucket", "node", "load", "own")

    def _links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges between labels by comparing query nodes (``asks``) with their whole group (``meeting``)."""
        members = checkpoint(members)

        def count_splits(condition: str, name: str):
            splits_by_load = F.ceil(
                F.sum(F.expr(f"if({condition}, load, 0)")) / self.tile_load
            )
            return F.least(splits_by_load, F.count_if(F.expr(condition))).alias(name)

        num_rows = F.col("grid_rows")
        num_columns = F.col("grid_columns")
        grids = aggregate_for_skew_join(
            members,
            "meeting",
            count_splits("asks", "grid_rows"),
            count_splits("true", "grid_columns"),
        )
        row = F.pmod(F.xxhash64("node"), num_rows)
        column = F.pmod(F.xxhash64("node"), num_columns)
        candidate_tiles = tiles_in_column(column, num_rows, num_columns)
        tiles = F.when(
            F.col("asks"),
            F.array_union(tiles_in_row(row, num_columns), candidate_tiles),
        ).otherwise(candidate_tiles)
        roles = {
            "asks": F.col("asks") & (F.expr("tile div grid_columns") == row),
            "answers": F.col("tile") % num_columns == column,
        }
        tiled = (
            members.join(grids, "meeting")
            .withColumn("tile", F.explode(tiles))
            .withColumns(roles)
        )
        with_texts = tiled.select("meeting", "tile", "node", "label", *roles).join(
            hint_sort_merge(texts), "node"
        )
        return with_texts.groupBy("meeting", "tile").applyInArrow(
            lambda tile: self._compare(tile), "node long, root long"
        )

    def _compare(self, tile: pa.Table) -> pa.Table:
        """Return spanning edges that connect the labels of all similar query-candidate pairs in a tile."""
        shingle_sets = [
            darts.shingles(chunk, self.shingle_words)
            for chunk in iter_text_slices(tile["text"].combine_chunks())
        ]
        vocabulary, shingle_ids = np.unique(
            np.concatenate([chunk.elements for chunk in shingle_sets]),
            return_inverse=True,
        )
        weights = np.concatenate([chunk.weights for chunk in shingle_sets])
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(chunk.offsets) for chunk in shingle_sets])
        )
        total_weights = np.add.reduceat(weights, offsets[:-1])
        labels = tile["label"].to_numpy()

        candidates = np.flatnonzero(tile["answers"].to_numpy())
        lengths = np.diff(offsets)[candidates]
        indices = concat_ranges(offsets[candidates], lengths)
        starts = lengths_to_offsets(lengths)[:-1]
        candidate_shingles = shingle_ids[indices]
        candidate_weights = weights[indices]
        query_weights = np.zeros(len(vocabulary), np.int64)
        edges = [np.zeros((2, 0), np.int64)]
        for query in np.flatnonzero(tile["asks"].to_numpy()):
            query_slice = slice(offsets[query], offsets[query + 1])
            query_weights[shingle_ids[query_slice]] = weights[query_slice]
            intersection = np.add.reduceat(
                np.minimum(query_weights[candidate_shingles], candidate_weights), starts
            )
            query_weights[shingle_ids[query_slice]] = 0
            similarity = intersection / (
                total_weights[query] + total_weights[candidates] - intersection
            )
            matched_labels = np.unique(labels[candidates[similarity >= self.threshold]])
            edges.append(
                np.array([np.full_like(matched_labels, labels[query]), matched_labels])
            )
        return pa.table(list(spanning_edges(*np.hstack(edges))), ["node", "root"])


def _unresolved_bucket_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets spanning several clusters. Identical buckets form one comparison group."""
    labelled = members.join(hint_sort_merge(roots), "node", "left").withColumn(
        "label", F.coalesce("root", "node")
    )
    clusters = labelled.groupBy("bucket", "label").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("nodes")
    )
    buckets = aggregate_for_skew_join(
        clusters,
        "bucket",
        F.count("*").alias("classes"),
        F.max(F.struct("size", "label"))["label"].alias("largest"),
        F.bit_xor("nodes").alias("meeting"),
    )
    unresolved = labelled.join(buckets.filter("classes > 1"), "bucket")
    return unresolved.selectExpr(
        "meeting", "node", "load", "label", "label != largest AS asks"
    ).distinct()
