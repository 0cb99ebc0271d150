"""k-nearest-neighbour search and classification using Euclidean distance over encoded rows.

The join strategy depends on the measured input sizes. A small training set is broadcast to the query partitions.
Otherwise, a small query set is broadcast to the training partitions. If both sides are large, they are
joined on feature-space cells. No step materializes the full cross join.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarefit.features import Features
from rarefit.models.nearest import TIE_DECIMALS, Block, nearest
from rarefit.models.neighbour_joins import CellIndex, scan_for_queries
from rarefit.models.points import Points
from rarefit.models.scoring import Classifier, map_encoding
from rarefit.operators.encoding import ENCODED, Encoder
from rarefit.operators.joins import hint_sort_merge
from rarefit.runtime import collect_if_small, ensure_parallelism, task_count
from rarefit.sources.folders import checkpoint

MAX_BROADCAST_ROWS = 10_000

# With at least twice this many tasks, each query's candidate neighbours are merged in two stages.
TASKS_PER_MERGE = 64

_NEIGHBOURS_TYPE = "array<struct<neighbour_id: bigint, label: int, distance: double>>"


def encode_training_rows(df: DataFrame, key_col: str, encoder: Encoder) -> DataFrame:
    return encoder.encode(
        df, F.col(key_col).cast("bigint").alias("neighbour_id"), "label"
    )


class NeighbourIndex:
    """An index for ``k``-nearest-neighbour search over encoded rows with a unique ``neighbour_id`` and a label.

    Set ``max_broadcast_rows`` to 0 to force every search to use the cell index.
    """

    def __init__(
        self,
        train_df: DataFrame,
        encoder: Encoder,
        k: int,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        self.training = train_df
        self.encoder = encoder
        self.k = k
        self._max_broadcast_rows = max_broadcast_rows
        self._shared_block = None
        if (train_table := collect_if_small(train_df, max_broadcast_rows)) is not None:
            self._shared_block = train_df.sparkSession.sparkContext.broadcast(
                tuple(Block.of(train_table, k))
            )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_col: str,
        features: Features,
        k: int,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> NeighbourIndex:
        """Fit an encoder on labelled rows and index them. ``key_col`` must hold unique integers."""
        encoder = Encoder.fit(df, features)
        return cls(
            encode_training_rows(df, key_col, encoder), encoder, k, max_broadcast_rows
        )

    def encode_queries(self, df: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Encode raw rows and add a ``status`` column. Rows that are not 'ok' get null ``numbers``."""
        encoded_df = self.encoder.encode(
            df, *keep_cols, self.encoder.status().alias("status")
        )
        return encoded_df.withColumn(
            "numbers", F.expr("if(status = 'ok', numbers, NULL)")
        )

    def with_neighbours(self, encoded_df: DataFrame, recall: float = 1.0) -> DataFrame:
        """Replace the encoded columns with ``neighbours``: ``(neighbour_id, label, distance)``, nearest first.

        Rows with null ``numbers`` get an empty array. With ``recall`` below 1, only that fraction of each array is
        guaranteed to be exact; the rest are the nearest candidates found during the search.
        """
        if self._shared_block is not None:
            return self._look_up_in_place(encoded_df)
        keyed_df = checkpoint(
            encoded_df.withColumn("_query", F.monotonically_increasing_id())
        )
        queries_df = keyed_df.filter("numbers IS NOT NULL").selectExpr(
            "_query AS query", *ENCODED
        )
        if (
            query_table := collect_if_small(queries_df, self._max_broadcast_rows)
        ) is not None:
            pairs_df = scan_for_queries(
                ensure_parallelism(self.training), query_table, self.k
            )
            if (num_salts := task_count(pairs_df.sparkSession) // TASKS_PER_MERGE) > 1:
                pairs_df = self._nearest_first(
                    pairs_df, F.pmod(F.xxhash64("neighbour_id"), F.lit(num_salts))
                )
        else:
            num_exact = max(1, math.ceil(round(recall * self.k, 9)))
            pairs_df = self._cells.search(queries_df, num_exact)
        ranked_df = self._nearest_first(pairs_df)
        entry = F.expr(
            "struct(place, struct(neighbour_id, label, sqrt(squared) AS distance) AS found)"
        )
        sorted_neighbours = F.sort_array(F.collect_list(entry))["found"]
        neighbours_df = ranked_df.groupBy(F.col("query").alias("_query")).agg(
            sorted_neighbours.alias("neighbours")
        )
        joined_df = (
            keyed_df.drop(*ENCODED)
            .join(hint_sort_merge(neighbours_df), "_query", "left")
            .drop("_query")
        )
        return joined_df.withColumn(
            "neighbours", F.expr("coalesce(neighbours, array())")
        )

    def _nearest_first(self, pairs_df: DataFrame, *salt: Column) -> DataFrame:
        """Keep the ``k`` nearest pairs per query (and per ``salt``, if given), with their rank in ``place``."""
        window = Window.partitionBy("query", *salt).orderBy(
            F.rint(F.col("squared") * 10**TIE_DECIMALS), "neighbour_id"
        )
        return pairs_df.withColumn("place", F.row_number().over(window)).filter(
            f"place <= {self.k}"
        )

    @cached_property
    def _cells(self) -> CellIndex:
        return CellIndex(self.training, self.encoder.features, self.k)

    def _look_up_in_place(self, encoded_df: DataFrame) -> DataFrame:
        broadcast, k = self._shared_block, self.k

        def find_neighbours(batch: pa.RecordBatch) -> pa.Array:
            valid_idx = np.flatnonzero(batch["numbers"].is_valid())
            pairs = nearest(
                Points.of(batch.take(valid_idx)), Block(*broadcast.value), k
            )
            fields = {
                "neighbour_id": pairs.neighbour_id,
                "label": pairs.label,
                "distance": np.sqrt(pairs.squared),
            }
            offsets = np.searchsorted(
                valid_idx[pairs.query], np.arange(len(batch) + 1)
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, pa.record_batch(fields).to_struct_array()
            )

        return map_encoding(encoded_df, "neighbours", _NEIGHBOURS_TYPE, find_neighbours)


def explode_neighbours(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``neighbours`` into one row per neighbour, with a 1-based ``neighbour_no``."""
    exploded_df = df.select(
        *keep_cols, F.posexplode("neighbours").alias("place", "neighbour")
    )
    return exploded_df.selectExpr(
        *keep_cols, "place + 1 AS neighbour_no", "neighbour.*"
    )


def vote(k: int, weights: str) -> Column:
    """Return the fraction of votes for class 1 among the first ``k`` ``neighbours``, or null if there are none.

    'uniform' weights neighbours equally. 'distance' weights each by 1 / distance; if any are at distance 0,
    only those are counted.
    """
    if weights not in ("uniform", "distance"):
        raise ValueError(f"weights must be 'uniform' or 'distance', not {weights!r}")
    distance_weight = "if(neighbours[0].distance = 0, double(n.distance = 0), 1 / least(n.distance, 1e300))"
    weight = "1D" if weights == "uniform" else distance_weight
    return F.expr(f"""try_divide(
            reduce(slice(neighbours, 1, {k}), 0D, (total, n) -> if(n.label = 1, total + {weight}, total)),
            reduce(slice(neighbours, 1, {k}), 0D, (total, n) -> total + {weight}))""")


def majority_class(probability: Column) -> Column:
    """Return 1 if class 1 has a strict majority, otherwise 0. Ties resolve to 0."""
    return (F.rint(probability * 10**TIE_DECIMALS) > 10**TIE_DECIMALS // 2).cast("int")


class KnnClassifier(Classifier):
    """A classifier that labels each row by the ``vote`` of its nearest neighbours in an index."""

    def __init__(self, index: NeighbourIndex, weights: str = "uniform"):
        self.index = index
        self.weights = weights
        self.encoder = index.encoder

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        scored_df = self.index.with_neighbours(encoded_df).withColumn(
            "probability", vote(self.index.k, self.weights)
        )
        return scored_df.withColumn(
            "prediction", majority_class(F.col("probability"))
        ).drop("neighbours")

    def score(self, df: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Encode and score raw rows, adding ``status``. Both model outputs are null unless the status is 'ok'."""
        return self.predict(self.index.encode_queries(df, *keep_cols))
