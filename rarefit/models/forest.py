"""Random forests using Gini impurity, trained from distributed counts on tables of any size.

``Forest`` is the model tuned by searches and studies. It supports any depth and ``min_samples_split``, and its
candidates share passes over the data. ``BalancedForest`` is a single shallow, class-weighted forest trained on a full
table. ``MllibForest`` is its MLlib equivalent, which takes far more time and memory to train.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rarefit.features import Features
from rarefit.functions.chance import DEFAULT_SEED, seeded_hash
from rarefit.models.growth import Growth
from rarefit.models.linear import balanced_weights
from rarefit.models.points import Points
from rarefit.models.scoring import Classifier, map_encoding
from rarefit.models.shallow import MAX_SHALLOW_DEPTH, ShallowGrowth
from rarefit.models.splits import Bins, Nodes, Rules
from rarefit.models.trees import Trees
from rarefit.operators.encoding import (
    Encoder,
    fit_levels_and_count_classes,
    with_sparse_vectors,
)
from rarefit.operators.ordering import BUCKET, with_running_totals
from rarefit.runtime import ensure_parallelism, task_count
from rarefit.sources.folders import checkpoint

# Number of quantiles, computed over all training rows, used as split thresholds for each numeric feature.
QUANTILES = 128

MAX_MLLIB_DEPTH = 30
LEVELS_PER_CHECKPOINT = 16
ROWS_PER_PARTITION = 1 << 18
MIN_PARTITIONS = 8

# Tells MLlib the number of classes, which it would otherwise scan for.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestParams:
    """Forest hyperparameters. ``max_features`` is 'all' or 'sqrt' (rounded down); ``max_depth=None`` is unlimited."""

    bootstrap: bool = True
    max_depth: int | None = None
    max_features: str = "sqrt"
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    n_estimators: int = 100

    def __post_init__(self) -> None:
        if (
            self.max_features not in ("all", "sqrt")
            or min(self.min_samples_leaf, self.n_estimators) < 1
        ):
            raise ValueError(f"unsupported forest: {self}")

    def features_per_split(self, num_features: int) -> int:
        return (
            num_features
            if self.max_features == "all"
            else max(1, math.isqrt(num_features))
        )

    @property
    def growth(self) -> tuple:
        """The parameters that affect split selection. The others only prune trees or limit their number."""
        return self.bootstrap, self.max_features, self.min_samples_leaf


def covering_forest(candidates: Sequence[ForestParams]) -> ForestParams:
    """Return the parameters of the smallest forest that can be pruned to each candidate sharing a ``growth`` key."""
    depths = [candidate.max_depth for candidate in candidates]
    return replace(
        candidates[0],
        max_depth=None if None in depths else max(depths),
        n_estimators=max(candidate.n_estimators for candidate in candidates),
    )


def grow_forests(
    df: DataFrame,
    key_cols: Sequence[str],
    encoder: Encoder,
    candidates: Sequence[ForestParams],
    seed: int,
) -> dict[tuple, Trees]:
    """Train one covering forest per distinct ``growth`` key. ``key_cols`` must uniquely identify each row."""
    growth_keys = list(dict.fromkeys(candidate.growth for candidate in candidates))
    covering_params = [
        covering_forest([params for params in candidates if params.growth == key])
        for key in growth_keys
    ]
    encoded_df = checkpoint(
        ensure_parallelism(
            encoder.encode(
                df, "label", seeded_hash(seed, "bootstrap", *key_cols).alias("ticket")
            )
        )
    )
    bins = Bins(
        _quantiles(encoded_df, len(encoder.centers)),
        [len(levels) for levels in encoder.levels],
    )
    rules = Rules(
        np.array(
            [params.features_per_split(encoder.width) for params in covering_params]
        ),
        np.array([params.min_samples_leaf for params in covering_params]),
        np.array(
            [
                np.inf if params.max_depth is None else params.max_depth
                for params in covering_params
            ]
        ),
    )
    bootstrap, tree_counts = np.array(
        [[params.bootstrap, params.n_estimators] for params in covering_params]
    ).T
    nodes = Growth(bins, rules, bootstrap, tree_counts).grow(encoded_df, seed)
    return {
        key: _build_trees(nodes, nodes.forest == forest_id, bins)
        for forest_id, key in enumerate(growth_keys)
    }


def _quantiles(encoded_df: DataFrame, num_numeric: int) -> list[np.ndarray]:
    """Compute exact quantiles: rank distinct values by range partition and collect only those next to a quantile."""
    if not num_numeric:
        return []
    values_df = encoded_df.select(
        F.posexplode("numbers").alias("slot", "value")
    ).filter("value IS NOT NULL")
    counts_df = values_df.groupBy("slot", "value").agg(F.count("*").alias("copies"))
    partitioned_df = counts_df.repartitionByRange(
        task_count(encoded_df.sparkSession), "slot", "value"
    )
    bucketed_df = checkpoint(partitioned_df.withColumn(BUCKET, F.spark_partition_id()))
    ranked_df = with_running_totals(bucketed_df, ["slot"], ["value"], ["copies"])
    probabilities = np.arange(QUANTILES) / QUANTILES

    def is_adjacent_to_quantile(probability: Column) -> Column:
        rank = probability * (F.col("copies_total") - 1)
        return (F.ceil(rank) >= F.col("copies_so_far") - F.col("copies")) & (
            rank < F.col("copies_so_far")
        )

    def interpolate_quantiles(rows: list[Row]) -> np.ndarray:
        if not rows:
            return np.zeros(0)
        cum_counts = np.array([row.copies_so_far for row in rows])
        values = np.array([row.value for row in rows])
        ranks = probabilities * (rows[0].copies_total - 1)
        low, high = (
            values[np.searchsorted(cum_counts, fn(ranks), side="right")]
            for fn in (np.floor, np.ceil)
        )
        return np.unique(
            np.where(low == high, low, (1 - ranks % 1) * low + ranks % 1 * high)
        )

    quantile_rows = ranked_df.filter(
        F.exists(F.lit(probabilities.tolist()), is_adjacent_to_quantile)
    ).collect()
    quantile_rows.sort(key=lambda row: row.copies_so_far)
    return [
        interpolate_quantiles([row for row in quantile_rows if row.slot == slot])
        for slot in range(num_numeric)
    ]


def _build_trees(
    nodes: Nodes, mask: np.ndarray, bins: Bins, negative_weight: float = 1.0
) -> Trees:
    subset = nodes.take(mask)
    left = (np.cumsum(mask, dtype=np.int32) - 1).take(subset.left, mode="clip")
    proba = subset.counts[:, 2] / np.maximum(
        negative_weight * subset.counts[:, 1] + subset.counts[:, 2], 1
    )
    feature = bins.feature[subset.split].astype(np.int32)
    return Trees(
        subset.depth,
        subset.counts[:, 0].copy(),
        proba,
        feature,
        bins.threshold[subset.split],
        left,
        left + 1,
    )


def evaluate_candidates(
    forests: dict[tuple, Trees],
    candidates: Sequence[ForestParams],
    encoded_df: DataFrame,
    num_features: int,
) -> list[float]:
    """Return each candidate's accuracy on labelled rows, using one broadcast of the trees and a single pass."""
    broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        {key: tuple(trees) for key, trees in forests.items()}
    )

    def predict_all(batch: pa.RecordBatch) -> pa.Array:
        unpruned = {key: Trees(*fields) for key, fields in broadcast.value.items()}
        pruned = (
            unpruned[p.growth].cut_back(p.max_depth, p.min_samples_split)
            for p in candidates
        )
        probas = [
            trees.vote(Points.of(batch), num_features, p.n_estimators)
            for trees, p in zip(pruned, candidates)
        ]
        return pa.array(list(np.transpose(probas) > 0.5), pa.list_(pa.bool_()))

    votes_df = map_encoding(encoded_df, "votes", "array<boolean>", predict_all).select(
        "label", F.posexplode("votes")
    )
    accuracy_rows = sorted(
        votes_df.groupBy("pos").agg(F.expr("avg(int(int(col) = label))")).collect()
    )
    broadcast.destroy()
    return [accuracy for _, accuracy in accuracy_rows]


@dataclass(frozen=True)
class MllibForest(Classifier):
    """A random forest trained by MLlib on a table of any size. Scoring runs in the JVM."""

    encoder: Encoder
    model: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        features: Features,
        params: ForestParams,
        seed: int = DEFAULT_SEED,
    ) -> MllibForest:
        """Train the forest on all of ``df`` with balanced class weights. Trees need no feature scaling.

        MLlib draws bootstrap samples per partition, so rows are first repartitioned by their unique ``key_cols`` and
        sorted by category codes and key. The forest then depends only on the data, not on file layout or cluster.
        """
        if params.min_samples_split > 2 or params.max_depth not in range(
            MAX_MLLIB_DEPTH + 1
        ):
            raise ValueError(
                f"MLlib needs a max_depth of at most {MAX_MLLIB_DEPTH} and has no min_samples_split"
            )
        encoder, class_counts = fit_levels_and_count_classes(df, features)
        # Multiples of 1/4096 sum exactly in any order, so equally good splits tie in every run.
        weights = [
            round(weight * 4096) / 4096 for weight in balanced_weights(class_counts)
        ]
        num_partitions = max(
            MIN_PARTITIONS, math.ceil(sum(class_counts) / ROWS_PER_PARTITION)
        )
        sorted_df = (
            encoder.encode(df, *key_cols, "label")
            .repartition(num_partitions, *key_cols)
            .sortWithinPartitions("codes", *key_cols)
        )
        train_df = checkpoint(sorted_df).select(
            F.col("label").alias("label", metadata=_BINARY_LABEL_METADATA),
            F.lit(weights)[F.col("label")].alias("weight"),
            array_to_vector(encoder.dense()).alias("_features"),
        )
        estimator = RandomForestClassifier(
            featuresCol="_features",
            weightCol="weight",
            rawPredictionCol="",
            predictionCol="",
            impurity="gini",
            numTrees=params.n_estimators,
            bootstrap=params.bootstrap,
            maxDepth=params.max_depth,
            featureSubsetStrategy=str(params.features_per_split(encoder.width)),
            minInstancesPerNode=params.min_samples_leaf,
            cacheNodeIds=True,
            checkpointInterval=LEVELS_PER_CHECKPOINT,
            seed=seed,
        )
        return cls(encoder, estimator.fit(train_df))

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Replace the encoded columns with ``probability`` (of class 1, averaged over trees) and ``prediction``."""
        vectors_df = with_sparse_vectors(
            encoded_df, self.encoder.indicator_count, "_features"
        )
        scored_df = self.model.transform(vectors_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
        return scored_df.drop("_features").withColumn(
            "prediction", F.expr("int(probability > 0.5)")
        )


class Forest(Classifier):
    """A trained random forest, pruned to ``params`` and broadcast for scoring."""

    def __init__(
        self, spark: SparkSession, encoder: Encoder, trees: Trees, params: ForestParams
    ):
        self.encoder = encoder
        self.params = params
        self.trees = trees.cut_back(params.max_depth, params.min_samples_split)
        self._shared_trees = spark.sparkContext.broadcast(tuple(self.trees))

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        encoder: Encoder,
        params: ForestParams,
        seed: int = DEFAULT_SEED,
    ) -> Forest:
        """Train a forest on a class-balanced dataset."""
        return cls(
            df.sparkSession,
            encoder,
            grow_forests(df, key_cols, encoder, [params], seed)[params.growth],
            params,
        )

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Replace the encoded columns with ``probability`` and ``prediction``, both null if a feature is not finite."""
        broadcast = self._shared_trees
        num_features = self.encoder.width
        num_trees = self.params.n_estimators

        def predict_proba(batch: pa.RecordBatch) -> pa.Array:
            points = Points.of(batch)
            probas = Trees(*broadcast.value).vote(points, num_features, num_trees)
            return pa.array(probas, mask=~np.isfinite(points.numbers).all(axis=1))

        scored_df = map_encoding(encoded_df, "probability", "double", predict_proba)
        return scored_df.withColumn("prediction", F.expr("int(probability > 0.5)"))


class BalancedForest(Forest):
    """A shallow forest for tables of any size that uses class weights instead of resampling."""

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        features: Features,
        params: ForestParams,
        seed: int = DEFAULT_SEED,
        precomputed: tuple[Encoder, Sequence[int]] | None = None,
    ) -> BalancedForest:
        """Train the forest on all of ``df`` with balanced class weights. Trees need no feature scaling.

        Bootstrap sampling hashes the unique ``key_cols``, so it is independent of file layout and cluster.
        Pass the fitted encoder and class counts as ``precomputed`` to avoid a scan.
        """
        if params.max_depth not in range(MAX_SHALLOW_DEPTH + 1):
            raise ValueError(
                f"a balanced forest needs a max_depth of at most {MAX_SHALLOW_DEPTH}"
            )
        encoder, class_counts = precomputed or fit_levels_and_count_classes(
            df, features
        )
        encoder, (negative_weight, positive_weight) = (
            encoder.unscaled(),
            balanced_weights(class_counts),
        )
        bins = Bins(
            _quantiles(encoder.encode(df), len(encoder.centers)),
            [len(levels) for levels in encoder.levels],
        )
        limits = (
            params.features_per_split(encoder.width),
            params.min_samples_leaf,
            params.max_depth,
        )
        rules = Rules(*np.array(limits)[:, None], negative_weight / positive_weight)
        encoded_df = ensure_parallelism(
            encoder.encode(
                df, "label", seeded_hash(seed, "bootstrap", *key_cols).alias("ticket")
            )
        )
        nodes = ShallowGrowth(bins, rules, params.bootstrap, params.n_estimators).grow(
            encoded_df, seed, sum(class_counts)
        )
        return cls(
            df.sparkSession,
            encoder,
            _build_trees(nodes, nodes.forest == 0, bins, rules.negative_weight),
            params,
        )
