import numpy as np
import pandas as pd
import pytest

from rarefit.features import Features
from rarefit.models import tuning as searching
from rarefit.models.forest import (
    QUANTILES,
    Forest,
    ForestParams,
    MllibForest,
    _quantiles,
    grow_forests,
)
from rarefit.models.points import Points
from rarefit.operators.encoding import Encoder
from rarefit.operators.sampling import with_folds
from rarefit.plans import tuning
from rarefit.sources.tables import FEATURES, read_usable_responses
from tests.support import write_table


@pytest.fixture(scope="module")
def forms(spark, rough_dir):
    return read_usable_responses(spark, rough_dir)


def weighted_gini_impurity(labels, left_mask):
    return sum(mask.sum() * labels[mask].var() for mask in (left_mask, ~left_mask))


def test_nodes_use_best_gini_split_and_leaves_are_unsplittable(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"x": rng.normal(size=60), "y": rng.integers(0, 3, 60)})
    pdf["kind"] = rng.choice([None, *"abc"], 60)
    labels = (rng.normal(size=60) + pdf.x > 0).astype(int).to_numpy()
    df = spark.createDataFrame(pdf.assign(id=range(60), label=labels))
    encoder = Encoder.fit(df, Features(("x", "y", "kind"), ("x", "y")))
    matrix = Points.of(encoder.encode(df.orderBy("id")).toArrow()).dense(encoder.width)
    candidates = [
        ForestParams(False, None, "all", min_leaf, n_estimators=3)
        for min_leaf in range(1, 5)
    ]
    for (*_, min_leaf), trees in grow_forests(
        df, ["id"], encoder, candidates, 42
    ).items():
        node_queue = [(root, np.arange(60)) for root in range(3)]
        for node, indices in node_queue:
            assert (trees.rows[node], trees.share[node]) == (
                len(indices),
                pytest.approx(labels[indices].mean()),
            )
            splits = [
                column <= value
                for column in matrix[indices].T
                for value in np.unique(column)
            ]
            valid_splits = [
                mask
                for mask in splits
                if min_leaf <= mask.sum() <= len(indices) - min_leaf
            ]
            assert (trees.feature[node] >= 0) == bool(
                valid_splits and 0 < trees.share[node] < 1
            )
            if trees.feature[node] >= 0:
                left_mask = (
                    matrix[indices, trees.feature[node]] <= trees.threshold[node]
                )
                min_impurity = min(
                    weighted_gini_impurity(labels[indices], mask)
                    for mask in valid_splits
                )
                assert weighted_gini_impurity(
                    labels[indices], left_mask
                ) == pytest.approx(min_impurity, abs=1e-12)
                node_queue += [
                    (trees.left[node], indices[left_mask]),
                    (trees.right[node], indices[~left_mask]),
                ]
        assert len(node_queue) == len(trees.depth)


@pytest.mark.parametrize("size", [1, 50, 30_000])
def test_thresholds_match_exact_quantiles(spark, size):
    encoded_df = spark.range(size).selectExpr(
        "array(double(id * id), id % 7, 3) AS numbers", "xxhash64(id) AS ticket"
    )
    ids = np.arange(size)
    probabilities = np.arange(QUANTILES) / QUANTILES
    for actual, values in zip(
        _quantiles(encoded_df, 3), (ids * ids, ids % 7, np.full(size, 3)), strict=True
    ):
        np.testing.assert_allclose(
            actual, np.unique(np.quantile(values, probabilities)), rtol=1e-12
        )


def test_mllib_forest_rejects_unlimited_depth(forms):
    with pytest.raises(ValueError, match="at most 30"):
        MllibForest.fit(forms, ["row_id"], FEATURES, ForestParams(max_depth=None))


def test_all_96_grid_candidates_beat_random_baseline(spark, small_dir):
    result = (
        tuning.grid_search_forest(spark, small_dir).orderBy("candidate_no").collect()
    )
    assert (
        result[0][:7] == (0, True, None, "all", 1, 2, 50)
        and result[1].n_estimators == 100
    )
    assert result[-1][:7] == (95, False, 20, "sqrt", 2, 5, 100)
    mean_scores = [candidate.mean_accuracy for candidate in result]
    assert min(mean_scores) > 0.6 and max(mean_scores) > 0.7
    assert [candidate.candidate_no for candidate in result if candidate.is_best] == [
        np.argmax(mean_scores)
    ]


@pytest.fixture
def panel(spark, small_dir):
    df = with_folds(
        read_usable_responses(spark, small_dir, "training_panel"), "sample_id", folds=3
    )
    return df, Encoder.fit(df, FEATURES)


@pytest.fixture
def small_search(panel):
    candidates = searching.build_param_grid(
        ForestParams, max_depth=[3, 6], min_samples_split=[2, 5000], n_estimators=[25]
    )
    return lambda **options: searching.search_forests(
        panel[0], ["sample_id"], panel[1], candidates, 3, 42, **options
    )


def test_fold_score_matches_forest_trained_on_other_folds(panel, small_search):
    (df, encoder), search = panel, small_search()
    forest = Forest.fit(
        df.where("fold != 1"), ["sample_id"], encoder, search.candidates[0]
    )
    accuracy = (
        forest.score(df.where("fold = 1"), "label")
        .selectExpr("avg(int(prediction = label))")
        .first()[0]
    )
    assert search.scores[0, 1] == pytest.approx(accuracy)
    assert search.means[1] == pytest.approx(0.5, abs=0.03)
