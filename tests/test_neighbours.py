"""Tests for the three k-NN join strategies against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarefit.features import Features
from rarefit.models import neighbour_joins
from rarefit.models.knn import KnnClassifier, NeighbourIndex, explode_neighbours
from rarefit.models.nearest import Block, nearest, nearest_within
from rarefit.models.points import Points
from rarefit.plans import neighbours_sql
from rarefit.sources.tables import FEATURES, read_distinct_events, read_usable_responses
from rarefit.sources.tables_sql import DISTINCT_EVENTS, usable_responses_sql
from tests.support import assert_same_rows, run_sql

TEN_NEAREST_SQL = neighbours_sql.nearest(
    usable_responses_sql("survey_responses"), "row_id", DISTINCT_EVENTS, "event_id", 10
)


@pytest.fixture
def tiny_cells(monkeypatch):
    """Lower the cell size limits so that small tables get a multi-level index with some cells salted across tasks."""
    for name, value in {
        "CELL_ROWS": 60,
        "CELLS_PER_TREE": 6,
        "SAMPLED_PER_CELL": 30,
        "ROWS_PER_MEETING": 40,
    }.items():
        monkeypatch.setattr(neighbour_joins, name, value)


def find_ten_nearest_neighbours(spark, data_dir, max_broadcast_rows, recall=1.0):
    train_df = read_usable_responses(spark, data_dir)
    index = NeighbourIndex.fit(train_df, "row_id", FEATURES, 10, max_broadcast_rows)
    knn_df = index.with_neighbours(
        index.encode_queries(read_distinct_events(spark, data_dir), "event_id"), recall
    )
    return explode_neighbours(knn_df, "event_id").withColumnRenamed(
        "neighbour_id", "row_id"
    )


@pytest.mark.parametrize("tables", ["rough_dir", "small_dir"])
@pytest.mark.parametrize(
    "max_broadcast_rows",
    [10_000, 700, 0],
    ids=["few training rows", "few queries", "cells"],
)
def test_all_join_strategies_find_exact_neighbours(
    spark, request, tiny_cells, tables, max_broadcast_rows
):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        find_ten_nearest_neighbours(spark, data_dir, max_broadcast_rows),
        run_sql(data_dir, TEN_NEAREST_SQL),
    )


def test_approximate_search_returns_k_neighbours_with_exact_top_ranks(
    spark, small_dir, tiny_cells
):
    actual_df = find_ten_nearest_neighbours(spark, small_dir, 0, recall=0.6)
    expected_df = spark.createDataFrame(run_sql(small_dir, TEN_NEAREST_SQL))
    assert (
        actual_df.select("event_id", "row_id").distinct().count() == expected_df.count()
    )
    assert_same_rows(
        actual_df.filter("neighbour_no <= 6"), expected_df.filter("neighbour_no <= 6")
    )


def test_distance_computations_per_query_stay_bounded_with_10x_training_data(
    spark, monkeypatch
):
    for name, value in {
        "CELL_ROWS": 200,
        "CELLS_PER_TREE": 20,
        "SAMPLED_PER_CELL": 60,
    }.items():
        monkeypatch.setattr(neighbour_joins, name, value)
    numeric_expr = (
        "array(pmod(hash(id), 9973) / 9973, pmod(hash(id, 1), 9973) / 9973) AS numbers"
    )
    feature_exprs = (numeric_expr, "array(int(pmod(id, 3))) AS codes")

    def count_distances_per_query(train_size: int) -> float:
        train_df = spark.range(train_size).selectExpr(
            "id AS neighbour_id", "0 AS label", *feature_exprs
        )
        index = neighbour_joins.CellIndex(
            train_df, Features(("x", "y", "kind"), ("x", "y")), 10
        )
        probes_df = index.probes(
            spark.range(-500, 0).selectExpr("id AS query", *feature_exprs), 9
        )
        return (
            probes_df.join(index.sizes, "cell").groupBy().sum("rows").first()[0] / 500
        )

    assert (
        count_distances_per_query(100_000)
        < 1.5 * count_distances_per_query(10_000)
        < 1500
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    k=st.integers(1, 50),
    scale=st.sampled_from([1e-6, 1.0, 1e4, 1e25, 1e200]),
)
def test_float32_prefilter_retains_all_true_neighbours(seed, k, scale):
    rng = np.random.default_rng(seed)

    def generate_points(size):
        numeric_values = rng.integers(-2, 3, (size, 2)) * [scale, 1] + rng.choice(
            [0, 1e-5], (size, 2)
        )
        return Points(
            numeric_values,
            np.column_stack(
                [rng.integers(-1, 2, size), rng.choice([-1, 2, 3, 70], size)]
            ),
        )

    queries = generate_points(9)
    train_points = generate_points(40)
    ids = rng.permutation(40)
    actual = nearest(queries, Block(*train_points, ids, ids % 2), k)
    sq_distances = (
        (queries.dense(73)[:, None] - train_points.dense(73)[None]) ** 2
    ).sum(axis=2)
    expected = [
        sorted(zip(row.round(9), ids))[:k] for row in np.minimum(sq_distances, 1e290)
    ]
    assert actual.neighbour_id.tolist() == [
        neighbour_id for row in expected for _, neighbour_id in row
    ]


@pytest.mark.parametrize(
    ("training", "weights", "probability", "prediction"),
    [
        ([(1, 0), (-2, 1)], "uniform", 0.5, 0),
        ([(1, 1), (-3, 0)], "distance", 0.75, 1),
        ([(0, 0), (1, 1), (-1, 1)], "distance", 0.0, 0),
        ([(0, 0), (0, 1), (1, 1)], "distance", 0.5, 0),
    ],
)
def test_knn_voting_for_query_at_origin(
    spark, training, weights, probability, prediction
):
    train_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(training)], "id int, x int, label int"
    )
    model = KnnClassifier(
        NeighbourIndex.fit(train_df, "id", Features(("x",), ("x",)), k=5), weights
    )
    assert tuple(model.score(spark.sql("SELECT 0 AS x")).first()) == (
        "ok",
        pytest.approx(probability),
        prediction,
    )


@pytest.mark.parametrize("null_share", [0, 0.001])
def test_radius_search_prunes_most_candidates_and_stays_exact(monkeypatch, null_share):
    rng, pair_counts = np.random.default_rng(0), []

    def generate_points(size):
        codes = rng.integers([0, 2, 60], [2, 6, 73], (size, 3))
        return Points(
            rng.normal(size=(size, 2)) / 4,
            np.where(rng.random(codes.shape) < null_share, -1, codes),
        )

    def nearest_spy(queries, block, *args):
        pair_counts.append(queries.size * len(block.ids))
        return nearest(queries, block, *args)

    queries = generate_points(300)
    block = Block(*generate_points(4096), np.arange(4096), np.zeros(4096, np.int32))
    expected = nearest(queries, block, 10)
    monkeypatch.setattr("rarefit.models.nearest.nearest", nearest_spy)
    np.testing.assert_array_equal(
        nearest_within(queries, block, 10, expected.radii(10, 300)), expected
    )
    assert sum(pair_counts) < 300 * 4096 / 4
