import math

import numpy as np
import pytest

from rarefit.llm import queries
from rarefit.llm.vector_duplicates import VectorDuplicates
from rarefit.llm.vector_index import VectorIndex, quantise_to_bytes, normalise_rows
from tests.llm.support import collect_by_id, least_relatives, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def rotate_unit_vectors(unit_vectors: np.ndarray, cosines, rng) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalise_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def search(spark, vectors: np.ndarray, **settings) -> tuple[dict, np.ndarray]:
    """Return the ``VectorDuplicates`` rows keyed by ``vec_id`` and the brute-force adjacency matrix."""
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    unit_vectors = normalise_rows(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return (
        collect_by_id(VectorDuplicates(**settings).components(embeddings_df), "vec_id"),
        adjacency,
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = normalise_rows(rng.normal(size=(2000, 64)))
    rotated = rotate_unit_vectors(
        originals, np.resize([0.9500001, 0.9499999], 2000), rng
    ) * rng.uniform(0.1, 9, (2000, 1))
    actual, adjacency = search(
        spark, np.vstack([originals, rotated]), list_size=40, sample_size=1500
    )
    counts = np.array([actual[n].n_links for n in range(4000)])
    assert (
        adjacency.sum() == 2000
        and (counts <= adjacency.sum(axis=1)).all()
        and counts.sum() >= 0.97 * adjacency.sum()
    )


def test_dense_cluster_across_many_tiles_has_exact_counts_and_components(spark):
    rng = np.random.default_rng(1)
    background = normalise_rows(rng.normal(size=(500, 16)))
    cluster = rotate_unit_vectors(
        np.tile(background[0], (300, 1)), rng.uniform(0.96, 1, 300), rng
    )
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]
    vectors = rng.permutation(
        np.vstack(
            [background, cluster, chain, np.tile(cluster[0], (50, 1)), background[1:9]]
        )
    )
    actual, adjacency = search(
        spark, vectors, recall=1.0, list_size=60, tile_residents=40, tile_visitors=150
    )
    assert [actual[n].n_links for n in range(len(vectors))] == adjacency.sum(
        axis=1
    ).tolist()
    expected = least_relatives(range(len(vectors)), np.argwhere(adjacency).tolist())
    assert {n: row.component_id for n, row in actual.items()} == expected
    assert all(row.kept == (n == row.component_id) for n, row in actual.items())


def test_dense_cluster_across_many_inverted_lists_has_full_recall(spark):
    rng = np.random.default_rng(4)
    background = normalise_rows(rng.normal(size=(1500, 64)))
    cluster = rotate_unit_vectors(
        np.tile(background[0], (2000, 1)), rng.uniform(0.96, 0.99, 2000), rng
    )
    vectors = np.vstack([background, cluster])
    index = VectorIndex.fit(vectors, len(vectors), 0.95, 0.99, 0)
    assert len(np.unique(index.probed_lists(cluster)[:, 0])) > 200
    actual, adjacency = search(spark, vectors, list_size=1)
    counts = [actual[n].n_links for n in range(len(vectors))]
    assert sum(counts) == adjacency.sum() and counts == adjacency.sum(axis=1).tolist()
    expected = least_relatives(range(len(vectors)), np.argwhere(adjacency).tolist())
    assert {n: row.component_id for n, row in actual.items()} == expected


def test_loose_cluster_meets_recall_target(spark):
    rng = np.random.default_rng(5)
    background = normalise_rows(rng.normal(size=(1500, 64)))
    cluster = rotate_unit_vectors(
        np.tile(background[0], (500, 1)), rng.uniform(0.85, 0.97, 500), rng
    )
    actual, adjacency = search(
        spark,
        np.vstack([background, cluster, rotate_unit_vectors(cluster, 0.951, rng)]),
        list_size=4,
    )
    counts = np.array([actual[n].n_links for n in range(2500)])
    assert (
        counts <= adjacency.sum(axis=1)
    ).all() and counts.sum() >= 0.99 * adjacency.sum()


def test_distance_estimates_stay_within_error_bounds_and_prune_most_pairs():
    unit_vectors = normalise_rows(np.random.default_rng(2).normal(size=(3000, 64)))
    index = VectorIndex.fit(unit_vectors, 100, 0.95, 0.99, 0)
    list_ids = index.probed_lists(unit_vectors)[:, 0]
    list_vectors = unit_vectors[list_ids == list_ids[0]]
    codes, errors = index.encode(list_vectors, list_ids[list_ids == list_ids[0]])
    estimates = index.distances(unit_vectors, list_ids[0], codes)
    exact = np.linalg.norm(list_vectors[:, None] - unit_vectors, axis=2)
    assert codes.shape[1] == 16 and 1 < index.probes < 15
    assert (np.abs(estimates - exact) <= errors[:, None] + 1e-3).all()
    assert (estimates <= errors[:, None] + math.sqrt(0.1)).mean() < 0.001


def test_ambiguous_pairs_are_verified_with_exact_vectors(spark):
    # One dominant component makes the others quantize to zero, and with so few vectors the index codes are lossless.
    rng = np.random.default_rng(3)
    near_axis = normalise_rows(
        np.eye(1024)[:20] + rng.choice([-0.0039, 0.0039], (20, 1024))
    )
    quantized, errors = quantise_to_bytes(near_axis)
    assert (np.count_nonzero(quantized, axis=1) == 1).all() and errors.min() > 0.1
    orthogonal = normalise_rows(
        near_axis * near_axis.max(axis=1, keepdims=True) - np.eye(1024)[:20]
    )
    cosines = np.resize([0.9500001, 0.9499999], (20, 1))
    actual, adjacency = search(
        spark,
        np.vstack(
            [near_axis, cosines * near_axis + np.sqrt(1 - cosines**2) * orthogonal]
        )[::-1],
    )
    assert (
        adjacency.sum() == 20
        and [actual[n].n_links for n in range(40)] == adjacency.sum(axis=1).tolist()
    )


def test_uses_one_vector_per_duplicate_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (3, [0.1, 1.0])] * 2
    actual = collect_by_id(
        VectorDuplicates().components(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)),
        "vec_id",
    )
    assert actual[1].n_links == 1 and sorted(actual[n].n_links for n in (2, 3)) == [
        0,
        1,
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_vectors = [
        [1e300, 2e300],
        [1e-310, 2e-310],
        [1.0, 2.0],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
        [3.0],
        [5.0],
        [-5.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *enumerate(valid_vectors, 20),
        (22, [1.0, 2.0]),
        (None, [1.0, 2.0]),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "node", "copies", "n_links"
    )
    for settings in ({}, {"sample_size": 1}):
        result = collect_by_id(
            VectorDuplicates(**settings).components(embeddings_df), "vec_id"
        )
        actual = {n: (row.n_links, row.component_id) for n, row in result.items()}
        expected_duplicates = {
            20: (2, 20),
            21: (2, 20),
            22: (2, 20),
            25: (1, 25),
            26: (1, 25),
        }
        assert (
            actual
            == {n: (0, n) for n in [*range(12), 23, 24, 27]} | expected_duplicates
        )
    assert (
        VectorDuplicates()
        .components(spark.createDataFrame([], EMBEDDINGS_SCHEMA))
        .count()
        == 0
    )


def test_link_counts_match_brute_force_on_sample_tables(spark, medium_dir):
    embeddings = queries.read_table(spark, medium_dir, "embeddings").toPandas()
    unit_vectors = normalise_rows(np.stack(embeddings.embedding))
    actual = collect_by_id(queries.embedding_components(spark, medium_dir), "vec_id")
    assert [actual[n].n_links for n in embeddings.vec_id] == pytest.approx(
        (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    )
