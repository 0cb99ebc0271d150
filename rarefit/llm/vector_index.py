"""Inverted lists with product-quantised residuals (IVF-PQ; Jegou, Douze and Schmid, 2011) for unit vectors.

The coarse quantiser is an inverted multi-index over two vector halves (Babenko and Lempitsky, 2012). With k centroids
per half it has k * k lists, so a bounded training sample keeps list sizes stable for billions of vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

SUBSPACE_WIDTH = 4
CODEBOOK_SIZE = 256
POINTS_PER_CENTRE = 16
KMEANS_STEPS = 8
CALIBRATION_PAIRS = 2000
BLOCK_ROWS = 512

# Tolerance for single-precision rounding error in distances, so that a true match is never pruned.
LOOKUP_TOLERANCE = 5e-3


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero vectors in double precision without overflow, and zero-pad them to whole subspaces."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    return np.pad(
        unit_vectors, [(0, 0), (0, -unit_vectors.shape[1] % (2 * SUBSPACE_WIDTH))]
    )


def quantise_to_bytes(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an int8 sketch of each unit vector and its reconstruction error after ``normalise_rows``."""
    sketches = np.rint(
        unit_vectors * (127 / np.abs(unit_vectors).max(axis=1, keepdims=True))
    ).astype(np.int8)
    return sketches, np.linalg.norm(
        normalise_rows(sketches) - unit_vectors, axis=1
    ).astype(np.float32)


@dataclass(frozen=True)
class VectorIndex:
    """An IVF-PQ index. ``centres`` has shape (half, centroid, dim) and ``codebooks`` has shape (subspace, code, dim).
    ``reach`` is the match radius: the maximum distance between matching vectors.

    Larger dense clusters span more lists, so no fixed number of ``probes`` covers them. However, their members lie close
    to their lists' centroids, and ``lists_in_reach`` ensures that every match of such a vector probes its list.
    """

    centres: np.ndarray
    codebooks: np.ndarray
    probes: int
    reach: float

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        num_lists: float,
        threshold: float,
        recall: float,
        seed: int,
    ) -> VectorIndex:
        """Train about ``num_lists`` lists on a sample and calibrate the probe count to ``recall`` on the hardest pairs."""
        rng = np.random.default_rng(seed)
        unit_vectors = normalise_rows(vectors)
        centroids_per_half = max(
            1,
            min(
                math.ceil(math.sqrt(num_lists)), len(unit_vectors) // POINTS_PER_CENTRE
            ),
        )
        centroids = np.array(
            [
                _kmeans(half, centroids_per_half, rng)
                for half in np.hsplit(unit_vectors, 2)
            ]
        )
        pq_sample = unit_vectors[: CODEBOOK_SIZE * POINTS_PER_CENTRE]
        residuals = pq_sample - _get_list_centres(
            centroids, _nearest_lists(centroids, pq_sample, 1)[:, 0]
        )
        codebooks = np.array(
            [
                _kmeans(subspace, min(CODEBOOK_SIZE, len(unit_vectors)), rng)
                for subspace in _split_subspaces(residuals)
            ]
        )
        index = cls(centroids, codebooks, 1, math.sqrt(2 - 2 * threshold))
        non_central = unit_vectors[
            ~index.is_central(unit_vectors, index.probed_lists(unit_vectors)[:, 0])
        ]
        calibration_sets = _synthetic_pairs(
            vectors, threshold, rng
        ), _sample_real_pairs(non_central, threshold, rng)
        return replace(
            index,
            probes=max(
                _calibrate_probe_count(centroids, *pairs, recall)
                for pairs in calibration_sets
            ),
        )

    def probed_lists(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's nearest lists, starting with the one it is assigned to."""
        return _nearest_lists(self.centres, unit_vectors, self.probes)

    def is_central(self, unit_vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return whether each vector lies within ``reach`` of its list's centroid."""
        return (
            np.linalg.norm(
                unit_vectors - _get_list_centres(self.centres, list_ids), axis=1
            )
            <= self.reach
        )

    def lists_in_reach(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return, per vector, all lists that could hold a central match: those with a centroid within twice ``reach``."""
        first_dists, second_dists = (
            _partial_squared_distances(half, centroids)
            for half, centroids in zip(np.hsplit(unit_vectors, 2), self.centres)
        )
        limit = (2 * self.reach + LOOKUP_TOLERANCE) ** 2 - 1
        is_candidate = first_dists + second_dists.min(axis=1, keepdims=True) <= limit
        list_ids = [np.zeros(0, np.int64)] * len(unit_vectors)
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            centroid_ids = np.flatnonzero(is_candidate[row])
            first_idx, second_idx = np.nonzero(
                first_dists[row, centroid_ids, None] + second_dists[row] <= limit
            )
            list_ids[row] = centroid_ids[first_idx] * self.centres.shape[1] + second_idx
        return list_ids

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ code (one byte per subspace) of each vector's residual in its list, and its quantisation error."""
        subspaces = _split_subspaces(
            unit_vectors - _get_list_centres(self.centres, list_ids)
        )
        codes = np.array(
            [
                _nearest_centres(subspace, codebook)
                for subspace, codebook in zip(subspaces, self.codebooks)
            ]
        )
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return codes.T.astype(np.uint8), np.sqrt(
            ((subspaces - decoded) ** 2).sum(axis=(0, 2))
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from a list's PQ codes (rows) to unencoded queries (columns) by table lookup."""
        residuals = queries - _get_list_centres(self.centres, np.array([list_id]))
        squared_dists = np.tile(
            (residuals**2).sum(axis=1).astype(np.float32), (len(codes), 1)
        )
        for subspace, codebook, subspace_codes in zip(
            _split_subspaces(residuals.astype(np.float32)), self.codebooks, codes.T
        ):
            lookup_table = (-2 * codebook) @ subspace.T
            lookup_table += (codebook**2).sum(axis=1, keepdims=True)
            squared_dists += lookup_table[subspace_codes]
        return np.sqrt(np.maximum(squared_dists, 0))


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)


def _get_list_centres(centroids: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
    return np.hstack(
        [
            half[centroid_ids]
            for half, centroid_ids in zip(
                centroids, np.divmod(list_ids, centroids.shape[1])
            )
        ]
    )


def _blocks(points: np.ndarray) -> list[np.ndarray]:
    return [
        points[start : start + BLOCK_ROWS]
        for start in range(0, len(points), BLOCK_ROWS)
    ]


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return points.astype(np.float32) @ (-2 * centroids.T) + (centroids**2).sum(axis=1)


def _nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _partial_squared_distances(block, centroids).argmin(axis=1)
            for block in _blocks(points)
        ]
    )


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)].astype(
        np.float32
    )
    for _ in range(KMEANS_STEPS):
        assignments = _nearest_centres(points, centroids)
        sizes = np.bincount(assignments, minlength=num_clusters)
        sums = np.column_stack(
            [np.bincount(assignments, column, num_clusters) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _nearest_lists(
    centroids: np.ndarray, unit_vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return each vector's ``k`` nearest lists. The i-th and j-th nearest centroids can form one only if i * j <= ``k``."""
    ranks = np.arange(1, min(k, centroids.shape[1]) + 1)
    rank_pairs = np.nonzero(np.outer(ranks, ranks) <= k)
    nearest = []
    for block in _blocks(unit_vectors):
        list_ids, distances = 0, 0
        for half, half_centroids, half_ranks in zip(
            np.hsplit(block, 2), centroids, rank_pairs
        ):
            partial_dists = _partial_squared_distances(half, half_centroids)
            centroid_ids = np.argsort(partial_dists, axis=1, kind="stable")[
                :, half_ranks
            ]
            list_ids = list_ids * centroids.shape[1] + centroid_ids
            distances = distances + np.take_along_axis(
                partial_dists, centroid_ids, axis=1
            )
        nearest.append(
            np.take_along_axis(
                list_ids, np.argsort(distances, axis=1, kind="stable")[:, :k], axis=1
            )
        )
    return np.concatenate(nearest)


def _synthetic_pairs(
    vectors: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated by the threshold angle, to simulate isolated pairs that samples rarely contain."""
    anchors = normalise_rows(
        vectors[rng.integers(len(vectors), size=CALIBRATION_PAIRS)]
    )
    orthogonal = normalise_rows(
        rng.standard_normal((CALIBRATION_PAIRS, vectors.shape[1]))
    )
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return anchors, threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal


def _sample_real_pairs(
    unit_vectors: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Uniformly sample the matches found by a brute-force search of a random subset against all vectors."""
    pairs = np.zeros((0, 2), np.int64)
    sample_keys = np.zeros(0)
    for query_rows in np.array_split(
        rng.permutation(len(unit_vectors))[:CALIBRATION_PAIRS],
        1 + len(unit_vectors) // BLOCK_ROWS,
    ):
        rows, neighbours = np.nonzero(
            unit_vectors[query_rows] @ unit_vectors.T >= threshold
        )
        matches = np.column_stack([query_rows[rows], neighbours])[
            query_rows[rows] != neighbours
        ]
        pairs = np.vstack([pairs, matches])
        sample_keys = np.append(sample_keys, rng.random(len(matches)))
        if len(pairs) > CALIBRATION_PAIRS:
            sampled = np.argpartition(sample_keys, CALIBRATION_PAIRS)[
                :CALIBRATION_PAIRS
            ]
            pairs = pairs[sampled]
            sample_keys = sample_keys[sampled]
    return unit_vectors[pairs[:, 0]], unit_vectors[pairs[:, 1]]


def _calibrate_probe_count(
    centroids: np.ndarray, left: np.ndarray, right: np.ndarray, recall: float
) -> int:
    """Increase the probe count until it achieves ``recall`` on the given pairs."""
    num_probes, num_lists = 1, centroids.shape[1] ** 2
    while len(left) and num_probes < num_lists:
        left_lists = _nearest_lists(centroids, left, num_probes)
        right_lists = _nearest_lists(centroids, right, num_probes)
        if (
            (left_lists == right_lists[:, :1]) | (right_lists == left_lists[:, :1])
        ).any(axis=1).mean() >= recall:
            break
        num_probes += max(1, num_probes // 4)
    return min(num_probes, num_lists)
