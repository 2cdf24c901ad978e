"""Centroid initialization for k-means, run on a small weighted summary of the points."""

import numpy as np

NUM_RESTARTS = 12
_MAX_ITERATIONS = 100


def init_centroids(
    points: np.ndarray,
    weights: np.ndarray,
    scales: np.ndarray,
    clusters: int,
    seed: int,
) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means++ restarts (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(seed)
    scaled = points * scales
    results = [
        _run_lloyd(scaled, weights, _draw(scaled, weights, clusters, rng))
        for _ in range(NUM_RESTARTS)
    ]
    _, labels = min(results, key=lambda result: result[0])
    return _compute_centroids(points, weights, labels)


def _draw(
    points: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    indices, sampling_weights = [], weights
    while len(indices) < clusters and 0 < sampling_weights.sum() < np.inf:
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=0
        )
    return points[indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm to convergence or the iteration limit, and return the cost and labels."""
    for _ in range(_MAX_ITERATIONS):
        distances = _squared_distances(points, centroids)
        labels = distances.argmin(axis=0)
        centroids, previous_centroids = (
            _compute_centroids(points, weights, labels),
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break
    return (weights * distances.min(axis=0)).sum(), labels


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    cluster_weights = np.bincount(labels, weights)
    weighted_sums = np.column_stack(
        [np.bincount(labels, weights * coords) for coords in points.T]
    )
    return (
        weighted_sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (coords - centroid_coords[:, None]) ** 2
        for coords, centroid_coords in zip(points.T, centroids.T)
    )
