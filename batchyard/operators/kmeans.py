"""In-memory k-means for small sets of points that Spark has aggregated from input of any size."""

from __future__ import annotations

import numpy as np

MAX_ITERATIONS = 300
RESTARTS = 16
# Round squared distances before comparing them so results do not depend on summation order.
DECIMALS = 14


def weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run weighted k-means and return the labels and centroids.

    The first ``k`` points are the initial centroids. An empty cluster keeps its previous centroid.
    """
    centroids, labels = points[:k].copy(), None
    for _ in range(max_iterations):
        prev_labels = labels
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        for label in np.unique(labels):
            in_cluster = labels == label
            centroids[label] = np.average(
                points[in_cluster], axis=0, weights=weights[in_cluster]
            )
    return labels, centroids


def kmeans_from_gram_matrix(
    gram: np.ndarray, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cluster label and squared distance to its centroid.

    Only pairwise dot products are used, so the cost is independent of dimensionality. Keeps the
    best of several farthest-first initializations. Clusters are non-empty and numbered in order of
    first appearance.
    """
    starts = [0, *np.random.default_rng(seed).permutation(len(gram))[:RESTARTS]]
    results = [
        _refine_clusters(gram, _init_farthest_first(gram, start, k)) for start in starts
    ]
    labels, distances = min(
        results, key=lambda result: result[1].sum().round(DECIMALS - 2)
    )
    label_map = {label: i for i, label in enumerate(dict.fromkeys(labels))}
    return np.array([label_map[label] for label in labels]), distances


def _squared_distances(gram: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the squared distance from every point to every centroid.

    Each column of ``weights`` defines one centroid as a weighted sum of the points.
    """
    dot_products = gram @ weights
    return np.maximum(
        gram.diagonal()[:, None]
        - 2 * dot_products
        + (weights * dot_products).sum(axis=0),
        0,
    )


def _init_farthest_first(gram: np.ndarray, start: int, k: int) -> np.ndarray:
    centroid_indices = [start]
    while True:
        distances = _squared_distances(
            gram, np.eye(len(gram))[:, centroid_indices]
        ).round(DECIMALS)
        if len(centroid_indices) == k or not distances.min(axis=1).any():
            return distances.argmin(axis=1)
        centroid_indices = sorted([*centroid_indices, distances.min(axis=1).argmax()])


def _refine_clusters(
    gram: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    num_clusters = labels.max() + 1
    indices = np.arange(len(gram))
    for _ in range(MAX_ITERATIONS):
        membership = np.eye(num_clusters)[labels]
        distances = _squared_distances(gram, membership / membership.sum(axis=0))
        nearest = distances.round(DECIMALS).argmin(axis=1)
        for empty_label in np.setdiff1d(np.arange(num_clusters), nearest):
            can_reassign = np.bincount(nearest)[nearest] > 1
            nearest[
                np.where(can_reassign, distances[indices, nearest], -1).argmax()
            ] = empty_label
        if np.array_equal(nearest, labels):
            break
        labels = nearest
    return labels, distances[indices, labels]
