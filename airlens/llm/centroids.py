"""Balanced spherical k-means and a proximity graph for approximate nearest-centroid search."""

from dataclasses import dataclass

import numpy as np

_BRANCHING_FACTOR = 16
_KMEANS_ITERATIONS = 8
_GRAPH_DEGREE = 24
_BEAM_WIDTH = 24


def unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def pairwise_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return Euclidean distances between unit vectors, clamped above 0 so ratios are defined."""
    return np.sqrt(np.maximum(2 - 2 * (points @ centroids.T), 1e-6))


def fit_balanced_centroids(
    points: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to n centroids using hierarchical k-means with a penalty on oversized clusters."""
    n = min(n, len(points))
    centroids = points[
        rng.choice(len(points), min(n, _BRANCHING_FACTOR), replace=False)
    ]
    size_penalty = np.zeros(len(centroids))
    for _ in range(_KMEANS_ITERATIONS):
        distances = pairwise_distances(points, centroids)
        labels = (distances + size_penalty).argmin(axis=1)
        membership = labels == np.arange(len(centroids))[:, None]
        sizes = membership.sum(axis=1)
        centroids = np.where(sizes[:, None] > 0, unit(membership @ points), centroids)
        size_penalty += 0.3 * distances.std() * np.tanh(sizes / sizes.mean() - 1)
    if n <= _BRANCHING_FACTOR or sizes.max() == len(points):
        return centroids[sizes > 0]
    quotas = np.diff(np.cumsum(sizes) * n // len(points), prepend=0)
    clusters = [
        (points[mask], quota) for mask, quota in zip(membership, quotas) if quota
    ]
    return np.vstack(
        [fit_balanced_centroids(cluster, quota, rng) for cluster, quota in clusters]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A k-nearest-neighbour graph of centroids, with skip links at power-of-two index offsets."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidGraph":
        n = len(centroids)
        degree = min(_GRAPH_DEGREE, n - 1)
        nearest = [
            np.argpartition(pairwise_distances(batch, centroids), degree)[
                :, : degree + 1
            ].copy()
            for batch in np.array_split(centroids, n // 256 + 1)
        ]
        # The offset of 1 forms a ring, which guarantees that every centroid is reachable.
        skip_links = (np.arange(n)[:, None] + 2 ** np.arange(n.bit_length())) % n
        return cls(
            centroids, np.hstack([np.vstack(nearest), skip_links]).astype(np.int32)
        )

    def search(self, point: np.ndarray, ratio: float, min_results: int) -> np.ndarray:
        """Return indices of centroids within ``ratio`` times the nearest distance, nearest first.

        The beam search expands every centroid within the current cutoff, plus the next closest
        few. The nearest ``min_results`` centroids are returned regardless of distance.
        """
        distances = np.full(len(self.centroids), np.inf)
        is_expanded = np.zeros(len(self.centroids), bool)
        visited = frontier = np.arange(
            0, len(distances), len(distances) // _BEAM_WIDTH + 1
        )
        while len(frontier):
            distances[frontier] = pairwise_distances(point, self.centroids[frontier])
            visited = visited[np.argsort(distances[visited], kind="stable")]
            n_results = max(
                distances[visited].searchsorted(ratio * distances[visited[0]], "right"),
                min_results,
            )
            beam = visited[: n_results + _BEAM_WIDTH]
            is_neighbour = np.zeros(len(distances), bool)
            is_neighbour[self.neighbours[beam[~is_expanded[beam]]]] = True
            is_expanded[beam] = True
            frontier = np.flatnonzero(is_neighbour & np.isinf(distances))
            visited = np.append(visited, frontier)
        return visited[:n_results]
