"""The in-memory part of the vector index: balanced centroids and their nearest-neighbour graph.

All points are L2-normalized, and distances are squared Euclidean. Ratio parameters apply to the
unsquared distances.
"""

from dataclasses import dataclass

import numpy as np

from tillmark.llm.batches import slices_by_count

_MAX_CELLS_PER_BATCH = 2_000_000
_SPLIT_PASSES, _REFINING_PASSES = 4, 5
_GRAPH_DEGREE = 16
_BEAM_WIDTH = 16
_REPLICA_CANDIDATES = 8


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph with one centroid per posting list.

    Attributes:
        centroids: Centroid vectors, ordered so that similar ones are close together.
        edges: Each centroid's nearest neighbours, plus its successor to keep the graph connected.
        typical_gap: The mean squared distance between a training point and its centroid.
    """

    centroids: np.ndarray
    edges: np.ndarray
    typical_gap: float

    def assign(
        self, points: np.ndarray, max_replicas: int, boundary_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of posting lists for each point and the flattened list IDs.

        Each point is assigned to its nearest list and replicated to lists up to ``boundary_ratio``
        times as far away. A candidate is pruned if it is closer to an already assigned list than
        to the point itself, because the same queries would probe both.
        """
        replica_counts, list_ids = [], []
        for batch in slices_by_count(
            len(points), self._points_at_once(_REPLICA_CANDIDATES)
        ):
            distances = _squared_distances(points[batch], self.centroids)
            nearest = _smallest_k_indices(distances, _REPLICA_CANDIDATES)
            distances = np.take_along_axis(distances, nearest, 1)
            pairwise_distances = _squared_distances(
                self.centroids[nearest], self.centroids[nearest]
            )
            is_assigned = distances <= boundary_ratio**2 * distances[:, :1]
            for rank in range(1, nearest.shape[1]):
                already_assigned = is_assigned[:, :rank]
                is_redundant = (
                    already_assigned
                    & (pairwise_distances[:, rank, :rank] < distances[:, [rank]])
                ).any(1)
                is_assigned[:, rank] &= ~is_redundant & (
                    already_assigned.sum(1) < max_replicas
                )
            replica_counts.append(is_assigned.sum(1))
            list_ids.append(nearest[is_assigned])
        return np.concatenate(replica_counts), np.concatenate(list_ids).astype(np.int32)

    def select(self, queries: np.ndarray, ratio: float) -> np.ndarray:
        """Return a query-by-list mask of the lists at most ``ratio`` times as far as the nearest.

        The nearest distance is clamped to at least ``typical_gap``. Otherwise no ratio could widen
        the search for a query that coincides with a centroid.
        """
        batches = slices_by_count(
            len(queries), self._points_at_once(len(self.centroids))
        )
        return np.concatenate([self._walk(queries[batch], ratio) for batch in batches])

    def _walk(self, queries: np.ndarray, ratio: float) -> np.ndarray:
        """Run a beam search, expanding every centroid within the ratio or among the nearest seen."""
        num_centroids = len(self.centroids)
        beam_index = min(_BEAM_WIDTH, num_centroids) - 1
        distances = np.full((len(queries), num_centroids), np.inf)
        is_expanded, is_reached = np.zeros((2, *distances.shape), bool)
        is_reached[:, :: max(1, num_centroids // _BEAM_WIDTH)] = True
        while (is_new := is_reached & np.isinf(distances)).any():
            rows, nodes = np.nonzero(is_new)
            distances[rows, nodes] = 2 - 2 * np.einsum(
                "ij,ij->i", queries[rows], self.centroids[nodes]
            )
            threshold = ratio**2 * np.maximum(
                distances.min(1, keepdims=True), self.typical_gap
            )
            is_candidate = distances <= np.maximum(
                threshold, np.partition(distances, beam_index, 1)[:, [beam_index]]
            )
            rows, nodes = np.nonzero(is_candidate & ~is_expanded)
            is_expanded[rows, nodes] = True
            is_reached[rows[:, None], self.edges[nodes]] = True
        return distances <= threshold

    def _points_at_once(self, centroids_per_point: int) -> int:
        num_centroids, dimensions = self.centroids.shape
        return _MAX_CELLS_PER_BATCH // (
            num_centroids + centroids_per_point * dimensions
        )


def fit_centroids(points: np.ndarray, num_clusters: int) -> CentroidGraph:
    """Cluster the distinct ``points`` into up to ``num_clusters`` clusters of roughly equal size.

    Recursive bisection produces balanced initial clusters. They are then refined with k-means,
    using a distance penalty that is positive for oversized clusters and negative for small ones.
    """
    points = np.unique(points.astype(np.float32), axis=0)
    num_clusters = min(num_clusters, len(points))
    centroids = l2_normalize(np.array(_bisecting_kmeans(points, num_clusters)))
    penalties = np.zeros(num_clusters, np.float32)
    batches = slices_by_count(len(points), _MAX_CELLS_PER_BATCH // num_clusters)
    for _ in range(_REFINING_PASSES):
        assignments = np.concatenate(
            [(points[batch] @ centroids.T - penalties).argmax(1) for batch in batches]
        )
        mean_distance = float(
            np.mean(np.sum((points - centroids[assignments]) ** 2, 1))
        )
        sizes = np.bincount(assignments, minlength=num_clusters)
        sums = np.stack(
            [np.bincount(assignments, column, num_clusters) for column in points.T], 1
        )
        centroids[sizes > 0] = l2_normalize(sums[sizes > 0])
        penalties += 0.01 * mean_distance * np.log((sizes + 1) / (sizes.mean() + 1))

    centroids = l2_normalize(centroids.astype(np.float64))
    batches = slices_by_count(num_clusters, _MAX_CELLS_PER_BATCH // num_clusters)
    nearest = [
        _smallest_k_indices(
            _squared_distances(centroids[batch], centroids), _GRAPH_DEGREE + 1
        )
        for batch in batches
    ]
    edges = np.column_stack(
        [np.concatenate(nearest), (np.arange(num_clusters) + 1) % num_clusters]
    )
    return CentroidGraph(centroids, edges, max(mean_distance, 1e-9))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _bisecting_kmeans(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    """Return the means of equal-sized clusters found by recursive 2-means splits at the median."""
    if num_clusters == 1:
        return [points.mean(0)]
    num_left_clusters = num_clusters // 2
    split_index = len(points) * num_left_clusters // num_clusters
    direction = points[-1] - points[0]
    for _ in range(_SPLIT_PASSES):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(0) - left.mean(0)
    return _bisecting_kmeans(left, num_left_clusters) + _bisecting_kmeans(
        right, num_clusters - num_left_clusters
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * (left @ right.mT), 0)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values, sorted by value."""
    indices = np.argpartition(values, min(k, values.shape[1]) - 1, 1)[:, :k]
    return np.take_along_axis(
        indices, np.take_along_axis(values, indices, 1).argsort(1), 1
    )
