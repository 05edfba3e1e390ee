"""Deterministic k-means clustering on a small set of numeric features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    expr,
    lit,
    sqrt,
    xxhash64,
)

_RESTARTS, _SEEDING_PASSES = 4, 25


def k_means(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    init_sample_size: int = 5_000,
    convergence_threshold: float = 0.99,
    max_iterations: int = 100,
) -> DataFrame:
    """Add a 1-based ``cluster_no`` and the Euclidean ``distance`` to that cluster's centroid.

    Centroids are initialised from at most ``init_sample_size`` distinct points. Each iteration
    recomputes them over all rows, until the fraction of rows whose assignment is unchanged reaches
    ``convergence_threshold``. Identical points get the same cluster. ``df`` is scanned once per
    iteration, so it should be materialized.
    """
    points = df.groupBy(*features).count().orderBy(xxhash64(*features), *features)
    sample = points.limit(init_sample_size).toArrow().to_pandas().to_numpy(float)
    if not len(sample):
        return df.withColumns({"cluster_no": lit(1), "distance": lit(0.0)})

    def update_centroids(
        centroids: np.ndarray, previous: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the cluster means and the fraction of assignments unchanged from ``previous``."""
        nearest = _nearest_cluster(features, centroids)
        unchanged_count = count_if(nearest == _nearest_cluster(features, previous))
        clusters = df.groupBy(nearest).agg(
            count("*"), unchanged_count, *map(avg, features)
        )
        stats = np.array(clusters.collect())
        means = centroids.copy()
        # Round for reproducibility: the last digits depend on task completion order.
        means[stats[:, 0].astype(int) - 1] = stats[:, 3:].round(12)
        return means, stats[:, 2].sum() / stats[:, 1].sum()

    centroids = _init_centres(sample[:, :-1], sample[:, -1], min(k, len(sample)))
    means, _ = update_centroids(centroids, centroids)
    for _ in range(max_iterations):
        next_means, unchanged_fraction = update_centroids(means, centroids)
        if unchanged_fraction >= convergence_threshold:
            break
        centroids, means = means, next_means
    sq_distances = array(*_squared_distances(features, means))
    assigned = df.withColumn("cluster_no", _nearest_cluster(features, centroids))
    return assigned.withColumn(
        "distance", sqrt(element_at(sq_distances, col("cluster_no")))
    )


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> list[Column]:
    def squared_distance(centroid: list[float]) -> Column:
        offsets = (f"(`{name}` - {value}D)" for name, value in zip(features, centroid))
        return expr(" + ".join(f"{offset} * {offset}" for offset in offsets))

    return list(map(squared_distance, centroids.tolist()))


def _nearest_cluster(features: Sequence[str], centroids: np.ndarray) -> Column:
    sq_distances = array(*_squared_distances(features, centroids))
    return array_position(sq_distances, array_min(sq_distances)).cast("int")


def _init_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means++ on distinct points several times and return the best centroids."""
    rng = np.random.default_rng(0)

    def sq_distances_to(centroids: np.ndarray) -> np.ndarray:
        return sum((x[:, None] - c) ** 2 for x, c in zip(points.T, centroids.T))

    def fit_once() -> np.ndarray:
        centroids, scores = points[:0], weights
        while len(centroids) < k:
            centroids = np.vstack(
                [centroids, rng.choice(points, p=scores / scores.sum())]
            )
            scores = weights * sq_distances_to(centroids).min(1)
        for _ in range(_SEEDING_PASSES):
            members = (
                sq_distances_to(centroids).argmin(1) == np.arange(k)[:, None]
            ) * weights
            if not members.any(1).all():
                break
            last_valid = centroids
            centroids = members @ points / members.sum(1, keepdims=True)
        return last_valid

    runs = (fit_once() for _ in range(_RESTARTS))
    return min(runs, key=lambda centroids: weights @ sq_distances_to(centroids).min(1))
