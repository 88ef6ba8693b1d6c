"""Cluster machines by running k-means on their gap distributions.

A single k-means run often converges to a poor local optimum because of a few outlier machines, and
each restart on the full dataset costs another pass. The restarts therefore run on data aggregated
to a coarse grid, and the best result is refined on the full dataset.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    floor,
    max_by,
    sqrt,
)

from votegaps.election import MIN_GAPS, check_positive
from votegaps.functions.numbers import sum_if
from votegaps.operators.gaps import compute_weighted_gaps
from votegaps.schemas import FREQUENCY, GAP, SERIES_KEY
from votegaps.scratch import materialize

# Inclusive upper bound of each gap band except the last, in seconds.
BAND_LIMITS = (10, 30, 60, 120, 300)
SHARE_COLUMNS = tuple(f"share_{band}" for band in range(len(BAND_LIMITS) + 1))

# Six shares that sum to one fall into fewer than 200,000 cells of this grid.
_GRID_STEPS = 20
_RESTARTS = 30
_CONVERGENCE_FRACTION = 0.995
_ROUNDING_TOLERANCE = 1e-20


def compute_gap_distributions(logs: DataFrame, min_gaps: int = MIN_GAPS) -> DataFrame:
    """Compute each series' number of ``gaps`` and the share in each band (``SHARE_COLUMNS``)."""
    gap = col(GAP)
    bands = [
        (gap > low) & (gap <= high)
        for low, high in pairwise((-1, *BAND_LIMITS, np.inf))
    ]
    shares = (sum_if(band, FREQUENCY) / F.sum(FREQUENCY) for band in bands)
    return (
        compute_weighted_gaps(logs)
        .filter(gap.isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(F.sum(FREQUENCY), *shares)
        .toDF(*SERIES_KEY, "gaps", *SHARE_COLUMNS)
        .filter(col("gaps") >= min_gaps)
    )


def cluster_machines(
    logs: DataFrame, n_clusters: int = 4, seed: int = 2022
) -> DataFrame:
    """Assign each series a ``cluster`` and compute its ``distance`` from the cluster mean.

    No cluster is empty. Fewer than ``n_clusters`` are returned only if there are fewer distinct
    distributions.
    """
    check_positive(clusters=n_clusters)
    features = materialize(compute_gap_distributions(logs))
    initial = _init_centroids(features, n_clusters, np.random.default_rng(seed))
    centroids, means = (
        _refine_centroids(features, initial, n_clusters)
        if len(initial)
        else (initial, initial)
    )
    distance = sqrt(_squared_distances(means)[col("cluster")]).alias("distance")
    assigned = features.withColumn("cluster", _nearest_centroid(centroids))
    return assigned.select(*SERIES_KEY, "gaps", "cluster", distance)


def _refine_centroids(
    features: DataFrame, centroids: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all series and return the assignment centroids and cluster means.

    Iteration stops when nearly every series is closest to the mean of its own cluster.
    """
    while True:
        means = _compute_cluster_means(features, centroids)
        min_sq_distance = array_min(_squared_distances(means))
        stable_fraction, farthest_point, max_sq_distance = features.agg(
            avg((_nearest_centroid(centroids) == _nearest_centroid(means)).cast("int")),
            max_by(array(*SHARE_COLUMNS), min_sq_distance),
            F.max(min_sq_distance),
        ).first()
        if len(means) < n_clusters and max_sq_distance > _ROUNDING_TOLERANCE:
            # Reseed a missing cluster at the series farthest from its nearest mean.
            means = np.vstack([means, farthest_point])
        elif len(means) == len(centroids) and stable_fraction >= _CONVERGENCE_FRACTION:
            return centroids, means
        centroids = means


def _squared_distances(centroids: np.ndarray) -> Column:
    def squared_distance_to(centroid: list[float]) -> Column:
        diffs = (
            f"({name} - {value!r}D)"
            for name, value in zip(SHARE_COLUMNS, centroid, strict=True)
        )
        return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return array(*map(squared_distance_to, centroids.tolist())).cast("array<double>")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _compute_cluster_means(features: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Compute the mean of each non-empty cluster, collecting one row per cluster to the driver."""
    means = (
        features.groupBy(_nearest_centroid(centroids).alias("cluster"))
        .avg(*SHARE_COLUMNS)
        .collect()
    )
    return np.array(sorted(means))[:, 1:]


def _init_centroids(
    features: DataFrame, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Collect a bounded number of grid cells and return the centroids of the best k-means run."""
    cell_keys = (
        floor(col(name) * _GRID_STEPS).alias(f"cell_{name}") for name in SHARE_COLUMNS
    )
    means = (avg(name).alias(name) for name in SHARE_COLUMNS)
    cells = (
        features.groupBy(*cell_keys).agg(count("*").alias("series"), *means).toArrow()
    )
    cells = cells.sort_by([(f"cell_{name}", "ascending") for name in SHARE_COLUMNS])
    points = np.column_stack([cells[name].to_numpy() for name in SHARE_COLUMNS])
    if len(points) <= n_clusters:
        return points
    weights = cells["series"].to_numpy().astype(float)
    fits = (
        _fit_weighted_k_means(points, weights, n_clusters, rng)
        for _ in range(_RESTARTS)
    )
    return min(fits, key=lambda fit: fit[0])[1]


def _fit_weighted_k_means(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ seeding and Lloyd's algorithm once, returning the inertia and centroids."""

    def squared_distances_to(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(2)

    seed_indices, sampling_weights = [], weights
    for _ in range(n_clusters):
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances_to(points[seed_indices]).min(1)
    centroids = points[seed_indices]
    best_inertia = np.inf
    while (
        inertia := weights @ (sq_distances := squared_distances_to(centroids)).min(1)
    ) < best_inertia:
        best_inertia = inertia
        labels = sq_distances.argmin(1)
        for cluster in np.unique(labels):
            centroids[cluster] = np.average(points, 0, weights * (labels == cluster))
    return best_inertia, centroids
