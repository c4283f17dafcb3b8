"""Run clustering and anomaly detection. A profile holds the log duration of each step; durations must be positive."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steplens.chain import Chain
from steplens.operators.ranking import number_rows
from steplens.sources.dataset import create_literal_df
from steplens.sources.workspace import checkpoint, materialize

# The chi-squared critical value at p = 0.001 for normally distributed profiles of 11 steps (11 degrees of freedom).
UNUSUAL_SCORE = 31.26

_MAX_PASSES = 200
_SAME_POINT = 1e-18
_SINGULAR = 1e-11


def build_run_profiles(matrix: DataFrame, chain: Chain) -> DataFrame:
    """Return ``run_id``, ``total_ms`` and the profile as feature columns ``x0``, ``x1`` and so on."""
    return matrix.filter(
        " AND ".join(f"{step.duration} > 0" for step in chain)
    ).selectExpr(
        "run_id",
        f"{chain.steps[-1].to_column} - {chain.steps[0].from_column} AS total_ms",
        *(f"ln{step.duration} AS x{dim}" for dim, step in enumerate(chain)),
    )


def cluster_profiles(
    matrix: DataFrame, chain: Chain, kinds: int = 4, max_misplaced: float = 0.02
) -> DataFrame:
    """Cluster profiles by k-means. Return ``run_id, total_ms, cluster_no`` and the squared centroid ``distance``.

    Lloyd's algorithm is initialized with ``kinds`` equal-sized groups by total time, which MLlib's DataFrame API does
    not support. The result is therefore deterministic and never worse than that initial split. It converges once the
    fraction of runs nearer to another centroid than to their own is at most ``max_misplaced``, and raises
    ``RuntimeError`` if the iteration limit is reached first.
    """
    profiles = materialize(
        number_rows(build_run_profiles(matrix, chain), ["total_ms", "run_id"], "place")
    )
    run_count = profiles.count()
    shape = (kinds, len(chain))
    assigned = profiles.withColumn(
        "cluster_no", _assign_initial_clusters(run_count, kinds)
    )
    centres, _ = _compute_centroids(
        assigned.withColumn("nearest", F.col("cluster_no")), shape
    )
    for _ in range(_MAX_PASSES if run_count else 0):
        seeds = _reseed_empty_cluster(profiles, centres)
        next_centres, reassigned_count = _compute_centroids(
            _assign_nearest_centroid(assigned, seeds), shape
        )
        if seeds is centres and reassigned_count <= max_misplaced * run_count:
            break
        assigned = _assign_nearest_centroid(profiles, seeds).selectExpr(
            *profiles.columns, "nearest AS cluster_no"
        )
        centres = next_centres
    else:
        if run_count:
            raise RuntimeError(
                f"The clusters have not settled after {_MAX_PASSES} passes: raise max_misplaced"
            )
    return _assign_nearest_centroid(assigned, centres).selectExpr(
        "run_id", "total_ms", "cluster_no", "distances[cluster_no] AS distance"
    )


def _assign_initial_clusters(runs: int, kinds: int) -> Column:
    """Bucket runs into equal-sized clusters by ``place``, distributing the remainder over the first clusters."""
    size, remainder = divmod(runs, kinds)
    boundaries = [
        cluster * size + min(cluster, remainder) for cluster in range(1, kinds)
    ]
    return F.expr(
        " + ".join(
            ["0", *(f"CAST(place > {boundary} AS INT)" for boundary in boundaries)]
        )
    )


def _assign_nearest_centroid(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the squared ``distances`` to the centroids and the index of the ``nearest`` one."""
    k, n_dims = centres.shape
    offsets = [
        [f"(x{dim} - get(centres, {cluster * n_dims + dim}))" for dim in range(n_dims)]
        for cluster in range(k)
    ]
    distances = ", ".join(
        " + ".join(f"{offset} * {offset}" for offset in row) for row in offsets
    )
    # Pass the centroids as a scalar subquery instead of literals so that every iteration reuses the compiled code.
    centres_subquery = create_literal_df(
        profiles.sparkSession, centres=[centres.ravel().tolist()]
    ).scalar()
    return (
        profiles.withColumn("centres", centres_subquery)
        .selectExpr(*profiles.columns, f"array({distances}) AS distances")
        .selectExpr(
            "*",
            "CAST(array_position(distances, array_min(distances)) - 1 AS INT) AS nearest",
        )
    )


def _compute_centroids(
    assigned: DataFrame, shape: tuple[int, int]
) -> tuple[np.ndarray, int]:
    """Return the mean profile per ``nearest`` cluster (infinite if empty) and the number of runs to be reassigned."""
    mean_sql = f"array({', '.join(f'avg(x{dim})' for dim in range(shape[1]))})"
    rows = (
        assigned.groupBy("nearest")
        .agg(F.expr(mean_sql), F.expr("count_if(nearest != cluster_no)"))
        .collect()
    )
    centres = np.full(shape, np.inf)
    for cluster, centre, _ in rows:
        centres[cluster] = centre
    return centres, sum(reassigned_count for _, _, reassigned_count in rows)


def _reseed_empty_cluster(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Reseed one empty cluster at the profile farthest from its nearest centroid, or return ``centres`` itself."""
    empty_clusters = np.flatnonzero(np.isinf(centres[:, 0]))
    if not len(empty_clusters):
        return centres
    features = [f"x{dim}" for dim in range(centres.shape[1])]
    candidates = _assign_nearest_centroid(profiles, centres).selectExpr(
        "array_min(distances) AS distance", *features
    )
    distance, *farthest = candidates.orderBy(*map(F.desc, candidates.columns)).first()
    if distance <= _SAME_POINT:
        return centres
    seeds = centres.copy()
    seeds[empty_clusters[0]] = farthest
    return seeds


def compute_anomaly_scores(
    matrix: DataFrame, chain: Chain, threshold: float = UNUSUAL_SCORE
) -> DataFrame:
    """Return ``run_id, score, unusual``, where the score is the profile's squared Mahalanobis distance from the mean.

    An anomalous combination of durations scores high even when no single duration is extreme. If the covariance is
    undefined or singular, the distance cannot be computed and the result is empty.
    """
    profiles = checkpoint(build_run_profiles(matrix, chain))
    fitted = _fit_whitening(profiles, len(chain))
    if fitted is None:
        scores = profiles.selectExpr("run_id", "0D AS score").limit(0)
    else:
        mean, whitening = fitted
        whitened = [
            f"{' + '.join(f'{weight!r}D * {offset}' for weight, offset in zip(row, _build_offset_exprs(mean)))} AS z{dim}"
            for dim, row in enumerate(whitening.tolist())
        ]
        sum_of_squares = " + ".join(f"z{dim} * z{dim}" for dim in range(len(chain)))
        scores = profiles.selectExpr("run_id", *whitened).selectExpr(
            "run_id", f"{sum_of_squares} AS score"
        )
    return scores.withColumn("unusual", F.col("score") > threshold)


def _build_offset_exprs(point: np.ndarray) -> list[str]:
    return [f"(x{dim} - {value!r}D)" for dim, value in enumerate(point.tolist())]


def _fit_whitening(
    profiles: DataFrame, n_dims: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the mean and the whitening matrix, which maps centred profiles to uncorrelated, unit-variance values."""
    reference = profiles.select(*(f"x{dim}" for dim in range(n_dims))).first()
    if reference is None:
        return None
    # Shifting by an actual profile keeps the sums of products numerically stable, and exactly zero for a constant step.
    offsets = [
        f"{offset} AS d{dim}"
        for dim, offset in enumerate(_build_offset_exprs(np.array(reference)))
    ]
    sums_sql = ", ".join(f"sum(d{dim})" for dim in range(n_dims))
    products_sql = ", ".join(
        f"sum(d{i} * d{j})" for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    totals = profiles.selectExpr(*offsets).selectExpr(
        "count(*)", f"array({sums_sql})", f"array({products_sql})"
    )
    run_count, offset_sums, product_sums = totals.first()
    if run_count <= n_dims:
        return None

    mean_offset = np.array(offset_sums) / run_count
    moments = np.zeros((n_dims, n_dims))
    moments[np.triu_indices(n_dims)] = product_sums
    covariance = (
        moments + np.triu(moments, 1).T - run_count * np.outer(mean_offset, mean_offset)
    ) / (run_count - 1)
    if np.diag(covariance).min() <= 0:
        return None
    stddev = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    if eigenvalues.min() < _SINGULAR:
        return None
    return (
        np.array(reference) + mean_offset,
        (eigenvectors / np.sqrt(eigenvalues)).T / stddev,
    )
