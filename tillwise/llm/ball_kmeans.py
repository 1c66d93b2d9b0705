"""The assignment step of ball k-means (Xia et al., 2020), using exact integer arithmetic.

A centroid (codebook entry) and its currently assigned points form a ball. A point can only move to a neighbor: a
centroid within twice the ball's radius. Half the distances to the neighbors split the ball into a stable region, whose
points need no comparisons, and rings. A point in the i-th ring can only move to one of the i nearest neighbors.
All distances are squared, so twice the distance is a factor of four. Bounds are inclusive, since a tie can move a point.
"""

from typing import NamedTuple

import numpy as np


class Assignment(NamedTuple):
    """Each point's nearest centroid and squared distance, plus the total number of neighbor comparisons."""

    codes: np.ndarray
    errors: np.ndarray
    tried: int


def assign(points: np.ndarray, entries: np.ndarray, balls: np.ndarray) -> Assignment:
    """Reassign each point from its current centroid in ``balls`` to the nearest one, breaking ties by lowest index."""
    points, entries = _cast_to_safe_dtype(points, entries)
    current_distances = _squared_distances(points, entries[balls])
    radii = np.full(len(entries), -1, current_distances.dtype)
    np.maximum.at(radii, balls, current_distances)

    centroid_distances = _squared_distances(entries[:, None], entries[None])
    np.fill_diagonal(centroid_distances, -1)
    neighbors = np.argsort(centroid_distances, axis=1, kind="stable")[:, 1:]
    ring_bounds = np.take_along_axis(centroid_distances, neighbors, axis=1)
    neighbor_counts = (ring_bounds <= 4 * radii[:, None]).sum(axis=1)

    codes = balls.copy()
    errors = current_distances.copy()
    num_comparisons = 0
    active = np.flatnonzero(neighbor_counts[balls])
    for ring in range(neighbor_counts.max()):
        active = active[
            4 * current_distances[active] >= ring_bounds[balls[active], ring]
        ]
        candidates = neighbors[balls[active], ring]
        distances = _squared_distances(points[active], entries[candidates])
        is_better = (distances < errors[active]) | (
            (distances == errors[active]) & (candidates < codes[active])
        )
        codes[active[is_better]], errors[active[is_better]] = (
            candidates[is_better],
            distances[is_better],
        )
        num_comparisons += len(active)
    return Assignment(codes, errors, num_comparisons)


def compute_cluster_totals(
    points: np.ndarray, codes: np.ndarray, entries: int
) -> np.ndarray:
    """Return one row per cluster: the component-wise sum of its points, followed by the point count."""
    (points,) = _cast_to_safe_dtype(points)
    sums = np.zeros((points.shape[1] + 1, entries), points.dtype)
    for total, values in zip(sums, (*points.T, 1)):
        np.add.at(total, codes, values)
    return sums.T


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differences = left - right
    return (differences * differences).sum(axis=-1)


def _cast_to_safe_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast to int64 if four times any squared distance fits; otherwise use Python integers to avoid overflow."""
    max_abs_value = max(
        max(int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    fits_int64 = 4 * matrices[0].shape[1] * (2 * max_abs_value) ** 2 < 2**63
    return [matrix.astype(np.int64 if fits_int64 else object) for matrix in matrices]
