"""Iterative assignment of points to their nearest codebook entries, accelerated with norm-of-sum bounds.

Based on Newling and Fleuret (2016). Each point stores an upper bound on the distance to its assigned entry and a lower
bound on the distance to all others, each with the iteration in which it was exact. Bounds are never loosened in place.
Instead, the codebooks of all iterations are kept, and a bound is widened by the entry's drift since that iteration.
This net displacement is at most the sum of the per-iteration moves, and much less for an entry that changes direction.
"""

from __future__ import annotations

import numpy as np

BOUNDS_DTYPE = np.dtype(
    [
        ("entry", "u1"),
        ("upper", "<f4"),
        ("upper_round", "u1"),
        ("lower", "<f4"),
        ("lower_round", "u1"),
    ]
)
# Bound checks must pass by this factor, which exceeds any rounding error, so ties always get an exact comparison.
SAFETY_FACTOR = 1 + 1e-6


def assign_nearest_entries(
    points: np.ndarray, bounds: np.ndarray, codebook_history: np.ndarray
) -> int:
    """Update ``bounds`` in place for the latest codebook in ``codebook_history``, shaped (iteration, entry, component).

    Afterwards, ``bounds["entry"]`` holds each point's exact nearest entry, with ties going to the lowest index. Returns
    the number of points that had to be compared with every entry.
    """
    iteration = len(codebook_history) - 1
    entries = codebook_history[-1]
    unresolved = np.arange(len(points))
    if iteration:
        entry_drift, max_other_drift = _compute_entry_drift(codebook_history)
        unresolved = unresolved[
            ~_is_still_nearest(bounds, entry_drift, max_other_drift, entries)
        ]
        bounds["upper"][unresolved] = np.sqrt(
            squared_errors(points[unresolved], entries[bounds["entry"][unresolved]])
        )
        bounds["upper_round"][unresolved] = iteration
        unresolved = unresolved[
            ~_is_still_nearest(
                bounds[unresolved], entry_drift, max_other_drift, entries
            )
        ]
    bounds[unresolved] = _recompute_bounds(points[unresolved], entries, iteration)
    return len(unresolved)


def squared_errors(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return the exact squared distance between each point and its corresponding entry."""
    return np.square(points - entries).sum(axis=-1)


def _compute_entry_drift(codebook_history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per (iteration, entry), the entry's drift since that iteration and the maximum drift of any other."""
    drift = np.sqrt(squared_errors(codebook_history, codebook_history[-1]))
    is_other = ~np.eye(drift.shape[1], dtype=bool)
    return drift, (drift[:, None, :] * is_other).max(axis=2)


def _is_still_nearest(
    bounds: np.ndarray,
    entry_drift: np.ndarray,
    max_other_drift: np.ndarray,
    entries: np.ndarray,
) -> np.ndarray:
    """Return a mask of the points whose bounds prove that the assigned entry is still strictly the nearest."""
    assigned = bounds["entry"]
    upper = bounds["upper"] + entry_drift[bounds["upper_round"], assigned]
    entry_distances = np.sqrt(_pairwise_squared_distances(entries, entries))
    np.fill_diagonal(entry_distances, np.inf)
    is_within_half_distance = (
        2 * upper * SAFETY_FACTOR < entry_distances.min(axis=1)[assigned]
    )
    return is_within_half_distance | (
        (upper + max_other_drift[bounds["lower_round"], assigned]) * SAFETY_FACTOR
        < bounds["lower"]
    )


def _recompute_bounds(
    points: np.ndarray, entries: np.ndarray, iteration: int
) -> np.ndarray:
    squared_distances = _pairwise_squared_distances(points, entries)
    nearest = (np.arange(len(points)), squared_distances.argmin(axis=1))
    distances = np.sqrt(squared_distances)
    bounds = np.empty(len(points), BOUNDS_DTYPE)
    bounds["entry"], bounds["upper"] = nearest[1], distances[nearest]
    distances[nearest] = np.inf
    bounds["lower"] = distances.min(axis=1)
    bounds["upper_round"] = bounds["lower_round"] = iteration
    return bounds


def _pairwise_squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * (points @ entries.T)
        + np.square(entries).sum(axis=1)
    )
