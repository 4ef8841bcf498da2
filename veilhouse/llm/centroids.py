"""Balanced spherical k-means, and a proximity graph for nearest-centroid search."""

import numpy as np

from veilhouse.llm.arrays import slice_by_count
from veilhouse.llm.vectors import normalize_rows

_BISECTION_STEPS = 4
_REFINEMENT_STEPS = 4
_APPLICATIONS = 6
_DEGREE = 24
# Maximum number of array elements that a search step holds in memory.
_CELLS_PER_BATCH = 2**21


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, seed: int
) -> np.ndarray:
    """Fit up to ``n_clusters`` distinct centroids to unit vectors.

    The points are recursively bisected along the direction that best separates them.
    A few k-means iterations, with equal capacity for every cluster, then refine the result.
    """
    rng, centroids = np.random.default_rng(seed), []
    stack = [(points, min(n_clusters, len(points)))]
    while stack:
        members, n = stack.pop()
        if n == 1:
            centroids.append(members.mean(axis=0))
            continue
        direction = rng.normal(size=points.shape[1])
        split = len(members) * (n // 2) // n
        for _ in range(_BISECTION_STEPS):
            low, high = np.split(
                members[np.argsort(members @ direction, kind="stable")], [split]
            )
            direction = high.mean(axis=0) - low.mean(axis=0)
        stack += (low, n // 2), (high, n - n // 2)

    centroids = normalize_rows(np.array(centroids))
    for _ in range(_REFINEMENT_STEPS):
        labels = _assign_with_capacity(points, centroids)
        assigned_points, labels = points[labels >= 0], labels[labels >= 0]
        sums = np.stack(
            [np.bincount(labels, column) for column in assigned_points.T], axis=1
        )
        centroids = normalize_rows(sums[np.unique(labels)])
    return np.unique(centroids, axis=0)


def _assign_with_capacity(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Assign each point to the nearest cluster with spare capacity, or -1 if all attempts fail."""
    labels = np.full(len(points), -1)
    capacity = np.full(len(centroids), -(-len(points) // len(centroids)))
    for _ in range(_APPLICATIONS):
        unassigned = np.flatnonzero(labels < 0)
        available = np.flatnonzero(capacity)
        nearest = np.empty(len(unassigned), np.int64)
        max_sims = np.empty(len(unassigned))
        for chunk in slice_by_count(
            len(unassigned), _CELLS_PER_BATCH // len(centroids)
        ):
            sims = points[unassigned[chunk]] @ centroids[available].T
            nearest[chunk], max_sims[chunk] = available[sims.argmax(axis=1)], sims.max(
                axis=1
            )
        order = np.lexsort([-max_sims, nearest])
        unassigned = unassigned[order]
        nearest = nearest[order]
        accepted = (
            np.arange(len(nearest)) - nearest.searchsorted(nearest) < capacity[nearest]
        )
        labels[unassigned[accepted]] = nearest[accepted]
        capacity -= np.bincount(nearest[accepted], minlength=len(capacity))
    return labels


class CentroidGraph:
    """Proximity graph linking each centroid to diverse neighbours, plus a ring for connectivity."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, n = centroids, len(centroids)
        self._edges = np.full((n, _DEGREE + 1), np.arange(n)[:, None])
        sims = (centroids @ centroids.T).astype(np.float32)
        for chunk in slice_by_count(n, _CELLS_PER_BATCH // n):
            rows = np.arange(chunk.stop - chunk.start)
            candidates = sims[chunk].copy()
            candidates[rows, rows + chunk.start] = -np.inf
            for slot in range(_DEGREE):
                nearest = candidates.argmax(axis=1)
                has_candidate = candidates[rows, nearest] > -np.inf
                self._edges[chunk][has_candidate, slot] = nearest[has_candidate]
                # Prune candidates closer to the new neighbour, as they are reachable through it.
                candidates[sims[nearest] >= candidates] = candidates[rows, nearest] = (
                    -np.inf
                )
        successors = (np.arange(n) + 1) % n
        is_new_edge = (self._edges != successors[:, None]).all(axis=1)
        self._edges[is_new_edge, -1] = successors[is_new_edge]

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``width`` nearest centroids found by beam search, with squared distances."""
        n, dimension = self.centroids.shape
        cells_per_point = max(n // 8, self._edges.shape[1] * dimension, 4 * width)
        chunks = slice_by_count(len(points), _CELLS_PER_BATCH // cells_per_point)
        beams, sims = zip(
            *(self._search(points[chunk], min(width, n)) for chunk in chunks)
        )
        return np.vstack(beams), np.maximum(2 - 2 * np.vstack(sims), 1e-15)

    def _search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorised beam search, expanding each point's best unexpanded centroid first."""
        entry_nodes = np.arange(width) * len(self.centroids) // width
        beam = np.tile(entry_nodes, (len(points), 1))
        sims = points @ self.centroids[entry_nodes].T
        unexpanded = np.ones(beam.shape, bool)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[:, entry_nodes] = True
        while len(rows := np.flatnonzero(unexpanded.any(axis=1))):
            best = unexpanded[rows].argmax(axis=1)
            unexpanded[rows, best] = False
            neighbours = self._edges[beam[rows, best]]
            new_sims = (self.centroids[neighbours] @ points[rows, :, None])[:, :, 0]
            new_sims[visited[rows[:, None], neighbours]] = -np.inf
            visited[rows[:, None], neighbours] = True
            order = np.argsort(
                -np.hstack([sims[rows], new_sims]), axis=1, kind="stable"
            )[:, :width]
            for current, new in (
                (beam, neighbours),
                (sims, new_sims),
                (unexpanded, new_sims > -np.inf),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], new]), order, axis=1
                )
        return beam, sims
