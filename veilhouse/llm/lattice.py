"""Multi-probe locality-sensitive hashing (LSH) of unit vectors on the E8 lattice.

Each hash table randomly projects a vector onto a few blocks of eight coordinates and quantises each
block to the nearest lattice point. E8's Voronoi cells are the most spherical known in eight
dimensions, so they separate nearby vectors less often than a grid does. A vector is also assigned
to the neighbouring cells with the closest boundaries, so two vectors can collide even if they lie
on opposite sides of a boundary.
"""

import math
from itertools import product

import numpy as np

from veilhouse.llm.arrays import slice_by_count

# The mean squared distance of a cell's points from its centre, per coordinate.
_SECOND_MOMENT = 0.0717
# Sizing targets: distinguishable cells per block, and false positives per vector in each table.
_CELLS_PER_BLOCK = 120
_FALSE_POSITIVES_PER_TABLE = 0.25
_TRIAL_PAIRS = 20_000


def _build_root_vectors() -> np.ndarray:
    """Return the 240 shortest lattice vectors, the offsets from a cell to its neighbours."""
    integers = np.array(list(product((-1, 0, 1), repeat=8)))
    half_integers = np.array(list(product((-0.5, 0.5), repeat=8)))
    points = np.vstack([integers, half_integers]).astype(np.float32)
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


ROOT_VECTORS = _build_root_vectors()


def find_nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each 8-dimensional row (Conway and Sloane, 1982)."""
    integers = _round_to_even_sum(points)
    half_integers = _round_to_even_sum(points - 0.5) + 0.5
    distances = [
        np.einsum("ij,ij->i", points - rounded, points - rounded)
        for rounded in (integers, half_integers)
    ]
    return np.where((distances[0] <= distances[1])[:, None], integers, half_integers)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each row to the nearest integer vector with an even sum.

    If plain rounding gives an odd sum, round the coordinate with the largest error the other way.
    """
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dims = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        points[odd_rows, max_error_dims] >= rounded[odd_rows, max_error_dims], 1, -1
    )
    return rounded


class LatticeHash:
    """LSH with enough tables to reach ``recall`` for pairs at cosine similarity ``threshold``.

    Cells shrink as ``n_vectors`` grows to keep false positives rare. The per-table collision
    probability is then estimated from random pairs; it does not depend on the dimension.
    """

    def __init__(
        self,
        dimension: int,
        n_vectors: int,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        n_cells = (
            max(n_vectors, _CELLS_PER_BLOCK) * probes**2 / _FALSE_POSITIVES_PER_TABLE
        )
        self.probes = probes
        self.n_blocks = round(math.log(n_cells, _CELLS_PER_BLOCK))
        self._multipliers = rng.integers(-(2**62), 2**62, (self.n_blocks, 8)) * 2 + 1
        # The projected difference of orthogonal vectors is normally distributed. Choose the
        # variance so that its density at 0 is 1 / n_cells.
        variance = (
            n_cells ** (1 / (4 * self.n_blocks)) / (2 * math.pi) - 2 * _SECOND_MOMENT
        )
        scale = math.sqrt(variance / 2)

        samples = rng.uniform(0, 2, (_TRIAL_PAIRS, 8 * self.n_blocks))
        neighbours = rng.normal(samples, scale * math.sqrt(2 - 2 * threshold))
        collisions = (
            self._cells(samples)[:, :, None] == self._cells(neighbours)[:, None]
        ).any(axis=(1, 2))
        collision_prob = (collisions.sum() + 1) / (_TRIAL_PAIRS + 2)
        self.n_tables = math.ceil(math.log(1 - recall, 1 - collision_prob))

        projection_dim = self.n_tables * self.n_blocks * 8
        self._projection = rng.normal(0, scale, (dimension, projection_dim))
        self._shift = rng.uniform(0, 2, projection_dim)
        self._salts = rng.integers(-(2**62), 2**62, (self.n_tables, 1))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit ids of each unit vector's ``probes`` cells in every table."""
        cell_ids = np.empty((len(vectors), self.n_tables, self.probes), np.int64)
        for chunk in slice_by_count(len(vectors), 2048 // self.n_tables):
            points = (vectors[chunk] @ self._projection + self._shift).reshape(
                -1, 8 * self.n_blocks
            )
            cell_ids[chunk] = (
                self._cells(points).reshape(-1, self.n_tables, self.probes)
                + self._salts
            )
        return cell_ids.reshape(len(vectors), -1)

    def _cells(self, points: np.ndarray) -> np.ndarray:
        """Return the ids of the cells to probe for each projected point.

        Ids are linear in the lattice point, so computing a neighbour's id takes one addition.
        """
        rows = np.arange(len(points))
        points = points.astype(np.float32).reshape(-1, 8)
        centres = find_nearest_lattice_points(points)
        cell_ids = [
            (2 * centres).astype(np.int64).reshape(len(rows), -1)
            @ self._multipliers.ravel()
        ]
        id_offsets = (self._multipliers @ (2 * ROOT_VECTORS).astype(np.int64).T).ravel()
        probe_scores = ((points - centres) @ ROOT_VECTORS.T).reshape(len(rows), -1)
        for _ in range(1, self.probes):
            nearest_boundaries = probe_scores.argmax(axis=1)
            probe_scores[rows, nearest_boundaries] = -np.inf
            cell_ids.append(cell_ids[0] + id_offsets[nearest_boundaries])
        return np.stack(cell_ids, axis=1)
