"""Multi-probe locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

Each table randomly projects a unit vector to a few blocks of eight coordinates and quantizes each
block to its nearest lattice point (Conway and Sloane, 1982; Jegou et al., "Query-adaptive locality
sensitive hashing", 2008). Together, these points identify the vector's home cell. A similar vector
outside that cell most likely lies across one of the nearest cell boundaries, so those neighbouring
cells are also probed.
"""

import math
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np

# Lattice scale, as a multiple of the distance between two unit vectors exactly at the threshold.
_CELL_DISTANCES = 10
_ROWS_PER_BATCH = 2**11
_CALIBRATION_PAIRS = 2**11
_FALSE_CANDIDATES_PER_CELL = 16


def generate_e8_roots() -> np.ndarray:
    """Return the 240 E8 root vectors: the offsets from a point to its Voronoi neighbours."""
    basis = np.eye(8)
    signs = list(product((1, -1), repeat=2))
    int_roots = [
        a * basis[i] + b * basis[j]
        for i, j in combinations(range(8), 2)
        for a, b in signs
    ]
    half_int_roots = [
        root for root in product((0.5, -0.5), repeat=8) if sum(root) % 2 == 0
    ]
    return np.array([*int_roots, *half_int_roots])


_E8_ROOTS = generate_e8_roots()


def quantize_to_e8(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to E8: all integers or all half-integers, with an even sum."""

    def round_to_even_sum(values: np.ndarray) -> np.ndarray:
        rounded = np.rint(values)
        errors = values - rounded
        is_max_error = np.abs(errors).argmax(axis=-1, keepdims=True) == np.arange(8)
        has_odd_sum = rounded.sum(axis=-1, keepdims=True) % 2 != 0
        return rounded + np.copysign(is_max_error & has_odd_sum, errors)

    ints = round_to_even_sum(points)
    half_ints = round_to_even_sum(points - 0.5) + 0.5
    error_diff = ((points - half_ints) ** 2 - (points - ints) ** 2).sum(
        axis=-1, keepdims=True
    )
    return np.where(error_diff >= 0, ints, half_ints)


@dataclass(frozen=True)
class LatticeHash:
    """An LSH family of `tables` hash functions, each with `blocks` E8 lattices scaled by `scale`."""

    scale: float
    blocks: int
    tables: int
    seed: int
    cells_per_table: int = 8

    @classmethod
    def tuned(
        cls, num_vectors: int, threshold: float, recall: float, seed: int
    ) -> "LatticeHash":
        """Tune the hash to find a pair at cosine similarity `threshold` with probability `recall`.

        The number of blocks grows with the number of vectors to limit false candidates per cell.
        The number of tables is then chosen to reach the target recall. Both are estimated from
        simulated projections, which are Gaussian regardless of the data.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")
        base = cls(_CELL_DISTANCES * math.sqrt(2 - 2 * threshold), 1, 1, seed)
        fp_rate = replace(base, cells_per_table=1)._meeting_rate(0.0)
        target_cells = max(num_vectors, 1) / _FALSE_CANDIDATES_PER_CELL
        single_table = replace(
            base, blocks=max(2, math.ceil(math.log(target_cells, 1 / fp_rate)))
        )
        num_tables = math.log(1 - recall, 1 - single_table._meeting_rate(threshold))
        return replace(single_table, tables=math.ceil(num_tables))

    def cells(self, vectors: np.ndarray, tables: slice = slice(None)) -> np.ndarray:
        """Return cell keys per vector and table: the home cell, then its probed neighbours.

        Zero padding does not affect the keys.
        """
        shape = (self.tables, self.blocks, 8)
        projection = self._random(0).standard_normal((vectors.shape[1], *shape))[
            :, tables
        ]
        projection = projection.reshape(len(projection), -1) / self.scale
        shifts = self._random(1).uniform(0, 2, shape)[tables]
        normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        batches = np.array_split(
            normalized, 1 + len(normalized) * len(shifts) // _ROWS_PER_BATCH
        )
        projected = (
            (batch @ projection).reshape(-1, *shifts.shape) + shifts
            for batch in batches
        )
        return np.concatenate([self._keys(points, tables) for points in projected])

    def _keys(self, points: np.ndarray, tables: slice = slice(None)) -> np.ndarray:
        """Compute the home and neighbouring cell keys for projected points.

        Keys are linear in the lattice points, so a neighbour's key is the home key plus a constant.
        """
        coeffs = self._random(2).integers(
            -(2**63), 2**63, (self.tables, self.blocks, 9)
        )[tables]
        coeffs, salts = coeffs[..., :8], coeffs[:, 0, 8]
        quantized = quantize_to_e8(points)
        keys = ((2 * quantized).astype(np.int64) * coeffs).sum(axis=(2, 3)) + salts
        offsets = (coeffs @ (2 * _E8_ROOTS.T).astype(np.int64)).reshape(len(coeffs), -1)
        distances = ((quantized - points).reshape(-1, 8) @ _E8_ROOTS.T).reshape(
            -1, *offsets.shape
        )
        num_neighbours = self.cells_per_table - 1
        nearest = np.argpartition(distances, num_neighbours, axis=2)[
            :, :, :num_neighbours
        ]
        neighbour_keys = (
            keys[:, :, None] + offsets[np.arange(len(offsets))[:, None], nearest]
        )
        return np.concatenate((keys[:, :, None], neighbour_keys), axis=2)

    def _meeting_rate(self, cosine: float) -> float:
        """Estimate the per-table collision probability at the given cosine similarity.

        Two vectors collide when the first probes the home cell of the second.
        """
        rng = self._random(3)
        shape = (_CALIBRATION_PAIRS, 1, self.blocks, 8)
        queries, noise = rng.standard_normal((2, *shape)) / self.scale
        indexed = cosine * queries + math.sqrt(1 - cosine**2) * noise
        shifts = rng.uniform(0, 2, shape)
        collisions = (
            self._keys(queries + shifts) == self._keys(indexed + shifts)[:, :, :1]
        )
        return (collisions.sum() + 1) / (_CALIBRATION_PAIRS + 2)

    def _random(self, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, stream_id])
