"""Locality-sensitive hashing of unit vectors into cells of the E8 lattice (Conway and Sloane, 1982)."""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

# The 240 shortest vectors of the lattice, which are the offsets from a cell to its adjacent cells.
_CANDIDATE_OFFSETS = np.array(
    [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
)
NEIGHBOUR_OFFSETS = _CANDIDATE_OFFSETS[
    ((_CANDIDATE_OFFSETS**2).sum(axis=1) == 2)
    & (_CANDIDATE_OFFSETS.sum(axis=1) % 2 == 0)
]

# Target number of unrelated vectors per cell: comparing against this many costs as much as shuffling one vector.
_FALSE_CANDIDATES_PER_CELL = 50
# The range of ``spread`` (standard deviation of a projected coordinate) in which a single lattice hashes well.
_COARSEST, _FINEST = 0.3, 0.7
_SIMULATED_PAIRS = 4000


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point along the last axis: all-integer or all-half-integer coordinates with an even sum."""
    integer = _round_to_even_sum(points)
    half_integer = _round_to_even_sum(points - 0.5) + 0.5
    is_integer_closer = ((points - integer) ** 2).sum(axis=-1) <= (
        (points - half_integer) ** 2
    ).sum(axis=-1)
    return np.where(is_integer_closer[..., None], integer, half_integer)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.abs(errors).argmax(axis=-1)[..., None] == np.arange(8)
    return rounded + is_max_error * np.copysign(
        rounded.sum(axis=-1, keepdims=True) % 2, errors
    )


@dataclass(frozen=True)
class LatticeHash:
    """A family of multi-probe LSH tables, determined by its seed so that every task derives the same projections.

    Attributes:
        tables: The number of independent random projections.
        lattices: The number of 8-dimensional blocks per projection. A cell consists of one lattice point per block.
        spread: The standard deviation of a projected coordinate. Larger values give smaller cells.
        probes: The number of nearest neighbouring cells a vector probes in addition to its own (index) cell.
    """

    tables: int
    lattices: int
    spread: float
    probes: int = 4
    seed: int = 0

    @classmethod
    def plan(cls, n_vectors: int, threshold: float, recall: float) -> "LatticeHash":
        """Choose parameters that keep cells small for ``n_vectors`` and reach ``recall`` for pairs at ``threshold``."""
        # Two unrelated vectors collide in a single lattice with a probability of about (4 pi spread^2)^-4.
        n_cells = max(n_vectors / _FALSE_CANDIDATES_PER_CELL, 2)
        lattices = math.ceil(
            math.log(n_cells) / (4 * math.log(4 * math.pi * _FINEST**2))
        )
        single_table = cls(
            1,
            lattices,
            max(math.sqrt(n_cells ** (0.25 / lattices) / (4 * math.pi)), _COARSEST),
        )
        miss_rate = min(
            max(1 - single_table._meeting_rate(threshold), 0.01),
            1 - 1 / _SIMULATED_PAIRS,
        )
        return replace(
            single_table,
            tables=max(math.ceil(math.log(1 - recall) / math.log(miss_rate)), 2),
        )

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return, for each unit vector, the 64-bit id of its index cell followed by the ids of the cells it probes."""
        rng = np.random.default_rng([self.seed, table, vectors.shape[1]])
        projection = rng.normal(0, self.spread, (vectors.shape[1], 8 * self.lattices))
        return self._decode(
            vectors @ projection + rng.uniform(0, 2, 8 * self.lattices), rng
        )

    def _decode(self, projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        points = projected.reshape(len(projected), self.lattices, 8)
        centres = nearest_lattice_points(points)
        # Cell ids are linear in the coordinates, so a neighbour's id is the cell's id plus the hash of the offset.
        multipliers = rng.integers(-(2**63), 2**63, (self.lattices, 8))
        cell_ids = ((2 * centres).astype(np.int64) * multipliers).sum(
            axis=(1, 2)
        ) + rng.integers(2**63)
        offset_hashes = (
            multipliers @ (2 * NEIGHBOUR_OFFSETS).astype(np.int64).T
        ).ravel()
        probe_scores = (
            (points - centres).reshape(-1, 8) @ NEIGHBOUR_OFFSETS.T
        ).reshape(len(points), len(offset_hashes))
        nearest = np.argpartition(-probe_scores, self.probes, axis=1)[:, : self.probes]
        return np.column_stack([cell_ids, cell_ids[:, None] + offset_hashes[nearest]])

    def _meeting_rate(self, cosine: float) -> float:
        """Estimate the per-table collision probability at ``cosine`` by simulating projections as correlated normals."""
        rng = np.random.default_rng(self.seed)
        first, noise = rng.normal(
            0, self.spread, (2, _SIMULATED_PAIRS, 8 * self.lattices)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * noise
        shift = rng.uniform(0, 2, first.shape)
        left, right = np.split(
            self._decode(np.vstack([first + shift, second + shift]), rng), 2
        )
        return float(
            (probes_index_cell(left, right) | probes_index_cell(right, left)).mean()
        )


def probes_index_cell(
    query_cells: np.ndarray, candidate_cells: np.ndarray
) -> np.ndarray:
    """Return, for each row, whether any of the query's cells is the candidate's index cell (its first column)."""
    return (query_cells == candidate_cells[:, :1]).any(axis=1)
