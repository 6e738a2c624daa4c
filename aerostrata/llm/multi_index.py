"""An inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook. A *cell* is a pair of codewords, numbered in row-major order, so two small
codebooks define a fine grid. The squared distance from a vector to a cell is the sum over its two halves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Any codebook gives correct results, since recall is measured afterwards; more iterations would only reduce probes.
_LLOYD_PASSES = 12
_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the first and second halves of a vector, with one codeword per row."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_codewords: int) -> MultiIndex:
        """Run k-means on each half of a shuffled ``sample`` of at least ``num_codewords`` rows."""
        return cls(*(_k_means(half, num_codewords) for half in _split_halves(sample)))

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each vector."""
        row_dists, col_dists = self._distances(vectors)
        return row_dists.argmin(axis=1) * len(self.second) + col_dists.argmin(axis=1)

    def traverse(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest cells for each vector, nearest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, every row of the grid is a sorted sequence. The frontier holds the
        first unvisited cell of each row, and its nearest cell is always the next one overall.
        """
        row_dists, col_dists = self._distances(vectors)
        row_order, col_order = (
            np.argsort(dists, kind="stable")[:, :num_probes]
            for dists in (row_dists, col_dists)
        )
        row_dists = np.take_along_axis(row_dists, row_order, axis=1)
        col_dists = np.pad(
            np.take_along_axis(col_dists, col_order, axis=1),
            ((0, 0), (0, 1)),
            constant_values=np.inf,
        )
        frontier = row_dists + col_dists[:, :1]
        next_col = np.zeros(row_dists.shape, np.intp)
        vector_idx = np.arange(len(vectors))
        visited = np.empty((len(vectors), num_probes), np.int32)
        for probe in range(num_probes):
            row = frontier.argmin(axis=1)
            col = next_col[vector_idx, row]
            visited[:, probe] = (
                row_order[vector_idx, row] * len(self.second)
                + col_order[vector_idx, col]
            )
            next_col[vector_idx, row] = col + 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + col_dists[vector_idx, col + 1]
            )
        return visited

    def probes_to_reach(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of probes guaranteed to reach each of ``cells`` from ``vector``."""
        (row_dists,), (col_dists,) = self._distances(vector[None])
        row, col = np.divmod(cells, len(self.second))
        max_dists = row_dists[row] + col_dists[col] + 1e-12
        return np.searchsorted(
            np.sort(col_dists), max_dists[:, None] - row_dists, "right"
        ).sum(axis=1)

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _distances(half, codebook)
            for half, codebook in zip(_split_halves(vectors), (self.first, self.second))
        ]


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, omitting each point's squared norm, which does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _k_means(points: np.ndarray, num_codewords: int) -> np.ndarray:
    codebook = points[:num_codewords].copy()
    blocks = np.array_split(points, len(points) // _BLOCK_ROWS + 1)
    for _ in range(_LLOYD_PASSES):
        assignments = np.concatenate(
            [_distances(block, codebook).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(codebook)
        sizes = np.bincount(assignments, minlength=num_codewords)[:, None]
        np.add.at(sums, assignments, points)
        np.divide(sums, sizes, out=codebook, where=sizes > 0)
    return codebook
