"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, so ``k`` centroids per half give a grid of ``k * k`` cells. A vector's
squared distance to a cell is the sum of the distances of its two halves, so cells can be probed in order of increasing
distance without computing the distance to every cell.
"""

from dataclasses import dataclass

import numpy as np

_KMEANS_STEPS = 8
_CALIBRATION_PAIRS = 20_000
_MAX_ROWS_IN_MEMORY = 2_000


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow on extreme values. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _fit_codebook(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids with k-means++, whose seeding avoids placing many centroids in one large near-duplicate cluster."""
    seeds = [points[0]]
    min_distances = np.full(len(points), np.inf)
    while (
        len(seeds) < n_centroids
        and (
            min_distances := np.minimum(
                min_distances, ((points - seeds[-1]) ** 2).sum(axis=1)
            )
        ).any()
    ):
        seeds.append(
            points[rng.choice(len(points), p=min_distances / min_distances.sum())]
        )
    centroids = np.array(seeds)
    batches = np.array_split(points, len(points) // _MAX_ROWS_IN_MEMORY + 1)
    for _ in range(_KMEANS_STEPS):
        assignments = np.concatenate(
            [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a probe radius, ``reach``: the extra squared distance searched beyond the nearest cell."""

    first: np.ndarray
    second: np.ndarray
    reach: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        codebook_size: int,
        threshold: float,
        target_recall: float,
    ) -> "MultiIndex":
        """Fit the codebooks on unit vectors and calibrate ``reach`` to achieve ``target_recall`` on worst-case pairs.

        These pairs are generated by rotating sampled vectors towards other vectors, to a cosine similarity of exactly
        ``threshold``.
        """
        rng = np.random.default_rng(0)
        index = cls(
            *(
                _fit_codebook(half, codebook_size, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )
        required_radii = []
        for _ in range(_CALIBRATION_PAIRS // _MAX_ROWS_IN_MEMORY):
            vectors, targets = sample[
                rng.integers(len(sample), size=(2, _MAX_ROWS_IN_MEMORY))
            ]
            directions = targets + 1e-3 * rng.standard_normal(targets.shape)
            directions = normalize_rows(
                directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
            )
            neighbours = threshold * vectors + np.sqrt(1 - threshold**2) * directions
            halves = zip(index._detours(vectors), index._detours(neighbours))
            required_radii.append(
                sum(
                    query[np.arange(len(query)), neighbour.argmin(axis=1)]
                    for query, neighbour in halves
                )
            )
        return cls(
            index.first,
            index.second,
            float(np.quantile(required_radii, target_recall)) + 1e-9,
        )

    def _detours(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each half, the squared distance to every centroid minus that to the nearest centroid.

        Vectors of a different dimension are truncated or zero-padded.
        """
        first_dim = self.first.shape[1]
        total_dim = self.first.shape[1] + self.second.shape[1]
        resized = np.pad(
            vectors[:, :total_dim], [(0, 0), (0, max(total_dim - vectors.shape[1], 0))]
        )
        halves = _squared_distances(
            resized[:, :first_dim], self.first
        ), _squared_distances(resized[:, first_dim:], self.second)
        return [
            distances - distances.min(axis=1, keepdims=True) for distances in halves
        ]

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and the ids of the cells within their ``reach``, in probe order.

        The first ``len(vectors)`` entries are the rows' nearest cells.

        This is the multi-sequence algorithm, vectorized across rows. With the centroids of both halves sorted by
        distance, the frontier holds the next unvisited cell in each grid row, and each step probes the nearest one.
        """
        excess_distances = self._detours(vectors)
        first_order, second_order = (
            np.argsort(half, axis=1, kind="stable") for half in excess_distances
        )
        first_costs, second_costs = (np.sort(half, axis=1) for half in excess_distances)
        second_costs = np.pad(second_costs, [(0, 0), (0, 1)], constant_values=np.inf)
        frontier = np.zeros(first_costs.shape, np.int64)
        rows = np.arange(len(vectors))
        row_indices, cells = [], []
        while len(rows):
            open_grid_rows = slice(len(cells) + 1)
            costs = (
                first_costs[rows, open_grid_rows]
                + second_costs[rows[:, None], frontier[rows, open_grid_rows]]
            )
            in_radius = costs.min(axis=1) <= self.reach
            rows = rows[in_radius]
            grid_rows = costs.argmin(axis=1)[in_radius]
            row_indices.append(rows)
            cells.append(
                first_order[rows, grid_rows] * len(self.second)
                + second_order[rows, frontier[rows, grid_rows]]
            )
            frontier[rows, grid_rows] += 1
        return np.concatenate(row_indices), np.concatenate(cells)
