"""An inverted multi-index (Babenko and Lempitsky, 2012) for cosine similarity range search over unit vectors."""

import math
from dataclasses import dataclass, replace

import numpy as np

SAMPLE_ROWS_PER_CODE = 8
KMEANS_ITERATIONS = 12
CALIBRATION_PAIRS = 2048
MAX_DENSE_CLUSTERS = 64
MIN_CLUSTER_SAMPLES = 16


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, avoiding overflow. All-zero rows are left unchanged."""
    scaled = vectors.astype(np.float64)
    for norm_fn in (
        lambda rows: np.abs(rows).max(axis=1),
        lambda rows: np.linalg.norm(rows, axis=1),
    ):
        norms = norm_fn(scaled)[:, None]
        np.divide(scaled, norms, out=scaled, where=norms > 0)
    return scaled


@dataclass(frozen=True)
class MultiIndex:
    """An index with one codebook per vector half. Each cell is a pair of codes; a query probes `n_probes` cells."""

    codebooks: tuple[np.ndarray, np.ndarray]
    n_probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: float, threshold: float, target_recall: float
    ) -> "MultiIndex":
        """Train the codebooks and choose the smallest `n_probes` that reaches `target_recall`.

        Recall is measured on pairs whose similarity equals `threshold`, as these are the hardest to find.
        The pairs are generated by rotating sample vectors towards other sample vectors.
        """
        rng = np.random.default_rng(0)
        n_codes = max(
            1, min(math.ceil(math.sqrt(n_cells)), len(sample) // SAMPLE_ROWS_PER_CODE)
        )
        index = cls(
            tuple(
                _kmeans(subvectors, n_codes, rng)
                for subvectors in _split_subvectors(sample)
            ),
            1,
        )

        anchors, directions = sample[
            rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))
        ]
        directions = directions + 1e-6 * rng.standard_normal(directions.shape)
        orthogonal = normalize_rows(
            directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
        )
        rotated = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        while index.n_probes < n_codes**2:
            index = replace(index, n_probes=min(4 * index.n_probes, n_codes**2))
            anchor_cells = index.nearest_cells(anchors)
            rotated_cells = index.nearest_cells(rotated)
            hits = (anchor_cells == rotated_cells[:, :1]) | (
                rotated_cells == anchor_cells[:, :1]
            )
            recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
            if recall[-1] >= target_recall:
                return replace(
                    index, n_probes=int(np.argmax(recall >= target_recall)) + 1
                )
        return index

    @property
    def n_dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's `n_probes` nearest cells, closest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, distances increase along each row and column of the grid. The
        next cell is therefore always the first unvisited cell of some row, so only that frontier is searched.
        """
        n_codes = len(self.codebooks[0])
        query_ids = np.arange(len(vectors))
        codes, distances = [], []
        for subvectors, codebook in zip(_split_subvectors(vectors), self.codebooks):
            code_distances = _relative_distances(subvectors, codebook)
            codes.append(
                np.argsort(code_distances, axis=1, kind="stable")[:, : self.n_probes]
            )
            distances.append(np.take_along_axis(code_distances, codes[-1], axis=1))
        row_distances = distances[0]
        col_distances = np.pad(distances[1], ((0, 0), (0, 1)), constant_values=np.inf)

        frontier = row_distances + col_distances[:, :1]
        columns = np.zeros(row_distances.shape, np.int64)
        cells = np.empty((len(vectors), self.n_probes), np.int64)
        for probe in range(self.n_probes):
            row = frontier.argmin(axis=1)
            cells[:, probe] = (
                codes[0][query_ids, row] * n_codes
                + codes[1][query_ids, columns[query_ids, row]]
            )
            columns[query_ids, row] += 1
            frontier[query_ids, row] = (
                row_distances[query_ids, row]
                + col_distances[query_ids, columns[query_ids, row]]
            )
        return cells


@dataclass(frozen=True)
class Crowds:
    """Centroids of large, dense clusters. Vectors within half the threshold angle of a centroid match each other."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float) -> "Crowds":
        sample = sample[:CALIBRATION_PAIRS]
        adjacency = sample @ sample.T >= threshold
        centroids = [np.zeros(sample.shape[1])]
        for _ in range(MAX_DENSE_CLUSTERS):
            members = np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
            if len(members) < MIN_CLUSTER_SAMPLES:
                break
            centroids.append(sample[members].mean(axis=0))
            adjacency[:, members] = False
        return cls(
            normalize_rows(np.array(centroids)),
            math.cos(math.acos(threshold) / 2) + 1e-9,
        )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's dense cluster id, or 0 if it is unassigned."""
        cosines = vectors @ self.centres.T
        return np.where(
            cosines.max(axis=1) >= self.min_cosine, cosines.argmax(axis=1), 0
        )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, [vectors.shape[1] // 2], axis=1)


def _relative_distances(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the codebook centroids, minus each vector's own squared norm."""
    return (codebook**2).sum(axis=1) - 2 * vectors @ codebook.T


def _kmeans(vectors: np.ndarray, n_codes: int, rng: np.random.Generator) -> np.ndarray:
    codebook = vectors[rng.choice(len(vectors), n_codes, replace=False)]
    for _ in range(KMEANS_ITERATIONS):
        batches = np.array_split(vectors, len(vectors) // CALIBRATION_PAIRS + 1)
        assignments = np.concatenate(
            [_relative_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(assignments, minlength=n_codes)[:, None]
        np.add.at(sums, assignments, vectors)
        np.divide(sums, counts, out=codebook, where=counts > 0)
    return codebook
