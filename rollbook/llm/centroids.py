"""In-memory part of a nearest-neighbour index: balanced centroids and a proximity graph for searching them.

All vectors are L2-normalized, and all distances are cosine distances (1 - cosine similarity).
"""

from dataclasses import dataclass

import numpy as np

_NEAR_LINKS = 16
_NUM_ENTRY_POINTS = 16
_BEAM_WIDTH = 24
# Distances this small are float32 rounding noise and would make distance ratios meaningless.
_MIN_DISTANCE = 1e-6
_ROWS_PER_BLOCK = 512


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-30)
    ).astype(np.float32)


def fit_balanced_centroids(vectors: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids using balanced bisecting 2-means, then two k-means iterations."""
    rng = np.random.default_rng(0)

    def bisect(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
        if num_clusters == 1:
            return [points.mean(axis=0)]
        split_index = len(points) * (num_clusters // 2) // num_clusters
        direction = rng.standard_normal(points.shape[1], np.float32)
        for _ in range(6):
            left, right = np.split(
                points[np.argsort(points @ direction)], [split_index]
            )
            direction = right.mean(axis=0) - left.mean(axis=0)
        return bisect(left, num_clusters // 2) + bisect(
            right, num_clusters - num_clusters // 2
        )

    centroids = l2_normalize(
        np.array(bisect(vectors, min(max_centroids, len(vectors))))
    )
    for _ in range(2):
        assignments = nearest_centroids(vectors, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, vectors)
        centroids = l2_normalize(sums[np.unique(assignments)])
    return centroids


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [(block @ centroids.T).argmax(axis=1) for block in split_row_blocks(vectors)]
    )


def split_row_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    """Split a matrix into row blocks to limit the size of each block's distance matrix."""
    return np.split(matrix, range(_ROWS_PER_BLOCK, len(matrix), _ROWS_PER_BLOCK))


@dataclass(frozen=True)
class CentroidGraph:
    """Proximity graph over centroids.

    ``links`` holds each centroid's nearest neighbours, plus long-range edges that keep the graph connected.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidGraph":
        num_centroids = len(centroids)
        near_links = [
            np.argsort(-block @ centroids.T)[:, : _NEAR_LINKS + 1].copy()
            for block in split_row_blocks(centroids)
        ]
        far_links = (
            np.arange(num_centroids)[:, None]
            + 2 ** np.arange(num_centroids.bit_length())
        ) % num_centroids
        return cls(
            centroids, np.hstack([np.vstack(near_links), far_links]).astype(np.int32)
        )

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the distance from each vector to every centroid. Used to build and tune an index."""
        return np.maximum(1 - vectors @ self.centroids.T, _MIN_DISTANCE)

    def search(
        self, vectors: np.ndarray, ratio: float = 1.0, radius: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Beam-search the graph and return the distance to each visited centroid, or infinity if unvisited.

        All queries advance in lockstep. Each expands the centroids in its beam, all those within its ``radius``,
        and all those within ``ratio`` times the distance to its nearest centroid.
        """
        num_centroids = len(self.centroids)
        distances = np.full((len(vectors), num_centroids), np.inf, np.float32)
        visited, expanded = np.zeros((2, *distances.shape), bool)
        visited[:, :: max(1, num_centroids // _NUM_ENTRY_POINTS)] = True
        while len((frontier := np.nonzero(visited & np.isinf(distances)))[0]):
            for pairs in np.array_split(
                np.transpose(frontier), len(frontier[0]) // 8192 + 1
            ):
                rows, nodes = pairs.T
                cosines = np.einsum(
                    "ij,ij->i",
                    vectors.take(rows, axis=0),
                    self.centroids.take(nodes, axis=0),
                )
                distances[rows, nodes] = np.maximum(1 - cosines, _MIN_DISTANCE)
            beam = np.partition(distances, min(_BEAM_WIDTH, num_centroids) - 1)[
                :, :_BEAM_WIDTH
            ]
            cutoff = np.maximum(
                np.maximum(beam.max(axis=1), ratio * beam.min(axis=1)), radius
            )
            rows, nodes = np.nonzero(
                visited & ~expanded & (distances <= cutoff[:, None])
            )
            expanded[rows, nodes] = visited[rows[:, None], self.links[nodes]] = True
        return distances

    def assign(
        self, vectors: np.ndarray, ratio: float, max_replicas: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's ``max_replicas`` nearest centroids in order, and a mask of those it is assigned to.

        A vector is always assigned to the posting list of its nearest centroid. It is replicated to any other centroid
        within ``ratio`` times that distance, unless an already assigned centroid is closer to that centroid than the
        vector is. Queries would usually read both of those lists, making the replica redundant.
        """
        if len(vectors) > _ROWS_PER_BLOCK:
            nearest, is_assigned = zip(
                *(
                    self.assign(block, ratio, max_replicas)
                    for block in split_row_blocks(vectors)
                ),
                strict=True,
            )
            return np.vstack(nearest), np.vstack(is_assigned)
        distances = self.distances(vectors)
        nearest = np.argsort(distances)[:, :max_replicas]
        is_assigned = np.take_along_axis(
            distances, nearest, axis=1
        ) <= ratio * distances.min(axis=1, keepdims=True)
        centroids = self.centroids[nearest]
        vector_cosines = np.einsum("id,ijd->ij", vectors, centroids)
        pairwise_cosines = centroids @ centroids.swapaxes(1, 2)
        for rank in range(1, nearest.shape[1]):
            is_redundant = is_assigned[:, :rank] & (
                pairwise_cosines[:, rank, :rank] > vector_cosines[:, rank, None]
            )
            is_assigned[:, rank] &= ~is_redundant.any(axis=1)
        return nearest, is_assigned
