"""R-tree over count vectors for finding similar pairs of sets within a single task.

Tokens are hashed into buckets, and each set is represented by its vector of token counts per bucket. The sum of the
element-wise minima of two vectors is an upper bound on the overlap of their sets. Using the upper corner of a node's
bounding box instead gives a bound for every set under that node, so a search can prune whole subtrees. The remaining
candidates are verified exactly.

A token that occurs in only one of the task's sets cannot be in any intersection, so it counts only towards set size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import (
    hash_columns,
    lengths_to_offsets,
    owners,
    segment_sums,
    take_segments,
)
from rollbook.llm.shingles import SimilarityConfig

FANOUT = 16
# Hash collisions loosen the bound, so the bucket count must scale with set size. Empty buckets are dropped.
_GROUPS_PER_TOKEN = 4


def may_be_similar(
    similarity: SimilarityConfig,
    max_overlap: np.ndarray,
    size: np.ndarray,
    min_size: np.ndarray,
    min_residual: np.ndarray,
) -> np.ndarray:
    """Return whether a set of ``size`` tokens could match any set under a node, given at most ``max_overlap`` in common.

    Every set under the node has at least ``min_size`` tokens, and at least ``min_residual`` tokens that are not
    represented in its count vector.
    """
    return similarity.is_reached(
        max_overlap, size, np.maximum(min_size, max_overlap + min_residual)
    )


class CountVectorTree:
    """R-tree index for set similarity search.

    Set ``i`` has ``sizes[i]`` tokens, of which ``tokens[offsets[i]:offsets[i + 1]]`` may also occur in other sets.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        similarity: SimilarityConfig,
    ):
        token_ids = pa.array(tokens).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(token_ids)[token_ids] > 1
        self._tokens = token_ids[is_shared]
        self._offsets = lengths_to_offsets(is_shared)[offsets]
        self._sizes = sizes
        self._similarity = similarity
        self._in_query = np.zeros(len(tokens), bool)

        buckets = hash_columns(tokens[is_shared]) % np.uint64(
            max(8, _GROUPS_PER_TOKEN * len(self._tokens) // len(sizes))
        )
        axes = pa.array(buckets).dictionary_encode()
        shape = len(sizes), len(axes.dictionary)
        flat_indices = owners(self._offsets) * shape[1] + axes.indices.to_numpy()
        self._points = (
            np.bincount(flat_indices, minlength=shape[0] * shape[1])
            .reshape(shape)
            .astype(np.int32)
        )

        # Each level stores its nodes' upper corners, minimum sizes and minimum residuals. Siblings are contiguous.
        self._leaves = _bulk_load_order(
            np.column_stack([self._points, sizes]), np.arange(len(sizes))
        )
        self._levels = [
            [
                values[self._leaves]
                for values in (self._points, sizes, sizes - np.diff(self._offsets))
            ]
        ]
        while len(self._levels[0][0]) > FANOUT:
            upper_corners, *minima = self._levels[0]
            node_starts = np.arange(0, len(upper_corners), FANOUT)
            self._levels.insert(
                0,
                [
                    np.maximum.reduceat(upper_corners, node_starts),
                    *np.minimum.reduceat(minima, node_starts, axis=1),
                ],
            )

    def candidates(self, query: int, search_mask: np.ndarray) -> np.ndarray:
        """Return the sets in ``search_mask`` that the overlap bound does not prune for set ``query``."""
        nodes = np.zeros(1, np.int64)
        for depth, (upper_corners, min_sizes, min_residuals) in enumerate(
            self._levels, start=1
        ):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            if depth == len(self._levels):
                nodes = nodes[search_mask[self._leaves[nodes]]]
            max_overlaps = np.minimum(upper_corners[nodes], self._points[query]).sum(
                axis=1
            )
            nodes = nodes[
                may_be_similar(
                    self._similarity,
                    max_overlaps,
                    self._sizes[query],
                    min_sizes[nodes],
                    min_residuals[nodes],
                )
            ]
        return self._leaves[nodes]

    def similar(
        self, query: int, search_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets in ``search_mask`` that are similar to set ``query``, and their overlap with it."""
        candidates = self.candidates(query, search_mask)
        if not len(candidates):
            return candidates, candidates
        query_tokens = self._tokens[self._offsets[query] : self._offsets[query + 1]]
        tokens, offsets = take_segments(self._tokens, self._offsets, candidates)
        self._in_query[query_tokens] = True
        overlaps = segment_sums(self._in_query[tokens], offsets)
        self._in_query[query_tokens] = False
        is_match = self._similarity.is_reached(
            overlaps, self._sizes[query], self._sizes[candidates]
        )
        return candidates[is_match], overlaps[is_match]

    def pairs(
        self, mask_fn: Callable[[int], np.ndarray] | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each set's index with its ``similar`` result among later sets, optionally filtered by ``mask_fn``."""
        is_later = np.ones(len(self._sizes), bool)
        for query in range(len(is_later)):
            is_later[query] = False
            yield query, *self.similar(
                query, is_later & mask_fn(query) if mask_fn else is_later
            )

    def merge_labels(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each set's connected component. Sets known to be connected are not compared."""
        unique_labels, components, component_sizes = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        unvisited = np.ones(len(labels), bool)
        # Any pair with different labels has at least one set outside the largest component, so skip querying it.
        for query in np.flatnonzero(components != component_sizes.argmax()):
            unvisited[query] = False
            search_mask = unvisited & (components != components[query])
            if search_mask.any() and len(
                matches := self.similar(query, search_mask)[0]
            ):
                to_merge = np.append(components[matches], components[query])
                components[np.isin(components, to_merge)] = to_merge.min()
        return unique_labels[components]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for top-down bulk loading by bisecting along the highest-variance axis at subtree boundaries."""
    if len(indices) <= FANOUT:
        return indices
    indices = indices[np.argsort(points[indices, points[indices].var(axis=0).argmax()])]
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    halves = np.split(
        indices, [subtree_size * max(1, len(indices) // (2 * subtree_size))]
    )
    return np.concatenate([_bulk_load_order(points, half) for half in halves])
