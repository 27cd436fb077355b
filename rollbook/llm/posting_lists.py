"""Task-level routines for building and searching one shard of a nearest-neighbour index.

A shard is a table with one row per vector, stored at its original precision. A posting is just a 16-bit list id in
the row's ``lists`` column, so replicas add very little storage. The first row also stores the shard's ``centroids``,
their graph ``links`` and their primary member counts (``own_members``); these columns are empty in all other rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    owners,
    find_run_offsets,
    take_segments,
    to_list_array,
)
from rollbook.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    split_row_blocks,
    l2_normalize,
)
from rollbook.llm.vectors import to_padded_matrix

GRAPH_COLUMNS = ("centroids", "links", "own_members")
POSTING_SCHEMA = """lists array<smallint>, centroids array<float>, links array<int>, own_members array<int>,
    trials array<struct<query_id long, score float, distance float>>"""
RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "n_scored": pa.int64(),
    }
)

TRIAL_NEIGHBOURS = 10
_MIN_LISTS_PROBED = 4
_MAX_LISTS = 1 << 15


def scaled_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the vectors as float64, each scaled by a power of two.

    Scaling preserves cosine similarity and prevents overflow or underflow when computing squared norms.
    """
    vectors = to_padded_matrix(rows["vector"]).astype(np.float64)
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )


def normalized_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the L2-normalized vectors as float32."""
    return l2_normalize(scaled_vectors(rows))


def build_posting_lists(
    rows: pa.Table,
    list_size: int,
    replica_ratio: float,
    replicas: int,
    trial_queries: pa.Table,
) -> pa.Table:
    """Fit centroids to all rows of a shard and append the ``POSTING_SCHEMA`` columns."""
    rows = rows.sort_by("vec_id")
    vectors = normalized_vectors(rows)
    vec_ids = rows["vec_id"].to_numpy()
    graph = CentroidGraph.of(
        fit_balanced_centroids(vectors, min(max(1, len(rows) // list_size), _MAX_LISTS))
    )
    nearest_lists, is_assigned = graph.assign(vectors, replica_ratio, replicas)
    primary_counts = np.bincount(
        nearest_lists[find_run_offsets(vec_ids)[:-1], 0], minlength=len(graph.centroids)
    ).astype(np.int32)
    trial_results = _run_trial_queries(
        trial_queries,
        vectors,
        vec_ids,
        graph,
        np.where(is_assigned, nearest_lists, nearest_lists[:, :1]),
    )

    rows = rows.append_column(
        "lists",
        to_list_array(
            nearest_lists[is_assigned].astype(np.int16),
            lengths_to_offsets(is_assigned.sum(axis=1)),
        ),
    )
    shard_metadata = (
        graph.centroids.ravel(),
        graph.links.ravel(),
        primary_counts,
        trial_results,
    )
    for name, values in zip((*GRAPH_COLUMNS, "trials"), shard_metadata, strict=True):
        rows = rows.append_column(
            name, to_list_array(values, np.append(0, np.full(len(rows), len(values))))
        )
    return rows


def measure_distances(
    queries: pa.Table, shard: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's distance to its nearest centroid and the minimum radius that covers ``k`` other rows.

    The radius always covers at least ``_MIN_LISTS_PROBED`` lists (or all of them, if there are fewer), and is
    infinite if the shard has too few rows.
    """
    if not len(queries) or not len(shard):
        return tuple(np.full((2, len(queries)), np.inf, np.float32))
    graph = _load_graph(shard)
    primary_counts = pc.list_flatten(shard["own_members"]).to_numpy()
    nearest_distances, min_radii = [], []
    for block in split_row_blocks(normalized_vectors(queries)):
        distances = graph.search(block, ratio=1.0)
        order = np.argsort(distances)
        distances = np.take_along_axis(distances, order, axis=1)
        has_enough_rows = primary_counts[order].cumsum(axis=1) > k
        has_enough_rows[:, : min(_MIN_LISTS_PROBED, len(primary_counts)) - 1] = False
        nearest_distances.append(distances[:, 0])
        min_radii.append(np.where(has_enough_rows, distances, np.inf).min(axis=1))
    return np.concatenate(nearest_distances), np.concatenate(min_radii)


def scan_lists(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` neighbours from the posting lists whose centroids are within its ``radius``.

    Each candidate is scored once in float32, even if it appears in several probed lists. Candidates above the top-k
    cutoff or within rounding error of it are then rescored in float64. The first result row of each query holds its
    candidate count in ``n_scored``.
    """
    if not len(queries) or not len(shard):
        return RESULT_SCHEMA.empty_table()
    graph, vec_ids, (list_ids, offsets) = (
        _load_graph(shard),
        shard["vec_id"].to_numpy(),
        from_list_array(shard["lists"]),
    )
    postings = owners(offsets)[np.argsort(list_ids)], lengths_to_offsets(
        np.bincount(list_ids, minlength=len(graph.centroids))
    )
    exact_vectors = scaled_vectors(shard)
    exact_queries = scaled_vectors(queries)
    approx_vectors = l2_normalize(exact_vectors)
    approx_queries = l2_normalize(exact_queries)
    norms, query_norms = (
        np.sqrt((matrix * matrix).sum(axis=1))
        for matrix in (exact_vectors, exact_queries)
    )
    tolerance = 2 * (exact_vectors.shape[1] + 4) * np.finfo(np.float32).eps
    query_ids = queries["vec_id"].to_numpy()
    radii = queries["radius"].to_numpy() + tolerance
    # Rows with the same id count as one result, so widen the shortlist by the number of duplicates.
    shortlist_size = k + len(vec_ids) - len(np.unique(vec_ids))
    results = []

    for block in split_row_blocks(np.arange(len(queries))):
        probe_masks = (
            graph.search(approx_queries[block], radius=radii[block])
            <= radii[block, None]
        )
        for query_index, probe_mask in zip(block, probe_masks, strict=True):
            in_probed_list = np.zeros(len(vec_ids), bool)
            in_probed_list[take_segments(*postings, np.flatnonzero(probe_mask))[0]] = (
                True
            )
            shortlist = candidates = np.flatnonzero(
                in_probed_list & (vec_ids != query_ids[query_index])
            )
            if len(candidates) > shortlist_size:
                cosines = (
                    approx_vectors.take(candidates, axis=0)
                    @ approx_queries[query_index]
                )
                shortlist = candidates[
                    cosines
                    >= np.partition(cosines, -shortlist_size)[-shortlist_size]
                    - tolerance
                ]
            scores = (exact_vectors[shortlist] * exact_queries[query_index]).sum(
                axis=1
            ) / (norms[shortlist] * query_norms[query_index])
            top_indices = np.lexsort((vec_ids[shortlist], -scores))
            top_indices = top_indices[
                np.sort(
                    np.unique(vec_ids[shortlist[top_indices]], return_index=True)[1]
                )
            ][:k]
            n_scored = (np.arange(len(top_indices)) == 0) * len(candidates)
            results.append(
                (
                    np.full(len(top_indices), query_ids[query_index]),
                    vec_ids[shortlist[top_indices]],
                    scores[top_indices],
                    n_scored,
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))), schema=RESULT_SCHEMA
    )


def _load_graph(shard: pa.Table) -> CentroidGraph:
    centroids, links, primary_counts = (
        pc.list_flatten(shard[name]).to_numpy() for name in GRAPH_COLUMNS
    )
    return CentroidGraph(
        centroids.reshape(len(primary_counts), -1),
        links.reshape(len(primary_counts), -1),
    )


def _run_trial_queries(
    trial_queries: pa.Table,
    vectors: np.ndarray,
    vec_ids: np.ndarray,
    graph: CentroidGraph,
    list_ids: np.ndarray,
) -> pa.StructArray:
    """Find the ground-truth neighbours of the trial queries in this shard by brute force.

    ``distance`` is measured from the query to the nearest centroid whose posting list contains the neighbour.
    """
    queries = normalized_vectors(trial_queries).reshape(
        len(trial_queries), vectors.shape[1]
    )
    query_ids = trial_queries["vec_id"].to_numpy()
    cosines = queries @ vectors.T
    cosines[query_ids[:, None] == vec_ids] = -np.inf
    top_indices = np.argpartition(-cosines, min(TRIAL_NEIGHBOURS, len(vectors)) - 1)[
        :, :TRIAL_NEIGHBOURS
    ]
    query_indices, positions = np.nonzero(
        np.isfinite(np.take_along_axis(cosines, top_indices, axis=1))
    )
    neighbour_indices = top_indices[query_indices, positions]
    distances = graph.distances(queries)[
        query_indices[:, None], list_ids[neighbour_indices]
    ].min(axis=1)
    fields = {
        "query_id": query_ids[query_indices],
        "score": cosines[query_indices, neighbour_indices],
        "distance": distances,
    }
    return pa.record_batch(fields).to_struct_array()
