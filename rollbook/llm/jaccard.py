"""Exact Jaccard similarity self-join of documents on word shingles, using count-vector R-trees.

A single tree over all documents would not fit on one machine, so ``shingles`` partitions them into cells such that
every similar pair shares at least one cell. Large cells are split into *tiles* of bounded size, and each task builds
a ``count_tree`` index for one tile or tile pair. These trees find, bound and verify every link (similar pair).

Texts are split on ASCII whitespace, with A-Z lowercased. A null, empty or whitespace-only text has an empty shingle
set and no links. The similarity threshold is inclusive. Rows with a null ``doc_id`` are ignored, and rows with the
same ``doc_id`` are deduplicated by keeping the lexicographically greatest text. Other columns do not affect
matching, and empty input produces empty output.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import from_list_array, owners
from rollbook.llm.cell_roots import find_candidate_members
from rollbook.llm.columns import has_duplicate_ids
from rollbook.llm.count_tree import CountVectorTree
from rollbook.llm.shingles import (
    SimilarityConfig,
    build_shingle_profiles,
    unpack_shingles,
)
from rollbook.operators.components import connected_components
from rollbook.operators.joins import semi_join, splittable_join
from rollbook.storage.scratch import materialize

TILE_SHINGLES = 1 << 19
SHARD_TEXT_BYTES = 6 << 20
# Fixed per-document weight added to the shingle count, so that the number of short documents per tile is bounded too.
_DOCUMENT_WEIGHT = 128
# Approximate document limit for a tile that is only joined with itself, which bounds its number of pairs.
_SINGLE_TILE_DOCUMENTS = 64
# Broadcast up to 16 MB of ids. Above that, fall back to a join that shuffles the texts.
_MAX_BROADCAST_IDS = 2_000_000


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in its connected component.

    The first pass joins each tile with itself and with its cell's *anchor* document, which connects a duplicate group
    of any size in linear time. ``cell_roots`` then prunes documents that cannot link to another component, and only
    the remaining candidates are joined across tile pairs. No link that would merge two components is missed.
    """
    docs = _deduplicate_by_id(docs)
    profiles = materialize(
        build_shingle_profiles(docs, similarity, shard_text_bytes), "profiles"
    )
    members = materialize(
        _get_cell_members(profiles, tile_shingles, _SINGLE_TILE_DOCUMENTS), "members"
    )

    tile_ids = F.when(
        F.col("doc_id") == F.col("anchor"), _index_range(F.col("tiles"))
    ).otherwise(F.array(_tile_id("tiles")))
    members = members.withColumn("label", F.col("doc_id"))
    tile_tasks = members.select(
        "doc_id", "label", "cell", "skip", F.explode(tile_ids).alias("task")
    )
    label_mappings = [_merge_labels(tile_tasks, profiles, similarity)]

    multi_tile = members.where("tiles > 1")
    if (
        not multi_tile.isEmpty()
        and not (
            unresolved := _get_unresolved_members(
                _relabel(multi_tile, label_mappings[0])
            )
        ).isEmpty()
    ):
        candidates = materialize(
            find_candidate_members(
                unresolved, _select_shingle_sets(profiles), similarity
            ),
            "reaching",
        )
        pair_tasks = materialize(
            _build_node_pair_tasks(candidates, tile_shingles), "pairs"
        )
        if not pair_tasks.isEmpty():
            label_mappings.append(_merge_labels(pair_tasks, profiles, similarity))

    classes = docs.select("doc_id", F.col("doc_id").alias("label")).join(
        profiles, "doc_id", "left"
    )
    for label_mapping in label_mappings:
        classes = _relabel(classes, label_mapping)
    return classes.selectExpr(
        "doc_id", "zeroifnull(n_shingles) AS n_shingles", "label AS component_id"
    )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Return similar pairs as ``doc_id``, ``other_id`` and ``jaccard``, with ``doc_id < other_id``.

    Documents with identical shingle sets are paired only with their minimum ``doc_id``, which represents them in all
    other pairs. Unlike ``similarity_classes``, the output is still quadratic in the size of a near-duplicate group.
    """
    profiles = _with_representatives(
        build_shingle_profiles(_deduplicate_by_id(docs), similarity, shard_text_bytes)
    )
    duplicate_pairs = profiles.where("doc_id > leader").select(
        "leader", "doc_id", F.lit(1.0)
    )
    schema = "doc_id long, other_id long, jaccard double"
    return _self_join_representatives(
        profiles, tile_shingles, partial(_list_pairs, similarity), schema
    ).union(duplicate_pairs)


def link_counts(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Return each document's ``n_links``: the number of other documents similar to it, including exact duplicates.

    Links are counted within each task, so pairs are never materialized as rows, and identical sets are searched once.
    Every link between distinct sets is still verified, which takes quadratic time in a near-duplicate group.
    """
    docs = _deduplicate_by_id(docs)
    profiles = _with_representatives(
        build_shingle_profiles(docs, similarity, shard_text_bytes)
    )
    partial_counts = _self_join_representatives(
        profiles,
        tile_shingles,
        partial(_count_links, similarity),
        "leader long, n_links long",
    )
    totals = partial_counts.groupBy("leader").agg(F.sum("n_links").alias("n_links"))
    doc_counts = splittable_join(
        profiles.select("doc_id", "leader", "copies"), totals, ["leader"], "left"
    )
    n_links = F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("n_links")
    return (
        docs.select("doc_id")
        .join(doc_counts, "doc_id", "left")
        .select("doc_id", n_links.alias("n_links"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each similarity class, unchanged, and all rows with a null id."""
    unique_docs = _deduplicate_by_id(docs)
    duplicate_ids = (
        similarity_classes(unique_docs, similarity)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    duplicate_ids = materialize(duplicate_ids, "copies")
    deduplicated = unique_docs.join(
        (
            F.broadcast(duplicate_ids)
            if duplicate_ids.count() <= _MAX_BROADCAST_IDS
            else duplicate_ids
        ),
        "doc_id",
        "anti",
    )
    return docs.where(F.col("doc_id").isNull()).unionByName(deduplicated)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long")).where(
        F.col("doc_id").isNotNull()
    )
    if not has_duplicate_ids(docs, "doc_id"):
        return docs
    max_text_row = F.max_by(F.struct(docs["*"]), F.struct("text"))
    return docs.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def _with_representatives(profiles: DataFrame) -> DataFrame:
    """Keep profiles that have a cell, adding each set's document count (``copies``) and minimum id (``leader``)."""
    unique_set_salt = F.when(F.col("n_shared") < F.col("n_shingles"), F.col("doc_id"))
    profiles = profiles.where(F.size("cells") > 0).withColumn(
        "set", F.xxhash64(_fingerprint(), unique_set_salt)
    )
    profiles = materialize(profiles, "profiles")
    representatives = profiles.groupBy("set").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("copies")
    )
    return materialize(splittable_join(profiles, representatives, ["set"]), "leaders")


def _self_join_representatives(
    profiles: DataFrame, tile_shingles: int, search_fn: partial, schema: str
) -> DataFrame:
    """Run ``search_fn`` on every tile and tile pair of the distinct shingle sets in each cell."""
    members = _get_cell_members(
        profiles.where("doc_id = leader"), tile_shingles
    ).withColumn("tile", _tile_id("tiles"))
    tasks = members.select(
        "doc_id", "cell", "tile", _explode_tile_pairs(F.col("tile"), F.col("tiles"))
    )
    # Reset skip: a pair is reported in its lowest common cell, which may not be the cell of its first common shingle.
    return _run_tree_searches(
        tasks.withColumn("skip", F.lit(0)),
        profiles,
        search_fn,
        schema,
        "cells",
        "copies",
    )


def _get_cell_members(
    profiles: DataFrame, tile_shingles: int, tile_documents: float = math.inf
) -> DataFrame:
    """Return the members of each multi-document cell, with the cell's number of ``tiles`` and its ``anchor``.

    The anchor is the member with the lowest fraction of unshared shingles, as it is the most likely to match the rest.
    """
    members = profiles.select(
        "doc_id",
        (F.col("n_shared") + _DOCUMENT_WEIGHT).alias("weight"),
        (1 - F.col("n_shared") / F.col("n_shingles")).alias("own_share"),
        _fingerprint().alias("fingerprint"),
        F.arrays_zip("cells", "skips").alias("places"),
    ).select("*", F.inline("places").alias("cell", "skip"))
    cell_stats = members.groupBy("cell").agg(
        F.count("*").alias("members"),
        F.ceil(
            F.greatest(F.sum("weight") / tile_shingles, F.count("*") / tile_documents)
        ).alias("tiles"),
        F.min(F.struct("own_share", "doc_id"))["doc_id"].alias("anchor"),
    )
    joined = splittable_join(members, cell_stats.where("members > 1"), ["cell"])
    return joined.select(
        "cell", "tiles", "anchor", "doc_id", "skip", "weight", "fingerprint"
    )


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of cells that still contain more than one component.

    Members of a component with the same shared shingles would find the same links, so they are deduplicated.
    """
    dedup_keys = ["cell", "tiles", "label", "fingerprint", "skip", "weight"]
    members = materialize(
        members.groupBy(*dedup_keys).agg(F.min("doc_id").alias("doc_id")), "labelled"
    )
    unresolved_cells = (
        members.groupBy("cell")
        .agg((F.min("label") < F.max("label")).alias("is_divided"))
        .where("is_divided")
    )
    return materialize(semi_join(members, unresolved_cells, ["cell"]), "unsettled")


def _build_node_pair_tasks(candidates: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tile-pair tasks that compare the candidates on the two sides of each node pair."""
    join_keys = ["cell", "node", "other_node"]
    tile_counts = candidates.groupBy(*join_keys).agg(
        F.ceil(F.sum("weight") / tile_shingles).alias("tiles")
    )
    node_pairs = tile_counts.join(
        tile_counts.toDF("cell", "other_node", "node", "other_tiles"), join_keys
    )
    tile_key = F.array("node", _tile_id("tiles"))
    task_keys = F.transform(
        _index_range(F.col("other_tiles")),
        lambda i: F.sort_array(F.array(tile_key, F.array("other_node", i))),
    )
    joined = splittable_join(candidates, node_pairs, join_keys)
    return joined.select(
        "doc_id", "label", "cell", "skip", F.explode(task_keys).alias("task")
    )


def _fingerprint() -> Column:
    return F.xxhash64("n_shingles", "shared")


def _tile_id(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), tile_count_col)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _explode_tile_pairs(tile: Column, n_tiles: Column) -> Column:
    pairs = F.transform(
        _index_range(n_tiles),
        lambda other: F.array(F.least(tile, other), F.greatest(tile, other)),
    )
    return F.explode(pairs).alias("task")


def _relabel(rows: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = splittable_join(
        rows, label_mapping.withColumnRenamed("node", "label"), ["label"], "left"
    )
    return joined.withColumn("label", F.coalesce("leader", "label")).drop("leader")


def _merge_labels(
    tasks: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return connected_components(
        _run_tree_searches(
            tasks, profiles, partial(_link_labels, similarity), "node long, other long"
        )
    )


def _run_tree_searches(
    tasks: DataFrame,
    profiles: DataFrame,
    search_fn: partial,
    schema: str,
    *extra_cols: str,
) -> DataFrame:
    tasks_with_shingles = tasks.join(
        _select_shingle_sets(profiles, *extra_cols), "doc_id"
    )
    return tasks_with_shingles.groupBy("cell", "task").applyInArrow(
        lambda rows: search_fn(rows), schema
    )


def _select_shingle_sets(profiles: DataFrame, *extra_cols: str) -> DataFrame:
    return profiles.dropna(subset="shared").select(
        "doc_id", "n_shingles", "shared", *extra_cols
    )


def _build_tree(rows: pa.Table, similarity: SimilarityConfig) -> CountVectorTree:
    tokens, offsets = unpack_shingles(
        rows["shared"].to_pylist(), rows["skip"].to_pylist()
    )
    return CountVectorTree(tokens, offsets, rows["n_shingles"].to_numpy(), similarity)


def _link_labels(similarity: SimilarityConfig, rows: pa.Table) -> pa.Table:
    labels = rows["label"].to_numpy()
    merged_labels = _build_tree(rows, similarity).merge_labels(labels)
    return pa.table({"node": labels, "other": merged_labels}).filter(
        labels != merged_labels
    )


def _iter_task_links(
    similarity: SimilarityConfig, rows: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Iterate over this task's links. Each pair is reported once: in its lowest common cell, by its own tile pair."""
    cells, offsets = from_list_array(rows["cells"])
    is_earlier = cells < rows["cell"][0].as_py()
    earlier_cells = cells[is_earlier]
    row_indices = owners(offsets)[is_earlier]
    tiles, (first_tile, second_tile) = rows["tile"].to_numpy(), rows["task"][0].as_py()

    def get_candidate_mask(row_idx: int) -> np.ndarray:
        mask = tiles == first_tile + second_tile - tiles[row_idx]
        mask[
            row_indices[np.isin(earlier_cells, earlier_cells[row_indices == row_idx])]
        ] = False
        return mask

    return _build_tree(rows, similarity).pairs(get_candidate_mask)


def _list_pairs(similarity: SimilarityConfig, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("doc_id")
    doc_ids = rows["doc_id"].to_numpy()
    sizes = rows["n_shingles"].to_numpy()
    links = [
        (np.full(len(matches), row_idx), matches, overlap)
        for row_idx, matches, overlap in _iter_task_links(similarity, rows)
    ]
    left, right, overlap = np.hstack(links)
    jaccard = overlap / (sizes[left] + sizes[right] - overlap)
    return pa.table(
        {"doc_id": doc_ids[left], "other_id": doc_ids[right], "jaccard": jaccard}
    )


def _count_links(similarity: SimilarityConfig, rows: pa.Table) -> pa.Table:
    n_copies = rows["copies"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    for row_idx, matches, _ in _iter_task_links(similarity, rows):
        n_links[row_idx] += n_copies[matches].sum()
        n_links[matches] += n_copies[row_idx]
    return pa.table({"leader": rows["doc_id"], "n_links": n_links}).filter(n_links > 0)
