"""Root level of a cell's R-tree, used to prune whole components before any pairwise document comparison.

A cell that is too large for one task may contain several large clusters of near-duplicates that resemble each other
but fall below the similarity threshold, such as pages built from one template. Comparing them tile by tile would take
quadratic time and find no matches. Instead, each of the cell's largest components becomes its own subtree (a *node*),
and all the small components share one more. Tasks compute each node's bounding box, then test every member against
each box using the bound from ``count_tree``. Members that pass are compared only with the members of the other node
that also passed.

Bounding boxes are stored sparsely, so they can have far more dimensions than a set has tokens, which keeps them tight.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import hash_columns, owners
from rollbook.llm.count_tree import FANOUT, may_be_similar
from rollbook.llm.shingles import SimilarityConfig, unpack_shingles
from rollbook.operators.joins import splittable_join
from rollbook.storage.scratch import materialize

_SMALL_COMPONENTS = 0
_NUM_GROUPS = 1 << 16
# Two extra axes hold a set's size and skipped token count, both negated so that a max aggregation finds the minimum.
_SIZE, _REST = _NUM_GROUPS, _NUM_GROUPS + 1
_MEMBER_COLUMNS = ["cell", "doc_id", "label", "skip", "weight", "node"]


def find_candidate_members(
    members_df: DataFrame, shingles_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each member with its ``node``, once per ``other_node`` in its cell that may contain a new match.

    ``members_df`` has the columns ``cell``, ``tiles`` (the cell's tile count), ``doc_id``, ``label`` (the component
    label), ``skip`` and ``weight``. ``shingles_df`` has each document's ``n_shingles`` and its ``shared`` shingles.
    """
    components_df = members_df.groupBy("cell", "label").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("members")
    )
    rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.desc("weight"), "label")
    )
    largest_df = (
        components_df.where("members > 1")
        .select("cell", "label", rank.alias("node"))
        .where(F.col("node") < FANOUT)
    )
    assigned_df = splittable_join(
        members_df, largest_df, ["cell", "label"], "left"
    ).fillna(_SMALL_COMPONENTS, "node")
    assigned_df = materialize(
        assigned_df.withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles")).join(
            shingles_df, "doc_id"
        ),
        "nodes",
    )

    by_tile = assigned_df.groupBy("cell", "tile")
    bounds_df = by_tile.applyInArrow(
        _compute_node_bounds, "cell long, node int, axis long, count long"
    )
    bounds_df = bounds_df.groupBy("cell", "node", "axis").agg(
        F.max("count").alias("count")
    )
    roots = bounds_df.groupBy("cell").agg(
        F.collect_list(F.struct("node", "axis", "count")).alias("root")
    )
    roots = splittable_join(
        assigned_df.select("cell", "tile").distinct(), roots, ["cell"]
    )
    roots = roots.selectExpr("cell AS of_cell", "tile AS of_tile", "root").groupBy(
        "of_cell", "of_tile"
    )
    filter_tile = partial(_filter_members, similarity)
    schema = f"{assigned_df.select(*_MEMBER_COLUMNS).schema.toNullable().toDDL()}, other_node int"
    return by_tile.cogroup(roots).applyInArrow(
        lambda rows, root: filter_tile(rows, root), schema
    )


def _points(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows' count vectors in sparse COO format: row index, axis and count of each non-zero entry."""
    tokens, offsets = unpack_shingles(
        rows["shared"].to_pylist(), rows["skip"].to_pylist()
    )
    buckets = (hash_columns(tokens) % np.uint64(_NUM_GROUPS)).view(np.int64)
    flat_indices, counts = np.unique(
        owners(offsets) * _NUM_GROUPS + buckets, return_counts=True
    )
    return *np.divmod(flat_indices, _NUM_GROUPS), counts


def _compute_node_bounds(rows: pa.Table) -> pa.Table:
    (row_indices, axes, counts), sizes, all_indices = (
        _points(rows),
        rows["n_shingles"].to_numpy(),
        np.arange(len(rows)),
    )
    residuals = sizes - np.bincount(row_indices, counts, len(rows)).astype(np.int64)
    coordinates = rows.select(["cell", "node"]).take(
        np.concatenate([row_indices, all_indices, all_indices])
    )
    coordinates = coordinates.append_column(
        "axis", [np.append(axes, np.repeat([_SIZE, _REST], len(rows)))]
    )
    coordinates = coordinates.append_column(
        "count", [np.concatenate([counts, -sizes, -residuals])]
    )
    node_bounds = coordinates.group_by(
        ["cell", "node", "axis"], use_threads=False
    ).aggregate([("count", "max")])
    return node_bounds.rename_columns({"count_max": "count"})


def _filter_members(
    similarity: SimilarityConfig, rows: pa.Table, root: pa.Table
) -> pa.Table:
    (row_indices, axes, counts), sizes, member_nodes = (
        _points(rows),
        rows["n_shingles"].to_numpy(),
        rows["node"].to_numpy(),
    )
    nodes, root_axes, root_counts = (
        column.to_numpy() for column in root["root"][0].values.flatten()
    )
    candidates = []
    for node in np.unique(nodes):
        upper_corner = np.zeros(_REST + 1, np.int64)
        upper_corner[root_axes[nodes == node]] = root_counts[nodes == node]
        max_overlaps = np.bincount(
            row_indices, np.minimum(counts, upper_corner[axes]), len(rows)
        )
        is_candidate = may_be_similar(
            similarity, max_overlaps, sizes, -upper_corner[_SIZE], -upper_corner[_REST]
        )
        is_candidate &= (member_nodes != node) | (node == _SMALL_COMPONENTS)
        candidates.append(
            rows.select(_MEMBER_COLUMNS)
            .filter(is_candidate)
            .append_column("other_node", [np.full(is_candidate.sum(), node)])
        )
    return pa.concat_tables(candidates)
