"""Connected components of graphs defined by explicit edges or shared values.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). In each pass, every node merges into the neighbour with the lowest hash. The graph shrinks by a
constant factor per pass regardless of topology, so even long paths need only O(log n) passes. A pass is
one aggregation and two joins; no task ever holds a full adjacency list or component in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import splittable_join
from rollbook.storage.scratch import materialize


def find_linked_groups(
    df: DataFrame, node_cols: Sequence[str], link_cols: Sequence[str]
) -> DataFrame:
    """Connect nodes that have the same values in ``link_cols`` and find the connected components.

    Returns one row per node in a component of two or more nodes, with its ``node_cols`` and a ``leader`` struct
    holding the component's minimum node. Nulls in ``link_cols`` never match.
    """
    # Connect each node to the minimum node with the same value: one edge each, instead of all pairs.
    node_values = df.select(F.struct(*node_cols).alias("node"), *link_cols)
    hubs = node_values.groupBy(*link_cols).agg(
        F.min("node").alias("other"), F.max("node").alias("greatest")
    )
    hubs = hubs.where(F.col("other") != F.col("greatest")).drop("greatest")
    return connected_components(splittable_join(node_values, hubs, link_cols)).select(
        "node.*", "leader"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected (``node``, ``other``) edges with ``leader``, its component's minimum node."""
    edges = _materialize_distinct_edges(edges, F.col("node"), F.col("other"))
    merges = []
    while not merges or not edges.isEmpty():
        merges.append(_find_merge_targets(edges, seed=len(merges)))
        edges = _contract_edges(edges, merges[-1])
    if len(merges) == 1:
        return merges[0].withColumnRenamed("target", "leader")

    # Propagate labels back through the merges, from the most contracted graph to the original nodes.
    labels = merges.pop()
    for merge in reversed(merges):
        target_labels = labels.select(
            F.col("node").alias("target"), F.col("target").alias("final")
        )
        joined = splittable_join(merge, target_labels, ["target"], "left")
        labels = materialize(
            joined.select("node", F.coalesce("final", "target").alias("target")),
            "labels",
        )
    leaders = labels.groupBy("target").agg(F.min("node").alias("leader"))
    return splittable_join(labels, leaders, ["target"]).select("node", "leader")


def _materialize_distinct_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.where(src != dst).select(
        F.least(src, dst).alias("node"), F.greatest(src, dst).alias("other")
    )
    return materialize(edges.distinct(), "links")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node in ``edges`` to the lowest-ranked node among itself and its neighbours.

    The first pass ranks by node value, which resolves any star centred on its minimum node in a single pass.
    """

    def rank_endpoint(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    endpoints = edges.select(
        F.least(rank_endpoint("node"), rank_endpoint("other")).alias("lowest"),
        F.explode(F.array("node", "other")).alias("node"),
    )
    return materialize(
        endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("target")), "merges"
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        targets = merges.select(
            F.col("node").alias(endpoint), F.col("target").alias(f"{endpoint}_target")
        )
        edges = splittable_join(edges, targets, [endpoint])
    return _materialize_distinct_edges(
        edges, F.col("node_target"), F.col("other_target")
    )
