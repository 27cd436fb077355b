"""Deterministic k-means over sparse points.

MLlib's k-means samples its initial centroids per partition and may return fewer clusters than requested. Here
k-means++ sampling is hash-based, sums are exact, and empty clusters are reseeded. Points and centroids are both
stored as rows and joined on dimension, so there may be any number of either. Each iteration collects two values
per cluster to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import splittable_join
from rollbook.storage.scratch import materialize

MAX_ITERATIONS = 200

# Squared distances below this are rounding error.
_ZERO_DISTANCE_TOLERANCE = 1e-15


def k_means(entries: DataFrame, k: int, tolerance: float = 0.01) -> DataFrame:
    """Return each ``point`` with its cluster (``group``, from 1 to ``k``) and its ``distance`` to the centroid.

    ``entries`` has one (``point``, ``dimension``, ``value``) row per non-zero coordinate. There are fewer than
    ``k`` clusters only if there are fewer distinct points. At convergence, at most a fraction ``tolerance`` of the
    points are closer to another cluster's centroid.
    """
    cluster = F.col("group")
    nearest = F.array_position("squared", F.array_min("squared")).cast("int")
    initial_cols = {"group": F.lit(None).cast("int"), "squared": F.array(F.lit(1.0))}
    points = entries.select("point").distinct().withColumns(initial_cols)
    num_clusters = 0
    for _ in range(MAX_ITERATIONS):
        if num_clusters < k and (
            seed_point := _sample_initial_centroid(points, num_clusters)
        ):
            new_cluster = F.when(
                F.col("point") == seed_point[0], num_clusters + 1
            ).otherwise(cluster)
        else:
            num_unassigned, change_rate = points.agg(
                F.count_if(cluster.isNull()), F.avg((cluster != nearest).cast("int"))
            ).first()
            if not num_unassigned and (change_rate or 0) <= tolerance:
                return points.select(
                    "point",
                    "group",
                    F.sqrt(F.element_at("squared", cluster)).alias("distance"),
                )
            new_cluster = nearest
        points, num_clusters = _compute_centroid_distances(
            entries, points.select("point", new_cluster.alias("group")).dropna()
        )
    raise RuntimeError(f"The groups did not settle in {MAX_ITERATIONS} iterations.")


def _sample_initial_centroid(points: DataFrame, seed: int) -> tuple | None:
    """Sample a point with probability proportional to its squared distance to the nearest centroid."""
    weight = F.array_min("squared")
    uniform = (F.shiftrightunsigned(F.xxhash64("point", F.lit(seed)), 11) + 1) / 2**53
    return (
        points.where(weight > _ZERO_DISTANCE_TOLERANCE)
        .orderBy(-F.log(uniform) / weight)
        .select("point")
        .first()
    )


def _compute_centroid_distances(
    entries: DataFrame, assignments: DataFrame
) -> tuple[DataFrame, int]:
    """Return each point's ``squared`` distances to the centroids, and the number of clusters.

    The clusters in ``assignments`` are renumbered consecutively.
    """
    sizes = dict(sorted(assignments.groupBy("group").count().collect()))
    value = F.col("value")
    centroid_cols = {cluster: f"mean_{cluster}" for cluster in sizes}
    centroids = (
        splittable_join(entries, assignments, ["point"])
        .groupBy("dimension")
        .agg(
            *(
                (_exact_sum(F.when(F.col("group") == cluster, value)) / size).alias(
                    centroid_cols[cluster]
                )
                for cluster, size in sizes.items()
            )
        )
    )
    centroids = materialize(centroids, "means")
    squared_norms = centroids.agg(
        *(_exact_sum(F.col(name) ** 2).alias(name) for name in centroid_cols.values())
    ).first()

    # Start from each centroid's squared norm and adjust only for the point's non-zero dimensions.
    squared_dists = (
        squared_norms[name] + _exact_sum(value * (value - 2 * F.zeroifnull(name)))
        for name in centroid_cols.values()
    )
    distances = (
        splittable_join(entries, centroids, ["dimension"], "left")
        .groupBy("point")
        .agg(
            F.array(*(F.greatest(dist, F.lit(0.0)) for dist in squared_dists)).alias(
                "squared"
            )
        )
    )
    renumbered = assignments.withColumn(
        "group", F.array_position(F.lit(list(sizes)), F.col("group")).cast("int")
    )
    return materialize(distances.join(renumbered, "point", "left"), "points"), len(
        sizes
    )


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.zeroifnull(F.sum(values.cast("decimal(38, 24)"))).cast("double")
