"""Approximate nearest neighbour search by cosine similarity over balanced posting lists (Chen et al., "SPANN", 2021).

The index has two levels of centroids, each searched through a graph. The first level is fitted on a sample and
partitions the space into *regions*. Each region is stored as one or more *shards* of bounded size, so even a heavily
duplicated vector is spread across many tasks. The task that builds a shard fits the second level on all of the shard's
vectors, which keeps posting lists near their target size regardless of table size. Each vector is assigned to the list
of its nearest centroid, and vectors near a boundary are replicated to several lists; see ``posting_lists``.

A query first computes the distance to the nearest centroid in its own region. It then probes the regions within
``region_ratio`` of the nearest region's distance, and scans their lists within ``list_ratio`` of that centroid
distance. Both ratios are tuned against a brute-force search of all rows. Each vector is stored in exactly one shard,
so no query scores it twice.

Input rows have ``vec_id`` and ``embedding`` columns. A row is dropped if its ID is null, or if its vector is null, zero
or contains a null or non-finite value. Each vector dimension has its own regions, and queries match only vectors of
the same dimension. For duplicate IDs, the highest score is used. Other columns are ignored, and empty input produces
empty output.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.arrays import lengths_to_offsets, concat_ranges, to_list_array
from rollbook.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    nearest_centroids,
    split_row_blocks,
)
from rollbook.llm.columns import has_duplicate_ids
from rollbook.llm.posting_lists import (
    RESULT_SCHEMA,
    GRAPH_COLUMNS,
    POSTING_SCHEMA,
    TRIAL_NEIGHBOURS,
    normalized_vectors,
    measure_distances,
    build_posting_lists,
    scan_lists,
)
from rollbook.llm.vectors import is_finite, to_float_vector
from rollbook.operators.joins import splittable_join
from rollbook.storage.files import resolve_location
from rollbook.storage.scratch import materialize

# Bounds on the number of tuning queries. Dimensions with too few sampled vectors fall back to exhaustive search.
_MOST_TRIALS, _LEAST_TRIALS = 400, 32
# Fraction of the allowed recall loss allocated to region pruning. The rest goes to posting list pruning.
_REGION_MISS_FRACTION = 1 / 4


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. Regions are fitted on at most ``sample_size`` rows, with at least eight rows per region.

    All rows are indexed, but the sample size bounds driver memory and the data sent to tasks. A region gets one shard
    per ``shard_size`` rows, and each task handles about that many queries.
    """

    list_size: int = 64
    sample_size: int = 1 << 16
    max_replicas: int = 8
    replica_ratio: float = 1.25
    target_recall: float = 0.97
    shard_size: int = 1 << 14


@dataclass(frozen=True)
class Regions:
    """First-level index for one vector dimension. Region ``r`` owns shards ``range(shards[r], shards[r + 1])``."""

    graph: CentroidGraph
    shards: np.ndarray
    region_ratio: float = math.inf
    list_ratio: float = math.inf

    @property
    def length(self) -> int:
        return self.graph.centroids.shape[1]


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index. ``parts`` has one entry per dimension for the initial build and for each extension."""

    parts: tuple[Regions, ...]
    shards: DataFrame
    settings: IndexSettings


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Fit the centroids and pruning ratios, and materialize all rows to scratch storage. Rows are shuffled once."""
    return _build_untuned_index(embeddings, settings, first_shard=0)


def extend_index(index: VectorIndex, embeddings: DataFrame) -> VectorIndex:
    """Return an index with ``embeddings`` appended under their own centroids and ratios. Existing rows are not read.

    Queries search every extension, so rebuild the index once it accumulates many small ones.
    """
    first_shard = max((int(part.shards[-1]) for part in index.parts), default=0)
    extension = _build_untuned_index(embeddings, index.settings, first_shard)
    return replace(
        index,
        parts=index.parts + extension.parts,
        shards=index.shards.union(extension.shards),
    )


def save_index(index: VectorIndex, path: str) -> None:
    """Write the index to a new directory. ``index.json`` is written last, so a partial write cannot be loaded."""
    index_dir = resolve_location(index.shards.sparkSession, path)
    index.shards.write.parquet((index_dir / "shards").uri)
    # Serialize ratios as strings because JSON cannot represent infinity.
    parts = [
        {
            "centroids": part.graph.centroids.tolist(),
            "shards": part.shards.tolist(),
            "ratios": [str(part.region_ratio), str(part.list_ratio)],
        }
        for part in index.parts
    ]
    (index_dir / "index.json").write_json(
        {"settings": vars(index.settings), "parts": parts}
    )


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    def deserialize_regions(centroids: list, shards: list, ratios: list) -> Regions:
        return Regions(
            CentroidGraph.of(np.array(centroids, np.float32)),
            np.array(shards),
            *map(float, ratios),
        )

    index_dir = resolve_location(spark, path)
    metadata = (index_dir / "index.json").read_json()
    parts = tuple(deserialize_regions(**part) for part in metadata["parts"])
    return VectorIndex(
        parts,
        spark.read.parquet((index_dir / "shards").uri),
        IndexSettings(**metadata["settings"]),
    )


def nearest_neighbours(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The query's own ID is excluded. The score is the double-precision cosine similarity of the original vectors, with
    ties broken by the smaller ID. A query gets fewer than ``k`` results only if the index has no more candidates.
    """
    max_scores = (
        _search(index, queries, k)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def measure_search_cost(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the number of vectors scored for each ``query_id``, as ``n_scored``."""
    return (
        _search(index, queries, k)
        .groupBy("query_id")
        .agg(F.sum("n_scored").alias("n_scored"))
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int) -> float:
    """Return recall@k, using an exhaustive scan of all posting lists as the ground truth."""
    join_keys = ["query_id", "vec_id"]
    retrieved = nearest_neighbours(index, queries, k).select(
        *join_keys, F.lit(1).alias("found")
    )
    unpruned = replace(
        index, parts=tuple(Regions(part.graph, part.shards) for part in index.parts)
    )
    ground_truth = nearest_neighbours(unpruned, queries, k)
    return (
        ground_truth.join(retrieved, join_keys, "left")
        .agg(F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0)))
        .first()[0]
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(
        F.col("vec_id").cast("long"), to_float_vector(embeddings).alias("vector")
    )
    return df.where(
        F.isnotnull("vec_id")
        & is_finite(F.col("vector"))
        & F.exists("vector", lambda x: x != 0)
    )


def _filter_by_dimension(
    rows: pa.Table | pa.RecordBatch, dim: int
) -> pa.Table | pa.RecordBatch:
    return rows.filter(pc.equal(pc.list_value_length(rows["vector"]), dim))


def _build_untuned_index(
    embeddings: DataFrame, settings: IndexSettings, first_shard: int
) -> VectorIndex:
    """Build an index with shards numbered from ``first_shard``, then pass it to ``_tune_index``.

    The build collects only the sample and the row counts per dimension and per region to the driver.
    """
    valid_df = (
        _filter_valid_vectors(embeddings).distinct()
        if has_duplicate_ids(embeddings, "vec_id")
        else _filter_valid_vectors(embeddings)
    )
    counts = dict(sorted(valid_df.groupBy(F.size("vector")).count().collect()))
    sample = _sample_rows(valid_df, sum(counts.values()), settings)
    samples = {dim: _filter_by_dimension(sample, dim) for dim in counts}
    centroids = {
        dim: _fit_region_centroids(samples[dim], dim, counts[dim], settings)
        for dim in counts
    }
    with_regions = valid_df.mapInArrow(
        partial(_assign_regions, centroids), f"{valid_df.schema.toDDL()}, region long"
    )

    region_offsets = lengths_to_offsets([len(matrix) for matrix in centroids.values()])
    shard_counts = np.zeros(region_offsets[-1], np.int64)
    for region, size in with_regions.groupBy("region").count().collect():
        shard_counts[region] = math.ceil(size / settings.shard_size)
    shard_offsets = first_shard + lengths_to_offsets(shard_counts)
    parts = []
    for matrix, start, end in zip(
        centroids.values(), region_offsets[:-1], region_offsets[1:], strict=True
    ):
        parts.append(
            Regions(
                CentroidGraph.of(matrix[shard_counts[start:end] > 0]),
                np.unique(shard_offsets[start : end + 1]),
            )
        )

    tuning_queries = {
        dim: table.take(np.arange(min(len(table), _MOST_TRIALS)))
        for dim, table in samples.items()
    }

    def index_shard(shard: pa.Table) -> pa.Table:
        queries = tuning_queries[len(shard["vector"][0])]
        return build_posting_lists(
            shard,
            settings.list_size,
            settings.replica_ratio,
            settings.max_replicas,
            queries,
        )

    shard_ranges = valid_df.sparkSession.createDataFrame(
        pa.table(
            {
                "region": np.arange(len(shard_counts)),
                "first": shard_offsets[:-1],
                "shards": shard_counts,
            }
        )
    )
    sharded = with_regions.join(F.broadcast(shard_ranges), "region")
    sharded = sharded.selectExpr(
        "first + pmod(xxhash64(vec_id, vector), shards) AS shard", "vec_id", "vector"
    )
    schema = f"{sharded.schema.toNullable().toDDL()}, {POSTING_SCHEMA}"
    postings = materialize(
        sharded.groupBy("shard").applyInArrow(index_shard, schema), "shards"
    )
    return _tune_index(VectorIndex(tuple(parts), postings, settings), tuning_queries)


def _sample_rows(df: DataFrame, row_count: int, settings: IndexSettings) -> pa.Table:
    sample_size = min(
        settings.sample_size, 4 * _MOST_TRIALS + 256 * row_count // settings.shard_size
    )
    sort_key = F.hash("vec_id")
    return (
        df.where(F.xxhash64("vec_id") % max(1, row_count // sample_size) == 0)
        .orderBy(sort_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _fit_region_centroids(
    sample: pa.Table, dim: int, row_count: int, settings: IndexSettings
) -> np.ndarray:
    """Fit first-level centroids, targeting half a shard per region so that few regions need a second shard."""
    vectors = (
        normalized_vectors(sample) if len(sample) else np.eye(1, dim, dtype=np.float32)
    )
    return fit_balanced_centroids(
        vectors, max(1, min(2 * row_count // settings.shard_size, len(vectors) // 8))
    )


def _assign_regions(
    centroids: Mapping[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``region`` column. Region IDs are numbered consecutively across all dimensions."""
    region_offsets = dict(
        zip(
            centroids,
            lengths_to_offsets([len(matrix) for matrix in centroids.values()]),
            strict=False,
        )
    )
    for batch in batches:
        for dim in pc.list_value_length(batch["vector"]).unique().to_pylist():
            rows = _filter_by_dimension(batch, dim)
            regions = region_offsets[dim] + nearest_centroids(
                normalized_vectors(rows), centroids[dim]
            )
            yield rows.append_column("region", pa.array(regions))


def _tune_index(
    index: VectorIndex, tuning_queries: Mapping[int, pa.Table]
) -> VectorIndex:
    """Set each part's pruning ratios to the smallest values at which its tuning queries reach the target recall."""
    spark = index.shards.sparkSession
    parts = list(index.parts)
    postings = index.shards.drop("trials")
    tuning_queries = {
        dim: queries
        for dim, queries in tuning_queries.items()
        if len(queries) >= _LEAST_TRIALS
    }
    if tuning_queries:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "shard", "distance")
        )
        ground_truth = index.shards.select("shard", F.inline("trials")).withColumn(
            "rank", rank
        )
        ground_truth = ground_truth.where(
            F.col("rank") <= TRIAL_NEIGHBOURS
        ).withColumnRenamed("query_id", "vec_id")
        radii = _compute_search_radii(
            index,
            spark.createDataFrame(pa.concat_tables(tuning_queries.values())),
            TRIAL_NEIGHBOURS,
        )
        required_ratio = F.when(
            F.col("distance") > F.col("radius"), F.col("distance") / F.col("nearest")
        ).otherwise(1.0)
        neighbours = (
            ground_truth.join(radii, "vec_id")
            .select("part", "vec_id", "shard", required_ratio.alias("ratio"))
            .toArrow()
        )
        for part_id, part in enumerate(index.parts):
            if len(
                part_neighbours := neighbours.filter(
                    pc.equal(neighbours["part"], part_id)
                )
            ):
                parts[part_id] = _fit_ratios(
                    part,
                    tuning_queries[part.length],
                    part_neighbours,
                    1 - index.settings.target_recall,
                )
    return replace(index, parts=tuple(parts), shards=postings)


def _fit_ratios(
    part: Regions, queries: pa.Table, neighbours: pa.Table, miss_rate: float
) -> Regions:
    query_idx = pc.index_in(
        neighbours["vec_id"], queries["vec_id"].combine_chunks()
    ).to_numpy()
    region_idx = np.searchsorted(
        part.shards[1:-1], neighbours["shard"].to_numpy(), "right"
    )
    distances = part.graph.distances(normalized_vectors(queries))
    region_ratios = distances[query_idx, region_idx] / distances.min(axis=1)[query_idx]
    region_ratio = np.quantile(
        region_ratios, 1 - miss_rate * _REGION_MISS_FRACTION, method="higher"
    )
    list_ratios = np.where(
        region_ratios <= region_ratio, neighbours["ratio"].to_numpy(), np.inf
    )
    list_ratio = np.quantile(list_ratios, 1 - miss_rate, method="higher")
    return replace(part, region_ratio=float(region_ratio), list_ratio=float(list_ratio))


def _compute_search_radii(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Compute the ``nearest`` centroid distance and minimum search ``radius`` per query and same-dimension ``part``.

    Reads only the shards' centroid graphs, not their vectors.
    """
    parts = index.parts

    def assign_nearest_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_id, part in enumerate(parts):
                for rows, distances in _region_distances(
                    part, _filter_by_dimension(batch, part.length), 1.0
                ):
                    rows = rows.append_column(
                        "part", pa.array(np.full(len(rows), part_id))
                    )
                    yield rows.append_column(
                        "shard", pa.array(part.shards[distances.argmin(axis=1)])
                    )

    def compute_radii(rows: pa.Table, shard: pa.Table) -> pa.Table:
        nearest, radius = measure_distances(rows, shard, k)
        rows = rows.select(["vec_id", "vector", "part"])
        return rows.append_column("nearest", pa.array(nearest)).append_column(
            "radius", pa.array(radius)
        )

    base_schema = f"{queries.schema.toNullable().toDDL()}, part long"
    assigned = materialize(
        queries.mapInArrow(assign_nearest_shard, f"{base_schema}, shard long"), "homes"
    )
    graphs = index.shards.where(F.size("links") > 0).select("shard", *GRAPH_COLUMNS)
    return _apply_per_shard(
        assigned,
        graphs,
        index.settings,
        compute_radii,
        f"{base_schema}, nearest float, radius float",
    )


def _search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    queries = _filter_valid_vectors(queries)
    parts = index.parts

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_id, part in enumerate(parts):
                part_queries = batch.filter(pc.equal(batch["part"], part_id))
                for rows, distances in _region_distances(
                    part, part_queries, part.region_ratio
                ):
                    yield _route_to_shards(part, rows, distances)

    schema = f"{queries.schema.toNullable().toDDL()}, radius float, shards array<long>"
    routes = materialize(
        _compute_search_radii(index, queries, k).mapInArrow(route_queries, schema),
        "routes",
    )
    probes = routes.select(
        "vec_id", "vector", "radius", F.explode("shards").alias("shard")
    )
    return _apply_per_shard(
        probes,
        index.shards,
        index.settings,
        partial(scan_lists, k=k),
        from_arrow_schema(RESULT_SCHEMA).toDDL(),
    )


def _region_distances(
    part: Regions, rows: pa.RecordBatch, ratio: float
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for block in filter(len, map(rows.take, split_row_blocks(np.arange(len(rows))))):
        yield block, part.graph.search(normalized_vectors(block), ratio)


def _route_to_shards(
    part: Regions, queries: pa.RecordBatch, distances: np.ndarray
) -> pa.RecordBatch:
    """Return each query's search radius and shards to probe. If its own region has too few rows, probe all regions."""
    nearest = queries["nearest"].to_numpy()
    min_radius = queries["radius"].to_numpy()
    probe_mask = (
        distances <= part.region_ratio * distances.min(axis=1, keepdims=True)
    ) | np.isinf(min_radius)[:, None]
    region_idx = np.nonzero(probe_mask)[1]
    shard_counts = np.diff(part.shards)
    shards = to_list_array(
        concat_ranges(part.shards[region_idx], shard_counts[region_idx]),
        lengths_to_offsets(probe_mask @ shard_counts),
    )
    radius = pa.array(np.maximum(part.list_ratio * nearest, min_radius))
    return (
        queries.select(["vec_id", "vector"])
        .append_column("radius", radius)
        .append_column("shards", shards)
    )


def _apply_per_shard(
    queries: DataFrame,
    shards: DataFrame,
    settings: IndexSettings,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard's queries and rows. Shards with many queries are salted across several tasks."""
    block_counts = queries.groupBy("shard").agg(
        F.ceil(F.count("*") / settings.shard_size).alias("blocks")
    )
    queries = splittable_join(queries, block_counts, ["shard"]).withColumn(
        "block", F.pmod(F.hash("vec_id"), "blocks")
    )
    # There is at most one hot shard per shard_size queries, and usually none.
    hot_shards = materialize(block_counts.where("blocks > 1"), "busy")
    replicated = shards.join(hot_shards, "shard", "left").withColumn(
        "block", F.expr("explode(sequence(0L, nvl(blocks, 1) - 1))")
    )
    cogrouped = queries.groupBy("shard", "block").cogroup(
        replicated.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        lambda query_block, shard: func(query_block, shard), schema
    )
