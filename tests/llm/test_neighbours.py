"""Test nearest neighbour search against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollbook.llm.centroids import CentroidGraph, fit_balanced_centroids, l2_normalize
from rollbook.llm.neighbours import (
    IndexSettings,
    build_index,
    extend_index,
    load_index,
    measure_recall,
    nearest_neighbours,
    save_index,
    measure_search_cost,
)
from rollbook.llm.queries import embedding_neighbours
from rollbook.storage.scratch import scratch_scope

SCHEMA = "vec_id long, embedding array<double>"


def clustered(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.standard_normal((40, 16))[
        rng.integers(0, 40, count)
    ] + 0.4 * rng.standard_normal((count, 16))


def exact_neighbours(vectors, every, k=5):
    norms = np.linalg.norm(vectors, axis=1)
    neighbours = {}
    for query_id in range(0, len(vectors), every):
        similarities = (vectors * vectors[query_id]).sum(axis=1) / (
            norms * norms[query_id]
        )
        similarities[query_id] = -2
        neighbours |= {
            (query_id, vec_id): similarities[vec_id]
            for vec_id in np.argsort(-similarities, kind="stable")[:k]
        }
    return neighbours


def recall(rows, ground_truth):
    assert len(rows) == len(ground_truth)
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    hits = [row for row in rows if (row.query_id, row.vec_id) in ground_truth]
    assert [row.score for row in hits] == pytest.approx(
        [ground_truth[row.query_id, row.vec_id] for row in hits], abs=1e-14
    )
    return len(hits) / len(ground_truth)


def test_inverted_lists_are_balanced_and_graph_search_finds_nearest_centroid():
    vectors = l2_normalize(clustered(16_000))
    graph = CentroidGraph.of(fit_balanced_centroids(vectors, 1000))
    nearest_centroids = (vectors @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest_centroids).max() <= 4 * 16
    distances = graph.search(vectors[:500])
    assert (distances.argmin(axis=1) == nearest_centroids[:500]).mean() >= 0.98
    assert np.isfinite(distances).mean() < 0.6


def test_recall_with_duplicate_vectors_and_small_sample(spark):
    vectors = clustered(4500)
    vectors[::3] = vectors[0]
    embeddings = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(
        embeddings, IndexSettings(list_size=16, sample_size=1500, shard_size=300)
    )
    shard_sizes = [size for _, size in index.shards.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == len(vectors) and max(shard_sizes) < 400
    queries = embeddings.where("vec_id % 4 = 0")
    actual_recall = recall(
        nearest_neighbours(index, queries, 5).collect(),
        exact_neighbours(vectors, every=4),
    )
    assert actual_recall >= 0.9
    assert measure_recall(index, queries, 5) == pytest.approx(actual_recall)


@pytest.mark.parametrize(
    "spread, most_scored", [(0, 0.1), (100, 0.5)], ids=["clustered", "uniform"]
)
def test_list_sizes_stay_bounded_when_data_exceeds_sample_and_no_vector_is_scored_twice(
    spark, spread, most_scored
):
    vectors = (
        clustered(12_000)
        + spread * np.random.default_rng(1).standard_normal((12_000, 16))
    ).astype(np.float32)
    embeddings = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )
    index = build_index(
        embeddings, IndexSettings(list_size=32, sample_size=100, shard_size=2000)
    )
    assert dict(index.shards.dtypes)["vector"] == "array<float>"
    list_sizes = [
        size
        for *_, size in index.shards.groupBy("shard", F.col("lists")[0])
        .count()
        .collect()
    ]
    assert (
        sum(list_sizes)
        == len(vectors)
        < index.shards.agg(F.sum(F.size("lists"))).first()[0]
    )
    assert np.mean(list_sizes) < 1.2 * 32 and max(list_sizes) <= 4 * 32

    queries = embeddings.where("vec_id % 20 = 0")
    scored_counts = [
        row.n_scored for row in measure_search_cost(index, queries, 5).collect()
    ]
    assert max(scored_counts) < len(vectors) and np.mean(
        scored_counts
    ) < most_scored * len(vectors)
    ground_truth = exact_neighbours(vectors.astype(float), every=20)
    assert recall(nearest_neighbours(index, queries, 5).collect(), ground_truth) >= 0.9


def test_query_matches_only_vectors_of_same_dimension(spark):
    low_dim_rows = [(vec_id, [1.0, float(vec_id)]) for vec_id in range(5)]
    high_dim_rows = [
        (50, [1.0, 0.0, 0.0]),
        (51, [0.0, 1.0, 0.0]),
        (52, [2.0, 0.0, 0.0]),
        (100, [1.0] * 4),
    ]
    embeddings = spark.createDataFrame(low_dim_rows + high_dim_rows, SCHEMA)
    neighbours = nearest_neighbours(
        build_index(embeddings, IndexSettings(sample_size=1)),
        embeddings.where("vec_id % 50 = 0"),
        5,
    )
    expected = [*((0, rank, rank) for rank in range(1, 5)), (50, 1, 52), (50, 2, 51)]
    assert sorted(row[:3] for row in neighbours.collect()) == expected


def test_reloaded_index_returns_same_results_and_can_be_extended(spark, tmp_path):
    vectors = clustered(2000)
    embeddings = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    queries = embeddings.where("vec_id % 20 = 0")
    with scratch_scope(spark):
        original_index = build_index(
            embeddings.where("vec_id < 1200"), IndexSettings(shard_size=600)
        )
        save_index(original_index, tmp_path)
        expected = sorted(nearest_neighbours(original_index, queries, 5).collect())

    index = load_index(spark, tmp_path)
    assert sorted(nearest_neighbours(index, queries, 5).collect()) == expected
    invalid_df = spark.createDataFrame([(5000, None), (5001, [0.0])], SCHEMA)
    index = extend_index(
        extend_index(index, embeddings.where("vec_id >= 1200")), invalid_df
    )
    assert index.shards.count() == len(vectors)
    assert (
        recall(
            nearest_neighbours(index, queries, 5).collect(),
            exact_neighbours(vectors, every=20),
        )
        >= 0.9
    )


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [3e200, 0.0]),
        (1, [1e-200, 0.0]),
        (4, [-1.0, 0.0]),
    ] + [(3, [0.0, 1.0])] * 2
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, start=5), (None, [1.0, 0.0])], SCHEMA
    )
    embeddings = embeddings.selectExpr("*", "'old' AS vector", "'old' AS score")
    neighbours = nearest_neighbours(
        build_index(embeddings), embeddings.where("vec_id = 0 or vec_id > 4"), 5
    )
    assert sorted(neighbours.collect()) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 0.0),
        (0, 4, 4, -1.0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0, 2.0])], [(0, [1.0, float(i % 40)]) for i in range(200)]]
)
def test_returns_no_neighbours_with_fewer_than_two_distinct_ids(spark, rows):
    embeddings = spark.createDataFrame(rows, SCHEMA)
    assert nearest_neighbours(build_index(embeddings), embeddings, 5).collect() == []


def test_job_meets_recall_target(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    ground_truth = exact_neighbours(np.array(table["embedding"].to_pylist()), every=50)
    assert (
        recall(embedding_neighbours(spark, medium_dir).collect(), ground_truth) >= 0.9
    )
