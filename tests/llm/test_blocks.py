"""Tests that packed rows are routed to their shards, directly or via shard groups, with the same operator results."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from rollbook.llm import blocks
from rollbook.llm.blocks import (
    BLOCK_SCHEMA,
    pool_rows,
    reduce_shards,
    stack_columns,
    to_blocks,
)
from rollbook.llm.jaccard import similarity_classes
from rollbook.llm.kneser_ney import score_texts, train_language_model
from tests.llm.corpus import documents, make_edge_case_rows
from tests.llm.test_jaccard import generate_near_duplicate_families, reference_clusters
from tests.llm.test_kneser_ney import ReferenceModel


@pytest.mark.parametrize(
    "shards", [1, blocks.MAX_DIRECT_SHARDS, blocks.MAX_DIRECT_SHARDS + 1, 17_000_000]
)
def test_routes_each_row_to_its_shard_exactly_once_despite_task_failure(spark, shards):
    def get_shard_ids(ids):
        return ids % 50 * (shards - 1) // 49

    def map_to_blocks(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield to_blocks(stack_columns(ids, -ids << 50), get_shard_ids(ids), shards)
        if TaskContext.get().attemptNumber() == TaskContext.get().partitionId() == 0:
            raise OSError("This failure is made up for the test.")

    def emit_shard_rows(shard_id, table):
        yield pa.record_batch(
            {
                "shard": np.full(table.shape[1], shard_id),
                "number": table[0],
                "wide": table[1],
            }
        )

    packed_blocks = spark.range(-500, 500, numPartitions=3).mapInArrow(
        map_to_blocks, BLOCK_SCHEMA
    )
    actual = reduce_shards(
        packed_blocks, shards, emit_shard_rows, "shard long, number long, wide long"
    ).collect()
    assert Counter(actual) == Counter(
        (get_shard_ids(row_id), row_id, -row_id << 50) for row_id in range(-500, 500)
    )


def test_blocks_stay_large_with_millions_of_shards():
    num_rows, num_shards = 1 << 19, 16_000_000
    shard_ids = np.random.default_rng(0).integers(0, num_shards, num_rows)
    assert (
        num_rows
        / len(to_blocks(stack_columns(np.arange(num_rows)), shard_ids, num_shards))
        > 100
    )


@pytest.mark.parametrize("shards", [6000, blocks.MAX_DIRECT_SHARDS, 250_000_000])
def test_bounded_buffer_keeps_bytes_per_row_near_hash_size(shards):
    num_rows = pool_rows(shards)
    rng = np.random.default_rng(0)
    assert num_rows <= pool_rows(1 << 40) == 1 << 21
    table = stack_columns(
        rng.integers(0, 1 << 63, num_rows), np.arange(num_rows) // 500
    )
    packed_blocks = to_blocks(table, rng.integers(0, shards, num_rows), shards)
    assert num_rows / len(packed_blocks) > 100
    assert packed_blocks.nbytes / num_rows < (
        10.5 if shards <= blocks.MAX_DIRECT_SHARDS else 12.5
    )


def test_finds_near_duplicates_with_shard_groups(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_DIRECT_SHARDS", 2)
    texts = generate_near_duplicate_families()
    clusters = similarity_classes(
        documents(spark, texts.items()), shard_text_bytes=5000
    )
    assert sorted(clusters.collect()) == reference_clusters(texts)


def test_counts_ngrams_with_shard_groups(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_DIRECT_SHARDS", 2)
    docs = documents(spark, make_edge_case_rows())
    reference_model = ReferenceModel([text for _, text in make_edge_case_rows()], 3)
    scored = score_texts(
        docs, train_language_model(docs, shard_text_bytes=20_000)
    ).collect()
    assert [row.score for row in scored] == pytest.approx(
        [reference_model.score(row.text) for row in scored], rel=1e-9
    )
