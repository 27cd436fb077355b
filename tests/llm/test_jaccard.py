"""Tests for the Jaccard similarity join against a brute-force, all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from rollbook.llm import shingles
from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.count_tree import CountVectorTree
from rollbook.llm.jaccard import (
    drop_near_duplicates,
    link_counts,
    similar_pairs,
    similarity_classes,
)
from rollbook.llm.queries import NEAR_DUPLICATE_CLASSES_SQL, near_duplicate_classes
from rollbook.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)


def build_shingle_set(text, shingle_size=5):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def find_similar_pairs(sets, threshold_percent=75):
    return {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in combinations(sorted(sets), 2)
        if not sets[left].isdisjoint(sets[right])
        and 100 * len(sets[left] & sets[right])
        >= threshold_percent * len(sets[left] | sets[right])
    }


def reference_clusters(texts, shingle_size=5, threshold_percent=75):
    shingle_sets = {
        doc_id: build_shingle_set(text, shingle_size)
        for doc_id, text in texts.items()
        if doc_id is not None
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in find_similar_pairs(shingle_sets, threshold_percent):
        if clusters[left] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    )


def generate_near_duplicate_families():
    """Generate chains of edited copies with shuffled IDs and many pairs on both sides of the similarity threshold."""
    rng, texts = random.Random(7), []
    for family, (num_words, num_copies) in enumerate(
        [(60, 120), (45, 40), (200, 12), (9, 10)]
    ):
        members = [generate_text(num_words, family).split()]
        for _ in range(num_copies):
            words = list(rng.choice([members[0], rng.choice(members)]))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(num_words)] = f"edit{rng.randrange(3)}"
            members.append(words)
        texts += map(" ".join, members)
    texts += (
        generate_text(60, 0) + " " + generate_text(suffix_length, suffix_length)
        for suffix_length in range(10, 30)
    )
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def test_count_vector_tree_finds_all_pairs_with_few_candidates():
    rng = np.random.default_rng(0)
    originals = [rng.integers(0, 1 << 40, size) for size in rng.integers(40, 120, 150)]
    sets = [set(tokens) for tokens in originals] + [
        set(tokens[rng.integers(0, 30) :]) for tokens in originals
    ]
    sizes = np.array([len(tokens) for tokens in sets])
    tree = CountVectorTree(
        np.array([token for tokens in sets for token in tokens]),
        lengths_to_offsets(sizes),
        sizes,
        SimilarityConfig(),
    )
    actual = {(left, right) for left, matches, _ in tree.pairs() for right in matches}
    assert actual == set(find_similar_pairs(dict(enumerate(sets))))
    assert sum(
        len(tree.candidates(query, np.ones(len(sets), bool)))
        for query in range(len(sets))
    ) <= 2 * len(sets)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=3, percent=90)]
)
def test_clusters_match_reference_with_tiled_cells_and_hot_shingles(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(shingles, "_SAMPLE_ONE_IN", 4)
    texts = generate_near_duplicate_families()
    clusters = similarity_classes(
        documents(spark, texts.items()),
        similarity,
        tile_shingles=2000,
        shard_text_bytes=9000,
    )
    assert sorted(clusters.collect()) == reference_clusters(
        texts, similarity.words, similarity.percent
    )


def generate_template_pages(cluster_size, bridged=False):
    """Generate two near-duplicate clusters with a cross-cluster similarity of about 0.7. The same edits occur in both."""
    rng, texts = random.Random(3), []
    templates = {
        cluster: [
            f"word{position}-{cluster * (position >= 165)}" for position in range(200)
        ]
        for cluster in (1, 2)
    }
    for cluster in (1, 2) * cluster_size:
        words = list(templates[cluster])
        words[rng.randrange(len(words))] = f"edit{rng.randrange(2)}"
        texts.append(" ".join(words))
    if bridged:
        texts += (
            " ".join(
                [
                    *templates[cluster][:190],
                    *(f"bridge{position}" for position in range(20)),
                ]
            )
            for cluster in (1, 2)
        )
    return dict(enumerate(texts))


def test_comparisons_scale_linearly_for_disconnected_clusters(spark, monkeypatch):
    pair_counts = spark.sparkContext.accumulator(np.zeros(2), AddingAccumulatorParam(0))
    original_candidates = CountVectorTree.candidates

    def spy_on_candidates(tree, query, eligible_mask):
        candidates = original_candidates(tree, query, eligible_mask)
        pair_counts.add(np.array([eligible_mask.sum(), len(candidates)]))
        return candidates

    def count_eligible_and_verified_pairs(cluster_size):
        counts_before = pair_counts.value.copy()
        clusters = similarity_classes(
            documents(spark, generate_template_pages(cluster_size).items()),
            tile_shingles=30_000,
        )
        assert [
            size for _, size in clusters.groupBy("component_id").count().collect()
        ] == [cluster_size] * 2
        return pair_counts.value - counts_before

    monkeypatch.setattr(CountVectorTree, "candidates", spy_on_candidates)
    monkeypatch.setattr(shingles, "_SAMPLE_ONE_IN", 16)
    small_run_counts = count_eligible_and_verified_pairs(1000)
    large_run_counts = count_eligible_and_verified_pairs(2000)
    assert (small_run_counts > 0).all() and (
        large_run_counts < 2.5 * small_run_counts
    ).all()
    assert large_run_counts[0] < 2000**2 / 4 and large_run_counts[1] < 10 * 2000


def test_single_link_merges_two_large_clusters(spark):
    texts = generate_template_pages(60, bridged=True)
    expected = reference_clusters(texts)
    assert len({component for *_, component in expected}) == 1
    assert (
        sorted(
            similarity_classes(
                documents(spark, texts.items()), tile_shingles=400
            ).collect()
        )
        == expected
    )


def test_similar_pairs_links_representatives_to_each_other_and_to_their_duplicates(
    spark,
):
    texts = generate_near_duplicate_families()
    shingle_sets = {
        doc_id: frozenset(build_shingle_set(text))
        for doc_id, text in sorted(texts.items(), reverse=True)
    }
    representatives = {
        shingle_set: doc_id for doc_id, shingle_set in shingle_sets.items()
    }
    expected = find_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in representatives.items()}
    )
    expected |= {
        (representatives[shingle_set], doc_id): 1.0
        for doc_id, shingle_set in shingle_sets.items()
        if representatives[shingle_set] != doc_id
    }
    pairs = similar_pairs(documents(spark, texts.items()), tile_shingles=4000).collect()
    assert sorted(pairs) == sorted(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )


def test_counts_each_link_once_across_cells_tiles_and_duplicates(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id + 1000, text)
            for doc_id, text in generate_near_duplicate_families().items()
        ),
    ]
    shingle_sets = {
        doc_id: build_shingle_set(text) for doc_id, text in rows if doc_id is not None
    }
    degrees = Counter(
        doc_id for pair in find_similar_pairs(shingle_sets) for doc_id in pair
    )
    counts = link_counts(
        documents(spark, rows, n_links=1, copies=2, leader=3), tile_shingles=4000
    ).collect()
    assert sorted(counts) == sorted(
        (doc_id, degrees[doc_id]) for doc_id in shingle_sets
    )


def test_handles_edge_case_rows_threshold_ties_and_column_name_collisions(spark):
    boundary_rows = enumerate(
        ["a b c d e f g", "A b c d e f g h", "ONE", "p q r s t u", "p q r s t"],
        start=20,
    )
    rows = [
        (24, "another text of the same id"),
        *make_edge_case_rows(),
        *boundary_rows,
        (25, generate_text(29_000, seed=0)),
    ]
    clusters = similarity_classes(
        documents(spark, rows, label=1, cell=2, component_id=3)
    )
    expected = reference_clusters(dict(rows))
    assert sorted(clusters.collect()) == expected
    assert {(21, 4, 20), (22, 1, 3), (1, 0, 1), (24, 1, 24)} <= set(expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [(3, "a b"), (2, "A B"), (2, "A B"), (4, None), (5, None), (None, "a b")]
    deduplicated = drop_near_duplicates(documents(spark, rows, row="kept")).collect()
    assert sorted(deduplicated, key=str) == [
        (2, "A B", "kept"),
        (4, None, "kept"),
        (5, None, "kept"),
        (None, "a b", "kept"),
    ]


@pytest.mark.parametrize("join", [similarity_classes, similar_pairs, link_counts])
def test_empty_input_returns_no_rows(spark, join):
    assert join(documents(spark, [])).collect() == []


def test_job_matches_sql_and_brute_force_references(spark, small_dir, small_texts):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        sql_rows = sorted(connection.sql(NEAR_DUPLICATE_CLASSES_SQL).fetchall())
    assert (
        sorted(near_duplicate_classes(spark, small_dir).collect())
        == sql_rows
        == reference_clusters(small_texts)
    )
