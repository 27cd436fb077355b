"""Test packed dot products against Python integer arithmetic, and mined triples against a brute-force ranking."""

import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.kronecker import PackedCandidates, score_bound
from rollbook.llm.negatives import MiningConfig, mine_negatives
from rollbook.llm.queries import HARD_NEGATIVES_SQL, hard_negatives

SCHEMA = "vec_id long, label string, embedding array<double>"


def reference_triples(rows, anchor_ids, config=MiningConfig()):
    vectors = {
        vec_id: [math.floor(config.scale * value) for value in vector]
        for vec_id, _, vector in rows
    }
    labels = {vec_id: label for vec_id, label, _ in rows}
    triples = []
    for anchor in set(anchor_ids) & set(vectors):
        candidates = [
            vec_id
            for vec_id in vectors
            if vec_id != anchor and len(vectors[vec_id]) == len(vectors[anchor])
        ]
        scores = {
            vec_id: sum(
                map(math.prod, zip(vectors[anchor], vectors[vec_id], strict=True))
            )
            for vec_id in candidates
        }
        candidates.sort(key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [
            vec_id for vec_id in candidates if labels[vec_id] == labels[anchor]
        ][: config.positives]:
            lower, upper = (
                config.least_percent * scores[positive],
                config.most_percent * scores[positive],
            )
            in_band = [
                vec_id
                for vec_id in candidates
                if labels[vec_id] != labels[anchor]
                and lower <= 100 * scores[vec_id] <= upper
            ]
            for rank, negative in enumerate(in_band[: config.negatives], start=1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triples)


@settings(deadline=None)
@given(
    st.integers(0, 1000),
    st.integers(0, 28),
    st.integers(0, 28),
    st.integers(0, 20),
    st.integers(1, 70),
)
def test_packed_scores_are_exact_at_every_field_width(
    seed, anchor_bits, candidate_bits, dimensions, count
):
    rng = np.random.default_rng(seed)
    anchors = rng.integers(-(1 << anchor_bits), 1 << anchor_bits, (3, dimensions))
    candidates = rng.integers(
        -(1 << candidate_bits), 1 << candidate_bits, (count, dimensions)
    )
    scores = PackedCandidates(candidates, score_bound(anchors, candidates)).scores(
        anchors
    )
    assert (
        scores.tolist()
        == (anchors.astype(object) @ candidates.astype(object).T).tolist()
    )


def test_scores_at_either_bound_do_not_overflow_into_next_field():
    vector = np.full(64, 32)
    candidates = np.array(
        [vector, -vector, vector, vector, -vector, -vector, 0 * vector]
    )
    packed = PackedCandidates(candidates, bound=1 << 16)
    assert packed.fields == 3
    assert packed.scores(candidates).tolist() == (candidates @ candidates.T).tolist()


@pytest.mark.parametrize(
    "rules",
    [
        MiningConfig(anchors_per_task=7, candidates_per_task=50),
        MiningConfig(
            scale=2,
            positives=2,
            negatives=4,
            least_percent=100,
            most_percent=100,
            candidates_per_task=90,
        ),
    ],
)
def test_handles_skewed_labels_and_duplicate_vectors_across_blocks(spark, rules):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((400, 6))
    vectors[::3] = vectors[0]
    labels = rng.choice(["hot", "hot", "hot", "a", "b", ""], 400).tolist()
    labels[10], labels[20:22] = "alone", ["pair", "pair"]
    vectors[21] = -vectors[20]
    rows = list(zip(range(400), labels, vectors.tolist(), strict=True))
    embeddings = spark.createDataFrame(rows, SCHEMA)
    expected = reference_triples(rows, range(0, 400, 10), rules)
    assert len(expected) > 50
    assert (
        sorted(
            mine_negatives(
                embeddings, embeddings.where("vec_id % 10 = 0"), rules
            ).collect()
        )
        == expected
    )


def test_selects_top_negatives_per_band_with_distant_bands_and_ties(spark):
    config = MiningConfig(scale=1)
    positives = [
        (0, "a", [1.0]),
        *(
            (i, "a", [x])
            for i, x in enumerate([1000.0, 300.0, 290.0, 20.0, -5.0], start=1)
        ),
    ]
    values = np.random.default_rng(3).choice(
        [2000, 950, 949, 500, 285, 280, 275, 150, 19, 10, 9, -4], 40
    )
    rows = [*positives, *((i, "b", [float(x)]) for i, x in enumerate(values, start=10))]
    embeddings = spark.createDataFrame(rows, SCHEMA)
    expected = reference_triples(rows, [0, 4, 5], config)
    assert {positive for anchor, positive, *_ in expected if anchor == 0} == {
        1,
        2,
        3,
        4,
    }
    assert (
        sorted(
            mine_negatives(
                embeddings, embeddings.where("vec_id IN (0, 4, 5)"), config
            ).collect()
        )
        == expected
    )


def test_handles_edge_case_rows_band_boundaries_and_column_name_collisions(spark):
    config = MiningConfig(scale=1, negatives=9)
    boundary_rows = [
        (0, "a", [1.0]),
        (1, "a", [100.5]),
        *((int(x), "b", [x]) for x in (49.0, 50.0, 95.0, 96.0)),
    ]
    zero_score_rows = [
        (2, "a", [0.0, 0.0]),
        (3, "a", [5.0, 1.0]),
        (4, "b", [1.0, 1.0]),
        (5, "a", []),
        (6, "a", []),
        (7, "c", []),
    ]
    large_score_rows = [
        (8, "a", [2e9, 0.0, 1.0]),
        (9, "a", [2e9, -0.5, 0.0]),
        (10, "b", [1.5e9, 0.0, 1.0]),
    ]
    valid_rows = [*boundary_rows, *zero_score_rows, *large_score_rows]
    invalid_vectors = [None, [None], [math.nan], [math.inf], [1e300], [-1e30]]
    invalid_rows = [
        (20, None, [60.0]),
        (None, "b", [60.0]),
        *((21 + i, "a", vec) for i, vec in enumerate(invalid_vectors)),
    ]
    embeddings = spark.createDataFrame(
        [
            *valid_rows,
            *invalid_rows,
            boundary_rows[0],
            boundary_rows[3],
            (95, "a", [99.0]),
        ],
        SCHEMA,
    )
    embeddings = embeddings.selectExpr(
        "*", "'old' AS vector", "'old' AS score", "'old' AS x"
    )
    triples = sorted(mine_negatives(embeddings, embeddings, config).collect())
    assert triples == reference_triples(valid_rows, range(100), config)
    assert triples[:2] == [(0, 1, 1, 95, 100, 95), (0, 1, 2, 50, 100, 50)]
    assert (8, 9, 1, 10, 4 * 10**18, 3 * 10**18 + 1) in triples


def test_empty_input_returns_no_rows_and_invalid_band_is_rejected(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert mine_negatives(empty_df, empty_df).collect() == []
    with pytest.raises(ValueError):
        MiningConfig(least_percent=60, most_percent=50)


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = sorted(connection.sql(HARD_NEGATIVES_SQL).fetchall())
    assert len(expected) > 100
    assert sorted(hard_negatives(spark, medium_dir).collect()) == expected
