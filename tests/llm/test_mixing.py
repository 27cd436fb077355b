"""Test that the sampling exponent meets its target and the mix matches a sequential reference schedule."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollbook.llm.mixing import (
    MIX_ORDER,
    MixTarget,
    mix_sources,
    compute_source_weights,
)
from rollbook.llm.queries import temperature_mix
from tests.llm.corpus import spark_hash, words_of

SCHEMA = "doc_id long, text string, source string"
DOCUMENTS_PER_SOURCE = {"web": 900, "books": 200, "code": 90, None: 40}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = [
        source for source, count in DOCUMENTS_PER_SOURCE.items() for _ in range(count)
    ]
    return spark.createDataFrame(
        [(i, "w " * rng.randint(1, 30), source) for i, source in enumerate(sources)],
        SCHEMA,
    )


def weights(spark, target):
    sizes = [(source, 1000 * count) for source, count in DOCUMENTS_PER_SOURCE.items()]
    return compute_source_weights(
        spark.createDataFrame(sizes, "source string, n_tokens long"), target
    ).collect()


def reference_schedule(documents, target=MixTarget(), block_tokens=1 << 16, seed=0):
    """Return (position, source, doc_id, epoch, n_tokens) samples in mix order, given (doc_id, text, source) rows."""
    sizes_by_source = defaultdict(dict)
    for doc_id, text, source in documents:
        if words_of(text):
            sizes_by_source[source][doc_id] = len(words_of(text))
    tokens = {
        source: sum(doc_sizes.values()) for source, doc_sizes in sizes_by_source.items()
    }

    def compute_weights(exponent):
        return {
            source: count**exponent / sum(n**exponent for n in tokens.values())
            for source, count in tokens.items()
        }

    exponent, total_budget = 1.0, target.size * sum(tokens.values())
    for step in range(1, 51):
        trial_weights = compute_weights(exponent - 0.5**step)
        entropy = -sum(
            weight * math.log(weight, len(trial_weights))
            for weight in trial_weights.values()
        )
        if entropy <= target.entropy and all(
            trial_weights[src] * total_budget <= target.max_epochs * tokens[src]
            for src in tokens
        ):
            exponent -= 0.5**step

    samples = []
    for source, weight in compute_weights(exponent).items():
        budget = min(
            round(weight * total_budget), math.floor(target.max_epochs * tokens[source])
        )
        cumulative_tokens = 0
        for epoch in range(math.ceil(target.max_epochs)):
            blocks = defaultdict(list)
            for doc_id in sizes_by_source[source]:
                block = spark_hash(seed, doc_id) % math.ceil(
                    tokens[source] / block_tokens
                )
                blocks[spark_hash(seed, source, epoch, block)].append(doc_id)
            for block_hash, doc_ids in sorted(blocks.items()):
                for _, doc_id in sorted(
                    (spark_hash(doc_id, block_hash), doc_id) for doc_id in doc_ids
                ):
                    cumulative_tokens += (size := sizes_by_source[source][doc_id])
                    if cumulative_tokens <= budget:
                        samples.append(
                            (
                                (cumulative_tokens - size / 2) / budget,
                                source,
                                doc_id,
                                epoch,
                                size,
                            )
                        )
    return sorted(
        samples, key=lambda sample: (sample[0], sample[1] is not None, sample[1])
    )


def collect_in_mix_order(mixed_df):
    return (
        mixed_df.orderBy(*MIX_ORDER)
        .select("position", "source", "doc_id", "epoch", "n_tokens")
        .collect()
    )


def max_token_imbalance(samples):
    """Return any source's maximum token deviation from its overall share, over all prefixes of (source, size) pairs."""
    totals = Counter()
    cumulative = Counter()
    max_imbalance = 0
    for source, size in samples:
        totals[source] += size
    for source, size in samples:
        cumulative[source] += size
        max_imbalance = max(
            max_imbalance,
            *(
                abs(cumulative[src] - totals[src] * cumulative.total() / totals.total())
                for src in totals
            ),
        )
    return max_imbalance


def test_skewed_sources_match_reference_and_stay_proportional_in_every_prefix(corpus):
    target = MixTarget(entropy=0.95, max_epochs=3.5, size=1.2)
    mixed = collect_in_mix_order(mix_sources(corpus, target, block_tokens=100, seed=7))
    assert mixed == reference_schedule(
        corpus.collect(), target, block_tokens=100, seed=7
    )
    assert max_token_imbalance([(row.source, row.n_tokens) for row in mixed]) <= 30


def test_job_matches_reference_without_python_udfs(spark, medium_dir):
    documents = pq.read_table(
        f"{medium_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    ).to_pylist()
    mixed_df = temperature_mix(spark, medium_dir)
    assert collect_in_mix_order(mixed_df) == reference_schedule(
        row.values() for row in documents
    )
    assert not re.search(
        "Python|Pandas|Arrow", mixed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_exponent_meets_target_entropy(spark):
    rows = weights(spark, MixTarget(entropy=0.9, max_epochs=100))
    assert -sum(row.weight * math.log(row.weight) for row in rows) == pytest.approx(
        0.9 * math.log(4)
    )
    total = sum(row.tokens**row.exponent for row in rows)
    assert [row.weight for row in rows] == pytest.approx(
        [row.tokens**row.exponent / total for row in rows]
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    assert max(
        row.budget / row.tokens
        for row in weights(spark, MixTarget(1.0, max_epochs=2.5))
    ) == pytest.approx(2.5)


def test_corpus_above_target_entropy_is_not_reweighted(spark):
    assert all(
        row.exponent == 1 and row.budget == row.tokens
        for row in weights(spark, MixTarget(entropy=0.1))
    )


def test_rejects_infeasible_target():
    with pytest.raises(ValueError):
        MixTarget(max_epochs=1, size=2)


def test_budgets_are_filled_block_by_block_regardless_of_partitioning(corpus):
    target = MixTarget(entropy=0.95, max_epochs=3.5)
    mixed = mix_sources(corpus, target, block_tokens=100).collect()
    assert Counter(mixed) == Counter(
        mix_sources(corpus.repartition(5), target, block_tokens=100).collect()
    )

    sizes = corpus.select(
        "source", (F.length("text") / 2).cast("long").alias("n_tokens")
    )
    for allocation in compute_source_weights(sizes, target).collect():
        rows = [row for row in mixed if row.source == allocation.source]
        assert 0 <= allocation.budget - sum(row.n_tokens for row in rows) < 30
        assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
        blocks = defaultdict(set)
        for row in rows:
            blocks[row.epoch, row.block].add(row.doc_id)
        full_epochs = allocation.budget // allocation.tokens
        assert (
            sum(row.epoch < full_epochs for row in rows)
            == full_epochs * DOCUMENTS_PER_SOURCE[allocation.source]
        )
        assert (
            sum(
                doc_ids != blocks[0, block]
                for (_, block), doc_ids in list(blocks.items())
            )
            <= 1
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z " * 50_000, None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit("old") for name in ("plan", "epoch", "Block")}
    )
    mixed = (
        mix_sources(docs, MixTarget(entropy=0))
        .select("doc_id", "n_tokens", "epoch", "plan", "block")
        .collect()
    )
    assert Counter(mixed) == {(3, 2, 0, "old", 0): 2, (None, 50_000, 0, "old", 0): 1}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
