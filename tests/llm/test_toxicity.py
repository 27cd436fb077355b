"""Test toxicity scoring on held-out documents. The insults are synthetic."""

import math
import random
import shutil
import string
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook.llm.kneser_ney import estimate_discounts
from rollbook.llm.queries import toxicity_scores
from rollbook.llm.toxicity import (
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
    train_toxicity_model,
)
from rollbook.storage.scratch import scratch_scope
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    spark_hash,
    words_of,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(length, seed, insults=("grobnak", "Grobnish!", "zwerp")):
    rng = random.Random(seed)
    words = generate_text(length, seed).split()
    for _ in range(2 + length // 50):
        words.insert(rng.randrange(length), rng.choice(insults))
    return " ".join(words)


TRAINING_TEXTS = {
    seed: generate_toxic_text(80, seed) if seed % 5 == 0 else generate_text(80, seed)
    for seed in range(100, 400)
}


def reference_tokenize(text):
    return [word.lower().strip(string.punctuation) for word in words_of(text)]


def toxic_share(fractions, prior):
    """Estimate a term's toxic share from the toxic fraction of each distinct context, shrunk towards the prior."""
    estimate = (sum(fractions) + 0.1 * prior) / (len(fractions) + 0.1)
    divergence = estimate * math.log(estimate / prior) + (1 - estimate) * math.log(
        (1 - estimate) / (1 - prior)
    )
    effective_count = len(fractions) / (1 + len(fractions) / 32)
    odds_against = math.sqrt(1 + effective_count) * math.exp(
        6 - effective_count * divergence
    )
    return min(max(prior + (estimate - prior) / (1 + odds_against), 1e-4), 1 - 1e-4)


def compute_discounts(counts):
    counts_of_counts = Counter(counts.values())
    discounts = estimate_discounts([counts_of_counts[count] for count in (1, 2, 3, 4)])
    return {key: discounts[min(count, 3) - 1] for key, count in counts.items()}


class ReferenceModels:
    """Dictionary-based reference implementation of both class models. None is the start-of-text token."""

    def __init__(self, labelled_texts):
        trigrams, bigrams, words, stems = (defaultdict(list) for _ in range(4))
        for text, toxic in set(labelled_texts):
            tokens = [None, None, *reference_tokenize(text)]
            for trigram in zip(tokens, tokens[1:], tokens[2:], strict=False):
                trigrams[trigram].append(toxic)
        counts = Counter()
        for (_, *bigram), labels in trigrams.items():
            bigrams[*bigram].append(fmean(labels))
            counts[*bigram] += len(labels)
        toxic_counts = Counter(
            (*bigram,)
            for (_, *bigram), labels in trigrams.items()
            for toxic in labels
            if toxic
        )
        for bigram, count in counts.items():
            words[bigram[1]].append(toxic_counts[bigram] / count)
            stems[bigram[1][:4]].append(toxic_counts[bigram] / count)

        self.overall = (sum(map(sum, words.values())) + 1) / (len(bigrams) + 2)
        self.stem_shares = {
            stem: toxic_share(fractions, self.overall)
            for stem, fractions in stems.items()
        }
        self.word_shares = {
            word: toxic_share(fractions, self.stem_shares[word[:4]])
            for word, fractions in words.items()
        }
        word_discounts = compute_discounts(
            {word: len(fractions) for word, fractions in words.items()}
        )
        self.unknown = sum(word_discounts.values()) / len(bigrams) / (len(words) + 1)
        self.continuations = {
            word: (len(fractions) - word_discounts[word]) / len(bigrams)
            for word, fractions in words.items()
        }
        self.vocabulary = [*words, " unknown"]
        self.backoff_mass = [
            sum(self.backoff(toxic, word) for word in self.vocabulary)
            for toxic in (0, 1)
        ]

        self.kept = Counter()
        self.kept_after = Counter()
        self.set_aside = Counter()
        for (context, word), discount in compute_discounts(counts).items():
            share = toxic_share(bigrams[context, word], self.word_shares[word])
            self.set_aside[context] += discount
            for toxic, class_share in enumerate([1 - share, share]):
                self.kept[toxic, context, word] = (
                    counts[context, word] - discount
                ) * class_share
                self.kept_after[toxic, context] += self.kept[toxic, context, word]

    def backoff(self, toxic, word):
        share = self.word_shares.get(word, self.stem_shares.get(word[:4], self.overall))
        return (self.continuations.get(word, 0) + self.unknown) * (
            share if toxic else 1 - share
        )

    def probability(self, toxic, context, word):
        backoff_weight = self.set_aside.get(context, 1)
        mass = self.kept[toxic, context, word] + backoff_weight * self.backoff(
            toxic, word
        )
        return mass / (
            self.kept_after[toxic, context] + backoff_weight * self.backoff_mass[toxic]
        )

    def log_likelihoods(self, text):
        bigrams = list(pairwise([None, *reference_tokenize(text)]))
        return [
            fmean(
                [math.log(self.probability(toxic, *bigram)) for bigram in bigrams]
                or [0]
            )
            for toxic in (0, 1)
        ]


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = {1000 + i: f"{TRAINING_TEXTS[100]} copy{i}" for i in range(60)}
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id in near_duplicates))
        for doc_id in TRAINING_TEXTS | near_duplicates
    ]
    labels += [(100, 1), (105, 0), (101, None), (None, 1), (5000, 1), (1, 0)]
    docs = documents(
        spark,
        [
            *(TRAINING_TEXTS | near_duplicates).items(),
            (1, None),
            (None, "x"),
            (101, TRAINING_TEXTS[101]),
        ],
        toxic=1,
    )
    return train_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_generalises_to_unseen_texts_of_any_length_and_unseen_word_forms(spark, model):
    toxic = [generate_toxic_text(length, length) for length in (5, 60, 20_000)] + [
        generate_toxic_text(60, 7, ["grobnesque"])
    ]
    non_toxic = [generate_text(length, length) for length in (5, 60, 20_000)] + [
        generate_text(80, 100)
    ]
    scored = score_toxicity(documents(spark, enumerate(toxic + non_toxic)), model)
    scores = dict(scored.select("text", "score").collect())
    assert (
        min(scores[text] for text in toxic)
        > 0.5
        > 0.3
        > max(scores[text] for text in non_toxic)
    )


def test_log_likelihoods_match_reference_models_on_capped_sample(spark):
    labels = {
        doc_id: int(doc_id % 5 == 0)
        for doc_id in sorted(TRAINING_TEXTS, key=spark_hash)
    }
    non_toxic_ids, toxic_ids = (
        [doc_id for doc_id in labels if labels[doc_id] == label] for label in (0, 1)
    )
    assert len(toxic_ids) < 100 < len(non_toxic_ids)
    reference = ReferenceModels(
        (TRAINING_TEXTS[doc_id], labels[doc_id])
        for doc_id in non_toxic_ids[:100] + toxic_ids
    )
    for label, context in [(0, None), (1, "ka"), (0, "grobnak"), (1, "unseen")]:
        assert sum(
            reference.probability(label, context, word) for word in reference.vocabulary
        ) == pytest.approx(1)

    labels_df = spark.createDataFrame(list(labels.items()), LABELS_SCHEMA)
    model = train_toxicity_model(
        documents(spark, TRAINING_TEXTS.items()), labels_df, max_per_class=100
    )
    texts = [
        *make_edge_case_rows(),
        *list(TRAINING_TEXTS.items())[:20],
        (900, generate_toxic_text(60, 7, ["Grobnesque?"])),
    ]
    for row in score_toxicity(documents(spark, texts), model).collect():
        expected = pytest.approx(reference.log_likelihoods(row.text), rel=1e-9)
        assert [row.ordinary_log_likelihood, row.toxic_log_likelihood] == expected


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_gives_scores_near_that_label(spark, label):
    docs = documents(spark, TRAINING_TEXTS.items())
    model = train_toxicity_model(docs, docs.selectExpr("doc_id", f"{label} AS toxic"))
    scored = score_toxicity(
        documents(spark, [(1, generate_text(50, 1)), (2, generate_toxic_text(50, 2))]),
        model,
    )
    assert [row.score for row in scored.collect()] == pytest.approx(
        [label] * 2, abs=0.05
    )


def test_class_model_probabilities_sum_to_one(model):
    vocabulary = {
        word.lower().strip("!")
        for text in TRAINING_TEXTS.values()
        for word in text.split()
    }
    first_words = [*vocabulary, *(f"copy{i}" for i in range(60)), "qqqq"]
    assert np.exp(model.log_likelihoods(pa.array(first_words))).sum(
        axis=1
    ) == pytest.approx([1, 1])


def test_edge_case_rows_get_valid_scores(spark, model):
    scored = score_toxicity(
        documents(spark, make_edge_case_rows(), score="old"), model
    ).collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(
        0 < row.score < 0.3 if words_of(row.text) else row.score == 0 for row in scored
    )


def test_saved_model_loads_after_scratch_cleanup(spark, tmp_path):
    docs = documents(spark, TRAINING_TEXTS.items())
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in TRAINING_TEXTS], LABELS_SCHEMA
    )
    with scratch_scope(spark):
        trained_model = train_toxicity_model(docs, labels, model_dir=tmp_path)
        save_toxicity_model(spark, trained_model, tmp_path / "model.json")
        scores = score_toxicity(docs, trained_model).collect()
    assert (
        score_toxicity(
            docs, load_toxicity_model(spark, tmp_path / "model.json")
        ).collect()
        == scores
    )


def test_model_trained_without_labels_flags_nothing(spark):
    model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "grobnak")]), model).first().score < 0.01
    )


def test_job_meets_f1_threshold_on_held_out_fold(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    scored = toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((0, 1)) + outcomes.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    labels = pq.read_table(f"{small_dir}/labels.parquet")
    rows = [
        row | {"toxic": row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)}
        for row in labels.to_pylist()
    ]
    assert rows != labels.to_pylist()
    pq.write_table(
        pa.Table.from_pylist(rows, labels.schema), tmp_path / "labels.parquet"
    )
    shutil.copyfile(f"{small_dir}/documents.parquet", tmp_path / "documents.parquet")
    original, flipped = (
        toxicity_scores(spark, data_dir).select("doc_id", "score").collect()
        for data_dir in (small_dir, tmp_path)
    )
    assert dict(flipped) == pytest.approx(dict(original), rel=1e-9)
