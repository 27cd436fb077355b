"""Test the language model against a dictionary-based reference implementation of the textbook definition."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from rollbook.llm import excerpts, mapped_arrays
from rollbook.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    load_language_model,
    save_language_model,
    score_texts,
    train_language_model,
)
from rollbook.llm.queries import language_model_scores
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)

START, END = " start", " end"


def ngrams(text, order):
    tokens = [START, *split_lowercase_words(text), END]
    return [
        tuple(tokens[max(0, end - order) : end]) for end in range(2, len(tokens) + 1)
    ]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        for length in range(order, 1, -1):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == length])
        counts_of_counts = Counter(
            (len(ngram), count) for ngram, count in counts.items()
        )
        self.kept = defaultdict(float)
        self.total = Counter()
        self.set_aside = Counter()
        for ngram, count in counts.items():
            discount = estimate_discounts(
                [counts_of_counts[len(ngram), k] for k in (1, 2, 3, 4)]
            )[min(count, 3) - 1]
            self.kept[ngram] = count - discount
            self.total[ngram[:-1]] += count
            self.set_aside[ngram[:-1]] += discount
        self.words = [ngram[0] for ngram in counts if len(ngram) == 1]

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        total = self.total[ngram[:-1]]
        return (
            (self.kept[ngram] + self.set_aside[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram)) for ngram in ngrams(text, self.order)
        )


def test_discounts_follow_chen_and_goodman():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([100, 0, 20, 10])
        == estimate_discounts([100, 1, 90, 1])
        == FALLBACK_DISCOUNTS
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel([generate_text(200, seed) for seed in range(5)], 3)
    for context in [(START,), ("ka", "ka"), ("unseen", "lo")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_edge_case_scores_match_reference(spark, order):
    train_rows = [
        *make_edge_case_rows(),
        *((seed, generate_text(seed % 9, seed)) for seed in range(100, 300)),
    ]
    unseen_rows = [
        (900, generate_text(300, 900)),
        (901, "words never SEEN ka lo"),
        (902, None),
    ]
    model = train_language_model(
        documents(spark, train_rows), order, shard_text_bytes=8000
    )
    assert model.counts.per_file > 1
    reference = ReferenceModel([text for _, text in train_rows], order)
    scored = score_texts(
        documents(spark, train_rows + unseen_rows, score="old"), model
    ).collect()
    assert len(scored) == len(train_rows) + len(unseen_rows)
    assert [row.score for row in scored] == pytest.approx(
        [reference.score(row.text) for row in scored], rel=1e-9
    )


def test_model_too_large_to_memory_map_trains_and_scores_with_shuffles(
    spark, monkeypatch
):
    monkeypatch.setattr(mapped_arrays, "MOST_MAPPED_FILES", 2)
    monkeypatch.setattr(mapped_arrays, "MOST_SHARDS_PER_FILE", 3)
    monkeypatch.setattr(excerpts, "SLICE_BYTES", 50_000)
    monkeypatch.delattr(mapped_arrays.ArrayFolder, "for_reading")
    unseen_rows = [(900, generate_text(300, 900)), (901, "words never SEEN ka lo")]
    model = train_language_model(
        documents(spark, make_edge_case_rows()), shard_text_bytes=20_000
    )
    assert not model.counts.vocabulary.can_be_mapped
    reference = ReferenceModel([text for _, text in make_edge_case_rows()], 3)
    scored = score_texts(
        documents(
            spark, make_edge_case_rows() + unseen_rows, Score="old", part=1, row=2
        ),
        model,
    ).collect()
    assert Counter(row[:4] for row in scored) == Counter(
        (*row, 1, 2) for row in make_edge_case_rows() + unseen_rows
    )
    assert [row.score for row in scored] == pytest.approx(
        [reference.score(row.text) for row in scored], rel=1e-9
    )


def test_reloaded_model_matches_reference_perplexity(spark, tmp_path):
    docs = documents(spark, [(1, "a b a b c")])
    model = train_language_model(docs, model_dir=str(tmp_path), shard_text_bytes=1)
    save_language_model(spark, model, str(tmp_path / "model.json"))
    (row,) = score_texts(
        docs, load_language_model(spark, str(tmp_path / "model.json"))
    ).collect()
    assert row.perplexity == pytest.approx(
        10 ** (-ReferenceModel([row.text], 3).score(row.text) / 6)
    )


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert score_texts(documents(spark, [(1, "a b")]), model).first()[2:] == (
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


def test_job_fits_on_training_folds_only(spark, small_dir, small_texts):
    train_texts = {
        doc_id: text
        for doc_id, text in small_texts.items()
        if zlib.crc32(b"%d" % doc_id) % 7 != 2
    }
    reference = ReferenceModel(train_texts.values(), 3)
    counts = Counter(
        token for text in train_texts.values() for token in ngrams(text, 1)
    )
    smoothed_total = counts.total() + len(counts) + 1
    scored = language_model_scores(spark, small_dir).collect()
    assert len(scored) == len(small_texts)
    for row in scored:
        frequencies = [counts[token] for token in ngrams(small_texts[row.doc_id], 1)]
        assert row[1:5] == (
            row.doc_id not in train_texts,
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in frequencies)
        )
        assert row.score == pytest.approx(reference.score(small_texts[row.doc_id]))
