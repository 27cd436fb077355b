"""Test quality metrics against reference implementations, and compression bands on synthetic low-quality text."""

import base64
import math
import random
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import zstandard

from rollbook.llm.quality import QualityRules, fit_compression_bands, evaluate_quality
from rollbook.llm.queries import compression_quality
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words_of


def measures(text):
    words = words_of(text)
    ngram_counts = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated_positions = {
        i + j
        for i in range(len(words))
        if ngram_counts[tuple(words[i : i + 8])] > 1
        for j in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def random_base64_text(size):
    return base64.encodebytes(random.Random(size).randbytes(size)).decode()


def test_edge_case_metrics_match_reference(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "a " * 8),
        (21, "a " * 9),
        (22, "# <b> 5% & " * 3 + generate_text(400_000, seed=3)),
    ]
    evaluated = evaluate_quality(
        documents(spark, rows, kept="old", N_WORDS="old", **{"other.column": 7})
    ).collect()
    assert len(evaluated) == len(rows)
    for row in evaluated:
        assert measures(row.text).items() <= row.asDict().items()
        assert row["other.column"] == 7 and not (row.kept and row.base_failed)


def test_repetition_threshold_is_inclusive(spark):
    phrase = "a b c d e f g h i"
    unique_words = [f"w{i}" for i in range(42)]
    texts = [" ".join([phrase, *unique_words[:count], phrase]) for count in (42, 41)]
    evaluated = evaluate_quality(documents(spark, enumerate(texts)))
    assert dict(evaluated.select("doc_id", "base_failed").collect()) == {
        0: False,
        1: True,
    }


def test_compression_bands_reject_text_missed_by_ngram_repetition_check(spark):
    templated_text = "\n".join(
        f"status of scheduled backup {number} is unremarkable" for number in range(300)
    )
    texts_by_reason = {
        None: generate_text(900, seed=4),
        "repetitive": templated_text,
        "incompressible": random_base64_text(9000),
    }
    texts_by_reason["bad_chunks"] = templated_text + random_base64_text(12_000)
    evaluated = evaluate_quality(documents(spark, enumerate(texts_by_reason.values())))
    assert {row.reason: row.text for row in evaluated.collect()} == texts_by_reason


def reference_compression_ratio(content):
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    return min(
        1,
        (len(compressor.compress(content)) - len(compressor.compress(b"")))
        / len(content),
    )


def reference_rejection_reason(content):
    """Return the rejection reason for the entire byte string under the default bands, or None if it passes."""
    bands = QualityRules().bands
    length = min(max(len(content), bands[0][0]), bands[-1][0])
    left_band, right_band = next(
        pair for pair in pairwise(bands) if length <= pair[1][0]
    )
    interp_weight = math.log(length / left_band[0], right_band[0] / left_band[0])
    min_ratio, max_ratio = (
        left_band[i] + interp_weight * (right_band[i] - left_band[i]) for i in (1, 2)
    )
    ratio = reference_compression_ratio(content)
    return (
        "repetitive"
        if ratio < min_ratio
        else "incompressible" if ratio > max_ratio else None
    )


def test_rejection_reasons_match_reference_for_mixed_prose_noise_and_padding(spark):
    rng, texts = random.Random(4), []
    for seed in range(300):
        noise = base64.b85encode(
            rng.randbytes(rng.choice([0, 300, 3000, 9000]))
        ).decode()
        texts.append(
            f"{generate_text(rng.choice([25, 200, 1500]), seed)} {noise} {'=' * rng.choice([0, 0, 900, 9000])}"
        )

    def get_expected_reason(content):
        chunks = [
            content[max(0, min(start, len(content) - 2048)) :][:2048]
            for start in range(0, len(content), 2048)
        ]
        n_bad_chunks = sum(
            reference_rejection_reason(chunk) is not None for chunk in chunks
        )
        return reference_rejection_reason(content) or (
            "bad_chunks" if 100 * n_bad_chunks > 40 * len(chunks) else None
        )

    evaluated = sorted(evaluate_quality(documents(spark, enumerate(texts))).collect())
    assert [row.reason for row in evaluated] == [
        get_expected_reason(text.encode()) for text in texts
    ]
    assert {row.reason for row in evaluated} == {
        None,
        "repetitive",
        "incompressible",
        "bad_chunks",
    }


def test_compression_band_bounds_are_inclusive(spark):
    docs = documents(spark, [(1, generate_text(100, 1))])
    ratio = reference_compression_ratio(generate_text(100, 1).encode())
    bounds = [
        (ratio, ratio),
        (math.nextafter(ratio, 1), 1),
        (0, math.nextafter(ratio, 0)),
    ]
    reasons = [
        evaluate_quality(docs, QualityRules(bands=((1, *band),))).first().reason
        for band in bounds
    ]
    assert reasons == [None, "repetitive", "incompressible"]


def test_fitted_bands_accept_poorly_compressible_cjk_text(spark):
    def generate_cjk_text(seed, charset_size=20_000):
        rng = random.Random(seed)
        words = (
            "".join(chr(0x4E00 + rng.randrange(charset_size)) for _ in range(12))
            for _ in range(120 + seed)
        )
        return " ".join(words)

    rules = fit_compression_bands(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                *((seed, generate_cjk_text(seed)) for seed in range(200)),
            ],
            power=1,
        )
    )
    unseen_docs = documents(
        spark,
        [(1, generate_cjk_text(201)), (2, generate_cjk_text(201, charset_size=20))],
    )
    assert dict(evaluate_quality(unseen_docs).select("doc_id", "reason").collect()) == {
        1: "incompressible",
        2: None,
    }
    assert dict(
        evaluate_quality(unseen_docs, rules).select("doc_id", "reason").collect()
    ) == {1: None, 2: "repetitive"}


def test_empty_input_returns_no_rows_and_default_rules(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
    assert fit_compression_bands(documents(spark, [])) == QualityRules()


def test_compression_bands_accept_all_high_quality_documents(spark, medium_dir):
    high_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
        if row["quality"]
    }
    evaluated = compression_quality(spark, medium_dir).collect()
    assert all(
        row.kept or row.base_failed
        for row in evaluated
        if row.doc_id in high_quality_ids
    )
