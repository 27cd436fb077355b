"""Compression-based quality filtering: prose has a narrow band of compression ratios, and junk falls outside it.

Text that compresses much better than prose is repetitive. Text that compresses much worse is encoded data or
noise. Short texts compress less well than long ones, so the band depends on length. Chunks are checked as well
as the full text, because a repetitive half and a random half can average out to the ratio of prose.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import owners, segment_sums, window_hashes
from rollbook.llm.texts import Words, add_text_columns, to_bytes_objects, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, lowest_ratio double, highest_ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # (length in bytes, min ratio, max ratio) for prose compressed at zstandard level 3.
    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.30, 1.00),
        (256, 0.28, 1.00),
        (1024, 0.25, 0.78),
        (4096, 0.20, 0.72),
        (65536, 0.14, 0.68),
    )
    level: int = 3
    chunk_bytes: int = 2048
    max_bad_chunk_percent: int = 40

    def band(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max ratio for each length, interpolated on log length and clamped outside ``bands``."""
        band_lengths, min_ratios, max_ratios = np.transpose(self.bands)
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log(band_lengths), min_ratios), np.interp(
            log_lengths, np.log(band_lengths), max_ratios
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add per-document quality metrics, a ``kept`` flag and a rejection ``reason``. Does not shuffle.

    ``base_failed`` flags texts with too few words, or with too many words in repeated 8-grams. Other texts are
    kept unless their compression ratio, or that of too many chunks, is outside the band. ``n_symbols`` and
    ``n_dup_lines`` are reported only for use in the caller's own filters.

    A null or empty text has no words and a ratio of 1, and is rejected as too short. Band limits are inclusive.
    Duplicate rows are evaluated independently, and an empty input produces an empty result.
    """
    metrics_df = add_text_columns(
        docs,
        _METRICS_SCHEMA,
        lambda texts: [
            *_compute_text_counts(texts),
            *_compute_compression_metrics(texts, rules),
        ],
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    n_bad_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_phrases")
        .when(F.col("compression_ratio") < F.col("lowest_ratio"), "repetitive")
        .when(F.col("compression_ratio") > F.col("highest_ratio"), "incompressible")
        .when(
            100 * n_bad_chunks > rules.max_bad_chunk_percent * F.col("n_chunks"),
            "bad_chunks",
        )
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def fit_compression_bands(
    reference_docs: DataFrame,
    rules: QualityRules = QualityRules(),
    tail_fraction: float = 0.005,
    margin: float = 0.05,
    min_texts: int = 100,
) -> QualityRules:
    """Return a copy of ``rules`` with its bands fitted to all of the trusted texts in ``reference_docs``.

    Use this for scripts or genres that compress differently from Latin-script prose.

    Texts are bucketed by log2 length. Each bucket's band excludes ``tail_fraction`` of its texts on each side and is
    widened by ``margin``. Buckets with fewer than ``min_texts`` take their limits from neighbouring buckets. If no
    bucket has enough texts, as with an empty input, the bands are unchanged. Texts flagged ``base_failed``, including
    null and empty ones, are ignored; duplicate rows each count. Ratios are rounded to three decimal places, so each
    bucket's histogram has at most 1,001 entries.
    """
    if not (0 <= tail_fraction < 0.5 and margin >= 0):
        raise ValueError(
            "A band leaves out less than half of the texts on each side, and has no negative margin."
        )
    valid_df = evaluate_quality(reference_docs.select("text"), rules).where(
        ~F.col("base_failed")
    )
    buckets_df = valid_df.groupBy(
        F.round(F.log2(F.octet_length("text") + 1)).cast("int").alias("power")
    ).agg(
        F.percentile(
            F.round("compression_ratio", 3), [tail_fraction, 1.0 - tail_fraction]
        ).alias("limits"),
        F.count("*").alias("texts"),
    )
    bucket_rows = sorted(buckets_df.where(F.col("texts") >= min_texts).collect())
    bands = tuple(
        (1 << power, min_ratio - margin, max_ratio + margin)
        for power, (min_ratio, max_ratio), _ in bucket_rows
    )
    return replace(rules, bands=bands or rules.bands)


def _compute_text_counts(texts: pa.StringArray) -> list[np.ndarray]:
    words = split_words(texts)
    contents = to_bytes_objects(texts)
    return [
        words.counts,
        segment_sums(
            pc.utf8_length(words.distinct).to_numpy()[words.index], words.offsets
        ),
        np.array(
            [
                len(content) - len(content.translate(None, SYMBOLS))
                for content in contents
            ]
        ),
        np.array([_count_duplicate_lines(content) for content in contents]),
        _count_words_in_repeats(words),
    ]


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words_in_repeats(words: Words) -> np.ndarray:
    text_indices = owners(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + REPEAT_WINDOW <= words.offsets[1:][text_indices]
    )
    ngram_hashes = (
        window_hashes(words.hashes(), REPEAT_WINDOW) + text_indices.view(np.uint64)
    )[starts]
    sorted_hashes = np.sort(ngram_hashes)
    is_repeated = pc.is_in(
        pa.array(ngram_hashes),
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    in_repeat = np.zeros(len(text_indices), bool)
    in_repeat[
        starts[is_repeated.to_numpy(zero_copy_only=False), None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return segment_sums(in_repeat, words.offsets)


def _compute_compression_metrics(
    texts: pa.StringArray, rules: QualityRules
) -> list[np.ndarray]:
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    frame_overhead = len(compress(b""))
    chunk_size = rules.chunk_bytes
    min_ratio, max_ratio = map(float, rules.band(chunk_size))

    def compute_ratio(content: bytes) -> float:
        return (
            min(1.0, (len(compress(content)) - frame_overhead) / len(content))
            if content
            else 1.0
        )

    def count_chunks(content: bytes) -> tuple[int, int, int]:
        # The last chunk overlaps the previous one so that all chunks have the same length.
        starts = (
            [
                *range(0, len(content) - chunk_size, chunk_size),
                len(content) - chunk_size,
            ]
            if len(content) > chunk_size
            else []
        )
        ratios = [
            compute_ratio(content[start : start + chunk_size]) for start in starts
        ]
        return (
            len(ratios),
            sum(ratio < min_ratio for ratio in ratios),
            sum(ratio > max_ratio for ratio in ratios),
        )

    contents = to_bytes_objects(texts)
    return [
        np.array([compute_ratio(content) for content in contents]),
        *rules.band(pc.binary_length(texts).to_numpy()),
        *np.transpose([count_chunks(content) for content in contents]),
    ]
