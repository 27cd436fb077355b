"""Test suffix sorting against Python's built-in sort, and substring deduplication against a brute-force reference."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from rollbook.llm import blocks, repeats, stretch_tables
from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.queries import repeated_passages
from rollbook.llm.repeats import drop_repeats, find_repeats, bytes_without_repeats
from rollbook.llm.stretches import SegmentSplitter
from rollbook.llm.suffixes import HashedText
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, spark_hash

# These two strings differ in every byte, yet have the same polynomial hash modulo 2 ** 64 for every base.
THUE_MORSE = "".join("ab"[index.bit_count() % 2] for index in range(2048))
THUE_MORSE_COMPLEMENT = THUE_MORSE.translate(str.maketrans("ab", "ba"))


def reference_repeats(texts, length):
    """Yield the repeated spans and remaining bytes of each text. The texts must be in document order."""
    seen = set()
    for content in ((text or "").encode() for text in texts):
        repeat_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                repeat_mask[start : start + length] = b"\x01" * length
            seen.add(content[start : start + length])
        remaining = bytes(
            byte
            for byte, is_repeat in zip(content, repeat_mask, strict=True)
            if not is_repeat
        )
        yield [match.span() for match in re.finditer(b"\x01+", repeat_mask)], remaining


def collect_repeats(docs, *options):
    rows = (
        find_repeats(docs, *options)
        .withColumn("kept", bytes_without_repeats())
        .collect()
    )
    return [
        (row.doc_id, row.text, ([tuple(span) for span in row.repeats], row.kept))
        for row in rows
    ]


def assert_suffixes_sorted(content, starts, buckets, depth):
    text = HashedText(np.frombuffer(content, np.uint8))
    order, lcp = text.suffix_array(
        np.array(starts, int), buckets, np.full(len(starts), depth)
    )
    for start, end in pairwise(buckets):
        expected = sorted(range(start, end), key=lambda i: content[starts[i] :][:depth])
        suffixes = [content[starts[i] :][:depth] for i in expected]
        assert order[start:end].tolist() == expected
        assert lcp[start:end].tolist() == [
            0,
            *(len(commonprefix(pair)) for pair in pairwise(suffixes)),
        ]


@settings(deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.lists(st.integers(1, 70), max_size=5),
    st.integers(1, 40),
)
def test_suffix_array_sorts_buckets_stably_and_computes_lcp(rng, sizes, depth):
    content = bytes(rng.choices(b"\x00a\xff", [1, 12, 1], k=200))
    assert_suffixes_sorted(
        content,
        [rng.randint(0, 200 - depth) for _ in range(sum(sizes))],
        lengths_to_offsets(sizes),
        depth,
    )


def test_suffix_array_recovers_from_hash_collision():
    content = f"{THUE_MORSE_COMPLEMENT}a{THUE_MORSE}z{THUE_MORSE_COMPLEMENT}b".encode()
    pair = np.array([0]), np.array([2049]), np.array([2049])
    text = HashedText(np.frombuffer(content, np.uint8))
    assert (text.hashed_extension(*pair), text.exact_extension(*pair)) == (2048, 0)
    assert_suffixes_sorted(content, [0, 2049, 4098], np.array([0, 3]), 2049)


def test_exact_comparison_only_verifies_when_hashes_do_not_collide(monkeypatch):
    exact_extension = HashedText.exact_extension
    calls = []
    monkeypatch.setattr(
        HashedText,
        "exact_extension",
        lambda *args: calls.append(1) or exact_extension(*args),
    )
    assert_suffixes_sorted(
        generate_text(1000, 0).encode() * 2, range(8000), np.array([0, 8000]), 100
    )
    assert len(calls) == 1


def test_splitter_emits_few_segments_and_splits_hot_keys():
    texts = [
        f"{generate_text(30, seed)} {generate_text(40, 0)} {generate_text(30, -seed - 500)}".encode()
        for seed in range(1, 200)
    ]
    content = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])

    def compute_segment_stats(splitter):
        keys, starts, counts, _ = splitter.cut(content, offsets).tolist()
        assert sum(counts) == len(content) - 99 * len(texts)
        segments = (
            bytes(content[start : start + count + 99])
            for start, count in zip(starts, counts, strict=True)
        )
        return sum(counts) / len(keys), Counter(
            key for key, _ in set(zip(keys, segments, strict=True))
        )

    suffixes_per_segment, segments_per_key = compute_segment_stats(SegmentSplitter(100))
    assert suffixes_per_segment > 24 and max(segments_per_key.values()) > 100
    _, segments_per_key = compute_segment_stats(
        SegmentSplitter(
            100, pa.array([key for key, count in segments_per_key.items() if count > 3])
        )
    )
    assert max(segments_per_key.values()) <= 3


@pytest.mark.parametrize(
    "length, direct_shards", [(1, 1000), (7, 1000), (30, 2), (100, 1000)]
)
def test_finds_near_duplicates_and_shared_passages_across_small_shards(
    spark, monkeypatch, length, direct_shards
):
    monkeypatch.setattr(repeats, "_SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(repeats, "_LOT_BYTES", 3000)
    monkeypatch.setattr(stretch_tables, "_SORTED_BYTES", 5000)
    monkeypatch.setattr(blocks, "MAX_DIRECT_SHARDS", direct_shards)
    rng = random.Random(length)
    texts = [generate_text(1500, 1), "ab" * 400 + "abc" * 300, generate_text(60, 2)]
    for seed in range(10, 70):
        words = rng.choice(texts).split()[-rng.randint(1, 120) :]
        words[rng.randrange(len(words))] = rng.choice(
            ["é", "edit", generate_text(40, seed)]
        )
        texts += (
            " ".join(words),
            texts[2],
            f"{generate_text(9, seed)} {generate_text(25, 3)} {generate_text(9, seed + 100)}",
        )
    rows = sorted(
        zip(rng.sample(range(-(1 << 40), 1 << 40), len(texts)), texts, strict=True)
    )
    expected = reference_repeats([text for _, text in rows], length)
    actual = collect_repeats(documents(spark, rows), length, 8000)
    assert sorted(actual) == [
        (*row, result) for row, result in zip(rows, expected, strict=True)
    ]


def test_handles_duplicate_skew_and_sort_task_retries(spark, monkeypatch):
    sort_shard = repeats._sort_shard
    deduplicate = repeats.without_copies

    def fail_first_attempt(*args):
        yield from sort_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    def deduplicate_with_memory_limit(segments, length):
        if segments.nbytes > 20_000:
            raise MemoryError("The copies have piled up in one task.")
        return deduplicate(segments, length)

    monkeypatch.setattr(repeats, "_sort_shard", fail_first_attempt)
    monkeypatch.setattr(repeats, "without_copies", deduplicate_with_memory_limit)
    # With pools this small, almost no duplicates are removed before the shuffle.
    monkeypatch.setattr(repeats, "pool_rows", lambda *_: 1)
    monkeypatch.setattr(repeats, "_LOT_BYTES", 150)
    rows = [
        (doc_id, generate_text(20, doc_id if doc_id % 3 else 0))
        for doc_id in range(600)
    ]
    expected = reference_repeats([text for _, text in rows], 100)
    actual = collect_repeats(documents(spark, rows), 100, 4000)
    assert sorted(actual) == [
        (*row, result) for row, result in zip(rows, expected, strict=True)
    ]


def test_handles_edge_case_rows_duplicate_ids_and_column_name_collisions(spark):
    passage = generate_text(30, seed=9)[:100]
    boundary_rows = [
        (20, passage[:99]),
        (21, passage[:50]),
        (22, passage[50:]),
        (23, passage),
        (24, f"!{passage}?"),
    ]
    duplicate_id_rows = [(30, f"{prefix} {generate_text(50, 5)}") for prefix in "abc"]
    rows = [*make_edge_case_rows(), *boundary_rows, *duplicate_id_rows, (None, passage)]
    rows_with_id = sorted(
        {row for row in rows if row[0] is not None},
        key=lambda row: (row[0], spark_hash(row[1] or "")),
    )
    expected = dict(
        zip(
            rows_with_id,
            reference_repeats([text for _, text in rows_with_id], 100),
            strict=True,
        )
    )
    docs = documents(spark, rows, repeats=1, row=2, twin=3, content=4).selectExpr(
        "*", "map(1, 2) AS spans"
    )
    actual = collect_repeats(docs)
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert all(
        result == expected.get((doc_id, text), ([], (text or "").encode()))
        for doc_id, text, result in actual
    )
    assert [expected[row][0] for row in [*boundary_rows, (7, "x" * 3000)]] == [
        [],
        [],
        [],
        [],
        [(1, 101)],
        [(1, 3000)],
    ]


def test_hash_collisions_are_not_reported_as_repeats(spark):
    rows = list(enumerate([THUE_MORSE, THUE_MORSE_COMPLEMENT, THUE_MORSE]))
    assert [
        spans
        for *_, (spans, _) in sorted(collect_repeats(documents(spark, rows), 2048))
    ] == [[], [], [(0, 2048)]]


def test_drop_repeats_respects_utf8_character_boundaries(spark):
    rows = [
        (1, "ä-same middle-é"),
        (2, "xĤ-same middle-èy"),
        (3, None),
        (4, "ä-same middle-é"),
        (5, "😀 other"),
    ]
    deduplicated = drop_repeats(
        documents(spark, rows, source="web"), min_length=8
    ).drop("repeats")
    expected = ["ä-same middle-é", "xy", None, "", "😀 other"]
    assert sorted(deduplicated.collect()) == [
        (doc_id, text, "web") for doc_id, text in enumerate(expected, start=1)
    ]


def test_accepts_empty_input_and_rejects_zero_min_length(spark):
    assert find_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_repeats(documents(spark, []), 0)


def test_job_hashes_remaining_bytes_and_scans_texts_once(spark, small_dir, small_texts):
    texts = dict(sorted(small_texts.items()))
    result_df = repeated_passages(spark, small_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            texts.items(), reference_repeats(texts.values(), 100), strict=True
        )
    ]
    assert sorted(result_df.collect()) == expected
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text", final_plan)) == 1
