"""Test Simple-8b with hand-computed values and round trips, and token files against the reference tokenizer."""

import struct
import zlib

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from rollbook.llm import simple8b
from rollbook.llm.__main__ import main
from rollbook.llm.byte_bpe import TokenEncoder
from rollbook.llm.tables import BYTE_TOKENIZER_FILE, resolve_tokenizer_path
from rollbook.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import documents, make_edge_case_rows, spark_hash

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "'s",
    "a",
    "É",
    "9",
    "!",
    ",",
    ".",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def tokenizers(request):
    return TokenEncoder(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


def expected_rows(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), zlib.crc32(
            struct.pack(f"<{len(ids)}I", *ids)
        ), ids
        start += len(ids)


def test_simple8b_matches_hand_computed_words():
    words, block_lengths = simple8b.encode(
        np.array([0] * 120 + [1, 2, 40_000] + [2**63 + 5], np.uint64)
    )
    assert words.tolist() == [
        15 << 60,
        3 << 60 | 40_000 << 40 | 2 << 20 | 1,
        8,
        1 << 60 | 5,
    ]
    assert block_lengths.tolist() == [4]


@hypothesis.settings(deadline=None, database=None, max_examples=60)
@hypothesis.given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)
)
def test_simple8b_blocks_decode_independently(chunk_specs):
    rng = np.random.default_rng(0)
    chunks = [
        rng.integers(0, 2**bits - 1, count, np.uint64, endpoint=True)
        for bits, count in chunk_specs
    ]
    values = np.concatenate([np.zeros(0, np.uint64), *chunks])
    words, block_lengths = simple8b.encode(values)
    assert simple8b.decode(words).tolist() == values.tolist()
    for block_index, block in enumerate(np.split(words, np.cumsum(block_lengths))):
        start = block_index * simple8b.BLOCK_VALUES
        assert (
            simple8b.decode(block).tolist()
            == values[start : start + simple8b.BLOCK_VALUES].tolist()
        )


@hypothesis.settings(deadline=None, database=None, max_examples=300)
@hypothesis.given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=8,
    )
)
@hypothesis.example(["'\n\n<|endoftext|>", "ends in space\u2003", "x new\n", "y\nline"])
def test_per_word_encoding_matches_reference_tokenizer(tokenizers, texts):
    encoder, tokenizer = tokenizers
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_edge_case_rows_round_trip_across_multiple_files(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    docs = documents(spark, make_edge_case_rows(), start=1)
    encoder = TokenEncoder(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    write_token_files(docs, encoder, str(tmp_path), end_id=2)
    files = list(tmp_path.glob("*.s8b"))
    assert len(files) > 1

    # A partial file from a lost executor is not in the manifest, and fails validation if opened directly.
    (tmp_path / "tokens-000000-lost.s8b").write_bytes(files[0].read_bytes()[:-8])
    with pytest.raises(ValueError):
        TokenFileReader(pa.OSFile(str(tmp_path / "tokens-000000-lost.s8b")))
    with pytest.raises(AnalysisException):
        write_token_files(docs, encoder, str(tmp_path), end_id=2)
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == list(
        expected_rows(make_edge_case_rows())
    )


def test_texts_with_same_id_are_ordered_by_hash(spark, tmp_path):
    texts = [f"text number {number}" for number in range(30)]
    path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE)
    write_token_files(
        documents(spark, [(7, text) for text in texts]),
        TokenEncoder(path),
        str(tmp_path),
        end_id=2,
    )
    written_ids = [
        row.ids[:-1]
        for row in read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    ]
    assert (
        Tokenizer.from_file(path).decode_batch(written_ids)
        == sorted(texts, key=spark_hash)
        != texts
    )


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        TokenEncoder(resolve_tokenizer_path(BYTE_TOKENIZER_FILE)),
        str(tmp_path),
        end_id=2,
    )
    assert (
        read_token_files(spark, str(tmp_path)).collect()
        == list(tmp_path.glob("*.s8b"))
        == []
    )


def test_job_matches_reference_tokenizer(spark, small_dir, small_texts, tmp_path):
    main(["packed_token_files", small_dir, str(tmp_path)])
    actual = spark.read.parquet(str(tmp_path / "result")).collect()
    assert sorted(actual) == [row[:4] for row in expected_rows(small_texts.items())]
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.glob("*.s8b"))
        < 2 * sum(row.n_tokens for row in actual)
    )
