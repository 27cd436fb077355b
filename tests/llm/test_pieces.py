"""Test SentencePiece encoding, decoding and token counting against the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rollbook.llm import piece_lattice
from rollbook.llm.piece_coding import decode_pieces, encode_pieces
from rollbook.llm.queries import piece_encoding, token_counts
from rollbook.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import documents, make_edge_case_rows


def jumbles(vocabulary, count):
    """Concatenate random pieces and repeated characters to produce merge ties and competing segmentations."""
    rng = random.Random(3)
    piece_texts = [piece.text for piece in vocabulary.pieces]

    def sample_fragment():
        char_run = rng.choice(" -=*.a\n▁") * rng.randint(1, 40)
        return rng.choice(
            [rng.choice(piece_texts), rng.choice(piece_texts[:600]), char_run]
        )

    return [
        "".join(sample_fragment() for _ in range(rng.randint(1, 6)))
        for _ in range(count)
    ]


def single_words(vocabulary, count):
    """Generate texts that pre-tokenization does not split, so SentencePiece also accumulates their scores from 0."""
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("aaeeinorst", k=rng.randint(1, 24))) for _ in range(count)
    ]
    word_counts = vocabulary.cutter.words(pa.array(texts)).counts
    return [
        text for text, n_words in zip(texts, word_counts, strict=True) if n_words == 1
    ] + ["a𓀀𓀀", "-" * 37]


@pytest.mark.parametrize(
    ("name", "make_texts"),
    [("bpe", jumbles), ("trimming", jumbles), ("unigram", single_words)],
)
def test_token_counts_match_sentencepiece(piece_models, name, make_texts):
    path, vocabulary = piece_models[name]
    texts = make_texts(vocabulary, 3000)
    expected = [
        len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)
    ]
    assert TokenCounter(vocabulary).count(pa.array(texts)).tolist() == expected


@pytest.mark.parametrize("least_stretch", [piece_lattice._LEAST_STRETCH, 1])
@pytest.mark.parametrize(
    ("name", "make_texts"), [("bpe", jumbles), ("unigram", single_words)]
)
def test_piece_ids_match_sentencepiece(
    spark, piece_models, monkeypatch, name, make_texts, least_stretch
):
    monkeypatch.setattr(piece_lattice, "_LEAST_STRETCH", least_stretch)
    path, vocabulary = piece_models[name]
    encoded = encode_pieces(
        documents(spark, enumerate(make_texts(vocabulary, 1500))), vocabulary
    ).collect()
    processor = SentencePieceProcessor(model_file=path)
    assert [row.piece_ids for row in encoded] == processor.encode(
        [row.text for row in encoded]
    )


def test_encodes_very_long_unsplittable_word(spark, piece_models):
    path, vocabulary = piece_models["bpe"]
    text = "".join(random.Random(0).choices("acgt", k=200_000))
    assert vocabulary.cutter.words(pa.array([text])).counts.tolist() == [1]
    encoded = encode_pieces(documents(spark, [(1, text)]), vocabulary).first()
    assert encoded.piece_ids == SentencePieceProcessor(model_file=path).encode(text)


@pytest.mark.parametrize("max_mapped_words", [0, 1_000_000])
def test_join_and_mapped_lookup_encode_edge_case_rows_identically(
    spark, piece_models, max_mapped_words
):
    path, vocabulary = piece_models["bpe"]
    rows = [*make_edge_case_rows(), (20, "a▁b"), (21, "an" * 25_000)]
    processor = SentencePieceProcessor(model_file=path)
    docs = documents(spark, rows, piece_ids="old", digest="kept", n_tokens="old")
    encoded = count_tokens(
        encode_pieces(docs, vocabulary, max_mapped_words), vocabulary
    ).collect()
    assert len(encoded) == len(rows)
    for row in encoded:
        assert row.piece_ids == processor.encode(row.text or "")
        assert (row.n_tokens, row.round_trip, row.digest) == (
            len(row.piece_ids),
            row.doc_id != 20,
            "kept",
        )


def test_decoding_matches_sentencepiece_and_returns_null_for_invalid_ids(
    spark, piece_models
):
    path, vocabulary = piece_models["bpe"]
    processor = SentencePieceProcessor(model_file=path)
    valid = [
        [],
        [1, *processor.encode(" two  words 😀\n"), 2],
        [0, 261],
        [3 + 0xFF, 261],
        [3 + 0x20, 261],
    ]
    invalid = [None, [261, None], [-1], [processor.vocab_size()]]
    encoded_df = spark.createDataFrame(
        list(enumerate(valid + invalid)), "doc_id long, piece_ids array<int>"
    )
    decoded = [
        row.text
        for row in decode_pieces(encoded_df, vocabulary).orderBy("doc_id").collect()
    ]
    assert decoded == [processor.decode(ids) for ids in valid] + [None] * len(invalid)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, piece_models, rows):
    _, vocabulary = piece_models["bpe"]
    encoded = count_tokens(
        encode_pieces(documents(spark, rows), vocabulary), vocabulary
    )
    assert decode_pieces(encoded, vocabulary).collect() == [(1, "", [], True, 0)] * len(
        rows
    )


def test_jobs_match_sentencepiece(spark, piece_models, small_dir, small_texts):
    processor = SentencePieceProcessor(model_file=piece_models["bpe"][0])
    expected = {doc_id: processor.encode(text) for doc_id, text in small_texts.items()}
    assert sorted(piece_encoding(spark, small_dir).collect()) == [
        (doc_id, len(ids), ids, True) for doc_id, ids in sorted(expected.items())
    ]
    assert dict(token_counts(spark, small_dir).collect()) == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
