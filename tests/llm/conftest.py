"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.llm.pieces import PieceVocabulary
from rollbook.llm.tables import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path

# Serialized protobuf fields that override a SentencePiece model's settings when appended to its file.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"
TRIM_SPACES_OVERRIDE = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="session")
def small_texts(small_dir):
    documents = pq.read_table(f"{small_dir}/documents.parquet")
    return dict(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def piece_models(tmp_path_factory):
    """Return (path, vocabulary) pairs, by name, for the BPE model and variants that reuse its pieces and scores."""
    model_dir = tmp_path_factory.mktemp("models")
    model_bytes = Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    # The BPE model ranks spaces last with a score of -1e9. Any score added to that would be lost to rounding.
    rescored_bytes = model_bytes.replace(
        struct.pack("<f", -1e9), struct.pack("<f", -30_000.1)
    )
    variants = {
        "bpe": model_bytes,
        "unigram": rescored_bytes + UNIGRAM_MODEL_OVERRIDE,
        "trimming": model_bytes + TRIM_SPACES_OVERRIDE,
    }
    models = {}
    for name, variant in variants.items():
        (model_dir / name).write_bytes(variant)
        models[name] = str(model_dir / name), PieceVocabulary.load(
            str(model_dir / name)
        )
    return models
