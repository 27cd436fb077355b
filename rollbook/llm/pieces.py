"""SentencePiece vocabulary loading and preprocessing for Viterbi segmentation.

A unigram model selects the path with the highest total score. In a BPE model, scores only define the merge order.
Its output is still a path through the same lattice: the unique path on which no piece spanning two adjacent
pieces would have been merged before them. Each piece therefore also stores its ``rank`` in the merge order and,
in ``closes``, the rank of the merge that removes each of its character boundaries. Two pieces cannot be adjacent
if a piece spanning their shared boundary has a rank at which both of its own end boundaries still exist; ties go
to the leftmost merge. Using scores for unigram models and this rule for BPE models lets one search algorithm
handle both.

Throughout this module, a plain space represents the model's word boundary marker, U+2581.
"""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.texts import (
    Words,
    split_at_word_starts,
    from_utf8_buffer,
    to_utf8_buffer,
)

WORD_BOUNDARY_MARKER = "▁"
# Sentinel rank for a piece's outer boundaries, and for pieces that are not produced by a merge.
NO_MERGE_RANK = 2**31 - 1

# SentencePiece model format constants: piece types, model types and the score penalty for an unknown character.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0


class Piece(NamedTuple):
    text: str
    id: int
    score: float
    rank: int
    closes: tuple[int, ...]


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary.

    ``pieces`` holds the entries that can match text. Out-of-vocabulary characters fall back to ``byte_ids``, or to
    ``unknown_id`` if the model has no byte fallback.
    """

    pieces: list[Piece]
    is_bpe: bool
    unknown_id: int
    unknown_score: float
    byte_ids: list[int]
    cutter: "WordCutter"
    decoder: "PieceDecoder"

    @classmethod
    def load(cls, path: str) -> "PieceVocabulary":
        """Load a unigram or BPE ``.model`` file. User-defined and unused pieces are not supported."""
        model_proto = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(model_proto))
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for key, value in fields if key == spec_field)
                )
            )
            for spec_field in (2, 3)
        )
        entries = [
            dict(_iter_protobuf_fields(value)) for key, value in fields if key == 1
        ]
        texts = [
            entry[1].decode().replace(WORD_BOUNDARY_MARKER, " ") for entry in entries
        ]
        scores = [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        piece_types = [entry.get(3, _NORMAL) for entry in entries]
        pieces = [
            Piece(texts[i], i, scores[i], NO_MERGE_RANK, ())
            for i, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        ]

        alphabet = {piece.text for piece in pieces if len(piece.text) == 1}
        model_type = trainer_spec.get(3, _UNIGRAM)
        whitespace_as_suffix = trainer_spec.get(24, False)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or whitespace_as_suffix
            or set(piece_types) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model.")
        if not alphabet.issuperset(" ".join(piece.text for piece in pieces)):
            raise ValueError(
                f"{path} has pieces with characters that are not pieces themselves."
            )

        byte_ids = [
            i
            for _, i in sorted(
                (texts[i], i)
                for i, piece_type in enumerate(piece_types)
                if piece_type == _BYTE
            )
        ]
        needs_normalization = bool(
            normalizer_spec.get(2) or normalizer_spec.get(4, True)
        )
        add_dummy_prefix = bool(normalizer_spec.get(3, True))
        pre_tokenizer = WordCutter(
            model_proto if needs_normalization else None,
            add_dummy_prefix,
            _build_byte_pair_mask(pieces),
            None if byte_ids else "".join(alphabet),
        )
        decoder = PieceDecoder.of(
            texts, piece_types, trainer_spec.get(44, " ⁇ ".encode()), add_dummy_prefix
        )
        unknown_score = float(
            np.float32(min(piece.score for piece in pieces) - _UNKNOWN_PENALTY)
        )
        if model_type == _BPE:
            pieces, unknown_score = _with_merge_ranks(pieces), 0.0
        return cls(
            pieces,
            model_type == _BPE,
            piece_types.index(_UNKNOWN),
            unknown_score,
            byte_ids,
            pre_tokenizer,
            decoder,
        )


@dataclass(frozen=True)
class WordCutter:
    """Pre-tokenizer that applies the model's normalization and splits text at boundaries no piece can span."""

    normalizing_model: bytes | None
    adds_space: bool
    inside_a_piece: np.ndarray
    # Set only for models without byte fallback, which encode a run of unknown characters as a single id.
    alphabet: str | None

    def words(self, texts: pa.StringArray) -> Words:
        texts = self._normalized(texts)
        content, _ = to_utf8_buffer(texts)
        byte_pairs = content.astype(np.uint16)
        byte_pairs[1:] |= byte_pairs[:-1] << 8
        return split_at_word_starts(texts, ~self.inside_a_piece.take(byte_pairs))

    def _normalized(self, texts: pa.StringArray) -> pa.StringArray:
        if self.normalizing_model:
            texts = pa.array(self._processor.normalize(texts.to_pylist()), pa.string())
        elif self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
            )
        if WORD_BOUNDARY_MARKER.encode() in to_utf8_buffer(texts)[0].tobytes():
            texts = pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
        if self.alphabet:
            unknown_char = f"[^{re.escape(self.alphabet)}]"
            texts = pa.array(
                [
                    re.sub(f"({unknown_char}){unknown_char}+", r"\1", text)
                    for text in texts.to_pylist()
                ],
                pa.string(),
            )
        return texts

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.normalizing_model)


@dataclass(frozen=True)
class PieceDecoder:
    """Decodes piece ids to bytes.

    The first half of ``surfaces`` holds the bytes of each id; the second half holds its bytes at the start of a text.
    """

    surfaces: pa.BinaryArray

    @classmethod
    def of(
        cls,
        texts: list[str],
        piece_types: list[int],
        unknown_surface: bytes,
        add_dummy_prefix: bool,
    ) -> "PieceDecoder":
        def to_surface(text: str, piece_type: int, strip_prefix: str) -> bytes:
            if piece_type == _BYTE:
                return bytes([int(text.strip("<>"), 16)])
            return {_CONTROL: b"", _UNKNOWN: unknown_surface}.get(
                piece_type, text.removeprefix(strip_prefix).encode()
            )

        prefixes = ("", " " if add_dummy_prefix else "")
        return cls(
            pa.array(
                [
                    to_surface(*entry, prefix)
                    for prefix in prefixes
                    for entry in zip(texts, piece_types, strict=True)
                ]
            )
        )

    @property
    def size(self) -> int:
        return len(self.surfaces) // 2

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each segment of ``ids``, delimited by ``offsets``, to bytes. All ids must be valid."""
        has_surface = pc.binary_length(self.surfaces).to_numpy().astype(bool).take(ids)
        if not has_surface.all():
            offsets = lengths_to_offsets(has_surface)[offsets]
        ids = ids[has_surface]
        ids[offsets[:-1][np.diff(offsets) > 0]] += self.size
        content, byte_offsets = to_utf8_buffer(self.surfaces.take(ids))
        return from_utf8_buffer(content, byte_offsets[offsets]).view(pa.binary())


def _with_merge_ranks(pieces: list[Piece]) -> list[Piece]:
    """Run BPE on each piece's characters and record the rank of the merge that removes each boundary.

    Pieces that the merges do not reproduce are unreachable and are dropped.
    """
    rank_by_score = {
        score: rank
        for rank, score in enumerate(
            sorted({piece.score for piece in pieces}, reverse=True)
        )
    }
    rank_by_text = {piece.text: rank_by_score[piece.score] for piece in pieces}
    ranked_pieces = []
    for piece in pieces:
        text = piece.text
        boundaries = list(range(len(text) + 1))
        boundary_ranks = [NO_MERGE_RANK] * (len(text) + 1)
        last_rank = 0
        while len(boundaries) > 2:
            pairs = enumerate(zip(boundaries, boundaries[2:], strict=False), start=1)
            rank, merge_index = min(
                (rank_by_text.get(text[start:end], NO_MERGE_RANK), i)
                for i, (start, end) in pairs
            )
            if rank == NO_MERGE_RANK:
                break
            if rank < last_rank:
                raise ValueError(
                    f"The piece {text!r} ranks before one of its own parts."
                )
            boundary_ranks[boundaries.pop(merge_index)] = last_rank = rank
        else:
            ranked_pieces.append(
                Piece(text, piece.id, 0.0, rank_by_text[text], tuple(boundary_ranks))
            )
    return ranked_pieces


def _build_byte_pair_mask(pieces: list[Piece]) -> np.ndarray:
    """Return a mask of the byte pairs that can occur within a piece or a UTF-8 character."""
    mask = np.zeros((256, 256), bool)
    mask[:, 0x80:0xC0] = True
    content = np.frombuffer(
        b"\xff".join(piece.text.encode() for piece in pieces), np.uint8
    )
    mask[content[:-1], content[1:]] = True
    return mask.ravel()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
