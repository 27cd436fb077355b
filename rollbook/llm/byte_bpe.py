"""Encode text to token ids using a ``tokenizers`` JSON file, caching the result for each distinct word."""

import json
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rollbook.llm.arrays import lengths_to_offsets, take_segments
from rollbook.llm.texts import (
    to_bytes_objects,
    split_at_word_starts,
    from_utf8_buffer,
    to_utf8_buffer,
)
from rollbook.llm.word_cache import WordCache

# UTF-8 lead bytes that never start a whitespace character, including the rarer Unicode ones.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer always starts a new token at a space or newline before a visible character, and at a
    comma or period after a letter. Texts can therefore be split at those boundaries and cached per word. Other
    tokenizers encode whole texts. With ``special_tokens_as_text``, special token strings are encoded as plain text.
    """

    def __init__(self, path: str, special_tokens_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_tokens_as_text = special_tokens_as_text
        config = json.loads(self._definition)
        self._by_word = _is_plain_byte_level(config)
        # Whitespace before a special token is tokenized as if it were at the end of the text.
        special_lead_bytes = [
            token["content"].encode()[0] for token in config.get("added_tokens", [])
        ]
        self._begins_visible = _IS_VISIBLE_LEAD_BYTE & ~np.isin(
            np.arange(256), special_lead_bytes
        )
        self._cache = WordCache()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
            return np.concatenate(ids), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )

        buffer, text_offsets = to_utf8_buffer(texts)
        is_word_start = self._spaces_before_visible(buffer, text_offsets)
        punctuation_positions = np.flatnonzero(
            (buffer == ord(",")) | (buffer == ord("."))
        )
        is_word_start[punctuation_positions] = _IS_LETTER[
            buffer[punctuation_positions - 1]
        ]
        words = split_at_word_starts(texts, is_word_start)
        encoded_words = pa.array(
            self._cache.results(to_bytes_objects(words.distinct), self._encode_words),
            pa.binary(),
        )
        packed_ids, byte_offsets = to_utf8_buffer(encoded_words)
        ids, word_offsets = take_segments(
            packed_ids.view(np.uint32), byte_offsets // 4, words.index
        )
        return ids, word_offsets[words.offsets]

    def _encode_words(self, words: list[bytes]) -> np.ndarray:
        """Encode all words in a single tokenizer call, then split the ids by word using token byte lengths.

        The tokenizer's per-string overhead exceeds the cost of encoding a word, so adjacent words are concatenated
        wherever it is guaranteed to split them again.
        """
        buffer, offsets = to_utf8_buffer(pa.array(words, pa.binary()))
        boundaries = offsets[1:-1]
        is_implicit_split = (
            self._spaces_before_visible(buffer, offsets)[boundaries]
            & _IS_VISIBLE_LEAD_BYTE[buffer[boundaries - 1]]
        )
        sequence = from_utf8_buffer(
            buffer, np.r_[0, boundaries[~is_implicit_split], len(buffer)]
        ).to_pylist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [sequence], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_bytes_objects(from_utf8_buffer(ids.view(np.uint8), 4 * id_offsets))

    def _spaces_before_visible(
        self, buffer: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the spaces and newlines followed by a visible character in the same segment."""
        is_visible = np.append(self._begins_visible.take(buffer), False)
        is_visible[offsets] = False
        return ((buffer == ord(" ")) | (buffer == ord("\n"))) & is_visible[1:]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_tokens_as_text
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(_is_within_word(token) for token in config.get("added_tokens", []))
    )


def _is_within_word(token: dict) -> bool:
    is_context_dependent = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        token["content"].isascii()
        and set(token["content"]).isdisjoint(" \n,.")
        and not is_context_dependent
    )
