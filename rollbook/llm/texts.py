"""Task-side text utilities: slice batches to a bounded size and split texts into word arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.arrays import lengths_to_offsets, find_run_offsets
from rollbook.llm.columns import columns_except, text_or_empty

# Approximate amount of text a task processes at a time, to bound its memory use. A longer text is never split.
SLICE_BYTES = 1 << 21

TextFunction = Callable[[pa.StringArray], Sequence[np.ndarray | pa.Array]]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``distinct[index[offsets[i]:offsets[i + 1]]]``.

    Expensive operations run once per distinct word, and ``index`` maps the results back to each occurrence.
    """

    distinct: pa.StringArray
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.index]


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace, discarding the whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    if is_nonempty.all():
        return Words.of(tokens, offsets)
    return Words.of(
        tokens.filter(is_nonempty), lengths_to_offsets(is_nonempty)[offsets]
    )


def split_at_word_starts(texts: pa.StringArray, is_word_start: np.ndarray) -> Words:
    """Split texts before each flagged byte of ``to_utf8_buffer(texts)``, preserving all bytes."""
    content, text_offsets = to_utf8_buffer(texts)
    is_boundary = np.append(is_word_start, True)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words.of(
        from_utf8_buffer(content, word_offsets),
        np.searchsorted(word_offsets, text_offsets),
    )


def to_utf8_buffer(
    texts: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their offsets."""
    _, offset_buffer, content = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(content: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets. This is the inverse of ``to_utf8_buffer``."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def to_bytes_objects(strings: pa.StringArray) -> np.ndarray:
    """Convert each string to a ``bytes`` object."""
    return strings.view(pa.binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_objects(strings)),
        np.uint64,
        len(strings),
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield (rows, texts) slices with about ``SLICE_BYTES`` of text. The last column must be ``sanitized_text``."""
    for batch in batches:
        texts = batch.columns[-1].cast(pa.string())
        byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        for start, end in pairwise(find_run_offsets(byte_offsets // SLICE_BYTES)):
            yield batch.slice(start, end - start), texts.slice(start, end - start)


def sanitized_text() -> Column:
    """Return the text column for tasks, with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def add_text_columns(
    docs: DataFrame, added_ddl: str, compute: TextFunction
) -> DataFrame:
    """Add the columns declared in ``added_ddl``, which ``compute`` derives from the text alone, without a shuffle."""
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_columns = columns_except(docs, added_schema.names)
    schema = StructType(
        docs.select(*passthrough_columns).schema.fields + added_schema.fields
    )
    names = schema.names
    added_types = to_arrow_schema(added_schema).types

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(compute(texts), added_types, strict=True)
            ]
            yield pa.record_batch([*rows.columns[:-1], *columns], names)

    aliased_columns = [
        column.alias(f"column_{i}") for i, column in enumerate(passthrough_columns)
    ]
    return docs.select(*aliased_columns, sanitized_text()).mapInArrow(
        append_columns, schema
    )
