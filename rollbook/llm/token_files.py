"""Read and write a tokenized corpus as Simple-8b files, sorted by ascending ``doc_id``.

A file is a sequence of little-endian 64-bit words:

1. the encoded token ids of all its documents, concatenated;
2. the offset of each block's first word, and the end offset of the last block;
3. the offset of each document's first token id, and the end offset of the last document;
4. each document's ``doc_id``, omitted for leading documents where it is null;
5. a footer with the lengths of those four sections, and ``MAGIC``.

Each task attempt writes to a unique file name. A file is committed only if the ``manifest`` table lists it, and
Spark commits that table with rows from successful attempts only, so executor loss never exposes partial output.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm import simple8b
from rollbook.llm.arrays import lengths_to_offsets, find_run_offsets, to_list_array
from rollbook.llm.byte_bpe import TokenEncoder
from rollbook.llm.columns import text_or_empty
from rollbook.llm.texts import sanitized_text, iter_text_slices
from rollbook.llm.word_cache import broadcast_tokenizer
from rollbook.storage.files import resolve_location
from rollbook.storage.task_files import TaskLocation, generate_unique_name

MAGIC = int.from_bytes(b"S8BTOK01", "little")

_WORD_DTYPE = np.dtype("<i8")
_MANIFEST_SCHEMA = "part int, file string, n_docs long, n_tokens long"
_IDS_PER_READ = 1 << 19


def write_token_files(
    docs: DataFrame, encoder: TokenEncoder, path: str, end_id: int
) -> None:
    """Tokenize each full text, append ``end_id``, and write one file per ``doc_id`` range to a new folder.

    The texts are shuffled once. A null or empty text encodes to just ``end_id``. Rows with a duplicate ``doc_id``
    are all written, ordered by text hash, and null ids sort first. Other columns are ignored. Empty input produces
    an empty manifest. The write fails if the folder already has a manifest.
    """
    spark = docs.sparkSession
    folder = resolve_location(spark, path)
    folder.make_folder()
    sort_keys = (F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write = partial(
        _write_part, folder.for_tasks(), broadcast_tokenizer(spark, encoder), end_id
    )
    sorted_docs.select(sort_keys[0], sanitized_text()).mapInArrow(
        write, _MANIFEST_SCHEMA
    ).write.parquet((folder / "manifest").uri)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode the files into each document's global token offset ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    The checksum is computed over the ids as little-endian unsigned 32-bit integers. If ``with_ids`` is false, the
    ids are still decoded for the checksum but are not returned.
    """
    folder = resolve_location(spark, path)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet((folder / "manifest").uri)
    # The manifest has only one row per write task, so an unpartitioned window is cheap.
    start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    files = manifest.select("file", start.alias("start")).repartition(
        max(1, manifest.count())
    )
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<long>" * with_ids
    )
    return files.mapInArrow(partial(_read_parts, folder.for_tasks(), with_ids), schema)


class TokenFileReader:
    """Random-access reader for an open token file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        n_words = source.size() // _WORD_DTYPE.itemsize
        *section_lengths, magic = (
            self._words(n_words - 5, n_words) if n_words >= 5 else [0]
        )
        if magic != MAGIC or sum(section_lengths) + 5 != n_words:
            raise ValueError("This is not a complete token file.")
        self.block_offsets, self.id_offsets, doc_ids = (
            self._words(start, end)
            for start, end in pairwise(np.cumsum(section_lengths))
        )
        null_doc_ids = pa.nulls(len(self.id_offsets) - 1 - len(doc_ids), pa.int64())
        self.doc_ids = pa.concat_arrays([null_doc_ids, pa.array(doc_ids)])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        start_block, offset = divmod(start, simple8b.BLOCK_VALUES)
        end_block = -(-end // simple8b.BLOCK_VALUES)
        words = self._words(
            self.block_offsets[start_block], self.block_offsets[end_block]
        )
        return simple8b.decode(words.view("<u8"))[offset : offset + end - start]

    def _words(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(
                (end - start) * _WORD_DTYPE.itemsize, start * _WORD_DTYPE.itemsize
            ),
            _WORD_DTYPE,
        )


def _write_part(
    folder: TaskLocation,
    encoder: Broadcast,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{generate_unique_name()}.s8b"
    doc_ids, doc_lengths, block_lengths = [], [], []

    def iter_id_chunks() -> Iterator[np.ndarray]:
        for rows, texts in iter_text_slices(chain([first_batch], batches)):
            ids, offsets = encoder.value.encode(texts)
            doc_ids.append(rows["doc_id"].drop_null().to_numpy().copy())
            doc_lengths.append(np.diff(offsets) + 1)
            yield np.insert(ids, offsets[1:], end_id)

    with (folder / file_name).create() as sink:
        for ids in _align_to_blocks(iter_id_chunks()):
            words, lengths = simple8b.encode(ids)
            sink.write(words.astype("<u8"))
            block_lengths.append(lengths)
        block_offsets, id_offsets = (
            lengths_to_offsets(np.concatenate(x)) for x in (block_lengths, doc_lengths)
        )
        index = [block_offsets, id_offsets, np.concatenate(doc_ids)]
        sink.write(
            np.concatenate(
                [*index, [block_offsets[-1], *map(len, index), MAGIC]],
                dtype=_WORD_DTYPE,
            )
        )
    entry = {
        "file": [file_name],
        "n_docs": [len(id_offsets) - 1],
        "n_tokens": [id_offsets[-1]],
    }
    yield pa.record_batch({"part": pa.array([partition_id], pa.int32()), **entry})


def _align_to_blocks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rechunk token ids so that every chunk except the last ends on a block boundary."""
    remainder = np.zeros(0, np.uint32)
    for ids in chunks:
        ids = np.concatenate([remainder, ids])
        full_blocks, remainder = np.split(
            ids, [len(ids) - len(ids) % simple8b.BLOCK_VALUES]
        )
        yield full_blocks
    yield remainder


def _read_parts(
    folder: TaskLocation, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with folder.filesystem.open_input_file((folder / entry["file"]).path) as source:
            reader = TokenFileReader(source)
            for start_doc, end_doc in pairwise(
                find_run_offsets(reader.id_offsets[:-1] // _IDS_PER_READ)
            ):
                id_offsets = reader.id_offsets[start_doc : end_doc + 1]
                ids, offsets = (
                    reader.ids(id_offsets[0], id_offsets[-1]).astype("<u4"),
                    id_offsets - id_offsets[0],
                )
                columns = {
                    "doc_id": reader.doc_ids[start_doc:end_doc],
                    "start": entry["start"] + id_offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(ids[start:stop])
                        for start, stop in pairwise(offsets.tolist())
                    ],
                }
                if with_ids:
                    columns["ids"] = to_list_array(ids.astype(np.int64), offsets)
                yield pa.record_batch(columns)
