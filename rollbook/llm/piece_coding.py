"""SentencePiece encoding and decoding of a corpus.

Pieces never cross word boundaries, so each distinct word in the corpus is segmented once by ``piece_lattice``.
The resulting lookup table, the *lexicon*, is then used to encode the texts. Words are keyed by a 128-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    find_run_offsets,
    segment_sums,
    take_segments,
    to_list_array,
)
from rollbook.llm.columns import columns_except, unique_column_name, text_or_empty
from rollbook.llm.mapped_arrays import ArrayFolder, create_array_folder, run_writes
from rollbook.llm.piece_lattice import segment_words
from rollbook.llm.pieces import PieceDecoder, PieceVocabulary, WordCutter
from rollbook.llm.texts import (
    add_text_columns,
    to_bytes_objects,
    sanitized_text,
    iter_text_slices,
)
from rollbook.operators.joins import splittable_join
from rollbook.storage.scratch import materialize

# Each word has a few dozen lattice edges, which a task groups in memory.
_WORDS_PER_SHARD = 20_000
_WORDS_PER_BUFFER = 1 << 20
_KEY_DTYPE = np.dtype("S16")


def encode_pieces(
    docs: DataFrame, vocabulary: PieceVocabulary, max_mapped_words: int = 50_000_000
) -> DataFrame:
    """Add ``piece_ids`` for each full text, and a ``round_trip`` flag for whether they decode to exactly that text.

    A lexicon of up to ``max_mapped_words`` words (about 40 bytes each) is memory-mapped on the workers, which avoids
    shuffling the texts. A larger lexicon falls back to a join on the words, with the same result.

    Null or empty texts produce no IDs. Ties are broken as in ``count_tokens``. A text fails the round trip if the
    model normalizes it or if it contains the word boundary marker U+2581. Duplicate rows are each encoded, and empty
    input produces empty output.
    """
    cutter = vocabulary.cutter
    decoder = vocabulary.decoder
    words = (
        docs.select(sanitized_text())
        .mapInArrow(partial(_distinct_words, cutter), "word string")
        .distinct()
    )
    words = materialize(
        words.mapInArrow(_with_keys, "key binary, word string"), "words"
    )
    num_words = words.count()
    num_shards = max(1, math.ceil(num_words / _WORDS_PER_SHARD))
    shard = F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long") % num_shards
    sharded = words.withColumn("shard", shard.cast("int")).repartitionById(
        num_shards, "shard"
    )
    encoded_words = segment_words(sharded, ["key", "shard"], vocabulary)
    if num_words > max_mapped_words:
        return _encode_by_join(docs, encoded_words.drop("shard"), vocabulary)

    folder = create_array_folder(docs.sparkSession, "lexicon")
    _Lexicon(folder, num_shards).store(encoded_words)
    lexicon = _Lexicon(folder.for_reading(docs.sparkSession), num_shards)
    return add_text_columns(
        docs,
        "piece_ids array<int>, round_trip boolean",
        partial(_encode_texts, cutter, lexicon, decoder),
    )


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, column: str = "text"
) -> DataFrame:
    """Decode each row's ``piece_ids`` into ``column``, without a shuffle.

    Control IDs produce no output, and byte IDs that form invalid UTF-8 decode to U+FFFD. The result is null if the
    array is null or contains a null or out-of-vocabulary ID. An empty array decodes to an empty string.
    """
    decoder = vocabulary.decoder

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_list_array(id_lists)
        in_vocabulary = (ids >= 0) & (ids < decoder.size)
        is_decodable = id_lists.is_valid().to_numpy(zero_copy_only=False) & (
            segment_sums(~in_vocabulary, offsets) == 0
        )
        return pc.if_else(
            is_decodable,
            decoder.decode(np.where(in_vocabulary, ids, 0).astype(np.int32), offsets),
            None,
        )

    return df.withColumn(column, F.make_valid_utf8(decode("piece_ids").cast("string")))


@dataclass(frozen=True)
class _Lexicon:
    """Lookup table from word hash to piece IDs, sharded by key prefix.

    Each shard stores its sorted keys, and their piece IDs as a flat array with offsets.
    """

    folder: ArrayFolder
    shards: int

    def store(self, encoded_words: DataFrame) -> None:
        def write_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by("key")
            ids, offsets = from_list_array(table["piece_ids"])
            keys = np.frombuffer(b"".join(table["key"].to_numpy()), np.uint8)
            self.folder.write(
                str(table["shard"][0]),
                keys=keys,
                ids=ids,
                offsets=offsets.astype(np.int32),
            )
            return table.select(["shard"]).slice(0, 1)

        run_writes(
            encoded_words.groupBy("shard").applyInArrow(write_shard, "shard int")
        )

    def lookup(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece IDs of ``words`` and the per-word offsets."""
        keys = np.frombuffer(b"".join(_hash_words(words)), _KEY_DTYPE)
        shard_ids = keys.view(">u4")[::4] % self.shards
        order = np.argsort(shard_ids)
        id_chunks = [np.zeros(0, np.int32)]
        lengths = np.zeros(len(keys), np.int64)
        for start, end in pairwise(find_run_offsets(shard_ids[order]).tolist()):
            arrays = self.folder.read(str(shard_ids[order[start]]))
            lookup_keys = keys[order[start:end]]
            stored_keys = arrays.get(
                "keys", np.zeros(_KEY_DTYPE.itemsize, np.uint8)
            ).view(_KEY_DTYPE)
            positions = stored_keys.searchsorted(lookup_keys)
            if (
                stored_keys.take(positions, mode="clip").tobytes()
                != lookup_keys.tobytes()
            ):
                raise LookupError(
                    "The texts have changed since their words were listed."
                )
            ids, offsets = take_segments(arrays["ids"], arrays["offsets"], positions)
            id_chunks.append(ids)
            lengths[start:end] = np.diff(offsets)
        return take_segments(
            np.concatenate(id_chunks), lengths_to_offsets(lengths), np.argsort(order)
        )


def _hash_words(words: pa.StringArray) -> list[bytes]:
    return list(map(xxhash.xxh3_128_digest, to_bytes_objects(words)))


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.add_column(
            0,
            "key",
            pa.array(_hash_words(batch["word"].cast(pa.string())), pa.binary()),
        )


def _distinct_words(
    cutter: WordCutter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for _, texts in iter_text_slices(batches):
        buffer.append(cutter.words(texts).distinct)
        if sum(map(len, buffer)) >= _WORDS_PER_BUFFER:
            yield pa.record_batch({"word": pa.chunked_array(buffer).unique()})
            buffer = []
    yield pa.record_batch({"word": pa.chunked_array(buffer, pa.string()).unique()})


def _encode_texts(
    cutter: WordCutter, lexicon: _Lexicon, decoder: PieceDecoder, texts: pa.StringArray
) -> list[pa.Array]:
    words = cutter.words(texts)
    ids, word_offsets = take_segments(*lexicon.lookup(words.distinct), words.index)
    offsets = word_offsets[words.offsets]
    return [
        to_list_array(ids, offsets),
        pc.equal(decoder.decode(ids, offsets), texts.view(pa.binary())),
    ]


def _encode_by_join(
    docs: DataFrame, encoded_words: DataFrame, vocabulary: PieceVocabulary
) -> DataFrame:
    """Encode each distinct text once by joining its words to the lexicon.

    Adaptive query execution splits the join partitions that are skewed by frequent words and texts.
    """
    cutter = vocabulary.cutter
    digest_col = unique_column_name(docs, "digest")

    def compute_word_keys(texts: pa.StringArray) -> list[pa.Array]:
        words = cutter.words(texts)
        return [
            to_list_array(
                pa.array(_hash_words(words.distinct), pa.binary()).take(words.index),
                words.offsets,
            )
        ]

    hashed_docs = docs.select(
        *columns_except(docs, ["piece_ids", "round_trip"]),
        F.sha2(text_or_empty(), 256).alias(digest_col),
    )
    texts = add_text_columns(
        hashed_docs.select(digest_col, sanitized_text()).distinct(),
        "keys array<binary>",
        compute_word_keys,
    )
    occurrences = splittable_join(
        texts.select(digest_col, F.posexplode("keys").alias("place", "key")),
        encoded_words,
        ["key"],
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "piece_ids")))
    encoded_texts = occurrences.groupBy(digest_col).agg(
        F.flatten(ordered_words["piece_ids"]).alias("piece_ids")
    )
    encoded = hashed_docs.join(
        materialize(encoded_texts, "spelled"), digest_col, "left"
    ).drop(digest_col)
    encoded = encoded.withColumn("piece_ids", F.coalesce("piece_ids", F.array()))
    decoded = decode_pieces(encoded, vocabulary, "round_trip")
    return decoded.withColumn("round_trip", F.col("round_trip") == sanitized_text())
