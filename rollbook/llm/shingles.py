"""Build per-document word shingle profiles for a Jaccard similarity join.

A shingle that occurs in only one document adds to that document's set size but not to any intersection. So one
shuffle, by shingle, computes document frequencies, and a second, by document, collects each document's shared shingles.

Candidates are found by prefix filtering. With all sets sorted in the same order, rarest shingle first, two sets with
similarity ``t`` share a shingle among the first ``n - ceil(t * n) + 1`` of each: their *prefixes*. A shingle's *hub*
is the smallest ``doc_id`` that contains it, and a document's *cells* (its blocking keys) are the hubs of its prefix.
Similar documents always share a cell. Most documents have no cells, and a near-duplicate has only a few.

One of the cells that two similar documents share is the hub of their first common shingle. In that cell, their entire
intersection lies at or after each document's first shingle with that hub. So in every cell, a document can *skip* the
preceding shingles. In the cell of a boilerplate template, this leaves only the template's shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    hash_columns,
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_run_offsets,
    window_hashes,
)
from rollbook.llm.blocks import (
    BLOCK_SCHEMA,
    pool_rows,
    coalesce_tables,
    reduce_shards,
    shard_count,
    stack_columns,
    to_blocks,
)
from rollbook.llm.texts import split_words, sanitized_text, iter_text_slices

_PROFILE_SCHEMA = "doc_id long, n_shingles long, n_shared long, shared binary, cells array<long>, skips array<long>"

# A shingle is *hot* if at least ``_HOT_MIN_SAMPLE_COUNT`` sampled documents contain it. This only affects partitioning.
_SAMPLE_ONE_IN = 128
_HOT_MIN_SAMPLE_COUNT = 8
_MAX_HOT_SHINGLES = 1 << 20
_HOT_FREQUENCY_DIVISOR = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their ``words``-word shingles is at least ``percent`` percent."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and a similarity is from 1 to 100 percent."
            )

    def is_reached(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        return size * (100 - self.percent) // 100 + 1


def build_shingle_profiles(
    docs: DataFrame, similarity: SimilarityConfig, shard_text_bytes: int
) -> DataFrame:
    """Return ``n_shingles``, ``cells``, ``skips`` and the ``shared`` shingles for each document that has words.

    Decode ``shared`` with ``unpack_shingles``; it is null for documents without cells. Every row must have a unique
    ``doc_id``. Shingles are identified by 64-bit hashes.
    """
    texts = docs.select("doc_id", sanitized_text())
    shuffle = _ShingleShuffle(
        similarity,
        shard_count(docs, shard_text_bytes),
        *_find_hot_shingles(texts, similarity)
    )
    shared_shingles = reduce_shards(
        texts.mapInArrow(shuffle.send_postings, BLOCK_SCHEMA),
        shuffle.shards,
        shuffle.send_shared,
    )
    return reduce_shards(
        shared_shingles, shuffle.shards, shuffle.build_profiles, _PROFILE_SCHEMA
    )


def compute_shingle_sets(
    texts: pa.StringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their offsets. A text under ``width`` words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    padding = np.maximum(width - words.counts, 0)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    window_counts = np.where(words.counts > 0, words.counts + padding - width + 1, 0)
    hashes = window_hashes(padded_hashes, width)[
        concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], window_counts)
    ]
    offsets = lengths_to_offsets(window_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.zeros(len(hashes) + 1, bool)
    is_first_occurrence[find_run_offsets(hashes)] = is_first_occurrence[offsets] = True
    return (
        hashes[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def unpack_shingles(
    packed: list[bytes], skips: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``shared`` values into shingle ids and offsets, dropping the first ``skips[i]`` ids of document ``i``."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = (
        np.frombuffer(decompress(blob), np.uint8).reshape(8, -1) for blob in packed
    )
    shingle_sets = [
        planes.T.copy().view(np.int64).cumsum()[skip:]
        for planes, skip in zip(byte_planes, skips, strict=True)
    ]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(ids) for ids in shingle_sets]
    )


def _pack_shingles(ids: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode, byte-shuffle and compress the ids. Equal sets produce identical bytes."""
    deltas = np.diff(ids, prepend=0)
    return compressor.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes())


def _find_hot_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and hubs of the most frequent shingles in a sample. Collects at most 16 MB to the driver."""

    def emit_postings(
        width: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows, slice_texts in iter_text_slices(batches):
            hashes, doc_ids, _ = _build_postings(rows, slice_texts, width)
            yield pa.record_batch({"shingle": hashes, "doc_id": doc_ids})

    sample = texts.where(F.xxhash64("doc_id") % _SAMPLE_ONE_IN == 0)
    hot_shingles = (
        sample.mapInArrow(
            partial(emit_postings, similarity.words), "shingle long, doc_id long"
        )
        .groupBy("shingle")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("hub"))
        .where(F.col("documents") >= _HOT_MIN_SAMPLE_COUNT)
        .orderBy(F.desc("documents"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    return hot_shingles["shingle"].to_numpy(), hot_shingles["hub"].to_numpy()


def _build_postings(
    rows: pa.RecordBatch, texts: pa.StringArray, width: int
) -> np.ndarray:
    """Build a table of (shingle hash, doc id, set size). The size is only populated in each document's first row."""
    hashes, offsets = compute_shingle_sets(texts, width)
    sizes = np.diff(offsets)
    size_column = np.zeros(len(hashes), np.int64)
    size_column[offsets[:-1][sizes > 0]] = sizes[sizes > 0]
    return stack_columns(
        hashes, np.repeat(rows["doc_id"].to_numpy(), sizes), size_column
    )


@dataclass(frozen=True)
class _ShingleShuffle:
    """The map step and two reduce steps of ``build_shingle_profiles``.

    Hot shingles are salted across all shards to avoid skew. Their rows need not be co-located, because every task
    already knows that they are shared and which hub to use.
    """

    similarity: SimilarityConfig
    shards: int
    hot_hashes: np.ndarray
    hot_hubs: np.ndarray

    def send_postings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        postings = (
            _build_postings(*text_slice, self.similarity.words)
            for text_slice in iter_text_slices(batches)
        )
        for table in coalesce_tables(postings, pool_rows(self.shards)):
            hashes, doc_ids, _ = table
            salt = np.where(self._place_among_hot(hashes) >= 0, doc_ids, 0)
            yield to_blocks(table, self._shard_of(hashes + salt), self.shards)

    def send_shared(self, shard: int, table: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Assign each shared shingle a compact id, a hub and a log document frequency, then partition by document."""
        hashes, doc_ids, sizes = table.take(np.argsort(table[0]), axis=1)
        offsets = find_run_offsets(hashes)
        log_doc_freq = np.frexp(np.diff(offsets) - 1)[1]
        hubs = np.minimum.reduceat(doc_ids, offsets[:-1])
        ids = len(self.hot_hashes) + np.cumsum(log_doc_freq > 0) * self.shards + shard

        hot_lookup_idx = self._place_among_hot(hashes[offsets[:-1]])
        hot_idx = np.flatnonzero(hot_lookup_idx >= 0)
        log_doc_freq[hot_idx], hubs[hot_idx], ids[hot_idx] = (
            _HOT_FREQUENCY_DIVISOR,
            self.hot_hubs[hot_lookup_idx[hot_idx]],
            hot_lookup_idx[hot_idx],
        )

        shingle_idx = owners(offsets)
        output_idx = np.flatnonzero((log_doc_freq[shingle_idx] > 0) | (sizes > 0))
        output_idx = output_idx[np.argsort(doc_ids[output_idx])]
        output_table = stack_columns(
            doc_ids[output_idx],
            sizes[output_idx],
            *(column[shingle_idx[output_idx]] for column in (log_doc_freq, hubs, ids))
        )
        yield to_blocks(output_table, self._shard_of(output_table[0]), self.shards)

    def build_profiles(self, _: int, table: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Break frequency ties by descending hub to keep the number of cells per prefix small.
        order = np.lexsort((table[4], ~table[3], table[2], table[0]))
        doc_ids, sizes, log_doc_freq, hubs, ids = table.take(order, axis=1)
        offsets = find_run_offsets(doc_ids)
        is_shared = log_doc_freq > 0
        doc_ids = doc_ids[offsets[:-1]]
        sizes = np.maximum.reduceat(sizes, offsets[:-1])
        hubs = hubs[is_shared]
        ids = ids[is_shared]
        offsets = lengths_to_offsets(is_shared)[offsets]

        shared_counts = np.diff(offsets)
        prefix_counts = np.maximum(
            self.similarity.prefix_length(sizes) - (sizes - shared_counts), 0
        )
        prefix_hubs = hubs[concat_ranges(offsets[:-1], prefix_counts)]
        prefix_offsets = lengths_to_offsets(prefix_counts)
        prefixes = (
            prefix_hubs[start:end] for start, end in pairwise(prefix_offsets.tolist())
        )
        cells, skips = zip(
            *(np.unique(prefix, return_index=True) for prefix in prefixes), strict=True
        )
        compressor = zstandard.ZstdCompressor(level=1)
        shingle_sets = zip(np.split(ids, offsets[1:-1]), prefix_counts > 0, strict=True)
        packed = [
            _pack_shingles(shingle_ids, compressor) if has_cells else None
            for shingle_ids, has_cells in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_shingles": sizes,
                "n_shared": shared_counts,
                "shared": pa.array(packed, pa.binary()),
                "cells": pa.array(cells, pa.list_(pa.int64())),
                "skips": pa.array(skips, pa.list_(pa.int64())),
            }
        )

    def _place_among_hot(self, hashes: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(pa.array(hashes), pa.array(self.hot_hashes))
            .fill_null(-1)
            .to_numpy()
        )

    def _shard_of(self, keys: np.ndarray) -> np.ndarray:
        return hash_columns(keys) % np.uint64(self.shards)
