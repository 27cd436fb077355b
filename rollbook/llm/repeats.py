"""Exact substring deduplication using a suffix array (based on Lee et al., "Deduplicating Training Data", 2022).

A suffix is a *repeat* if its first ``min_length`` bytes also occur earlier in the corpus. In a suffix array, suffixes
that share such a prefix are adjacent, and all but the earliest are repeats. A corpus-wide suffix array would not fit
on one machine, so the ``stretches`` module groups consecutive suffixes into keyed segments for bucketing, and tasks
sort the buckets as described in the ``suffixes`` module.

1. Shuffle only the hashes to find segments with a duplicate key. All other suffixes are alone in their buckets.
2. Extract those segments and shuffle them by key. Each task first deduplicates locally and emits only the earliest
   of identical segments, so that heavily duplicated text does not create a hot key.
3. Join the repeats back to their documents as spans.

The texts are shuffled once, by document, and that shuffle is reused by steps 2 and 3.

Texts are processed as UTF-8 bytes, and null is treated as empty. Matches never cross document boundaries. *Earlier*
means a smaller ``doc_id``, or a smaller offset in the same text. Different texts with the same id are ordered by
hash. Rows with the same id and text count as one document, and each row gets its result. Rows with a null id are
left intact and excluded from matching. Very long texts are processed in overlapping chunks. Empty input produces
empty output.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    hash_columns,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    to_list_array,
)
from rollbook.llm.blocks import (
    BLOCK_SCHEMA,
    pool_rows,
    coalesce_tables,
    reduce_shards,
    shard_count,
    stream_shards,
    stack_columns,
    to_blocks,
)
from rollbook.llm.columns import has_duplicate_ids, let, columns_except, text_or_empty
from rollbook.llm.stretch_tables import (
    ANCHOR,
    COUNT,
    KEY,
    RUN_COLUMNS,
    joined,
    find_repeated_runs,
    without_copies,
)
from rollbook.llm.stretches import SegmentSplitter
from rollbook.llm.texts import to_utf8_buffer
from rollbook.storage.scratch import materialize

# ``twin`` disambiguates different texts that share a ``doc_id``.
_DOCUMENT_KEY = ["doc_id", "twin"]
_SPANS_SCHEMA = "doc_id long, twin long, spans array<struct<start long, end long>>"

# A key is hot if it has at least ``_HOT_KEY_THRESHOLD`` distinct segments in a sample of the documents.
_SAMPLE_ONE_IN = 128
_HOT_KEY_THRESHOLD = 4
_MAX_HOT_KEYS = 1 << 20
# Approximate bytes of text that a task segments at a time. Each byte needs about 50 bytes of memory.
_LOT_BYTES = 1 << 18


def find_repeats(
    docs: DataFrame, min_length: int = 100, shard_text_bytes: int = 16 << 20
) -> DataFrame:
    """Add a ``repeats`` column with the sorted, maximal byte spans (``start``, ``end``) covered by repeated substrings.

    Every substring of ``min_length`` bytes is checked against the original input and may overlap its own earlier
    occurrence.
    """
    if min_length < 1:
        raise ValueError("A repeated string has at least one byte.")
    shards = shard_count(docs, shard_text_bytes)
    documents = _prepare_documents(docs)
    docs_with_id = documents.where(F.isnotnull("doc_id"))
    cutter = SegmentSplitter(min_length)
    cutter = replace(cutter, crowded=_find_hot_keys(docs_with_id, cutter))

    postings = _with_full_text_spans(docs_with_id).mapInArrow(
        partial(_emit_keys, cutter, shards), BLOCK_SCHEMA
    )
    candidate_runs = reduce_shards(
        postings, shards, partial(_filter_duplicate_keys, shards)
    )
    candidate_spans = materialize(
        _merge_runs_into_spans(candidate_runs, shards, 0), "suspects"
    )
    num_suffixes = (
        candidate_spans.select(F.inline("spans"))
        .agg(F.sum(F.col("end") - F.col("start")))
        .first()[0]
        or 0
    )
    # A segment takes about eight bytes of task memory per suffix.
    num_buckets = 1 + 8 * num_suffixes // shard_text_bytes

    partitioned_docs = _repartition_for_reuse(documents, shards)
    candidate_docs = _in_order(
        partitioned_docs.join(candidate_spans.hint("shuffle_hash"), _DOCUMENT_KEY).drop(
            "row"
        )
    )
    segments = candidate_docs.mapInArrow(
        partial(_emit_segments, cutter, num_buckets), BLOCK_SCHEMA
    )
    sort_fn = partial(_sort_shard, cutter, shards, 2 * shard_text_bytes)
    repeats = _merge_runs_into_spans(
        stream_shards(segments, num_buckets, sort_fn, text_columns=cutter.words),
        shards,
        min_length - 1,
    )
    docs_with_spans = partitioned_docs.join(
        repeats.hint("shuffle_hash"), _DOCUMENT_KEY, "left"
    )
    return docs_with_spans.select(
        "row.*", F.coalesce("spans", F.array()).alias("repeats")
    )


def bytes_without_repeats() -> Column:
    """Return ``text`` as binary, with exactly the byte spans in ``repeats`` removed."""
    return _concat_unrepeated_segments(lambda part: part).cast("binary")


def drop_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove repeated passages from each ``text``. A character is removed entirely if any of its bytes is.

    All rows are kept and null texts stay null. The removed spans are written to ``repeats``, replacing any existing
    column of that name.
    """

    def trim_partial_characters(part: Column) -> Column:
        # Match leading UTF-8 continuation bytes, or an incomplete multi-byte sequence at the end.
        partial_char_regex = r"\A[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"
        return F.encode(
            F.regexp_replace(F.decode(part, "ISO-8859-1"), partial_char_regex, ""),
            "ISO-8859-1",
        )

    deduped_text = F.when(
        F.size("repeats") > 0, _concat_unrepeated_segments(trim_partial_characters)
    ).otherwise(F.col("text"))
    return find_repeats(docs, min_length).withColumn("text", deduped_text)


def _concat_unrepeated_segments(transform_part: Callable[[Column], Column]) -> Column:
    def concat_parts(content: Column) -> Column:
        starts = F.array_prepend(F.col("repeats.end"), F.lit(0).cast("long"))
        ends = F.array_append(
            F.col("repeats.start"), F.octet_length(content).cast("long")
        )
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: transform_part(
                F.substring(content, start + 1, end - start)
            ),
        )
        return F.array_join(parts.cast("array<string>"), "")

    return let(text_or_empty().cast("binary"), concat_parts)


def _prepare_documents(docs: DataFrame) -> DataFrame:
    """Select the document key, the original row as a struct, and the text as binary ``content``.

    Ids are almost always unique, in which case ``twin`` is a constant 0 that compresses away in a shuffle.
    """
    doc_id = F.col("doc_id").cast("long")
    tiebreaker = F.when(
        doc_id.isNull() | has_duplicate_ids(docs, "doc_id"), F.xxhash64(text_or_empty())
    ).otherwise(0)
    row = F.struct(*columns_except(docs, ["repeats"]))
    return docs.select(
        doc_id.alias("doc_id"), tiebreaker.alias("twin"), row.alias("row")
    ).withColumn("content", _content())


def _content() -> Column:
    return F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")


def _repartition_for_reuse(documents: DataFrame, shards: int) -> DataFrame:
    """Repartition by document key so that both joins reuse a single shuffle of the texts.

    Exchange reuse requires that neither join pushes filters or column pruning below the shuffle. The filter here is
    an optimizer barrier: it is always true, but references every column and is treated as nondeterministic.
    """
    partitioned_docs = documents.drop("content").repartition(shards, *_DOCUMENT_KEY)
    pruning_barrier = F.struct(*partitioned_docs.columns).cast("string") == ""
    return partitioned_docs.where(
        (F.spark_partition_id() >= 0) | pruning_barrier
    ).withColumn("content", _content())


def _with_full_text_spans(documents: DataFrame) -> DataFrame:
    full_span = F.struct(
        F.lit(0).cast("long").alias("start"),
        F.octet_length("content").cast("long").alias("end"),
    )
    return _in_order(
        documents.select(*_DOCUMENT_KEY, "content", F.array(full_span).alias("spans"))
    )


def _in_order(documents: DataFrame) -> DataFrame:
    """Sort within partitions so that task retries are deterministic: a segment's routing depends on earlier rows."""
    return documents.sortWithinPartitions(*_DOCUMENT_KEY)


def _merge_runs_into_spans(
    run_blocks: DataFrame, shards: int, end_padding: int
) -> DataFrame:
    """Build each document's ``spans`` by extending its suffix runs by ``end_padding`` and merging those that touch."""

    def group_by_document(_: int, suffix_runs: np.ndarray) -> Iterator[pa.RecordBatch]:
        doc_ids, tiebreakers, starts, sizes = joined(suffix_runs, end_padding)
        offsets = np.union1d(find_run_offsets(doc_ids), find_run_offsets(tiebreakers))
        spans = to_list_array(
            pa.record_batch({"start": starts, "end": starts + sizes}).to_struct_array(),
            offsets,
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[offsets[:-1]],
                "twin": tiebreakers[offsets[:-1]],
                "spans": spans,
            }
        )

    return reduce_shards(run_blocks, shards, group_by_document, _SPANS_SCHEMA)


def _find_hot_keys(documents: DataFrame, cutter: SegmentSplitter) -> pa.Int64Array:
    """Return the keys with the most distinct segments in a sample. Collects at most 8 MB to the driver."""

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _extract_segments(batches, cutter, with_words=True):
            yield pa.record_batch(
                {"key": table[KEY], "hash": hash_columns(*table[COUNT:]).view(np.int64)}
            )

    sample = _with_full_text_spans(
        documents.where(F.xxhash64(*_DOCUMENT_KEY) % _SAMPLE_ONE_IN == 0)
    )
    key_counts = (
        sample.mapInArrow(hash_segments, "key long, hash long")
        .distinct()
        .groupBy("key")
        .count()
    )
    hot_keys = key_counts.where(F.col("count") >= _HOT_KEY_THRESHOLD).orderBy(
        F.desc("count"), "key"
    )
    return hot_keys.limit(_MAX_HOT_KEYS).toArrow()["key"].combine_chunks()


def _extract_segments(
    batches: Iterable[pa.RecordBatch], cutter: SegmentSplitter, with_words: bool
) -> Iterator[np.ndarray]:
    """Yield segment tables for the suffixes in each row's ``spans``, or only keys and runs if not ``with_words``."""
    for batch in batches:
        content, text_offsets = to_utf8_buffer(batch["content"].cast(pa.binary()))
        row_idx = batch["spans"].value_parent_indices().to_numpy()
        starts, ends = (
            column.to_numpy() for column in batch["spans"].flatten().flatten()
        )
        chunk_counts = -((starts - ends) // _LOT_BYTES)
        row_idx, ends = np.repeat(row_idx, chunk_counts), np.repeat(ends, chunk_counts)
        starts = np.repeat(starts, chunk_counts) + _LOT_BYTES * concat_ranges(
            chunk_counts * 0, chunk_counts
        )
        sizes = (
            np.minimum(
                np.minimum(ends, starts + _LOT_BYTES) + cutter.length - 1,
                np.diff(text_offsets)[row_idx],
            )
            - starts
        )
        chunk_locations = stack_columns(
            *(batch[name].to_numpy()[row_idx] for name in _DOCUMENT_KEY), starts
        )

        group_bounds = find_run_offsets(lengths_to_offsets(sizes)[:-1] // _LOT_BYTES)
        for group in map(slice, group_bounds[:-1], group_bounds[1:]):
            buffer = content[
                concat_ranges(
                    text_offsets[row_idx[group]] + starts[group], sizes[group]
                )
            ]
            offsets = lengths_to_offsets(sizes[group])
            keys, segment_starts, counts, anchors = cutter.cut(buffer, offsets)
            chunk_idx = np.searchsorted(offsets, segment_starts, "right") - 1
            doc_ids, tiebreakers, chunk_starts = chunk_locations[
                :, group.start + chunk_idx
            ]
            payload = (
                (anchors, *cutter.words_of(buffer, segment_starts, counts))
                if with_words
                else ()
            )
            yield stack_columns(
                keys,
                doc_ids,
                tiebreakers,
                chunk_starts + segment_starts - offsets[chunk_idx],
                counts,
                *payload,
            )


def _emit_keys(
    cutter: SegmentSplitter, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit segment keys and runs, with a last column that flags keys duplicated within a coalesced table.

    Only one segment per key has to be sent to that key's shard.
    """
    for table in coalesce_tables(
        _extract_segments(batches, cutter, with_words=False), pool_rows(shards)
    ):
        order = np.argsort(table[KEY], kind="stable")
        offsets = find_run_offsets(table[KEY, order])
        first_per_key = stack_columns(
            *table[:, order[offsets[:-1]]], np.diff(offsets) > 1
        )
        yield _partition_by_key(
            first_per_key,
            joined(table[RUN_COLUMNS, np.delete(order, offsets[:-1])]),
            1,
            shards,
        )


def _filter_duplicate_keys(
    shards: int, _: int, table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    _, key_idx, counts = np.unique(table[KEY], return_inverse=True, return_counts=True)
    yield _partition_by_document(
        table[RUN_COLUMNS, (counts[key_idx] > 1) | (table[-1] > 0)], shards
    )


def _emit_segments(
    cutter: SegmentSplitter, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit locally deduplicated segments. Known repeats are sent without their bytes and with a sentinel anchor."""
    for table in coalesce_tables(
        _extract_segments(batches, cutter, with_words=True),
        pool_rows(shards, cutter.words),
    ):
        yield _partition_by_key(
            *without_copies(table, cutter.length), cutter.length, shards, cutter.words
        )


def _sort_shard(
    cutter: SegmentSplitter,
    shards: int,
    most_bytes: int,
    _: int,
    tables: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Sort a shard's suffixes and emit the repeated runs, partitioned by document.

    The buffer is deduplicated whenever it exceeds ``most_bytes``, so memory does not grow with the duplicate count.
    """

    def iter_repeated_runs() -> Iterator[np.ndarray]:
        buffered, remaining_bytes = [], most_bytes
        for table in tables:
            is_known_repeat = table[ANCHOR] == cutter.length
            buffered.append(table[:, ~is_known_repeat])
            yield table[RUN_COLUMNS, is_known_repeat]
            if (remaining_bytes := remaining_bytes - buffered[-1].nbytes) < 0:
                *buffered, duplicate_runs = without_copies(
                    np.hstack(buffered), cutter.length
                )
                remaining_bytes = max(most_bytes, buffered[0].nbytes)
                yield duplicate_runs
        *buffered, duplicate_runs = without_copies(np.hstack(buffered), cutter.length)
        yield from (duplicate_runs, *find_repeated_runs(buffered[0], cutter.length))

    return (
        _partition_by_document(runs, shards)
        for runs in coalesce_tables(iter_repeated_runs(), pool_rows(shards))
    )


def _partition_by_key(
    table: np.ndarray,
    resolved_runs: np.ndarray,
    sentinel: int,
    shards: int,
    words: int = 0,
) -> pa.RecordBatch:
    """Partition ``table`` into blocks by key, along with ``resolved_runs``, which can go to any shard.

    Resolved runs are flagged with ``sentinel`` in the column that follows the run columns.
    """
    flagged_runs = np.zeros((len(table), resolved_runs.shape[1]), np.int64)
    flagged_runs[RUN_COLUMNS], flagged_runs[RUN_COLUMNS.stop] = resolved_runs, sentinel
    partition_keys = np.append(hash_columns(*resolved_runs), table[KEY].view(np.uint64))
    return to_blocks(
        np.hstack([flagged_runs, table]),
        partition_keys % np.uint64(shards),
        shards,
        words,
    )


def _partition_by_document(suffix_runs: np.ndarray, shards: int) -> pa.RecordBatch:
    sorted_runs = suffix_runs.take(np.argsort(suffix_runs[0]), axis=1)
    return to_blocks(
        sorted_runs, hash_columns(*sorted_runs[:2]) % np.uint64(shards), shards
    )
