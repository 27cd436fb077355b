"""Shuffle billions of narrow integer rows by packing them into one compressed block per destination.

Spark spends about 40 bytes and a microsecond on a row of three numbers. To avoid that overhead, rows are held in a
*table*: an int64 matrix of shape (columns, rows). Each task partitions its table by shard and emits each partition
as a single Spark row for Spark to shuffle.

The number of rows a task buffers before partitioning grows with the shard count, up to a limit. Beyond that limit,
blocks would shrink to single rows, so the shuffle runs in two stages, with shards arranged in *groups* of about
sqrt(shards). The first stage partitions by group, and the second routes each group's rows to their shards. This keeps
blocks large without increasing the shard size, up to about 250 million shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import find_run_offsets
from rollbook.llm.columns import total_text_bytes

BLOCK_SCHEMA = "shard int, block binary"
# Per-block overhead is equivalent to about 10 rows in size and 100 rows in processing time.
_BLOCK_ROWS = 128
_MIN_BUFFER_ROWS = 1 << 19
_TYPICAL_COLUMN_COUNT = 4
# Caps each task's buffer at about two million rows.
MAX_DIRECT_SHARDS = 1 << 14

# (shard id, block tables) pairs in shard order. Consume each shard's tables before advancing to the next shard.
ShardTables = Iterator[tuple[int, Iterator[np.ndarray]]]


def shard_count(docs_df: DataFrame, shard_text_bytes: int) -> int:
    """Return the number of shards needed for about ``shard_text_bytes`` of text per shard."""
    return max(1, math.ceil(total_text_bytes(docs_df) / shard_text_bytes))


def stack_columns(*columns: np.ndarray) -> np.ndarray:
    return np.stack(columns, dtype=np.int64, casting="unsafe")


def pool_rows(shards: int, text_columns: int = 0) -> int:
    """Return the number of rows to buffer to amortize per-block overhead for the given shard count."""
    fanout = (
        shards
        if shards <= MAX_DIRECT_SHARDS
        else min(_group_size(shards), MAX_DIRECT_SHARDS)
    )
    return (
        max(_MIN_BUFFER_ROWS, fanout * _BLOCK_ROWS)
        * _TYPICAL_COLUMN_COUNT
        // (_TYPICAL_COLUMN_COUNT + text_columns)
    )


def coalesce_tables(tables: Iterable[np.ndarray], rows: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive tables until they reach ``rows`` rows, to produce fewer, larger blocks."""
    buffer, buffered_rows = [], 0
    for table in tables:
        buffer.append(table)
        if (buffered_rows := buffered_rows + table.shape[1]) >= rows:
            combined = np.hstack(buffer)
            buffer = []
            buffered_rows = 0
            yield combined
    if buffer:
        yield np.hstack(buffer)


def to_blocks(
    table: np.ndarray, shard: np.ndarray, shards: int, text_columns: int = 0
) -> pa.RecordBatch:
    """Pack a table into ``BLOCK_SCHEMA`` rows, given each row's target ``shard`` and the total number of ``shards``.

    The first column is delta-encoded, so it compresses well when the rows are sorted by it. The last
    ``text_columns`` columns hold text bytes and are stored in row-major order.
    """
    if shards <= MAX_DIRECT_SHARDS:
        return _serialize_blocks(table, shard, text_columns)
    group, index_in_group = np.divmod(shard, _group_size(shards))
    return _serialize_blocks(
        stack_columns(table[0], index_in_group, *table[1:]), group, text_columns
    )


def reduce_shards(
    blocks_df: DataFrame,
    shards: int,
    reducer: Callable[[int, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Shuffle blocks by shard and apply ``reducer(shard, table)``, which yields batches matching ``schema``."""
    return stream_shards(
        blocks_df,
        shards,
        lambda shard, tables: reducer(shard, np.hstack(list(tables))),
        schema,
    )


def stream_shards(
    blocks_df: DataFrame,
    shards: int,
    reducer: Callable[[int, Iterator[np.ndarray]], Iterable[pa.RecordBatch]],
    schema: str = BLOCK_SCHEMA,
    text_columns: int = 0,
) -> DataFrame:
    """Like ``reduce_shards``, but pass ``reducer`` an iterator of tables, one per block."""

    def process_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from reducer(key[0].as_py(), _deserialize_blocks(batches))

    return (
        _split_groups(blocks_df, shards, text_columns)
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def reduce_shard_ranges(
    blocks_df: DataFrame,
    shards: int,
    shards_per_range: int,
    reducer: Callable[[ShardTables], Iterable[pa.RecordBatch]],
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Like ``stream_shards``, but call ``reducer`` once per range of ``shards_per_range`` consecutive shards."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            (batch["shard"][start].as_py(), batch[start:end])
            for batch in batches
            for start, end in pairwise(
                find_run_offsets(batch["shard"].to_numpy()).tolist()
            )
        )
        for _, range_slices in groupby(
            slices, lambda item: item[0] // shards_per_range
        ):
            yield from reducer(
                (shard, _deserialize_blocks(map(itemgetter(1), items)))
                for shard, items in groupby(range_slices, itemgetter(0))
            )

    range_id = F.expr(f"int(shard div {shards_per_range})")
    partitioned_df = _split_groups(blocks_df, shards).repartitionById(
        math.ceil(shards / shards_per_range), range_id
    )
    return partitioned_df.sortWithinPartitions("shard").mapInArrow(
        process_partition, schema
    )


def _group_size(shards: int) -> int:
    return math.isqrt(shards - 1) + 1


def _split_groups(
    blocks_df: DataFrame, shards: int, text_columns: int = 0
) -> DataFrame:
    """Reshuffle group-level blocks into shard-level blocks if the shard count requires a two-stage shuffle.

    Each group is salted into as many lanes as it has shards, and each lane streams its rows.
    """
    if shards <= MAX_DIRECT_SHARDS:
        return blocks_df
    group_size = _group_size(shards)
    buffer_rows = pool_rows(shards, text_columns)

    def process_lane(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_tables(_deserialize_blocks(batches), buffer_rows):
            sorted_table = table.take(np.argsort(table[0]), axis=1)
            yield _serialize_blocks(
                np.delete(sorted_table, 1, axis=0),
                key[0].as_py() * group_size + sorted_table[1],
                text_columns,
            )

    # Salt by source partition rather than by block, because a retried task may produce different block boundaries.
    salted_df = blocks_df.withColumn("lane", F.spark_partition_id() % group_size)
    return salted_df.groupBy("shard", "lane").applyInArrow(process_lane, BLOCK_SCHEMA)


def _serialize_blocks(
    table: np.ndarray, shard: np.ndarray, text_columns: int
) -> pa.RecordBatch:
    # A table's destination ids span a narrow range, so the low 16 bits distinguish them and are faster to sort.
    order = np.argsort(shard.astype(np.uint16), kind="stable")
    table, text = np.split(table, [len(table) - text_columns])
    table, text, shard = (
        table.take(order, axis=1),
        text.T.take(order, axis=0),
        shard[order],
    )
    table[0, 1:] -= np.where(shard[1:] == shard[:-1], table[0, :-1], 0)
    # Bytes of the same significance tend to be similar, so compress each byte plane separately.
    byte_widths = [
        (int(column.view(np.uint64).max(initial=1)).bit_length() + 7) // 8
        for column in table
    ]
    byte_planes = [
        plane
        for column, width in zip(table, byte_widths, strict=True)
        for plane in column.view(np.uint8).reshape(-1, 8)[:, :width].T.copy()
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    shard_offsets = find_run_offsets(shard)

    def compress_block(start: int, end: int) -> bytes:
        stream = compressor.compressobj(
            size=(end - start) * (len(byte_planes) + 8 * text_columns)
        )
        chunks = [bytes([len(byte_widths), *byte_widths]), text_columns.to_bytes(2)]
        for plane in byte_planes:
            chunks += stream.compress(plane[start:end]), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        return b"".join(
            [*chunks, stream.compress(text[start:end].tobytes()), stream.flush()]
        )

    blocks = [
        compress_block(start, end) for start, end in pairwise(shard_offsets.tolist())
    ]
    return pa.record_batch(
        {
            "shard": shard[shard_offsets[:-1]].astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Decompress and decode each block into a table."""
    decompress = zstandard.ZstdDecompressor().decompress
    for block in (block for batch in batches for block in batch["block"].to_pylist()):
        byte_widths = np.frombuffer(block, np.uint8, block[0], offset=1)
        column_indices, byte_indices = np.nonzero(np.arange(8) < byte_widths[:, None])
        text_columns = int.from_bytes(
            block[1 + len(byte_widths) : 3 + len(byte_widths)]
        )
        payload = np.frombuffer(decompress(block[3 + len(byte_widths) :]), np.uint8)
        num_rows = len(payload) // (len(column_indices) + 8 * text_columns)
        table = np.zeros((len(byte_widths) + text_columns, num_rows, 8), np.uint8)
        table[column_indices, :, byte_indices] = payload[
            : len(column_indices) * num_rows
        ].reshape(-1, num_rows)
        table = table.view(np.int64)[:, :, 0]
        table[len(byte_widths) :] = (
            payload[len(column_indices) * num_rows :]
            .view(np.int64)
            .reshape(num_rows, -1)
            .T
        )
        np.cumsum(table[0], out=table[0])
        yield table
