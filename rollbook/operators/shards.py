"""Co-partition tables by key up front, so that the rest of a plan runs without another shuffle.

Tables are partitioned into *shards* of bounded size, each holding all rows of many keys. Spark then needs no
shuffle for any join, aggregate or window whose keys include ``SHARD_COLUMN``. Key sizes are computed first:
keys too large for a shard run through the same plan unsharded, distributed by its finer-grained keys.

Shards are assigned by partition id rather than by hash, because Spark reuses a hash partitioning for a join only
if it covers every join key. Results never depend on the partitioning: if it is lost, Spark shuffles as usual.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rollbook.keys import SCHOOL_YEAR
from rollbook.storage.scratch import materialize

log = logging.getLogger(__name__)

SHARD_COLUMN = "shard"

# Caps the average shard's in-memory size, so that a task can hold the hash tables for its joins.
SHARD_BYTES_CONF = "spark.rollbook.shardBytes"
DEFAULT_SHARD_BYTES = 256 << 20
BYTES_PER_ROW = 128

# Processing this many rows in one task is faster than launching separate stages for them.
ALWAYS_FITS = 150_000

# Up to this many oversized keys go in an IN filter, which is pushed down to the scans. More are materialized and joined.
MOST_NAMED = 1000


@dataclass(frozen=True)
class Sharding:
    """A partitioning into ``count`` shards by ``key``, excluding rows whose first key column is in ``oversized``."""

    key: tuple[str, ...]
    count: int
    oversized: tuple[int, ...] | DataFrame

    @classmethod
    def measure(cls, sizes: DataFrame, row_bytes: int = BYTES_PER_ROW) -> "Sharding":
        """Choose the shard count and detect oversized keys.

        ``sizes`` has one row per key, with its non-null integer key columns and its ``size`` in rows.
        A key may fill half an average shard, so there are fewer than two oversized keys per shard.
        """
        key = tuple(sizes.drop("size").columns)
        total_rows, max_key_size = (
            size or 0 for size in sizes.agg(F.sum("size"), F.max("size")).first()
        )
        # Limit parallelism: a single school or a small batch does not need a task on every core.
        cores = min(
            sizes.sparkSession.sparkContext.defaultParallelism,
            2 + total_rows // ALWAYS_FITS,
        )
        shard_bytes = int(
            sizes.sparkSession.conf.get(SHARD_BYTES_CONF, str(DEFAULT_SHARD_BYTES))
        )
        count = cores * max(
            math.ceil(total_rows * row_bytes / (cores * shard_bytes)), 1
        )
        limit = size_limit(total_rows, count)
        oversized = ()
        if max_key_size > limit:
            oversized_df = sizes.where(F.col("size") > limit).select(key[0]).distinct()
            collected_keys = tuple(
                sorted(value for (value,) in oversized_df.take(MOST_NAMED + 1))
            )
            oversized = (
                collected_keys
                if len(collected_keys) <= MOST_NAMED
                else materialize(oversized_df, "oversized")
            )
        log.info(
            "%d rows go to %d shards, but for those of a %s with more than %d",
            total_rows,
            count,
            key[0],
            limit,
        )
        return cls(key, count, oversized)

    def split(self, *tables: DataFrame) -> Iterator[tuple[int | None, list[DataFrame]]]:
        """Yield the sharded tables, then the unsharded rows of oversized keys, if there are any.

        Each batch is a ``(shard count, tables)`` pair. The count is None for the oversized batch.
        """
        # Cast to bigint so that int and bigint keys from different tables hash to the same shard.
        shard_id = F.pmod(
            F.hash(*(F.col(name).cast("bigint") for name in self.key)),
            F.lit(self.count),
        )
        regular, oversized = zip(*map(self._set_aside, tables), strict=True)
        yield self.count, [
            df.withColumn(SHARD_COLUMN, shard_id).repartitionById(
                self.count, SHARD_COLUMN
            )
            for df in regular
        ]
        if self.oversized != ():
            yield None, list(oversized)

    def _set_aside(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a table into rows with regular keys and rows with oversized keys."""
        if isinstance(self.oversized, DataFrame):
            # Spark knows the size of a materialized table, and broadcasts it only if it is below the threshold.
            regular, oversized = (
                table.join(self.oversized, self.key[0], how) for how in ("anti", "semi")
            )
            return regular.select(*table.columns), oversized.select(*table.columns)
        is_oversized = F.col(self.key[0]).isin(*self.oversized)
        return table.where(~is_oversized), table.where(is_oversized)


def split_into_shards(
    *tables: DataFrame, row_bytes: int = BYTES_PER_ROW, sizes: DataFrame | None = None
) -> Iterator[tuple[int | None, list[DataFrame]]]:
    """Run ``Sharding.split`` by school and year, shuffling each table once however often a plan reads it.

    The tables are scanned first for their key sizes, unless the caller passes ``sizes`` from ``compute_key_sizes``.
    A larger ``row_bytes`` gives fewer rows per shard.
    """
    sizes = compute_key_sizes(tables, SCHOOL_YEAR) if sizes is None else sizes
    for shards, batch in Sharding.measure(sizes, row_bytes).split(*tables):
        yield shards, [ensure_shuffle_reuse(df) for df in batch]


def shard_key(key: Sequence[str], shards: int | None) -> tuple[str, ...]:
    """Return a batch's join or grouping key: ``key``, prefixed with the shard column if the batch is sharded."""
    return (SHARD_COLUMN, *key) if shards else tuple(key)


def ensure_shuffle_reuse(rows: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that all branches of a plan reuse the scan and shuffle that shard ``rows``.

    Spark reuses a shuffle only if it is identical in each branch, but pushes each branch's filters and projections
    below it. This always-true predicate blocks both predicate pushdown and column pruning, because it is
    non-deterministic and references every column.
    """
    if SHARD_COLUMN not in rows.columns:
        return rows
    return rows.where((F.spark_partition_id() >= 0) | (F.hash(*rows.columns) == 0))


def compute_key_sizes(
    tables: Sequence[DataFrame], key: Sequence[str], measured: Sequence[DataFrame] = ()
) -> DataFrame:
    """Return the total ``size`` of each key across all tables, counting both rows and array elements.

    Precomputed sizes of other tables, passed in ``measured``, are added to the totals.
    """

    def get_row_sizes(table: DataFrame) -> DataFrame:
        array_columns = (
            field.name
            for field in table.schema
            if isinstance(field.dataType, ArrayType)
        )
        return table.select(
            *key,
            sum(
                (F.zeroifnull(F.array_size(name)) for name in array_columns), F.lit(1)
            ).alias("size"),
        )

    return (
        reduce(DataFrame.union, [*map(get_row_sizes, tables), *measured])
        .groupBy(*key)
        .agg(F.sum("size").alias("size"))
    )


def size_limit(total_rows: int, count: int) -> float:
    """Return the maximum number of rows a key can have before it is treated as oversized."""
    return max(total_rows / count / 2, ALWAYS_FITS)
