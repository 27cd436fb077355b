"""Rank, lag and running aggregates over groups that may be too large for one task.

A standard window function sorts each group in a single task. Here each group is split into *blocks*,
contiguous ranges of its sort order. Blocks are sorted independently, and only a one-row summary per block
is combined across the group. The caller supplies the block as an expression that is non-decreasing in
the sort order, such as ``position_block`` of a position or a timestamp truncated to the minute.

Group columns must not be null. Groups within a shard are known to be small, so they use a shard-local window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.shards import SHARD_COLUMN
from rollbook.storage.scratch import materialize


def position_block(position: Column | str, bits: int = 16) -> Column:
    """Return the block ID of a source position. Positions are unique, so a block has at most ``2**bits`` records."""
    return F.shiftright(position, bits)


def with_dense_rank(
    rows: DataFrame,
    name: str,
    group: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the 1-based dense rank by ``order`` within each group. Scans ``rows`` twice."""
    if SHARD_COLUMN in group:
        return rows.withColumn(name, _dense_rank(group, order))
    return _add_block_rank_offsets(
        _rank_in_blocks(rows, name, group, order, block), name, group
    )


def materialize_dense_rank(
    rows: DataFrame,
    name: str,
    group: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Like ``with_dense_rank``, but for expensive inputs: scan ``rows`` once and materialize the result.

    If all rows fall in the same block, their ranks are final and the second pass is skipped.
    Sharded input needs no second pass and is not materialized.
    """
    if SHARD_COLUMN in group:
        return rows.withColumn(name, _dense_rank(group, order))
    ranked = materialize(_rank_in_blocks(rows, name, group, order, block), name)
    first_block, last_block = ranked.agg(F.min("_block"), F.max("_block")).first()
    if first_block == last_block:
        return ranked.drop("_block")
    return materialize(_add_block_rank_offsets(ranked, name, group), name)


def with_lag(
    rows: DataFrame,
    name: str,
    value: str,
    group: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the previous row's ``value`` within each group, or null for the first row. ``value`` must be non-null."""
    if SHARD_COLUMN in group:
        return rows.withColumn(
            name, F.lag(value).over(Window.partitionBy(*group).orderBy(*order))
        )
    block_rows = rows.withColumn("_block", block)
    block_window = Window.partitionBy(*group, "_block").orderBy(*order)
    last_values = block_rows.groupBy(*group, "_block").agg(
        F.max_by(value, F.struct(*order)).alias("_summary")
    )
    return (
        _with_preceding_block_summary(
            block_rows.withColumn(name, F.lag(value).over(block_window)),
            last_values,
            group,
            F.last,
        )
        .withColumn(name, F.coalesce(name, "_earlier"))
        .select(*rows.columns, name)
    )


def with_running_totals(
    rows: DataFrame,
    values: Mapping[str, Column],
    group: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add an inclusive running total for each of ``values``, which must be non-null. Scans ``rows`` twice."""
    return _with_running_aggregate(
        F.sum,
        lambda total, offset: total + F.zeroifnull(offset),
        rows,
        values,
        group,
        order,
        block,
    )


def with_running_maxima(
    rows: DataFrame,
    values: Mapping[str, Column],
    group: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add an inclusive running maximum for each of ``values``. Scans ``rows`` twice."""
    return _with_running_aggregate(F.max, F.greatest, rows, values, group, order, block)


def _with_running_aggregate(
    agg_func: Callable[[Column | str], Column],
    merge_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    values: Mapping[str, Column],
    group: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    if SHARD_COLUMN in group:
        running_window = (
            Window.partitionBy(*group)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return rows.withColumns(
            {
                name: agg_func(value).over(running_window)
                for name, value in values.items()
            }
        )
    block_rows = rows.withColumn("_block", block)
    block_key = [*group, "_block"]
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = block_rows.groupBy(*block_key).agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    preceding_aggs = F.struct(
        *(agg_func(name).over(preceding_window).alias(name) for name in values)
    )
    return (
        block_rows.withColumns(
            {
                name: agg_func(value).over(running_window)
                for name, value in values.items()
            }
        )
        .join(
            summaries.select(*block_key, preceding_aggs.alias("_earlier")),
            block_key,
            "left",
        )
        .select(
            *rows.columns,
            *(
                merge_func(F.col(name), F.col("_earlier")[name]).alias(name)
                for name in values
            )
        )
    )


def _rank_in_blocks(
    rows: DataFrame,
    name: str,
    group: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    return rows.withColumn("_block", block).withColumn(
        name, _dense_rank([*group, "_block"], order)
    )


def _dense_rank(group: Sequence[str], order: Sequence[str]) -> Column:
    return F.dense_rank().over(Window.partitionBy(*group).orderBy(*order)).cast("long")


def _add_block_rank_offsets(
    ranked: DataFrame, name: str, group: Sequence[str]
) -> DataFrame:
    """Convert per-block ranks to group-wide ranks by adding the cumulative offset of the preceding blocks."""
    max_ranks = ranked.groupBy(*group, "_block").agg(F.max(name).alias("_summary"))
    return (
        _with_preceding_block_summary(ranked, max_ranks, group, F.sum)
        .withColumn(name, F.col(name) + F.coalesce("_earlier", F.lit(0)))
        .select(*ranked.drop("_block").columns)
    )


def _with_preceding_block_summary(
    rows: DataFrame,
    summaries: DataFrame,
    group: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add ``_earlier``, the aggregate of ``_summary`` over the group's preceding blocks, or null if there are none."""
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggs = summaries.select(
        *group, "_block", agg_func("_summary").over(preceding_window).alias("_earlier")
    )
    return rows.join(
        preceding_aggs.where(F.col("_earlier").isNotNull()), [*group, "_block"], "left"
    )
