"""Deduplicate to one row per key.

Uses aggregations instead of window functions, so map-side partial aggregation reduces a hot key to one row
per task before the shuffle. Null keys are treated as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SortOrder = Sequence[str | Column]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key by ``order``, with the key columns and the ``keep`` columns (default: all)."""
    return _one_per_key(F.min_by, df, keys, order, keep)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the last row per key by ``order``, with the key columns and the ``keep`` columns (default: all)."""
    return _one_per_key(F.max_by, df, keys, order, keep)


def _one_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    keep: Sequence[str],
) -> DataFrame:
    values = F.struct(*(keep or [name for name in df.columns if name not in keys]))
    return (
        df.groupBy(*keys)
        .agg(agg_func(values, F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )
