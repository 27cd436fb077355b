"""Equi-joins that are either shard-local or eligible for Spark's skew join optimization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rollbook.operators.shards import SHARD_COLUMN


def splittable_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, but ensure adaptive query execution can always split a hot key.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Common patterns violate this, such as joining
    rows to their own per-key aggregate or grouping by the join key afterwards. Adding a hash of the key
    to the join keys gives the join its own partitioning. The hash also sorts faster than a key
    that starts with a school number.

    There is no broadcast hint, because every table grows with the number of schools. Spark still
    broadcasts a side that is below the auto-broadcast threshold.

    Shards have no hot keys and are bounded in size, so a join on ``SHARD_COLUMN`` is a shard-local hash join.
    """
    if SHARD_COLUMN in on:
        return left.join(right.hint("shuffle_hash"), list(on), how)
    return (
        _with_key_hash(left, on)
        .join(_with_key_hash(right, on), ["_key_hash", *on], how)
        .drop("_key_hash")
    )


def non_broadcast_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``splittable_join`` without broadcasting either side, for tables that both grow with school size.

    Unsharded data holds the schools that are too large for one task, and therefore for the driver. Spark would still
    collect their tables to broadcast them, because it relies on estimates and compressed sizes that are far too low.
    """
    return splittable_join(
        left, right if SHARD_COLUMN in on else right.hint("merge"), on, how
    )


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``. Handles skew on either side."""
    # Spark would push a semi or anti join below the sharding step and shuffle both sides for it.
    return splittable_join(
        left,
        right.select(*on).distinct(),
        on,
        "inner" if SHARD_COLUMN in on else "semi",
    )


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, including null keys. Handles skew on either side."""
    if SHARD_COLUMN in on:
        return (
            flag_matches(left, right, on, "_matched")
            .where(~F.col("_matched"))
            .drop("_matched")
        )
    return splittable_join(left, right.select(*on).distinct(), on, "anti")


def flag_matches(
    left: DataFrame, right: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key exists in ``right``. Null keys never match."""
    right_keys = right.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return splittable_join(left, right_keys, on, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Widen integer types so that an int key and a bigint key hash to the same value.
    key_exprs = (
        (
            f"bigint(`{name}`)"
            if isinstance(df.schema[name].dataType, IntegralType)
            else f"string(`{name}`)"
        )
        for name in keys
    )
    return df.withColumn("_key_hash", F.expr(f"xxhash64({', '.join(key_exprs)})"))
