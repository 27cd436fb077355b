"""Column expressions shared by multiple operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total text size in bytes, plus one per row. Operators use this to choose a shard count."""
    return docs_df.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0


def has_duplicate_ids(df: DataFrame, id_column: str) -> bool:
    """Return whether any non-null id occurs more than once.

    Ids are almost always unique, so checking the id column alone avoids shuffling full rows.
    """
    ids_df = df.select(F.col(id_column).cast("long").alias("id")).dropna()
    return not ids_df.groupBy("id").count().where("count > 1").isEmpty()


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns of ``df`` except those in ``names``, matched case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda references it repeatedly."""
    return F.transform(F.array(value), body)[0]


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row belongs to ``fold``, based on the CRC-32 of its ``doc_id``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
