"""Validation, ordering and batching of lesson change events.

Changes are applied in event-time order, regardless of arrival order or duplicate delivery.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.keys import LESSON, SCHOOL_YEAR
from rollbook.operators.groups import last_per_key
from rollbook.sources.tables import SCHEMAS
from rollbook.storage.keyed_table import KeyedTable

ADD = "add"
DROP = "drop"
CHANGE_ORDER = ("changed_at", "change_id")

LESSON_SCHEMA = "school_number bigint, school_year int, semester int, student_code string, class_code string"


def is_add() -> Column:
    """Return whether a change is an add."""
    return F.col("change_kind") == ADD


def change_rejection_reason() -> Column:
    """Return the reason a change is invalid, or null if it is valid."""
    kind = F.col("change_kind")
    is_missing_code = F.col("student_code").isNull() | F.col("class_code").isNull()
    return F.when(kind.isNull() | ~kind.isin(ADD, DROP), "bad_kind").when(
        is_missing_code, "missing_code"
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep the adds and drops that have both a student code and a class code."""
    return changes.where(change_rejection_reason().isNull())


def get_latest_changes(
    changes: DataFrame, lesson_key: Sequence[str] = LESSON
) -> DataFrame:
    """Return the latest valid change for each lesson."""
    return last_per_key(
        filter_valid_changes(changes),
        lesson_key,
        CHANGE_ORDER,
        keep=[*CHANGE_ORDER, "change_kind"],
    )


def split_into_arrival_batches(
    changes: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Split changes into up to ``num_batches`` batches of roughly equal size, in arrival order."""
    received_at = F.col("received_at")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        changes.agg(F.percentile_approx(F.unix_micros(received_at), quantiles)).first()[
            0
        ]
        or []
    )
    remaining = changes
    for upper_bound in sorted(set(upper_bounds))[:-1]:
        yield remaining.where(received_at <= F.timestamp_micros(F.lit(upper_bound)))
        remaining = changes.where(received_at > F.timestamp_micros(F.lit(upper_bound)))
    yield remaining


def open_change_log(spark: SparkSession, path: str, *extra_columns: str) -> KeyedTable:
    """Open a keyed table of changes. Writing the same change again does not create a duplicate."""
    schema = ", ".join([SCHEMAS["lesson_changes"], *extra_columns])
    return KeyedTable(spark, path, schema, key=[*SCHOOL_YEAR, "change_id"])
