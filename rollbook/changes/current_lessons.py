"""The current lessons table, maintained by upserting batches of changes into the start-of-term lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.changes.events import (
    CHANGE_ORDER,
    LESSON_SCHEMA,
    open_change_log,
    change_rejection_reason,
    filter_valid_changes,
    get_latest_changes,
    is_add,
)
from rollbook.changes.lesson_table import LessonTable, explode_lesson_lists
from rollbook.concurrency import run_concurrently
from rollbook.keys import LESSON
from rollbook.operators.joins import flag_matches, semi_join, splittable_join
from rollbook.operators.shards import shard_key
from rollbook.storage.scratch import scratch_scope
from rollbook.timetable import union_results


class CurrentLessons:
    """Current state of every lesson that was ever held or changed, along with its latest change.

    A dropped lesson is kept as a tombstone (``held`` is false), so an older add that arrives late cannot restore it.
    Each batch writes only the lessons it changes, and merging is idempotent.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = f"""{LESSON_SCHEMA}, held boolean, in_opening_list boolean,
            last_change_id bigint, last_changed_at timestamp"""
        default_values = {
            "held": True,
            "in_opening_list": True,
            "last_change_id": None,
            "last_changed_at": None,
        }
        self.spark = spark
        self.table = LessonTable(
            spark, f"{output_dir}/current_lessons", schema, default_values
        )
        self.quarantine = open_change_log(
            spark, f"{output_dir}/uncounted_changes", "problem string"
        )

    def open(self, students: DataFrame) -> None:
        """Initialize the table from the students' lesson lists, unless it is already initialized."""
        self.table.open(students)

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes and quarantine the invalid ones."""
        invalid_changes = changes.withColumn(
            "problem", change_rejection_reason()
        ).where(F.col("problem").isNotNull())
        with scratch_scope(self.spark):
            run_concurrently(
                self.spark,
                lambda: self.quarantine.replace(invalid_changes.distinct()),
                lambda: self.table.changed.replace(
                    self.updates(changes), regroup=False
                ),
            )

    def updates(self, changes: DataFrame) -> DataFrame:
        """Return the rows to upsert for lessons with a newer change in the batch. ``was_held`` is the prior state."""
        changes = filter_valid_changes(changes).select(
            *LESSON, *CHANGE_ORDER, "change_kind"
        )
        splits = self.table.in_shards_with(changes)
        return union_results(
            _get_rows_to_upsert(*dfs, shard_key(LESSON, num_shards))
            for num_shards, dfs in splits
        )

    def read(self) -> DataFrame:
        """Return the currently held lessons, excluding tombstones."""
        return self.table.read().where("held").drop("held")


def _get_rows_to_upsert(
    changes: DataFrame,
    opening_lists: DataFrame,
    stored_rows: DataFrame,
    lesson_key: Sequence[str],
) -> DataFrame:
    opening_lessons = semi_join(
        explode_lesson_lists(opening_lists), changes, lesson_key
    )
    latest_changes = flag_matches(
        get_latest_changes(changes, lesson_key), opening_lessons, lesson_key, "listed"
    )
    is_newer = F.struct(*CHANGE_ORDER) > F.struct("last_changed_at", "last_change_id")
    return (
        splittable_join(latest_changes, stored_rows, lesson_key, "left")
        .where(F.col("last_change_id").isNull() | is_newer)
        .select(
            *LESSON,
            F.coalesce("held", "listed").alias("was_held"),
            is_add().alias("held"),
            F.coalesce("in_opening_list", "listed").alias("in_opening_list"),
            F.col("change_id").alias("last_change_id"),
            F.col("changed_at").alias("last_changed_at"),
        )
    )
