"""Batch jobs that process the lesson changes in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.changes.census import get_enrolments_as_of
from rollbook.changes.current_lessons import CurrentLessons
from rollbook.changes.events import split_into_arrival_batches
from rollbook.changes.history import LessonHistory
from rollbook.sources.tables import read_table, read_timetable
from rollbook.storage.scratch import resolve_output_folder


def lesson_change_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain the current lessons table by merging batches of adds and drops into the start-of-term lists."""
    lessons = CurrentLessons(spark, resolve_output_folder(spark, output_dir))
    lessons.open(read_table(spark, data_dir, "students"))
    for batch in split_into_arrival_batches(
        read_table(spark, data_dir, "lesson_changes"), batches
    ):
        lessons.merge(batch)
    return lessons.read()


def lesson_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Maintain an SCD Type 2 history of class membership, correcting it for late-arriving changes."""
    history = LessonHistory(spark, resolve_output_folder(spark, output_dir))
    history.open(read_table(spark, data_dir, "students"))
    for batch in split_into_arrival_batches(
        read_table(spark, data_dir, "lesson_changes"), batches
    ):
        history.apply(batch)
    return history.table.read()


def census_enrolments(
    spark: SparkSession, data_dir: str, census: datetime | None = None
) -> DataFrame:
    """Rebuild the enrolments as of the census time (default: now), applying all earlier changes."""
    changes = read_table(spark, data_dir, "lesson_changes")
    return get_enrolments_as_of(
        read_timetable(spark, data_dir), changes, census or datetime.now(UTC)
    )
