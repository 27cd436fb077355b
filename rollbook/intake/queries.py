"""Ingestion jobs that run on the delivered timetable documents in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.changes.events import split_into_arrival_batches
from rollbook.intake import deliveries
from rollbook.intake.field_profile import profile_fields
from rollbook.intake.history import RecordHistory
from rollbook.intake.records import RecordStore, union_records
from rollbook.intake.revisions import (
    diff_enrolments,
    assign_stable_numbers,
    find_renumbered_classes,
)
from rollbook.intake.suspects import DEFAULT_SHARE, find_suspect_saves
from rollbook.sources.tables import read_table
from rollbook.storage.scratch import resolve_output_folder


def timetable_file_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register every delivered file as current, superseded or invalid, and quarantine the invalid files."""
    output_dir = resolve_output_folder(spark, output_dir)
    summaries = deliveries.inspect_files(read_table(spark, data_dir, "timetable_files"))
    deliveries.open_file_quarantine(spark, output_dir).replace(
        summaries.where(summaries["problem"].isNotNull())
    )
    register = deliveries.open_file_register(spark, output_dir)
    register.replace(deliveries.file_register(summaries))
    return register.read()


def timetable_record_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the current documents into stored teacher, class, slot and student tables, in source order."""
    store = RecordStore(spark, resolve_output_folder(spark, output_dir))
    store.load(
        deliveries.ingest_files(read_table(spark, data_dir, "timetable_files")).current
    )
    return union_records(store.read())


def timetable_record_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Build the history of every teacher, class, slot and student record, tracing each change to its save."""
    history = RecordHistory(spark, resolve_output_folder(spark, output_dir))
    for batch in split_into_arrival_batches(
        read_table(spark, data_dir, "timetable_files"), batches
    ):
        history.apply(batch)
    return history.read()


def missing_timetable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each school's missing semester documents; an export requires both semesters of a year."""
    summaries = deliveries.inspect_files(read_table(spark, data_dir, "timetable_files"))
    return deliveries.missing_files(summaries, read_table(spark, data_dir, "schools"))


def file_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the current documents to detect schema drift, such as missing or new fields."""
    return profile_fields(read_table(spark, data_dir, "timetable_files"))


def suspect_saves(
    spark: SparkSession, data_dir: str, share: float = DEFAULT_SHARE
) -> DataFrame:
    """Find current saves that are empty or have lost most of their content, along with a fallback save for each."""
    return find_suspect_saves(
        deliveries.parse_valid_saves(read_table(spark, data_dir, "timetable_files")),
        share,
    )


def enrolment_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the enrolments added or withdrawn by each term's latest save, for incremental uploads."""
    return diff_enrolments(
        deliveries.parse_valid_saves(read_table(spark, data_dir, "timetable_files"))
    )


def class_number_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find classes renumbered between saves, which would make a new upload refer to a different class."""
    return find_renumbered_classes(
        deliveries.parse_valid_saves(read_table(spark, data_dir, "timetable_files"))
    )


def stable_class_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each class a number that is stable across saves, so that every upload refers to the same class."""
    return assign_stable_numbers(
        deliveries.parse_valid_saves(read_table(spark, data_dir, "timetable_files"))
    )
