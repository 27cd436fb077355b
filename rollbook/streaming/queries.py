"""Entry points for the streaming jobs. Each processes the input added to a data directory since its last run."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.tables import read_table, stream_table
from rollbook.storage.scratch import resolve_output_folder
from rollbook.streaming.bundles import BundleStream
from rollbook.streaming.change_validation import ChangeValidation
from rollbook.streaming.class_code_alerts import ClassCodeAlerts
from rollbook.streaming.class_moves import ClassMoves
from rollbook.streaming.class_rolls import ClassRolls
from rollbook.streaming.daily_changes import DailyChanges
from rollbook.streaming.edit_sessions import EditSessions


def stream_export_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep every school's upload files up to date as timetable documents arrive."""
    job = BundleStream(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "timetable_files"))


def stream_class_code_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise alerts for over-long class codes as documents arrive, and close each alert once a newer save fixes it."""
    job = ClassCodeAlerts(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "timetable_files"))


def stream_change_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming lesson changes against the timetable; accept valid changes and quarantine the rest."""
    job = ChangeValidation(spark, resolve_output_folder(spark, output_dir))
    job.open(
        read_table(spark, data_dir, "students"),
        read_table(spark, data_dir, "class_names"),
    )
    return job.catch_up(stream_table(spark, data_dir, "lesson_changes"))


def stream_class_rolls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live head count for every class as students add and drop lessons."""
    job = ClassRolls(spark, resolve_output_folder(spark, output_dir))
    job.open(read_table(spark, data_dir, "students"))
    return job.catch_up(stream_table(spark, data_dir, "lesson_changes"))


def stream_daily_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming lesson changes per school and day, including how many arrived late."""
    job = DailyChanges(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "lesson_changes"))


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each timetable's changes into edit sessions to detect when editing has stopped."""
    job = EditSessions(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "lesson_changes"))


def stream_class_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each dropped lesson to the add that follows it, to distinguish class moves from withdrawals."""
    job = ClassMoves(spark, resolve_output_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "lesson_changes"))
