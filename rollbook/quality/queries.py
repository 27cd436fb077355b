"""Run the data quality checks against the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.classes import class_rows
from rollbook.quality import records, teachers
from rollbook.sources.tables import read_table, read_timetable


def malformed_subject_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packed subject codes that cannot be parsed into a valid stage, subject and credits."""
    return records.find_malformed_codes(read_table(spark, data_dir, "class_names"))


def swd_marker_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find classes whose two codes have inconsistent disability-unit (SWD) markers."""
    return records.find_marker_mismatches(read_table(spark, data_dir, "class_names"))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lessons and slots that reference no known class or teacher. The export silently drops these."""
    return records.find_dangling_references(read_timetable(spark, data_dir))


def repeated_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records with a duplicate id or code within a timetable, which causes duplicated or dropped rows."""
    return records.find_duplicate_keys(read_timetable(spark, data_dir))


def lesson_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each lesson is exported to an enrolment file and, if not, why."""
    return records.lesson_fates(read_timetable(spark, data_dir))


def teacher_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teacher names that produce no teacher code or contain characters that make the upload fail."""
    return teachers.find_invalid_names(read_table(spark, data_dir, "teachers"))


def teacher_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teacher codes shared by different teachers, who would be merged in the upload."""
    timetable = read_timetable(spark, data_dir)
    return teachers.find_code_collisions(timetable.teachers, class_rows(timetable))


def teacher_detail_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teachers who were added, removed or updated between the two semesters."""
    return teachers.compare_semesters(read_table(spark, data_dir, "teachers"))


def swd_only_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teachers of disability-unit (SWD) classes who are missing from the teacher file."""
    return teachers.left_out_swd_teachers(read_timetable(spark, data_dir))


def lead_teacher_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lead teacher of each class with multiple teachers, to decide which duplicate row to keep."""
    slots = read_table(spark, data_dir, "timetable_slots")
    return teachers.select_lead_teachers(read_table(spark, data_dir, "teachers"), slots)
