"""Export jobs that run on a data directory. Jobs that write a table read it back and return it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from rollbook.exports.tables import open_export_table
from rollbook.operators.joins import semi_join
from rollbook.plans import lessons, upload_files
from rollbook.plans.classes import (
    class_rows,
    class_teacher_rows,
    swd_class_rows,
    get_yearly_class_numbers,
)
from rollbook.plans.enrolments import enrolments
from rollbook.plans.layouts import CLASS_LAYOUT
from rollbook.plans.offerings import Cohort, numbered_offerings
from rollbook.plans.teachers import build_roster
from rollbook.sources.tables import read_table, read_timetable
from rollbook.storage.scratch import materialize, resolve_output_folder
from rollbook.timetable import Timetable, union_results


def enrolment_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mainstream enrolments, with student, class, class number and results due date."""
    timetable = read_timetable(spark, data_dir)
    return _overwrite_school_years(
        enrolments(timetable), "enrolment_export", timetable, output_dir, regroup=False
    )


def class_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the year's mainstream classes, with teacher codes, results dates and class numbers."""
    timetable = read_timetable(spark, data_dir)
    return _overwrite_school_years(
        class_rows(timetable), "class_export", timetable, output_dir
    )


def teacher_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the teachers to upload: those whose code appears on a mainstream class."""
    timetable = read_timetable(spark, data_dir)
    return _overwrite_school_years(
        class_teacher_rows(timetable), "teacher_export", timetable, output_dir
    )


def swd_enrolment_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enrolments in disability-unit classes, which are numbered and uploaded separately."""
    timetable = read_timetable(spark, data_dir)
    return _overwrite_school_years(
        enrolments(timetable, Cohort.SWD), "swd_enrolment_export", timetable, output_dir
    )


def swd_class_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the disability-unit classes, which are uploaded separately and without class numbers."""
    timetable = read_timetable(spark, data_dir)
    return _overwrite_school_years(
        swd_class_rows(timetable), "swd_class_export", timetable, output_dir
    )


def swd_teacher_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the teachers of disability-unit classes, some of whom appear in no other upload."""
    timetable = read_timetable(spark, data_dir)
    return _overwrite_school_years(
        class_teacher_rows(timetable, Cohort.SWD),
        "swd_teacher_export",
        timetable,
        output_dir,
    )


def route_class_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the class rows routed to each file and those left unrouted, without writing anything."""
    return upload_files.count_rows_by_route(
        class_rows(read_timetable(spark, data_dir)), upload_files.CLASS_FILE_ROUTES
    )


def route_enrolment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enrolment rows routed to each file and those left unrouted, without writing anything."""
    return upload_files.count_rows_by_route(
        enrolments(read_timetable(spark, data_dir)), upload_files.ENROLMENT_FILE_ROUTES
    )


def class_number_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each mainstream class code to the class numbers it is uploaded under during a year."""
    return get_yearly_class_numbers(
        numbered_offerings(read_timetable(spark, data_dir))
    ).drop("class_pos")


def teacher_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the semesters' teacher lists into one numbered roster per school and year."""
    return build_roster(read_table(spark, data_dir, "teachers"))


def student_lesson_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each student's lesson list, keeping students who have no lessons."""
    return lessons.explode_lessons_outer(read_table(spark, data_dir, "students"))


def _overwrite_school_years(
    df: DataFrame,
    table_name: str,
    timetable: Timetable,
    output_dir: str | None,
    regroup: bool = True,
) -> DataFrame:
    """Overwrite a table's rows for every school and year in ``timetable``, including those with no rows in ``df``."""
    spark = df.sparkSession
    table = open_export_table(
        spark, resolve_output_folder(spark, output_dir), table_name
    )
    table.replace(df, keys=timetable.school_years(), regroup=regroup)
    return table.read().drop("school_number")
