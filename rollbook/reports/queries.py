"""Entry points that run each report on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.reports import classes, exams, students, subjects, teachers
from rollbook.sources.tables import read_table, read_timetable
from rollbook.storage.scratch import resolve_output_folder


def class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every numbered class in both cohorts with its class number and student count."""
    return classes.numbered_class_sizes(read_timetable(spark, data_dir))


def approx_class_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 class sizes per subject, as a baseline for detecting outliers."""
    return classes.estimate_class_size_quantiles(read_timetable(spark, data_dir))


def class_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each semester 1 class to its semester 2 successor to detect changed class codes and numbers."""
    return classes.successors(read_timetable(spark, data_dir))


def enrolment_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of each school's enrolments for a manual audit."""
    return classes.draw_audit_sample(read_timetable(spark, data_dir))


def teacher_class_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each teacher's classes per year, including unassigned teachers and slots with an unknown class."""
    return teachers.year_assignments(read_timetable(spark, data_dir))


def teacher_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each teacher's periods, classes, accredited classes and students per semester."""
    return teachers.semester_loads(read_timetable(spark, data_dir))


def student_credit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly and running totals of the certificate credits that each student is enrolled for."""
    return students.compute_credit_totals(read_timetable(spark, data_dir))


def full_year_subject_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full-year subjects taken in only one semester. Stage 2 enrolments that start mid-year are not exported."""
    return students.broken_full_year_subjects(read_timetable(spark, data_dir))


def shared_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students uploaded by multiple schools in the same semester, each listing itself as the contact school."""
    return students.find_multi_school_students(read_timetable(spark, data_dir))


def stage_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subject's Stage 1 students who continue to Stage 2 the next year, at any school."""
    return students.compute_stage_progression(read_timetable(spark, data_dir))


def enrolment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each year's students, classes and enrolments per school, per district and overall."""
    return subjects.compute_enrolment_totals(
        read_timetable(spark, data_dir), read_table(spark, data_dir, "schools")
    )


def top_subjects_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five subjects by student count for each district, year and stage."""
    return subjects.rank_top_subjects(
        read_timetable(spark, data_dir), read_table(spark, data_dir, "schools")
    )


def subject_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each subject's student and school counts year over year."""
    return subjects.compute_subject_trends(read_timetable(spark, data_dir))


def frequent_subject_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Stage 2 subjects that are frequently taken together and so should not be scheduled at the same time."""
    return subjects.find_frequent_subject_sets(read_timetable(spark, data_dir))


def exam_sitting_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule each semester's exams into few sittings, so that no student has two exams at once."""
    return exams.exam_sittings(read_timetable(spark, data_dir))


def approx_students_per_subject(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch per subject and year, and estimate distinct student counts from the sketches."""
    timetable = read_timetable(spark, data_dir)
    sketch_table = subjects.get_sketch_table(
        spark, resolve_output_folder(spark, output_dir)
    )
    years = timetable.students.select("school_year").distinct()
    sketch_table.replace(subjects.student_sketches(timetable), keys=years)
    return subjects.estimate_distinct_students(sketch_table.read())
