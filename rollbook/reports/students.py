"""Reports on student credits and enrolments across semesters, years and schools."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.codes import is_registration_number
from rollbook.functions.results_due import FULL_YEAR_CREDITS, SEMESTER_CREDITS
from rollbook.keys import SEMESTERS, SUBJECT
from rollbook.operators.joins import flag_matches, semi_join, splittable_join
from rollbook.plans.enrolments import (
    get_certificate_classes,
    certificate_lessons,
    join_classes,
    get_registered_lessons,
)
from rollbook.plans.lessons import explode_lessons
from rollbook.plans.offerings import Cohort
from rollbook.sources.tables import in_both_semesters, get_latest_year
from rollbook.storage.scratch import materialize
from rollbook.timetable import Timetable, per_school_year


def compute_credit_totals(timetable: Timetable) -> DataFrame:
    """Return ``yearly_credits`` with a running total per school and student."""
    # Each window partition has only one row per year for a student.
    running_window = Window.partitionBy("school_number", "student_code").orderBy(
        "school_year"
    )
    total_credits = F.col("stage1_credits") + F.col("stage2_credits")
    return yearly_credits(timetable).withColumn(
        "credits_to_date", F.sum(total_credits).over(running_window)
    )


@per_school_year
def yearly_credits(timetable: Timetable) -> DataFrame:
    """Sum each student's credits per year and stage, across both cohorts.

    A full-year subject counts once, and a one-semester subject once for each semester it is taken in.
    """
    student_key = [*timetable.year, "student_code"]
    credits = F.col("credits")
    subjects = (
        certificate_lessons(timetable, Cohort.BOTH)
        .where(
            F.col("student_code").isNotNull()
            & credits.isin(SEMESTER_CREDITS, FULL_YEAR_CREDITS)
        )
        .select(
            *student_key,
            *SUBJECT,
            F.when(credits == SEMESTER_CREDITS, F.col("semester")).alias("semester")
        )
        .distinct()
    )

    def sum_stage_credits(stage: int) -> Column:
        return F.sum(F.when(F.col("stage") == stage, credits.cast("int")).otherwise(0))

    return subjects.groupBy(*student_key).agg(
        sum_stage_credits(1).alias("stage1_credits"),
        sum_stage_credits(2).alias("stage2_credits"),
    )


@per_school_year
def broken_full_year_subjects(timetable: Timetable) -> DataFrame:
    """Return full-year subjects that a student takes in only one semester, for years with data for both."""
    year = timetable.year
    student_key = [*timetable.year, "student_code"]
    lessons = certificate_lessons(timetable).where(
        (F.col("credits") == FULL_YEAR_CREDITS)
        & F.col("semester").isin(*SEMESTERS)
        & F.col("student_code").isNotNull()
    )
    break_kind = F.when(F.max("semester") == 1, "stopped").when(
        F.min("semester") == 2, "joined"
    )
    enrolments = lessons.groupBy(*student_key, "stage", "sace_code").agg(
        break_kind.alias("break_kind")
    )
    complete_years = in_both_semesters(timetable.students, year)
    partial_enrolments = splittable_join(
        enrolments.where(F.col("break_kind").isNotNull()), complete_years, year
    )
    full_year_students = in_both_semesters(timetable.students, student_key)
    return flag_matches(
        partial_enrolments, full_year_students, student_key, "in_both_semesters"
    )


def find_multi_school_students(timetable: Timetable) -> DataFrame:
    """Return registration numbers enrolled at multiple schools in the same semester, with each one's main school."""
    student_key = ["school_year", "semester", "bos_code"]
    subject_key = ["stage", "sace_code"]
    # Few students are listed at multiple schools at once, so filter to them before exploding lessons.
    multi_school_keys = (
        timetable.students.where(is_registration_number(F.col("bos_code")))
        .groupBy(*student_key)
        .agg((F.min("school_number") != F.max("school_number")).alias("at_several"))
        .where("at_several")
    )
    candidates = semi_join(timetable.students, multi_school_keys, student_key)
    lessons = join_classes(
        explode_lessons(candidates), get_certificate_classes(timetable)
    )
    enrolments = materialize(
        lessons.select(*student_key, "school_number", *subject_key).distinct(),
        "subjects",
    )

    school_stats = (
        enrolments.groupBy(*student_key, "school_number")
        .count()
        .groupBy(*student_key)
        .agg(
            F.count("*").alias("school_count"),
            F.min_by("school_number", F.struct(-F.col("count"), "school_number")).alias(
                "main_school_number"
            ),
        )
    )
    subject_stats = (
        enrolments.groupBy(*student_key, *subject_key)
        .count()
        .groupBy(*student_key)
        .agg(
            F.count("*").alias("subject_count"),
            F.count_if(F.col("count") > 1).alias("doubled_subjects"),
        )
    )
    return (
        school_stats.where(F.col("school_count") > 1)
        .join(subject_stats, student_key)
        .select(
            *student_key,
            "school_count",
            "subject_count",
            "doubled_subjects",
            "main_school_number"
        )
        .withColumnRenamed("bos_code", "registration_number")
    )


def compute_stage_progression(timetable: Timetable) -> DataFrame:
    """Count Stage 1 students per year and subject who take Stage 2 the next year, and those who do so elsewhere.

    Stage 2 rows are shifted back one year, so an aggregation combines a student's two stages without a join,
    however many schools use the same registration number. The latest year is excluded as it has no following year.
    """
    stage = F.col("stage")
    progression_key = ["school_year", "sace_code", "bos_code"]
    per_school = (
        get_registered_lessons(timetable)
        .withColumn("school_year", F.col("school_year") - (stage - 1))
        .where(F.col("school_year") != get_latest_year(timetable.students))
        .groupBy(*progression_key, "school_number")
        .agg(
            F.bool_or(stage == 1).alias("began"), F.bool_or(stage == 2).alias("went_on")
        )
    )
    across_schools = per_school.groupBy(*progression_key).agg(
        F.bool_or("began").alias("began"),
        F.bool_or("went_on").alias("went_on"),
        F.bool_or(F.col("began") & F.col("went_on")).alias("stayed"),
    )
    return (
        across_schools.where("began")
        .groupBy("school_year", "sace_code")
        .agg(
            F.count("*").alias("stage1_students"),
            F.count_if("went_on").alias("continued"),
            F.count_if(F.col("went_on") & ~F.col("stayed")).alias(
                "continued_elsewhere"
            ),
        )
        .withColumn("continuation_rate", F.col("continued") / F.col("stage1_students"))
    )
