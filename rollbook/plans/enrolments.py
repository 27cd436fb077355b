"""Build student enrolments in accredited classes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import (
    is_certificate_stage,
    is_registration_number,
    registration_number,
    stage_number,
)
from rollbook.functions.results_due import enrolment_results_due
from rollbook.keys import SUBJECT, TERM
from rollbook.operators.joins import non_broadcast_join, semi_join, splittable_join
from rollbook.plans.layouts import ENROLMENT_LAYOUT
from rollbook.plans.lessons import (
    deduplicate_lessons,
    explode_lessons,
    get_student_class_pairs,
    count_class_rolls,
    count_seats,
)
from rollbook.plans.offerings import (
    Cohort,
    numbered_offerings,
    offerings,
    taught_classes,
)
from rollbook.timetable import Timetable, per_school_year


def join_classes(
    lessons: DataFrame, classes: DataFrame, term_key: Sequence[str] = TERM
) -> DataFrame:
    """Join lessons to classes on term and class code."""
    return splittable_join(lessons, classes, [*term_key, "class_code"])


def enrolment_rows(
    lessons: DataFrame, numbered_df: DataFrame, term_key: Sequence[str] = TERM
) -> DataFrame:
    """Build the upload rows by joining deduplicated ``lessons`` to numbered offerings.

    Each student in a team-taught class gets one identical row per teacher.
    """
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    joined = non_broadcast_join(
        lessons, numbered_df, [*term_key, "class_code"]
    ).withColumn("_copy", copy_index)
    results_due = enrolment_results_due(F.col("class_code"), F.col("semester"))
    return format_enrolments(
        joined.withColumns(
            {"school_class_code": F.col("class_code"), "results_due": results_due}
        )
    )


def format_enrolments(lessons: DataFrame) -> DataFrame:
    """Convert lessons already joined to their classes to the upload layout.

    The sort order is student position, then lesson number, then class position.
    """
    enriched = lessons.withColumns(
        {
            "registration_number": registration_number(F.col("bos_code")),
            "stage": stage_number(F.col("stage")),
            "teaching_school_number": F.col("school_number"),
            "assessment_school_number": F.col("school_number"),
            "ed_id": F.col("student_code"),
        }
    )
    return ENROLMENT_LAYOUT.arrange(
        enriched, order=["student_pos", "lesson_no", "class_pos"]
    )


@per_school_year
def enrolments(timetable: Timetable, cohort: Cohort = Cohort.MAINSTREAM) -> DataFrame:
    """Build the enrolment upload rows for one cohort."""
    timetable = timetable.sharing("students")
    lessons = deduplicate_lessons(timetable.students, timetable.term)
    return enrolment_rows(
        lessons, numbered_offerings(timetable, cohort), timetable.term
    )


def enrolment_row_count() -> Column:
    """Return an aggregate that counts ``enrolment_rows`` without building them, from seat counts joined to offerings."""
    return F.sum(F.col("seat_count") * F.col("copies")).alias("enrolment_rows")


@per_school_year
def enrolment_totals(timetable: Timetable) -> DataFrame:
    """Count the mainstream ``enrolment_rows`` per term, omitting terms with none."""
    seats = join_classes(
        count_seats(timetable.students, timetable.term),
        offerings(timetable),
        timetable.term,
    )
    return seats.groupBy(*timetable.term).agg(enrolment_row_count())


def class_rolls(
    timetable: Timetable, offerings: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return ``student_count`` and ``enrolment_rows`` for each class code and subject that has enrolments.

    ``extra_columns`` are additional columns to keep from ``offerings``. ``stage`` is converted to an integer.
    """
    return (
        join_classes(
            count_class_rolls(timetable.students, timetable.term),
            offerings,
            timetable.term,
        )
        .withColumns(
            {
                "stage": stage_number(F.col("stage")),
                "school_class_code": F.col("class_code"),
            }
        )
        .groupBy(*timetable.term, *SUBJECT, "school_class_code", *extra_columns)
        .agg(F.max("student_count").alias("student_count"), enrolment_row_count())
    )


def get_certificate_classes(
    timetable: Timetable, cohort: Cohort = Cohort.MAINSTREAM
) -> DataFrame:
    """Return the taught Stage 1 and 2 classes, with ``stage`` as an integer."""
    stage = F.col("stage")
    classes = taught_classes(timetable, cohort).where(is_certificate_stage(stage))
    return classes.withColumn("stage", stage_number(stage))


@per_school_year
def certificate_lessons(
    timetable: Timetable, cohort: Cohort = Cohort.MAINSTREAM
) -> DataFrame:
    """Return the lessons that produce a Stage 1 or 2 enrolment, with their subjects. Duplicates are kept.

    This is the input for reports that count distinct students, which need neither class numbers nor a row
    per teacher.
    """
    classes = get_certificate_classes(timetable, cohort)
    return join_classes(explode_lessons(timetable.students), classes, timetable.term)


@per_school_year
def distinct_certificate_lessons(timetable: Timetable) -> DataFrame:
    """Return the distinct (student code, class code) pairs per term for mainstream Stage 1 and 2 classes."""
    lessons = get_student_class_pairs(
        timetable.sharing("students").students, timetable.term
    )
    enrolled = semi_join(
        lessons, get_certificate_classes(timetable), [*timetable.term, "class_code"]
    )
    return enrolled.select(*lessons.columns)


@per_school_year
def subject_takers(
    timetable: Timetable, subject: Sequence[str] = ("stage", "sace_code")
) -> DataFrame:
    """Return one row per school, year, non-null student code and mainstream Stage 1 or 2 ``subject``."""
    lessons = certificate_lessons(timetable).where(F.col("student_code").isNotNull())
    return lessons.select(*timetable.year, "student_code", *subject).distinct()


def get_registered_lessons(timetable: Timetable) -> DataFrame:
    """Return certificate lessons whose ``bos_code`` is a valid registration number, which is stable across schools."""
    return certificate_lessons(timetable).where(
        is_registration_number(F.col("bos_code"))
    )
