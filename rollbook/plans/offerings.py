"""Build offerings (the accredited classes that lessons can match) and assign their class numbers.

Turning a lesson into an enrolment requires its class, that class's timetable slots and their teachers. These
are resolved here once per class, so that the much larger lessons table needs only one join.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import has_swd_marker, stage_number, split_subject_code
from rollbook.keys import SUBJECT, TERM
from rollbook.operators.joins import non_broadcast_join, semi_join
from rollbook.operators.ordered import position_block, materialize_dense_rank
from rollbook.plans.assignments import assignments, get_valid_assignments
from rollbook.plans.lessons import first_position_aggregates, explode_distinct_lessons
from rollbook.timetable import Timetable, per_school_year

# One task numbers a subject's classes that first occur within the same block of about a million students.
_NUMBERING_BLOCK_BITS = 20


class Cohort(Enum):
    """The subset of accredited classes that a job processes. The disability unit (SWD) is uploaded separately."""

    MAINSTREAM = "mainstream"
    SWD = "swd"
    BOTH = "both"

    def includes(self, packed_code: Column) -> Column:
        """Return a predicate for this cohort's classes. Classes with a null packed code are not accredited."""
        if self is Cohort.BOTH:
            return packed_code.isNotNull()
        return (
            has_swd_marker(packed_code)
            if self is Cohort.SWD
            else ~has_swd_marker(packed_code)
        )


@per_school_year
def taught_classes(
    timetable: Timetable, cohort: Cohort = Cohort.MAINSTREAM
) -> DataFrame:
    """Return a cohort's distinct class codes and subjects that have a slot with a listed teacher."""
    term_key = timetable.term
    valid_assignments = get_valid_assignments(
        timetable.teachers, timetable.slots, term_key
    )
    classes = semi_join(
        _get_accredited_classes(timetable, cohort),
        valid_assignments,
        [*term_key, "class_name_id"],
    )
    subjects = classes.withColumns(split_subject_code(F.col("bos_class_code")))
    return subjects.select(*term_key, "class_code", *SUBJECT).distinct()


@per_school_year
def offerings(timetable: Timetable, cohort: Cohort = Cohort.MAINSTREAM) -> DataFrame:
    """Return one row per distinct class code, class id and packed code taught by a listed teacher.

    ``copies`` is the number of enrolment rows per student: one per teacher, plus one for each
    additional staff code that a teacher is listed under.
    """
    term_key = timetable.term
    copies_per_teacher = timetable.teachers.groupBy(*term_key, "teacher_id").agg(
        F.count_distinct(F.struct("staff_code")).alias("copies")
    )
    copies_per_class = (
        non_broadcast_join(
            assignments(timetable.slots, term_key),
            copies_per_teacher,
            [*term_key, "teacher_id"],
        )
        .groupBy(*term_key, "class_name_id")
        .agg(F.sum("copies").alias("copies"))
    )
    classes = (
        _get_accredited_classes(timetable, cohort)
        .groupBy(*term_key, "class_code", "class_name_id", "bos_class_code")
        .agg(F.min("class_pos").alias("class_pos"))
    )
    packed_code = F.col("bos_class_code")
    return (
        non_broadcast_join(classes, copies_per_class, [*term_key, "class_name_id"])
        .withColumns(
            {"swd": has_swd_marker(packed_code), **split_subject_code(packed_code)}
        )
        .select(*term_key, "class_code", "class_pos", "swd", *SUBJECT, "copies")
    )


@per_school_year
def numbered_offerings(
    timetable: Timetable, cohort: Cohort = Cohort.MAINSTREAM
) -> DataFrame:
    """Return the offerings that have at least one student, each with its ``class_number``."""
    return number_classes(
        offerings(timetable, cohort),
        explode_distinct_lessons(timetable.students),
        timetable.term,
    )


def number_classes(
    offerings_df: DataFrame, lessons: DataFrame, term_key: Sequence[str] = TERM
) -> DataFrame:
    """Keep the offerings referenced by ``lessons`` and add their ``class_number``.

    Within each term, cohort and subject, class codes are numbered from 1 in order of first occurrence.
    A class whose stage is not a digit gets number 0. ``lessons`` must have each class code at most once per
    student record.
    """
    first_positions = lessons.groupBy(*term_key, "class_code").agg(
        *first_position_aggregates()
    )
    ranked = materialize_dense_rank(
        non_broadcast_join(offerings_df, first_positions, [*term_key, "class_code"]),
        "rank",
        group=[*term_key, "swd", *SUBJECT],
        order=["student_pos", "lesson_no"],
        block=position_block("student_pos", bits=_NUMBERING_BLOCK_BITS),
    )
    class_number = F.when(
        stage_number(F.col("stage")).isNotNull(), F.col("rank").cast("int")
    ).otherwise(0)
    return ranked.withColumn("class_number", class_number).drop(
        "rank", "student_pos", "lesson_no"
    )


def _get_accredited_classes(timetable: Timetable, cohort: Cohort) -> DataFrame:
    return timetable.class_names.where(cohort.includes(F.col("bos_class_code")))
