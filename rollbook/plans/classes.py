"""Build each year's accredited classes with their teachers and class numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import split_subject_code
from rollbook.functions.results_due import class_results_due
from rollbook.keys import SCHOOL_YEAR, TERM
from rollbook.operators.groups import first_per_key
from rollbook.operators.joins import non_broadcast_join
from rollbook.plans.assignments import assignments
from rollbook.plans.layouts import CLASS_LAYOUT
from rollbook.plans.offerings import Cohort, numbered_offerings
from rollbook.plans.teachers import (
    ROSTER_SORT_COLUMNS,
    build_teacher_rows,
    with_teacher_code,
)
from rollbook.timetable import Timetable, per_school_year

CLASS_DETAIL_COLUMNS = ("class_code", "subject_code", "bos_class_code")

# Classes are sorted by semester, then by the teacher's roster position, then by first slot.
CLASS_SORT_COLUMNS = ("semester", "roster_semester", "teacher_pos", "first_slot_pos")


def get_class_details(
    class_names: DataFrame, term_key: Sequence[str] = TERM
) -> DataFrame:
    """Return the details of each class id per term, keeping the first record for duplicate ids."""
    return first_per_key(
        class_names,
        [*term_key, "class_name_id"],
        ["class_pos"],
        keep=CLASS_DETAIL_COLUMNS,
    )


@per_school_year
def staffed_classes(
    timetable: Timetable, cohort: Cohort = Cohort.MAINSTREAM
) -> DataFrame:
    """Return one row per term, teacher id and class id for a cohort's classes that have a subject code.

    A teacher listed in any semester is valid for the whole year, using the teacher code from their
    first record.
    """
    term_key = timetable.term
    teacher_key = [*timetable.year, "teacher_id"]
    teachers = first_per_key(
        with_teacher_code(timetable.teachers),
        teacher_key,
        ROSTER_SORT_COLUMNS,
        keep=[*ROSTER_SORT_COLUMNS, "teacher_code"],
    ).withColumnRenamed("semester", "roster_semester")
    # Deduplicate before filtering, or a later duplicate could replace a first record that was filtered out.
    classes = get_class_details(timetable.class_names, term_key).where(
        F.col("subject_code").isNotNull() & cohort.includes(F.col("bos_class_code"))
    )
    class_assignments = non_broadcast_join(
        assignments(timetable.slots, term_key), classes, [*term_key, "class_name_id"]
    )
    return non_broadcast_join(class_assignments, teachers, teacher_key)


@per_school_year
def year_classes(timetable: Timetable, cohort: Cohort = Cohort.MAINSTREAM) -> DataFrame:
    """Return the first row per year, teacher code and class code, so a full-year class stays in semester 1."""
    classes = first_per_key(
        staffed_classes(timetable, cohort).withColumnRenamed(
            "class_code", "school_class_code"
        ),
        [*timetable.year, "teacher_code", "school_class_code"],
        CLASS_SORT_COLUMNS,
        keep=[*CLASS_SORT_COLUMNS, "bos_class_code"],
    )
    packed_code = F.col("bos_class_code")
    return classes.withColumns(
        {
            **split_subject_code(packed_code),
            "results_due": class_results_due(packed_code, F.col("semester")),
        }
    )


def get_yearly_class_numbers(
    numbered_df: DataFrame, year_key: Sequence[str] = SCHOOL_YEAR
) -> DataFrame:
    """Return the distinct class numbers per year and class code, each with the position of its first occurrence."""
    sort_columns = ["semester", "class_pos"]
    lookup = first_per_key(
        numbered_df,
        [*year_key, "class_code", "class_number"],
        sort_columns,
        keep=sort_columns,
    )
    return lookup.withColumnsRenamed(
        {"class_code": "school_class_code", "semester": "first_semester"}
    )


@per_school_year
def class_rows(timetable: Timetable) -> DataFrame:
    """Build the mainstream class upload rows, using the same class numbers as the enrolments."""
    timetable = timetable.sharing("teachers", "class_names", "slots")
    return build_numbered_class_rows(timetable, numbered_offerings(timetable))


def build_numbered_class_rows(
    timetable: Timetable, numbered_df: DataFrame
) -> DataFrame:
    """Build the class upload rows from precomputed numbered offerings.

    Class numbers restart each semester but are joined by year. A class gets one row for each number
    its code has had, or one row with a null number if it has no students.
    """
    class_numbers = get_yearly_class_numbers(numbered_df, timetable.year)
    classes = non_broadcast_join(
        year_classes(timetable),
        class_numbers,
        [*timetable.year, "school_class_code"],
        "left",
    )
    return CLASS_LAYOUT.arrange(
        classes, order=[*CLASS_SORT_COLUMNS, "first_semester", "class_pos"]
    )


@per_school_year
def swd_class_rows(timetable: Timetable) -> DataFrame:
    """Build the disability-unit (SWD) class upload rows, which are uploaded without class numbers."""
    classes = year_classes(timetable, Cohort.SWD).withColumn(
        "class_number", F.lit(None).cast("int")
    )
    return CLASS_LAYOUT.arrange(classes, order=CLASS_SORT_COLUMNS)


@per_school_year
def class_teacher_rows(
    timetable: Timetable, cohort: Cohort = Cohort.MAINSTREAM
) -> DataFrame:
    """Build the teacher upload rows from the teacher codes of a cohort's classes. No student data is needed."""
    return build_teacher_rows(
        timetable.teachers, staffed_classes(timetable, cohort), timetable.year
    )
