"""Point-in-time enrolment snapshots."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.changes.events import (
    CHANGE_ORDER,
    filter_valid_changes,
    get_latest_changes,
    is_add,
)
from rollbook.keys import SUBJECT, TERM
from rollbook.operators.joins import anti_join, semi_join, splittable_join
from rollbook.operators.shards import compute_key_sizes, ensure_shuffle_reuse
from rollbook.plans.enrolments import enrolments
from rollbook.plans.lessons import explode_lessons
from rollbook.storage.scratch import materialize
from rollbook.timetable import Part, Timetable, union_results


def get_enrolments_as_of(
    timetable: Timetable, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the mainstream enrolments with all changes made before ``as_of`` applied, including late arrivals.

    Class numbers are recomputed, because a change can affect which class appears first.
    """
    prior_changes = (
        filter_valid_changes(changes)
        .where(F.col("changed_at") < as_of)
        .drop("received_at")
    )
    # Materialize the sizes because they are read twice: to compute the total, then to find the skewed schools.
    key_sizes = materialize(
        compute_key_sizes([*timetable.tables(), prior_changes], timetable.year), "sizes"
    )
    return union_results(
        _build_updated_enrolments(*part)
        for part in timetable.parts_with(prior_changes, sizes=key_sizes)
    ).select(
        *TERM,
        "student_code",
        "registration_number",
        *SUBJECT,
        "class_number",
        "school_class_code",
        "results_due",
    )


def apply_changes_to_students(
    students: DataFrame, latest_changes: DataFrame, term_key: Sequence[str] = TERM
) -> DataFrame:
    """Apply the latest change for each lesson to the students' lesson lists.

    A drop removes the class from all of the student's rows. An add of a class that none of those rows contains is
    appended to the student's first row, in change order. Changes for unknown students are ignored.
    """
    student_key = [*term_key, "student_code"]
    lesson_key = [*term_key, "student_code", "class_code"]
    row_key = [*term_key, "student_pos"]
    adds = latest_changes.where(is_add())
    lesson_rows = explode_lessons(students)
    dropped = semi_join(
        lesson_rows, latest_changes.where(~is_add()), lesson_key
    ).groupBy(*row_key)
    dropped = dropped.agg(F.collect_set("class_code").alias("dropped"))

    ordered_codes = F.sort_array(F.collect_list(F.struct(*CHANGE_ORDER, "class_code")))[
        "class_code"
    ]
    added = (
        anti_join(adds, semi_join(lesson_rows, adds, lesson_key), lesson_key)
        .groupBy(*student_key)
        .agg(ordered_codes.alias("added"))
    )
    first_positions = students.groupBy(*student_key).agg(
        F.min("student_pos").alias("student_pos")
    )
    added = splittable_join(first_positions, added, student_key).drop("student_code")

    joined = splittable_join(
        splittable_join(students, dropped, row_key, "left"), added, row_key, "left"
    )
    existing_codes, dropped_codes, added_codes = (
        F.coalesce(name, F.array())
        for name in ("lessons.class_code", "dropped", "added")
    )
    lessons = F.transform(
        F.concat(F.array_except(existing_codes, dropped_codes), added_codes),
        lambda code: F.struct(code.alias("class_code")),
    )
    return joined.withColumn("lessons", lessons).select(*students.columns)


def _build_updated_enrolments(part: Part, changes: DataFrame) -> DataFrame:
    """Apply the changes to one part of the timetable and build its enrolments.

    Several steps read the students, both before and after the changes, so a sharded part reuses one shuffle and an
    unsharded part is materialized.
    """
    # Spark infers this null filter for only some of the joins, which would stop them sharing one scan and shuffle.
    changes = changes.where(F.isnotnull("class_code"))
    latest_changes = get_latest_changes(
        ensure_shuffle_reuse(changes), [*part.term, "student_code", "class_code"]
    )
    if part.shards:
        students = part.placed(
            apply_changes_to_students(
                ensure_shuffle_reuse(part.students), latest_changes, part.term
            )
        )
    else:
        original_students = materialize(part.students, "listed")
        students = materialize(
            apply_changes_to_students(original_students, latest_changes, part.term),
            "students",
        )
    return enrolments(replace(part, students=students))
