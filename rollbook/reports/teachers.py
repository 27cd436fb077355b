"""Reports on teachers' class assignments and workloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import anti_join, semi_join, splittable_join
from rollbook.operators.unions import union_sizes
from rollbook.plans.assignments import assignments
from rollbook.plans.classes import CLASS_DETAIL_COLUMNS, get_class_details
from rollbook.plans.lessons import explode_lessons
from rollbook.timetable import Timetable, per_school_year


@per_school_year
def year_assignments(timetable: Timetable) -> DataFrame:
    """Return each teacher's classes per year, including unassigned teachers and slots with an unknown class."""
    term = timetable.term
    teacher_key = [*timetable.year, "teacher_id"]
    listed_teachers = _distinct_non_null_keys(timetable.teachers, teacher_key)
    details = get_class_details(timetable.class_names, term)
    class_assignments = splittable_join(
        assignments(timetable.slots, term), details, [*term, "class_name_id"], "left"
    )
    # Use a semi join and an anti join instead of one outer join so that Spark can split skewed teacher keys.
    unassigned_teachers = anti_join(listed_teachers, timetable.slots, teacher_key)
    return (
        semi_join(class_assignments, listed_teachers, teacher_key)
        .unionByName(
            unassigned_teachers.withColumn("slot_count", F.lit(0)),
            allowMissingColumns=True,
        )
        .select(
            *teacher_key,
            "semester",
            "class_name_id",
            *CLASS_DETAIL_COLUMNS,
            "slot_count"
        )
    )


@per_school_year
def semester_loads(timetable: Timetable) -> DataFrame:
    """Count each listed teacher's periods, classes, accredited classes and distinct students per term."""
    term = timetable.term
    teacher_key = [*term, "teacher_id"]
    class_id_key = [*term, "class_name_id"]
    slots = timetable.slots.dropna(subset="teacher_id")
    class_accreditation = timetable.class_names.groupBy(
        *class_id_key, "class_code"
    ).agg(F.bool_or(F.col("bos_class_code").isNotNull()).alias("accredited"))
    classes = splittable_join(
        assignments(slots, term), class_accreditation, class_id_key
    )

    slot_counts = slots.groupBy(*teacher_key).agg(F.count("*").alias("slot_count"))
    class_counts = (
        classes.groupBy(*teacher_key, "class_name_id")
        .agg(F.bool_or("accredited").alias("accredited"))
        .groupBy(*teacher_key)
        .agg(
            F.count("*").alias("class_count"),
            F.count_if("accredited").alias("accredited_class_count"),
        )
    )
    workloads = _distinct_non_null_keys(timetable.teachers, teacher_key)
    for counts in (
        slot_counts,
        class_counts,
        _count_students_per_teacher(classes, timetable.students, term),
    ):
        workloads = splittable_join(workloads, counts, teacher_key, "left")
    return workloads.fillna(
        0, ["slot_count", "class_count", "accredited_class_count", "student_count"]
    )


def _count_students_per_teacher(
    classes: DataFrame, students: DataFrame, term: Sequence[str]
) -> DataFrame:
    class_code = F.col("class_code").alias("set")
    teacher_classes = (
        classes.select(*term, class_code, F.col("teacher_id").alias("owner"))
        .dropna()
        .distinct()
    )
    rolls = (
        explode_lessons(students)
        .select(*term, class_code, F.col("student_code").alias("member"))
        .dropna()
    )
    student_counts = union_sizes(teacher_classes, rolls, term)
    return student_counts.withColumnsRenamed(
        {"owner": "teacher_id", "size": "student_count"}
    )


def _distinct_non_null_keys(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return rows.select(*key_columns).dropna().distinct()
