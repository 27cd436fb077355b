"""Data quality checks for teachers and the upload codes derived from their names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.keys import SCHOOL_YEAR, TERM
from rollbook.operators.groups import first_per_key
from rollbook.operators.joins import anti_join, semi_join, splittable_join
from rollbook.plans.assignments import get_valid_assignments
from rollbook.plans.classes import staffed_classes, year_classes
from rollbook.plans.offerings import Cohort
from rollbook.plans.teachers import (
    DETAIL_COLUMNS,
    NAME_COLUMNS,
    ROSTER_SORT_COLUMNS,
    build_roster,
    with_teacher_code,
)
from rollbook.sources.tables import in_both_semesters
from rollbook.timetable import Timetable, per_school_year

_TEACHER_CODE_KEY = (*SCHOOL_YEAR, "teacher_code")


def find_invalid_names(teachers: DataFrame) -> DataFrame:
    """Return roster rows with a null upload code, or with anything but ASCII letters in the first name or code."""
    flags = {
        "no_code": F.col("teacher_code").isNull(),
        "special_in_name": _has_special_character("first_name"),
        "special_in_code": _has_special_character("teacher_code"),
    }
    return (
        build_roster(teachers)
        .select(
            *SCHOOL_YEAR,
            "roster_no",
            "teacher_id",
            "first_name",
            "last_name",
            "teacher_code",
        )
        .withColumns(flags)
        .where(F.greatest(*flags))
    )


def find_code_collisions(teachers: DataFrame, classes: DataFrame) -> DataFrame:
    """Return upload codes shared by multiple teacher ids, with the number of class rows that use each code."""
    collisions = (
        with_teacher_code(teachers)
        .where(F.col("teacher_code").isNotNull())
        .groupBy(*_TEACHER_CODE_KEY)
        .agg(
            F.count_distinct("teacher_id").alias("teacher_count"),
            F.count_distinct("first_name", "last_name").alias("name_count"),
        )
        .where(F.col("teacher_count") > 1)
    )
    class_counts = classes.groupBy(*_TEACHER_CODE_KEY).agg(
        F.count("*").alias("class_rows")
    )
    return collisions.join(class_counts, list(_TEACHER_CODE_KEY), "left").fillna(
        0, ["class_rows"]
    )


def compare_semesters(teachers: DataFrame) -> DataFrame:
    """Return teachers who joined, left or changed details between semesters, for years with data for both."""
    teacher_key = [*SCHOOL_YEAR, "teacher_id"]
    teachers_with_id = teachers.where(F.col("teacher_id").isNotNull())

    def get_semester_snapshot(semester: int, side: str) -> DataFrame:
        deduplicated = first_per_key(
            teachers_with_id.where(F.col("semester") == semester),
            teacher_key,
            ["teacher_pos"],
        )
        return with_teacher_code(deduplicated).select(
            *teacher_key,
            F.struct(*DETAIL_COLUMNS).alias(side),
            F.col("teacher_code").alias(f"code_{side}"),
        )

    change_type = (
        F.when(F.col("before").isNull(), "joined")
        .when(F.col("after").isNull(), "left")
        .otherwise("changed")
    )
    changes = (
        get_semester_snapshot(1, "before")
        .join(get_semester_snapshot(2, "after"), teacher_key, "full")
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .select(
            *teacher_key, change_type.alias("difference"), "code_before", "code_after"
        )
    )
    return semi_join(changes, in_both_semesters(teachers, SCHOOL_YEAR), SCHOOL_YEAR)


@per_school_year
def left_out_swd_teachers(timetable: Timetable) -> DataFrame:
    """Return disability unit (SWD) teacher codes that the teacher file omits because they have no mainstream class."""
    key = [*timetable.year, "teacher_code"]
    swd_counts = (
        year_classes(timetable, Cohort.SWD)
        .groupBy(*key)
        .agg(F.count("*").alias("swd_class_rows"))
    )
    swd_only_teachers = anti_join(swd_counts, staffed_classes(timetable), key)
    names = first_per_key(
        with_teacher_code(timetable.teachers),
        key,
        ROSTER_SORT_COLUMNS,
        keep=NAME_COLUMNS,
    )
    return splittable_join(names, swd_only_teachers, key).select(
        *key, *NAME_COLUMNS, "swd_class_rows"
    )


def select_lead_teachers(teachers: DataFrame, slots: DataFrame) -> DataFrame:
    """Select the teacher with the most slots in each class with multiple listed teachers; earliest slot breaks ties."""
    class_id_key = [*TERM, "class_name_id"]
    sort_key = F.struct(-F.col("slot_count"), "first_slot_pos")
    return (
        get_valid_assignments(teachers, slots)
        .groupBy(*class_id_key)
        .agg(
            F.count("*").alias("teacher_count"),
            F.min_by("teacher_id", sort_key).alias("lead_teacher_id"),
            F.max("slot_count").alias("lead_slots"),
            (F.max("slot_count") / F.sum("slot_count")).alias("lead_share"),
        )
        .where(F.col("teacher_count") > 1)
    )


def _has_special_character(column: str) -> Column:
    return F.coalesce(F.col(column).rlike("[^A-Za-z]"), F.lit(False))
