"""Explode students' lesson arrays into rows. ``(student_pos, lesson_no)`` is a lesson's position in the source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import registration_number
from rollbook.keys import TERM
from rollbook.operators.joins import anti_join, flag_matches, semi_join, splittable_join
from rollbook.operators.shards import SHARD_COLUMN


def explode_lessons(students: DataFrame) -> DataFrame:
    """Return one row per lesson entry, including duplicates and nulls."""
    return _explode_with_lesson_no(students, F.posexplode("lessons.class_code"))


def explode_lessons_outer(students: DataFrame) -> DataFrame:
    """Return one row per lesson entry, plus a row with ``lesson_no`` 0 for each student with no lessons."""
    return _explode_with_lesson_no(
        students, F.posexplode_outer("lessons.class_code")
    ).select(
        "student_pos",
        F.coalesce("lesson_no", F.lit(0)).alias("lesson_no"),
        *TERM,
        "student_code",
        registration_number(F.col("bos_code")).alias("registration_number"),
        "class_code",
    )


def explode_distinct_lessons(students: DataFrame) -> DataFrame:
    """Return one row per distinct, non-null class code in each lesson array, preserving array order."""
    exploded = _explode_with_lesson_no(
        students, F.posexplode(F.array_distinct("lessons.class_code"))
    )
    return exploded.where(F.col("class_code").isNotNull())


def first_position_aggregates() -> tuple[Column, Column]:
    """Return aggregates for the earliest position of a class code in ``explode_distinct_lessons`` output.

    Two numeric columns allow hash aggregation, whereas the minimum of a struct would sort every lesson.
    """
    return F.min("student_pos").alias("student_pos"), F.min_by(
        "lesson_no", "student_pos"
    ).alias("lesson_no")


def deduplicate_lessons(
    students: DataFrame, term_key: Sequence[str] = TERM
) -> DataFrame:
    """Return one row per *seat*, keeping its first occurrence.

    A seat is a distinct combination of student code, registration number and class code in a term. Null student
    codes and registration numbers are grouped like any other value.
    """
    return _deduplicate_across_listings(
        students, term_key, ["student_code", "bos_code", "class_code"]
    ).drop("seat_count")


def count_seats(students: DataFrame, term_key: Sequence[str] = TERM) -> DataFrame:
    """Return the ``seat_count`` per term, student code and class code. Null student codes are kept."""
    return _deduplicate_across_listings(
        students, term_key, ["student_code", "class_code"]
    ).drop("student_pos", "lesson_no")


def get_student_class_pairs(
    students: DataFrame, term_key: Sequence[str] = TERM
) -> DataFrame:
    """Return the distinct, non-null (student code, class code) pairs in each term."""
    return count_seats(
        students.where(F.col("student_code").isNotNull()), term_key
    ).drop("seat_count")


def count_class_rolls(students: DataFrame, term_key: Sequence[str] = TERM) -> DataFrame:
    """Count the seats and distinct non-null student codes per term and class code."""
    return (
        count_seats(students, term_key)
        .groupBy(*term_key, "class_code")
        .agg(
            F.count("student_code").alias("student_count"),
            F.sum("seat_count").alias("seat_count"),
        )
    )


def _deduplicate_across_listings(
    students: DataFrame, term_key: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Return the first ``explode_distinct_lessons`` row per term and ``key``, with the group's ``seat_count``.

    There are several times more lessons than students, and nearly every student has a single record. Those
    students' lessons are already distinct, so they skip the shuffle and aggregation. Duplicate students are
    detected by hash; a collision only sends an extra student through the slower aggregation path.
    """
    student_key = (
        [SHARD_COLUMN, "_student"] if SHARD_COLUMN in term_key else ["_student"]
    )
    hashed = students.withColumn("_student", F.xxhash64(*term_key, "student_code"))
    duplicate_keys = hashed.groupBy(*student_key).count().where(F.col("count") > 1)
    deduplicated = (
        explode_distinct_lessons(semi_join(hashed, duplicate_keys, student_key))
        .groupBy(*term_key, *key)
        .agg(
            *first_position_aggregates(),
            F.count_distinct(F.struct("bos_code")).alias("seat_count"),
        )
    )
    if SHARD_COLUMN not in term_key:
        unique = explode_distinct_lessons(
            anti_join(hashed, duplicate_keys, student_key)
        ).withColumn("seat_count", F.lit(1))
        return unique.select(*deduplicated.columns).unionByName(deduplicated)

    # A union would lose the shard partitioning, so join to the deduplicated lessons to mark the rows to keep.
    position_key = [*term_key, "student_pos", "lesson_no"]
    lessons = explode_distinct_lessons(
        flag_matches(hashed, duplicate_keys, student_key, "is_repeated")
    )
    return (
        splittable_join(
            lessons,
            deduplicated.select(*position_key, "seat_count"),
            position_key,
            "left",
        )
        .where(~F.col("is_repeated") | F.col("seat_count").isNotNull())
        .fillna(1, ["seat_count"])
        .select(*deduplicated.columns)
    )


def _explode_with_lesson_no(students: DataFrame, generator: Column) -> DataFrame:
    passthrough_columns = (name for name in students.columns if name != "lessons")
    exploded = students.select(
        *passthrough_columns, generator.alias("lesson_no", "class_code")
    )
    return exploded.withColumn("lesson_no", F.col("lesson_no") + 1)
