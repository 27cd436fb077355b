"""Data quality checks for timetable records that would cause the export to drop, misroute or duplicate rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import (
    SWD_MARKER,
    has_swd_marker,
    is_certificate_stage,
    split_subject_code,
    subject_suffix,
)
from rollbook.keys import TERM
from rollbook.operators.joins import flag_matches, semi_join, splittable_join
from rollbook.operators.shards import split_into_shards, shard_key
from rollbook.plans.assignments import assignments
from rollbook.plans.lessons import explode_lessons
from rollbook.plans.upload_files import ENROLMENT_FILE_ROUTES, route_to_file
from rollbook.storage.scratch import materialize
from rollbook.timetable import Timetable, per_school_year, union_results

_CLASS_LISTING_COLUMNS = ("class_pos", *TERM, "class_code", "bos_class_code")

# Outcomes of a lesson in the enrolment export, ordered from earliest rejection to successful export.
LESSON_OUTCOMES = (
    "unknown_class",
    "unscheduled",
    "no_teacher",
    "not_accredited",
    "swd",
    "not_filed",
    "filed",
)


def find_malformed_codes(class_names: DataFrame) -> DataFrame:
    """Return classes whose ``bos_class_code`` does not parse into valid parts, with the first failed check."""
    code = F.col("bos_class_code")
    problem = (
        F.when(F.length("credits") < 2, "too_short")
        .when(~is_certificate_stage(F.col("stage")), "bad_stage")
        .when(F.col("sace_code").rlike("[^A-Z]"), "bad_subject")
        .when(F.col("credits").rlike("[^0-9]"), "bad_credits")
        .when(~F.col("suffix").isin("", SWD_MARKER), "bad_suffix")
    )
    return (
        class_names.select(*_CLASS_LISTING_COLUMNS)
        .where(code.isNotNull())
        .withColumns({**split_subject_code(code), "suffix": subject_suffix(code)})
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
    )


def find_marker_mismatches(class_names: DataFrame) -> DataFrame:
    """Return classes whose disability unit (SWD) marker is in only one of their two codes or has the wrong case.

    ``bos_class_code`` determines the output files and ``class_code`` the results date, so both need the marker.
    """
    code = F.col("bos_class_code")
    in_packed_code = has_swd_marker(code)
    in_class_code = F.coalesce(has_swd_marker(F.col("class_code")), F.lit(False))
    problem = (
        F.when(~in_packed_code & code.rlike(f"(?i){SWD_MARKER}"), "wrong_case")
        .when(in_class_code & ~in_packed_code, "class_code_only")
        .when(in_packed_code & ~in_class_code, "packed_code_only")
    )
    findings = class_names.where(code.isNotNull()).select(
        *_CLASS_LISTING_COLUMNS, problem.alias("problem")
    )
    return findings.where(F.col("problem").isNotNull())


def find_dangling_references(timetable: Timetable) -> DataFrame:
    """Return referenced class codes, class ids and teacher ids that have no matching record in the same term."""
    foreign_keys = (
        (
            "lesson_class",
            explode_lessons(timetable.students),
            "class_code",
            timetable.class_names,
        ),
        ("slot_class", timetable.slots, "class_name_id", timetable.class_names),
        ("slot_teacher", timetable.slots, "teacher_id", timetable.teachers),
    )
    return reduce(
        DataFrame.unionByName,
        (_find_unmatched_references(*foreign_key) for foreign_key in foreign_keys),
    )


def find_duplicate_keys(timetable: Timetable) -> DataFrame:
    """Return all records with a duplicate id or code within a term, flagging duplicates whose contents conflict."""
    batches = split_into_shards(
        timetable.teachers, timetable.class_names, timetable.students
    )
    duplicates = materialize(
        union_results(
            _find_all_duplicates(*tables, shard_key(TERM, shards))
            for shards, tables in batches
        ),
        "repeats",
    )
    group_key = ["key_name", *TERM, "key_value"]
    duplicate_stats = duplicates.groupBy(*group_key).agg(
        F.count("*").alias("record_count"),
        (F.min("content") != F.max("content")).alias("conflicting"),
    )
    return splittable_join(duplicates, duplicate_stats, group_key).select(
        "key_name", "record_pos", *TERM, "key_value", "record_count", "conflicting"
    )


@per_school_year
def lesson_fates(timetable: Timetable) -> DataFrame:
    """Count each term's lesson entries by export outcome. Every entry is counted exactly once.

    If several classes match a lesson's code, the outcome that comes last in ``LESSON_OUTCOMES`` is used.
    """
    term = timetable.term
    class_id_key = [*term, "class_name_id"]
    class_code_key = [*term, "class_code"]
    scheduled_classes = (
        flag_matches(
            assignments(timetable.slots, term),
            timetable.teachers,
            [*term, "teacher_id"],
            "listed",
        )
        .groupBy(*class_id_key)
        .agg(F.bool_or("listed").alias("staffed"))
    )
    code = F.col("bos_class_code")
    outcome_index = LESSON_OUTCOMES.index
    file_name = route_to_file(
        ENROLMENT_FILE_ROUTES, split_subject_code(code)["stage"], F.col("semester")
    )
    progress = (
        F.when(F.col("staffed").isNull(), outcome_index("unscheduled"))
        .when(~F.col("staffed"), outcome_index("no_teacher"))
        .when(code.isNull(), outcome_index("not_accredited"))
        .when(has_swd_marker(code), outcome_index("swd"))
        .when(file_name.isNull(), outcome_index("not_filed"))
        .otherwise(outcome_index("filed"))
    )
    max_progress = (
        splittable_join(timetable.class_names, scheduled_classes, class_id_key, "left")
        .groupBy(*class_code_key)
        .agg(F.max(progress).alias("progress"))
    )
    lesson_counts = explode_lessons(timetable.students).groupBy(*class_code_key).count()
    outcome = F.lit(list(LESSON_OUTCOMES))[
        F.coalesce("progress", F.lit(outcome_index("unknown_class")))
    ]
    return (
        splittable_join(lesson_counts, max_progress, class_code_key, "left")
        .groupBy(*term, outcome.alias("outcome"))
        .agg(F.sum("count").alias("lesson_count"))
    )


def _find_unmatched_references(
    link_name: str, references: DataFrame, column: str, targets: DataFrame
) -> DataFrame:
    join_key = [*TERM, column]
    counts = references.groupBy(*join_key).agg(F.count("*").alias("reference_count"))
    return counts.join(targets.select(*join_key).distinct(), join_key, "anti").select(
        *TERM,
        F.lit(link_name).alias("link"),
        F.col(column).alias("missing_value"),
        "reference_count",
    )


def _find_all_duplicates(
    teachers: DataFrame,
    class_names: DataFrame,
    students: DataFrame,
    term: Sequence[str],
) -> DataFrame:
    uniqueness_checks = (
        (teachers, "teacher_pos", "teacher_id"),
        (class_names, "class_pos", "class_name_id"),
        (class_names, "class_pos", "class_code"),
        (students, "student_pos", "student_code"),
        (students, "student_pos", "bos_code"),
    )
    return union_results(_find_duplicates(*check, term) for check in uniqueness_checks)


def _find_duplicates(
    records: DataFrame, position_column: str, key_column: str, term: Sequence[str]
) -> DataFrame:
    """Return records with a duplicate key. Duplicates are rare, so filter by key before comparing full records."""
    key = [*term, key_column]
    duplicate_keys = records.groupBy(*key).count().where(F.col("count") > 1)
    return semi_join(records, duplicate_keys, key).select(
        F.lit(key_column).alias("key_name"),
        F.col(position_column).alias("record_pos"),
        *TERM,
        F.col(key_column).alias("key_value"),
        F.to_json(F.struct(*records.drop(position_column, *key).columns)).alias(
            "content"
        ),
    )
