"""Detect changes between consecutive saves of a timetable.

Each save is treated as a separate timetable keyed by file id, which avoids key skew from schools that save
very frequently.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.codes import stage_number
from rollbook.functions.instants import period_number
from rollbook.intake.deliveries import SAVE_ORDER
from rollbook.keys import SUBJECT, TERM
from rollbook.operators.groups import last_per_key
from rollbook.operators.joins import flag_matches, splittable_join
from rollbook.operators.ordered import with_dense_rank, with_lag
from rollbook.plans.lessons import explode_lessons
from rollbook.plans.offerings import numbered_offerings, taught_classes
from rollbook.sources.documents import extract_records
from rollbook.storage.scratch import materialize

_CLASS_KEY = (*SUBJECT, "school_class_code")


def diff_enrolments(saves: DataFrame) -> DataFrame:
    """Return the mainstream enrolments added or withdrawn between each term's last two ``saves``."""
    last_two_saves = materialize(_get_last_two_saves(saves), "compared")
    timetable = extract_records(
        saves.join(last_two_saves, "file_id", "semi"), term=["file_id"]
    )
    enrolments = splittable_join(
        explode_lessons(timetable.students),
        splittable_join(
            taught_classes(timetable),
            last_two_saves.select("file_id", "new_file_id"),
            ["file_id"],
        ),
        ["file_id", "class_code"],
    ).withColumns(
        {
            "stage": stage_number(F.col("stage")),
            "school_class_code": F.col("class_code"),
        }
    )

    enrolment_key = ["student_code", "school_class_code", *SUBJECT]
    changed_enrolments = (
        enrolments.groupBy("new_file_id", *enrolment_key)
        .agg(F.min("file_id").alias("file_id"), F.max("file_id").alias("other_file_id"))
        .where(F.col("file_id") == F.col("other_file_id"))
        .select("file_id", *enrolment_key)
    )
    change_type = F.when(F.col("file_id") == F.col("new_file_id"), "added").otherwise(
        "withdrawn"
    )
    return splittable_join(changed_enrolments, last_two_saves, ["file_id"]).select(
        *TERM,
        *enrolment_key,
        change_type.alias("difference"),
        "old_file_id",
        "new_file_id",
    )


def find_renumbered_classes(saves: DataFrame) -> DataFrame:
    """Return the classes whose number changed between consecutive saves."""
    save_pairs = with_lag(
        saves.select(*TERM, "saved_at", F.col("file_id").alias("new_file_id")),
        "old_file_id",
        value="new_file_id",
        group=TERM,
        order=["saved_at", "new_file_id"],
        block=period_number(F.col("saved_at"), timedelta(minutes=1)),
    )
    class_numbers = _get_class_numbers_per_save(saves)

    def get_prefixed_numbers(prefix: str) -> DataFrame:
        return class_numbers.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ("file_id", "class_number")}
        )

    new_numbers = splittable_join(
        get_prefixed_numbers("new"), save_pairs, ["new_file_id"]
    )
    return (
        splittable_join(
            new_numbers, get_prefixed_numbers("old"), ["old_file_id", *_CLASS_KEY]
        )
        .where(F.col("old_class_number") != F.col("new_class_number"))
        .select(
            *TERM,
            "old_file_id",
            "new_file_id",
            *_CLASS_KEY,
            "old_class_number",
            "new_class_number",
        )
        .distinct()
    )


def assign_stable_numbers(saves: DataFrame) -> DataFrame:
    """Assign a ``stable_number``, unaffected by later files, to every class numbered in any save of a term.

    Classes are numbered within each subject in order of first arrival, so the term's first file keeps its
    numbering, new classes get the next number, and numbers are never reused. ``current_number`` is the class's
    upload number in the current save, or null if the class is not in that save.
    """
    files = saves.select(*TERM, "file_id", "saved_at", "received_at")
    files = flag_matches(
        files, last_per_key(files, TERM, SAVE_ORDER), ["file_id"], "is_current"
    )
    classes = (
        splittable_join(_get_class_numbers_per_save(saves), files, ["file_id"])
        .groupBy(*TERM, *_CLASS_KEY)
        .agg(
            F.min(F.struct("received_at", "file_id", "class_number")).alias("debut"),
            F.max(F.when(F.col("is_current"), F.col("class_number"))).alias(
                "current_number"
            ),
        )
    )
    minute_bucket = period_number(F.col("debut.received_at"), timedelta(minutes=1))
    return with_dense_rank(
        classes, "rank", group=[*TERM, *SUBJECT], order=["debut"], block=minute_bucket
    ).select(
        *TERM,
        *_CLASS_KEY,
        F.col("debut.file_id").alias("first_file_id"),
        F.col("rank").cast("int").alias("stable_number"),
        "current_number",
    )


def _get_class_numbers_per_save(saves: DataFrame) -> DataFrame:
    """Return the number of each mainstream class in each save, excluding classes with a null stage."""
    numbers = numbered_offerings(extract_records(saves, term=["file_id"])).withColumns(
        {
            "stage": stage_number(F.col("stage")),
            "school_class_code": F.col("class_code"),
        }
    )
    return materialize(
        numbers.dropna(subset="stage").select("file_id", *_CLASS_KEY, "class_number"),
        "numbers",
    )


def _get_last_two_saves(saves: DataFrame) -> DataFrame:
    """Return a row for each of a term's last two saves, with both file ids. Terms with one save are excluded."""
    # Spark applies the window group limit in each task before the shuffle, so a skewed term shuffles few rows.
    recency_rank = F.row_number().over(
        Window.partitionBy(*TERM).orderBy(*map(F.desc, SAVE_ORDER))
    )
    return (
        saves.select(*TERM, "file_id", recency_rank.alias("recency"))
        .where(F.col("recency") <= 2)
        .groupBy(*TERM)
        .agg(
            F.max_by("file_id", "recency").alias("old_file_id"),
            F.min_by("file_id", "recency").alias("new_file_id"),
        )
        .where(F.col("old_file_id") != F.col("new_file_id"))
        .withColumn("file_id", F.explode(F.array("old_file_id", "new_file_id")))
    )
