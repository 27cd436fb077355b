"""Teacher-to-class assignments. Each pair has multiple slots, which are aggregated before any join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.keys import TERM
from rollbook.operators.joins import semi_join


def assignments(slots: DataFrame, term_key: Sequence[str] = TERM) -> DataFrame:
    """Return one row per term, class id and teacher id, with its ``slot_count`` and ``first_slot_pos``."""
    return slots.groupBy(*term_key, "class_name_id", "teacher_id").agg(
        F.count("*").alias("slot_count"), F.min("slot_pos").alias("first_slot_pos")
    )


def get_valid_assignments(
    teachers: DataFrame, slots: DataFrame, term_key: Sequence[str] = TERM
) -> DataFrame:
    """Return assignments with a non-null class id and a teacher who is listed in the same term."""
    class_assignments = assignments(
        slots.where(F.col("class_name_id").isNotNull()), term_key
    )
    return semi_join(class_assignments, teachers, [*term_key, "teacher_id"])
