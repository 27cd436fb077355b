"""Build the yearly teacher roster and the teacher upload rows.

The roster is ordered by first occurrence: by semester, then by position in that semester's teacher list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import initial, teacher_code
from rollbook.keys import SCHOOL_YEAR
from rollbook.operators.groups import first_per_key
from rollbook.operators.joins import semi_join
from rollbook.operators.ordered import position_block, with_dense_rank
from rollbook.plans.layouts import TEACHER_LAYOUT

NAME_COLUMNS = ("first_name", "last_name", "salutation")
DETAIL_COLUMNS = ("staff_code", *NAME_COLUMNS)
ROSTER_SORT_COLUMNS = ("semester", "teacher_pos")


def with_teacher_code(teachers: DataFrame) -> DataFrame:
    """Add the upload's ``teacher_code``. It is derived from the name alone, so different teachers may share one."""
    return teachers.withColumn(
        "teacher_code", teacher_code(F.col("first_name"), F.col("last_name"))
    )


def build_roster(teachers: DataFrame) -> DataFrame:
    """Return the distinct teacher records per school and year, with a 1-based ``roster_no``.

    A teacher whose details change during the year has a row for each version.
    """
    ranked = with_dense_rank(
        first_per_key(
            teachers, [*SCHOOL_YEAR, "teacher_id", *DETAIL_COLUMNS], ROSTER_SORT_COLUMNS
        ),
        "roster_no",
        group=SCHOOL_YEAR,
        order=ROSTER_SORT_COLUMNS,
        block=F.struct("semester", position_block("teacher_pos")),
    )
    return with_teacher_code(ranked).select(
        *SCHOOL_YEAR,
        "roster_no",
        "teacher_id",
        *DETAIL_COLUMNS,
        "teacher_code",
        initial(F.col("first_name")).alias("initials"),
    )


def build_teacher_rows(
    teachers: DataFrame, classes: DataFrame, year_key: Sequence[str] = SCHOOL_YEAR
) -> DataFrame:
    """Build one upload row per name and title for teachers whose code appears in ``classes``.

    The join key is the teacher code rather than the teacher id, so a teacher with no classes is also
    uploaded if their code matches.
    """
    distinct_names = first_per_key(
        teachers,
        [*year_key, *NAME_COLUMNS],
        ROSTER_SORT_COLUMNS,
        keep=ROSTER_SORT_COLUMNS,
    )
    return format_teachers(
        semi_join(
            with_teacher_code(distinct_names), classes, [*year_key, "teacher_code"]
        )
    )


def format_teachers(teachers: DataFrame) -> DataFrame:
    """Convert teacher records that already have a ``teacher_code`` to the upload layout, in roster order."""
    renamed = teachers.withColumn(
        "initials", initial(F.col("first_name"))
    ).withColumnsRenamed(
        {"first_name": "given_names", "last_name": "family_name", "salutation": "title"}
    )
    return TEACHER_LAYOUT.arrange(renamed, order=ROSTER_SORT_COLUMNS)
