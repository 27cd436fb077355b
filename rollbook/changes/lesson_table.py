"""Merge-on-read storage for tables keyed by lesson.

Most lessons never change, and all unchanged lessons share the same values. The opening (start-of-term) lessons are
therefore stored as one array per student and exploded only where no further shuffle is needed. A changed lesson gets
its own rows, which override its entry in the array.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.keys import LESSON, SCHOOL_YEAR, TERM, TERM_SCHEMA
from rollbook.operators.joins import anti_join, semi_join
from rollbook.operators.shards import split_into_shards, compute_key_sizes, shard_key
from rollbook.storage.keyed_table import KeyedTable, Vicinity
from rollbook.storage.scratch import materialize
from rollbook.timetable import union_results

_STUDENT_KEY = (*TERM, "student_code")


class LessonTable:
    """The ``opening`` lists overlaid with the ``changed`` rows. Unchanged lessons take ``default_values``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        default_values: Mapping[str, object],
    ):
        opening_schema = (
            f"{TERM_SCHEMA}, student_code string, class_codes array<string>"
        )
        self.opening = KeyedTable(
            spark, f"{path}_opening", opening_schema, key=_STUDENT_KEY
        )
        self.changed = KeyedTable(spark, path, schema, key=LESSON)
        self._opening_values = default_values
        # The opening lists are immutable, so the run that writes them computes their sizes only once.
        self._list_sizes: DataFrame | None = None

    def open(self, students: DataFrame) -> None:
        """Write each student's deduplicated lesson list, unless the table is already initialized."""
        if self.opening.is_written() or self.changed.is_written():
            return
        class_codes = F.array_distinct(F.array_compact("lessons.class_code")).alias(
            "class_codes"
        )
        student_lists = students.where(F.isnotnull("student_code")).select(
            *_STUDENT_KEY, class_codes
        )
        self._list_sizes = materialize(
            compute_key_sizes([student_lists], SCHOOL_YEAR), "sizes"
        )
        merged_lists = (
            _merge_lists_per_student(*dfs, num_shards)
            for num_shards, dfs in split_into_shards(
                student_lists, sizes=self._list_sizes
            )
        )
        self.opening.replace(union_results(merged_lists), regroup=False)

    def in_shards_with(
        self, changes: DataFrame
    ) -> Iterator[tuple[int | None, list[DataFrame]]]:
        """Apply ``split_into_shards`` to ``changes`` and to the opening lists and changed rows they may affect."""
        vicinity = Vicinity.of(changes)
        opening_lists = self.opening.around(vicinity)
        changed_rows = self.changed.around(vicinity)
        if len(self.changed.folders_in_use()) > 1:
            # Resolving the latest rows across several writes requires a join, which every consumer would recompute.
            changed_rows = materialize(changed_rows, "changed")
        key_sizes = materialize(
            vicinity.rows_of(self._sizes(opening_lists, changes, changed_rows)), "sizes"
        )
        return split_into_shards(changes, opening_lists, changed_rows, sizes=key_sizes)

    def read(self) -> DataFrame:
        """Return the current rows for all lessons."""
        opening_lists = self.opening.read()
        changed_rows = self.changed.read()
        unchanged_rows = explode_lesson_lists(opening_lists)
        if self.changed.is_written():
            changed_rows = materialize(changed_rows, "changed")
            splits = split_into_shards(
                opening_lists,
                changed_rows.select(*LESSON),
                sizes=self._sizes(opening_lists, changed_rows),
            )
            unchanged_rows = union_results(
                anti_join(
                    explode_lesson_lists(lesson_lists),
                    changed_keys,
                    shard_key(LESSON, num_shards),
                )
                for num_shards, (lesson_lists, changed_keys) in splits
            )
        default_columns = {
            name: F.lit(value) for name, value in self._opening_values.items()
        }
        return changed_rows.unionByName(unchanged_rows.withColumns(default_columns))

    def _sizes(self, opening_lists: DataFrame, *other_dfs: DataFrame) -> DataFrame:
        if self._list_sizes is None:
            return compute_key_sizes([opening_lists, *other_dfs], SCHOOL_YEAR)
        return compute_key_sizes(other_dfs, SCHOOL_YEAR, measured=[self._list_sizes])


def explode_lesson_lists(opening_lists: DataFrame) -> DataFrame:
    """Explode ``opening_lists`` into one row per lesson."""
    return opening_lists.withColumn("class_code", F.explode("class_codes")).drop(
        "class_codes"
    )


def _merge_lists_per_student(
    student_lists: DataFrame, num_shards: int | None
) -> DataFrame:
    if not num_shards:
        # Materialize these few schools so that each branch below does not rescan all schools.
        student_lists = materialize(student_lists, "listings")
    student_key = shard_key(_STUDENT_KEY, num_shards)
    duplicate_keys = student_lists.groupBy(*student_key).count().where("count > 1")
    grouped_duplicates = explode_lesson_lists(
        semi_join(student_lists, duplicate_keys, student_key)
    ).groupBy(*student_key)
    unique_rows = anti_join(student_lists, duplicate_keys, student_key)
    return unique_rows.unionByName(
        grouped_duplicates.agg(F.collect_set("class_code").alias("class_codes"))
    )
