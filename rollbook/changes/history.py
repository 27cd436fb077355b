"""Lesson history (SCD Type 2): the validity intervals during which each student was in each class."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.changes.events import (
    CHANGE_ORDER,
    LESSON_SCHEMA,
    open_change_log,
    filter_valid_changes,
    is_add,
)
from rollbook.changes.lesson_table import LessonTable, explode_lesson_lists
from rollbook.functions.instants import period_number
from rollbook.keys import LESSON
from rollbook.operators.joins import flag_matches, semi_join
from rollbook.operators.ordered import with_lag, with_running_totals
from rollbook.operators.shards import SHARD_COLUMN, split_into_shards, shard_key
from rollbook.storage.scratch import materialize, scratch_scope
from rollbook.timetable import union_results


def build_validity_intervals(
    changes: DataFrame, lesson_key: Sequence[str] = LESSON
) -> DataFrame:
    """Build numbered validity intervals for each lesson in ``changes``.

    ``changes`` must be valid and deduplicated, with an ``opening`` column that flags lessons held from the start.
    ``valid_from`` is null for a lesson held from the start, and ``valid_to`` is null for one that is still held.
    """
    window_args = {
        "group": lesson_key,
        "order": CHANGE_ORDER,
        "block": period_number(F.col("changed_at"), timedelta(minutes=1)),
    }
    events = changes.select(
        *lesson_key, *CHANGE_ORDER, "opening", is_add().alias("held")
    )
    events = with_lag(events, "was_held", "held", **window_args)
    if SHARD_COLUMN not in lesson_key:
        events = materialize(events, "events")
    held = F.col("held")
    was_held = F.coalesce("was_held", "opening")
    starts_interval = held & ~was_held
    ends_interval = was_held & ~held

    # Each change belongs to the most recently started interval. An opening list entry starts the first interval.
    interval_number = (F.col("joinings") + F.col("opening").cast("int")).cast("int")
    return (
        with_running_totals(
            events, {"joinings": starts_interval.cast("int")}, **window_args
        )
        .where(interval_number > 0)
        .groupBy(*lesson_key, interval_number.alias("spell_no"))
        .agg(
            F.max(F.when(starts_interval, F.col("changed_at"))).alias("valid_from"),
            F.max(F.when(ends_interval, F.col("changed_at"))).alias("valid_to"),
        )
    )


class LessonHistory:
    """Persisted validity intervals and the change log they are derived from.

    A late-arriving change can split, merge or renumber a lesson's intervals, so each batch replays the log for the
    affected lessons and overwrites their intervals. Applying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = (
            f"{LESSON_SCHEMA}, spell_no int, valid_from timestamp, valid_to timestamp"
        )
        initial_interval = {"spell_no": 1, "valid_from": None, "valid_to": None}
        self.spark = spark
        self.table = LessonTable(
            spark, f"{output_dir}/lesson_history", schema, initial_interval
        )
        self._log = open_change_log(spark, f"{output_dir}/lesson_history_changes")

    def open(self, students: DataFrame) -> None:
        """Initialize the history from the students' lesson lists, unless it is already initialized."""
        self.table.open(students)

    def apply(self, changes: DataFrame) -> None:
        """Log a batch of changes and recompute the intervals of the affected lessons."""
        with scratch_scope(self.spark):
            new_changes = materialize(
                union_results(
                    df.distinct()
                    for _, (df,) in split_into_shards(filter_valid_changes(changes))
                ),
                "changes",
            )
            self._log.replace(new_changes, regroup=False)
            affected_keys = new_changes.select(*LESSON)
            logged_changes = self._log.around(affected_keys).drop("received_at")
            initial_intervals = (
                self.table.changed.around(affected_keys)
                .where(F.isnull("valid_from"))
                .select(*LESSON)
            )
            splits = split_into_shards(
                affected_keys,
                logged_changes,
                self.table.opening.around(affected_keys),
                initial_intervals,
            )
            intervals = (
                _replay_changes(*dfs, shard_key(LESSON, num_shards))
                for num_shards, dfs in splits
            )
            self.table.changed.replace(union_results(intervals), regroup=False)


def _replay_changes(
    affected_keys: DataFrame,
    logged_changes: DataFrame,
    opening_lists: DataFrame,
    initial_intervals: DataFrame,
    lesson_key: Sequence[str],
) -> DataFrame:
    """Rebuild the validity intervals of the affected lessons from the change log.

    A lesson counts as held from the start if it appears in ``opening_lists`` or ``initial_intervals``.
    """
    changes = flag_matches(
        semi_join(logged_changes, affected_keys, lesson_key),
        initial_intervals,
        lesson_key,
        "stored",
    )
    changes = flag_matches(
        changes,
        semi_join(explode_lesson_lists(opening_lists), affected_keys, lesson_key),
        lesson_key,
        "listed",
    )
    return build_validity_intervals(
        changes.withColumn("opening", F.col("stored") | F.col("listed")), lesson_key
    )
