"""Classification of drops as class moves or withdrawals. A move is a drop soon followed by an add of another class."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.changes.events import open_change_log, filter_valid_changes, is_add
from rollbook.functions.instants import gap_exceeds, period_number
from rollbook.keys import SCHOOL_YEAR, TERM
from rollbook.storage.keyed_table import KeyedTable
from rollbook.streaming.job import StreamJob

MOVE_WINDOW = timedelta(minutes=10)

_STUDENT_KEY = (*TERM, "student_code")


def match_drops_to_adds(changes: DataFrame) -> DataFrame:
    """Match each drop in valid, deduplicated ``changes`` to the earliest add that makes it a move, if any.

    A range join would compare every drop with every add for a student with many changes. Instead, a window
    scans the changes once, newest first, in ten-minute buckets. Each add is also replicated to the previous
    bucket, which may contain its matching drop.
    """
    time_bucket = period_number(F.col("changed_at"), MOVE_WINDOW)
    later_changes_window = (
        Window.partitionBy(*_STUDENT_KEY, "period")
        .orderBy(F.desc("changed_at"), is_add().desc(), F.desc("change_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_next_add_value(value: Column) -> Column:
        return F.last(F.when(is_add(), value), ignorenulls=True).over(
            later_changes_window
        )

    # If the next add is for the dropped class itself, match the first later add for a different class.
    next_if_different = F.when(
        F.col("next_add.class_code") != F.col("class_code"), F.col("next_add")
    )
    within_move_window = ~gap_exceeds(
        F.col("changed_at"), F.col("partner.changed_at"), MOVE_WINDOW
    )
    return (
        changes.withColumn(
            "period",
            F.explode(F.sequence(time_bucket - is_add().cast("long"), time_bucket)),
        )
        .withColumn(
            "next_add",
            get_next_add_value(F.struct("change_id", "class_code", "changed_at")),
        )
        .withColumn(
            "partner",
            F.coalesce(next_if_different, get_next_add_value(next_if_different)),
        )
        .where(~is_add())
        .select(
            F.col("change_id").alias("drop_change_id"),
            *_STUDENT_KEY,
            F.col("class_code").alias("from_class_code"),
            F.when(within_move_window, F.col("partner.change_id")).alias(
                "add_change_id"
            ),
            F.when(within_move_window, F.col("partner.class_code")).alias(
                "to_class_code"
            ),
        )
    )


class ClassMoves(StreamJob):
    """Logs every valid change and recomputes the drop-to-add matches for the students in each batch.

    A late-arriving add therefore still reclassifies a withdrawal as a move, regardless of the delay.
    """

    name = "class_moves"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = """drop_change_id bigint, school_number bigint, school_year int, semester int,
            student_code string, from_class_code string, add_change_id bigint, to_class_code string"""
        key = [*SCHOOL_YEAR, "drop_change_id"]
        self.moves = KeyedTable(spark, f"{output_dir}/{self.name}/drops", schema, key)
        self._log = open_change_log(spark, f"{output_dir}/{self.name}/changes")

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_changes(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._log.replace(batch.distinct())
        self.moves.replace(
            match_drops_to_adds(self._log.lookup(batch.select(*_STUDENT_KEY)))
        )

    def result(self) -> DataFrame:
        return self.moves.read()
