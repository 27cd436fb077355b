"""Live head counts of classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.changes.current_lessons import CurrentLessons
from rollbook.changes.events import filter_valid_changes
from rollbook.keys import TERM
from rollbook.operators.joins import splittable_join
from rollbook.operators.shards import split_into_shards, shard_key
from rollbook.storage.keyed_table import KeyedTable
from rollbook.storage.scratch import materialize
from rollbook.streaming.job import StreamJob
from rollbook.timetable import union_results

_CLASS_KEY = (*TERM, "class_code")
_COUNT_COLUMNS = ("opening_count", "current_count", "joined_count", "left_count")


class ClassRolls(StreamJob):
    """Incrementally updates class head counts from each batch's lesson changes, without a full recount."""

    name = "class_rolls"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = """school_number bigint, school_year int, semester int, class_code string,
            opening_count bigint, current_count bigint, joined_count bigint, left_count bigint"""
        self.counts = KeyedTable(
            spark, f"{output_dir}/{self.name}/head_counts", schema, key=_CLASS_KEY
        )
        self.lessons = CurrentLessons(spark, f"{output_dir}/{self.name}")

    def open(self, students: DataFrame) -> None:
        """Initialize the class rolls from the students' lesson lists, unless already initialized."""
        self.lessons.open(students)
        if not self.counts.is_written():
            initial_counts = (
                F.count("*").alias("opening_count"),
                F.count("*").alias("current_count"),
                F.lit(0).alias("joined_count"),
                F.lit(0).alias("left_count"),
            )
            self.counts.replace(
                self.lessons.read().groupBy(*_CLASS_KEY).agg(*initial_counts),
                regroup=False,
            )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_changes(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(self.lessons.updates(batch), "updates")
        delta = F.col("held").cast("long") - F.col("was_held").cast("long")
        count_deltas = updates.select(
            *_CLASS_KEY,
            F.lit(0).alias("opening_count"),
            delta.alias("current_count"),
            F.when(F.col("in_opening_list"), 0).otherwise(delta).alias("joined_count"),
            F.when(F.col("in_opening_list"), -delta).otherwise(0).alias("left_count"),
        )
        counts = union_results(
            _apply_count_deltas(*tables, num_shards)
            for num_shards, tables in split_into_shards(
                self.counts.around(count_deltas), count_deltas
            )
        )
        # Write the counts first: once the lessons are written, a replayed batch can no longer compute the deltas.
        self.counts.replace(counts, batch_id=batch_id, regroup=False)
        self.lessons.table.changed.replace(updates, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


def _apply_count_deltas(
    stored_counts: DataFrame, count_deltas: DataFrame, num_shards: int | None
) -> DataFrame:
    """Return the updated counts for the classes in ``count_deltas``."""
    join_key = shard_key(_CLASS_KEY, num_shards)
    net_deltas = count_deltas.groupBy(*join_key).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    joined = splittable_join(
        net_deltas,
        stored_counts.select(*join_key, F.struct(*_COUNT_COLUMNS).alias("stored")),
        join_key,
        "left",
    )
    return joined.select(
        *_CLASS_KEY,
        *(
            (F.col(name) + F.zeroifnull(f"stored.{name}")).alias(name)
            for name in _COUNT_COLUMNS
        ),
    )
