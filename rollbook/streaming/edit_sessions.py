"""Sessionization of each timetable's changes by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.instants import gap_exceeds, period_number
from rollbook.keys import TERM
from rollbook.storage.keyed_table import KeyedTable
from rollbook.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=30)


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions of the same term that overlap or are at most ``SESSION_GAP`` apart."""
    session_start = F.col("first_changed_at")
    # Sessions that start in the same 30-minute bucket always merge. Pre-aggregating them limits the window
    # below to 48 rows per term per day, regardless of how many changes the school makes.
    preaggregated = _aggregate_sessions(
        sessions.withColumn("part", period_number(session_start, SESSION_GAP))
    )
    term_window = Window.partitionBy(*TERM).orderBy(session_start)
    max_previous_end = F.max("last_changed_at").over(
        term_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = preaggregated.withColumn(
        "after_pause", gap_exceeds(max_previous_end, session_start, SESSION_GAP)
    )
    return _aggregate_sessions(
        flagged.withColumn("part", F.count_if("after_pause").over(term_window))
    )


class EditSessions(StreamJob):
    """Treats each new change as a single-event session and merges it into its term's stored sessions.

    Spark's session windows require a watermark, which would prevent a late change from merging two old sessions.
    """

    name = "edit_sessions"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = """school_number bigint, school_year int, semester int,
            first_changed_at timestamp, last_changed_at timestamp, change_count bigint"""
        self.sessions = KeyedTable(spark, f"{output_dir}/{self.name}", schema, key=TERM)

    def transform(self, stream: DataFrame) -> DataFrame:
        changes = stream.select("change_id", *TERM, "changed_at").dropDuplicates(
            ["change_id"]
        )
        return changes.select(
            *TERM,
            F.col("changed_at").alias("first_changed_at"),
            F.col("changed_at").alias("last_changed_at"),
            F.lit(1).alias("change_count"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        stored_sessions = self.sessions.lookup(batch.select(*TERM))
        self.sessions.replace(
            merge_sessions(stored_sessions.unionByName(batch)), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def _aggregate_sessions(sessions: DataFrame) -> DataFrame:
    return (
        sessions.groupBy(*TERM, "part")
        .agg(
            F.min("first_changed_at").alias("first_changed_at"),
            F.max("last_changed_at").alias("last_changed_at"),
            F.sum("change_count").alias("change_count"),
        )
        .drop("part")
    )
