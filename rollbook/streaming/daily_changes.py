"""Daily lesson change counts per school."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.changes.events import ADD, DROP
from rollbook.functions.instants import gap_exceeds, utc_date
from rollbook.storage.keyed_table import KeyedTable
from rollbook.streaming.job import StreamJob

LATENESS_THRESHOLD = timedelta(hours=24)


class DailyChanges(StreamJob):
    """Counts deduplicated changes by school and UTC event date. Each batch upserts only the affected days."""

    name = "daily_changes"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = """school_number bigint, change_date date,
            add_count bigint, drop_count bigint, other_count bigint, late_count bigint"""
        key = ["school_number", "change_date"]
        self.days = KeyedTable(spark, f"{output_dir}/{self.name}", schema, key)

    def transform(self, stream: DataFrame) -> DataFrame:
        changes = stream.select(
            "change_id", "school_number", "change_kind", "changed_at", "received_at"
        )
        add_count, drop_count = (
            F.count_if(F.col("change_kind") == kind) for kind in (ADD, DROP)
        )
        is_late = gap_exceeds(
            F.col("changed_at"), F.col("received_at"), LATENESS_THRESHOLD
        )
        return (
            changes.dropDuplicates(["change_id"])
            .groupBy(
                "school_number", utc_date(F.col("changed_at")).alias("change_date")
            )
            .agg(
                add_count.alias("add_count"),
                drop_count.alias("drop_count"),
                (F.count("*") - add_count - drop_count).alias("other_count"),
                F.count_if(is_late).alias("late_count"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.days.replace(batch)

    def result(self) -> DataFrame:
        return self.days.read()
