"""Alerts for over-long class codes, raised by any saved file and closed once the latest save fixes them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.codes import is_overlong
from rollbook.intake.deliveries import SAVE_ORDER
from rollbook.keys import TERM
from rollbook.operators.groups import last_per_key
from rollbook.operators.joins import flag_matches
from rollbook.sources.documents import parse_documents
from rollbook.storage.keyed_table import KeyedTable
from rollbook.streaming.job import StreamJob


class ClassCodeAlerts(StreamJob):
    """Counts valid files per term and over-long code. A null sentinel code counts all of a term's valid files.

    The sentinel's latest file is the term's current file. An alert is open if its own latest file is that same file.
    """

    name = "class_code_alerts"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = """school_number bigint, school_year int, semester int, class_code string, file_count bigint,
            first_saved_at timestamp, last_saved_at timestamp, still_open boolean, last_file_id bigint"""
        self.alerts = KeyedTable(spark, f"{output_dir}/{self.name}", schema, key=TERM)

    def transform(self, stream: DataFrame) -> DataFrame:
        overlong_classes = F.filter(
            "ClassNames",
            lambda c: is_overlong(c["Code"]) & c["BOSClassCode1"].isNotNull(),
        )
        codes = F.array_append(
            F.array_distinct(overlong_classes["Code"]), F.lit(None).cast("string")
        )
        valid_documents = parse_documents(stream).where(F.col("problem").isNull())
        return (
            valid_documents.select(*TERM, *SAVE_ORDER, codes.alias("codes"))
            .dropDuplicates(["file_id"])
            .withColumn("class_code", F.explode("codes"))
            .groupBy(*TERM, "class_code")
            .agg(
                F.count("*").alias("file_count"),
                F.min("saved_at").alias("first_saved_at"),
                F.max("saved_at").alias("last_saved_at"),
                F.max_by("file_id", F.struct(*SAVE_ORDER)).alias("last_file_id"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        term_totals = batch.where(F.col("class_code").isNull())
        stored_alerts = self.alerts.lookup(term_totals.select(*TERM)).drop("still_open")
        combined_alerts = stored_alerts.unionByName(
            batch.where(F.col("class_code").isNotNull())
        )
        latest_alerts = last_per_key(
            combined_alerts, [*TERM, "class_code"], ["file_count"]
        )
        self.alerts.replace(
            flag_matches(latest_alerts, term_totals, ["last_file_id"], "still_open")
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("last_file_id")
