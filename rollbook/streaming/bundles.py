"""Streaming job that updates upload files as timetable documents arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.exports.bundle import BundleExport
from rollbook.intake.deliveries import SAVE_ORDER, parse_deliveries
from rollbook.keys import SCHOOL_YEAR, TERM
from rollbook.operators.groups import last_per_key
from rollbook.sources.documents import DOCUMENT_SCHEMA
from rollbook.storage.keyed_table import KeyedTable
from rollbook.storage.scratch import materialize
from rollbook.streaming.job import StreamJob


class BundleStream(StreamJob):
    """Stores each term's latest document in a state table with no expiry, so the other semester can arrive any time.

    Each micro-batch rewrites files only for those of its schools and years whose latest documents have changed.
    """

    name = "export_bundle"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = f"""school_number bigint, school_year int, semester int,
            file_id bigint, file_name string, saved_at timestamp, {DOCUMENT_SCHEMA}"""
        self.current_saves = KeyedTable(
            spark, f"{output_dir}/current_saves", schema, key=TERM
        )
        self.bundles = BundleExport(spark, output_dir)

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_deliveries(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = F.col("problem").isNull()
        self.bundles.quarantine.replace(
            batch.where(~is_valid).dropDuplicates(["file_id"])
        )

        incoming = batch.where(is_valid).select(*self.current_saves.schema.names)
        stored = self.current_saves.lookup(incoming.select(*SCHOOL_YEAR))
        candidates = incoming.withColumn("is_stored", F.lit(False)).unionByName(
            stored.withColumn("is_stored", F.lit(True))
        )
        latest = materialize(
            last_per_key(candidates, TERM, [*SAVE_ORDER, "is_stored"]), "documents"
        )
        self.current_saves.replace(latest.where(~F.col("is_stored")))
        # The commit manifests determine what is rewritten, so a replay completes any interrupted work.
        self.bundles.refresh(latest)

    def result(self) -> DataFrame:
        return self.bundles.current_files(
            self.current_saves.read().select(*SCHOOL_YEAR).distinct()
        )
