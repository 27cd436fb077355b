"""Load documents into the four record tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import run_concurrently
from rollbook.intake.deliveries import open_file_quarantine, ingest_files
from rollbook.keys import TERM
from rollbook.sources.documents import extract_records
from rollbook.sources.folders import DEFAULT_ENCODING, read_timetable_folder
from rollbook.sources.tables import RECORD_TABLES, SCHEMAS
from rollbook.storage.keyed_table import KeyedTable
from rollbook.timetable import Timetable

_RECORD_TYPES = ("teacher", "class", "slot", "student")


class RecordStore:
    """Record tables for loaded documents, keyed by term so that each term can be overwritten independently."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._tables = [
            KeyedTable(spark, f"{output_dir}/{name}", SCHEMAS[name], key=TERM)
            for name in RECORD_TABLES
        ]

    def load(self, documents: DataFrame) -> None:
        """Overwrite the records of each term in ``documents``, even where an array is now empty."""
        table_records = zip(
            self._tables, extract_records(documents).tables(), strict=True
        )
        write_tasks = (
            partial(table.replace, records, keys=documents)
            for table, records in table_records
        )
        run_concurrently(documents.sparkSession, *write_tasks)

    def read(
        self, school_number: int | None = None, school_year: int | None = None
    ) -> Timetable:
        """Return the stored records as a ``Timetable``, optionally filtered by school and year."""
        return Timetable(
            *(table.read(school_number, school_year) for table in self._tables)
        )


def load_timetable_folder(
    spark: SparkSession,
    timetable_dir: str,
    output_dir: str,
    school_number: int | None = None,
    encoding: str = DEFAULT_ENCODING,
) -> DataFrame:
    """Load a folder of saved timetables into the stored record tables, and quarantine its bad files.

    Returns all stored records, stacked.
    """
    ingest_result = ingest_files(
        read_timetable_folder(spark, timetable_dir, school_number, encoding)
    )
    open_file_quarantine(spark, output_dir).replace(ingest_result.rejected)
    store = RecordStore(spark, output_dir)
    store.load(ingest_result.current)
    return union_records(store.read())


def union_records(timetable: Timetable) -> DataFrame:
    """Union all record tables. Columns that do not apply to a row's ``record_type`` are null."""
    tagged_tables = (
        table.select(
            *TERM,
            F.lit(record_type).alias("record_type"),
            F.col(f"{record_type}_pos").cast("int").alias("record_pos"),
            *table.drop(f"{record_type}_pos", *TERM).columns,
        )
        for record_type, table in zip(_RECORD_TYPES, timetable.tables(), strict=True)
    )
    records = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_tables
    )
    return records.withColumn("lesson_codes", F.col("lessons.class_code")).drop(
        "lessons"
    )
