"""Classify delivered files as current, superseded or rejected.

A term's current save is its latest valid file, regardless of arrival order. An invalid file never supersedes a
valid one, and redelivered files are deduplicated.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.keys import SCHOOL_YEAR, SEMESTERS, TERM
from rollbook.operators.groups import last_per_key
from rollbook.operators.joins import flag_matches
from rollbook.sources.documents import BAD_CONTENT, parse_documents
from rollbook.storage.keyed_table import KeyedTable
from rollbook.storage.scratch import materialize

SAVE_ORDER = ("saved_at", "file_id")

# Broadcast threshold for the selection bitmap, in 64-bit words (a few megabytes). Larger bitmaps use a shuffle join.
MOST_BROADCAST_WORDS = 250_000

_COUNTED_ARRAYS = {
    "teacher_count": "Teachers",
    "class_count": "ClassNames",
    "slot_count": "Timetable",
    "student_count": "Students",
}


@dataclass(frozen=True)
class IngestResult:
    """The parsed ``current`` document of each term, and the ``rejected`` files with their raw text and problem."""

    current: DataFrame
    rejected: DataFrame


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame of delivered files, retaining the raw text only for invalid files."""
    rejected_text = F.when(F.col("problem").isNotNull(), F.col("json_text"))
    return parse_documents(files).withColumn("json_text", rejected_text)


def ingest_files(files: DataFrame) -> IngestResult:
    """Parse each file once and return the current saves and rejected files.

    Saves are selected using only timestamps and ids, so no task sorts or buffers full documents.
    """
    is_valid = F.col("problem").isNull()
    # Deduplicate valid files by term, and invalid files by term and file id.
    candidates = parse_deliveries(files).withColumn(
        "rejected_id", F.when(~is_valid, F.col("file_id"))
    )
    candidates = materialize(
        candidates.withColumn("delivery", F.monotonically_increasing_id()), "deliveries"
    )
    selected_ids = last_per_key(
        candidates, [*TERM, "rejected_id"], SAVE_ORDER, keep=["delivery"]
    ).select("delivery")
    latest = materialize(
        _filter_selected_deliveries(candidates, selected_ids).drop(
            "delivery", "rejected_id"
        ),
        "documents",
    )
    return IngestResult(
        current=latest.where(is_valid).drop("json_text", "problem"),
        rejected=latest.where(~is_valid),
    )


def parse_valid_saves(files: DataFrame) -> DataFrame:
    """Return the parsed document of every valid file, current or superseded, deduplicated by ``file_id``."""
    valid_saves = (
        parse_documents(files)
        .where(F.col("problem").isNull())
        .drop("json_text", "problem")
    )
    valid_saves = materialize(
        valid_saves.withColumn("delivery", F.monotonically_increasing_id()), "saves"
    )
    selected_ids = valid_saves.groupBy("file_id").agg(
        F.min("delivery").alias("delivery")
    )
    return _filter_selected_deliveries(valid_saves, selected_ids).drop("delivery")


def inspect_files(files: DataFrame) -> DataFrame:
    """Return one summary row per file: record counts if it is valid, or its raw text and problem if not."""
    is_valid = F.col("problem").isNull()
    counts = {
        name: F.when(is_valid, F.size(array_name))
        for name, array_name in _COUNTED_ARRAYS.items()
    }
    summaries = (
        parse_deliveries(files).withColumns(counts).drop(*_COUNTED_ARRAYS.values())
    )
    return materialize(summaries.distinct(), "files")


def file_register(file_summaries: DataFrame) -> DataFrame:
    """Return the status of each inspected file: current, superseded, or its validation problem."""
    current = last_per_key(
        file_summaries.where(F.col("problem").isNull()),
        TERM,
        SAVE_ORDER,
        keep=["file_id"],
    )
    save_status = F.when(F.col("is_current"), "current").otherwise("superseded")
    return flag_matches(file_summaries, current, ["file_id"], "is_current").select(
        "file_id",
        *TERM,
        F.coalesce("problem", save_status).alias("status"),
        *_COUNTED_ARRAYS,
    )


def missing_files(file_summaries: DataFrame, schools: DataFrame) -> DataFrame:
    """Return the terms that have no valid file, for each school on the ``files`` channel.

    Both semesters are expected for every year that appears in any school's file names.
    """
    files_with_year = file_summaries.where(F.col("school_year").isNotNull())
    # Years in file names have four digits, so this list is safe to collect regardless of table size.
    years = files_with_year.agg(F.collect_set("school_year")).first()[0]
    expected = schools.where(F.col("channel") == "files").select(
        "school_number", F.explode(F.lit(years).cast("array<int>")).alias("school_year")
    )
    semester = F.col("semester")
    problem = F.col("problem")
    received = files_with_year.groupBy(*SCHOOL_YEAR).agg(
        F.collect_set(F.when(problem.isNull(), semester)).alias("present"),
        F.array(
            *(F.count_if((semester == n) & (problem == BAD_CONTENT)) for n in SEMESTERS)
        ).alias("bad"),
    )
    present_semesters = F.coalesce("present", F.array())
    bad_file_count = F.coalesce(F.element_at("bad", semester), F.lit(0))
    return (
        expected.join(received, list(SCHOOL_YEAR), "left")
        .withColumn(
            "semester",
            F.explode(F.array_except(F.lit(list(SEMESTERS)), present_semesters)),
        )
        .select(
            *TERM,
            F.when(bad_file_count > 0, "only_bad_content")
            .otherwise("not_sent")
            .alias("reason"),
            bad_file_count.alias("bad_content_files"),
            (F.size(present_semesters) > 0).alias("other_semester_present"),
        )
    )


def open_file_register(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the file register table."""
    schema = """file_id bigint, school_number bigint, school_year int, semester int, status string,
        teacher_count int, class_count int, slot_count int, student_count int"""
    return KeyedTable(
        spark, f"{output_dir}/file_register", schema, key=["school_number", "file_id"]
    )


def open_file_quarantine(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the quarantine table, which stores each invalid file with its full text and problem."""
    schema = """file_id bigint, school_number bigint, file_name string, saved_at timestamp,
        received_at timestamp, problem string, json_text string"""
    return KeyedTable(
        spark,
        f"{output_dir}/quarantined_files",
        schema,
        key=["school_number", "file_id"],
    )


def _filter_selected_deliveries(
    deliveries: DataFrame, selected_ids: DataFrame
) -> DataFrame:
    """Keep rows whose ``delivery`` is in ``selected_ids``, using a compact bitmap to avoid shuffling documents."""
    word_index = F.expr("delivery div 64")
    bit_mask = F.expr("shiftleft(1L, int(delivery % 64))")
    bitmap = materialize(
        selected_ids.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        ),
        "chosen",
    )
    bitmap = bitmap.hint(
        "broadcast" if bitmap.count() <= MOST_BROADCAST_WORDS else "shuffle_hash"
    )
    return deliveries.join(
        bitmap,
        (word_index == F.col("word")) & (bit_mask.bitwiseAND(F.col("bits")) != 0),
        "semi",
    )
