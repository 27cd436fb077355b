"""Checkpoint the stages of a corpus pipeline so that a long run can be stopped and resumed::

    <folder>/receipts/2-jaccard_join-from-<input>.json
    <folder>/2-jaccard_join-<attempt>/part-....parquet

A stage is complete once its completion marker exists in ``receipts``. The marker is named after the stage's input: a
fingerprint of the document files, or the previous stage's attempt. New documents therefore trigger a full rerun, and
rerunning a stage invalidates all downstream stages. Code changes are not detected, so a changed stage needs a new name
or a new output folder. Nothing is overwritten or deleted.
"""

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.tables import read_corpus_table
from rollbook.storage.files import resolve_location, make_timestamp_name
from rollbook.storage.task_files import generate_unique_name

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_STAGE_METADATA_SCHEMA = "stage string, rows_in long, rows_out long, seconds double, finished_at string, folder string"


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, skipping completed ones, and return the last stage's output."""
    output_root = resolve_location(spark, output_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    input_id = _fingerprint_files(docs)
    for stage_number, (name, stage_fn) in enumerate(stages, start=1):
        marker_path = (
            output_root / "receipts" / f"{stage_number}-{name}-from-{input_id}.json"
        )
        if not marker_path.exists():
            folder = f"{stage_number}-{name}-{generate_unique_name()}"
            start_time = time.monotonic()
            stage_fn(spark, docs, data_dir).write.parquet((output_root / folder).uri)
            row_counts = {
                "rows_in": docs.count(),
                "rows_out": spark.read.parquet((output_root / folder).uri).count(),
            }
            timing = {
                "seconds": round(time.monotonic() - start_time, 1),
                "finished_at": make_timestamp_name(),
            }
            marker_path.write_json(
                {"stage": name, **row_counts, **timing, "folder": folder}
            )
        stage_metadata = marker_path.read_json()
        log.info(
            "Stage %(stage)s made %(rows_out)d rows of %(rows_in)d", stage_metadata
        )
        docs = spark.read.parquet((output_root / stage_metadata["folder"]).uri)
        input_id = stage_metadata["folder"]
    return docs


def read_stage_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``rows_in``, ``rows_out``, timing and ``folder`` for every completed stage, ordered by finish time."""
    return spark.read.json(
        f"{output_dir}/receipts/*.json", _STAGE_METADATA_SCHEMA, multiLine=True
    ).orderBy("finished_at")


def stored_position(docs: DataFrame) -> Column:
    """Return a monotonically increasing, non-consecutive id that follows the order in which a stage wrote its rows.

    Spark reads the largest files first, so the write order is recovered from file names and row indexes.
    Rows not read directly from Spark-written files fall back to their current partition order.
    """
    fallback_id = F.monotonically_increasing_id()
    try:
        metadata = docs.metadataColumn("_metadata")
        docs.select(metadata["row_index"])
    except AnalysisException:
        return fallback_id
    part_file_regex = r"^part-([0-9]+)-.*c([0-9]+)\."
    task_id, file_index = (
        F.regexp_extract(metadata["file_name"], part_file_regex, group).try_cast("long")
        for group in (1, 2)
    )
    return F.coalesce(
        F.shiftleft(task_id, 40) + F.shiftleft(file_index, 30) + metadata["row_index"],
        fallback_id,
    )


def _fingerprint_files(df: DataFrame) -> str:
    """Hash the path, size and modification time of every input file that has rows. No data columns are read."""
    metadata = df.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return str(
        df.select(file_hash.alias("file")).distinct().agg(F.bit_xor("file")).first()[0]
    )
