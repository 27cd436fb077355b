"""Load timetable files from folders as ``timetable_files`` rows. Both listing and reading run on executors."""

import codecs
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.listing import list_files
from rollbook.storage.files import resolve_location
from rollbook.storage.task_files import map_partitions, repartition_files

# UTF-8, with or without a byte order mark.
DEFAULT_ENCODING = "utf-8-sig"

_SAVED_FILE_SCHEMA = pa.schema(
    {
        "school_number": pa.int64(),
        "file_name": pa.string(),
        "saved_at": pa.timestamp("us", "UTC"),
        "received_at": pa.timestamp("us", "UTC"),
        "json_text": pa.string(),
    }
)


def read_timetable_folder(
    spark: SparkSession,
    folder: str,
    school_number: int | None = None,
    encoding: str = DEFAULT_ENCODING,
) -> DataFrame:
    """Read the timetable files directly under ``<folder>/<school number>/``, for all schools or a single school.

    For a single school, ``folder`` may also be that school's own folder. Copies, backups and empty files are included
    so that they are reported rather than silently skipped. Text that cannot be decoded is null. ``saved_at`` is the
    file's modification time. ``file_id`` is a hash of the school, file name and text, so re-saving an unchanged file
    does not create a new version.
    """
    root, encoding = resolve_location(spark, folder), codecs.lookup(encoding).name
    if school_number is None:
        listing = list_files(root, depth=2, enter="^[0-9]+$")
        school = F.substring_index("path", "/", 1)
    else:
        root = root / school_number if (root / school_number).exists() else root
        listing = list_files(root, depth=1)
        school = F.lit(school_number)
    cols = {
        "school_number": school.try_cast("bigint"),
        "file_name": F.substring_index("path", "/", -1),
    }
    timetables = listing.withColumns(cols).where(
        F.isnotnull("school_number") & F.lower("file_name").contains(".tfx")
    )
    task_root = root.for_tasks()

    def read_texts(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            try:
                text = (task_root / file["path"]).read().decode(encoding)
            except UnicodeError:
                text = None
            yield {
                **file,
                "saved_at": file["modified_at"],
                "received_at": file["modified_at"],
                "json_text": text,
            }

    saved_files = map_partitions(
        repartition_files(timetables), read_texts, _SAVED_FILE_SCHEMA
    )
    return saved_files.select(
        F.xxhash64("school_number", "file_name", "json_text").alias("file_id"), "*"
    )
