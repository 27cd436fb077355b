"""Read CSV files as numbered records, preserving the raw text of each record.

Spark's CSV source provides neither record numbers nor raw text, and reads a file with quoted line breaks in a single
task. Instead, files are read unparsed and split by ``split_records``, without Python workers. Regular-sized files are
read whole and need no shuffle; the binary source opens them eight times as fast as the text source. Large files are
split across tasks by the text source and reassembled into chunks (the ``stretch`` column) that end on record
boundaries.

Spark's sources hold the full file listing on the driver, which works for one school's folder but does not scale to
all schools. ``read_listed_records`` takes a DataFrame of files instead and reads the regular-sized ones on executors.
"""

import re
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.csv_text import (
    closes_quotes,
    opens_quotes,
    split_records,
    stays_in_quotes,
)
from rollbook.operators.joins import flag_matches
from rollbook.operators.ordered import with_running_maxima, with_running_totals
from rollbook.session import default_settings
from rollbook.storage.files import Location
from rollbook.storage.scratch import materialize
from rollbook.storage.task_files import repartition_files

SMALL_FILE_BYTES = 256 << 10
WHOLE_FILE_BYTES = 16 << 20
LINES_PER_STRETCH = 8192

# Spark's file open cost is 4 MB, so this many small-file splits hold as much data as one full split.
_SMALL_SPLITS_PER_TASK = (4 << 20) // SMALL_FILE_BYTES
# The first tasks get the largest files, so a few tasks per core balance the load.
_TASKS_PER_CORE = 3
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BYTES_PER_BATCH = 4 << 20


def read_csv_records(
    folder: Location,
    glob_pattern: str,
    describe_file: Callable[[Column], Mapping[str, Column]],
    path_filter: Callable[[Column], Column],
    subfolder: Location | None = None,
) -> DataFrame:
    """Return the zero-based ``line_no`` and ``line`` of each record in the files that match ``glob_pattern``.

    Both callbacks take a file's path relative to ``folder``, which is searched recursively. Files rejected by
    ``path_filter`` are never opened, and the columns returned by ``describe_file`` come first in each row. ``line`` is
    the output of ``split_records``. If all selected files are under one ``subfolder``, pass it to limit the listing.
    """
    spark = folder.spark
    path = folder.path_within(F.col("_metadata.file_path"))
    file = _to_file_struct(describe_file(path))
    size = F.col("_metadata.file_size")
    cores = spark.sparkContext.defaultParallelism
    is_small = size <= min(SMALL_FILE_BYTES, WHOLE_FILE_BYTES)
    is_large = size > WHOLE_FILE_BYTES
    small, medium, large = (
        in_range & path_filter(path)
        for in_range in (is_small, ~is_small & ~is_large, is_large)
    )

    def scan(source: str, **options: str) -> DataFrame:
        root_uri = (subfolder or folder).uri
        # By default Spark launches one listing task per school folder, which costs far more than the listing itself.
        with default_settings(spark, {_LISTING_PARALLELISM_CONF: cores}):
            return spark.read.load(
                root_uri,
                source,
                pathGlobFilter=glob_pattern,
                recursiveFileLookup=True,
                **options,
            )

    files = scan("binaryFile")
    num_tasks = max(
        _estimate_split_count(files.where(is_small)) // _SMALL_SPLITS_PER_TASK,
        _TASKS_PER_CORE * cores,
    )
    whole_files = files.where(small).select(file, "content").coalesce(num_tasks)
    whole_files = files.where(medium).select(file, "content").union(whole_files)
    # Split on LF only to preserve carriage returns, which are data inside a quoted field.
    lines = (
        scan("text", lineSep="\n").where(large)
        if _estimate_split_count(files.where(large))
        else None
    )
    return _parse_records(whole_files, lines, file)


def read_listed_records(
    folder: Location,
    files: DataFrame,
    describe_file: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Read records like ``read_csv_records``, from a materialized listing of any number of ``files``.

    ``files`` holds each file's ``path`` relative to ``folder`` and its ``size``. Only the paths of files too large to
    read whole are collected to the driver.
    """
    is_large = F.col("size") > WHOLE_FILE_BYTES
    lines = None
    whole_files = _read_file_contents(folder, repartition_files(files.where(~is_large)))
    if large_uris := [
        (folder / path).uri
        for (path,) in files.where(is_large).select("path").collect()
    ]:
        lines = folder.spark.read.text(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri) for uri in large_uris],
            lineSep="\n",
        )
    file = _to_file_struct(
        describe_file(folder.path_within(F.col("_metadata.file_path")))
    )
    return _parse_records(
        whole_files.select(_to_file_struct(describe_file(F.col("path"))), "content"),
        lines,
        file,
    )


def _to_file_struct(description: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in description.items())).alias(
        "file"
    )


def _read_file_contents(folder: Location, files: DataFrame) -> DataFrame:
    root = folder.for_tasks()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                contents.append((root / path).read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return files.select("path").mapInArrow(read_batches, "path string, content binary")


def _parse_records(
    whole_files: DataFrame, lines: DataFrame | None, file: Column
) -> DataFrame:
    """Parse numbered records from ``whole_files`` and from ``lines``, a text scan of the large files."""
    # Strip the byte order mark; the text source does this automatically.
    records = split_records(F.ltrim(F.col("content").cast("string"), F.lit("\ufeff")))
    chunks = whole_files.select("file", F.expr("0L AS first"), records.alias("records"))
    if lines is not None:
        chunks = chunks.union(_number_record_chunks(lines, file))
    # With an inner explode, Spark would infer a non-empty filter and split every text two more times to evaluate it.
    exploded = chunks.select(
        "file", "first", F.posexplode_outer("records").alias("index", "line")
    )
    return exploded.where(F.isnotnull("index")).select(
        "file.*", F.expr("first + index AS line_no"), "line"
    )


def _estimate_split_count(files: DataFrame) -> int:
    """Return the number of input partitions for a scan. It comes from the file listing, so no job is triggered."""
    return files.select("path").rdd.getNumPartitions()


def _number_record_chunks(text_scan: DataFrame, file: Column) -> DataFrame:
    """Return each chunk's ``records`` and ``first`` record number. Only the counts go through one task per file."""
    lines = text_scan.select(
        file,
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
        opens_quotes(F.col("value")).alias("opens"),
    )
    chunk_id = F.array("split", F.expr(f"place div {LINES_PER_STRETCH}"))
    lines = materialize(lines, "lines").withColumn("stretch", chunk_id)
    if not lines.where("opens").isEmpty():
        lines = _group_multiline_records(lines)

    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", "text")))[
        "text"
    ]
    texts = lines.groupBy("path", "stretch", "file").agg(
        F.array_join(sorted_lines, "\n").alias("text")
    )
    records = split_records(F.concat("text", F.lit("\n")))
    chunks = texts.select(
        "path", "stretch", "file", records.alias("records")
    ).withColumn("size", F.size("records"))
    chunks = materialize(chunks, "stretches")
    offset = F.sum("size").over(Window.partitionBy("path").orderBy("stretch")) - F.col(
        "size"
    )
    chunk_offsets = chunks.select("path", "stretch", offset.alias("first"))
    return chunks.join(chunk_offsets, ["path", "stretch"]).select(
        "file", "first", "records"
    )


def _group_multiline_records(lines: DataFrame) -> DataFrame:
    """Assign each possible continuation line to the same chunk (``stretch``) as the preceding line.

    ``mark`` flags a line that cannot be entirely inside a quoted field. A multiline record runs from a marked line
    that opens a quote to the next marked line, which must close it. An unterminated quote therefore groups no lines.
    """
    window_args = {"group": ["path"], "order": ["place"], "block": F.col("stretch")}
    marked = lines.withColumn("mark", (~stays_in_quotes(F.col("text"))).cast("int"))
    marked = with_running_totals(marked, {"marks": F.col("mark")}, **window_args)
    marked = materialize(
        marked.withColumn("marks_before", F.col("marks") - F.col("mark")), "marked"
    )

    quote_starts = marked.where("opens").select(
        "path", F.col("marks").alias("marks_before")
    )
    quote_ends = marked.where(closes_quotes(F.col("text"))).select(
        "path", "marks_before"
    )
    flagged = flag_matches(
        marked, quote_starts.intersect(quote_ends), ["path", "marks_before"], "goes_on"
    )
    filled = with_running_maxima(
        flagged,
        {"begun_in": F.when(~F.col("goes_on"), F.col("stretch"))},
        **window_args,
    )
    return filled.withColumn("stretch", F.col("begun_in"))
