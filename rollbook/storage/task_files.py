"""Executor-side file I/O, where each row represents a file or folder to read or write.

Python workers cannot call Hadoop, so they access the shared file system through Arrow.
"""

import json
import math
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keep batches small, because a result row can contain an entire file.
_RESULTS_PER_BATCH = 64
BYTES_PER_TASK = 128 << 20
# Opening a file takes about as long as processing this many bytes.
_FILE_OPEN_COST_BYTES = 64 << 10

RowTask = Callable[[Iterator[dict]], Iterator[dict]]


@dataclass(frozen=True)
class TaskLocation:
    """A file or folder, addressed by ``uri`` in Spark and by ``path`` in the Arrow ``filesystem``."""

    uri: str
    filesystem: FileSystem
    path: str

    def __truediv__(self, name: object) -> "TaskLocation":
        return TaskLocation(
            f"{self.uri}/{name}", self.filesystem, f"{self.path}/{name}"
        )

    def exists(self) -> bool:
        return self.filesystem.get_file_info(self.path).type != FileType.NotFound

    def entries(self) -> list[FileInfo]:
        """List this folder non-recursively, returning an empty list if it does not exist."""
        return self.filesystem.get_file_info(
            FileSelector(self.path, allow_not_found=True)
        )

    def size(self) -> int | None:
        return self.filesystem.get_file_info(self.path).size

    def make_folder(self) -> None:
        self.filesystem.create_dir(self.path)

    def read(self) -> bytes:
        with self.filesystem.open_input_file(self.path) as stream:
            return stream.read()

    def create(self) -> pa.NativeFile:
        return self.filesystem.open_output_stream(self.path, compression=None)

    def rename(self, target: "TaskLocation") -> None:
        self.filesystem.move(self.path, target.path)

    def write_whole(self, content: bytes) -> None:
        """Write a file atomically, so that readers never see partial content."""
        temp_path = f"{self.path}.draft-{generate_unique_name()}"
        with self.filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self.filesystem.move(temp_path, self.path)

    def write_json(self, content: dict) -> None:
        self.write_whole(json.dumps(content, indent=2).encode())


def generate_unique_name() -> str:
    """Return a random name that is unique across runs and task attempts."""
    return uuid.uuid4().hex[:16]


def repartition_across_cores(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition across all cores. Rows are small but expensive to process, so partitions must not be coalesced."""
    # Hash the keys: Spark would eliminate a shuffle on the previous grouping columns, then coalesce the partitions.
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, F.xxhash64(*key_cols)
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a materialized ``path``/``size`` listing to one task per core, or more if the total size needs it."""
    cost_bytes = files.agg(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(cores, math.ceil(cost_bytes / BYTES_PER_TASK)), "path")


def map_partitions(df: DataFrame, func: RowTask, schema: pa.Schema) -> DataFrame:
    """Apply ``func`` to each partition. It takes and yields rows as dictionaries."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            func(row for batch in batches for row in batch.to_pylist()), schema
        )

    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def to_record_batches(
    results: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(results, _RESULTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)
