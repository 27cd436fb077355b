"""Sorted arrays in shared storage, written by tasks and memory-mapped by workers.

No data passes through the driver. Workers on the same machine share the mapped pages, which the operating system
evicts under memory pressure.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import pairwise
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import hash_columns, lengths_to_offsets, find_run_offsets
from rollbook.storage.files import resolve_location
from rollbook.storage.scratch import get_scratch_root
from rollbook.storage.task_files import TaskLocation, generate_unique_name

# Maximum files a worker maps per lookup table, well below the per-process limit. See ``excerpts`` for larger tables.
MOST_MAPPED_FILES = 1 << 10
# A writer task buffers its packed shards in memory. These are much smaller than the shard it is still processing.
MOST_SHARDS_PER_FILE = 32

_HALF_HASH_BITS = np.uint64(32)


@dataclass(frozen=True)
class ArrayFolder:
    """A folder of uncompressed Arrow IPC files, each containing named arrays."""

    location: TaskLocation
    is_fetched: bool = False
    _opened: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def write(self, name: str, **arrays: np.ndarray) -> None:
        """Write a file atomically, so that task retries are safe."""
        batch = pa.record_batch(
            {
                key: pa.LargeListArray.from_arrays([0, len(array)], array)
                for key, array in arrays.items()
            }
        )
        temp_file = self.location / f"{name}.draft-{generate_unique_name()}"
        with temp_file.create() as sink, pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        temp_file.rename(self.location / name)

    def for_reading(self, spark: SparkSession) -> "ArrayFolder":
        """Prepare a completed folder for memory-mapping. If it is not mounted, Spark copies it to each executor."""
        if not self._is_mounted:
            spark.sparkContext.addFile(self.location.uri, recursive=True)
        return replace(self, is_fetched=not self._is_mounted)

    def read(self, name: str) -> dict[str, np.ndarray]:
        """Return a file's arrays, memory-mapped if the file is local, or an empty dict if it does not exist."""
        if name not in self._opened:
            folder = self.location
            if self.is_fetched:
                local_path = SparkFiles.get(PurePosixPath(folder.path).name)
                folder = TaskLocation(local_path, LocalFileSystem(), local_path)
            self._opened[name] = _open_arrays(folder, name)
        return self._opened[name]

    @property
    def _is_mounted(self) -> bool:
        return isinstance(self.location.filesystem, LocalFileSystem)


@dataclass(frozen=True)
class HashArrays:
    """A lookup table from 64-bit hashes to ``width`` numbers, stored as one sorted file per ``per_file`` shards.

    The upper 32 bits of a hash select the shard and a bucket within it. Each file has a single directory of bucket
    offsets, so lookup cost is independent of the number of shards per file. ``compact`` arrays store only the lower
    32 bits, at the cost of about one false positive per 10 ** 8 lookups. Value rows are dictionary-encoded per shard.
    """

    folder: ArrayFolder
    name: str
    shards: int
    width: int
    compact: bool = False
    per_file: int = 1

    @property
    def can_be_mapped(self) -> bool:
        """Whether each worker can memory-map all files. Shard size is bounded, so this also bounds the total size."""
        return self.shards <= self.per_file * MOST_MAPPED_FILES

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return self._bucket_of(hashes) >> self._bucket_bits

    def shard_column(self, hashes: Column) -> Column:
        """Return the Spark column equivalent of ``shard_of``, for hashes stored as signed longs."""
        return F.shiftright(F.shiftrightunsigned(hashes, 32) * self.shards, 32)

    def sort_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return the keys that order hashes within a shard. Hashes with equal keys are indistinguishable."""
        return (
            self._in_shard(hashes).view(np.uint64) << _HALF_HASH_BITS
            | self._stored(hashes)
            if self.compact
            else hashes
        )

    def packed_shard(
        self, hashes: np.ndarray, values: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Pack distinct hashes, sorted by ``sort_keys``, and their ``(width, n)`` values for ``write_file``."""
        codes = pa.array(hash_columns(*values)).dictionary_encode().indices.to_numpy()
        distinct_values = np.zeros((codes.max(initial=0) + 1, self.width))
        distinct_values[codes] = values.T
        if np.array_equal(
            downcast := distinct_values.astype(np.float32), distinct_values
        ):
            distinct_values = downcast
        return {
            "directory": np.bincount(
                self._in_shard(hashes), minlength=1 << self._bucket_bits
            ).astype(np.uint32),
            "hashes": self._stored(hashes).copy(),
            "codes": codes.astype(np.min_scalar_type(codes.max(initial=0))),
            "values": distinct_values.ravel(),
        }

    def write_file(self, shards: dict[int, dict[str, np.ndarray]]) -> None:
        """Write one file's packed ``shards``, keyed by shard id. Consumes the dict and treats missing shards as empty."""
        file_id = min(shards) // self.per_file
        empty_shard = self.packed_shard(
            np.zeros(0, np.uint64), np.zeros((self.width, 0))
        )
        file_shards = [
            shards.pop(file_id * self.per_file + i, dict(empty_shard))
            for i in range(self.per_file)
        ]
        value_offsets = lengths_to_offsets(
            [len(shard["values"]) // self.width for shard in file_shards]
        )
        arrays = {
            name: np.concatenate([shard.pop(name) for shard in file_shards])
            for name in empty_shard
        }
        arrays["directory"] = lengths_to_offsets(arrays["directory"]).astype(np.uint32)
        self.folder.write(
            f"{self.name}-{file_id}", first_values=value_offsets, **arrays
        )

    def write(self, rows: DataFrame) -> None:
        """Write a DataFrame whose first column is a unique hash and whose remaining columns are its values."""

        def write_group(table: pa.Table) -> pa.Table:
            hashes, *values = (column.to_numpy() for column in table.columns[1:])
            self.write_file(
                dict(
                    self.packed_shards(
                        hashes.view(np.uint64), np.stack(values, dtype=float)
                    )
                )
            )
            return table.select(["file"]).slice(0, 1)

        rows_with_file_id = rows.select(
            F.floor(self.shard_column(rows[0]) / self.per_file).alias("file"), "*"
        )
        run_writes(
            rows_with_file_id.groupBy("file").applyInArrow(write_group, "file long")
        )

    def packed_shards(
        self, hashes: np.ndarray, values: np.ndarray
    ) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
        """Yield each shard's id and ``packed_shard`` result. The hashes must be distinct but need not be sorted."""
        shards = self.shard_of(hashes)
        order = np.lexsort((self.sort_keys(hashes), shards))
        for indices in np.split(order, find_run_offsets(shards[order])[1:-1]):
            yield int(shards[indices[0]]), self.packed_shard(
                hashes[indices], values.take(indices, axis=1)
            )

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the values for ``hashes`` as a ``(width, n)`` array, with zeros for missing hashes."""
        buckets = self._bucket_of(hashes)
        result = np.zeros((self.width, len(hashes)))
        file_ids = buckets // (self.per_file << self._bucket_bits)
        order = np.argsort(file_ids.astype(np.uint16), kind="stable")
        file_ids = file_ids[order]
        buckets = buckets[order]
        query_hashes = self._stored(hashes)[order]
        buckets -= file_ids * (self.per_file << self._bucket_bits)
        for start, end in pairwise(find_run_offsets(file_ids).tolist()):
            if arrays := self.folder.read(f"{self.name}-{file_ids[start]}"):
                positions = _search_buckets(
                    arrays, buckets[start:end], query_hashes[start:end]
                )
                hits = np.flatnonzero(positions >= 0)
                value_indices = (
                    arrays["first_values"][buckets[start + hits] >> self._bucket_bits]
                    + arrays["codes"][positions[hits]]
                )
                result[:, order[start + hits]] = (
                    arrays["values"]
                    .reshape(-1, self.width)
                    .take(value_indices, axis=0)
                    .T
                )
        return result

    @property
    def _bucket_bits(self) -> int:
        return 15 if self.compact else 10

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> _HALF_HASH_BITS) * np.uint64(self.shards)
            >> np.uint64(32 - self._bucket_bits)
        ).view(np.int64)

    def _in_shard(self, hashes: np.ndarray) -> np.ndarray:
        return self._bucket_of(hashes) & (1 << self._bucket_bits) - 1

    def _stored(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.astype(np.uint32) if self.compact else hashes


def shards_per_file(spark: SparkSession, shards: int) -> int:
    """Choose as many shards per file as a task can hold, while still giving each core a few files to write."""
    target_files = min(4 * spark.sparkContext.defaultParallelism, MOST_MAPPED_FILES)
    return min(math.ceil(shards / target_files), MOST_SHARDS_PER_FILE)


def create_array_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> ArrayFolder:
    """Create a uniquely named folder in ``parent`` (default: scratch space)."""
    folder = (
        resolve_location(spark, parent) if parent else get_scratch_root(spark)
    ) / f"{label}-{generate_unique_name()}"
    folder.make_folder()
    return ArrayFolder(folder.for_tasks())


def open_array_folder(spark: SparkSession, path: str) -> ArrayFolder:
    """Open a completed folder written by this or an earlier Spark application."""
    return ArrayFolder(resolve_location(spark, path).for_tasks())


def run_writes(df: DataFrame) -> None:
    """Execute a plan whose tasks write files as a side effect, discarding its output rows."""
    df.write.format("noop").mode("append").save()


def _open_arrays(folder: TaskLocation, name: str) -> dict[str, np.ndarray]:
    if not (file := folder / name).exists():
        if not folder.exists():
            raise FileNotFoundError(f"This worker cannot reach {folder.path}.")
        return {}
    is_local = isinstance(folder.filesystem, LocalFileSystem)
    with (
        pa.memory_map(file.path)
        if is_local
        else folder.filesystem.open_input_file(file.path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {key: batch[key].flatten().to_numpy() for key in batch.schema.names}


def _search_buckets(
    arrays: dict[str, np.ndarray], buckets: np.ndarray, query_hashes: np.ndarray
) -> np.ndarray:
    """Return each query hash's position, or -1 if missing, using a vectorized binary search within its bucket."""
    directory = arrays["directory"]
    hashes = arrays["hashes"]
    first = directory.take(buckets).astype(np.int64)
    last = directory.take(buckets + 1).astype(np.int64) - 1
    positions = first
    for power in reversed(range(int((last - first).max(initial=0)).bit_length())):
        probe = np.minimum(positions + (1 << power), last)
        positions = np.where(
            hashes.take(probe, mode="clip") <= query_hashes, probe, positions
        )
    return np.where(
        (first <= last) & (hashes.take(positions, mode="clip") == query_hashes),
        positions,
        -1,
    )
