"""Merge-on-read Parquet tables that support upserts by key without rewriting other keys.

Spark's overwrite is not atomic, so each write adds a folder of Parquet files and then commits a versioned manifest
(a receipt) listing the active folders. For each key, readers use the rows from the latest folder that contains it::

    enrolments/_receipts/00000002.json
    enrolments/00000002-<id>/school_year=2025/school_group=4/part-....parquet

Schools are hashed into 4,096 buckets, which map to ``spark.rollbook.schoolGroups`` partitions. Files are sorted
by bucket, so filtering by school prunes other partitions and skips the Parquet pages of other buckets.
"""

import logging
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.joins import semi_join, splittable_join
from rollbook.storage.files import Location, resolve_location
from rollbook.storage.task_files import generate_unique_name

log = logging.getLogger(__name__)

SCHOOL_BUCKETS = 4096
ROWS_PER_PAGE = 2000

# Writer tasks per output partition. Spark adds more if a shuffle partition or a single key is oversized.
WRITERS_PER_PARTITION = 2

# Tiered compaction: every 8th write merges the previous 7, every 64th the previous 63, and so on.
MERGE_EVERY = 8


@dataclass(frozen=True)
class Vicinity:
    """The years and buckets of a set of keys, computed once to prune reads of several tables via ``around``."""

    years: Sequence[int]
    buckets: Sequence[int]

    @classmethod
    def of(cls, keys: DataFrame) -> "Vicinity":
        """Collect the distinct years and buckets of ``keys``, which must have school and year columns."""
        return cls(
            *keys.agg(
                F.collect_set("school_year"),
                F.collect_set(_bucket(F.col("school_number"))),
            ).first()
        )

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Filter any table with school and year columns to these years and buckets."""
        df = table.withColumn("_bucket", _bucket(F.col("school_number")))
        return df.where(
            _in_predicate("school_year", self.years)
            & _in_predicate("_bucket", self.buckets)
        ).drop("_bucket")

    def places(self, school_groups: int) -> dict[str, Iterable[int]]:
        """Return the partition and bucket values to scan in a table with the given number of ``school_groups``."""
        groups = {bucket % school_groups for bucket in self.buckets}
        return {
            "school_year": self.years,
            "school_group": groups,
            "school_bucket": self.buckets,
        }


class KeyedTable:
    """A single-writer table. A ``key`` may have any number of rows and must not be null.

    Set ``few_keys`` when there are few keys with many rows each: reads then use a shuffle hash join, which holds each
    task's keys in memory and avoids sorting the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        few_keys: bool = False,
    ):
        self.spark = spark
        self.location = resolve_location(spark, path)
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.key = list(key)
        self.few_keys = few_keys

    def is_written(self) -> bool:
        """Return whether any write has been committed."""
        return self._receipt()["version"] > 0

    def read(
        self, school_number: int | None = None, school_year: int | None = None
    ) -> DataFrame:
        """Return the current rows. Filtering by school or year prunes the scan to matching partitions and buckets."""
        manifest, values = self._receipt(), {
            "school_number": school_number,
            "school_year": school_year,
        }
        values = {
            name: F.lit(value) for name, value in values.items() if value is not None
        }
        filters = [
            F.col(name) == value
            for name, value in (values | _partition_columns(values, manifest)).items()
        ]
        return self._current_rows(self._scan(manifest["folders"], filters))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys``, scanning only the years and buckets of those keys."""
        return self._current_rows(self._scan_around(keys), keys)

    def around(self, keys: DataFrame | Vicinity) -> DataFrame:
        """Return all current rows in the years and buckets of ``keys``, for callers that do their own join."""
        return self._current_rows(self._scan_around(keys))

    def replace(
        self,
        rows: DataFrame,
        keys: DataFrame | None = None,
        batch_id: int | None = None,
        regroup: bool = True,
    ) -> None:
        """Atomically upsert ``rows``, replacing all existing rows for their keys.

        ``keys`` lists additional keys to replace; those with no match in ``rows`` are deleted.
        A write whose ``batch_id`` is not greater than the last committed one is a replay and is skipped.
        If ``rows`` is already evenly partitioned, ``regroup=False`` skips the shuffle at the cost of more files.
        """
        manifest = self._receipt()
        if batch_id is not None:
            if batch_id <= manifest["last_batch_id"]:
                return
            manifest["last_batch_id"] = batch_id
        updates = rows.select(
            *(F.col(f.name).cast(f.dataType) for f in self.schema),
            F.lit(True).alias("is_row"),
        )
        if keys is not None:
            # A tombstone hides its key's rows in older folders.
            tombstones = keys.select(*self.key, F.lit(False).alias("is_row"))
            updates = updates.unionByName(tombstones, allowMissingColumns=True)

        version, compaction_span = manifest["version"] + 1, 1
        while version % (compaction_span * MERGE_EVERY) == 0:
            compaction_span *= MERGE_EVERY
        retained_folders = [
            name
            for name in manifest["folders"]
            if int(name[:8]) <= version - compaction_span
        ]
        updates = self._newest_per_key(
            [*self._scan(manifest["folders"][len(retained_folders) :]), updates]
        )
        folder = f"{version:08d}-{generate_unique_name()}"
        self._write(
            updates if retained_folders else updates.where("is_row"),
            folder,
            manifest,
            regroup,
        )
        self._receipt_file(version).write_json(
            manifest | {"version": version, "folders": [*retained_folders, folder]}
        )
        log.info("Wrote version %d of %s", version, self.location.uri)

    def folders_in_use(self) -> list[str]:
        """Return the names of the active data folders. Other data folders can be deleted between writes."""
        return self._receipt()["folders"]

    def _receipt(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so exponential search finds it without a listing."""
        upper_bound = 1
        while self._receipt_file(upper_bound).exists():
            upper_bound *= 2
        if version := bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not self._receipt_file(n).exists(),
        ):
            return self._receipt_file(version).read_json()
        num_groups = int(self.spark.conf.get("spark.rollbook.schoolGroups", "8"))
        return {
            "version": 0,
            "folders": [],
            "last_batch_id": -1,
            "school_groups": num_groups,
        }

    def _receipt_file(self, version: int) -> Location:
        return self.location / "_receipts" / f"{version:08d}.json"

    def _write(
        self, updates: DataFrame, folder: str, manifest: dict, regroup: bool
    ) -> None:
        layout_cols = _partition_columns(
            {name: F.col(name) for name in self.key}, manifest
        )
        partition_cols = [name for name in layout_cols if name != "school_bucket"]
        df = updates.withColumns(layout_cols)
        if regroup:
            df = df.withColumn(
                "_writer", F.pmod(F.hash(*self.key), F.lit(WRITERS_PER_PARTITION))
            )
            df = df.hint("rebalance", *partition_cols, "_writer").drop("_writer")
        sorted_df = df.sortWithinPartitions(*layout_cols)
        writer = sorted_df.write.partitionBy(*partition_cols).option(
            "parquet.page.row.count.limit", ROWS_PER_PAGE
        )
        writer.parquet((self.location / folder).uri)

    def _scan_around(self, keys: DataFrame | Vicinity) -> list[DataFrame]:
        manifest = self._receipt()
        if not manifest["folders"]:
            return []
        if isinstance(keys, Vicinity):
            filters = keys.places(manifest["school_groups"])
        else:
            layout_cols = _partition_columns(
                {name: F.col(name) for name in keys.columns}, manifest
            )
            filters = (
                keys.agg(
                    *(
                        F.collect_set(col).alias(name)
                        for name, col in layout_cols.items()
                    )
                )
                .first()
                .asDict()
            )
        return self._scan(
            manifest["folders"],
            [_in_predicate(name, values) for name, values in filters.items()],
        )

    def _scan(
        self, folders: Sequence[str], filters: Sequence[Column] = ()
    ) -> list[DataFrame]:
        reader = self.spark.read.schema(
            f"{self.schema.toDDL()}, is_row boolean, school_bucket int, school_group int"
        )
        scans = (
            reduce(DataFrame.where, filters, reader.parquet((self.location / name).uri))
            for name in folders
        )
        return [scan.drop("school_bucket", "school_group") for scan in scans]

    def _current_rows(
        self, writes: Sequence[DataFrame], keys: DataFrame | None = None
    ) -> DataFrame:
        if not writes:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self._newest_per_key(writes, keys)
            .where("is_row")
            .select(*self.schema.names)
        )

    def _newest_per_key(
        self, writes: Sequence[DataFrame], keys: DataFrame | None = None
    ) -> DataFrame:
        """Merge ``writes``, ordered oldest first, keeping the rows from each key's latest write.

        The oldest and largest write is only filtered, never aggregated.
        """
        indexed_writes = [
            write.withColumn("_write", F.lit(index))
            for index, write in enumerate(writes)
        ]
        rows = reduce(DataFrame.unionByName, indexed_writes)
        if keys is not None:
            rows = semi_join(rows, keys, keys.columns)
        if len(writes) > 1:
            deltas = reduce(DataFrame.unionByName, indexed_writes[1:])
            latest_writes = deltas.groupBy(*self.key).agg(
                F.max("_write").alias("_newest")
            )
            if self.few_keys:
                latest_writes = latest_writes.hint("shuffle_hash")
            rows = splittable_join(rows, latest_writes, self.key, "left").where(
                "_write = coalesce(_newest, 0)"
            )
        return rows.drop("_write", "_newest")


def _partition_columns(values: dict[str, Column], manifest: dict) -> dict[str, Column]:
    """Derive partition and bucket columns from the year and school in ``values``, where present."""
    layout_cols = (
        {"school_year": values["school_year"]} if "school_year" in values else {}
    )
    if "school_number" in values:
        bucket = _bucket(values["school_number"])
        layout_cols |= {
            "school_group": bucket % manifest["school_groups"],
            "school_bucket": bucket,
        }
    return layout_cols


def _bucket(school_number: Column) -> Column:
    return F.pmod(F.hash(school_number.cast("long")), F.lit(SCHOOL_BUCKETS))


def _in_predicate(name: str, values: Iterable[int]) -> Column:
    return F.expr(f"{name} IN ({', '.join(map(str, values)) or 'NULL'})")
