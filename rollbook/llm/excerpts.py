"""Distributed lookups in hash arrays that are too large to memory-map on every worker.

Texts are hash-partitioned into small *parts*. Each part deduplicates the hashes it requests, so frequent words do not
become hot keys. Requests are shuffled to the task that opens the corresponding file, and the responses are shuffled
back to form the part's *excerpt*: the subset of entries it uses in place of the full map. Each task opens only its own
file, and nothing is broadcast.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.blocks import (
    BLOCK_SCHEMA,
    ShardTables,
    pool_rows,
    coalesce_tables,
    reduce_shard_ranges,
    reduce_shards,
    shard_count,
    stack_columns,
    to_blocks,
)
from rollbook.llm.columns import columns_except
from rollbook.llm.mapped_arrays import HashArrays
from rollbook.llm.texts import SLICE_BYTES, sanitized_text
from rollbook.storage.scratch import materialize

# Either ``HashArrays.lookup`` or an equivalent function backed by a part's excerpts.
Lookup = Callable[[HashArrays, np.ndarray], np.ndarray]

_EXCERPT_SCHEMA = "part long, name string, entries binary"
_ENTRIES_PER_ROW = 1 << 12


@dataclass(frozen=True)
class TextParts:
    """Partitioned texts and the ``excerpts`` fetched for them so far.

    ``rows`` is materialized and has the columns ``part``, ``text`` and ``row`` (the original row as a struct).
    """

    rows: DataFrame
    count: int
    excerpts: DataFrame

    @classmethod
    def of(cls, docs_df: DataFrame) -> "TextParts":
        num_parts = shard_count(docs_df, SLICE_BYTES)
        part = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(num_parts)
        ).alias("part")
        rows = materialize(
            docs_df.select(part, F.struct(*columns_except(docs_df, [])).alias("row")),
            "parts",
        )
        rows = rows.withColumn("text", F.col("row.text")).withColumn(
            "text", sanitized_text()
        )
        return cls(
            rows, num_parts, docs_df.sparkSession.createDataFrame([], _EXCERPT_SCHEMA)
        )

    def fetching(
        self, *specs: tuple[HashArrays, Callable[[pa.StringArray, Lookup], np.ndarray]]
    ) -> "TextParts":
        """Return a copy with additional excerpts.

        Each spec pairs a map with a function that extracts the hashes to look up from a part's texts.
        """
        return replace(
            self,
            excerpts=reduce(
                DataFrame.union, (self._fetch(*spec) for spec in specs), self.excerpts
            ),
        )

    def to_blocks(
        self, func: Callable[[pa.StringArray, Lookup], pa.RecordBatch]
    ) -> DataFrame:
        """Apply ``func`` to each part's texts and return the resulting blocks."""
        return self._apply(
            self.rows.drop("row"),
            lambda rows, lookup: pa.table(func(_get_text_array(rows), lookup)),
            BLOCK_SCHEMA,
        )

    def add_columns(
        self,
        columns_ddl: str,
        compute: Callable[[pa.StringArray, Lookup], Sequence[np.ndarray]],
    ) -> DataFrame:
        """Return the original rows with the columns in ``columns_ddl`` added, replacing any with the same name."""
        new_fields = StructType.fromDDL(columns_ddl)
        schema = to_arrow_schema(new_fields)

        def compute_columns(rows: pa.Table, lookup: Lookup) -> pa.Table:
            return pa.table(
                compute(_get_text_array(rows), lookup), schema=schema
            ).append_column("row", rows["row"])

        enriched_df = self._apply(
            self.rows,
            compute_columns,
            StructType([*new_fields, self.rows.schema["row"]]),
        )
        passthrough_columns = [
            name
            for name in self.rows.select("row.*").columns
            if name.lower() not in new_fields.names
        ]
        return enriched_df.select(
            *(F.col("row")[name].alias(name) for name in passthrough_columns),
            *new_fields.names
        )

    def _apply(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table, Lookup], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        cogrouped = rows.groupBy("part").cogroup(self.excerpts.groupBy("part"))
        return cogrouped.applyInArrow(
            lambda part_rows, excerpts: func(part_rows, _make_lookup(excerpts)), schema
        )

    def _fetch(
        self,
        arrays: HashArrays,
        extract_hashes: Callable[[pa.StringArray, Lookup], np.ndarray],
    ) -> DataFrame:
        num_parts = self.count

        def build_requests(rows: pa.Table, lookup: Lookup) -> pa.Table:
            hashes = np.unique(extract_hashes(_get_text_array(rows), lookup))
            requests = stack_columns(
                hashes, np.full(len(hashes), rows["part"][0].as_py())
            )
            return pa.table(to_blocks(requests, arrays.shard_of(hashes), arrays.shards))

        def serve_requests(shard_tables: ShardTables) -> Iterator[pa.RecordBatch]:
            local_arrays = replace(arrays, folder=replace(arrays.folder))
            for hashes, part_ids in coalesce_tables(
                (table for _, tables in shard_tables for table in tables),
                pool_rows(num_parts),
            ):
                yield to_blocks(
                    stack_columns(
                        hashes,
                        *local_arrays.lookup(hashes.view(np.uint64)).view(np.int64)
                    ),
                    part_ids,
                    num_parts,
                )

        def build_excerpt(part: int, table: np.ndarray) -> Iterator[pa.RecordBatch]:
            chunks = [
                chunk.tobytes()
                for chunk in np.array_split(
                    table.T, 1 + table.shape[1] // _ENTRIES_PER_ROW
                )
            ]
            yield pa.RecordBatch.from_pylist(
                [
                    {"part": part, "name": arrays.name, "entries": chunk}
                    for chunk in chunks
                ]
            )

        requests_df = self._apply(self.rows.drop("row"), build_requests, BLOCK_SCHEMA)
        return reduce_shards(
            reduce_shard_ranges(
                requests_df, arrays.shards, arrays.per_file, serve_requests
            ),
            num_parts,
            build_excerpt,
            _EXCERPT_SCHEMA,
        )


def _get_text_array(rows: pa.Table) -> pa.StringArray:
    return rows["text"].combine_chunks().cast(pa.string())


def _make_lookup(excerpts: pa.Table) -> Lookup:
    @cache
    def load_entries(name: str, width: int) -> np.ndarray:
        chunks = (
            excerpts["entries"].filter(pc.equal(excerpts["name"], name)).to_pylist()
        )
        entries = np.frombuffer(b"".join(chunks), np.uint64).reshape(-1, 1 + width)
        return entries[np.argsort(entries[:, 0])].T.copy()

    def lookup(arrays: HashArrays, hashes: np.ndarray) -> np.ndarray:
        entries = load_entries(arrays.name, arrays.width)
        return (
            entries[1:].view(np.float64).take(entries[0].searchsorted(hashes), axis=1)
        )

    return lookup
