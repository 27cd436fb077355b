"""Helpers for building test inputs and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.catalog import get_reference_sql
from rollbook.sources.tables import SCHEMAS


def create_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using an input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_input_df(spark, table_name, rows):
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def append_to_table(data_dir, table_name, rows):
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, tables):
    """Write every input table to a data directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_to_table(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir, query_name):
    """Run the named reference SQL query and return its result."""
    return run_duckdb_query(data_dir, get_reference_sql(query_name))


def to_row_multiset(rows):
    """Convert a DataFrame or Arrow table to a multiset of rows, ignoring order but counting duplicates."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return Counter(tuple(map(_to_hashable, row.values())) for row in table.to_pylist())


def assert_rows_equal(actual, expected):
    assert to_row_multiset(actual) == Counter(expected)


def assert_matches_sql(actual, data_dir, query_name):
    """Assert that columns and rows match the reference query's result, which must not be empty."""
    expected = run_reference_sql(data_dir, query_name)
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    actual_rows = to_row_multiset(actual)
    expected = to_row_multiset(expected)
    assert list(actual_rows - expected)[:5] == list(expected - actual_rows)[:5] == []


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def get_scan_row_counts(rows):
    """Return the row count of each Parquet scan. The DataFrame must already have been collected."""

    def collect_scan_counts(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return collect_scan_counts(node.executedPlan())
        if name.endswith("QueryStage"):
            return collect_scan_counts(node.plan())
        if name.startswith("Scan parquet"):
            return [node.metrics().apply("numOutputRows").value()]
        return [
            count
            for i in range(node.children().size())
            for count in collect_scan_counts(node.children().apply(i))
        ]

    return collect_scan_counts(rows._jdf.queryExecution().executedPlan())


def snapshot_folder(folder):
    """Map every file under a folder to its content and modification time."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in files}


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
