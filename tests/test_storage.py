"""Tests for scratch storage, keyed tables and the upload folder."""

import random

import pytest
from rollbook.keys import SCHOOL_YEAR
from rollbook.storage import keyed_table
from rollbook.storage.files import Location
from rollbook.storage.keyed_table import KeyedTable
from rollbook.storage.scratch import materialize, scratch_scope
from rollbook.storage.task_files import repartition_across_cores
from tests.support import assert_rows_equal, get_scan_row_counts, snapshot_folder

SCHEMA = "school_number bigint, school_year int, value string"


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark) as scope:
        scoped_df = materialize(spark.range(2), "inside")
        assert all(
            scope.uri.removeprefix("file:") in file for file in scoped_df.inputFiles()
        )
    assert not scope.exists()
    assert unscoped_df.count() == 3


def test_repartition_across_cores_is_not_coalesced(spark):
    df = repartition_across_cores(spark.range(100).groupBy("id").count(), ["id"])
    assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism > 1


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(spark, tmp_path / "a table", SCHEMA, SCHOOL_YEAR)

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: spark.createDataFrame(list(values), SCHEMA)

    def test_is_empty_until_written(self, table, rows):
        assert not table.is_written()
        assert_rows_equal(table.read(), [])
        table.replace(rows())
        assert table.is_written()
        assert_rows_equal(table.read(), [])

    def test_replaces_and_deletes_keys_without_modifying_existing_files(
        self, table, rows, tmp_path
    ):
        table.replace(
            rows(
                (1, 2024, "a"),
                (1, 2025, "b"),
                (1, 2025, "b"),
                (2, 2025, "c"),
                (3, 2025, None),
            )
        )
        before = snapshot_folder(tmp_path)
        table.replace(
            rows((1, 2025, "new"), (1, 2025, "new")),
            keys=rows((1, 2025, ""), (2, 2025, "")),
        )
        assert_rows_equal(
            table.read(),
            [(1, 2024, "a"), (1, 2025, "new"), (1, 2025, "new"), (3, 2025, None)],
        )
        assert before.items() <= snapshot_folder(tmp_path).items()

    def test_prunes_pages_by_school_and_year(self, spark, table, rows, monkeypatch):
        monkeypatch.setattr(keyed_table, "ROWS_PER_PAGE", 100)
        key_exprs = (
            "1000 + id % 1400 AS school_number",
            "2024 + id div 70000 AS school_year",
        )
        table.replace(spark.range(140_000).selectExpr(*key_exprs, "'a' AS value"))
        for result_df in (
            table.read(1234, 2025),
            table.lookup(rows((1234, 2025, "")).drop("value")),
        ):
            assert result_df.collect() == [(1234, 2025, "a")] * 50
            assert 50 <= sum(get_scan_row_counts(result_df)) <= 300

    def test_skips_replayed_batch(self, table, rows):
        table.replace(rows((1, 2025, "first")), batch_id=0)
        table.replace(rows((1, 2025, "replayed")), batch_id=0)
        assert_rows_equal(table.read(), [(1, 2025, "first")])

    def test_ignores_uncommitted_write(self, table, rows, monkeypatch):
        table.replace(rows((1, 2025, "kept")))
        with monkeypatch.context() as patch, pytest.raises(AttributeError):
            patch.delattr(Location, "write_json")
            table.replace(rows((1, 2025, "lost")))
        table.replace(rows((2, 2025, "later")))
        assert_rows_equal(table.read(), [(1, 2025, "kept"), (2, 2025, "later")])

    def test_compaction_preserves_rows(self, table, rows, monkeypatch):
        monkeypatch.setattr(keyed_table, "MERGE_EVERY", 2)
        table.replace(rows((1, 2025, "a"), (2, 2025, "b"), (3, 2025, "c")))
        for value in "def":
            table.replace(rows((1, 2025, value)))
        table.replace(rows(), keys=rows((2, 2025, "")))
        table.replace(rows((4, 2025, "g")))
        assert_rows_equal(
            table.read(), [(1, 2025, "f"), (3, 2025, "c"), (4, 2025, "g")]
        )
        assert [int(folder[:8]) for folder in table.folders_in_use()] == [4, 6]
