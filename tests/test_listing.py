"""Tests for listing and reading folders in executor tasks."""

import os
from datetime import UTC, datetime

import pytest

from rollbook.sources.folders import read_timetable_folder
from rollbook.storage import task_files
from tests.support import assert_rows_equal

SAVED_AT = datetime(2025, 3, 1, 9, 30, tzinfo=UTC)


def write_files(root, contents):
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content)
        os.utime(root / name, (0, SAVED_AT.timestamp()))
    return root


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert read_timetable_folder(spark, tmp_path).collect() == []
    with pytest.raises(FileNotFoundError):
        read_timetable_folder(spark, tmp_path / "missing")


def test_folder_read_avoids_driver_listing_and_partitions_by_file_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_files, "BYTES_PER_TASK", 1 << 20)
    contents = {
        f"{school}/TTD_2025_S1.tfx": " " * 100_000 * school for school in range(12)
    }
    files = read_timetable_folder(spark, write_files(tmp_path, contents))
    assert not [name for name in files.inputFiles() if name.endswith(".tfx")]
    assert files.rdd.getNumPartitions() == 8
    expected = [(school, 100_000 * school, SAVED_AT) for school in range(12)]
    assert_rows_equal(
        files.selectExpr("school_number", "length(json_text)", "saved_at"), expected
    )
