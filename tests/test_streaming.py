"""Tests that each stream matches its batch result despite out-of-order input and a mid-batch failure."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.catalog import jobs
from rollbook.storage.keyed_table import KeyedTable
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    append_to_table,
    snapshot_folder,
    write_tables,
)

# (job name, source table, table whose completed write triggers the injected failure)
STREAMS = [
    ("stream_export_bundle", "timetable_files", "current_saves"),
    ("stream_class_code_alerts", "timetable_files", "class_code_alerts"),
    ("stream_change_validation", "lesson_changes", "accepted_changes"),
    ("stream_class_rolls", "lesson_changes", "head_counts"),
    ("stream_class_rolls", "lesson_changes", "current_lessons"),
    ("stream_daily_changes", "lesson_changes", "daily_changes"),
    ("stream_edit_sessions", "lesson_changes", "edit_sessions"),
    ("stream_class_moves", "lesson_changes", "changes"),
]


@pytest.mark.parametrize("name, source, stop_after", STREAMS)
def test_stream_recovers_from_mid_batch_failure(
    spark, tmp_path, monkeypatch, name, source, stop_after
):
    tables = generate_edge_case_tables()
    rows = tables[source]
    data_dir = write_tables(tmp_path / "in", tables | {source: rows[0::3]})

    def run_stream():
        return jobs()[name](spark, data_dir, str(tmp_path / "out"))

    def replace_then_fail(table, *args, original_replace=KeyedTable.replace, **kwargs):
        original_replace(table, *args, **kwargs)
        if table.location.uri.endswith(f"/{stop_after}"):
            raise InterruptedError("stopped by the test")

    run_stream()
    append_to_table(data_dir, source, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(KeyedTable, "replace", replace_then_fail)
        run_stream()
    append_to_table(data_dir, source, rows[2::3])
    assert_matches_sql(run_stream(), data_dir, name)


def test_validation_writes_codes_only_for_changed_terms(spark, tmp_path):
    tables = generate_edge_case_tables()
    data_dir = write_tables(tmp_path / "in", tables)
    codes_dir = tmp_path / "out/change_validation"

    def run_stream():
        return jobs()["stream_change_validation"](
            spark, data_dir, str(tmp_path / "out")
        )

    run_stream()
    before = snapshot_folder(codes_dir)
    run_stream()
    assert snapshot_folder(codes_dir) == before

    change = tables["lesson_changes"][0] | {
        "change_id": -1,
        "student_code": "newcomer",
        "change_kind": "add",
    }
    append_to_table(data_dir, "students", [change | {"student_pos": -1}])
    append_to_table(data_dir, "lesson_changes", [change])
    assert_matches_sql(run_stream(), data_dir, "stream_change_validation")
    new_files = (
        pq.ParquetFile(path)
        for path in snapshot_folder(codes_dir).keys() - before
        if path.suffix == ".parquet"
    )
    terms = {
        (row["school_number"], row["semester"])
        for file in new_files
        for row in file.read().to_pylist()
    }
    assert terms == {(change["school_number"], change["semester"])}
