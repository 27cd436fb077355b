"""Tests that applying lesson changes is idempotent and independent of how they are batched."""

import pytest

from rollbook.changes.current_lessons import CurrentLessons
from rollbook.changes.events import split_into_arrival_batches
from rollbook.changes.history import LessonHistory
from rollbook.sources.tables import read_table
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    create_input_df,
    run_duckdb_query,
    to_row_multiset,
)


@pytest.fixture
def newest_first(spark):
    """Return out-of-order batches: the later half of the changes, the earlier half, then the later half replayed."""
    changes = sorted(
        generate_edge_case_tables()["lesson_changes"],
        key=lambda change: change["changed_at"],
    )
    earlier = changes[: len(changes) // 2]
    later = changes[len(changes) // 2 :]
    return [
        create_input_df(spark, "lesson_changes", batch)
        for batch in (later, earlier, later)
    ]


def test_arrival_batches_contain_each_change_once_in_order(spark, odd_dir):
    changes = read_table(spark, odd_dir, "lesson_changes")
    batches = [
        sorted(row.received_at for row in batch.collect())
        for batch in split_into_arrival_batches(changes, 4)
    ]
    assert len(batches) == 4
    assert sum(batches, []) == sorted(row.received_at for row in changes.collect())


def test_merge_handles_late_and_replayed_batches(
    spark, odd_dir, newest_first, tmp_path
):
    for batch in newest_first:
        lessons = CurrentLessons(spark, tmp_path)
        lessons.open(read_table(spark, odd_dir, "students"))
        lessons.merge(batch)
    assert_matches_sql(lessons.read(), odd_dir, "lesson_change_merge")

    invalid_changes_sql = """
        SELECT DISTINCT change_id, if(change_kind IN ('add', 'drop'), 'missing_code', 'bad_kind')
        FROM lesson_changes
        WHERE (change_kind IN ('add', 'drop') AND student_code || class_code IS NOT NULL) IS NOT TRUE
    """
    quarantined = lessons.quarantine.read().select("change_id", "problem")
    assert to_row_multiset(quarantined) == to_row_multiset(
        run_duckdb_query(odd_dir, invalid_changes_sql)
    )


def test_late_changes_correct_stored_history_intervals(
    spark, odd_dir, newest_first, tmp_path
):
    for batch in newest_first:
        history = LessonHistory(spark, tmp_path)
        history.open(read_table(spark, odd_dir, "students"))
        history.apply(batch)
    assert_matches_sql(history.table.read(), odd_dir, "lesson_history")
