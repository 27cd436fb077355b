"""Tests for selecting the latest valid timetable saves. All files, including the corrupt ones, are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from rollbook.intake import deliveries
from tests.support import assert_rows_equal, create_input_df
from tests.test_data_movement import each_write, rows_shuffled_by

SCHOOLS, SAVES = 70, 5


@pytest.fixture
def files(spark):
    """Return files where each school's last save is truncated and all but its first are delivered twice."""
    text = json.dumps(
        {"Teachers": [], "ClassNames": [], "Timetable": [], "Students": []}
    )
    rows = [
        {
            "file_id": school * SAVES + save,
            "school_number": school,
            "file_name": "TTD_2025_S1.tfx",
        }
        | {
            "saved_at": datetime(2025, 3, 1 + save, tzinfo=UTC),
            "json_text": text[:9] if save == SAVES - 1 else text,
        }
        for school in range(SCHOOLS)
        for save in (*range(SAVES), *range(1, SAVES))
    ]
    return create_input_df(spark, "timetable_files", rows).coalesce(1)


def test_save_selection_does_not_shuffle_documents(files, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with each_write(rows_shuffled_by) as shuffle_counts:
        deliveries.ingest_files(files)
    assert sum(shuffle_counts) < 3 * SCHOOLS


@pytest.mark.parametrize("most_words", [0, 1000], ids=["shuffled", "broadcast"])
def test_keeps_latest_valid_save_and_all_rejected_saves_without_duplicates(
    files, monkeypatch, most_words
):
    monkeypatch.setattr(deliveries, "MOST_BROADCAST_WORDS", most_words)
    result = deliveries.ingest_files(files)
    assert_rows_equal(
        result.current.select("file_id"),
        [(school * SAVES + SAVES - 2,) for school in range(SCHOOLS)],
    )
    assert_rows_equal(
        result.rejected.select("file_id"),
        [(school * SAVES + SAVES - 1,) for school in range(SCHOOLS)],
    )
