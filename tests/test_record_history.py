"""Tests that record history is independent of the arrival order and batching of saves."""

import random
from collections import Counter

import pytest

from rollbook.intake.history import RecordHistory
from rollbook.operators import shards
from tests.sample_school import build_timetable_json, save
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_input_df,
    physical_plan,
    snapshot_folder,
    write_tables,
)


def test_late_saves_split_and_extend_intervals_and_replay_is_idempotent(
    spark, tmp_path
):
    ada, bo = ("S1", None, "A B"), ("S2", "", "B")
    initial_saves = [
        save(1, 41, 1, build_timetable_json(students=[ada]), day=1),
        save(4, 41, 1, build_timetable_json(students=[bo, ada]), day=9),
    ]
    late_saves = [
        save(3, 41, 1, build_timetable_json(students=[ada, bo, ada]), day=9),
        save(2, 41, 1, "{ cut off", day=5),
    ]
    history = RecordHistory(spark, tmp_path)

    def read_intervals():
        return history.read(41, 2025).select(
            "student_code", "copies", "from_file_id", "to_file_id"
        )

    history.apply(create_input_df(spark, "timetable_files", initial_saves))
    assert_rows_equal(read_intervals(), [("S1", 1, 1, None), ("S2", 1, 4, None)])
    history.apply(
        create_input_df(spark, "timetable_files", late_saves + initial_saves[:1])
    )
    assert_rows_equal(
        read_intervals(),
        [("S1", 1, 1, 3), ("S1", 2, 3, 4), ("S1", 1, 4, None), ("S2", 1, 3, None)],
    )

    before = snapshot_folder(tmp_path)
    history.apply(create_input_df(spark, "timetable_files", initial_saves + late_saves))
    assert snapshot_folder(tmp_path) == before


@pytest.mark.parametrize(
    "set_aside", [False, True], ids=["ordinary school", "large school"]
)
def test_tracks_duplicate_counts_of_all_null_records_and_ignores_redeliveries(
    spark, tmp_path, monkeypatch, settings, set_aside
):
    if set_aside:
        monkeypatch.setattr(shards, "size_limit", lambda total, count: 0)
    copies_by_file_id = {1: 2, 2: 3, 3: 3, 4: 1, 5: 0, 6: 1}
    saves = {
        n: save(n, 41, 1, build_timetable_json(slots=[(None, None)] * count), day=n)
        for n, count in copies_by_file_id.items()
    }
    history = RecordHistory(spark, tmp_path)
    for batch in ([1, 1, 3, 6], [2, 3, 4, 4, 5]):
        history.apply(
            create_input_df(spark, "timetable_files", [saves[n] for n in batch])
        )
    intervals_df = history.read().select("copies", "from_file_id", "to_file_id")
    assert_rows_equal(intervals_df, [(2, 1, 2), (3, 2, 4), (1, 4, 5), (1, 6, None)])

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Sort" not in physical_plan(history.read())


def test_out_of_order_batches_match_reference_sql(spark, tmp_path):
    rng, saves = random.Random(8), []
    students = [
        '{"StudentLessons": %s}' % lessons
        for lessons in ("null", "[]", "[null]", '[{"ClassCode": "A"}, {}]')
    ]
    for file_id in range(120):
        students_json = ", ".join(
            Counter(
                {student: rng.choice([0, 1, 1, 1, 1, 2]) for student in students}
            ).elements()
        )
        text = build_timetable_json(slots=[("c", None)] * (file_id % 9 > 0)).replace(
            '"Students": []', f'"Students": [{students_json}]'
        )
        saves.append(
            save(
                file_id,
                rng.choice([41, 41, 41, 42]),
                rng.choice([1, 2]),
                text,
                day=rng.randint(1, 20),
            )
        )
    saves.append(
        save(500, 43, 1, build_timetable_json(slots=[("only in the first batch", "t")]))
    )

    history = RecordHistory(spark, tmp_path / "out")
    for batch in (saves[80:], saves[:50], saves[40:90]):
        history.apply(create_input_df(spark, "timetable_files", batch))
    data_dir = write_tables(tmp_path / "in", {"timetable_files": saves})
    assert_matches_sql(history.read(), data_dir, "timetable_record_history")
