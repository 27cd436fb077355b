"""Tests for detecting saves with data loss. All timetables, including the malformed one, are synthetic."""

import pytest

from rollbook.intake.deliveries import parse_valid_saves
from rollbook.intake.suspects import MEASURES, find_suspect_saves, compute_save_metrics
from tests.sample_school import SEMESTER_1, build_timetable_json, save
from tests.support import assert_rows_equal, create_input_df


def build_single_class_timetable(student_count, teacher_id=1):
    return build_timetable_json(
        teachers=[(teacher_id, "WRE", "Ada", "Wren", "Ms")],
        classes=[(1, "11ENGA", "ENG", "1ENG10")],
        slots=[(1, 1)],
        students=[(f"S{index}", None, "11ENGA") for index in range(student_count)],
    )


def build_save_history(school, *payloads):
    return [
        save(10 * school + day, school, 1, payload, day=day)
        for day, payload in enumerate(payloads, start=1)
    ]


def load_good_saves(spark, files):
    return parse_valid_saves(create_input_df(spark, "timetable_files", files))


def test_metrics_count_duplicate_slots_and_one_row_per_class_teacher(spark):
    assert_rows_equal(
        compute_save_metrics(
            load_good_saves(spark, build_save_history(1, SEMESTER_1))
        ).select(*MEASURES),
        [(8, 6, 10, 5, 6)],
    )


def test_compares_each_save_with_largest_previous_save(spark):
    exactly_half = build_save_history(
        1, build_single_class_timetable(8), build_single_class_timetable(4)
    )
    gradual_decline = build_save_history(
        2,
        build_single_class_timetable(9),
        build_single_class_timetable(5),
        build_single_class_timetable(4),
        build_single_class_timetable(3),
    )
    single_empty_save = build_save_history(3, build_timetable_json())
    recovered = build_save_history(
        4,
        build_single_class_timetable(8),
        build_timetable_json(),
        build_single_class_timetable(8),
        "not JSON",
    )
    teacher_id_changed = build_save_history(
        5,
        build_single_class_timetable(2),
        build_single_class_timetable(2, teacher_id=7),
    )
    same_timestamp = [
        save(62, 6, 1, build_single_class_timetable(1)),
        save(61, 6, 1, build_single_class_timetable(3)),
    ]
    other_semester = [save(19, 1, 2, build_single_class_timetable(1), day=9)]
    files = (
        exactly_half
        + gradual_decline * 2
        + single_empty_save
        + recovered
        + teacher_id_changed
        + same_timestamp
    )
    assert_rows_equal(
        find_suspect_saves(load_good_saves(spark, other_semester + files[::-1])),
        [
            (24, 2, 2025, 1, ("enrolments", "students"), 3, 22, 5),
            (
                31,
                3,
                2025,
                1,
                ("classes", "enrolments", "slots", "students", "teachers"),
                0,
                None,
                None,
            ),
            (52, 5, 2025, 1, ("enrolments",), 0, 51, 2),
            (62, 6, 2025, 1, ("enrolments", "students"), 1, 61, 3),
        ],
    )


def test_share_threshold_is_configurable(spark):
    saves_df = load_good_saves(
        spark,
        build_save_history(
            1, build_single_class_timetable(8), build_single_class_timetable(5)
        ),
    )
    assert_rows_equal(
        find_suspect_saves(saves_df, share=0.75).select("file_id", "fallback_file_id"),
        [(12, 11)],
    )
    with pytest.raises(ValueError):
        find_suspect_saves(saves_df, share=50)
