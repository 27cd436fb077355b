"""Tests that check exam plans against the reference SQL's clashes and a greedy first-fit baseline."""

import random
from collections import defaultdict
from itertools import count, pairwise

from rollbook.operators import shards
from rollbook.reports.queries import exam_sitting_plan
from tests.sample_school import build_timetable_json, build_record_tables
from tests.support import run_reference_sql, to_row_multiset, write_tables


def check_plan_and_count_saved_sittings(plan, data_dir):
    """Validate a plan and return how many sittings it saves over the greedy baseline."""
    expected = to_row_multiset(run_reference_sql(data_dir, "exam_clashes"))
    clashes_by_term = defaultdict(dict)
    assert sorted(row[:-1] for row in plan.elements()) == sorted(
        (*row[:-1], len(row[-1])) for row in expected
    )
    sitting_by_exam = {(row[:3], row[3:5]): row[-1] for row in plan}
    sittings_saved = 0
    for row in expected:
        clashes_by_term[row[:3]][row[3:5]] = row[-1]
    for term, clashes in clashes_by_term.items():
        greedy_plan = {}
        for exam in sorted(clashes, key=lambda exam: (-len(clashes[exam]), exam)):
            greedy_plan[exam] = next(
                number
                for number in count(1)
                if number not in map(greedy_plan.get, clashes[exam])
            )
            assert sitting_by_exam[term, exam] not in {
                sitting_by_exam[term, other] for other in clashes[exam]
            }
        sittings = {sitting_by_exam[term, exam] for exam in clashes}
        assert sittings == set(range(1, len(sittings) + 1)) and len(sittings) <= max(
            greedy_plan.values()
        )
        sittings_saved += max(greedy_plan.values()) - len(sittings)
    return sittings_saved


def test_plan_is_valid_and_independent_of_shard_size_limit(
    spark, mixed_dir, monkeypatch
):
    plan = to_row_multiset(exam_sitting_plan(spark, mixed_dir))
    assert plan and check_plan_and_count_saved_sittings(plan, mixed_dir) >= 0
    monkeypatch.setattr(shards, "size_limit", lambda total, count: 10)
    assert to_row_multiset(exam_sitting_plan(spark, mixed_dir)) == plan


def write_exam_tables(data_dir, student_exams):
    """Write input tables for one term, given the indices of the exams each student sits."""
    codes = [f"{number:03d}" for number in range(200)]
    json_text = build_timetable_json(
        teachers=[("t", "T", "Ada", "Wren", "Ms")],
        classes=[(code, code, "S", f"1{code}10") for code in codes],
        slots=[(code, "t") for code in codes],
        students=[
            (f"S{i}", None, " ".join(codes[exam] for exam in exams))
            for i, exams in enumerate(student_exams)
        ],
    )
    return write_tables(data_dir, build_record_tables({(41, 2025, 1): json_text}))


def test_plan_handles_more_than_64_exams_with_dense_clashes(spark, tmp_path):
    rng = random.Random(2)
    data_dir = write_exam_tables(
        tmp_path, [rng.sample(range(200), size) for size in [130, *[4] * 400]]
    )
    assert (
        check_plan_and_count_saved_sittings(
            to_row_multiset(exam_sitting_plan(spark, data_dir)), data_dir
        )
        >= 0
    )


def test_plan_saves_one_sitting_over_greedy_baseline_on_six_exam_chain(spark, tmp_path):
    data_dir = write_exam_tables(tmp_path, pairwise([4, 0, 2, 3, 1, 5]))
    assert (
        check_plan_and_count_saved_sittings(
            to_row_multiset(exam_sitting_plan(spark, data_dir)), data_dir
        )
        == 1
    )
