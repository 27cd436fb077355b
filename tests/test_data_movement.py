"""Tests for data movement: lessons are shuffled as unexploded arrays, and file listings stay off the driver.

All school and personal data is synthetic.
"""

import json
import re
from contextlib import contextmanager
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from rollbook.catalog import jobs
from rollbook.intake.deliveries import ingest_files
from rollbook.operators import shards
from rollbook.sources.tables import read_table
from rollbook.streaming.class_rolls import ClassRolls
from tests.support import physical_plan, to_row_multiset, write_tables

STUDENTS, CLASSES = 300, 20
LISTING_COUNT = 2 * STUDENTS


@pytest.fixture(scope="module")
def school_dir(spark, tmp_path_factory):
    """Write input tables for two semesters in which every student takes every class."""

    def make_records(position_column, count, **values):
        return [
            {
                "school_number": 1,
                "school_year": 2025,
                "semester": semester,
                position_column: semester * count + n,
            }
            | {
                name: value.format(n) if isinstance(value, str) else value
                for name, value in values.items()
            }
            for semester in (1, 2)
            for n in range(count)
        ]

    def make_timestamps(day, *columns):
        return dict.fromkeys(columns, datetime(2025, 3, day, tzinfo=UTC))

    lessons = [{"class_code": f"C{n}"} for n in range(CLASSES)]
    subject = {"subject_code": "ENG", "bos_class_code": "1ENG10"}
    changes = make_records(
        "change_id", 3, student_code="S{}", class_code="C1", change_kind="drop"
    )
    students = [{"Code": f"S{n}"} for n in range(STUDENTS)]
    document = json.dumps(
        {"Teachers": [], "ClassNames": [], "Timetable": [], "Students": students}
    )
    files = [
        {"file_id": n, "school_number": 1, "file_name": f"TTD_2025_S{n}.tfx"}
        for n in (1, 2)
    ]
    tables = {
        "teachers": make_records(
            "teacher_pos",
            CLASSES,
            teacher_id="T{}",
            staff_code="W{}",
            first_name="A",
            last_name="W",
        ),
        "class_names": make_records(
            "class_pos", CLASSES, class_name_id="N{}", class_code="C{}", **subject
        ),
        "timetable_slots": make_records(
            "slot_pos", CLASSES, class_name_id="N{}", teacher_id="T{}"
        ),
        "students": make_records(
            "student_pos",
            STUDENTS,
            student_code="S{}",
            bos_code="{:06}A",
            lessons=lessons,
        ),
        "lesson_changes": [
            row | make_timestamps(row["change_id"], "changed_at", "received_at")
            for row in changes
        ],
        "timetable_files": [
            row
            | make_timestamps(1, "saved_at", "received_at")
            | {"json_text": document}
            for row in files
        ],
    }
    tables["students"].append(tables["students"][0] | {"student_pos": 0})
    return write_tables(tmp_path_factory.mktemp("school"), tables)


def rows_shuffled_by(rows):
    def count_shuffle_records(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        children = node.children()
        return records_written + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    execution = rows.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return count_shuffle_records(execution.executedPlan())


@contextmanager
def each_write(examine):
    """Yield a list that collects the result of ``examine`` for each DataFrame written to Parquet in the block."""
    results = []

    def spy_write(writer, path, original_write=DataFrameWriter.parquet):
        results.append(examine(writer._df))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        yield results


@pytest.fixture
def shuffled_rows(spark, school_dir, settings):
    """Return a function that counts a job's shuffled rows, with auto-broadcast disabled to simulate many schools."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def count_shuffled_rows(job, **options):
        with each_write(rows_shuffled_by) as shuffle_counts:
            result = jobs()[job](spark, school_dir, **options)
        return sum(shuffle_counts) + rows_shuffled_by(result)

    return count_shuffled_rows


@pytest.fixture
def no_listing(monkeypatch):
    """Fail any load that would recursively list files on the driver."""

    def guarded_load(reader, *args, original_load=DataFrameReader.load, **options):
        assert not options.get("recursiveFileLookup")
        return original_load(reader, *args, **options)

    monkeypatch.setattr(DataFrameReader, "load", guarded_load)


@pytest.fixture
def files_read_back(spark, school_dir, no_listing):
    return lambda job: jobs()[job](spark, school_dir).where("line_no = 0").count()


def test_lesson_history_does_not_shuffle_exploded_lessons(shuffled_rows):
    assert shuffled_rows("lesson_history", batches=1) < 4 * LISTING_COUNT


def test_change_merge_does_not_shuffle_exploded_lessons(shuffled_rows):
    assert shuffled_rows("lesson_change_merge", batches=1) < 4 * LISTING_COUNT


def test_drop_risk_shuffles_students_once_each_for_training_and_scoring(shuffled_rows):
    assert shuffled_rows("lesson_drop_risk") < 3 * LISTING_COUNT


def test_record_history_shuffles_each_record_once(shuffled_rows):
    assert shuffled_rows("timetable_record_history") < 2 * LISTING_COUNT


def test_record_history_avoids_sorting_documents_and_aggregates_records_once(
    spark, school_dir, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxToStringFields": "100",
        }
    )
    with each_write(physical_plan) as plans:
        jobs()["timetable_record_history"](spark, school_dir)
    plan_text = "".join(plans)
    assert not re.findall(
        r"SortAggregate.*Students|SortMergeJoin \[file_id#.*LeftSemi", plan_text
    )
    assert (
        len(
            re.findall(
                r"Aggregate\(keys?=.*(?:record|lesson_codes)#.*partial_", plan_text
            )
        )
        == 1
    )


def test_class_rolls_do_not_shuffle_exploded_lessons(
    spark, school_dir, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rolls = ClassRolls(spark, tmp_path)
    with each_write(rows_shuffled_by) as shuffle_counts:
        rolls.open(read_table(spark, school_dir, "students"))
        rolls.apply(read_table(spark, school_dir, "lesson_changes"), 0)
    assert sum(shuffle_counts) < 3 * LISTING_COUNT


def test_census_does_not_shuffle_exploded_lessons(shuffled_rows):
    assert shuffled_rows("census_enrolments") < 3 * LISTING_COUNT


def test_class_successors_shuffle_rolls_instead_of_exploded_lessons(shuffled_rows):
    assert shuffled_rows("class_successors") < 2 * LISTING_COUNT


def test_duplicate_key_check_shuffles_each_table_once(shuffled_rows):
    assert shuffled_rows("repeated_source_keys") < 2 * LISTING_COUNT


def test_enrolment_export_does_not_shuffle_output_rows(shuffled_rows):
    assert shuffled_rows("enrolment_export") < 2 * LISTING_COUNT


def test_audit_sample_shuffles_each_table_once(shuffled_rows):
    assert shuffled_rows("enrolment_audit_sample") < 2 * LISTING_COUNT


def test_save_selection_does_not_aggregate_documents(spark, school_dir):
    with each_write(physical_plan) as plans:
        assert (
            ingest_files(
                read_table(spark, school_dir, "timetable_files")
            ).current.count()
            == 2
        )
    assert not [
        line
        for plan in plans
        for line in plan.splitlines()
        if "Aggregate" in line and "Students" in line
    ]


@pytest.mark.parametrize("job", ["lesson_drop_risk"])
def test_results_are_unchanged_when_school_exceeds_shard_size_limit(
    spark, school_dir, monkeypatch, job
):
    sharded_rows = to_row_multiset(jobs()[job](spark, school_dir))
    monkeypatch.setattr(shards, "size_limit", lambda total, count: 0)
    assert to_row_multiset(jobs()[job](spark, school_dir)) == sharded_rows
