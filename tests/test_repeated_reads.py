"""Tests for table scan counts in the lesson change jobs and their handling of incomplete and duplicate rows.

All school and person data is synthetic.
"""

from datetime import UTC, datetime

import pytest

from rollbook.catalog import jobs
from rollbook.keys import SCHOOL_YEAR
from rollbook.operators import shards
from rollbook.storage.keyed_table import KeyedTable, Vicinity
from tests.support import assert_rows_equal, write_tables

TERM = {"school_number": 1, "school_year": 2025, "semester": 1}
LISTINGS = [
    ("S1", ["A", None, "A"]),
    ("S1", ["B"]),
    ("S2", None),
    ("S3", []),
    (None, ["A"]),
]
CHANGES = [
    ("drop", "S1", "B"),
    ("add", "S1", "A"),
    ("add", "S2", "B"),
    ("add", "S2", None),
    ("drop", None, "A"),
    (None, "S3", "A"),
    ("add", "S3", "B"),
    ("add", "S9", "A"),
    ("drop", "S2", "B"),
]


@pytest.fixture(scope="module")
def school_dir(spark, tmp_path_factory):
    def build_records(position_column, rows):
        return [TERM | {position_column: index} | row for index, row in enumerate(rows)]

    def build_change(day, kind, student_code, class_code):
        timestamps = dict.fromkeys(
            ("changed_at", "received_at"), datetime(2025, 3, day, tzinfo=UTC)
        )
        return {
            "change_kind": kind,
            "student_code": student_code,
            "class_code": class_code,
        } | timestamps

    classes = [
        {"class_name_id": code, "class_code": code, "bos_class_code": "1ENG10"}
        for code in "AB"
    ]
    students = [
        {
            "student_code": student,
            "lessons": codes and [{"class_code": code} for code in codes],
        }
        for student, codes in LISTINGS
    ]
    tables = {
        "teachers": build_records(
            "teacher_pos", [{"teacher_id": "T", "first_name": "A", "last_name": "W"}]
        ),
        "class_names": build_records("class_pos", classes),
        "timetable_slots": build_records(
            "slot_pos", [{"class_name_id": code, "teacher_id": "T"} for code in "AB"]
        ),
        "students": build_records("student_pos", students),
        "lesson_changes": 2
        * build_records(
            "change_id",
            [build_change(day, *change) for day, change in enumerate(CHANGES, 1)],
        ),
    }
    return write_tables(tmp_path_factory.mktemp("school"), tables)


def get_scanned_tables(df):
    def collect_scans(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return collect_scans(node.executedPlan())
        if name.endswith("QueryStage"):
            return collect_scans(node.plan())
        if name.startswith("Scan parquet"):
            path = node.relation().location().rootPaths().head()
            # Attribute scans of a stored table's numbered subdirectories to the table itself.
            table = path.getParent() if path.getName()[0].isdigit() else path
            return [table.getName().split("-")[0]]
        return [
            table
            for index in range(node.children().size())
            for table in collect_scans(node.children().apply(index))
        ]

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return collect_scans(execution.executedPlan())


def test_lookup_by_vicinity_matches_lookup_by_keys(spark, tmp_path):
    schema = "school_number bigint, school_year int"
    df = spark.createDataFrame(
        [(school, year) for school in range(6) for year in (2024, 2025)], schema
    )
    table = KeyedTable(spark, tmp_path, schema, key=SCHOOL_YEAR)
    table.replace(df)
    keys_df = spark.createDataFrame(
        [(1, 2025), (1, 2025), (4, 2025), (4, None)], schema
    )
    for lookup_keys_df, expected in (
        (keys_df, [(1, 2025), (4, 2025)]),
        (keys_df.limit(0), []),
    ):
        vicinity = Vicinity.of(lookup_keys_df)
        for result_df in (
            table.around(lookup_keys_df),
            table.around(vicinity),
            vicinity.rows_of(df),
        ):
            assert_rows_equal(result_df, expected)
