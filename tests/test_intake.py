"""Tests for reading and ingesting timetable documents. The malformed documents are synthetic."""

import pytest

from rollbook.intake.deliveries import parse_valid_saves, ingest_files
from rollbook.intake.records import RecordStore, union_records
from rollbook.intake.revisions import assign_stable_numbers
from rollbook.plans.enrolments import enrolments
from rollbook.sources.documents import parse_documents
from rollbook.sources.folders import DEFAULT_ENCODING, read_timetable_folder
from tests.sample_school import SEMESTER_1, CLEAN_TIMETABLE, build_timetable_json, save
from tests.support import assert_rows_equal, create_input_df

EMPTY_TIMETABLE = build_timetable_json()


def collect_parse_problems(spark, files):
    parsed = parse_documents(
        spark.createDataFrame(files, "file_name string, json_text string")
    )
    return [row.problem for row in parsed.collect()]


def test_rejects_invalid_file_names(spark):
    names = [
        "ttd_2025_s1.tfx",
        "TTD_2025_S3.tfx",
        "TTD_25_S1.tfx",
        "TTD_٢٠٢٥_S1.tfx",
        "TTD_2025_S1.tfx\n",
        "TTD_2025_S1.tfx.bak",
        "TTD_2025_S1xtfx",
        "old/TTD_2025_S1.tfx",
    ]
    assert collect_parse_problems(spark, [(name, None) for name in names]) == [
        "bad_name"
    ] * len(names)


def test_rejects_malformed_json_and_schema_mismatches(spark):
    texts = [
        None,
        "",
        "null",
        "7",
        "<html>",
        EMPTY_TIMETABLE[:-1],
        f"[{EMPTY_TIMETABLE}]",
        EMPTY_TIMETABLE.replace('"', "'"),
    ]
    texts += [
        EMPTY_TIMETABLE + suffix
        for suffix in (" x", "]", "}", EMPTY_TIMETABLE, f",{EMPTY_TIMETABLE}")
    ]
    texts += [
        EMPTY_TIMETABLE + suffix
        for suffix in ('],"x":[1', '],"closed":true} junk', ",{}]} junk", "]}")
    ]
    invalid_arrays = ("null", "{}", '""', "[1]", "[null]", "[[]]", "[{},]")
    texts += [EMPTY_TIMETABLE.replace("[]", value, 1) for value in invalid_arrays]
    texts += [
        EMPTY_TIMETABLE.replace("Students", "students"),
        EMPTY_TIMETABLE.replace("{", '{"Load": NaN, '),
    ]
    assert collect_parse_problems(
        spark, [("TTD_2025_S1.tfx", text) for text in texts]
    ) == ["bad_content"] * len(texts)


def test_accepts_sparse_records_extra_fields_and_whitespace(spark):
    texts = [
        EMPTY_TIMETABLE,
        f"\r\n {EMPTY_TIMETABLE}\n",
        EMPTY_TIMETABLE.replace("[]", '[{}, {"Code": null, "Other": [1.5]}]'),
        EMPTY_TIMETABLE.replace("{", '{"unreadable": "x", "values": 1, '),
    ]
    assert collect_parse_problems(
        spark, [("TTD_0001_S2.tfx", text) for text in texts]
    ) == [None] * len(texts)


@pytest.mark.parametrize(
    "written_as, read_as, text",
    [
        ("utf-8-sig", DEFAULT_ENCODING, "Zoë’s"),
        ("cp1252", "windows-1252", "Zoë’s"),
        ("cp1252", DEFAULT_ENCODING, None),
    ],
)
def test_reads_folder_with_given_encoding(spark, tmp_path, written_as, read_as, text):
    root = tmp_path / "saved timetables"
    for name in ("41/a b.tfx", "41/archive/deeper.tfx", "notes/no school.tfx"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("Zoë’s", encoding=written_as)
    files = read_timetable_folder(spark, root, encoding=read_as)
    assert_rows_equal(
        files.select("school_number", "file_name", "json_text"), [(41, "a b.tfx", text)]
    )


@pytest.mark.parametrize(
    "folder", ["", "41"], ids=["among all schools", "its own folder"]
)
def test_reads_only_requested_school(spark, tmp_path, folder):
    for name in (
        "41/a.tfx",
        "41/b.TFX.bak",
        "41/notes.txt",
        "41/old/c.tfx",
        "42/d.tfx",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("{}")
    files = read_timetable_folder(spark, tmp_path / folder, school_number=41)
    assert_rows_equal(
        files.select("school_number", "file_name"), [(41, "a.tfx"), (41, "b.TFX.bak")]
    )


def test_empty_files_are_read_and_quarantined(spark, tmp_path):
    (tmp_path / "TTD_2025_S1.tfx").touch()
    (tmp_path / "50% + é.tfx").touch()
    rejected = ingest_files(
        read_timetable_folder(spark, tmp_path, school_number=41)
    ).rejected
    assert_rows_equal(
        rejected.select("file_name", "problem", "json_text"),
        [("TTD_2025_S1.tfx", "bad_content", ""), ("50% + é.tfx", "bad_name", "")],
    )


def test_reloading_a_term_overwrites_only_that_term(spark, tmp_path):
    store = RecordStore(spark, tmp_path)
    first_batch = [save(1, 41, 1, SEMESTER_1), save(2, 41, 2, CLEAN_TIMETABLE)]
    second_batch = [save(3, 41, 1, build_timetable_json(slots=[(7, 8)]))]
    for files in (first_batch, second_batch):
        store.load(
            ingest_files(create_input_df(spark, "timetable_files", files)).current
        )

    assert_rows_equal(
        union_records(store.read()).select(
            "semester", "record_type", "record_pos", "teacher_id"
        ),
        [
            (1, "slot", 1, "8"),
            (2, "teacher", 1, "1"),
            (2, "class", 1, None),
            (2, "slot", 1, "1"),
            (2, "student", 1, None),
        ],
    )
    exported = enrolments(store.read(school_number=41, school_year=2025))
    assert_rows_equal(
        exported.select("semester", "student_code", "class_number"), [(2, "S01", 1)]
    )


def test_stable_numbers_are_preserved_when_classes_are_reordered_added_or_closed(spark):
    def build_document(lessons):
        return build_timetable_json(
            teachers=[(1, "WRE", "Ada", "Wren", "Ms")],
            classes=[(code, code, "ENG", "1ENG10") for code in "ABC"],
            slots=[(code, 1) for code in "ABC"],
            students=[("S01", None, lessons)],
        )

    files = [
        save(day, 41, 1, build_document(lessons), day=day)
        for day, lessons in enumerate(["B A", "A B", "C A"], 1)
    ]
    class_numbers = assign_stable_numbers(
        parse_valid_saves(create_input_df(spark, "timetable_files", files))
    )
    assert_rows_equal(
        class_numbers.select(
            "school_class_code", "first_file_id", "stable_number", "current_number"
        ),
        [("B", 1, 1, None), ("A", 1, 2, 2), ("C", 3, 3, 1)],
    )
