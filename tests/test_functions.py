"""Boundary tests for the column functions."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F

from rollbook.functions import codes
from rollbook.functions.instants import gap_exceeds, utc_date
from rollbook.functions.results_due import class_results_due, enrolment_results_due
from rollbook.plans.upload_files import (
    CLASS_FILE_ROUTES,
    ENROLMENT_FILE_ROUTES,
    route_to_file,
)


def check(spark, column_fn, schema, cases):
    """Assert that a column function returns the expected value for each ``(*args, expected)`` case."""
    input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
    results = input_df.select(column_fn(*map(F.col, input_df.columns))).collect()
    assert [
        (*case[:-1], result) for case, (result,) in zip(cases, results, strict=True)
    ] == cases


def test_subject_codes_are_split_at_fixed_offsets(spark):
    def parse_code(code):
        return F.struct(
            *codes.split_subject_code(code).values(), codes.subject_suffix(code)
        )

    cases = [
        ("2MHS20", ("2", "MHS", "20", "")),
        ("1ENM10SWD", ("1", "ENM", "10", "SWD")),
        ("1ENM5SWD", ("1", "ENM", "5S", "WD")),
        ("1AB", ("1", "AB", "", "")),
        ("𠮷ÉNG10 ", ("𠮷", "ÉNG", "10", " ")),
        ("", ("", "", "", "")),
    ]
    check(spark, parse_code, "code string", cases)


def test_stage_number_accepts_only_ascii_digits(spark):
    invalid_cases = [
        (text, None) for text in ("X", "", " ", "-", "+", ".", "٢", "２", None)
    ]
    check(
        spark,
        codes.stage_number,
        "stage string",
        [("0", 0), ("2", 2), ("9", 9), *invalid_cases],
    )


def test_teacher_code(spark):
    cases = [
        ("Ada", "Wren", "AdaW"),
        ("Bartholomew", "Quill", "BartholQ"),
        ("Mary Jane", "de Wit", "Mary Jad"),
        ("𠮷𠮷𠮷𠮷𠮷𠮷𠮷𠮷", "Öz", "𠮷𠮷𠮷𠮷𠮷𠮷𠮷Ö"),
        ("", "Lee", "L"),
        (None, "Lee", None),
        ("Ada", "", None),
        ("Ada", None, None),
    ]
    check(spark, codes.teacher_code, "first string, last string", cases)


def test_registration_number_requires_digits_then_one_uppercase_letter(spark):
    invalid_cases = [
        (text, False)
        for text in ("", "TBA", "A", "12", "12a", " 12A", "12A\n", "12AB", "٢A")
    ]
    check(
        spark,
        codes.is_registration_number,
        "text string",
        [("0A", True), *invalid_cases],
    )


def test_code_length_limit_is_ten_code_points(spark):
    cases = [("𠮷" * 10, False), ("A" * 10 + " ", True), ("é" * 6, True), (None, None)]
    check(spark, codes.is_overlong, "code string", cases)


def test_enrolment_results_due_depends_on_semester_and_class_code(spark):
    cases = [
        ("11ENM", 1, "J"),
        ("11ENM", 2, "D"),
        ("11ENM", 3, "CHECK!"),
        ("11SWDA", 1, "D"),
        ("11SWDA", 3, "D"),
        ("11swdA", 1, "J"),
    ]
    check(spark, enrolment_results_due, "code string, semester int", cases)


def test_class_results_due_depends_on_semester_and_subject_code(spark):
    june_cases = [
        (code, 1, "J") for code in ("1ENG10", "2AIF10", "XRPM10", "1ENG10swd", "1")
    ]
    december_cases = [
        (code, 1, "D") for code in ("1ENG20", "2AIF20", "2ENG10", "1ENG10SWD", "")
    ]
    later_semester_cases = [("1ENG10", 2, "D"), ("2RPA10", 3, "D")]
    check(
        spark,
        class_results_due,
        "code string, semester int",
        june_cases + december_cases + later_semester_cases,
    )


def test_rows_are_routed_by_stage_and_semester(spark):
    def get_file_names(stage, semester):
        return F.struct(
            *(
                route_to_file(routes, stage, semester)
                for routes in (CLASS_FILE_ROUTES, ENROLMENT_FILE_ROUTES)
            )
        )

    cases = [
        ("1", 2, ("Stage1_S2_CLASSIMP.csv", "Stage1_S2_ENRLIMP.csv")),
        ("2", 1, ("Stage2_CLASSIMP.csv", "Stage2_S1_ENRLIMP.csv")),
        ("2", 3, ("Stage2_CLASSIMP.csv", None)),
        ("1", 3, (None, None)),
        ("X", 1, (None, None)),
    ]
    check(spark, get_file_names, "stage string, semester int", cases)


def test_utc_date_uses_utc_day_boundaries(spark):
    cases = [
        (datetime(2025, 3, 1, 23, 59, 59, 999999, UTC), date(2025, 3, 1)),
        (datetime(2025, 3, 2, tzinfo=UTC), date(2025, 3, 2)),
        (datetime(1969, 12, 31, 12, tzinfo=UTC), date(1969, 12, 31)),
    ]
    check(spark, utc_date, "instant timestamp", cases)


def test_gap_exceeds_uses_strict_comparison(spark):
    start = datetime(2025, 1, 1, tzinfo=UTC)
    limit = timedelta(minutes=30)
    cases = [
        (start, start + limit, False),
        (start, start + limit + timedelta(microseconds=1), True),
    ]
    check(
        spark, lambda a, b: gap_exceeds(a, b, limit), "a timestamp, b timestamp", cases
    )
