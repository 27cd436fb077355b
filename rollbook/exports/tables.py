"""Persisted export and report tables, keyed so that each school and year can be read or overwritten independently."""

from pyspark.sql import SparkSession

from rollbook.keys import SCHOOL_YEAR
from rollbook.plans.layouts import CLASS_LAYOUT, ENROLMENT_LAYOUT, TEACHER_LAYOUT
from rollbook.storage.keyed_table import KeyedTable

_FAULTS_SCHEMA = "school_number bigint, school_year int, file_name string, line_no bigint, problem string, line string"
_UPLOAD_VERDICTS_SCHEMA = """school_number bigint, school_year int, records bigint, faulty_records bigint,
    missing_files bigint, wrong_headers bigint, ready boolean"""

_SCHEMAS = {
    "teacher_export": f"school_number bigint, {TEACHER_LAYOUT.schema}",
    "class_export": f"school_number bigint, {CLASS_LAYOUT.schema}",
    "enrolment_export": f"school_number bigint, {ENROLMENT_LAYOUT.schema}",
    "swd_teacher_export": f"school_number bigint, {TEACHER_LAYOUT.schema}",
    "swd_class_export": f"school_number bigint, {CLASS_LAYOUT.schema}",
    "swd_enrolment_export": f"school_number bigint, {ENROLMENT_LAYOUT.schema}",
    "overlong_class_codes": """school_number bigint, school_year int, semester int, teacher_code string,
        school_class_code string, class_number int, code_length int""",
    "corrections": """school_number bigint, school_year int, semester int, finding string, code string,
        old_value string, new_value string, mended boolean""",
    "verdicts": """school_number bigint, school_year int, class_rows bigint, overlong_rows bigint,
        null_code_rows bigint, ready boolean, semesters_without_registration_numbers array<int>""",
    "upload_faults": _FAULTS_SCHEMA,
    "upload_verdicts": _UPLOAD_VERDICTS_SCHEMA,
    "swd_upload_faults": _FAULTS_SCHEMA,
    "swd_upload_verdicts": _UPLOAD_VERDICTS_SCHEMA,
}


def open_export_table(
    spark: SparkSession, output_dir: str, table_name: str
) -> KeyedTable:
    """Open the named export table under ``output_dir``."""
    return KeyedTable(
        spark, f"{output_dir}/{table_name}", _SCHEMAS[table_name], key=SCHOOL_YEAR
    )
