"""Route teacher, class and enrolment rows to their upload files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.csv_text import csv_record
from rollbook.keys import SCHOOL_YEAR, TERM
from rollbook.operators.shards import SHARD_COLUMN
from rollbook.plans.layouts import (
    CLASS_LAYOUT,
    ENROLMENT_LAYOUT,
    TEACHER_LAYOUT,
    Layout,
)
from rollbook.storage.upload_folder import CsvFiles

Routes = Mapping[str, tuple[str, int | None]]

# Upload file names, with the stage and semester routed to each (None matches any semester).
TEACHER_FILE = "TeacherImport.csv"
CLASS_FILE_ROUTES: Routes = {
    "Stage1_S1_CLASSIMP.csv": ("1", 1),
    "Stage1_S2_CLASSIMP.csv": ("1", 2),
    "Stage2_CLASSIMP.csv": ("2", None),
}
ENROLMENT_FILE_ROUTES: Routes = {
    "Stage1_S1_ENRLIMP.csv": ("1", 1),
    "Stage1_S2_ENRLIMP.csv": ("1", 2),
    "Stage2_S1_ENRLIMP.csv": ("2", 1),
}
DUPLICATE_REPORT_FILE = "Duplicate_Classes.csv"
SWD_PREFIX = "SWD_"


def route_to_file(routes: Routes, stage: Column, semester: Column) -> Column:
    """Return a row's target file name, or null if no route matches."""
    cases = []
    for name, (file_stage, file_semester) in routes.items():
        matches_route = stage.cast("string") == file_stage
        if file_semester is not None:
            matches_route &= semester == file_semester
        cases.append(F.when(matches_route, name))
    return F.coalesce(*cases)


def count_rows_by_route(df: DataFrame, routes: Routes) -> DataFrame:
    """Count upload rows by term, stage and target file (null if no route matches)."""
    file_name = route_to_file(routes, F.col("stage"), F.col("semester"))
    return df.groupBy(*TERM, "stage", file_name.alias("file_name")).agg(
        F.count("*").alias("row_count")
    )


def build_teacher_file(teachers: DataFrame) -> CsvFiles:
    """Build the single teacher file."""
    return CsvFiles(
        [TEACHER_FILE],
        TEACHER_LAYOUT.csv_header,
        _to_csv_records(teachers, TEACHER_LAYOUT, F.lit(TEACHER_FILE)),
    )


def build_class_files(classes: DataFrame, prefix: str = "") -> CsvFiles:
    """Build the three class files. Only Stage 1 and 2 classes are uploaded."""
    return _build_routed_files(classes, CLASS_LAYOUT, CLASS_FILE_ROUTES, prefix)


def build_enrolment_files(enrolments: DataFrame, prefix: str = "") -> CsvFiles:
    """Build the three enrolment files. Stage 2 enrolments are uploaded once per year, from semester 1."""
    return _build_routed_files(
        enrolments, ENROLMENT_LAYOUT, ENROLMENT_FILE_ROUTES, prefix
    )


def build_duplicate_report(duplicates: DataFrame) -> CsvFiles:
    """Build the report of class rows with duplicate codes. It is written only when non-empty."""
    records = _to_csv_records(duplicates, CLASS_LAYOUT, F.lit(DUPLICATE_REPORT_FILE))
    return CsvFiles(
        [DUPLICATE_REPORT_FILE], CLASS_LAYOUT.csv_header, records, optional=True
    )


def _build_routed_files(
    df: DataFrame, layout: Layout, routes: Routes, prefix: str
) -> CsvFiles:
    routes = {prefix + name: route for name, route in routes.items()}
    file_name = route_to_file(routes, F.col("stage"), F.col("semester"))
    records = _to_csv_records(df.where(file_name.isNotNull()), layout, file_name)
    return CsvFiles(list(routes), layout.csv_header, records)


def _to_csv_records(df: DataFrame, layout: Layout, file_name: Column) -> DataFrame:
    line = csv_record(df.schema[name] for name in layout.csv_columns)
    scope_columns = (
        name for name in df.columns if name in (SHARD_COLUMN, *SCHOOL_YEAR)
    )
    return df.select(
        *scope_columns, file_name.alias("file_name"), "source_order", line.alias("line")
    )
