"""Schemas of the three upload tables, with the column order and CSV headers that the upload requires."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.keys import SCHOOL_YEAR
from rollbook.operators.shards import SHARD_COLUMN


@dataclass(frozen=True)
class Field:
    """A column of an upload table. If ``fixed`` is set, every row has that constant value.

    A column without a ``heading`` is excluded from the CSV files.
    """

    name: str
    heading: str | None
    type: str = "string"
    fixed: str | None = None


class Layout:
    """The schema and CSV layout of one upload table."""

    def __init__(self, *fields: Field):
        self.columns = [field.name for field in fields]
        self.schema = ", ".join(f"{field.name} {field.type}" for field in fields)
        self.csv_columns = [field.name for field in fields if field.heading]
        self.csv_header = ",".join(field.heading for field in fields if field.heading)
        self._fixed = {
            field.name: field.fixed for field in fields if field.fixed is not None
        }

    def arrange(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add the constant fields and select the layout's columns, the school and year, and ``source_order``.

        ``source_order`` is an array of the integer columns in ``order``, used as the sort key within a file.
        Sharded inputs keep their partitioning.
        """
        enriched = df.withColumns(
            {
                "contact_school_number": F.col("school_number"),
                "source_order": F.array(*order).cast("array<bigint>"),
                **{name: F.lit(value) for name, value in self._fixed.items()},
            }
        )
        scope_columns = (
            name for name in df.columns if name in (SHARD_COLUMN, *SCHOOL_YEAR)
        )
        return enriched.select(
            *dict.fromkeys([*self.columns, *scope_columns, "source_order"])
        )


# The headers and constant values below match the certificate system's import format.

TEACHER_LAYOUT = Layout(
    Field("contact_school_number", "Contact School Number", "bigint"),
    Field("school_year", None, "int"),
    Field("teacher_code", "Teacher Code"),
    Field("family_name", "Family Name"),
    Field("initials", "Initials"),
    Field("title", "Title"),
    Field("teacher_type", "Type", fixed="T"),
    Field("teachers_registration_number", "Teachers Registration Number", fixed=""),
    Field("email_address", "Email Address", fixed=""),
    Field("given_names", "Given Names"),
    Field("date_of_birth", "Date of Birth", fixed=""),
    Field("gender", "Gender", fixed=""),
)

CLASS_LAYOUT = Layout(
    Field("contact_school_number", "Contact School Number", "bigint"),
    Field("school_year", "Year", "int"),
    Field("stage", "Stage"),
    Field("sace_code", "SACE Code"),
    Field("credits", "Credits"),
    Field("class_number", "Class Number", "int"),
    Field("program_variant", "Program Variant", fixed=""),
    Field("semester", "Semester", "int"),
    Field("teacher_code", "Teacher Code"),
    Field("school_class_code", "School Class Code"),
    Field("results_due", "Results Due"),
)

ENROLMENT_LAYOUT = Layout(
    Field("contact_school_number", "Contact School Number", "bigint"),
    Field("registration_number", "Registration Number"),
    Field("student_code", "Student Code"),
    Field("school_year", "Year", "int"),
    Field("semester", "Semester", "int"),
    Field("stage", "Stage", "int"),
    Field("sace_code", "SACE Code"),
    Field("credits", "Credits"),
    Field("enrolment_number", "Enrolment Number", fixed=""),
    Field("results_due", "Results Due"),
    Field("program_variant", "Program Variant", fixed=""),
    Field("teaching_school_number", "Teaching School Number", "bigint"),
    Field("assessment_school_number", "Assessment School Number", "bigint"),
    Field("class_number", "Class Number", "int"),
    Field("enrolment_status", "Enrolment Status", fixed="E"),
    Field("repeat_indicator", "Repeat Indicator", fixed="N"),
    Field("school_class_code", "School Class Code"),
    Field("stage_1_grade", "Stage 1 Grade", fixed=""),
    Field("partial_credits", "Partial Credits", fixed=""),
    Field("ed_id", "ED ID"),
)
