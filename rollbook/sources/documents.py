"""Parse timetable documents: one JSON object per school, year and semester, containing four record arrays."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.keys import TERM
from rollbook.timetable import Timetable

# Timetable file names encode the year and semester.
FILE_NAME_PATTERN = r"\ATTD_([0-9]{4})_S([12])\.tfx\z"

# Rejection reasons for invalid files.
BAD_NAME = "bad_name"
BAD_CONTENT = "bad_content"


@dataclass(frozen=True)
class RecordArray:
    """A record array in a document. ``fields`` maps its JSON field names to record table columns."""

    name: str
    position: str
    fields: Mapping[str, str]

    def explode(self, documents: DataFrame, term: Sequence[str]) -> DataFrame:
        """Return one row per array element, with its one-based position."""
        elements = documents.select(
            *term, F.posexplode(self.name).alias("index", "record")
        )
        return elements.select(
            (F.col("index") + 1).cast("bigint").alias(self.position),
            *term,
            *(
                F.col("record")[field].alias(column)
                for field, column in self.fields.items()
            ),
        )


# The JSON fields used by the export. Integers are read as strings; other fields are ignored.
DOCUMENT_SCHEMA = """
    Teachers array<struct<
        TeacherID string, Code string, FirstName string, LastName string, Salutation string>>,
    ClassNames array<struct<ClassNameID string, Code string, SubjectCode string, BOSClassCode1 string>>,
    Timetable array<struct<ClassNameID string, TeacherID string>>,
    Students array<struct<Code string, BOSCode string, StudentLessons array<struct<ClassCode string>>>>
"""

RECORD_ARRAYS = (
    RecordArray(
        "Teachers",
        "teacher_pos",
        {
            "TeacherID": "teacher_id",
            "Code": "staff_code",
            "FirstName": "first_name",
            "LastName": "last_name",
            "Salutation": "salutation",
        },
    ),
    RecordArray(
        "ClassNames",
        "class_pos",
        {
            "ClassNameID": "class_name_id",
            "Code": "class_code",
            "SubjectCode": "subject_code",
            "BOSClassCode1": "bos_class_code",
        },
    ),
    RecordArray(
        "Timetable",
        "slot_pos",
        {"ClassNameID": "class_name_id", "TeacherID": "teacher_id"},
    ),
    RecordArray(
        "Students",
        "student_pos",
        {"Code": "student_code", "BOSCode": "bos_code", "StudentLessons": "lessons"},
    ),
)
ARRAY_NAMES = tuple(array.name for array in RECORD_ARRAYS)


def parse_file_year(file_name: Column) -> Column:
    """Extract the year from a file name, or return null if it does not match ``FILE_NAME_PATTERN``."""
    return F.regexp_extract(file_name, FILE_NAME_PATTERN, 1).try_cast("int")


def parse_file_semester(file_name: Column) -> Column:
    """Extract the semester from a file name, or return null if it does not match ``FILE_NAME_PATTERN``."""
    return F.regexp_extract(file_name, FILE_NAME_PATTERN, 2).try_cast("int")


def parse_documents(files: DataFrame) -> DataFrame:
    """Add each file's year, semester, four record arrays and ``problem``, which is null for a valid file.

    Invalid files never raise an error, so one school cannot fail the job for the others.
    """
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the text in an array where it
    # must be followed by a sentinel element with a random key that the input cannot predict.
    sentinel = f"last_{uuid.uuid4().hex}"
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{sentinel}":['), "json_text", F.lit(f',{{"{sentinel}":true}}]}}')
        ),
        f"{sentinel} array<struct<{DOCUMENT_SCHEMA}, {sentinel} boolean>>, unreadable string",
        {
            "columnNameOfCorruptRecord": "unreadable",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    # The generator blocks predicate pushdown, so the JSON is parsed only once regardless of downstream use.
    parsed = files.select(
        "*",
        parse_file_year(F.col("file_name")).alias("school_year"),
        parse_file_semester(F.col("file_name")).alias("semester"),
        F.inline(F.array(envelope)).alias("values", "unreadable"),
    )
    arrays = {name: F.get("values", 0)[name] for name in ARRAY_NAMES}
    is_valid = (
        F.col("unreadable").isNull()
        & (F.size("values") == 2)
        & F.get("values", 1)[sentinel]
    )
    for array in arrays.values():
        is_valid &= F.forall(array, lambda record: record.isNotNull())
    problem = (
        F.when(F.col("semester").isNull(), BAD_NAME)
        .when(is_valid, None)
        .otherwise(BAD_CONTENT)
    )
    return parsed.withColumns({**arrays, "problem": problem}).drop(
        "values", "unreadable"
    )


def extract_records(documents: DataFrame, term: Sequence[str] = TERM) -> Timetable:
    """Explode parsed documents into the four record tables. The ``term`` columns identify each document."""
    teachers, class_names, slots, students = (
        array.explode(documents, term) for array in RECORD_ARRAYS
    )
    students = students.withColumn(
        "lessons", F.col("lessons").cast("array<struct<class_code: string>>")
    )
    return Timetable(teachers, class_names, slots, students, tuple(term))


def record_count() -> Column:
    """Return the total number of records and lessons in a parsed document."""
    lesson_count = F.aggregate(
        "Students.StudentLessons",
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.zeroifnull(F.array_size(x)),
    )
    return sum((F.size(name) for name in ARRAY_NAMES), lesson_count)


def lacks_registration_numbers() -> Column:
    """Return true if no student in a parsed document has a registration number."""
    return F.forall("Students.BOSCode", lambda bos_code: bos_code.isNull())
