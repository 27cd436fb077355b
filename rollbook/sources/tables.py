"""Input table schemas and readers. Each table is a Parquet file or folder at ``<data_dir>/<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.keys import SEMESTERS, TERM_SCHEMA
from rollbook.timetable import Timetable

SCHEMAS = {
    "schools": """school_number bigint, school_name string,
        district string, channel string, swd_export boolean""",
    "timetable_files": """file_id bigint, school_number bigint, file_name string,
        saved_at timestamp, received_at timestamp, json_text string""",
    "teachers": f"""teacher_pos bigint, {TERM_SCHEMA},
        teacher_id string, staff_code string, first_name string, last_name string, salutation string""",
    "class_names": f"""class_pos bigint, {TERM_SCHEMA},
        class_name_id string, class_code string, subject_code string, bos_class_code string""",
    "timetable_slots": f"slot_pos bigint, {TERM_SCHEMA}, class_name_id string, teacher_id string",
    "students": f"""student_pos bigint, {TERM_SCHEMA},
        student_code string, bos_code string, lessons array<struct<class_code: string>>""",
    "lesson_changes": f"""change_id bigint, {TERM_SCHEMA}, student_code string, class_code string,
        change_kind string, changed_at timestamp, received_at timestamp""",
}
RECORD_TABLES = ("teachers", "class_names", "timetable_slots", "students")

# Repartition keys for tables with high row fan-out, used when the scan has too few partitions to keep all cores busy.
_REPARTITION_KEYS = {"students": "student_pos div 1024", "timetable_files": "file_id"}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table."""
    df = _scan(spark, data_dir, table_name)
    cores = spark.sparkContext.defaultParallelism
    if table_name in _REPARTITION_KEYS and df.rdd.getNumPartitions() < cores / 2:
        return df.repartition(cores, F.expr(_REPARTITION_KEYS[table_name]))
    return df


def read_timetable(spark: SparkSession, data_dir: str) -> Timetable:
    """Read the four record tables."""
    return Timetable(
        *(_scan(spark, data_dir, table_name) for table_name in RECORD_TABLES)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream, with at most ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source accepts a single-file table only if its path is a glob.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def get_latest_year(df: DataFrame) -> int | None:
    """Return the latest school year in ``df``, or None if it is empty."""
    return df.agg(F.max("school_year")).first()[0]


def in_both_semesters(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the distinct ``key_cols`` values that have rows in both semester 1 and semester 2."""
    semester_rows = df.where(F.col("semester").isin(*SEMESTERS))
    coverage = semester_rows.groupBy(*key_cols).agg(
        (F.min("semester") < F.max("semester")).alias("both")
    )
    return coverage.where(F.col("both")).select(*key_cols)


def _scan(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
