"""Streaming validation of lesson changes against the timetable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.changes.events import open_change_log, change_rejection_reason
from rollbook.keys import LESSON, TERM, TERM_SCHEMA
from rollbook.operators.groups import first_per_key
from rollbook.operators.joins import flag_matches, semi_join, splittable_join
from rollbook.storage.keyed_table import KeyedTable
from rollbook.storage.scratch import materialize, scratch_scope
from rollbook.streaming.job import StreamJob

ACCEPTED = "accepted"

_STUDENT_KEY = (*TERM, "student_code")
_CLASS_KEY = (*TERM, "class_code")


def validate_changes(
    changes: DataFrame, students: DataFrame, classes: DataFrame
) -> DataFrame:
    """Add a validation ``status`` to each change, and the packed ``bos_class_code`` to accepted changes.

    ``classes`` must have one row per term and class code.
    """
    status = F.coalesce(
        change_rejection_reason(),
        F.when(~F.col("is_listed"), "unknown_student").when(
            F.col("class_pos").isNull(), "unknown_class"
        ),
        F.lit(ACCEPTED),
    )
    flagged = flag_matches(changes, students, _STUDENT_KEY, "is_listed")
    return splittable_join(flagged, classes, _CLASS_KEY, "left").select(
        *changes.columns,
        status.alias("status"),
        F.when(status == ACCEPTED, F.col("bos_class_code")).alias("bos_class_code"),
    )


class ChangeValidation(StreamJob):
    """Writes each change exactly once, to either the accepted table or the quarantine table.

    Student and class codes are stored in two lookup tables, from which a batch reads only its own schools. A third
    table stores a checksum of each term's codes, so that only changed terms are rewritten.
    """

    name = "change_validation"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        job_dir = f"{output_dir}/{self.name}"
        class_columns = "class_code string, class_pos bigint, bos_class_code string"
        self._students = KeyedTable(
            spark,
            f"{job_dir}/students",
            f"{TERM_SCHEMA}, student_code string",
            key=TERM,
        )
        self._classes = KeyedTable(
            spark, f"{job_dir}/classes", f"{TERM_SCHEMA}, {class_columns}", key=TERM
        )
        self._digests = KeyedTable(
            spark,
            f"{job_dir}/digests",
            f"{TERM_SCHEMA}, digest decimal(38, 0)",
            key=TERM,
        )
        validation_columns = ("status string", "bos_class_code string")
        self.accepted = open_change_log(
            spark, f"{output_dir}/accepted_changes", *validation_columns
        )
        self.quarantine = open_change_log(
            spark, f"{output_dir}/quarantined_changes", *validation_columns
        )

    def open(self, students: DataFrame, class_names: DataFrame) -> None:
        """Refresh the lookup tables for the given terms. Subsequent changes are validated against these codes."""
        students = students.select(*_STUDENT_KEY)
        classes = class_names.select(*_CLASS_KEY, "class_pos", "bos_class_code")
        with scratch_scope(self.spark):
            checksums = _compute_term_checksums(students, classes)
            changed_terms = materialize(
                checksums.join(self._digests.read(), checksums.columns, "anti"),
                "changed",
            )
            if changed_terms.isEmpty():
                return
            # Delete the checksums before replacing the codes, so that the next run redoes an interrupted refresh.
            if self._digests.is_written():
                self._digests.replace(changed_terms.limit(0), keys=changed_terms)
            self._students.replace(
                semi_join(students, changed_terms, TERM).distinct(), keys=changed_terms
            )
            self._classes.replace(
                first_per_key(
                    semi_join(classes, changed_terms, TERM), _CLASS_KEY, ["class_pos"]
                ),
                keys=changed_terms,
            )
            self._digests.replace(changed_terms)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["change_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        students = self._students.lookup(batch.select(*_STUDENT_KEY))
        classes = self._classes.lookup(batch.select(*_CLASS_KEY))
        validated = materialize(validate_changes(batch, students, classes), "checked")
        self.accepted.replace(
            validated.where(F.col("status") == ACCEPTED), batch_id=batch_id
        )
        self.quarantine.replace(
            validated.where(F.col("status") != ACCEPTED), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        validated = self.accepted.read().unionByName(self.quarantine.read())
        return validated.select("change_id", *LESSON, "status", "bos_class_code")


def _compute_term_checksums(students: DataFrame, classes: DataFrame) -> DataFrame:
    """Sum the row hashes for each term. Map-side aggregation avoids shuffling the input rows."""
    student_hashes, class_hashes = (
        df.select(*TERM, F.xxhash64(*df.columns).alias("hash"))
        for df in (students, classes)
    )
    return (
        student_hashes.union(class_hashes)
        .groupBy(*TERM)
        .agg(F.sum(F.col("hash").cast("decimal(28, 0)")).alias("digest"))
    )
