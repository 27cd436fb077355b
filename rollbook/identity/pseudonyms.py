"""Pseudonymise the names, codes and numbers that identify people in the timetable tables, for testers and analysts.

A pseudonym is a keyed hash (HMAC-SHA-256) of the value, its column and its school, so joins are preserved without a
mapping table or a shuffle. Without the secret, pseudonyms reveal nothing about the original values or their sort
order. Registration numbers get the same pseudonym at every school; well-formed numbers stay well-formed and malformed
ones stay malformed. Nulls and empty strings are unchanged.

Teachers must share an upload code after pseudonymisation if and only if they did before. The name parts that make up
that code are therefore mapped separately, one-to-one within each school, and prepended to the hashes of the full names.

This masks identifiers, not activity: someone who knows a school's timetable may still re-identify a person from
their classes. A key derived from the secret appears in Spark query plans, so treat event logs as sensitive data.
"""

import hashlib
from collections.abc import Mapping
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.concurrency import run_concurrently
from rollbook.functions.codes import (
    MAX_TEACHER_CODE_LENGTH,
    initial,
    is_registration_number,
)
from rollbook.keys import TERM
from rollbook.operators.joins import splittable_join
from rollbook.operators.unique_codes import assign_unique_codes, drawn_text
from rollbook.sources.tables import RECORD_TABLES
from rollbook.storage.scratch import scratch_scope

COPIED_TABLES = (*RECORD_TABLES, "lesson_changes")

# 30 hex digits make the probability of a hash collision negligible.
_DIGITS = 30
_CODE_PREFIX_LENGTH = MAX_TEACHER_CODE_LENGTH - 1
# Base code point for schools that have more distinct initials than there are ASCII letters.
_EXTRA_INITIALS_START = 0x20000


class Pseudonyms:
    """Deterministic pseudonymiser: the same secret and input tables always produce the same output."""

    def __init__(self, secret: str):
        if not secret:
            raise ValueError("Pseudonyms need a secret.")
        # Key stretching makes brute-forcing a weak secret expensive. The key is exactly one SHA-256 block long.
        key = hashlib.pbkdf2_hmac(
            "sha512", secret.encode(), b"rollbook pseudonyms", 200_000
        )
        self._inner, self._outer = (
            bytes(byte ^ pad for byte in key) for pad in (0x36, 0x5C)
        )

    def copies(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Pseudonymise ``COPIED_TABLES``, preserving columns and rows. Classes and slots have no PII to replace."""
        student_code = {"student_code": self._replaced("student_code", F.lit("S"))}
        return {name: tables[name] for name in COPIED_TABLES} | {
            "teachers": self._teachers(tables["teachers"]),
            "students": tables["students"].withColumns(
                student_code | {"bos_code": self._registration()}
            ),
            "lesson_changes": tables["lesson_changes"].withColumns(student_code),
        }

    def _digest(self, namespace: str, *values: Column | str) -> Column:
        message = F.concat_ws(":", F.lit(namespace), *values).cast("binary")
        inner_hash = F.unhex(F.sha2(F.concat(F.lit(self._inner), message), 256))
        return F.substring(
            F.sha2(F.concat(F.lit(self._outer), inner_hash), 256), 1, _DIGITS
        )

    def _replaced(self, name: str, prefix: Column) -> Column:
        return _replace_unless_blank(
            name, F.concat(prefix, self._digest(name, "school_number", name))
        )

    def _registration(self) -> Column:
        digest = self._digest("bos_code", "bos_code")
        digits = (
            F.lpad(F.conv(F.substring(digest, start, 15), 16, 10), 19, "0")
            for start in (1, 16)
        )
        pseudonym = F.when(
            is_registration_number(F.col("bos_code")), F.concat(*digits, F.lit("P"))
        )
        return _replace_unless_blank(
            "bos_code", pseudonym.otherwise(F.concat(F.lit("X"), digest))
        )

    def _teachers(self, teachers: DataFrame) -> DataFrame:
        name_parts = teachers.withColumns(
            {
                "_stem": F.substring("first_name", 1, _CODE_PREFIX_LENGTH),
                "_initial": initial(F.col("last_name")),
            }
        )
        stem_key = ["school_number", "_stem"]
        initial_key = ["school_number", "_initial"]

        def generate_stem(attempt: int) -> Column:
            return F.initcap(
                drawn_text(
                    self._digest("stem", *stem_key),
                    attempt,
                    ascii_lowercase,
                    _CODE_PREFIX_LENGTH,
                )
            )

        stems = (
            name_parts.select(*stem_key)
            .dropna()
            .distinct()
            .withColumn("_lot", self._digest("lot", *stem_key))
        )
        stems = assign_unique_codes(
            stems, "_new_stem", ["school_number"], ["_lot"], generate_stem
        )
        # Distinct initials per school are bounded by the character set, so each window partition is small.
        rank = F.row_number().over(
            Window.partitionBy("school_number").orderBy(
                self._digest("initial", *initial_key)
            )
        )
        initials = (
            name_parts.select(*initial_key)
            .dropna()
            .distinct()
            .withColumn("_new_initial", _nth_initial(rank))
        )

        joined = splittable_join(
            splittable_join(name_parts, stems, stem_key, "left"),
            initials,
            initial_key,
            "left",
        )
        prefixes = {
            "staff_code": F.lit("T"),
            "first_name": F.col("_new_stem"),
            "last_name": F.col("_new_initial"),
        }
        replacements = {
            name: self._replaced(name, prefix) for name, prefix in prefixes.items()
        }
        return joined.withColumns(replacements).select(*teachers.columns)


def write_pseudonymised(
    tables: Mapping[str, DataFrame], secret: str, output_dir: str
) -> None:
    """Write the pseudonymised tables to a new data folder, usable as input by any job that reads those tables.

    Nothing else is written to the folder, and the scratch data that maps names to pseudonyms is deleted.
    """
    spark = tables["teachers"].sparkSession
    with scratch_scope(spark):
        outputs = Pseudonyms(secret).copies(tables).items()
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{output_dir}/{name}.parquet")
                for name, df in outputs
            ),
        )


def select_pii_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the PII columns of every teacher row, student row and distinct lesson change."""

    def select_from_table(name: str, id_column: str, *columns: str) -> DataFrame:
        source_columns = F.lit(name).alias("source_table"), F.col(id_column).alias(
            "record_id"
        )
        return tables[name].select(*source_columns, *TERM, *columns)

    return (
        select_from_table(
            "teachers", "teacher_pos", "staff_code", "first_name", "last_name"
        )
        .unionByName(
            select_from_table("students", "student_pos", "student_code", "bos_code"),
            allowMissingColumns=True,
        )
        .unionByName(
            select_from_table("lesson_changes", "change_id", "student_code").distinct(),
            allowMissingColumns=True,
        )
    )


def _replace_unless_blank(name: str, replacement: Column) -> Column:
    return F.when(F.col(name) != "", replacement).otherwise(F.col(name))


def _nth_initial(rank: Column) -> Column:
    ascii_letter = F.substring(F.lit(ascii_uppercase + ascii_lowercase), rank, 1)
    fallback_char = F.decode(
        F.unhex(F.lpad(F.hex(rank + _EXTRA_INITIALS_START), 8, "0")), "UTF-32"
    )
    return F.when(ascii_letter != "", ascii_letter).otherwise(fallback_char)
