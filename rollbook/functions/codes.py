"""Parsing and validation rules for subject, class, teacher and student codes.

A packed subject code such as ``2MHS20`` or ``1ENM10SWD`` consists of the stage (one character), the subject
(three) and the credits (two), followed by a marker if the class belongs to the disability unit.
Strings are sliced by Unicode code point and are never trimmed or case-converted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.names import plain_letters

# Marks a disability-unit class, which is uploaded separately from mainstream classes.
SWD_MARKER = "SWD"

# Maximum code lengths accepted by the certificate system.
MAX_CLASS_CODE_LENGTH = 10
MAX_TEACHER_CODE_LENGTH = 8

# Certificate stages as they appear in packed codes.
CERTIFICATE_STAGES = ("1", "2")


def split_subject_code(packed_code: Column) -> dict[str, Column]:
    """Split a packed code into stage, subject and credits. A short code yields truncated or empty parts."""
    return {
        "stage": F.substring(packed_code, 1, 1),
        "sace_code": F.substring(packed_code, 2, 3),
        "credits": F.substring(packed_code, 5, 2),
    }


def subject_suffix(packed_code: Column) -> Column:
    """Return the part of a packed code that follows the credits."""
    return F.substr(packed_code, F.lit(7))


def stage_number(stage: Column) -> Column:
    """Cast a stage character to an integer, returning null if it is not a digit."""
    return stage.try_cast("int")


def is_certificate_stage(stage: Column) -> Column:
    """Return whether a stage character is one of the certificate stages."""
    return stage.isin(*CERTIFICATE_STAGES)


def has_swd_marker(code: Column) -> Column:
    """Return whether a code contains the disability-unit marker at any position (case-sensitive)."""
    return code.contains(SWD_MARKER)


def is_overlong(class_code: Column) -> Column:
    """Return whether a class code exceeds the upload's length limit."""
    return F.length(class_code) > MAX_CLASS_CODE_LENGTH


def initial(name: Column) -> Column:
    """Return the first character of a name, or null if the name is null or empty."""
    return F.nullif(F.substring(name, 1, 1), F.lit(""))


def teacher_code(first_name: Column, last_name: Column) -> Column:
    """Build a teacher's upload code: the first name, truncated to fit, followed by the last name's initial.

    The result is null if the first name is null or the last name is null or empty.
    """
    return F.concat(
        F.substring(first_name, 1, MAX_TEACHER_CODE_LENGTH - 1), initial(last_name)
    )


def ascii_teacher_code(first_name: Column, last_name: Column) -> Column:
    """Build a teacher code from names normalized to ASCII letters. Any other character makes the upload fail."""
    return teacher_code(plain_letters(first_name), plain_letters(last_name))


def is_valid_teacher_code(text: Column) -> Column:
    """Return whether ``text`` is a valid teacher code for upload: ASCII letters only, within the length limit."""
    return text.rlike(rf"\A[A-Za-z]{{1,{MAX_TEACHER_CODE_LENGTH}}}\z")


def registration_number(bos_code: Column) -> Column:
    """Return a student's registration number for upload, replacing null with an empty string."""
    return F.coalesce(bos_code, F.lit(""))


def is_registration_number(text: Column) -> Column:
    """Return whether ``text`` is a valid registration number (digits, then one uppercase letter), not a placeholder."""
    return text.rlike(r"\A[0-9]+[A-Z]\z")
