"""Rules for whether results are due in June (``J``) or December (``D``).

Enrolments and classes follow different rules, so they can give different values for the same class.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.codes import has_swd_marker, split_subject_code

# Values of the Results Due column. UNDECIDED flags the row for manual review.
JUNE = "J"
DECEMBER = "D"
UNDECIDED = "CHECK!"

# Credit values of single-semester and full-year subjects.
SEMESTER_CREDITS = "10"
FULL_YEAR_CREDITS = "20"

# Subjects that can be completed mid-year at any stage.
MID_YEAR_SUBJECTS = ("RPA", "RPM", "AIF", "AIM")


def enrolment_results_due(class_code: Column, semester: Column) -> Column:
    """Return the semester's end month, or December if the school's class code has the disability unit (SWD) marker."""
    return (
        F.when(has_swd_marker(class_code) | (semester == 2), DECEMBER)
        .when(semester == 1, JUNE)
        .otherwise(UNDECIDED)
    )


def class_results_due(packed_code: Column, semester: Column) -> Column:
    """Return June for mainstream classes that finish in semester 1, and December otherwise."""
    subject = split_subject_code(packed_code)
    can_finish_mid_year = (subject["credits"] != FULL_YEAR_CREDITS) & (
        (subject["stage"] == "1") | subject["sace_code"].isin(*MID_YEAR_SUBJECTS)
    )
    is_due_in_june = (
        (semester == 1) & can_finish_mid_year & ~has_swd_marker(packed_code)
    )
    return F.when(is_due_in_june, JUNE).otherwise(DECEMBER)
