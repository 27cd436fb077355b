"""Composite keys used throughout the library.

Ids and codes are not unique across schools and years, so every join and grouping key starts with one of these scopes.
"""

SCHOOL_YEAR = ("school_number", "school_year")
TERM = (*SCHOOL_YEAR, "semester")
TERM_SCHEMA = "school_number bigint, school_year int, semester int"

# Identifies one student's membership of one class.
LESSON = (*TERM, "student_code", "class_code")

# Components of a packed subject code. Classes are numbered within each subject.
SUBJECT = ("stage", "sace_code", "credits")

SEMESTERS = (1, 2)
