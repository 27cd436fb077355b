"""Schedule end-of-semester exams into few sittings by graph colouring, so that no student has two exams at once.

An *exam* is a Stage 1 or 2 subject in a term, and two exams *clash* if a student is enrolled in both. Clashes are
never materialized as pairs. Each student's exams are encoded as a bitset, and an exam's clashes are the union of its
students' bitsets, partially aggregated before the shuffle. The task that schedules a term therefore receives one
small row per exam, regardless of the number of students.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.colouring import WORD_BITS, colour_graph
from rollbook.operators.joins import splittable_join
from rollbook.plans.enrolments import certificate_lessons
from rollbook.storage.scratch import materialize
from rollbook.timetable import Part, per_school_year

EXAM_KEY = ("stage", "sace_code")


@per_school_year
def exam_sittings(timetable: Part) -> DataFrame:
    """Return each exam's ``student_count``, ``clash_count`` and ``sitting_no``, which starts at 1 in each term.

    A term never uses more sittings than greedy colouring in descending order of clash count would.
    Students with a null code are excluded. The schedule depends only on the term's own enrolments.
    """
    term = timetable.term
    exam_key = [*timetable.term, *EXAM_KEY]
    student_key = [*timetable.term, "student_code"]
    entries = (
        certificate_lessons(timetable)
        .dropna(subset="student_code")
        .select(*student_key, *EXAM_KEY)
        .distinct()
    )
    entries = timetable.placed(materialize(entries, "entries"))
    exam_no = F.row_number().over(Window.partitionBy(*term).orderBy(*EXAM_KEY)) - 1
    exams = (
        entries.groupBy(*exam_key)
        .agg(F.count("*").alias("student_count"))
        .withColumn("exam_no", exam_no)
    )

    word_index = F.expr(f"exam_no div {WORD_BITS} AS word")
    bit_mask = F.expr(f"shiftleft(1L, exam_no % {WORD_BITS})")
    student_bitsets = (
        splittable_join(entries, exams, exam_key)
        .groupBy(*student_key, word_index)
        .agg(F.bit_or(bit_mask).alias("bits"))
    )
    clash_bitsets = (
        splittable_join(entries, student_bitsets, student_key)
        .groupBy(*exam_key, "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    clashes = clash_bitsets.groupBy(*exam_key).agg(
        (F.sum(F.bit_count("bits")) - 1).alias("clash_count"),
        F.collect_list(F.struct("word", "bits")).alias("clashes"),
    )

    sorted_exams = F.sort_array(
        F.collect_list(F.struct(*EXAM_KEY, "student_count", "clash_count", "clashes"))
    )
    exams_by_term = (
        splittable_join(exams, clashes, exam_key)
        .groupBy(*term)
        .agg(sorted_exams.alias("exam"))
    )
    schedule = exams_by_term.select(
        *term,
        F.inline(
            F.arrays_zip(
                "exam", colour_graph(F.col("exam.clashes")).alias("sitting_no")
            )
        ),
    )
    return schedule.select(*term, "exam.*", "sitting_no").drop("clashes")
