"""Reports on class sizes, semester 2 successor classes and enrolment audit samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.codes import is_certificate_stage, stage_number
from rollbook.keys import SCHOOL_YEAR, SUBJECT, TERM
from rollbook.operators.overlap import find_best_overlaps
from rollbook.operators.shards import ensure_shuffle_reuse
from rollbook.plans.enrolments import (
    get_certificate_classes,
    class_rolls,
    distinct_certificate_lessons,
    join_classes,
)
from rollbook.plans.lessons import get_student_class_pairs
from rollbook.plans.offerings import Cohort, numbered_offerings
from rollbook.storage.scratch import materialize
from rollbook.timetable import Part, Timetable, per_school_year

SIZE_QUANTILES = {"size_p10": 0.1, "size_p50": 0.5, "size_p90": 0.9}


@per_school_year
def numbered_class_sizes(timetable: Timetable) -> DataFrame:
    """Return the class number, student count and enrolment row count of each non-empty class in both cohorts."""
    rolls = class_rolls(
        timetable, numbered_offerings(timetable, Cohort.BOTH), "swd", "class_number"
    )
    return rolls.select(
        *TERM,
        "swd",
        *SUBJECT,
        "school_class_code",
        "class_number",
        "student_count",
        "enrolment_rows",
    )


def estimate_class_size_quantiles(
    timetable: Timetable, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p10, p50 and p90 class sizes per year and subject using mergeable quantile sketches."""
    quantiles = F.percentile_approx(
        "size", list(SIZE_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        _compute_certificate_class_sizes(timetable)
        .groupBy("school_year", "stage", "sace_code")
        .agg(
            F.count("*").alias("class_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SIZE_QUANTILES)
            ),
        )
    )


@per_school_year
def successors(timetable: Part) -> DataFrame:
    """Match each semester 1 class to the semester 2 class of the same subject with the highest student overlap."""
    subject_key = [*timetable.year, *SUBJECT]
    rolls = _get_numbered_class_rolls(timetable.sharing("students"))
    if timetable.shards:
        # Roll size is bounded within a shard, so each roll is stored and shuffled as a single row.
        rolls = rolls.groupBy(*rolls.drop("student_code").columns).agg(
            F.collect_list("student_code").alias("roll")
        )
    rolls = materialize(rolls, "rolls")
    member = F.explode("roll") if timetable.shards else F.col("student_code")

    def get_semester_rolls(semester: int) -> DataFrame:
        return ensure_shuffle_reuse(
            timetable.placed(rolls.where(F.col("semester") == semester))
        ).select(
            *subject_key,
            F.struct("class_number", "class_code").alias("set"),
            member.alias("member"),
        )

    return find_best_overlaps(
        get_semester_rolls(1),
        get_semester_rolls(2),
        subject_key,
        placed=timetable.placed,
    ).select(
        *subject_key,
        F.col("set.class_code").alias("school_class_code"),
        "set.class_number",
        F.col("match.class_code").alias("next_class_code"),
        F.col("match.class_number").alias("next_class_number"),
        F.col("shared").alias("shared_students"),
        "overlap",
    )


def draw_audit_sample(
    timetable: Timetable, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct Stage 1 and 2 enrolments per school and year.

    The enrolments with the lowest hashes are selected, so the sample depends only on the school's own
    data and the seed. Spark applies the limit in every task before the shuffle.
    """
    enrolments = distinct_certificate_lessons(timetable).withColumnRenamed(
        "class_code", "school_class_code"
    )
    population = materialize(enrolments, "population")
    row_hash = F.xxhash64(F.lit(seed), *population.columns)
    hash_rank = F.row_number().over(
        Window.partitionBy(*SCHOOL_YEAR).orderBy(row_hash, *population.columns)
    )
    sample = (
        population.withColumn("draw", hash_rank)
        .where(F.col("draw") <= sample_size)
        .drop("draw")
    )
    counts = population.groupBy(*SCHOOL_YEAR).agg(
        F.count("*").alias("population_count")
    )
    return sample.join(counts, list(SCHOOL_YEAR))


@per_school_year
def _compute_certificate_class_sizes(timetable: Timetable) -> DataFrame:
    term = timetable.term
    students_by_class = get_student_class_pairs(timetable.students, term).groupBy(
        *term, "class_code"
    )
    return join_classes(
        students_by_class.agg(F.count("*").alias("size")),
        get_certificate_classes(timetable),
        term,
    )


@per_school_year
def _get_numbered_class_rolls(timetable: Timetable) -> DataFrame:
    """Return the distinct student codes of each numbered Stage 1 and 2 class."""
    term, stage = timetable.term, F.col("stage")
    classes = (
        numbered_offerings(timetable)
        .where(is_certificate_stage(stage))
        .withColumn("stage", stage_number(stage))
        .select(*term, *SUBJECT, "class_number", "class_code")
        .distinct()
    )
    return join_classes(
        get_student_class_pairs(timetable.students, term), classes, term
    )
