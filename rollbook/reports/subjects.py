"""Reports on mainstream Stage 1 and 2 enrolments, aggregated by school, district and year."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.keys import SCHOOL_YEAR
from rollbook.operators.joins import semi_join, splittable_join
from rollbook.plans.enrolments import (
    distinct_certificate_lessons,
    get_registered_lessons,
    subject_takers,
)
from rollbook.storage.keyed_table import KeyedTable
from rollbook.storage.scratch import materialize
from rollbook.timetable import Timetable

UNKNOWN_DISTRICT = "unknown"

# A sketch has 2**14 registers: at most 16 KB, for a standard error below 1%.
SKETCH_PRECISION = 14


def compute_enrolment_totals(timetable: Timetable, schools: DataFrame) -> DataFrame:
    """Count each year's distinct students, classes and enrolments per school, per district and overall."""
    counts = {
        "student_count": F.count_distinct("student_code"),
        "class_count": F.count_distinct("semester", "class_code"),
        "enrolment_count": F.count("*"),
    }
    per_school = (
        distinct_certificate_lessons(timetable)
        .groupBy(*SCHOOL_YEAR)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    rollup_columns = ["school_year", "district", "school_number"]
    level = (
        F.when(F.col("district").isNull(), "all")
        .when(F.col("school_number").isNull(), "district")
        .otherwise("school")
    )
    return (
        _with_district(per_school, schools)
        .groupingSets(
            [rollup_columns, rollup_columns[:2], rollup_columns[:1]], *rollup_columns
        )
        .agg(*(F.sum(name).alias(name) for name in counts))
        .select(
            "school_year", level.alias("level"), "district", "school_number", *counts
        )
    )


def rank_top_subjects(
    timetable: Timetable, schools: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` subjects by student count per district, year and stage, with their share of students."""
    enrolments = materialize(subject_takers(timetable), "takers")
    group_key = ["district", "school_year", "stage"]
    per_subject = _with_district(
        enrolments.groupBy(*SCHOOL_YEAR, "stage", "sace_code").count(), schools
    )
    per_stage = _with_district(
        enrolments.groupBy(*SCHOOL_YEAR, "stage").agg(
            F.count_distinct("student_code").alias("count")
        ),
        schools,
    )

    rank_window = Window.partitionBy(*group_key).orderBy(
        F.desc("student_count"), "sace_code"
    )
    top_subjects = (
        per_subject.groupBy(*group_key, "sace_code")
        .agg(F.sum("count").alias("student_count"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
    )
    totals = per_stage.groupBy(*group_key).agg(F.sum("count").alias("all_students"))
    share = F.col("student_count") / F.col("all_students")
    return top_subjects.join(totals, group_key).select(
        *group_key, "place", "sace_code", "student_count", share.alias("student_share")
    )


def compute_subject_trends(timetable: Timetable) -> DataFrame:
    """Return each subject's yearly student and school counts, with year-over-year student growth."""
    yearly_counts = (
        subject_takers(timetable)
        .groupBy("stage", "sace_code", "school_year")
        .agg(
            F.count("*").alias("student_count"),
            F.count_distinct("school_number").alias("school_count"),
        )
    )
    previous_year_window = (
        Window.partitionBy("stage", "sace_code")
        .orderBy("school_year")
        .rangeBetween(-1, -1)
    )
    with_previous = yearly_counts.withColumn(
        "previous_count", F.max("student_count").over(previous_year_window)
    )
    return with_previous.withColumn(
        "growth_ratio", F.col("student_count") / F.col("previous_count")
    )


def find_frequent_subject_sets(
    timetable: Timetable,
    min_support: Fraction = Fraction(1, 200),
    min_students: int = 5,
) -> DataFrame:
    """Find frequent itemsets of two or more Stage 2 subjects taken in the same year, using FP-growth."""
    enrolments = materialize(
        subject_takers(timetable).where(F.col("stage") == 2), "takers"
    )
    student_key = [*SCHOOL_YEAR, "student_code"]
    total_students = max(enrolments.select(*student_key).distinct().count(), 1)
    min_count = max(min_students, math.ceil(total_students * min_support))

    # Infrequent subjects cannot be in a frequent itemset. Pruning them caps basket size at the frequent subject count.
    frequent_subjects = (
        enrolments.groupBy("sace_code").count().where(F.col("count") >= min_count)
    )
    baskets = materialize(
        semi_join(enrolments, frequent_subjects, ["sace_code"])
        .groupBy(*student_key)
        .agg(F.collect_list("sace_code").alias("items"))
        .select("items"),
        "baskets",
    )
    # FP-growth takes a fraction and rounds up to a count, so subtract 0.5 to make it round to exactly min_count.
    adjusted_support = (min_count - 0.5) / max(baskets.count(), min_count)
    itemsets = FPGrowth(minSupport=adjusted_support).fit(baskets).freqItemsets
    return itemsets.where(F.size("items") > 1).select(
        F.sort_array("items").alias("subjects"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
        (F.col("freq") / total_students).alias("support"),
    )


def student_sketches(timetable: Timetable) -> DataFrame:
    """Build a HyperLogLog sketch of registration numbers for each stage, subject and year."""
    return (
        get_registered_lessons(timetable)
        .groupBy("stage", "sace_code", "school_year")
        .agg(F.hll_sketch_agg("bos_code", SKETCH_PRECISION).alias("sketch"))
    )


def get_sketch_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the sketch table, keyed by year so that a new year can be added without reading earlier ones."""
    schema = "stage int, sace_code string, school_year int, sketch binary"
    return KeyedTable(
        spark, f"{output_dir}/student_sketches", schema, key=["school_year"]
    )


def estimate_distinct_students(sketches: DataFrame) -> DataFrame:
    """Estimate each subject's distinct students from sketches, per year and overall (null ``school_year``)."""
    subject_key = ["stage", "sace_code"]
    return sketches.groupingSets(
        [[*subject_key, "school_year"], subject_key], *subject_key, "school_year"
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("student_estimate"))


def _with_district(per_school: DataFrame, schools: DataFrame) -> DataFrame:
    districts = schools.select("school_number", "district")
    joined = splittable_join(per_school, districts, ["school_number"], "left")
    return joined.fillna(UNKNOWN_DISTRICT, ["district"])
