"""Cluster schools into peer groups by subject mix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import splittable_join
from rollbook.operators.k_means import k_means
from rollbook.plans.enrolments import subject_takers
from rollbook.storage.scratch import materialize
from rollbook.timetable import Timetable


def assign_peer_groups(timetable: Timetable, num_groups: int = 4) -> DataFrame:
    """Return each school's peer group and the distance from its subject mix to the group's centroid.

    The mix is each subject's share of the school's enrolments across all years, so it is independent of school size.
    """
    enrolments = subject_takers(timetable, subject=["sace_code"])
    counts = enrolments.groupBy(
        F.col("school_number").alias("point"), F.col("sace_code").alias("dimension")
    ).count()
    counts = materialize(counts, "counts")
    school_totals = counts.groupBy("point").agg(
        F.sum("count").alias("total"), F.count("*").alias("subject_count")
    )
    shares = splittable_join(counts, school_totals, ["point"]).selectExpr(
        "point", "dimension", "count / total AS value"
    )
    return (
        k_means(materialize(shares, "shares"), num_groups)
        .join(school_totals, "point")
        .selectExpr(
            "point AS school_number",
            "int(subject_count)",
            "group AS peer_group",
            "distance",
        )
    )
