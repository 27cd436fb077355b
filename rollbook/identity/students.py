"""Cluster student codes across schools and years by shared registration number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.codes import is_registration_number
from rollbook.operators.components import find_linked_groups
from rollbook.operators.joins import splittable_join
from rollbook.storage.scratch import materialize

_MEMBER_KEY = ("school_number", "student_code")
_CLUSTER_KEY = ("cluster_school_number", "cluster_student_code")


def cluster_students(students: DataFrame) -> DataFrame:
    """Return each school's student codes with their cluster and its member, school and registration number counts.

    A cluster is a connected component, identified by its minimum member key. Multiple schools suggest a transfer,
    and multiple registration numbers suggest a typo. Placeholder numbers do not create links.
    """
    valid_number = F.when(is_registration_number(F.col("bos_code")), F.col("bos_code"))
    registrations = students.where(F.col("student_code") != "").select(
        *_MEMBER_KEY, valid_number.alias("number")
    )
    registrations = materialize(registrations.distinct(), "holdings")
    components = materialize(
        find_linked_groups(registrations, _MEMBER_KEY, ["number"]), "groups"
    )

    cluster_id = F.coalesce("leader", F.struct(*_MEMBER_KEY))
    clustered = splittable_join(registrations, components, _MEMBER_KEY, "left").select(
        *_MEMBER_KEY,
        "number",
        *(cluster_id[name].alias(f"cluster_{name}") for name in _MEMBER_KEY),
    )
    cluster_sizes = clustered.groupBy(*_CLUSTER_KEY).agg(
        F.count_distinct(*_MEMBER_KEY).alias("member_count"),
        F.count_distinct("school_number").alias("school_count"),
        F.count_distinct("number").alias("number_count"),
    )
    members = clustered.drop("number").distinct()
    return splittable_join(members, cluster_sizes, _CLUSTER_KEY).select(
        *_MEMBER_KEY, *cluster_sizes.columns
    )
