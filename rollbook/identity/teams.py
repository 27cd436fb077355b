"""Teaching teams: connected components of teachers linked by shared classes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.keys import SCHOOL_YEAR, TERM
from rollbook.operators.components import find_linked_groups
from rollbook.operators.joins import splittable_join
from rollbook.plans.assignments import get_valid_assignments
from rollbook.storage.scratch import materialize

_TEACHER_KEY = (*SCHOOL_YEAR, "teacher_id")
_TEAM_KEY = (*SCHOOL_YEAR, "team_id")


def build_teams(teachers: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the members of teams of two or more, per school and year. ``team_id`` is the minimum teacher id."""
    class_key = [*TERM, "class_name_id"]
    assignments = materialize(
        get_valid_assignments(teachers, slots).select(*class_key, "teacher_id"),
        "assignments",
    )
    components = find_linked_groups(assignments, _TEACHER_KEY, class_key)
    members = materialize(
        components.select(*_TEACHER_KEY, F.col("leader.teacher_id").alias("team_id")),
        "members",
    )
    team_sizes = members.groupBy(*_TEAM_KEY).agg(F.count("*").alias("team_size"))
    return splittable_join(members, team_sizes, _TEAM_KEY).select(
        *members.columns, "team_size"
    )
