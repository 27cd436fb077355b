"""Identity jobs that run on the record tables in a data folder."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from rollbook.identity.pseudonyms import (
    COPIED_TABLES,
    select_pii_columns,
    write_pseudonymised,
)
from rollbook.identity.students import cluster_students
from rollbook.identity.teams import build_teams
from rollbook.sources.tables import read_table, read_timetable
from rollbook.storage.scratch import resolve_output_folder


def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster student codes by shared registration number to track transfers and detect misassigned numbers."""
    return cluster_students(read_table(spark, data_dir, "students"))


def teaching_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the teachers who share classes, so that their duplicate class rows can be reviewed together."""
    return build_teams(
        read_table(spark, data_dir, "teachers"),
        read_table(spark, data_dir, "timetable_slots"),
    )


def pseudonymised_timetables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write pseudonymised copies of the record tables and lesson changes for testers and analysts.

    If ``secret`` is omitted, a random one is generated and discarded, so the pseudonyms cannot be linked across runs.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    source_tables = {name: read_table(spark, data_dir, name) for name in COPIED_TABLES}
    write_pseudonymised(
        source_tables, secrets.token_hex() if secret is None else secret, output_dir
    )
    return select_pii_columns(
        {name: read_table(spark, output_dir, name) for name in COPIED_TABLES}
    )
