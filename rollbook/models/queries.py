"""Queries that train and apply the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.models.demand import forecast_demand
from rollbook.models.drop_risk import score_lessons
from rollbook.models.peer_groups import assign_peer_groups
from rollbook.models.subject_codes import suggest_codes
from rollbook.sources.tables import read_table, read_timetable


def subject_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a packed subject code for each class of the latest year, to repair missing or mistyped ones."""
    return suggest_codes(read_table(spark, data_dir, "class_names"))


def lesson_drop_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each lesson of the latest year is dropped and therefore needs amending."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("students", "class_names", "lesson_changes")
    )
    return score_lessons(*tables)


def subject_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast Stage 2 enrolments per school and subject one year ahead, backtested on the latest year."""
    return forecast_demand(read_timetable(spark, data_dir))


def school_subject_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster schools by subject mix to give each a peer group for benchmarking."""
    return assign_peer_groups(read_timetable(spark, data_dir))
