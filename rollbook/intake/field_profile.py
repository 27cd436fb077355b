"""Profile the JSON fields present in timetable documents, including fields the export never reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.intake.deliveries import SAVE_ORDER
from rollbook.keys import TERM
from rollbook.operators.groups import last_per_key
from rollbook.operators.joins import splittable_join
from rollbook.sources.documents import ARRAY_NAMES, parse_documents
from rollbook.storage.scratch import materialize


def profile_fields(files: DataFrame) -> DataFrame:
    """Count how often each field is present, null and absent in the current files, per year and array."""
    array_key = ["school_year", "array_name"]
    shape_counts = materialize(_count_object_shapes(files), "shapes")
    is_null = F.array_contains("null_members", F.col("field_name"))
    field_counts = (
        shape_counts.withColumn("field_name", F.explode("members"))
        .groupBy(*array_key, "field_name")
        .agg(
            F.sum("objects").alias("record_count"),
            F.sum(F.when(is_null, F.col("objects")).otherwise(0)).alias("null_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )
    totals = shape_counts.groupBy(*array_key).agg(F.sum("objects").alias("all_objects"))
    return splittable_join(field_counts, totals, array_key).select(
        *array_key,
        "field_name",
        "record_count",
        "null_count",
        (F.col("all_objects") - F.col("record_count")).alias("absent_count"),
        "file_count",
    )


def _count_object_shapes(files: DataFrame) -> DataFrame:
    """Count each current file's objects by shape (present and null fields). Even large files have few shapes."""
    valid_saves = parse_documents(files).where(F.col("problem").isNull())
    current = last_per_key(valid_saves, TERM, SAVE_ORDER, keep=["file_id", "json_text"])
    map_schema = ", ".join(f"{name} array<map<string, string>>" for name in ARRAY_NAMES)
    objects = (
        current.select(
            "file_id",
            "school_year",
            F.inline(F.array(F.from_json("json_text", map_schema))),
        )
        .unpivot(
            ["file_id", "school_year"], list(ARRAY_NAMES), "array_name", "elements"
        )
        .withColumn("object", F.explode("elements"))
    )
    null_entries = F.filter(
        F.map_entries("object"), lambda entry: entry["value"].isNull()
    )
    return objects.groupBy(
        "file_id",
        "school_year",
        "array_name",
        F.array_distinct(F.map_keys("object")).alias("members"),
        null_entries["key"].alias("null_members"),
    ).agg(F.count("*").alias("objects"))
