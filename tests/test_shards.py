"""Tests for assigning keys to shards and running plans within shards without further shuffles."""

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from rollbook.operators import shards
from rollbook.operators.shards import SHARD_COLUMN, Sharding, compute_key_sizes
from rollbook.plans import upload_files
from rollbook.plans.classes import class_rows, class_teacher_rows
from rollbook.plans.enrolments import enrolments, subject_takers
from rollbook.plans.layouts import CLASS_LAYOUT, ENROLMENT_LAYOUT, TEACHER_LAYOUT
from rollbook.quality.records import lesson_fates
from rollbook.reports import teachers
from rollbook.reports.classes import numbered_class_sizes
from rollbook.sources.tables import read_timetable
from tests.support import (
    assert_matches_sql,
    physical_plan,
    get_scan_row_counts,
    to_row_multiset,
)


@pytest.fixture
def small_shards(monkeypatch, settings):
    monkeypatch.setattr(shards, "ALWAYS_FITS", 1)
    settings({shards.SHARD_BYTES_CONF: 1000 * shards.BYTES_PER_ROW})


def test_isolates_skewed_key_with_a_third_of_the_rows(spark, small_shards):
    df = spark.range(9000).select(
        F.expr("if(id < 3000, -7, id % 500)").alias("key"), "id"
    )
    sharding = Sharding.measure(compute_key_sizes([df], ["key"]))
    assert sharding == Sharding(("key",), count=10, oversized=(-7,))

    (shard_count, [sharded_df]), (oversized_shard_count, [oversized_df]) = (
        sharding.split(df)
    )
    assert (shard_count, oversized_shard_count) == (10, None)
    assert to_row_multiset(sharded_df.drop(SHARD_COLUMN)) + to_row_multiset(
        oversized_df
    ) == to_row_multiset(df)
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in sharded_df.select(F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) == 10
    assert max(partition_sizes.values()) <= 1000


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_many_oversized_keys_are_joined_and_not_collected(
    spark, small_shards, settings, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(shards, "MOST_NAMED", 3)
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    df = spark.range(9000).select(
        "id", F.expr("if(id < 6000, -1 - id % 6, id % 500)").alias("key")
    )
    sharding = Sharding.measure(compute_key_sizes([df], ["key"]))
    assert to_row_multiset(sharding.oversized) == to_row_multiset(spark.range(-6, 0))

    (_, [sharded_df]), (_, [oversized_df]) = sharding.split(df)
    assert to_row_multiset(sharded_df.drop(SHARD_COLUMN)) == to_row_multiset(
        df.where("key >= 0")
    )
    assert to_row_multiset(oversized_df) == to_row_multiset(df.where("key < 0"))


def test_export_matches_sql_when_oversized_schools_exceed_collect_limit(
    spark, mixed_dir, small_shards, monkeypatch
):
    monkeypatch.setattr(shards, "MOST_NAMED", 0)
    timetable = read_timetable(spark, mixed_dir)
    assert len(timetable.parts) == 2
    assert_matches_sql(
        enrolments(timetable).select(*ENROLMENT_LAYOUT.columns),
        mixed_dir,
        "enrolment_export",
    )


def test_key_sizes_include_nested_lessons(spark):
    students_df = spark.createDataFrame(
        [(1, ["a"] * 240), (1, None), (2, [])], "key int, lessons array<string>"
    )
    assert dict(compute_key_sizes([students_df], ["key"]).collect()) == {1: 242, 2: 1}


def test_equal_int_and_bigint_keys_map_to_same_shard(spark):
    bigint_df = spark.range(-50, 50)
    int_df = bigint_df.select(F.col("id").cast("int"))
    [(_, sharded_dfs)] = Sharding.measure(
        compute_key_sizes([bigint_df, int_df], ["id"])
    ).split(bigint_df, int_df)
    assert to_row_multiset(sharded_dfs[0]) == to_row_multiset(sharded_dfs[1])


@pytest.mark.parametrize(
    "plan, layout, statement",
    [
        (enrolments, ENROLMENT_LAYOUT, "enrolment_export"),
        (class_rows, CLASS_LAYOUT, "class_export"),
        (class_teacher_rows, TEACHER_LAYOUT, "teacher_export"),
    ],
)
def test_exports_include_oversized_and_regular_schools(
    spark, mixed_dir, small_shards, plan, layout, statement
):
    timetable = read_timetable(spark, mixed_dir)
    assert [plan(part).isEmpty() for part in timetable.parts] == [False, False]
    assert_matches_sql(plan(timetable).select(*layout.columns), mixed_dir, statement)


def enrolment_file_records(timetable):
    [part] = timetable.parts
    return upload_files.build_enrolment_files(enrolments(part)).numbered()


@pytest.mark.parametrize(
    "plan",
    [
        enrolments,
        enrolment_file_records,
        class_rows,
        class_teacher_rows,
        subject_takers,
        numbered_class_sizes,
        lesson_fates,
    ],
)
def test_plans_shuffle_only_for_initial_sharding(spark, odd_dir, plan):
    exchanges = re.findall(
        r"\w*Exchange \w+", physical_plan(plan(read_timetable(spark, odd_dir)))
    )
    assert set(exchanges) == {"Exchange shufflepartitionidpassthrough"}


@pytest.mark.parametrize("plan", [enrolments, class_rows])
def test_core_exports_scan_and_shuffle_each_table_once(spark, odd_dir, plan):
    df = plan(read_timetable(spark, odd_dir))
    assert df.collect()
    final_plan = physical_plan(df).partition("== Initial Plan ==")[0]
    assert (
        len(get_scan_row_counts(df)) == len(re.findall("- Exchange ", final_plan)) == 4
    )


def test_teacher_loads_match_sql_when_shard_partitioning_is_lost(
    spark, mixed_dir, monkeypatch
):
    # Lower the threshold so every shared class exceeds it and is materialized to scratch storage.
    monkeypatch.setattr(
        teachers, "union_sizes", partial(teachers.union_sizes, crowded_above=1)
    )
    assert_matches_sql(
        teachers.semester_loads(read_timetable(spark, mixed_dir)),
        mixed_dir,
        "teacher_loads",
    )
