"""Tests that evaluate the models against simple baselines on a holdout year."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.keys import LESSON, TERM
from rollbook.models import queries
from rollbook.models.demand import forecast_from_counts
from rollbook.models.drop_risk import score_lessons
from rollbook.models.peer_groups import assign_peer_groups
from rollbook.models.subject_codes import suggest_codes
from rollbook.sources.tables import RECORD_TABLES, SCHEMAS, read_table
from rollbook.timetable import Timetable
from tests.support import (
    assert_rows_equal,
    run_reference_sql,
    create_input_df,
    run_duckdb_query,
    to_row_multiset,
)

LATEST_YEAR = 2025


def test_code_suggestions_beat_most_frequent_code_baseline(spark, medium_dir):
    classes = run_duckdb_query(medium_dir, "FROM class_names").to_pandas()
    classes["label"] = classes.bos_class_code.str.extract(r"^([12][A-Z]{3}[0-9]{2})")
    training = classes[classes.school_year < LATEST_YEAR].dropna(subset="label")
    mode_by_subject = training.groupby("subject_code").label.agg(
        lambda labels: labels.mode()[0]
    )

    suggestions = queries.subject_code_suggestions(spark, medium_dir).toPandas()
    assert sorted(suggestions.class_pos) == sorted(
        classes.class_pos[classes.school_year == LATEST_YEAR]
    )
    assert suggestions.suggested_code.isin(training.label).all()
    assert suggestions.confidence.between(0, 1).all()

    labelled = classes.dropna(subset="label").merge(suggestions, on="class_pos")
    assert (
        (labelled.actual_code == labelled.label).sum()
        == suggestions.actual_code.count()
        > 1000
    )
    accuracy = np.mean(labelled.suggested_code == labelled.label)
    assert accuracy > np.mean(
        labelled.subject_code.map(mode_by_subject) == labelled.label
    )
    assert labelled.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_code_suggestions_ignore_holdout_year_labels(spark, odd_dir):
    class_names = read_table(spark, odd_dir, "class_names")
    masked_code = F.when(F.col("school_year") == LATEST_YEAR, "2ZZZ99").otherwise(
        F.col("bos_class_code")
    )
    original_rows, masked_rows = (
        to_row_multiset(suggest_codes(classes).drop("actual_code"))
        for classes in (
            class_names,
            class_names.withColumn("bos_class_code", masked_code),
        )
    )
    assert original_rows == masked_rows
    assert all(row[-1] is not None for row in original_rows)


def test_code_suggestions_are_null_without_training_data(spark):
    record = {
        "class_pos": 1,
        "school_number": 1,
        "school_year": LATEST_YEAR,
        "semester": 1,
    }
    class_names = create_input_df(
        spark, "class_names", [record | {"bos_class_code": "1ENG10SWD"}]
    )
    assert_rows_equal(
        suggest_codes(class_names), [(1, 1, LATEST_YEAR, 1, None, "1ENG10", None, None)]
    )


def roc_auc(labels, scores):
    positive_count = labels.sum()
    return (scores.rank()[labels].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


def test_drop_risk_meets_subject_rate_baseline_auc_and_is_calibrated(spark, medium_dir):
    lessons = run_reference_sql(medium_dir, "opening_lessons").to_pandas()
    drops = run_duckdb_query(
        medium_dir, "FROM lesson_changes WHERE change_kind = 'drop'"
    ).to_pandas()[list(LESSON)]
    lessons["dropped"] = (
        lessons.merge(drops.drop_duplicates(), how="left", indicator="side").side
        == "both"
    )
    join_keys = [*TERM, "class_code"]
    classes = (
        run_duckdb_query(medium_dir, "FROM class_names ORDER BY class_pos")
        .to_pandas()
        .drop_duplicates(join_keys)
    )
    lessons = lessons.merge(classes, on=join_keys, how="left")
    training = lessons[lessons.school_year < LATEST_YEAR]
    holdout = lessons[lessons.school_year == LATEST_YEAR]

    result = queries.lesson_drop_risk(spark, medium_dir).toPandas()
    scored = holdout.merge(result)
    assert len(scored) == len(holdout) == len(result)
    base_rate = training.dropped.mean()
    baseline_scores = scored.subject_code.map(
        training.groupby("subject_code").dropped.mean()
    ).fillna(base_rate)
    assert scored.drop_probability.mean() == pytest.approx(base_rate, abs=0.003)
    assert roc_auc(scored.dropped, scored.drop_probability) > (
        roc_auc(scored.dropped, baseline_scores) - 0.005
    )


def test_drop_risk_ignores_holdout_year_changes(spark, odd_dir):
    students, class_names, changes = (
        read_table(spark, odd_dir, name)
        for name in ("students", "class_names", "lesson_changes")
    )

    def predict_risks(known_changes):
        scored = score_lessons(students, class_names, known_changes).collect()
        return {row[:5]: row.drop_probability for row in scored}

    assert predict_risks(changes) == predict_risks(
        changes.where(F.col("school_year") < LATEST_YEAR)
    )
    assert set(
        predict_risks(changes.where(F.col("school_year") == LATEST_YEAR)).values()
    ) == {0.0}


def test_drop_risk_runs_in_session_with_observed_metrics(spark, odd_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert queries.lesson_drop_risk(spark, odd_dir).collect()


def count_students_by_stage(data_dir):
    enrolments = run_reference_sql(data_dir, "certificate_enrolments").to_pandas()
    students = enrolments.groupby(
        ["school_year", "school_number", "sace_code", "stage"]
    ).student_code
    return students.nunique().unstack(fill_value=0)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_forecast_beats_previous_year_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = count_students_by_stage(data_dir)
    previous_counts = counts.loc[LATEST_YEAR - 1]
    actual = counts.loc[LATEST_YEAR][2].reindex(previous_counts.index, fill_value=0)

    result = queries.subject_demand_forecast(spark, data_dir).toPandas()
    result = result.set_index(["school_number", "sace_code"]).sort_index()
    assert result.index.equals(previous_counts.index)
    assert (result.school_year == LATEST_YEAR).all()
    assert np.array_equal(result[["stage1_before", "stage2_before"]], previous_counts)
    assert np.array_equal(result.actual_students, actual)
    assert result.forecast_students.between(0, np.inf, inclusive="left").all()

    def rmsle(forecast):
        return np.sqrt(np.mean((np.log1p(forecast) - np.log1p(actual)) ** 2))

    if len(result) >= 1000:
        assert rmsle(result.forecast_students) < rmsle(result.stage2_before)


def test_forecast_falls_back_to_previous_year_without_training_data(spark):
    schema = "school_number bigint, school_year int, sace_code string, stage1 bigint, stage2 bigint"
    counts = spark.createDataFrame([(1, LATEST_YEAR, "ENG", 9, 7)], schema)
    assert_rows_equal(
        forecast_from_counts(counts, LATEST_YEAR + 1),
        [(1, LATEST_YEAR + 1, "ENG", 9, 7, 0, 7.0)],
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_peer_groups_assign_schools_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    enrolments = run_reference_sql(data_dir, "certificate_enrolments").to_pandas()
    student_subjects = enrolments.drop_duplicates(
        ["school_number", "school_year", "student_code", "sace_code"]
    )
    counts = (
        student_subjects.groupby(["school_number", "sace_code"])
        .size()
        .unstack(fill_value=0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = queries.school_subject_clusters(spark, data_dir).toPandas()
    result = result.set_index("school_number").sort_index()
    assert result.subject_count.to_dict() == (counts > 0).sum(axis=1).to_dict()
    centroids = profiles.groupby(result.peer_group).mean()
    assert list(centroids.index) == [1, 2, 3, 4][: len(profiles)]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(result)), result.peer_group - 1]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-7)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98


def test_peer_groups_handle_high_cardinality_subject_codes(spark):
    # Schools 0 and 1 share 130,000 subjects and school 2 has 130,000 others, with one student per school and subject.
    school_expr = "id % 3 AS school_number"
    subject_expr = "id div 3 + if(id % 3 = 2, 130000, 0)"
    code_exprs = ", ".join(
        f"chr(128 + ({subject_expr}) div {128**position} % 128)"
        for position in range(3)
    )
    records = spark.range(390_000).selectExpr(
        school_expr,
        "2025 AS school_year",
        "1 AS semester",
        *(
            f"id AS {record_type}_pos"
            for record_type in ("teacher", "class", "slot", "student")
        ),
        *(
            f"string(id) AS {name}"
            for name in ("class_name_id", "class_code", "student_code", "bos_code")
        ),
        "'1' AS teacher_id",
        f"concat('1', {code_exprs}, '10') AS bos_class_code",
        "array(named_struct('class_code', string(id))) AS lessons",
    )
    tables = (records.to(StructType.fromDDL(SCHEMAS[name])) for name in RECORD_TABLES)
    groups = sorted(assign_peer_groups(Timetable(*tables)).collect())
    assert [row.subject_count for row in groups] == [130_000] * 3
    assert groups[0].peer_group == groups[1].peer_group != groups[2].peer_group
    assert [row.distance for row in groups] == pytest.approx([0] * 3, abs=1e-7)
