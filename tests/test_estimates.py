"""Tests that compare sketch-based estimates and samples with exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from rollbook.reports import queries
from rollbook.reports.classes import draw_audit_sample
from rollbook.sources.tables import read_timetable
from rollbook.timetable import Timetable
from tests.support import run_reference_sql, to_row_multiset

MEMBERSHIP_KEY_COLUMNS = [
    "school_number",
    "school_year",
    "semester",
    "student_code",
    "school_class_code",
]


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_student_estimates_are_close_to_exact_distinct_counts(spark, data_dir):
    registration_numbers = defaultdict(set)
    for row in (
        run_reference_sql(data_dir, "registered_enrolments").to_pandas().itertuples()
    ):
        for year in (row.school_year, None):
            registration_numbers[row.stage, row.sace_code, year].add(
                row.registration_number
            )

    estimates = queries.approx_students_per_subject(spark, data_dir).collect()
    assert len(estimates) == len(registration_numbers)
    exact_counts = np.array([len(registration_numbers[row[:3]]) for row in estimates])
    errors = abs(exact_counts - [row.student_estimate for row in estimates])
    assert np.all(exact_counts > 0)
    assert np.mean(errors <= np.maximum(0.05 * exact_counts, 2)) >= 0.99
    assert np.all(errors <= np.maximum(0.1 * exact_counts, 3))


def test_class_size_quantiles_are_observed_sizes_within_rank_tolerance(spark, data_dir):
    subject_keys = ["school_year", "stage", "sace_code"]
    enrolments = run_reference_sql(data_dir, "certificate_enrolments").to_pandas()
    classes = enrolments.groupby(
        [*subject_keys, "school_number", "semester", "credits", "school_class_code"]
    )
    sizes_by_subject = {
        key: sizes.to_numpy()
        for key, sizes in classes.student_code.nunique().groupby(subject_keys)
    }

    rows = queries.approx_class_size_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(sizes_by_subject)
    for row in rows:
        sizes = sizes_by_subject[row[:3]]
        assert row.class_count == len(sizes)
        for quantile, size in (
            (0.1, row.size_p10),
            (0.5, row.size_p50),
            (0.9, row.size_p90),
        ):
            assert size in sizes
            assert (
                np.mean(sizes < size) - 0.01
                <= quantile
                <= np.mean(sizes <= size) + 0.01
            )


def test_audit_sample_is_unbiased_and_capped_at_twenty_per_school_year(spark, data_dir):
    population = (
        run_reference_sql(data_dir, "certificate_enrolments")
        .to_pandas()[MEMBERSHIP_KEY_COLUMNS]
        .drop_duplicates()
    )
    strata = [population.school_number, population.school_year]
    codes = population.student_code.groupby(strata)
    population["population_count"] = codes.transform("size")
    population["chance"] = np.minimum(20 / population.population_count, 1)
    population["early_code"] = population.student_code < codes.transform(
        lambda group: sorted(group)[len(group) // 2]
    )
    population["first_semester"] = population.semester == 1

    sample = queries.enrolment_audit_sample(spark, data_dir).toPandas()
    matched_sample = population.merge(sample.drop_duplicates())
    assert len(matched_sample) == len(sample) == round(population.chance.sum())
    assert sample.groupby(MEMBERSHIP_KEY_COLUMNS[:2]).size().max() == 20
    for column in ("early_code", "first_semester"):
        expected_proportion = np.average(population[column], weights=population.chance)
        assert abs(
            matched_sample[column].mean() - expected_proportion
        ) <= 2.5 / math.sqrt(len(matched_sample))


def test_audit_sample_is_independent_of_row_order_and_other_schools(spark, odd_dir):
    timetable = read_timetable(spark, odd_dir)
    single_school = Timetable(
        *(
            table.repartition(3)
            for table in timetable.where("school_number = 2").tables()
        )
    )
    assert to_row_multiset(draw_audit_sample(single_school)) == to_row_multiset(
        draw_audit_sample(timetable).where("school_number = 2")
    )
