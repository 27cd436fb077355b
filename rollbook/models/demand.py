"""Forecast Stage 2 enrolments per school and subject from the previous year.

A ridge regression predicts the change in ``ln(1 + students)``. With little training data it shrinks towards
the naive baseline of no change.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.keys import SCHOOL_YEAR
from rollbook.operators.joins import semi_join, splittable_join
from rollbook.plans.enrolments import subject_takers
from rollbook.sources.tables import get_latest_year
from rollbook.storage.scratch import materialize
from rollbook.timetable import Timetable

# Strength of the no-change prior, as an equivalent number of training examples.
PRIOR_EXAMPLES = 10

_OFFERING_KEY = (*SCHOOL_YEAR, "sace_code")


def forecast_demand(timetable: Timetable) -> DataFrame:
    """Return the latest year's forecast and actual enrolments for every subject a school had the previous year."""
    stage = F.col("stage")
    counts = (
        subject_takers(timetable)
        .groupBy(*_OFFERING_KEY)
        .agg(
            F.count_if(stage == 1).alias("stage1"),
            F.count_if(stage == 2).alias("stage2"),
        )
    )
    return forecast_from_counts(
        materialize(counts, "counts"), get_latest_year(timetable.students)
    )


def forecast_from_counts(counts: DataFrame, school_year: int | None) -> DataFrame:
    """Forecast any year, including a future one, from ``stage1`` and ``stage2`` counts per school and subject."""
    examples = materialize(_build_examples(counts), "examples")
    # Exclude years with no delivered data, since they carry no information about demand.
    train_df = semi_join(
        examples, counts.where(F.col("school_year") < school_year), ["school_year"]
    )
    target_df = examples.where(F.col("school_year") == school_year)

    training_size, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    forecast = F.col("stage2_before").cast("double")
    if min_label or max_label:
        target_df = _build_pipeline(training_size).fit(train_df).transform(target_df)
        # Polynomials extrapolate poorly, so clip predictions to the range of the training labels.
        change = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
        forecast = F.greatest(F.expm1(F.col("log_stage2") + change), F.lit(0.0))
    return target_df.select(
        *_OFFERING_KEY,
        "stage1_before",
        "stage2_before",
        "actual_students",
        forecast.alias("forecast_students")
    )


def _build_examples(counts: DataFrame) -> DataFrame:
    """Build examples with the previous year's counts as features and the year-over-year log change as ``label``."""
    # Some subjects are never taught at Stage 2, and some schools teach no Stage 2.
    stage2_share = F.sum("stage2") / F.sum(F.col("stage1") + F.col("stage2"))
    features = counts
    for name, keys in (
        ("subject_share", ("school_year", "sace_code")),
        ("school_share", SCHOOL_YEAR),
    ):
        features = splittable_join(
            features, counts.groupBy(*keys).agg(stage2_share.alias(name)), keys
        )
    features = features.withColumn(
        "school_year", F.col("school_year") + 1
    ).withColumnsRenamed({"stage1": "stage1_before", "stage2": "stage2_before"})
    actuals = counts.select(*_OFFERING_KEY, F.col("stage2").alias("actual_students"))
    return (
        features.join(actuals, list(_OFFERING_KEY), "left")
        .fillna(0, ["actual_students"])
        .withColumns(
            {
                "log_stage1": F.log1p("stage1_before"),
                "log_stage2": F.log1p("stage2_before"),
            }
        )
        .withColumn("label", F.log1p("actual_students") - F.col("log_stage2"))
    )


def _build_pipeline(training_size: int) -> Pipeline:
    input_cols = ["log_stage1", "log_stage2", "subject_share", "school_share"]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=input_cols, outputCol="inputs"),
            PolynomialExpansion(degree=2, inputCol="inputs", outputCol="features"),
            LinearRegression(solver="normal", regParam=PRIOR_EXAMPLES / training_size),
        ]
    )
