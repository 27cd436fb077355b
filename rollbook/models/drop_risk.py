"""Predict the probability that a start-of-term lesson is dropped.

The model is a logistic regression on class-level features. Lessons with identical features are pre-aggregated
into two weighted rows, so the training set stays small regardless of the number of lessons.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.changes.events import DROP
from rollbook.functions.codes import split_subject_code
from rollbook.keys import LESSON, TERM
from rollbook.operators.groups import first_per_key
from rollbook.operators.joins import flag_matches, splittable_join
from rollbook.operators.shards import split_into_shards, shard_key
from rollbook.plans.lessons import get_student_class_pairs
from rollbook.sources.tables import get_latest_year
from rollbook.storage.scratch import materialize, new_scratch_folder
from rollbook.timetable import union_results

# All features are categorical. The parts of the packed code generalize to schools with unseen subject labels.
FEATURES = ("subject_code", "stage", "sace_code", "year_level", "is_listed")
NUM_HASHED_FEATURES = 2**16
EXAMPLES_PER_TASK = 500_000

_CLASS_KEY = (*TERM, "class_code")


def score_lessons(
    students: DataFrame, class_names: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each lesson of the latest year with its actual ``dropped`` flag and predicted drop probability."""
    is_latest = F.col("school_year") == get_latest_year(students)
    drops = changes.where(F.col("change_kind") == DROP).select(*LESSON)
    splits = split_into_shards(students, drops, class_names.drop("class_name_id"))
    classes = materialize(
        union_results(
            _build_class_features(*dfs, shard_key(TERM, shards))
            for shards, dfs in splits
        ),
        "classes",
    )
    scores = _fit_and_score(classes.where(~is_latest), classes.where(is_latest))
    scores = materialize(scores.select(*_CLASS_KEY, "drop_probability"), "risks")

    scored_splits = (
        splittable_join(
            _label_lessons(split_students, split_drops, shard_key(TERM, shards)),
            split_scores,
            shard_key(_CLASS_KEY, shards),
        )
        for shards, (split_students, split_drops, split_scores) in split_into_shards(
            students.where(is_latest), drops.where(is_latest), scores
        )
    )
    return union_results(scored_splits).select(*LESSON, "dropped", "drop_probability")


def _label_lessons(
    students: DataFrame, drops: DataFrame, term_key: Sequence[str]
) -> DataFrame:
    return flag_matches(
        get_student_class_pairs(students, term_key),
        drops,
        [*term_key, "student_code", "class_code"],
        "dropped",
    )


def _build_class_features(
    students: DataFrame,
    drops: DataFrame,
    class_names: DataFrame,
    term_key: Sequence[str],
) -> DataFrame:
    """Return the features, lesson count and drop count for each class code that has lessons."""
    class_key = [*term_key, "class_code"]
    lessons_by_class = _label_lessons(students, drops, term_key).groupBy(*class_key)
    counts = lessons_by_class.agg(
        F.count("*").alias("lessons"), F.count_if("dropped").alias("drops")
    )
    class_details = first_per_key(class_names, class_key, ["class_pos"])
    derived_cols = {
        **split_subject_code(F.col("bos_class_code")),
        "year_level": F.regexp_extract("class_code", r"\A[0-9]*", 0),
        "is_listed": F.col("class_pos").isNotNull(),
    }
    features = splittable_join(counts, class_details, class_key, "left").withColumns(
        derived_cols
    )
    return features.select(*_CLASS_KEY, *FEATURES, "lessons", "drops")


def _fit_and_score(train_df: DataFrame, target_df: DataFrame) -> DataFrame:
    num_lessons, num_drops = train_df.agg(F.sum("lessons"), F.sum("drops")).first()
    if not num_drops or num_drops == num_lessons:
        return target_df.withColumn(
            "drop_probability", F.lit(1.0 if num_drops else 0.0)
        )

    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    # The loss is a mean, so this L2 penalty equals a Gaussian prior with standard deviation 0.5 on each coefficient.
    estimator = LogisticRegression(
        weightCol="weight", regParam=4 / num_lessons, standardization=False, maxIter=30
    )
    # A newly fitted model references the SparkSession, which can break task serialization. Saving and reloading
    # the model drops that reference.
    model_path = new_scratch_folder(target_df.sparkSession, "model").uri
    estimator.fit(hasher.transform(_build_weighted_examples(train_df))).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(target_df)
    )
    return predictions.withColumn("drop_probability", vector_to_array("probability")[1])


def _build_weighted_examples(train_df: DataFrame) -> DataFrame:
    """Build one negative and one positive (dropped) example per feature combination, weighted by lesson count."""
    weights = F.array(F.sum("lessons") - F.sum("drops"), F.sum("drops"))
    totals = train_df.groupBy(*FEATURES).agg(weights.alias("weights"))
    examples = materialize(
        totals.select(*FEATURES, F.posexplode("weights").alias("label", "weight")),
        "fit",
    )
    # Partition and sort deterministically so that training is reproducible regardless of the input layout.
    num_partitions = 1 + examples.count() // EXAMPLES_PER_TASK
    return examples.repartition(num_partitions, *FEATURES).sortWithinPartitions(
        *FEATURES, "label"
    )
