"""Suggest a packed subject code for each class of the latest year.

Each feature value, such as the school's own subject label, votes for its most frequent code in earlier years.
The accuracy of each feature set is estimated by holding out the last of those years and predicting it from
the preceding ones. The vote with the highest estimated accuracy wins, and that estimate is the confidence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.keys import TERM
from rollbook.operators.groups import last_per_key
from rollbook.operators.joins import splittable_join
from rollbook.sources.tables import get_latest_year
from rollbook.storage.scratch import materialize

# Ordered from most general to most specific. The more specific feature set wins ties in confidence.
FEATURE_SETS = (
    ("short_stem",),
    ("stem",),
    ("subject_code",),
    ("school_number", "stem"),
    ("school_number", "subject_code"),
    ("school_number", "class_code"),
)

# A vote's own training accuracy is a prior worth this many holdout classes. Without any, only the prior is used.
PRIOR_WEIGHT = 20


def suggest_codes(class_names: DataFrame) -> DataFrame:
    """Return each class of the latest year with its actual code, if valid, and a code predicted without using it."""
    latest_year = get_latest_year(class_names)
    classes = class_names.withColumns(
        {
            "label": _matched("bos_class_code", r"\A[12][A-Z]{3}[0-9]{2}"),
            # Class codes tend to begin with a year level and the first letters of the subject.
            "stem": _matched("class_code", r"\A\d*\p{L}{1,3}"),
            "short_stem": _matched("class_code", r"\A\d*\p{L}{1,2}"),
        }
    )
    train_df = classes.where(
        (F.col("school_year") < latest_year) & F.col("label").isNotNull()
    )
    target_df = classes.where(F.col("school_year") == latest_year)

    row_key = [*TERM, "class_pos"]
    votes = splittable_join(
        target_df.select(*row_key, _explode_features()),
        _compute_feature_votes(train_df),
        ["kind", "clue"],
    )
    best_votes = last_per_key(
        votes, row_key, ["confidence", "kind"], keep=["vote", "confidence"]
    )
    majority_label, majority_share = _get_majority_label(train_df)
    return target_df.join(best_votes, row_key, "left").select(
        "class_pos",
        *TERM,
        "class_code",
        F.col("label").alias("actual_code"),
        F.coalesce("vote", F.lit(majority_label)).alias("suggested_code"),
        F.coalesce("confidence", F.lit(majority_share)).alias("confidence"),
    )


def _compute_feature_votes(train_df: DataFrame) -> DataFrame:
    """Return the predicted label and its confidence for each feature value."""
    is_held_out = F.col("school_year") == get_latest_year(train_df)
    counts = (
        train_df.select("label", "school_year", _explode_features())
        .dropna(subset="clue")
        .groupBy("kind", "clue", "label")
        .agg(F.count("*").alias("all"), F.count_if(is_held_out).alias("held_out"))
        .withColumn("earlier", F.col("all") - F.col("held_out"))
    )
    votes = counts.groupBy("kind", "clue").agg(
        F.max_by("label", F.struct("all", "held_out", "label")).alias("vote"),
        (F.max("all") / (F.sum("all") + 1)).alias("track_record"),
        _agreement_bucket("all").alias("agreement"),
        _agreement_bucket("earlier").alias("earlier_agreement"),
        F.max_by("held_out", F.struct("earlier", "label")).alias("hits"),
        F.sum("held_out").alias("trials"),
    )
    votes = materialize(votes, "votes")
    # Small enough to broadcast: one row per feature set and agreement bucket.
    holdout_stats = votes.groupBy(
        "kind", F.col("earlier_agreement").alias("agreement")
    ).agg(F.sum("hits").alias("hits"), F.sum("trials").alias("trials"))
    confidence = (F.col("hits") + PRIOR_WEIGHT * F.col("track_record")) / (
        F.col("trials") + PRIOR_WEIGHT
    )
    return (
        votes.drop("hits", "trials")
        .join(F.broadcast(holdout_stats), ["kind", "agreement"], "left")
        .fillna(0, ["hits", "trials"])
        .select("kind", "clue", "vote", confidence.alias("confidence"))
    )


def _agreement_bucket(count_col: str) -> Column:
    """Bucket the top label's share into fifths, rounding down. Null for a feature value with no classes."""
    return F.floor(F.try_divide(5 * F.max(count_col), F.sum(count_col)))


def _get_majority_label(train_df: DataFrame) -> tuple[str | None, float | None]:
    """Return the most frequent label and its share, the fallback for classes with no known feature values."""
    counts = train_df.groupBy("label").count()
    return counts.agg(
        F.max_by("label", F.struct("count", "label")), F.max("count") / F.sum("count")
    ).first()


def _explode_features() -> Column:
    """Emit one row per feature set: its index (``kind``) and hash (``clue``), which is null if its last column is."""
    hashes = (
        F.when(F.col(cols[-1]).isNotNull(), F.xxhash64(*cols)) for cols in FEATURE_SETS
    )
    return F.posexplode(F.array(*hashes)).alias("kind", "clue")


def _matched(column: str, pattern: str) -> Column:
    return F.regexp_substr(column, F.lit(pattern))
