"""Volume checks for saves that are well-formed but have lost content, and would silently empty the upload files."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.instants import period_number
from rollbook.intake.deliveries import SAVE_ORDER
from rollbook.keys import TERM
from rollbook.operators.ordered import with_running_maxima
from rollbook.plans.enrolments import enrolment_totals
from rollbook.sources.documents import extract_records
from rollbook.storage.scratch import materialize

MEASURES = ("classes", "enrolments", "slots", "students", "teachers")
DEFAULT_SHARE = 0.5


def compute_save_metrics(saves: DataFrame) -> DataFrame:
    """Count each save's accredited ``classes``, exportable ``enrolments`` and other records, including duplicates."""
    enrolment_counts = enrolment_totals(extract_records(saves, term=["file_id"]))
    record_counts = saves.select(
        *TERM,
        *SAVE_ORDER,
        F.size(F.array_compact("ClassNames.BOSClassCode1")).alias("classes"),
        F.size("Timetable").alias("slots"),
        F.size("Students").alias("students"),
        F.size("Teachers").alias("teachers"),
    )
    enrolments = F.zeroifnull("enrolment_rows").alias("enrolments")
    return record_counts.join(enrolment_counts, "file_id", "left").select(
        *record_counts.columns, enrolments
    )


def find_suspect_saves(saves: DataFrame, share: float = DEFAULT_SHARE) -> DataFrame:
    """Return current saves that fail a volume check, each with its term's latest passing save (if any) as a fallback.

    A metric fails if it is 0, or below ``share`` of its maximum over the term's earlier saves. Comparing against
    the running maximum rather than the previous save also catches a gradual decline over several saves.
    """
    if not 0 <= share <= 1:
        raise ValueError("The share that a save must keep is from 0 to 1.")
    metrics = with_running_maxima(
        materialize(compute_save_metrics(saves), "measures"),
        {f"most_{name}": F.col(name) for name in MEASURES},
        group=TERM,
        order=SAVE_ORDER,
        block=period_number(F.col("saved_at"), timedelta(minutes=1)),
    )

    def label_if_failed(name: str) -> Column:
        return F.when(
            (F.col(name) == 0) | (F.col(name) < share * F.col(f"most_{name}")), name
        )

    check_results = metrics.withColumn(
        "failed_measures", F.array_compact(F.array(*map(label_if_failed, MEASURES)))
    )
    save_summary = F.struct("file_id", "failed_measures", "enrolments")
    sort_key = F.struct(*SAVE_ORDER)
    term_summaries = check_results.groupBy(*TERM).agg(
        F.max_by(save_summary, sort_key).alias("current"),
        F.max_by(save_summary, F.when(F.size("failed_measures") == 0, sort_key)).alias(
            "fallback"
        ),
    )
    return term_summaries.where(F.size("current.failed_measures") > 0).select(
        "current.file_id",
        *TERM,
        "current.failed_measures",
        F.col("current.enrolments").alias("enrolment_rows"),
        F.col("fallback.file_id").alias("fallback_file_id"),
        F.col("fallback.enrolments").alias("fallback_enrolment_rows"),
    )
