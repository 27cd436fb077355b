"""SCD Type 2 history of timetable records, tracking validity intervals and occurrence counts across saves.

A record is identified by its type and all its values, regardless of its position in the document. A *run* is an
interval of consecutive saves in which a record has the same number of copies; it ends at the first save where that
number differs. Documents are not stored, since the runs describe the contents of every save. A new save, even a
late-arriving one, is cut out of the runs that span it and its own records are inserted at that position, so each
batch only explodes its own saves.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.intake.deliveries import SAVE_ORDER, parse_valid_saves
from rollbook.intake.records import union_records
from rollbook.keys import TERM, TERM_SCHEMA
from rollbook.operators.joins import anti_join, semi_join, splittable_join
from rollbook.operators.ordered import position_block, with_lag, with_running_totals
from rollbook.operators.shards import SHARD_COLUMN, split_into_shards, shard_key
from rollbook.sources.documents import extract_records
from rollbook.storage.keyed_table import KeyedTable
from rollbook.storage.scratch import materialize, scratch_scope
from rollbook.timetable import union_results

_STRING_COLUMNS = (
    *(
        "record_type",
        "teacher_id",
        "staff_code",
        "first_name",
        "last_name",
        "salutation",
    ),
    *(
        "class_name_id",
        "class_code",
        "subject_code",
        "bos_class_code",
        "student_code",
        "bos_code",
    ),
)
_RECORD_COLUMNS = (*_STRING_COLUMNS, "lesson_codes")
_SCHEMA = f"""{TERM_SCHEMA}, {", ".join(f"{name} string" for name in _STRING_COLUMNS)}, lesson_codes array<string>,
    copies bigint, from_file_id bigint, to_file_id bigint, valid_from timestamp, valid_to timestamp"""

# Each ingested save gets a marker row of this type, so one atomic write commits both the marker and the changes.
_SAVE_RECORD_TYPE = "save"
# Size estimate: a record has the fields of all four record types and is aggregated once per interval boundary.
_BYTES_PER_RECORD = 768


class RecordHistory:
    """History table of runs. Runs that include their term's current save have null ``to_file_id`` and ``valid_to``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._table = KeyedTable(
            spark, f"{output_dir}/record_history", _SCHEMA, key=TERM, few_keys=True
        )

    def apply(self, files: DataFrame) -> None:
        """Merge a batch of delivered files into the history, ignoring invalid and previously ingested files."""
        with scratch_scope(files.sparkSession):
            saves = parse_valid_saves(files)
            stored = self._table.around(saves.select(*TERM))
            is_marker = F.col("record_type") == _SAVE_RECORD_TYPE
            known_saves = stored.where(is_marker).selectExpr(
                *TERM, "valid_from AS saved_at", "from_file_id AS file_id"
            )
            new_saves = materialize(
                anti_join(saves.select(*known_saves.columns), known_saves, ["file_id"]),
                "new",
            )
            if new_saves.isEmpty():
                return
            numbered_saves = _number_saves(
                semi_join(known_saves, new_saves, TERM), new_saves
            )
            shard_groups = split_into_shards(
                _build_observations(stored.where(~is_marker), saves),
                numbered_saves,
                row_bytes=_BYTES_PER_RECORD,
            )
            markers = new_saves.selectExpr(
                *TERM, "saved_at AS valid_from", "file_id AS from_file_id"
            )
            parts = (
                union_results(
                    _build_runs(*dfs, shard_key(TERM, shards))
                    for shards, dfs in shard_groups
                ),
                markers.withColumn("record_type", F.lit(_SAVE_RECORD_TYPE)),
                semi_join(stored.where(is_marker), new_saves, TERM),
            )
            updated_history = reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
            )
            self._table.replace(updated_history, regroup=False)

    def read(
        self, school_number: int | None = None, school_year: int | None = None
    ) -> DataFrame:
        """Return the stored runs, optionally filtered by school and year."""
        return self._table.read(school_number, school_year).where(
            F.col("record_type") != _SAVE_RECORD_TYPE
        )


def _number_saves(known_saves: DataFrame, new_saves: DataFrame) -> DataFrame:
    """Add a per-term sequence number (``save_no``), a running count (``new_saves``) and the term totals of both."""
    saves = known_saves.withColumn("is_new", F.lit(0)).unionByName(
        new_saves.withColumn("is_new", F.lit(1))
    )
    saves = materialize(saves, "saves")
    counts = {"save_no": F.lit(1), "new_saves": F.col("is_new")}
    numbered = with_running_totals(
        saves,
        counts,
        TERM,
        SAVE_ORDER,
        position_block(F.unix_seconds("saved_at"), bits=8),
    )
    totals = saves.groupBy(*TERM).agg(
        F.count("*").alias("all_saves"), F.sum("is_new").alias("all_new_saves")
    )
    return materialize(splittable_join(numbered, totals, TERM), "numbered")


def _build_observations(runs: DataFrame, documents: DataFrame) -> DataFrame:
    """Union the stored runs with the records in ``documents``, each as a run from its save with null ``copies``."""
    documents = documents.withColumnRenamed("file_id", "from_file_id")
    records = union_records(extract_records(documents, [*TERM, "from_file_id"])).drop(
        "record_pos"
    )
    return materialize(
        runs.drop("valid_from", "valid_to").unionByName(
            records, allowMissingColumns=True
        ),
        "sightings",
    )


def _compute_count_deltas(
    observations: DataFrame, saves: DataFrame, term_key: Sequence[str]
) -> DataFrame:
    """Return the ``change`` in a record's count at each interval boundary, excluding new saves from stored runs."""
    starts = saves.withColumnsRenamed(
        {"file_id": "from_file_id", "save_no": "first_no", "new_saves": "new_before"}
    )
    ends = saves.selectExpr(
        *term_key,
        "file_id AS to_file_id",
        "save_no AS end_no",
        "new_saves AS new_until",
    )
    # Skip records from previously ingested saves, which the stored runs already cover.
    spans = splittable_join(observations, starts, [*term_key, "from_file_id"]).where(
        "is_new = 1 OR copies IS NOT NULL"
    )
    spans = splittable_join(spans, ends, [*term_key, "to_file_id"], "left")
    end_no = F.expr("if(is_new = 1, first_no + 1, coalesce(end_no, all_saves + 1))")
    new_until = F.expr("if(is_new = 1, new_before, coalesce(new_until, all_new_saves))")

    # A span's first exploded row covers the full interval; each additional row subtracts one new save from it.
    join_key = [*term_key, "new_saves"]
    is_full_span = F.col("new_saves") == F.col("new_before")
    save_no = F.col("save_no")
    spans = spans.withColumn(
        "new_saves", F.explode(F.sequence("new_before", new_until))
    )
    spans = splittable_join(
        spans, saves.where("is_new = 1").select(*join_key, "save_no"), join_key, "left"
    )
    increment_at = F.when(is_full_span, F.col("first_no")).otherwise(save_no + 1)
    decrement_at = F.when(is_full_span, end_no).otherwise(save_no)
    copies = F.coalesce("copies", F.lit(1))
    deltas = F.stack(F.lit(2), increment_at, copies, decrement_at, -copies).alias(
        "edge", "change"
    )
    return spans.select(
        *term_key, F.struct(*_RECORD_COLUMNS).alias("record"), deltas
    ).withColumnRenamed("edge", "save_no")


def _build_runs(
    observations: DataFrame, saves: DataFrame, term_key: Sequence[str]
) -> DataFrame:
    """Build runs from count deltas.

    Deltas of adjacent intervals with equal counts cancel out. Each remaining delta closes a run if the record's
    previous count was positive.
    """
    grouped_deltas = _compute_count_deltas(observations, saves, term_key).groupBy(
        *term_key, "record", "save_no"
    )
    net_deltas = grouped_deltas.agg(F.sum("change").alias("change")).where(
        "change != 0"
    )
    if SHARD_COLUMN not in term_key:
        net_deltas = materialize(net_deltas, "turns")
    window_args = {
        "group": [*term_key, "record"],
        "order": ["save_no"],
        "block": position_block("save_no"),
    }
    net_deltas = with_running_totals(
        net_deltas, {"copies_after": F.col("change")}, **window_args
    )
    runs = with_lag(net_deltas, "first_no", "save_no", **window_args).withColumn(
        "copies", F.expr("copies_after - change")
    )
    starts = saves.selectExpr(
        *term_key,
        "save_no AS first_no",
        "file_id AS from_file_id",
        "saved_at AS valid_from",
    )
    ends = saves.selectExpr(
        *term_key, "save_no", "file_id AS to_file_id", "saved_at AS valid_to"
    )
    runs = splittable_join(runs.where("copies > 0"), starts, [*term_key, "first_no"])
    runs = splittable_join(runs, ends, [*term_key, "save_no"], "left")
    return runs.select(
        *TERM,
        "record.*",
        "copies",
        "from_file_id",
        "to_file_id",
        "valid_from",
        "valid_to",
    )
