"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the previous stage's output and the data directory. Its result is checkpointed as Parquet
in a shared directory before the next stage starts, so losing an executor never recomputes more than one stage.
All stages except the last return the ``documents`` schema. Extra columns are dropped, and empty input gives empty
output. Every stage processes full texts regardless of length and accepts nulls in any column.

Small Arrow batches save about 400 MB per executor. ``run`` enables them for its duration, unless the session already
sets a batch size. A stage called directly must leave the setting in place, because its result is evaluated lazily.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.jaccard import drop_near_duplicates
from rollbook.llm.mixing import MIX_ORDER, mix_sources
from rollbook.llm.piece_coding import encode_pieces
from rollbook.llm.pieces import PieceVocabulary
from rollbook.llm.quality import evaluate_quality
from rollbook.llm.secrets import redact_secrets, train_randomness_model
from rollbook.llm.stages import run_stages, stored_position
from rollbook.llm.tables import (
    DOCUMENT_COLUMNS,
    SENTENCEPIECE_MODEL_FILE,
    resolve_tokenizer_path,
)
from rollbook.llm.token_samples import build_labelled_samples
from rollbook.session import SMALL_ARROW_BATCH_CONF, default_settings, set_defaults
from rollbook.storage.scratch import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out texts that are too short (including null and empty ones), repetitive or incompressible.

    Very long texts are evaluated both in full and per chunk. A metric equal to its threshold passes, and duplicate rows
    are either all kept or all dropped.
    """
    set_defaults(spark, SMALL_ARROW_BATCH_CONF)
    return (
        evaluate_quality(docs.select(*DOCUMENT_COLUMNS))
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates: the lowest id, with ties broken by the greatest text.

    Very long texts are compared on all their shingles, and a similarity of exactly 0.75 counts as a match. Texts with
    no words and rows with a null id are always kept.
    """
    set_defaults(spark, SMALL_ARROW_BATCH_CONF)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for modified texts. All rows are kept and nulls are preserved.

    Very long texts are scanned in full. Secrets that overlap or start at the same offset are replaced by one marker.
    """
    model = train_randomness_model(build_labelled_samples(docs))
    redacted = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.col("text").alias("original")), model
    )
    n_chars = F.when(F.col("text") != F.col("original"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy of a document.

    Documents with no words are dropped. Rows are sorted in mix order, with ties broken by source. Very long texts are
    never truncated, and rows with the same id stay adjacent.
    """
    return (
        mix_sources(docs.select(*DOCUMENT_COLUMNS))
        .orderBy(*MIX_ORDER)
        .select(*DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids (none for null or empty text) and verify that they decode.

    Sorting by ``position`` restores the order in which the previous stage wrote the mix. Very long texts are not
    truncated, ties between pieces are broken as in SentencePiece itself, and duplicate rows are each encoded.
    """
    set_defaults(spark, SMALL_ARROW_BATCH_CONF)
    docs_with_position = docs.select(
        *DOCUMENT_COLUMNS, stored_position(docs).alias("position")
    )
    encoded = encode_pieces(
        docs_with_position,
        PieceVocabulary.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)),
    )
    return encoded.drop("text").withColumn("n_pieces", F.size("piece_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", balance_sources),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory.

    Pass the ``output_dir`` of an interrupted run to resume after its last completed stage. If it is omitted,
    all stages run and write to a new scratch directory.
    """
    with default_settings(spark, SMALL_ARROW_BATCH_CONF):
        return run_stages(
            spark, STAGES, sf_dir, resolve_output_folder(spark, output_dir)
        )
