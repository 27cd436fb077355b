"""Jobs that run the corpus operators on the ``documents``, ``labels`` and ``embeddings`` tables in a data directory."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.byte_bpe import TokenEncoder
from rollbook.llm.columns import in_fold, text_or_empty
from rollbook.llm.jaccard import similarity_classes
from rollbook.llm.kneser_ney import score_texts, train_language_model
from rollbook.llm.mixing import mix_sources
from rollbook.llm.negatives import mine_negatives
from rollbook.llm.neighbours import build_index, nearest_neighbours
from rollbook.llm.piece_coding import encode_pieces
from rollbook.llm.pieces import PieceVocabulary
from rollbook.llm.quality import evaluate_quality
from rollbook.llm.repeats import find_repeats, bytes_without_repeats
from rollbook.llm.secrets import (
    PATTERNS,
    RANDOM_KIND,
    find_secrets,
    train_randomness_model,
)
from rollbook.llm.tables import (
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from rollbook.llm.token_counts import count_tokens
from rollbook.llm.token_files import read_token_files, write_token_files
from rollbook.llm.token_samples import build_labelled_samples
from rollbook.llm.toxicity import score_toxicity, train_toxicity_model
from rollbook.llm.whitening import fit_whitening, whiten
from rollbook.storage.scratch import resolve_output_folder

END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3

NEAR_DUPLICATE_CLASSES_SQL = (
    files(__package__) / "sql" / "near_duplicate_classes.sql"
).read_text(encoding="utf-8")
HARD_NEGATIVES_SQL = (files(__package__) / "sql" / "hard_negatives.sql").read_text(
    encoding="utf-8"
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the corpus, holding out one of seven folds."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", in_fold(7, 2))
    model = train_language_model(docs.where(~F.col("held_out")))
    scored_df = score_texts(docs, model).withColumn(
        "train_tokens", F.lit(model.train_tokens).cast("long")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of each one whose id is a multiple of 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.where(F.col("vec_id") % 50 == 0), k=5
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and report whether they round-trip to the original text."""
    encoded_df = encode_pieces(
        _read_texts(spark, data_dir),
        PieceVocabulary.load(
            resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
        ),
    )
    return encoded_df.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "round_trip",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained on the labels, holding out one of four folds."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(4, 2)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to Simple-8b files and return a summary of their contents."""
    output_path = resolve_output_folder(spark, output_dir)
    encoder = TokenEncoder(resolve_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir))
    write_token_files(
        _read_texts(spark, data_dir), encoder, output_path, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_path, with_ids=False)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return similarity_classes(_read_texts(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the SentencePiece tokens in every document."""
    vocabulary = PieceVocabulary.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return count_tokens(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and flag those that are too short, repetitive or incompressible."""
    quality_df = evaluate_quality(_read_texts(spark, data_dir))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason", "compression_ratio"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a SHA-256 digest of the pattern matches."""
    docs = _read_texts(spark, data_dir)
    secrets = F.col("secrets")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter(secrets, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(
        docs, train_randomness_model(build_labelled_samples(docs)), whole_matches=True
    ).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in PATTERNS),
        F.sha2(
            format_spans(F.filter(secrets, lambda span: span.kind != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents into a corpus-sized training mix, rebalancing sources with temperature sampling."""
    mixed_df = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mixed_df.select(
        "doc_id",
        "source",
        "n_tokens",
        "epoch",
        "block",
        "position",
        "source_weight",
        "exponent",
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triplets from all labelled embeddings, using those whose id is a multiple of 50 as anchors."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mine_negatives(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every embedding onto the dataset's top eight principal components, each scaled to unit variance."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings, components=8)).select(
        "vec_id", "whitened"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes, and report the removed and retained content of each document.

    The first occurrence of each substring is kept.
    """
    n_removed = F.aggregate(
        "repeats",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeats(_read_texts(spark, data_dir), min_length=100).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(bytes_without_repeats(), 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
