"""Each stage of the pipeline takes effect. The credential here is made up for the test."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from rollbook.llm.stages import run_stages, read_stage_report, stored_position
from rollbook.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import make_edge_case_rows, generate_text, words_of
from tests.llm.test_mixing import max_token_imbalance, reference_schedule

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def create_documents_df(spark, rows):
    full_rows = [
        (doc_id, text, None, source, len(text) if text else None)
        for doc_id, text, source in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMA)


def test_mix_excludes_low_quality_documents_duplicates_and_secrets(
    spark, piece_models, tmp_path
):
    large_source = [
        (doc_id, generate_text(100, doc_id), "large") for doc_id in range(20)
    ]
    small_source = [
        (50, generate_text(100, 50) + " password=madeup1234", "small"),
        (51, generate_text(100, 51), "small"),
    ]
    rejected_rows = [
        (52, generate_text(100, 51) + " more", "small"),
        (53, "spam " * 200, "small"),
        (54, None, None),
    ]
    create_documents_df(
        spark, large_source + small_source + rejected_rows
    ).write.parquet(str(tmp_path / "documents.parquet"))

    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    doc_counts = Counter(row.doc_id for row in mixed)
    assert [doc_counts[doc_id] for doc_id in range(50, 55)] == [2, 2, 0, 0, 0]
    assert sum(doc_counts[doc_id] for doc_id in range(20)) == 17
    processor = SentencePieceProcessor(model_file=piece_models["bpe"][0])
    for row in mixed:
        assert processor.decode(row.piece_ids) == generate_text(
            100, row.doc_id
        ) + " password=[SECRET]" * (row.doc_id == 50)

    mixed.sort(key=lambda row: row.position)
    assert [row.doc_id for row in mixed] == [
        doc_id for _, _, doc_id, _, _ in reference_schedule(large_source + small_source)
    ]
    assert max_token_imbalance([(row.source, 100) for row in mixed]) <= 100


def test_stored_position_recovers_row_order_after_parquet_round_trip(spark, tmp_path):
    original_df = spark.range(300, numPartitions=12).selectExpr(
        "id", "repeat(string(id), int(id)) AS text"
    )
    original_df.write.option("maxRecordsPerFile", 10).parquet(str(tmp_path / "stage"))
    stored_df = spark.read.parquet(str(tmp_path / "stage"))
    assert [row.id for row in stored_df.collect()] != list(range(300))
    for docs in (original_df, stored_df):
        assert [
            row.id for row in sorted(docs.select(stored_position(docs), "id").collect())
        ] == list(range(300))


def test_every_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, piece_models, tmp_path
):
    rows = make_edge_case_rows()
    rows[8] = 8, rows[8][1] + " token=madeup123456"
    docs = create_documents_df(spark, [(*row, None) for row in rows])
    input_rows = docs.collect()
    docs = docs.withColumns(
        {
            name: F.lit("old")
            for name in ("kept", "original", "use", "position", "piece_ids")
        }
    )
    results = [stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES]
    assert all(
        result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
        for result in results[:-1]
    )

    filtered, deduplicated, redacted, mixed, encoded = (
        result.collect() for result in results
    )
    assert Counter(filtered) == Counter(input_rows[8:])
    assert Counter(deduplicated) == Counter(set(input_rows))
    redacted_text = rows[8][1].replace("madeup123456", "[SECRET]")
    assert redacted == [
        *input_rows[:8],
        (8, redacted_text, None, None, len(redacted_text)),
        *input_rows[9:],
    ]
    assert Counter(mixed) == Counter(row for row in input_rows if words_of(row.text))
    processor = SentencePieceProcessor(model_file=piece_models["bpe"][0])
    encoded.sort(key=lambda row: row.position)
    assert [(row.doc_id, row.piece_ids) for row in encoded] == [
        (doc_id, processor.encode(text or "")) for doc_id, text in rows
    ]


def test_interrupted_run_resumes_unless_documents_or_stages_changed(spark, tmp_path):
    executed_stages = []
    input_path = str(tmp_path / "documents.parquet")
    create_documents_df(
        spark, [(doc_id, "text", None) for doc_id in range(10)]
    ).write.parquet(input_path)

    def make_filter_stage(name, condition):
        def stage(spark, docs, data_dir):
            executed_stages.append(name)
            return docs.where(condition)

        return name, stage

    def run(*stages):
        executed_stages.clear()
        return sorted(
            row.doc_id
            for row in run_stages(
                spark, stages, str(tmp_path), tmp_path / "out"
            ).collect()
        )

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    small_stage = make_filter_stage("small", "doc_id < 5")
    with pytest.raises(Exception, match="made up"):
        run(
            even_stage,
            make_filter_stage(
                "small",
                "assert_true(doc_id < 8, 'This failure is made up for the test.') IS NULL",
            ),
        )
    assert (run(even_stage, small_stage), executed_stages) == ([0, 2, 4], ["small"])
    assert (run(even_stage, small_stage), executed_stages) == ([0, 2, 4], [])
    report = read_stage_report(spark, tmp_path / "out").select(
        "stage", "rows_in", "rows_out"
    )
    assert report.collect() == [("even", 10, 5), ("small", 5, 3)]

    assert (
        run(make_filter_stage("odd", "doc_id % 2 = 1"), small_stage),
        executed_stages,
    ) == ([1, 3], ["odd", "small"])
    create_documents_df(spark, [(-2, "text", None)]).write.mode("append").parquet(
        input_path
    )
    assert (run(even_stage, small_stage), executed_stages) == (
        [-2, 0, 2, 4],
        ["even", "small"],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
