"""Test Lanczos bidiagonalisation and whitening against a dense decomposition of the same data."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollbook.llm import whitening
from rollbook.llm.lanczos import truncated_svd
from rollbook.llm.queries import whitened_embeddings
from rollbook.llm.whitening import (
    fit_whitening,
    compute_identity_error,
    load_whitening,
    save_whitening,
    whiten,
)

SCHEMA = "vec_id long, embedding array<double>"

SPECTRA = {
    "nearly flat": np.linspace(1.1, 1, 64),
    "flat with zeros": np.append(np.linspace(1.1, 1, 60), np.zeros(4)),
    "all equal": np.ones(20),
    "repeated among many": np.append([9, 9, 9, 7, 7], np.linspace(2, 1, 195)),
    "of low rank": np.append([3, 2, 1], np.zeros(30)),
    "steep": 10.0 ** -np.arange(0, 10, 0.5),
    "with one giant": np.append(1e5, np.linspace(2, 1, 40)),
    "fewer than wanted": np.array([2.0, 1.0]),
}


def decompose(spectrum, components=8):
    rng, passes = np.random.default_rng(1), []
    left, right = (
        np.linalg.qr(rng.standard_normal((size, len(spectrum))))[0]
        for size in (600, len(spectrum))
    )
    matrix = left * spectrum @ right.T

    def compute_products(coefficients):
        passes.append(u := matrix @ coefficients)
        return u @ u, u @ matrix

    return (
        matrix,
        *truncated_svd(
            compute_products, len(spectrum), components, np.linalg.norm(matrix)
        ),
        len(passes),
    )


def reference_whitening(vectors, components):
    centred = vectors - vectors.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(vectors))
    axes = axes[:, ::-1][:, :components]
    top_variances = variances[::-1][:components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(components)])
    return centred @ axes / np.sqrt(top_variances), top_variances / variances.sum()


def collect_whitened_matrix(df):
    return np.array(
        [row.whitened for row in sorted(df.select("vec_id", "whitened").collect())]
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_truncated_svd_finds_top_singular_pairs_to_double_precision(name):
    spectrum = SPECTRA[name]
    matrix, values, vectors, _ = decompose(spectrum)
    assert values**2 == pytest.approx(
        spectrum[:8] ** 2, rel=1e-9, abs=1e-15 * spectrum[0] ** 2
    )
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-13)
    assert vectors @ matrix.T @ matrix == pytest.approx(
        values[:, None] ** 2 * vectors, abs=1e-12 * spectrum[0] ** 2
    )


def test_decaying_spectrum_converges_in_far_fewer_passes_than_dimensions():
    *_, passes = decompose(1 / np.sqrt(np.arange(1, 513)))
    assert passes < 80


def test_whitens_vectors_with_large_mean_and_many_duplicates(spark, tmp_path):
    vectors = (
        np.random.default_rng(2).standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0] + 1e8
    )
    vectors[::3] = vectors[0]
    embeddings = spark.createDataFrame(
        list(enumerate(vectors.tolist())), SCHEMA
    ).repartition(3)
    save_whitening(
        spark, fit_whitening(embeddings, components=3), tmp_path / "fit.json"
    )
    model, (expected, explained) = load_whitening(
        spark, tmp_path / "fit.json"
    ), reference_whitening(vectors - 1e8, 3)
    assert (model.count, model.explained) == (300, pytest.approx(explained, rel=1e-12))
    assert collect_whitened_matrix(whiten(embeddings, model)) == pytest.approx(
        expected, abs=1e-7
    )
    assert compute_identity_error(whiten(embeddings, model), model) < 1e-12
    assert compute_identity_error(
        whiten(embeddings.where("vec_id % 3 = 0"), model), model
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    "last_entry, number", [(2**24, np.float32), (2**24 + 1, np.float64)]
)
def test_integer_embeddings_use_narrowest_lossless_dtype_across_partitions(
    spark, monkeypatch, last_entry, number
):
    monkeypatch.setattr(whitening, "_TASK_BYTES", 1000)
    scans, original_summed = [], whitening.summed
    monkeypatch.setattr(
        whitening,
        "summed",
        lambda blocks, *args: scans.append(blocks) or original_summed(blocks, *args),
    )
    offsets = np.random.default_rng(4).integers(-100, 0, (200, 3)) * [3, 2, 1]
    offsets[-1, -1] = last_entry - 2**24
    embeddings = spark.createDataFrame(
        list(enumerate((offsets + 2**24).tolist())),
        "vec_id long, embedding array<long>",
    )

    model, (expected, explained) = fit_whitening(
        embeddings.repartition(3), components=3
    ), reference_whitening(offsets, 3)
    assert model.explained == pytest.approx(explained, rel=1e-12)
    assert collect_whitened_matrix(whiten(embeddings, model)) == pytest.approx(
        expected, abs=1e-9
    )
    assert scans[0].rdd.getNumPartitions() > 1
    assert (
        sum(len(block) for (block,) in scans[0].collect())
        == offsets.astype(number).nbytes
    )


def test_handles_edge_case_rows_tied_variances_and_column_name_collisions(spark):
    valid = [[1.0], [-1.0, 0.0, 0.0], [0.0, 1.0], [0.0, -1.0], [], []]
    invalid = [None, [1.0, None], [math.nan], [1.0, 1.0, 1.0, math.inf]]
    embeddings = spark.createDataFrame(list(enumerate(valid + invalid)), SCHEMA)
    embeddings = embeddings.selectExpr("*", "'old' AS whitened", "'kept' AS vector")
    model = fit_whitening(embeddings)
    assert (model.count, model.variances) == (6, pytest.approx([1 / 3, 1 / 3]))
    whitened = whiten(embeddings, model)
    assert whitened.columns == embeddings.columns
    assert np.linalg.norm(collect_whitened_matrix(whitened), axis=1) == pytest.approx(
        [3**0.5] * 4 + [0, 0]
    )


@pytest.mark.parametrize("vectors", [[], [[]], [[0.1, 0.7]] * 3])
def test_zero_variance_input_has_no_components(spark, vectors):
    embeddings = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    model = fit_whitening(embeddings)
    assert [row.whitened for row in whiten(embeddings, model).collect()] == [[]] * len(
        vectors
    )
    assert compute_identity_error(whiten(embeddings, model), model) == 0


def test_job_matches_covariance_eigendecomposition(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet").sort_by("vec_id")
    expected, _ = reference_whitening(np.array(table["embedding"].to_pylist()), 8)
    assert collect_whitened_matrix(
        whitened_embeddings(spark, small_dir)
    ) == pytest.approx(expected, abs=1e-10)
