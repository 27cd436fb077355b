"""PCA whitening: project embeddings onto their top principal components and scale each to unit variance.

The components are computed by ``lanczos``. Each iteration is one full scan that shuffles no rows and returns a single
vector to the driver. The covariance matrix is never built. Rows are mean-centred before any multiplication, so a
large common offset causes no loss of precision.

The input needs an ``embedding`` column. Rows are skipped if it is null or contains a null or non-finite value. Shorter
vectors are zero-padded to the length of the longest. Rows are not deduplicated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import to_list_array
from rollbook.llm.lanczos import truncated_svd
from rollbook.llm.texts import from_utf8_buffer, to_utf8_buffer
from rollbook.llm.vectors import to_padded_matrix, is_finite, to_float_vector, summed
from rollbook.storage.files import resolve_location
from rollbook.storage.scratch import materialize

# Rows are packed into binary values of this size, which Spark passes to tasks without per-element conversion.
_BLOCK_BYTES = 1 << 14
# Target input size per task, to amortize the cost of launching new tasks on every iteration.
_TASK_BYTES = 32 << 20
# An explained variance ratio below this is indistinguishable from rounding error.
_MIN_EXPLAINED_VARIANCE = 1e-14


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` rows. Each row of ``components`` is a unit eigenvector of their covariance.

    Components are sorted by descending ``variances`` (population variances, divided by ``count``). The
    largest-magnitude entry of each component is positive.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(embeddings: DataFrame, components: int = 8) -> Whitening:
    """Fit a whitening model with at most ``components`` principal components on all rows.

    Zero-variance directions cannot be whitened and are dropped, so identical rows, a single row or an empty input
    yield no components. For tied variances, an arbitrary orthonormal basis of the eigenspace is used.
    """
    if components < 1:
        raise ValueError("Whitening needs at least one component.")
    vector = F.col("vector")
    vectors = embeddings.select(to_float_vector(embeddings).alias("vector")).where(
        is_finite(vector)
    )
    # float32 halves the data scanned. Use it only if the cast is lossless for all entries, as it is for small integers.
    count, width, fits_float32 = vectors.agg(
        F.count("*"),
        F.zeroifnull(F.max(F.size(vector))),
        F.bool_and(vector == vector.cast("array<float>")),
    ).first()
    if not width:
        return Whitening(count, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    stored_rows = _StoredRows.of(
        vectors, np.float32 if fits_float32 else np.float64, count, width
    )

    # Compute the mean in two passes: the second corrects the rounding error of the first.
    mean = (
        stored_rows.sum(np.zeros(width), lambda block: block.sum(axis=0), width) / count
    )
    mean += stored_rows.sum(mean, lambda block: block.sum(axis=0), width) / count
    (sum_squares,) = stored_rows.sum(mean, lambda block: np.vdot(block, block), 1)
    if not 0 < sum_squares < np.inf:
        return Whitening(count, mean, np.zeros((0, width)), np.zeros(0), sum_squares)

    def compute_products(direction: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_block_products(block: np.ndarray) -> np.ndarray:
            u = block @ direction
            return np.append(u @ u, u @ block)

        squared_norm, *gram_product = stored_rows.sum(
            mean, compute_block_products, 1 + width
        )
        return squared_norm, np.array(gram_product)

    singular_values, axes = truncated_svd(
        compute_products, width, components, np.sqrt(sum_squares)
    )
    axes *= np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    has_variance = singular_values**2 > _MIN_EXPLAINED_VARIANCE * sum_squares
    return Whitening(
        count,
        mean,
        axes[has_variance],
        singular_values[has_variance] ** 2 / count,
        sum_squares / count,
    )


def whiten(embeddings: DataFrame, whitening: Whitening) -> DataFrame:
    """Return the valid rows with a ``whitened`` column (one value per component) added or replaced. Does not shuffle.

    The input can differ from the training data. Vectors are truncated to the length of the longest training vector.
    """
    mean = whitening.mean
    projection = whitening.components.T / np.sqrt(whitening.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        whitened = (to_padded_matrix(vectors, len(mean)) - mean) @ projection
        return to_list_array(
            whitened.ravel(), np.arange(len(vectors) + 1) * projection.shape[1]
        )

    vector = to_float_vector(embeddings)
    return embeddings.where(is_finite(vector)).withColumn(
        "whitened", project(F.slice(vector, 1, len(mean)))
    )


def compute_identity_error(whitened: DataFrame, whitening: Whitening) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity, or 0 if empty.

    On the training data this checks numerical accuracy. On new data it measures drift.
    """
    size = len(whitening.variances) + 1

    def compute_moments(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        augmented = np.column_stack(
            [np.ones(len(batch)), to_padded_matrix(batch["whitened"], size - 1)]
        )
        yield (augmented.T @ augmented).ravel()

    sums = summed(whitened.select("whitened"), compute_moments, size * size).reshape(
        size, size
    )
    if not sums[0, 0]:
        return 0.0
    means = sums / sums[0, 0]
    return float(
        np.abs(
            means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(size - 1)
        ).max(initial=0)
    )


def save_whitening(spark: SparkSession, whitening: Whitening, path: str) -> None:
    """Save the model to a JSON file that ``load_whitening`` restores losslessly."""
    resolve_location(spark, path).write_json(
        {name: np.asarray(value).tolist() for name, value in vars(whitening).items()}
    )


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    params = resolve_location(spark, path).read_json()
    mean = np.array(params["mean"])
    variances = np.array(params["variances"])
    components = np.reshape(params["components"], (len(variances), len(mean)))
    return Whitening(
        params["count"], mean, components, variances, params["total_variance"]
    )


@dataclass(frozen=True)
class _StoredRows:
    """A matrix materialized in scratch storage as binary ``blocks`` of complete rows."""

    blocks: DataFrame
    number: type
    width: int

    @classmethod
    def of(
        cls, vectors: DataFrame, number: type, count: int, width: int
    ) -> "_StoredRows":
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = (
                    to_padded_matrix(batch["vector"], width)
                    .astype(number, copy=False)
                    .view(np.uint8)
                )
                offsets = np.append(
                    np.arange(0, len(rows), max(1, _BLOCK_BYTES // rows.shape[1])),
                    len(rows),
                )
                yield pa.record_batch(
                    {
                        "block": from_utf8_buffer(
                            rows.ravel(), offsets * rows.shape[1]
                        ).view(pa.binary())
                    }
                )

        blocks = materialize(vectors.mapInArrow(pack_blocks, "block binary"), "rows")
        return cls(
            blocks.coalesce(
                1 + count * width * np.dtype(number).itemsize // _TASK_BYTES
            ),
            number,
            width,
        )

    def sum(
        self, centre: np.ndarray, term: Callable[[np.ndarray], np.ndarray], size: int
    ) -> np.ndarray:
        """Sum ``term(block - centre)`` over all row blocks. ``term`` must return ``size`` values."""
        dtype, width = self.number, self.width

        def compute_terms(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            rows = (
                to_utf8_buffer(batch["block"].cast(pa.binary()))[0]
                .view(dtype)
                .reshape(-1, width)
            )
            return (
                term(block - centre)
                for block in np.array_split(rows, 1 + rows.size // _BLOCK_BYTES)
            )

        return summed(self.blocks, compute_terms, size)
