"""Embedding utilities: validate vectors in Spark and convert them to matrices in tasks."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType


def to_float_vector(embeddings: DataFrame) -> Column:
    """Cast ``embedding`` to double precision, unless it is stored in single precision."""
    dtype = embeddings.select("embedding").schema[0].dataType
    return F.col("embedding").cast(
        "array<float>" if isinstance(dtype.elementType, FloatType) else "array<double>"
    )


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and contains no null, infinity or NaN. The result is never null."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width`` (default: the longest vector's length)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    width = lengths.max(initial=0) if width is None else width
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def summed(
    rows: DataFrame, terms: Callable[[pa.RecordBatch], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Return the element-wise sum of the arrays of length ``size`` that ``terms`` yields for each batch of ``rows``.

    Tasks compute partial sums that Spark aggregates, so the collected size is independent of row and task counts.
    """

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (term for batch in batches for term in terms(batch)), np.zeros(size)
        )
        yield pa.record_batch({"place": np.arange(size), "term": total})

    sums = (
        rows.mapInArrow(compute_partial_sum, "place long, term double")
        .groupBy("place")
        .sum("term")
    )
    sums_by_index = dict(sums.coalesce(1 + size // 256).collect())
    return np.array([sums_by_index.get(i, 0.0) for i in range(size)])
