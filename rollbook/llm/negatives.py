"""Hard negative mining for contrastive training, using exact integer scores.

A *positive* is one of the top-scoring rows with the anchor's label. A *hard negative* has a different label and scores
slightly below that positive: high enough to be informative, but not so high that it is likely to be mislabelled.

Anchors and candidates are both partitioned into blocks of bounded size. Each task scores one pair of blocks using the
packed products in ``kronecker`` and emits only its top-k results. Nothing is broadcast, and a skewed label, even one
covering a third of all rows, just produces more blocks. Positives take one such pass within each label, and negatives
take one over all rows.

Input rows have ``vec_id``, ``label`` and ``embedding`` columns. A row is dropped if any of these is null, if its vector
contains a null or non-finite value, or if its norm is large enough that scores could overflow 64 bits. Only vectors of
the same dimension are compared. Duplicate IDs are deduplicated by keeping the greatest label, then the greatest vector.
Ties are broken by the smaller ID. Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rollbook.llm.columns import has_duplicate_ids
from rollbook.llm.kronecker import PackedCandidates, score_bound
from rollbook.llm.vectors import to_padded_matrix, is_finite
from rollbook.operators.joins import splittable_join
from rollbook.storage.scratch import materialize

_RESULT_COLUMNS = ["anchor_id", "band", "vec_id", "score"]
_MAX_SQUARED_NORM = 2.0**62
_MASKED_SCORE = np.iinfo(np.int64).min
# Number of scores a task holds at once, sized to fit in the CPU cache.
_SCORES_PER_BATCH = 1 << 16
# Minimum block size when splitting candidates only to increase parallelism.
_MIN_CANDIDATES = 1 << 10

CandidateSelector = Callable[[pa.Table, pa.Table], Iterator[np.ndarray]]


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining. Each vector component ``x`` is quantized to ``floor(scale * x)``.

    Each anchor gets up to ``positives`` positives. Each positive gets up to ``negatives`` negatives scoring between
    ``least_percent`` and ``most_percent`` of its score, inclusive, so a positive scoring below zero usually gets none.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    anchors_per_task: int = 1 << 14
    candidates_per_task: int = 1 << 15

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.least_percent <= self.most_percent <= 100
        ):
            raise ValueError(
                "Mining needs a positive and a negative, and a band within 0 to 100 percent."
            )


def mine_negatives(
    embeddings: DataFrame, anchor_ids: DataFrame, rules: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triplets for the rows whose ``vec_id`` is in ``anchor_ids``, using all rows as candidates.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1 is the hardest negative), ``negative_id``, ``positive_score``
    and ``negative_score``. Positives with no negatives in their score band are omitted.
    """
    quantized = _quantize_embeddings(embeddings, rules.scale)
    anchors = materialize(
        quantized.join(
            anchor_ids.select(F.col("vec_id").cast("long")), "vec_id", "semi"
        ),
        "anchors",
    )
    positives = _search_candidates(
        anchors,
        quantized,
        ["length", "label"],
        rules,
        partial(_select_positives, rules),
        rules.positives,
    )

    # Integer division truncates towards zero, so subtract the remainder first to floor. Decimals keep products exact.
    floor_div_100 = "bigint(({0} - pmod({0}, 100)) div 100)".format
    bands = positives.selectExpr(
        "anchor_id",
        "vec_id AS positive_id",
        "score AS positive_score",
        "-" + floor_div_100(f"-{rules.least_percent}BD * score") + " AS least",
        floor_div_100(f"{rules.most_percent}BD * score") + " AS most",
    )
    bands = bands.where("least <= most").groupBy(F.col("anchor_id").alias("vec_id"))
    bands = materialize(
        bands.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("bands")), "bands"
    )
    anchors_with_bands = anchors.join(
        bands.select("vec_id", "bands.least", "bands.most"), "vec_id"
    )
    negatives = _search_candidates(
        anchors_with_bands,
        quantized,
        ["length"],
        rules,
        partial(_select_negatives, rules),
        rules.negatives,
    )

    positive = F.get("bands", F.col("band").cast("int"))
    return negatives.join(
        bands.withColumnRenamed("vec_id", "anchor_id"), "anchor_id"
    ).select(
        "anchor_id",
        positive["positive_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["positive_score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize and materialize the valid rows, casting ``vector`` to the narrowest integer type that fits."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    df = embeddings.select(
        F.col("vec_id").cast("long"), "label", scaled.alias("scaled")
    ).dropna()
    squared_norm_bound = F.aggregate(
        "scaled", F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    df = df.where(is_finite(F.col("scaled")) & (squared_norm_bound < _MAX_SQUARED_NORM))
    df = df.select(
        "vec_id", "label", F.transform("scaled", lambda x: F.floor(x)).alias("vector")
    )
    if has_duplicate_ids(embeddings, "vec_id"):
        df = (
            df.groupBy("vec_id")
            .agg(F.max(F.struct("label", "vector")).alias("row"))
            .select("vec_id", "row.*")
        )
    df = materialize(df.withColumn("length", F.size("vector")), "quantized")

    max_magnitude = (
        df.agg(
            F.max(F.greatest(F.array_max("vector"), -1 - F.array_min("vector")))
        ).first()[0]
        or 0
    )
    int_type = (
        "tinyint"
        if max_magnitude < 1 << 7
        else "smallint" if max_magnitude < 1 << 15 else "int"
    )
    return df.withColumn("vector", F.col("vector").cast(f"array<{int_type}>"))


def _search_candidates(
    anchors: DataFrame,
    candidates: DataFrame,
    join_keys: list[str],
    rules: MiningConfig,
    selector: CandidateSelector,
    k: int,
) -> DataFrame:
    """Run ``selector`` on each block pair with matching ``join_keys`` and keep the top ``k`` per anchor and band.

    Each matching anchor-candidate pair is scored in exactly one task.
    """
    parallelism = anchors.sparkSession.sparkContext.defaultParallelism
    row_count = F.count("*")
    min_blocks = F.least(F.ceil(row_count / _MIN_CANDIDATES), F.lit(2 * parallelism))
    candidate_block_counts = candidates.groupBy(*join_keys).agg(
        F.greatest(F.ceil(row_count / rules.candidates_per_task), min_blocks).alias(
            "xs"
        )
    )
    anchor_block_counts = anchors.groupBy(*join_keys).agg(
        F.ceil(row_count / rules.anchors_per_task).alias("ys")
    )
    grids = materialize(
        candidate_block_counts.join(anchor_block_counts, join_keys), "grids"
    )

    def group_by_block_pair(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> GroupedData:
        block_exprs = (
            f"pmod(xxhash64(vec_id), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}",
        )
        return (
            splittable_join(df, grids, join_keys)
            .selectExpr("*", *block_exprs)
            .drop("xs", "ys")
            .groupBy(*join_keys, "x", "y")
        )

    def score_block_pair(anchor_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        selected = (
            selector(anchor_block, candidate_block.sort_by("vec_id"))
            if len(anchor_block) and len(candidate_block)
            else ()
        )
        return pa.table(
            list(np.hstack([np.zeros((len(_RESULT_COLUMNS), 0), np.int64), *selected])),
            _RESULT_COLUMNS,
        )

    cogrouped = group_by_block_pair(anchors, "y", "x").cogroup(
        group_by_block_pair(candidates, "x", "y")
    )
    matches = cogrouped.applyInArrow(
        score_block_pair, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


def _select_positives(
    rules: MiningConfig, anchors: pa.Table, candidates: pa.Table
) -> Iterator[np.ndarray]:
    anchor_ids = anchors["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    for batch_slice, scores in _iter_score_batches(anchors, candidates):
        scores[anchor_ids[batch_slice, None] == vec_ids] = _MASKED_SCORE
        for rows, columns, top_scores in _pop_top_k(
            scores, _MASKED_SCORE + 1, rules.positives
        ):
            yield np.stack(
                [anchor_ids[batch_slice][rows], rows * 0, vec_ids[columns], top_scores]
            )


def _select_negatives(
    rules: MiningConfig, anchors: pa.Table, candidates: pa.Table
) -> Iterator[np.ndarray]:
    anchor_ids = anchors["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    distinct_labels = anchors["label"].unique()
    anchor_labels, candidate_labels = (
        pc.index_in(table["label"], distinct_labels).fill_null(-1).to_numpy()
        for table in (anchors, candidates)
    )
    lower = to_padded_matrix(anchors["least"])
    upper = to_padded_matrix(anchors["most"])
    has_band = (
        np.arange(upper.shape[1])
        < pc.list_value_length(anchors["most"]).to_numpy()[:, None]
    )
    upper, min_upper = np.where(has_band, upper, -1), upper.min(
        axis=1, where=has_band, initial=upper.max()
    )
    for batch_slice, scores in _iter_score_batches(anchors, candidates):
        scores[anchor_labels[batch_slice, None] == candidate_labels] = _MASKED_SCORE
        shortlist = _prune_candidates(scores, min_upper[batch_slice], rules.negatives)
        scores = scores[:, shortlist]
        shortlist_ids = vec_ids[shortlist]
        for band in range(upper.shape[1]):
            masked_scores = np.where(
                scores <= upper[batch_slice, band, None], scores, _MASKED_SCORE
            )
            for rows, columns, top_scores in _pop_top_k(
                masked_scores, lower[batch_slice, band], rules.negatives
            ):
                yield np.stack(
                    [
                        anchor_ids[batch_slice][rows],
                        np.full_like(rows, band),
                        shortlist_ids[columns],
                        top_scores,
                    ]
                )


def _prune_candidates(
    scores: np.ndarray, upper_bound: np.ndarray, k: int
) -> np.ndarray:
    """Return the column indices that could be in a row's top ``k`` under its ``upper_bound`` or any higher bound.

    Few columns qualify, so the full score matrix is searched once instead of once per band.
    """
    above_bound = scores > upper_bound[:, None]
    keep_mask = above_bound.any(axis=0)
    for _, columns, _ in _pop_top_k(
        np.where(above_bound, _MASKED_SCORE, scores), _MASKED_SCORE, k
    ):
        keep_mask[columns] = True
    return np.flatnonzero(keep_mask)


def _iter_score_batches(
    anchors: pa.Table, candidates: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice of each anchor batch and its scores against all candidates."""
    anchor_matrix = to_padded_matrix(anchors["vector"])
    candidate_matrix = to_padded_matrix(candidates["vector"])
    packed = PackedCandidates(
        candidate_matrix, score_bound(anchor_matrix, candidate_matrix)
    )
    batch_size = max(1, _SCORES_PER_BATCH // len(candidate_matrix))
    for start in range(0, len(anchor_matrix), batch_size):
        yield slice(start, start + batch_size), packed.scores(
            anchor_matrix[start : start + batch_size]
        )


def _pop_top_k(
    scores: np.ndarray, min_score: np.ndarray | int, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pop each row's highest score ``k`` times, masking it in place.

    Yields the row indices, column indices and values of the popped scores that are at least ``min_score``.
    """
    rows = np.arange(len(scores))
    for _ in range(k):
        columns = scores.argmax(axis=1)
        top_scores, scores[rows, columns] = scores[rows, columns], _MASKED_SCORE
        matched_rows = np.flatnonzero(top_scores >= min_score)
        yield matched_rows, columns[matched_rows], top_scores[matched_rows]
