"""Temperature-based source mixing using only built-in Spark functions.

A source's weight is proportional to its token share raised to an exponent: 1 preserves the corpus distribution, and
0 weights all sources equally. Weights are converted to token budgets. Each source fills its budget over *epochs*:
every epoch reads the source's document blocks in a new seeded order, and the last is truncated at the budget.

Each source is therefore a single ordered stream of documents. A document's cumulative token count in that stream
determines both whether it fits the budget and its position in the mix. The running totals are computed on a table of
token counts, in stripes of bounded size, and the texts are joined only to the final schedule.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import columns_except, unique_column_name, word_count
from rollbook.operators.joins import splittable_join
from rollbook.operators.ordered import with_running_totals
from rollbook.storage.scratch import materialize

# Sort keys that define the read order of a mix.
MIX_ORDER = ("position", "source")
BLOCKS_PER_STRIPE = 16

_BISECTION_STEPS = 50
_MAX_STRIPES = 1 << 20
_SCHEDULE_COLUMNS = ("epoch", "exponent", "source_weight", "block", "position")


@dataclass(frozen=True)
class MixTarget:
    """Mixing constraints: weights are flattened until they reach ``entropy`` or a source hits ``max_epochs``.

    ``entropy`` is normalized by the entropy of uniform weights. ``size`` is the total token budget, as a multiple of
    the corpus token count.
    """

    entropy: float = 0.999
    max_epochs: float = 2.0
    size: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.size <= self.max_epochs):
            raise ValueError(
                "A mix needs an entropy from 0 to 1 and a positive size of at most max_epochs."
            )


def compute_source_weights(
    token_counts: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Compute ``tokens``, ``exponent``, ``weight`` and ``budget`` per source from ``source`` and ``n_tokens`` rows.

    Only the distinct token totals are collected to the driver, and there are fewer than ``sqrt(2 * total_tokens)``.
    """
    sources = (
        token_counts.groupBy("source")
        .agg(F.sum("n_tokens").alias("tokens"))
        .where("tokens > 0")
    )
    sources = materialize(sources, "sources")
    tokens, frequencies = (
        np.array(sorted(sources.groupBy("tokens").count().collect()), float)
        .reshape(-1, 2)
        .T
    )
    exponent = (
        _bisect_exponent(tokens, frequencies, target) if frequencies.sum() > 1 else 1.0
    )
    weight = F.pow("tokens", exponent) / float(frequencies @ tokens**exponent)
    budget = F.round(weight * target.size * float(frequencies @ tokens)).cast("long")
    max_budget = F.floor(F.col("tokens") * target.max_epochs)
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.least(budget, max_budget),
        }
    )


def schedule_mix(
    token_counts: DataFrame,
    target: MixTarget = MixTarget(),
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Build the ``mix_sources`` schedule from ``doc_id``, ``source`` and ``n_tokens`` rows.

    Token counts are summed across rows with the same ID and source.
    """
    token_counts = (
        token_counts.where("n_tokens > 0")
        .groupBy("doc_id", "source")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    token_counts = materialize(token_counts, "sizes")
    # Wrap the source in an array to get a null-safe join key.
    budgets = (
        compute_source_weights(token_counts, target)
        .withColumn("stream", F.array("source"))
        .drop("source")
    )
    with_budgets = splittable_join(
        token_counts.withColumn("stream", F.array("source")), budgets, ["stream"]
    )

    num_blocks = F.ceil(F.col("tokens") / block_tokens)
    block = F.pmod(F.xxhash64(F.lit(seed).cast("long"), "doc_id"), num_blocks)
    samples = with_budgets.withColumn(
        "epoch", F.expr("explode(sequence(0L, greatest(budget - 1, 0) div tokens))")
    )
    samples = samples.withColumns(
        {
            "block": block,
            "draw": F.xxhash64(F.lit(seed).cast("long"), "source", "epoch", block),
        }
    )
    samples = samples.withColumn("in_block", F.xxhash64("doc_id", "draw"))
    num_stripes = F.least(F.ceil(num_blocks / BLOCKS_PER_STRIPE), F.lit(_MAX_STRIPES))
    stripe = F.col("epoch") * num_stripes + F.shiftright(
        (F.shiftright("draw", 32) + (1 << 31)) * num_stripes, 32
    )
    samples = with_running_totals(
        samples,
        {"spent": F.col("n_tokens")},
        ["stream"],
        ["draw", "in_block", "doc_id"],
        stripe,
    )

    position = (F.col("spent") - F.col("n_tokens") / 2) / F.col("budget")
    scheduled = samples.where("spent <= budget").withColumns(
        {"source_weight": F.col("weight"), "position": position}
    )
    return scheduled.select(*token_counts.columns, *_SCHEDULE_COLUMNS)


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    token_count: Column | None = None,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Return one row per occurrence of a document in the mix. ``token_count`` defaults to the word count.

    Adds ``n_tokens``, a zero-based ``epoch``, ``exponent``, ``source_weight``, ``block`` and ``position``, replacing
    any existing columns with those names. ``position`` is the fraction of the source's budget consumed at the
    document's midpoint. Sorting by ``MIX_ORDER``, which breaks ties by source, therefore interleaves sources
    proportionally to within one document. No source exceeds its budget, and any shortfall is smaller than the first
    excluded document, however long that document is.

    A null source is treated like any other. Documents with no tokens, such as null or empty texts, are never sampled.
    Rows in a source with the same ``doc_id`` (including null) count as one document and are included or excluded
    together. The result is independent of partitioning, and empty input produces empty output.
    """
    token_count = (
        (word_count() if token_count is None else token_count)
        .cast("long")
        .alias("n_tokens")
    )
    schedule = schedule_mix(
        docs.select("doc_id", "source", token_count), target, block_tokens, seed
    )
    struct_name = unique_column_name(docs, "use")
    entry = F.col(struct_name)
    entries = materialize(schedule.select(F.struct("*").alias(struct_name)), "schedule")
    # Count tokens before the join so that texts are shuffled only if the caller selects them.
    counted = docs.select(
        *columns_except(docs, ["n_tokens", *_SCHEDULE_COLUMNS]), token_count
    )
    joined = counted.join(
        entries,
        F.col("doc_id").eqNullSafe(entry["doc_id"])
        & F.col("source").eqNullSafe(entry["source"]),
    )
    return joined.withColumns(
        {column: entry[column] for column in _SCHEDULE_COLUMNS}
    ).drop(struct_name)


def _bisect_exponent(
    tokens: np.ndarray, frequencies: np.ndarray, target: MixTarget
) -> float:
    """Find the smallest exponent that satisfies ``target``.

    Bisection works because both the entropy and the smallest source's epoch count decrease as the exponent increases.
    """

    def exceeds_target(exponent: float) -> bool:
        weights = tokens**exponent / (frequencies @ tokens**exponent)
        entropy = -(frequencies @ (weights * np.log(weights))) / math.log(
            frequencies.sum()
        )
        epochs = weights * target.size * (frequencies @ tokens) / tokens
        return entropy > target.entropy or epochs.max() > target.max_epochs

    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (mid, high) if exceeds_target(mid) else (low, mid)
    return high
