"""Toxicity scoring with two class-conditional Kneser-Ney bigram models, one toxic and one ordinary (non-toxic).

A text is scored by its per-word log-likelihood ratio. Most of a toxic text is ordinary language, on which two
independent models would differ only by noise. The models therefore share their discounts and backoff counts, and
differ only in how each count is split between the classes. An n-gram gets its own *toxic share* only if it is
clearly associated with one class across many distinct contexts, a count that duplicate texts cannot inflate.
Otherwise a bigram backs off to the share of its last word, a word to that of its stem, and a stem to the overall
share.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import run_concurrently
from rollbook.llm.arrays import hash_columns, segment_sums
from rollbook.llm.blocks import shard_count
from rollbook.llm.columns import text_or_empty
from rollbook.llm.kneser_ney import estimate_discounts
from rollbook.llm.mapped_arrays import (
    MOST_MAPPED_FILES,
    HashArrays,
    create_array_folder,
    open_array_folder,
)
from rollbook.llm.texts import (
    Words,
    add_text_columns,
    hash_strings,
    split_words,
    sanitized_text,
    iter_text_slices,
)
from rollbook.operators.joins import splittable_join
from rollbook.storage.files import resolve_location
from rollbook.storage.scratch import materialize

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_STEM_LENGTH = 4
# Prior log odds against an n-gram having its own toxic share.
_PRIOR_LOG_ODDS_PENALTY = 6.0
# Cap on the effective sample size. Words are bursty by topic and language, so contexts are not independent.
_MAX_EVIDENCE = 32
# During calibration, per-word log-likelihood ratios well above this many nats are compressed logarithmically.
_CONTRAST_SCALE = 0.01
_SHARD_TEXT_BYTES = 2 << 20

_SCORE_SCHEMA = (
    "ordinary_log_likelihood double, toxic_log_likelihood double, score double"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Bigram model: P(w | v) = pairs[v, w] + backoff[v] * continuation[w] * s, where ``s`` is a class's share of ``w``.

    ``pairs`` stores one value per class, ordinary first. ``words`` stores the continuation probability and the
    toxic share, ``contexts`` the backoff weight per class, and ``stems`` the toxic share.
    """

    pairs: HashArrays
    contexts: HashArrays
    words: HashArrays
    stems: HashArrays
    overall_share: float
    unknown_probability: float
    toxic_backoff_mass: float
    slope: float = 0.0
    intercept: float = 0.0

    def log_likelihoods(self, texts: pa.StringArray) -> np.ndarray:
        """Return each text's mean log-likelihood per word, in nats, with one row per class: ordinary, then toxic."""
        words, hashes, stems = _tokens(texts)
        continuation, share = self.words.lookup(hashes)
        (stem_share,) = self.stems.lookup(stems)
        share = np.select(
            [continuation > 0, stem_share > 0], [share, stem_share], self.overall_share
        )
        lower_order = np.where(
            continuation > 0, continuation, self.unknown_probability
        ) * np.array([1 - share, share])

        # Append a sentinel context with hash 0 for the start of a text.
        hashes, previous = np.append(hashes, np.uint64(0)), _lag_values(
            words.index, words, len(hashes)
        )
        backoff = self.contexts.lookup(hashes)
        backoff[:, backoff[0] == 0] = [
            [1 / (1 - self.toxic_backoff_mass)],
            [1 / self.toxic_backoff_mass],
        ]
        probabilities = self.pairs.lookup(
            hash_columns(hashes[previous], hashes[words.index])
        )
        probabilities += backoff.take(previous, axis=1) * lower_order.take(
            words.index, axis=1
        )
        return np.array(
            [segment_sums(np.log(p), words.offsets) for p in probabilities]
        ) / np.maximum(words.counts, 1)

    def score(self, texts: pa.StringArray) -> list[np.ndarray]:
        ordinary, toxic = self.log_likelihoods(texts)
        score = _sigmoid(
            self.intercept + self.slope * _compute_contrast(ordinary, toxic)
        )
        return [
            ordinary,
            toxic,
            np.where(pc.match_substring_regex(texts, r"[^\x20\x09-\x0D]"), score, 0.0),
        ]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 3_000,
    model_dir: str | None = None,
) -> ToxicityModel:
    """Fit both models and calibrate the score on documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_per_class`` documents per class are sampled by id hash. This bounds both the broadcast ids and
    the rows collected for calibration. Null labels are ignored, a document with conflicting labels is toxic, and
    identical texts are deduplicated. If one class has no documents, all scores are close to the other's label.
    The model's arrays are written to a new folder in ``model_dir``, or in scratch space by default.
    """
    toxic = F.col("toxic").cast("int")
    labels = (
        labels.where(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    labels = materialize(labels.join(docs.select("doc_id"), "doc_id", "semi"), "labels")
    ordinary_ids, toxic_ids = (
        labels.where(toxic == label).orderBy(F.xxhash64("doc_id")).limit(max_per_class)
        for label in (0, 1)
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(ordinary_ids.union(toxic_ids)), "doc_id"
    )
    sample = materialize(
        sample.select("toxic", text_or_empty().alias("text")).distinct(), "sample"
    )

    model = _fit_language_models(sample, model_dir)
    scored = score_toxicity(sample, model).select(
        "toxic", "ordinary_log_likelihood", "toxic_log_likelihood"
    )
    classes, *likelihoods = np.array(sorted(scored.collect()), float).reshape(-1, 3).T
    class_sizes = dict(labels.groupBy("toxic").count().collect())
    intercept, slope = _calibrate(
        _compute_contrast(*likelihoods), classes.astype(int), class_sizes
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add both per-word log-likelihoods and ``score``, the probability that the text as a whole is toxic.

    The score depends only on the text and requires no shuffle. Null, empty and whitespace-only texts score 0.
    Duplicate rows are scored separately, and empty input produces empty output.
    """
    return add_text_columns(docs, _SCORE_SCHEMA, model.score)


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write a small JSON metadata file that ``load_toxicity_model`` uses to locate the model's arrays."""
    arrays = {
        name: [value.shards, value.width]
        for name, value in vars(model).items()
        if isinstance(value, HashArrays)
    }
    scalars = {name: value for name, value in vars(model).items() if name not in arrays}
    resolve_location(spark, path).write_json(
        {
            "folder": model.pairs.folder.location.uri,
            "arrays": arrays,
            "figures": scalars,
        }
    )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    metadata = resolve_location(spark, path).read_json()
    folder = open_array_folder(spark, metadata["folder"]).for_reading(spark)
    arrays = {
        name: HashArrays(folder, name, *shape)
        for name, shape in metadata["arrays"].items()
    }
    return ToxicityModel(**arrays, **metadata["figures"])


def _tokens(texts: pa.StringArray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, plus the hashes of each distinct word's normalized form and of that form's stem."""
    words = split_words(texts)
    terms = pc.utf8_trim(pc.utf8_lower(words.distinct), _PUNCTUATION)
    return (
        words,
        hash_strings(terms),
        Words.of(
            pc.utf8_slice_codeunits(terms, 0, _STEM_LENGTH), words.offsets
        ).hashes(),
    )


def _lag_values(values: np.ndarray, words: Words, fill_value: int) -> np.ndarray:
    previous = np.roll(values, 1)
    previous[words.offsets[:-1][words.counts > 0]] = fill_value
    return previous


def _extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        words, hashes, stems = _tokens(texts)
        word = hashes[words.index]
        context = _lag_values(word, words, 0)
        hashed = [
            hash_columns(context, word),
            context,
            word,
            stems[words.index],
            _lag_values(context, words, 0),
        ]
        columns = [
            *(column.view(np.int64) for column in hashed),
            np.repeat(rows["toxic"].to_numpy(), words.counts),
        ]
        yield pa.record_batch(
            columns, ["pair", "context", "word", "stem", "before", "toxic"]
        )


def _fit_language_models(sample: DataFrame, model_dir: str | None) -> ToxicityModel:
    spark = sample.sparkSession
    bigrams, words = _count(sample)
    bigram_discount = _compute_discount(bigrams, "count")
    word_discount = _compute_discount(words, "contexts")
    totals = words.agg(
        F.count("*"),
        *(
            F.zeroifnull(F.sum(column))
            for column in ("contexts", "toxic", word_discount)
        ),
    )
    vocab_size, n_contexts, toxic_contexts, total_discount = totals.first()
    overall_share = (toxic_contexts + 1) / (n_contexts + 2)
    oov_prob = total_discount / n_contexts / (vocab_size + 1) if n_contexts else 1.0

    stems = words.groupBy("stem").agg(
        F.sum("contexts").alias("contexts"), F.sum("toxic").alias("toxic")
    )
    stems = stems.select(
        "stem", _estimate_toxic_share(F.lit(overall_share)).alias("stem_share")
    )
    words = splittable_join(words, stems, ["stem"]).select(
        "word",
        ((F.col("contexts") - word_discount) / n_contexts + oov_prob).alias(
            "continuation"
        ),
        _estimate_toxic_share(F.col("stem_share")).alias("word_share"),
    )
    words = materialize(words, "words")
    toxic_mass = (
        words.agg(F.expr("sum(continuation * word_share)")).first()[0] or 0.0
    ) + oov_prob * overall_share

    discounted = F.col("count") - bigram_discount
    share = _estimate_toxic_share(F.col("word_share"))
    split_counts = {
        "ordinary": discounted * (1 - share),
        "toxic": discounted * share,
        "set_aside": bigram_discount,
    }
    bigrams = (
        splittable_join(bigrams, words, ["word"])
        .withColumns(split_counts)
        .select("pair", "context", *split_counts)
    )
    bigrams = materialize(bigrams, "pairs")
    totals = bigrams.groupBy("context").agg(
        F.sum("set_aside").alias("set_aside"),
        (F.sum("ordinary") + F.sum("set_aside") * (1 - toxic_mass)).alias(
            "ordinary_total"
        ),
        (F.sum("toxic") + F.sum("set_aside") * toxic_mass).alias("toxic_total"),
    )
    joined = splittable_join(bigrams.drop("set_aside"), totals, ["context"])
    tables = {
        "pairs": joined.selectExpr(
            "pair",
            "ordinary / ordinary_total AS ordinary",
            "toxic / toxic_total AS toxic",
        ),
        "contexts": totals.selectExpr(
            "context",
            "set_aside / ordinary_total AS ordinary",
            "set_aside / toxic_total AS toxic",
        ),
        "words": words,
        "stems": stems,
    }
    folder = create_array_folder(spark, "toxicity", model_dir)
    n_shards = min(MOST_MAPPED_FILES, shard_count(sample, _SHARD_TEXT_BYTES))
    arrays = [
        HashArrays(folder, name, n_shards, len(df.columns) - 1)
        for name, df in tables.items()
    ]
    run_concurrently(
        spark,
        *(lambda array=array: array.write(tables[array.name]) for array in arrays),
    )
    folder = folder.for_reading(spark)
    return ToxicityModel(
        *(replace(array, folder=folder) for array in arrays),
        overall_share,
        oov_prob,
        toxic_mass,
    )


def _count(sample: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count distinct ``contexts`` per bigram and per word. ``toxic`` sums each context's fraction of toxic uses."""
    occurrences = sample.select("toxic", sanitized_text()).mapInArrow(
        _extract_occurrences,
        "pair long, context long, word long, stem long, before long, toxic int",
    )
    keys = ("pair", "context", "word", "stem")
    trigrams = occurrences.groupBy(*keys, "before").agg(
        F.count("*").alias("count"), F.sum("toxic").alias("toxic_count")
    )
    context_aggs = (
        F.count("*").alias("contexts"),
        F.sum(F.col("toxic_count") / F.col("count")).alias("toxic"),
    )
    bigrams = trigrams.groupBy(*keys).agg(
        *context_aggs, *(F.sum(col).alias(col) for col in ("count", "toxic_count"))
    )
    bigrams = materialize(bigrams, "pair-counts")
    return bigrams, materialize(
        bigrams.groupBy("word", "stem").agg(*context_aggs), "word-counts"
    )


def _compute_discount(df: DataFrame, count_col: str) -> Column:
    d1, d2, d3_plus = estimate_discounts(
        df.agg(*(F.count_if(F.col(count_col) == k) for k in (1, 2, 3, 4))).first()
    )
    return (
        F.when(F.col(count_col) == 1, d1)
        .when(F.col(count_col) == 2, d2)
        .otherwise(d3_plus)
    )


def _estimate_toxic_share(prior: Column) -> Column:
    """Interpolate from the ``prior`` share to a row's observed share by the probability that they differ (BIC)."""
    contexts = F.col("contexts")
    observed = (F.col("toxic") + 0.1 * prior) / (contexts + 0.1)
    kl_div = observed * F.log(observed / prior) + (1 - observed) * F.log(
        (1 - observed) / (1 - prior)
    )
    n_eff = contexts / (1 + contexts / _MAX_EVIDENCE)
    share = prior + (observed - prior) / (
        1 + F.sqrt(1 + n_eff) * F.exp(_PRIOR_LOG_ODDS_PENALTY - n_eff * kl_div)
    )
    return F.least(F.greatest(share, F.lit(1e-4)), F.lit(1 - 1e-4))


def _compute_contrast(ordinary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    return np.arcsinh((toxic - ordinary) / _CONTRAST_SCALE)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(
    contrast: np.ndarray, classes: np.ndarray, class_sizes: dict[int, int]
) -> list[float]:
    """Fit a ridge logistic regression with Newton's method, reweighting the classes to their true proportions."""
    sizes = np.array([class_sizes.get(label, 0) for label in (0, 1)])
    weights = (sizes / max(1, sizes.sum()) * len(classes))[classes] / np.bincount(
        classes, minlength=2
    )[classes]
    features = np.array([np.ones_like(contrast), contrast])
    coefficients = np.zeros(2)
    l2_penalty = 0.5
    for _ in range(50):
        predicted = _sigmoid(coefficients @ features)
        gradient = (
            features @ (weights * (predicted - classes)) + l2_penalty * coefficients
        )
        hessian = (
            features * weights * predicted * (1 - predicted)
        ) @ features.T + l2_penalty * np.eye(2)
        coefficients -= np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    return coefficients.tolist() if sizes[1] else [-10.0, 0.0]
