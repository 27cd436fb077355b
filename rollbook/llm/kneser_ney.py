"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for perplexity scoring.

Training uses one shuffle for the vocabulary and one per order, from highest to lowest. Each shuffle pre-aggregates
counts map-side and partitions by a hash of the full n-gram, so no word or context becomes a hot key.
A task reduces a contiguous range of shards, one at a time, and writes them as one sorted hash array. It also emits
each n-gram's contributions to the next lower order: a continuation count for its suffix, and its own count for its
context total. No n-grams are pruned.

Scoring needs no shuffle because workers memory-map the arrays. They map at most 1,024 files per order, which by
default hold the counts for about 170 GB of text. Larger models would not fit on one machine, so their lookups are
routed to the tasks that hold the relevant files (see ``excerpts``). Both paths produce the same scores.

Texts are tokenized into words with A-Z lowercased, followed by one end token.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.arrays import (
    hash_columns,
    lengths_to_offsets,
    owners,
    find_run_offsets,
    segment_sums,
)
from rollbook.llm.blocks import (
    BLOCK_SCHEMA,
    ShardTables,
    pool_rows,
    coalesce_tables,
    reduce_shard_ranges,
    shard_count,
    stack_columns,
    to_blocks,
)
from rollbook.llm.excerpts import Lookup, TextParts
from rollbook.llm.mapped_arrays import (
    ArrayFolder,
    HashArrays,
    create_array_folder,
    open_array_folder,
    run_writes,
    shards_per_file,
)
from rollbook.llm.texts import (
    add_text_columns,
    hash_strings,
    split_words,
    sanitized_text,
    iter_text_slices,
)
from rollbook.storage.files import resolve_location

# Id 0 is reserved for out-of-vocabulary words. The start token is only used as context and is never predicted.
_START_ID, _FIRST_WORD_ID = 1, 2
_END_HASH = np.uint64(0)
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class NgramCounts:
    """Storage locations and shard layout of a model's counts."""

    words: ArrayFolder
    ngrams: ArrayFolder
    order: int
    shards: int
    per_file: int

    @property
    def vocabulary(self) -> HashArrays:
        """Lookup table of each word's id and frequency."""
        return HashArrays(
            self.words, "words", self.shards, width=2, per_file=self.per_file
        )

    def of_length(self, length: int) -> HashArrays:
        """Return the lookup table of counts for n-grams of the given length.

        Lower orders store the continuation count (number of distinct preceding words), followed by context statistics:
        the total count of the following words, and the number of following words with a count of 1, 2 and 3+.
        """
        width = 1 if length == self.order else 5
        return HashArrays(
            self.ngrams,
            f"{length}-grams",
            self.shards,
            width,
            length > 1,
            self.per_file,
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``tallies[n - 1]`` holds the total n-gram count, then the counts of counts for 1-4 and 5+."""

    counts: NgramCounts
    train_tokens: int
    tallies: list[list[int]]


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1, 2, 3 and 4."""
    if min(counts_of_counts) == 0:
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    model_dir: str | None = None,
    shard_text_bytes: int = 5 << 20,
) -> KneserNeyModel:
    """Train on the full texts, writing n-gram counts to new folders in ``model_dir`` (default: scratch space).

    Each task needs about 30 times ``shard_text_bytes`` of memory. Null texts are treated as empty, i.e. a single end
    token. Duplicate rows are all counted. Empty input gives an empty vocabulary and probability 1 for every token.
    """
    if order < 1:
        raise ValueError("The order of a language model is at least 1.")
    spark = docs.sparkSession
    texts = docs.select(sanitized_text())
    words_folder, ngrams_folder = (
        create_array_folder(spark, label, model_dir) for label in ("words", "ngrams")
    )
    shards = shard_count(docs, shard_text_bytes)
    counts = NgramCounts(
        words_folder, ngrams_folder, order, shards, shards_per_file(spark, shards)
    )

    word_blocks = texts.mapInArrow(
        partial(_count_words, counts.vocabulary), BLOCK_SCHEMA
    )
    totals = reduce_shard_ranges(
        word_blocks,
        shards,
        counts.per_file,
        partial(_write_vocabulary, counts.vocabulary),
        "tokens long",
    )
    train_tokens = totals.groupBy().sum().first()[0] or 0

    counts = _finalize_counts(spark, counts, "words")
    blocks = _count_highest_order_ngrams(texts, counts)
    for length in range(order, 0, -1):
        blocks = reduce_shard_ranges(
            blocks, shards, counts.per_file, partial(_write_ngrams, counts, length)
        )
    run_writes(blocks)
    return KneserNeyModel(
        _finalize_counts(spark, counts, "ngrams"),
        train_tokens,
        _sum_tallies(spark, counts),
    )


def score_texts(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add each full text's ``score`` (log10 probability) and per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``, a unigram baseline with add-one
    smoothing. A null or empty text is scored as a single end token. Identical texts get identical scores, duplicate
    rows are all scored, and empty input produces empty output.
    """
    counts = model.counts
    if counts.vocabulary.can_be_mapped:
        return add_text_columns(
            docs,
            _SCORES_SCHEMA,
            lambda texts: _score_batch(model, texts, HashArrays.lookup),
        )

    def hash_ngrams(length: int, texts: pa.StringArray, lookup: Lookup) -> np.ndarray:
        tokens = _Tokens.of(texts)
        ids = tokens.look_up(counts.vocabulary, lookup)[0]
        index = tokens.padded(max(1, counts.order - 1))[0]
        return _ngram_hashes(ids, index, length)

    lookup_requests = (
        (counts.of_length(length), partial(hash_ngrams, length))
        for length in range(1, counts.order + 1)
    )
    return (
        _partition_with_vocabulary(docs, counts)
        .fetching(*lookup_requests)
        .add_columns(_SCORES_SCHEMA, partial(_score_batch, model))
    )


def save_language_model(spark: SparkSession, model: KneserNeyModel, path: str) -> None:
    """Write a small JSON manifest that ``load_language_model`` uses to locate the model's arrays."""
    counts = model.counts
    folder_uris = [counts.words.location.uri, counts.ngrams.location.uri]
    layout = {
        "folders": folder_uris,
        "shards": counts.shards,
        "per_file": counts.per_file,
    }
    resolve_location(spark, path).write_json(
        {**layout, "train_tokens": model.train_tokens, "tallies": model.tallies}
    )


def load_language_model(spark: SparkSession, path: str) -> KneserNeyModel:
    manifest = resolve_location(spark, path).read_json()
    words_folder, ngrams_folder = (
        open_array_folder(spark, uri) for uri in manifest["folders"]
    )
    counts = NgramCounts(
        words_folder,
        ngrams_folder,
        len(manifest["tallies"]),
        manifest["shards"],
        manifest["per_file"],
    )
    return KneserNeyModel(
        _finalize_counts(spark, counts, "words", "ngrams"),
        manifest["train_tokens"],
        manifest["tallies"],
    )


def _finalize_counts(
    spark: SparkSession, counts: NgramCounts, *folder_fields: str
) -> NgramCounts:
    """Prepare the named folders for memory-mapping on every worker, unless the model is too large to map."""
    if not counts.vocabulary.can_be_mapped:
        return counts
    return replace(
        counts,
        **{name: getattr(counts, name).for_reading(spark) for name in folder_fields},
    )


def _partition_with_vocabulary(docs: DataFrame, counts: NgramCounts) -> TextParts:
    return TextParts.of(docs).fetching(
        (counts.vocabulary, lambda texts, _: _Tokens.of(texts).hashes)
    )


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded tokens. Text ``i`` has the tokens ``hashes[index[offsets[i]:offsets[i + 1]]]``."""

    hashes: np.ndarray
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "_Tokens":
        words = split_words(pc.ascii_lower(texts))
        index = np.insert(words.index, words.offsets[1:], len(words.distinct))
        return cls(
            np.append(hash_strings(words.distinct), _END_HASH),
            index,
            lengths_to_offsets(words.counts + 1),
        )

    def padded(self, pad_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``index`` with ``pad_length`` start tokens (-1) before each text, and the real tokens' positions."""
        positions = np.arange(len(self.index)) + pad_length * (owners(self.offsets) + 1)
        return (
            np.insert(self.index, np.repeat(self.offsets[:-1], pad_length), -1),
            positions,
        )

    def look_up(
        self, vocabulary: HashArrays, lookup: Lookup
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct tokens' ids, with the start token id appended, and their training frequencies."""
        ids, frequencies = lookup(vocabulary, self.hashes)
        return np.append(ids.astype(np.int64), _START_ID), frequencies


def _sum_by_key(
    keys: np.ndarray,
    table: np.ndarray,
    key_columns: int,
    sort_by: np.ndarray | None = None,
) -> np.ndarray:
    """Sort (by key by default) and merge adjacent rows with equal keys, summing all but the first ``key_columns``."""
    order = np.argsort(keys if sort_by is None else sort_by)
    run_starts = find_run_offsets(keys[order])[:-1]
    sums = (
        np.add.reduceat(column[order], run_starts) for column in table[key_columns:]
    )
    return stack_columns(*table[:key_columns].take(order[run_starts], axis=1), *sums)


def _count_words(
    vocabulary: HashArrays, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_slices = (_Tokens.of(texts) for _, texts in iter_text_slices(batches))
    for table in coalesce_tables(
        (
            stack_columns(tokens.hashes, np.bincount(tokens.index))
            for tokens in token_slices
        ),
        rows=1 << 21,
    ):
        aggregated = _sum_by_key(table[0], table, key_columns=1)
        yield to_blocks(
            aggregated,
            vocabulary.shard_of(aggregated[0].view(np.uint64)),
            vocabulary.shards,
        )


def _write_vocabulary(
    vocabulary: HashArrays, shards: ShardTables
) -> Iterator[pa.RecordBatch]:
    """Write the vocabulary, ranking words by frequency per shard so common words get small ids that pack well."""
    packed_shards = {}
    for shard, tables in shards:
        table = np.hstack(list(tables))
        hashes, counts = _sum_by_key(table[0].view(np.uint64), table, key_columns=1)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = _FIRST_WORD_ID + ranks * vocabulary.shards + shard
        packed_shards[shard] = vocabulary.packed_shard(
            hashes.view(np.uint64), stack_columns(ids, counts)
        )
        yield pa.record_batch({"tokens": [counts.sum()]})
    vocabulary.write_file(packed_shards)


def _count_highest_order_ngrams(texts: DataFrame, counts: NgramCounts) -> DataFrame:
    def extract_ngrams(text_slice: pa.StringArray, lookup: Lookup) -> np.ndarray:
        tokens = _Tokens.of(text_slice)
        index, positions = tokens.padded(counts.order - 1)
        token_ids = tokens.look_up(counts.vocabulary, lookup)[0][index]
        return stack_columns(
            *(token_ids[positions - lag] for lag in reversed(range(counts.order))),
            np.ones_like(positions),
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_tables = (
            extract_ngrams(text_slice, HashArrays.lookup)
            for _, text_slice in iter_text_slices(batches)
        )
        return (
            _partial_sums(counts, counts.order, table)
            for table in coalesce_tables(ngram_tables, pool_rows(counts.shards))
        )

    if counts.vocabulary.can_be_mapped:
        return texts.mapInArrow(count_partition, BLOCK_SCHEMA)
    partitions = _partition_with_vocabulary(texts, counts)
    return partitions.to_blocks(
        lambda text_slice, lookup: _partial_sums(
            counts, counts.order, extract_ngrams(text_slice, lookup)
        )
    )


def _partial_sums(
    counts: NgramCounts, length: int, table: np.ndarray
) -> pa.RecordBatch:
    """Pre-aggregate rows of ``length`` ids followed by counts into blocks, sorted by the first id to pack well."""
    hashes = hash_columns(*table[:length])
    half_bits = np.uint64(32)
    aggregated = _sum_by_key(
        hashes,
        table,
        length,
        sort_by=table[0].view(np.uint64) << half_bits | hashes >> half_bits,
    )
    return to_blocks(
        aggregated,
        counts.of_length(length).shard_of(hash_columns(*aggregated[:length])),
        counts.shards,
    )


def _write_ngrams(
    counts: NgramCounts, length: int, shards: ShardTables
) -> Iterator[pa.RecordBatch]:
    arrays = counts.of_length(length)
    packed_shards = {}
    tally = np.zeros(6, np.int64)

    def reduce_shard(
        shard: int, tables: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        table = np.hstack(list(tables))
        table = _sum_by_key(
            arrays.sort_keys(hash_columns(*table[:length])), table, length
        )
        ids, count = table[:length], table[length]
        packed_shards[shard] = arrays.packed_shard(hash_columns(*ids), table[length:])

        # Nothing precedes a start token, so an n-gram with several of them only passes its count on to its suffix.
        is_padding = ids[1] == _START_ID if length > 1 else False
        effective_count = np.where(is_padding, 0, count)
        tally[:] += [
            effective_count.sum(),
            *np.bincount(np.minimum(effective_count, 5), minlength=6)[1:],
        ]
        if length > 1:
            zeros = np.zeros_like(effective_count)
            continuation_count = np.where(is_padding, count, count > 0)
            yield _partial_sums(
                counts,
                length - 1,
                stack_columns(*ids[1:], continuation_count, zeros, zeros, zeros, zeros),
            )
            yield _partial_sums(
                counts,
                length - 1,
                stack_columns(
                    *ids[:-1],
                    zeros,
                    effective_count,
                    effective_count == 1,
                    effective_count == 2,
                    effective_count > 2,
                ),
            )

    for shard, tables in shards:
        yield from reduce_shard(shard, tables)
    counts.ngrams.write(
        f"{arrays.name}-tally-{min(packed_shards) // counts.per_file}", tally=tally
    )
    arrays.write_file(packed_shards)


def _sum_tallies(spark: SparkSession, counts: NgramCounts) -> list[list[int]]:
    def read_tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = np.zeros((counts.order, 6), np.int64)
        for file_id in (
            file_id for batch in batches for file_id in batch["id"].to_pylist()
        ):
            for length, tally in enumerate(tallies, start=1):
                tally += counts.ngrams.read(
                    f"{counts.of_length(length).name}-tally-{file_id}"
                ).get("tally", 0)
        yield pa.record_batch(
            {"place": np.arange(tallies.size), "tally": tallies.ravel()}
        )

    n_files = -(-counts.shards // counts.per_file)
    partial_tallies = spark.range(n_files, numPartitions=n_files // 256 + 1).mapInArrow(
        read_tallies, "place long, tally long"
    )
    return np.reshape(
        sorted(partial_tallies.groupBy("place").sum("tally").collect()),
        (counts.order, 6, 2),
    )[..., 1].tolist()


def _ngram_hashes(ids: np.ndarray, index: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram ending at each position of ``index``. For unigrams, hash each distinct token instead."""
    if length == 1:
        return hash_columns(ids)
    return hash_columns(
        *(np.roll(ids.take(index), lag) for lag in reversed(range(length)))
    )


def _score_batch(
    model: KneserNeyModel, texts: pa.StringArray, lookup: Lookup
) -> list[np.ndarray]:
    counts, tokens = model.counts, _Tokens.of(texts)
    ids, frequencies = tokens.look_up(counts.vocabulary, lookup)
    index, positions = tokens.padded(max(1, counts.order - 1))

    def get_ngram_stats(length: int) -> np.ndarray:
        """Look up the stored statistics of the n-gram ending at each position."""
        stats = lookup(counts.of_length(length), _ngram_hashes(ids, index, length))
        return stats.take(index, axis=1) if length == 1 else stats

    total, n1, n2, *n3_plus = model.tallies[0]
    vocab_size = n1 + n2 + sum(n3_plus) + 1
    probability = np.full(len(positions), 1 / vocab_size)
    context_stats = np.array([[total], [n1], [n2], [sum(n3_plus)]])
    for length, tally in enumerate(model.tallies, start=1):
        discounts, stats = np.array(
            [0, *estimate_discounts(tally[1:5])]
        ), get_ngram_stats(length)
        count = stats[0].take(positions)
        discounted_count = count - discounts.take(count.astype(np.intp), mode="clip")
        backoff_mass = np.einsum("k,kn->n", discounts[1:], context_stats[1:])
        np.divide(
            discounted_count + backoff_mass * probability,
            context_stats[0],
            out=probability,
            where=context_stats[0] > 0,
        )
        # The n-gram ending just before a token is that token's context at the next higher order.
        context_stats = stats[1:].take(positions - 1, axis=1)

    n_tokens = np.diff(tokens.offsets)
    score = segment_sums(np.log10(probability), tokens.offsets)
    unigram_log_probs = np.log10((frequencies + 1) / (model.train_tokens + vocab_size))
    n_known, base_score = (
        segment_sums(values[tokens.index], tokens.offsets)
        for values in (frequencies > 0, unigram_log_probs)
    )
    return [n_tokens, n_known, base_score, score, 10 ** (-score / n_tokens)]
