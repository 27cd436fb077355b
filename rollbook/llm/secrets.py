"""Detect and redact credentials in text using only built-in Spark functions.

Three regex patterns detect secrets with a recognizable format. Any other long token is scored by two character-level
Markov models, one for random strings and one for ordinary identifiers, and is flagged as a secret if the
log-likelihood ratio reaches a threshold. The threshold is calibrated on held-out labelled samples.
"""

import codecs
import math
import string
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import let, text_or_empty
from rollbook.storage.scratch import materialize


@dataclass(frozen=True)
class SecretPattern:
    """A regex that captures a secret in ``group``.

    The group must extend to the end of the match and have at least ``min_length`` characters.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"

# Characters allowed in keys and identifiers. The space is the start-of-token symbol.
_ALPHABET = (
    " " + string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-"
)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# Pseudocounts that smooth each character's transitions, distributed by overall character frequency.
_PRIOR_TRANSITIONS = 20
_HOLDOUT_MODULUS = 5
# Histogram bin width for the held-out log ratios, in nats per character.
_LOG_RATIO_STEP = 0.01


@dataclass(frozen=True)
class RandomnessModel:
    """Classifier that distinguishes random strings from ordinary identifiers.

    ``log_ratios[a, b]`` is the log-likelihood ratio (random vs. identifier) of character ``b`` after ``a``, in nats.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_ratio_per_character: float = math.inf
    min_distinct_characters: int = 6

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of the token being a random string rather than an identifier."""
        lookup_table = F.split(
            F.lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios.flat)), ","
        )

        def sum_log_ratios(states: Column) -> Column:
            transitions = F.transform(
                states, lambda state, i: F.get(states, i - 1) * len(_ALPHABET) + state
            )
            ratios = F.transform(
                F.array_compact(transitions),
                lambda transition: F.get(
                    lookup_table.cast("array<double>"), transition
                ),
            )
            return F.aggregate(ratios, F.lit(0.0), lambda acc, ratio: acc + ratio)

        characters = F.split(F.concat(F.lit(" "), token), "")
        return let(
            F.transform(
                characters, lambda char: F.position(char, F.lit(_ALPHABET)) - 1
            ),
            sum_log_ratios,
        )

    def looks_random(self, token: Column) -> Column:
        """Return whether the token is classified as random.

        Tokens without letters are excluded, since serial and card numbers are random digits but not credentials.
        So are separator lines and placeholders with few distinct characters, which are neither identifiers nor random.
        """
        threshold = F.length(token) * self.min_ratio_per_character
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(token, ""))) >= self.min_distinct_characters
        )
        return (
            token.rlike("[A-Za-z]")
            & (self.log_likelihood_ratio(token) >= threshold)
            & has_enough_distinct_chars
        )


def train_randomness_model(
    samples: DataFrame,
    max_false_positive_rate: float = 0.001,
    max_false_negative_rate: float = 0.005,
) -> RandomnessModel:
    """Fit both Markov models and the threshold on the tokens of ``samples`` (columns ``text`` and ``is_random``).

    A fifth of the tokens are held out to calibrate the threshold, which flags at most ``max_false_positive_rate`` of
    the long held-out identifiers. If a higher threshold would still meet ``max_false_negative_rate`` on the random
    tokens, the midpoint of the two is used.

    Rows with a null in either column are ignored. A class without samples gets a uniform character distribution. If
    the holdout set has no long identifiers, the model flags nothing. Only one count per class and character pair and
    a histogram of ratios are collected to the driver.
    """
    tokens = samples.where(F.col("is_random").isNotNull()).select(
        F.col("is_random").cast("boolean").cast("int"),
        F.explode(
            F.regexp_extract_all(text_or_empty(), F.lit(f"{_TOKEN_CHARACTER}+"), 0)
        ).alias("token"),
    )
    tokens = materialize(tokens, "tokens")
    is_held_out = F.xxhash64("token") % _HOLDOUT_MODULUS == 0
    model = RandomnessModel(_fit_log_ratios(tokens.where(~is_held_out)))

    ratio_bin = F.floor(
        model.log_likelihood_ratio(F.col("token")) / F.length("token") / _LOG_RATIO_STEP
    )
    held_out = tokens.where(is_held_out & (F.length("token") >= model.min_length))
    is_random, bins, counts = np.reshape(
        held_out.groupBy("is_random", ratio_bin).count().collect(), (-1, 3)
    ).T

    def class_quantile(label: int, q: float, default: float) -> float:
        in_class = is_random == label
        return (
            np.quantile(
                bins[in_class], q, weights=counts[in_class], method="inverted_cdf"
            )
            if in_class.any()
            else default
        )

    lower_bound = class_quantile(0, 1 - max_false_positive_rate, math.inf) + 1
    upper_bound = max(
        lower_bound, class_quantile(1, max_false_negative_rate, lower_bound)
    )
    return replace(
        model,
        min_ratio_per_character=float(lower_bound + upper_bound) / 2 * _LOG_RATIO_STEP,
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret in the text. Does not shuffle.

    Positions are 0-based code point offsets, and the end is exclusive. Spans are sorted by start, with ties broken
    by the order of ``PATTERNS``. Spans from different patterns may overlap; a random token is reported only if no
    pattern covers it. A null or empty text has no secrets. Duplicate rows are scanned independently, and empty input
    produces empty output.

    The span of an assignment covers only its value. With ``whole_matches`` it starts at the matched key name.
    """
    return docs.withColumn("secrets", _find_secret_spans(model, whole_matches))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text``, or each group of overlapping secrets, with ``marker``.

    Null texts, texts without secrets and all other columns are unchanged.
    """

    def redact(spans: Column) -> Column:
        # UTF-32 is fixed-width, so a position can be located without scanning the preceding text.
        bindings = F.struct(
            F.encode(text_or_empty(), "UTF-32").alias("text"),
            _running_max_end(spans).alias("reach"),
        )
        return F.when(
            F.size(spans) > 0,
            let(
                bindings,
                lambda bound: replace_spans(spans, bound["text"], bound["reach"]),
            ),
        )

    def replace_spans(spans: Column, text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips a leading byte order mark. Prepend one so that a BOM in the text itself is preserved.
            encoded_slice = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(text, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(encoded_slice, "UTF-32")

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), F.lit(marker)),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text_or_empty()))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), tail)

    return docs.withColumn(
        "text", F.coalesce(let(_find_secret_spans(model), redact), "text")
    )


def _fit_log_ratios(tokens: DataFrame) -> np.ndarray:
    bigrams = F.regexp_extract_all(F.concat(F.lit(" "), "token"), F.lit("(?=(..))."), 1)
    transitions = (
        tokens.select("is_random", F.explode(bigrams).alias("pair"))
        .groupBy("is_random", "pair")
        .count()
    )

    counts = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
    for is_random, (prev_char, next_char), count in transitions.collect():
        counts[is_random, _ALPHABET.index(prev_char), _ALPHABET.index(next_char)] = (
            count
        )
    frequencies = counts.sum(axis=1, keepdims=True) + 1
    counts += _PRIOR_TRANSITIONS * frequencies / frequencies.sum(axis=2, keepdims=True)
    identifier_log_probs, random_log_probs = np.log(
        counts / counts.sum(axis=2, keepdims=True)
    )
    return random_log_probs - identifier_log_probs


def _find_secret_spans(model: RandomnessModel, whole_matches: bool = False) -> Column:
    spans_by_pattern = [
        _find_match_spans(
            pattern,
            rank,
            lambda secret, min_length=pattern.min_length: F.length(secret)
            >= min_length,
            whole_matches,
        )
        for rank, pattern in enumerate(PATTERNS)
    ]
    long_token_pattern = SecretPattern(
        RANDOM_KIND, f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{model.min_length},}}"
    )
    spans_by_pattern.append(
        _find_match_spans(long_token_pattern, len(PATTERNS), model.looks_random)
    )

    def drop_covered_tokens(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span["kind"] != RANDOM_KIND)
                | (i == 0)
                | (span["end"] > F.get(max_ends, i - 1))
            )

        return F.filter(spans, should_keep)

    spans = let(
        F.sort_array(F.concat(*spans_by_pattern)),
        lambda sorted_spans: let(
            _running_max_end(sorted_spans),
            lambda max_ends: drop_covered_tokens(sorted_spans, max_ends),
        ),
    )
    return F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _find_match_spans(
    pattern: SecretPattern,
    rank: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return the spans of the secrets that match ``pattern`` and satisfy ``predicate``.

    Spark returns matches without their offsets, so these are derived from the lengths of the matches and the gaps.
    """
    text = text_or_empty()
    regex = F.lit(pattern.regex)

    def compute_spans(secrets: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(secrets))
        # Rejected matches still count towards the offsets.
        matches = F.regexp_extract_all(text, regex, 0)
        end_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        if whole_matches:
            secrets = F.zip_with(
                secrets,
                matches,
                lambda secret, match: F.when(secret.isNotNull(), match),
            )
        return F.array_compact(
            F.zip_with(secrets, _prefix_scan(end_deltas, F.try_add), build_span)
        )

    def build_span(secret: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(secret),
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(pattern.kind),
        }
        return F.when(
            secret.isNotNull(),
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    accepted = F.transform(
        F.regexp_extract_all(text, regex, pattern.group),
        lambda candidate: F.when(predicate(candidate), candidate),
    )
    return let(
        accepted,
        lambda secrets: F.when(
            F.exists(secrets, F.isnotnull), compute_spans(secrets)
        ).otherwise(F.array()),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the spans' ``end`` offsets."""
    return _prefix_scan(spans["end"], F.greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling the stride; appending to an array would take quadratic time."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            totals,
            lambda total, i: F.coalesce(
                combine(total, F.get(totals, i - stride)), total
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")), values, scan_step
    )
