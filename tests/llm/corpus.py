"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import xxhash

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "  two  Spaces\tand\ta tab \n",
    "ÉCOLE école ß İ e\u0301 😀 𝔘 漢字 \u00a0 \u2003 \x1c \x00 end",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "x" * 3000,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words_of((text or "").translate(_ASCII_LOWERCASE_TABLE))


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` of strings and 64-bit integers."""
    state = 42
    for value in (value for value in values if value is not None):
        encoded = (
            value.encode()
            if isinstance(value, str)
            else value.to_bytes(8, "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(encoded, state)
    return state - (state >> 63 << 64)


def generate_text(num_words, seed):
    """Generate random words of one to four syllables, with Zipf-distributed syllable frequencies."""
    rng = random.Random(seed)
    syllables = "ka lo mi ter un sho pra den vil or et sa gru ni bo wen".split()
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    return " ".join(
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows, **extra_columns):
    """Create a multi-partition DataFrame from (doc_id, text) rows, adding ``extra_columns`` as constant columns."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array([value] * len(rows), pa.scalar(value).type)
            for name, value in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_edge_case_rows():
    """Return rows covering the edge-case texts, a very long text, a duplicate row and a null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(30_000, seed=0), generate_text(40, seed=1)]
        )
    )
    return [*rows, rows[-1], (None, generate_text(25, seed=2))]
