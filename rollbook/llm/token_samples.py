"""Generate training tokens for the ``secrets`` Markov models from an unlabelled corpus, using Spark built-ins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import text_or_empty

_PHRASE_PATTERN = "[A-Za-z]+(?: [A-Za-z]+){0,3}"


def build_labelled_samples(
    docs: DataFrame, max_per_class: int = 50_000, n_docs: int = 2_000
) -> DataFrame:
    """Return ``text`` samples labelled with ``is_random``, at most ``max_per_class`` per class.

    Half of the identifiers are phrases from about ``n_docs`` documents, formatted in common naming conventions, so
    the model covers the corpus's languages. Source code is mostly in English regardless of the corpus, so the other
    half are the config keys and function names available in every Spark session, plus phrases from the config
    descriptions. The random strings are hashes with encodings and lengths typical of secret keys.
    """
    spark = docs.sparkSession
    sample_modulus = max(1, docs.count() // n_docs)
    corpus = _extract_phrases(
        docs.where(F.xxhash64(text_or_empty()) % sample_modulus == 0), text_or_empty()
    )
    corpus = _sample_by_hash(corpus, max_per_class // 2).select(
        _choose_style(_identifier_styles(F.col("text"))).alias("text")
    )

    settings = spark.sql("SET -v")
    names = settings.select(F.col("key").alias("text")).union(
        spark.sql("SHOW SYSTEM FUNCTIONS")
    )
    config_phrases = _extract_phrases(settings, F.col("meaning")).select(
        F.explode(F.array(*_identifier_styles(F.col("text"))))
    )
    names = _sample_by_hash(names, max_per_class // 10).union(
        _sample_by_hash(config_phrases.toDF("text"), max_per_class * 2 // 5)
    )

    identifiers = corpus.union(names).withColumn("is_random", F.lit(False))
    return identifiers.union(
        spark.range(max_per_class).select(
            _generate_random_key(F.col("id")), F.lit(True)
        )
    )


def _extract_phrases(df: DataFrame, text: Column) -> DataFrame:
    return df.select(
        F.explode(F.regexp_extract_all(text, F.lit(_PHRASE_PATTERN), 0)).alias("text")
    ).distinct()


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    return df.orderBy(F.xxhash64("text")).limit(max_rows)


def _choose_style(styles: list[Column]) -> Column:
    return F.get(F.array(*styles), F.pmod(F.hash("text"), F.lit(len(styles))))


def _identifier_styles(phrase: Column) -> list[Column]:
    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    number = F.abs(F.xxhash64(F.reverse(phrase)) % 10_000).cast("int")
    date = F.date_add(F.lit("2000-01-01").cast("date"), number)
    pascal_case = join_words(F.initcap(phrase), "")
    acronym = F.regexp_replace(pascal_case, "[a-z]", "")
    return [
        *(join_words(phrase, separator) for separator in (" ", "", "_", "-", "/")),
        pascal_case,
        F.concat(
            F.lower(F.left(pascal_case, F.lit(1))), F.substr(pascal_case, F.lit(2))
        ),
        join_words(F.initcap(phrase), "_"),
        join_words(F.upper(phrase), "_"),
        F.concat_ws("_", acronym, join_words(F.upper(phrase), "")),
        F.concat_ws("_", F.lower(acronym), join_words(phrase, "_")),
        F.concat(acronym, pascal_case),
        F.concat(F.repeat(F.lit("_"), 1 + number % 2), join_words(phrase, "_")),
        F.concat(pascal_case, number % 100),
        F.concat_ws("_", join_words(phrase, "_"), date),
    ]


def _generate_random_key(seed: Column) -> Column:
    hex_digest = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(hex_digest))
    base62 = F.translate(base64, "+/", "")
    encodings = [
        hex_digest,
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.upper(base62),
        F.lower(base62),
    ]
    return F.left(
        F.get(F.array(*encodings), (seed % len(encodings)).cast("int")),
        (16 + seed % 25).cast("int"),
    )
