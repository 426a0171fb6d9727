"""Quality filtering with two fixed thresholds, then outlier detection per language and source.

Uses only DataFrame expressions. Text statistics are computed in a single pass without a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundcast.llm.documents import row_key, make_temp_column_name
from roundcast.llm.robust_covariance import (
    SUPPORT_FRACTION,
    chi_squared_quantile,
    robust_estimates,
    with_squared_distance,
)
from roundcast.operators.lookup import measure_and_join_lookup
from roundcast.sources.scratch import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fraction of documents the outlier rule would reject if their features were normally distributed.
FALSE_POSITIVE_RATE = 1e-6
MIN_GROUP_SIZE = 30

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each feature, transformed to be approximately normal, to its minimum standard deviation. Most
# good documents have no symbols or repeats; the floors keep small counts from becoming outliers.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_letters / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row.

    Referencing it directly inside a lambda would re-evaluate it for every array element.
    """
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams. Sorting makes duplicates adjacent."""

    def build_trigrams(words: Column) -> Column:
        return F.transform(
            F.slice(words, 3, F.size(words)),
            lambda last, i: F.struct(
                F.concat_ws(" ", words[i], words[i + 1], last).alias("text"),
                i.alias("start"),
            ),
        )

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            previous = F.get(sorted_trigrams, i - 1)
            following = F.get(sorted_trigrams, i + 1)
            return (trigram["text"] == previous["text"]) | (
                trigram["text"] == following["text"]
            )

        return F.filter(sorted_trigrams, is_duplicate)["start"]

    starts = _evaluate_once(
        F.sort_array(_evaluate_once(words, build_trigrams)), find_duplicate_starts
    )
    positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(positions))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``key``, ``lang``, ``source``, text statistics and ``base_failed`` for each row.

    Words are split on ASCII whitespace. Lines are split on line feeds and counted only if they
    contain a word. Characters are counted as code points.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    lines = F.col("lines")
    tokenised = docs.select(
        row_key("lang", "source").alias("key"),
        "lang",
        "source",
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    tokenised = tokenised.withColumn("ink", F.array_join(words, ""))
    # Most characters are lowercase letters, so strip them before counting the other classes.
    tokenised = tokenised.withColumn("rest", F.regexp_replace("ink", r"\p{Ll}+", ""))

    def count_chars(char_class: str) -> Column:
        return F.length("rest") - F.length(
            F.regexp_replace("rest", f"[{char_class}]+", "")
        )

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length("ink"),
        "n_symbols": count_chars(_SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_letters": F.length("ink") - count_chars(r"\P{L}"),
    }
    stats = tokenised.select(
        "key",
        "lang",
        "source",
        *(n.cast("bigint").alias(name) for name, n in counts.items()),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _assign_reference_groups(samples: DataFrame, min_group_size: int) -> DataFrame:
    """Assign each language and source a reference ``group`` and its memberships (``member_of``).

    The reference group is the first of these with enough samples: the source, the language's pooled
    small sources, or the whole language. If none qualifies, it falls back to the corpus.
    """

    def build_group_key(kind: str, *keys: str) -> Column:
        fields = (
            F.when(F.lit(key in keys), F.col(key)).alias(key)
            for key in ("lang", "source")
        )
        return F.struct(F.lit(kind).alias("kind"), *fields)

    source_counts = stage(samples.groupBy("lang", "source").count(), "sources")
    is_large = F.col("count") >= min_group_size
    lang_counts = source_counts.groupBy("lang").agg(
        F.sum(F.when(~is_large, F.col("count"))).alias("in_pool"),
        F.sum("count").alias("in_lang"),
    )
    language = build_group_key("language", "lang")
    corpus = build_group_key("corpus")
    ref_group = (
        F.when(is_large, build_group_key("source", "lang", "source"))
        .when(F.col("in_pool") >= min_group_size, build_group_key("pool", "lang"))
        .when(F.col("in_lang") >= min_group_size, language)
        .otherwise(corpus)
    )
    is_rare_language = F.col("in_lang") < min_group_size
    needs_language = (F.col("in_pool") < min_group_size) & ~is_rare_language
    needs_corpus = F.lit(not lang_counts.filter(is_rare_language).isEmpty())
    groups = F.array(
        ref_group, F.when(needs_language, language), F.when(needs_corpus, corpus)
    )
    member_of = F.array_distinct(F.array_compact(groups)).alias("member_of")
    joined = measure_and_join_lookup(source_counts, lang_counts, ["lang"])
    return joined.select("lang", "source", ref_group.alias("group"), member_of)


def _evaluate_quality(
    docs: DataFrame,
    false_positive_rate: float,
    support_fraction: float,
    min_group_size: int,
) -> DataFrame:
    features = {
        f"x{i}": F.when(~F.col("base_failed"), F.expr(formula))
        for i, formula in enumerate(FEATURES)
    }
    stats = stage(compute_text_statistics(docs), "text-statistics").withColumns(
        features
    )
    # Deduplicate so that a heavily duplicated document cannot dominate its group's estimates.
    samples = (
        stats.filter(~F.col("base_failed"))
        .select("lang", "source", *features)
        .distinct()
    )
    samples = stage(samples, "distinct-statistics")
    groups = _assign_reference_groups(samples, min_group_size)
    grouped = measure_and_join_lookup(samples, groups, ["lang", "source"])
    grouped = stage(
        grouped.select(F.explode("member_of").alias("group"), *features), "points"
    )
    estimates = robust_estimates(grouped, list(FEATURES.values()), support_fraction)

    stats = measure_and_join_lookup(stats, groups.drop("member_of"), ["lang", "source"])
    stats = measure_and_join_lookup(stats, estimates, ["group"])
    is_outlier = F.col("distance") > chi_squared_quantile(
        1 - false_positive_rate, len(FEATURES)
    )
    passes_filters = ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    return with_squared_distance(stats, len(FEATURES)).withColumn(
        "kept", passes_filters
    )


def score_quality(
    docs: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    support_fraction: float = SUPPORT_FRACTION,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return ``doc_id``, `COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``robust_distance``.

    A document fails the base rules if it has fewer than `MIN_WORDS` words (including null or empty
    text) or over `MAX_REPEAT_PERCENT` percent repeated words. Other documents are kept unless the
    Mahalanobis distance of their `FEATURES` from the robust estimate for their language and source
    exceeds the outlier threshold.

    A null language or source is treated as a regular value. Sources with fewer than
    ``min_group_size`` distinct documents are pooled by language. Pools that are still too small
    fall back to the whole language, then the corpus, so every document that passes the base rules
    has a distance. Every row is scored, and ids do not affect the result.
    """
    return _evaluate_quality(
        docs, false_positive_rate, support_fraction, min_group_size
    ).select(
        "key.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        F.sqrt("distance").alias("robust_distance"),
    )


def drop_low_quality(
    docs: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    support_fraction: float = SUPPORT_FRACTION,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the input rows that `score_quality` marks as ``kept``, unchanged."""
    join_key = make_temp_column_name()
    scored = _evaluate_quality(
        docs, false_positive_rate, support_fraction, min_group_size
    )
    rejected = scored.filter(~F.col("kept")).select(F.col("key").alias(join_key))
    keyed = docs.withColumn(join_key, row_key("lang", "source"))
    return keyed.join(rejected, join_key, "left_anti").drop(join_key)
