"""Text quality filters: two fixed rules, then robust multivariate outlier detection per language and source.

Uses only built-in Spark SQL functions. Texts are read once and never shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.execution import broadcast_if_small, evaluate_once
from stargauge.llm.robust_covariance import (
    MAX_BROADCAST_STRATA,
    chi_square_quantile,
    fit_mcd,
    with_distances,
)
from stargauge.sources.storage import Scratch, materialize

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3

# Quantize statistics to multiples of 1 / _GRID so that sums are exact and quartiles need little memory.
_GRID = 1024


class Statistic(NamedTuple):
    """A SQL expression over the ``compute_text_counts`` columns, with a lower bound on its estimated spread."""

    expression: str
    floor: float


# The arcsine square root transform stabilizes the variance of proportions.
STATISTICS = (
    Statistic("ln(word_chars / n_words)", 0.08),
    Statistic("asin(sqrt(n_symbols / word_chars))", 0.04),
    Statistic("asin(sqrt(n_capitals / word_chars))", 0.07),
    Statistic("asin(sqrt(n_dup_lines / n_lines))", 0.18),
    Statistic("asin(sqrt(n_repeat_words / n_words))", 0.18),
)


def compute_text_counts(
    docs: DataFrame, text_col: Column | str, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` plus word, character and line counts for each full text.

    Null texts are treated as empty, and words are split on ASCII whitespace. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any word
    trigram that occurs more than once.
    """
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(F.flatten("repeated"))),
        "n_lines": F.size("lines"),
        "n_capitals": F.length(F.regexp_replace("text", r"\P{Lu}+", "")),
    }
    df = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    df = df.withColumn(
        "words", evaluate_once(F.regexp_extract_all("text", F.lit(_WORD), 0))
    )
    df = df.withColumn(
        "lines",
        evaluate_once(F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))),
    )
    df = _with_repeated_windows(df)
    return df.select(
        "carried.*",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )


def evaluate_quality_rules(
    docs: DataFrame,
    strata: Sequence[str] = ("lang", "source"),
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    statistics: Sequence[Statistic] = STATISTICS,
    false_positive_rate: float = 1e-6,
    min_stratum_size: int = 20,
) -> DataFrame:
    """Evaluate the base quality rules and the per-stratum outlier test for each document.

    Returns ``doc_id``, the ``compute_text_counts`` columns, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. Other texts
    are kept unless their distance from the stratum's robust centre has a p-value below
    ``false_positive_rate`` under a multivariate normal model. Null is a regular value in ``strata`` columns.
    Strata with fewer than ``min_stratum_size`` texts passing the base rules are pooled by the first column;
    if the pool is also too small, its texts are kept with a null distance. Duplicate rows count separately,
    empty input returns no rows, and other columns are ignored.
    """
    keys = [
        F.col(id_col).alias("doc_id"),
        _stratum_key(strata).alias("own"),
        _stratum_key(strata[:1]).alias("pool"),
    ]
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < max(min_words, 1)) | too_repetitive
    features = F.array(
        *(
            F.rint(F.expr(statistic.expression) * _GRID) / _GRID
            for statistic in statistics
        )
    )
    df = materialize(compute_text_counts(docs, text_col, *keys))
    df = df.withColumns(
        {"base_failed": base_failed, "x": F.when(~base_failed, features)}
    )

    stratum_mapping = materialize(
        _pool_small_strata(df.filter("NOT base_failed"), min_stratum_size)
    )
    n_strata = stratum_mapping.count()
    df = df.join(
        broadcast_if_small(stratum_mapping, n_strata, MAX_BROADCAST_STRATA),
        "own",
        "left",
    )
    with Scratch(docs.sparkSession) as scratch:
        points = materialize(df.select("stratum", "x").dropna())
        estimates = scratch.keep(
            fit_mcd(points, [statistic.floor for statistic in statistics])
        )

    is_outlier = F.col("distance") ** 2 > chi_square_quantile(
        1 - false_positive_rate, len(statistics)
    )
    scored_docs = with_distances(df, estimates, n_strata, len(statistics))
    scored_docs = scored_docs.withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    )
    return scored_docs.drop("stratum", "own", "pool", "x", "log_det")


def _stratum_key(columns: Sequence[str]) -> Column:
    return F.xxhash64(
        F.to_json(F.array(F.lit(""), *(F.col(name).cast("string") for name in columns)))
    )


def _pool_small_strata(df: DataFrame, min_stratum_size: int) -> DataFrame:
    """Map each ``own`` stratum to the ``stratum`` used for scoring, omitting those too small even after pooling."""
    is_large = F.col("count") >= min_stratum_size
    sizes = df.groupBy("own", "pool").count()
    sizes = sizes.withColumn(
        "stratum", F.when(is_large, F.col("own")).otherwise(F.col("pool"))
    )
    large_strata = (
        sizes.groupBy("stratum").agg(F.sum("count").alias("count")).filter(is_large)
    )
    return sizes.join(large_strata, "stratum").select("own", "stratum")


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add a ``repeated`` column with the word positions of each n-gram that occurs more than once in ``words``.

    Sorting strings is slow, so n-grams are first sorted as longs (hash in the high bits, position in the
    low bits), and only those that share a hash are compared as text.
    """
    ngram_sql = ", ".join(f"words[at + {offset}]" for offset in range(_WINDOW_WORDS))
    same_hash_sql = _adjacent_duplicates_sql("hashed", "shiftright({}, 32)")
    same_text_sql = _adjacent_duplicates_sql("suspects", "{}.text")
    column_exprs = {
        "hashed": f"""sort_array(transform(slice(words, {_WINDOW_WORDS}, size(words)),
            (word, at) -> shiftleft(xxhash64({ngram_sql}), 32) | at))""",
        "suspects": f"""sort_array(transform(transform({same_hash_sql}, item -> int(item & {2**31 - 1})),
            at -> named_struct('text', concat_ws(' ', {ngram_sql}), 'at', at)))""",
        "repeated": f"transform({same_text_sql}, item -> sequence(item.at, item.at + {_WINDOW_WORDS - 1}))",
    }
    for name, expr in column_exprs.items():
        df = df.withColumn(name, evaluate_once(F.expr(expr)))
    return df


def _adjacent_duplicates_sql(array_col: str, key_template: str) -> str:
    """Build SQL that filters a sorted array to elements with the same key as the previous or next element."""
    key, prev_key, next_key = map(
        key_template.format,
        ("item", f"get({array_col}, i - 1)", f"get({array_col}, i + 1)"),
    )
    return f"filter({array_col}, (item, i) -> {key} = {prev_key} OR {key} = {next_key})"
