"""Vocabulary statistics: term frequencies, hash collisions and term-rating associations.

Term counts are aggregated map-side, so a frequent word shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.execution import evaluate_once
from stargauge.functions import text
from stargauge.functions.dates import utc_week_start
from stargauge.functions.ratings import RATINGS, is_valid_rating, parse_rating
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.features import (
    AUTO_WIDTH,
    MIN_DOC_FREQ,
    active_buckets,
    hash_terms,
    with_term_bucket,
)
from stargauge.operators.grouping import top_per_group
from stargauge.sources.storage import materialize

# Appended to each document to count documents in the same pass as terms. Real tokens are never empty.
_SENTINEL_TERM = ""
# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def term_counts(df: DataFrame) -> DataFrame:
    """Return each distinct ``term`` with its count in ``n_occurrences``."""
    terms = df.select(F.explode("words").alias("term"))
    return terms.groupBy("term").agg(F.count("*").alias("n_occurrences"))


def frequent_terms(df: DataFrame, min_share: float) -> DataFrame:
    """Return the terms that each account for at least ``min_share`` of all tokens."""
    counts = term_counts(df)
    total_tokens = counts.agg(F.sum("n_occurrences")).scalar()
    return counts.withColumn("total_tokens", total_tokens).filter(
        F.col("n_occurrences") >= min_share * F.col("total_tokens")
    )


def vocabulary_sizes(df: DataFrame, group_col: str = "product_category") -> DataFrame:
    """Estimate distinct term counts per group and overall, shuffling HLL sketches instead of terms."""
    group_sketches = (
        df.select(group_col, F.posexplode("words").alias("position", "term"))
        .groupBy(group_col)
        .agg(
            F.count_if(F.col("position") == 0).alias("n_examples"),
            F.count("*").alias("n_tokens"),
            F.hll_sketch_agg("term", _SKETCH_BITS).alias("terms"),
        )
    )
    return (
        group_sketches.rollup(group_col)
        .agg(
            F.when(F.grouping(group_col) == 1, "all")
            .otherwise("category")
            .alias("scope"),
            F.sum("n_examples").alias("n_examples"),
            F.sum("n_tokens").alias("n_tokens"),
            F.hll_sketch_estimate(F.hll_union_agg("terms")).alias("n_terms"),
        )
        .select("scope", group_col, "n_examples", "n_tokens", "n_terms")
    )


def length_percentiles(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of the token count for each split."""
    length = F.size("words")
    estimates = F.percentile_approx(
        length, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    percentile_pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), "length_estimate"
    )
    return (
        df.groupBy("model_set")
        .agg(
            estimates.alias("length_estimate"),
            F.count("*").alias("n_examples"),
            F.max(length).alias("max_length"),
        )
        .select("model_set", F.inline(percentile_pairs), "n_examples", "max_length")
    )


def top_terms_per_bucket(df: DataFrame, k: int, width: int = AUTO_WIDTH) -> DataFrame:
    """Return the ``k`` most frequent terms per non-empty hash bucket, with their share of its tokens.

    The maximum document length is tracked per term, so the same pass also yields the automatic width.
    """
    vocabulary = materialize(
        df.withColumn("length", F.size("words"))
        .select("length", F.explode("words").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_occurrences"), F.max("length").alias("longest"))
    )
    width = width or vocabulary.agg(F.zeroifnull(F.max("longest"))).first()[0]
    terms = with_term_bucket(vocabulary, width).withColumn(
        "bucket", evaluate_once(F.col("bucket"))
    )
    bucket_totals = terms.groupBy("bucket").agg(
        F.sum("n_occurrences").alias("n_in_bucket"), F.count("*").alias("n_terms")
    )
    share = (F.col("n_occurrences") / F.col("n_in_bucket")).alias("share_of_bucket")
    return (
        top_per_group(terms, ["bucket"], [F.desc("n_occurrences"), "term"], k)
        .join(bucket_totals, "bucket")
        .select("bucket", "rank_no", "term", "n_occurrences", share, "n_terms")
    )


def collisions_by_width(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """For each width, count the buckets that are used, have collisions or are below ``MIN_DOC_FREQ``."""
    bucket_key = ["feature_width", "bucket"]
    terms = term_counts(df).select("n_occurrences", F.array("term").alias("words"))
    term_buckets = _explode_buckets_by_width(terms, widths, "n_occurrences")
    doc_buckets = _explode_buckets_by_width(df, widths, F.lit(1).alias("hit"))
    has_collision = F.col("n_terms") > 1
    return (
        term_buckets.unionByName(doc_buckets, allowMissingColumns=True)
        .groupBy(*bucket_key)
        .agg(
            F.count("n_occurrences").alias("n_terms"),
            F.sum("n_occurrences").alias("n_occurrences"),
            F.count("hit").alias("doc_freq"),
        )
        .groupBy("feature_width")
        .agg(
            F.sum("n_terms").alias("n_terms"),
            F.count("*").alias("n_used"),
            F.count_if(has_collision).alias("n_shared"),
            F.count_if(F.col("doc_freq") < MIN_DOC_FREQ).alias("n_muted"),
            F.max("n_terms").alias("max_terms"),
            (
                F.sum(F.col("n_occurrences") * has_collision.cast("int"))
                / F.sum("n_occurrences")
            ).alias("colliding_share"),
        )
    )


def _explode_buckets_by_width(
    df: DataFrame, widths: Sequence[int], keep_col: Column | str
) -> DataFrame:
    """Explode to one row per input row, width and active bucket.

    A bucket is a hash modulo the width, so a width that divides a larger one needs no rehashing.
    """
    source_widths = {
        width: max(other for other in widths if other % width == 0) for width in widths
    }
    for width in set(source_widths.values()):
        df = (
            hash_terms(df, width)
            .withColumn(f"hit_{width}", active_buckets())
            .drop("tf")
        )

    def build_bucket_struct(width: int) -> Column:
        buckets = F.col(f"hit_{source_widths[width]}")
        if width != source_widths[width]:
            buckets = F.array_distinct(
                F.transform(buckets, lambda bucket: bucket % width)
            )
        return F.struct(F.lit(width).alias("feature_width"), buckets.alias("buckets"))

    buckets_by_width = df.select(
        keep_col, F.inline(F.array(*map(build_bucket_struct, source_widths)))
    )
    return buckets_by_width.withColumn("bucket", F.explode("buckets")).drop("buckets")


def indicative_terms(
    examples: DataFrame, k: int, min_examples: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return the top ``k`` terms positively associated with each rating, ranked by chi-square.

    Scores are rounded to four decimals for ranking, with ties broken by term.
    """
    rating_counts = F.array(*(F.count_if(F.col("stars") == stars) for stars in RATINGS))
    term_stats = materialize(
        examples.select(
            "stars", F.explode(_distinct_terms_with_sentinel()).alias("term")
        )
        .groupBy("term")
        .agg(F.count("*").alias("n_with_term"), rating_counts.alias("n_with_rating"))
        .filter(F.col("n_with_term") >= min_examples)
    )
    totals = term_stats.filter(F.col("term") == _SENTINEL_TERM).first()
    n, rating_totals = (totals.n_with_term, totals.n_with_rating) if totals else (0, [])
    rating_stats = F.arrays_zip(
        F.lit(list(RATINGS)).alias("stars"),
        "n_with_rating",
        F.lit(rating_totals).cast("array<bigint>").alias("n_of_rating"),
    )
    # Use decimals: products of counts overflow 64 bits on a large corpus, and the sign must be exact.
    determinant = (
        F.col("n_with_rating").cast("decimal(19)") * n
        - F.col("n_with_term").cast("decimal(19)") * F.col("n_of_rating")
    ).cast("double")
    term_total = F.col("n_with_term").cast("double")
    rating_total = F.col("n_of_rating").cast("double")
    marginal_product = term_total * (n - term_total) * rating_total * (n - rating_total)
    scores = (
        term_stats.select("term", "n_with_term", F.inline(rating_stats))
        .filter(determinant > 0)
        .withColumn("chi_square", n * determinant * determinant / marginal_product)
    )
    ranked = top_per_group(
        scores, ["stars"], [F.round("chi_square", 4).desc(), "term"], k
    )
    return ranked.select(
        "stars", "rank_no", "term", "n_with_rating", "n_with_term", "chi_square"
    )


def rating_by_stop_word(reviews: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Compute mean ratings with and without each stop word, including reviews emptied by cleaning."""
    # Distinct words are prepended to the full word list, so the prefix counts each review once per word.
    in_distinct_prefix = F.col("position") < F.col("n_present")
    word_stats = (
        reviews.filter(
            cleaner.in_language()
            & is_valid_rating()
            & F.col(cleaner.text_col).isNotNull()
        )
        .select(
            parse_rating().alias("stars"),
            text.split_words(cleaner.source_text()).alias("words"),
        )
        .withColumn(
            "words", evaluate_once(text.extract_stop_words("words", cleaner.stop_words))
        )
        .withColumn("present", _distinct_terms_with_sentinel())
        .withColumn("n_present", F.size("present"))
        .select(
            "stars",
            "n_present",
            F.posexplode(F.concat("present", "words")).alias("position", "word"),
        )
        .groupBy("word")
        .agg(
            F.count_if(~in_distinct_prefix).alias("n_occurrences"),
            F.count_if(in_distinct_prefix).alias("n_reviews"),
            F.sum(F.when(in_distinct_prefix, F.col("stars"))).alias("star_sum"),
        )
    )

    def subtract_from_total(col_name: str) -> Column:
        """Return the value for reviews without the word.

        The unpartitioned window is safe because it holds at most one row per stop word.
        """
        total = F.max(F.when(F.col("word") == _SENTINEL_TERM, F.col(col_name))).over(
            Window.partitionBy()
        )
        return total - F.col(col_name)

    mean_without = F.try_divide(
        subtract_from_total("star_sum"), subtract_from_total("n_reviews")
    )
    return word_stats.select(
        "word",
        "n_occurrences",
        "n_reviews",
        (F.col("star_sum") / F.col("n_reviews")).alias("mean_stars_with"),
        mean_without.alias("mean_stars_without"),
    ).filter(F.col("word") != _SENTINEL_TERM)


def _distinct_terms_with_sentinel() -> Column:
    return F.array_append(F.array_distinct("words"), _SENTINEL_TERM)


def unseen_terms_by_week(messages: DataFrame, examples: DataFrame) -> DataFrame:
    """Count out-of-vocabulary message tokens per week, using the vocabulary of ``examples``.

    The vocabulary grows with the corpus, so both sides are aggregated before joining on term.
    """
    vocabulary = examples.select(F.explode("words").alias("term")).distinct()
    weekly_counts = (
        messages.filter(F.col("written_at").isNotNull())
        .withColumn("week_start", utc_week_start("written_at"))
        .select("week_start", F.posexplode("words").alias("position", "term"))
        .groupBy("week_start", "term")
        .agg(
            F.count_if(F.col("position") == 0).alias("n_opened"),
            F.count("*").alias("n_tokens"),
        )
    )
    is_unseen = F.col("known").isNull()
    return (
        weekly_counts.join(vocabulary.withColumn("known", F.lit(True)), "term", "left")
        .groupBy("week_start")
        .agg(
            F.sum("n_opened").alias("n_messages"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_tokens") * is_unseen.cast("int")).alias("n_unseen_tokens"),
            F.count_if(is_unseen).alias("n_unseen_terms"),
        )
        .withColumn("unseen_share", F.col("n_unseen_tokens") / F.col("n_tokens"))
    )
