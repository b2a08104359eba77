"""Review feed operators. Each message is one version of a review and may arrive late or more than once."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.execution import broadcast_if_small
from stargauge.functions.dates import add_hours
from stargauge.functions.ratings import is_correct, is_valid_rating, parse_rating
from stargauge.operators.classifier import TextClassifier
from stargauge.operators.grouping import deduplicate_by_key, latest_per_key
from stargauge.operators.splits import cast_stars_to_string
from stargauge.sources.storage import materialize

VERSION_SCHEMA = """review_id bigint, message_id bigint, product_id bigint, written_at timestamp,
    predicted_stars string, confidence double"""
PRODUCT_TOTALS_SCHEMA = (
    "product_id bigint, n_reviews bigint, n_negative bigint, star_sum bigint"
)

MATCH_HOURS = 168
MATCH_SALTS = 8
HOT_REVIEW_ROWS = 10_000
MAX_NEGATIVE_STARS = 2

_MAX_BROADCAST_IDS = 5_000_000
_MAX_HOT_REVIEWS = 10_000
_VERSION_ORDER = ("written_at", "message_id")
_TOTALS = ("n_reviews", "n_negative", "star_sum")

# Versions excluded from product totals have 0 stars, so that no field is ever null.
_CURRENT_SCHEMA = "written bigint, message_id bigint, product_id bigint, stars bigint"


def current_versions(messages: DataFrame) -> DataFrame:
    """Return the latest message per review. Null timestamps sort oldest; the highest id breaks ties."""
    return latest_per_key(messages, ["review_id"], _VERSION_ORDER)


def filter_newer_messages(messages: DataFrame, current: DataFrame) -> DataFrame:
    """Keep messages that are newer than their review's ``current`` version or belong to a new review."""
    stored = materialize(
        current.select("review_id", F.struct(*_VERSION_ORDER).alias("stored"))
    )
    is_newer = F.isnull("stored") | (F.struct(*_VERSION_ORDER) > F.col("stored"))
    versions = messages.select("review_id", *_VERSION_ORDER).join(
        stored, "review_id", "left"
    )
    newer_ids = materialize(versions.filter(is_newer).select("message_id").distinct())
    return messages.join(
        broadcast_if_small(newer_ids, newer_ids.count(), _MAX_BROADCAST_IDS),
        "message_id",
        "semi",
    )


def score_messages(
    messages: DataFrame, model: TextClassifier, *columns: str
) -> DataFrame:
    """Return one prediction per message that passes cleaning, with the given columns. Supports streaming.

    Redeliveries are deduplicated after scoring, so the text is never shuffled.
    """
    scored = model.predict(messages).select(
        "message_id", *columns, "predicted_stars", "confidence"
    )
    return deduplicate_by_key(scored, "message_id")


def score_versions(messages: DataFrame, model: TextClassifier) -> DataFrame:
    """Score every message. Those rejected by cleaning remain as tombstones with a null prediction."""
    return model.score_or_null(model.cleaner.with_words(messages)).select(
        "review_id",
        "message_id",
        "product_id",
        "written_at",
        "predicted_stars",
        "confidence",
    )


def with_resolved_rating(versions: DataFrame, late_ratings: DataFrame) -> DataFrame:
    """Set ``stars`` to the review's own rating if valid, falling back to its latest valid late rating."""
    latest_ratings = latest_per_key(
        _valid_ratings(late_ratings), ["review_id"], ["rated_at", "rating_id"]
    )
    fallback = latest_ratings.select("review_id", F.col("stars").alias("late_stars"))
    stars = F.when(is_valid_rating(), F.col("stars").cast("string")).otherwise(
        F.col("late_stars")
    )
    return (
        versions.join(fallback, "review_id", "left")
        .withColumn("stars", stars)
        .drop("late_stars")
    )


def find_hot_reviews(*tables: DataFrame, min_rows: int = HOT_REVIEW_ROWS) -> list[int]:
    """Return the most frequent review ids (hot keys) with at least ``min_rows`` rows across stored tables."""
    grouped = reduce(
        DataFrame.union, (table.select("review_id") for table in tables)
    ).groupBy("review_id")
    hot_keys = (
        grouped.count()
        .filter(F.col("count") >= min_rows)
        .orderBy(F.desc("count"), "review_id")
    )
    return [row.review_id for row in hot_keys.take(_MAX_HOT_REVIEWS)]


def match_late_ratings(
    messages: DataFrame,
    late_ratings: DataFrame,
    model: TextClassifier,
    hot_reviews: Sequence[int] = (),
    salts: int = MATCH_SALTS,
) -> DataFrame:
    """Join each prediction to its review's ratings given up to a week after ``written_at``.

    Accepts two batch or two streaming DataFrames and stores each message and rating once. To reduce skew,
    only ``hot_reviews`` are replicated, with join keys split by week written and a ``salts`` x ``salts``
    salt grid. A message goes to one grid row and a rating to one column, so each pair matches exactly once.
    """
    is_hot = F.col("review_id").isin(list(hot_reviews))
    n_salts = F.when(is_hot, salts).otherwise(1)

    def get_week_bucket(timestamp_col: str, offset: int = 0) -> Column:
        return F.when(
            is_hot,
            F.floor(F.unix_seconds(timestamp_col) / (MATCH_HOURS * 3600)) + offset,
        ).otherwise(0)

    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    predictions = (
        score_messages(
            messages.filter(F.col("written_at").isNotNull()),
            model,
            "review_id",
            "written_at",
        )
        .withColumn("week", get_week_bucket("written_at"))
        .withColumn("grid_row", F.pmod(F.hash("message_id"), n_salts))
        .withColumn("grid_column", all_salts)
    )
    weeks = F.array_distinct(
        F.array(get_week_bucket("rated_at", -1), get_week_bucket("rated_at"))
    )
    ratings = (
        deduplicate_by_key(_valid_ratings(late_ratings), "rating_id")
        .withColumn("week", F.explode(weeks))
        .withColumn("grid_row", all_salts)
        .withColumn("grid_column", F.pmod(F.hash("rating_id"), n_salts))
    )
    return (
        predictions.join(ratings, ["review_id", "week", "grid_row", "grid_column"])
        .filter(
            F.col("rated_at").between(
                F.col("written_at"), add_hours("written_at", MATCH_HOURS)
            )
        )
        .select("message_id", "rating_id", "review_id", "stars", "predicted_stars")
        .withColumn("is_correct", is_correct())
    )


def product_deltas(versions: DataFrame) -> DataFrame:
    """Compute incremental changes to each product's totals from a stream of scored versions.

    Versions are kept in state keyed by review, so a micro-batch touches only its own reviews. Each is tagged
    with its batch timestamp to distinguish the previous latest version from the current one. A newer version
    emits +1 and retracts the one it replaces with -1; a stale version emits nothing. Use update output mode.
    """
    fields = {
        "written": F.coalesce(F.unix_micros("written_at"), F.lit(-(2**63))),
        "message_id": F.col("message_id"),
        "product_id": F.zeroifnull("product_id"),
        "stars": F.zeroifnull(
            F.when(F.isnotnull("product_id"), parse_rating("predicted_stars"))
        ),
    }

    def keep_latest_in_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(
                [("written", "descending"), ("message_id", "descending")]
            )
            yield batch.take(np.unique(batch["review_id"], return_index=True)[1])

    def get_latest_version(history: Column) -> Column:
        return F.array_max(history["version"])

    # In a stream this is the micro-batch timestamp: the same for all its rows and stable across retries.
    batch_time = F.current_timestamp()
    prior_history = F.filter("seen", lambda entry: entry["batch_time"] != batch_time)
    sign, stars = F.col("sign"), F.col("stars")
    return (
        versions.select(
            "review_id",
            *(value.cast("bigint").alias(name) for name, value in fields.items()),
        )
        .mapInArrow(keep_latest_in_batch, f"review_id bigint, {_CURRENT_SCHEMA}")
        .withColumn("batch_time", batch_time)
        .groupBy("review_id")
        .agg(
            F.collect_list(
                F.struct("batch_time", F.struct(*fields).alias("version"))
            ).alias("seen")
        )
        .select(
            get_latest_version(F.col("seen")).alias("now"),
            get_latest_version(prior_history).alias("before"),
        )
        .filter(~F.col("now").eqNullSafe(F.col("before")))
        .select(
            F.stack(F.lit(2), F.lit(1), "now", F.lit(-1), "before").alias(
                "sign", "version"
            )
        )
        .select(sign.cast("bigint"), "version.*")
        .filter(stars > 0)
        .select(
            "product_id",
            sign.alias("n_reviews"),
            F.when(stars <= MAX_NEGATIVE_STARS, sign).otherwise(0).alias("n_negative"),
            (sign * stars).alias("star_sum"),
        )
    )


def sum_product_totals(changes: DataFrame) -> DataFrame:
    """Sum changes per product and drop products whose totals are all zero."""
    totals = changes.groupBy("product_id").agg(
        *(F.sum(name).alias(name) for name in _TOTALS)
    )
    return totals.filter(" OR ".join(f"{name} != 0" for name in _TOTALS))


def _valid_ratings(late_ratings: DataFrame) -> DataFrame:
    valid_df = cast_stars_to_string(late_ratings.filter(is_valid_rating()))
    return valid_df.select("rating_id", "review_id", "stars", "rated_at")
