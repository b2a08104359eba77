"""DuckDB reference SQL that computes the expected final output of the streaming jobs in a single batch."""

from stargauge.plans.shared_sql import (
    CURRENT_VERSIONS,
    IS_RATED,
    MESSAGES,
    RECORDS,
    WRITTEN_DAY,
    examples,
    idf,
    kept,
    scored,
    token_buckets,
)

_SCORED = scored(kept(MESSAGES), "message_id")
_MICROS_PER_HOUR = 3_600_000_000

CLEANED_RECORDS = f"""
SELECT line_id, folder, review_id, stars, array_to_string(words, ' ') AS feat_review_body
FROM {kept(RECORDS)}
"""

SCORED_MESSAGES = f"SELECT message_id, review_id, written_at, predicted_stars, confidence FROM {_SCORED}"

DAILY_ACCURACY = f"""
SELECT {WRITTEN_DAY} AS written_day, count(*) AS n_scored,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(written_at) > {24 * _MICROS_PER_HOUR}) AS n_late,
       count(*) FILTER ({IS_RATED}) AS n_rated, count(*) FILTER (predicted_stars = stars) AS n_correct,
       n_correct / nullif(n_rated, 0) AS accuracy
FROM {_SCORED} WHERE written_at IS NOT NULL GROUP BY written_day
"""

REFRESHED_IDF = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_no, words
    FROM (SELECT words FROM {examples("reviews_train")} UNION ALL SELECT words FROM {kept(MESSAGES)}))
SELECT *, {idf("n_docs", "doc_freq")} AS idf
FROM (
    SELECT bucket, (SELECT count(*) FROM docs) AS n_docs, count(DISTINCT doc_no) AS doc_freq
    FROM (SELECT unnest(range(4096))::INT AS bucket)
    LEFT JOIN {token_buckets("docs", "4096")} USING (bucket)
    GROUP BY bucket)
"""

LATE_RATING_MATCHES = f"""
SELECT message_id, rating_id, review_id, late AS stars, predicted_stars,
       late = predicted_stars AS is_correct
FROM {_SCORED}
JOIN (SELECT DISTINCT rating_id, review_id, stars::VARCHAR AS late, rated_at
      FROM late_ratings WHERE stars BETWEEN 1 AND 5) USING (review_id)
WHERE epoch_us(rated_at) - epoch_us(written_at) BETWEEN 0 AND {168 * _MICROS_PER_HOUR}
"""

LIVE_PRODUCT_RATINGS = f"""
SELECT product_id, count(*) AS n_reviews, count(*) FILTER (predicted_stars IN ('1', '2')) AS n_negative,
       avg(predicted_stars::INT) AS mean_predicted_stars
FROM {scored(kept(CURRENT_VERSIONS), "review_id")} WHERE product_id IS NOT NULL GROUP BY product_id
"""
