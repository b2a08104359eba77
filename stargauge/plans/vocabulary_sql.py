"""DuckDB SQL for the vocabulary queries that have an exact result."""

from stargauge.plans.shared_sql import (
    IS_RATED,
    MESSAGES,
    WRITTEN_WEEK,
    split_words,
    examples,
    kept,
    longest,
    token_buckets,
)

_TRAIN = f"train AS MATERIALIZED (SELECT row_no, stars, words FROM {examples('reviews_train')})"
_WIDTH = longest("train")

HASH_COLLISIONS = f"""
WITH {_TRAIN},
fits AS (
    SELECT * FROM train,
    (SELECT DISTINCT unnest([256, 1024, 4096, 65536, 262144, {_WIDTH}]) AS feature_width)),
buckets AS (
    SELECT feature_width, bucket, count(DISTINCT term) AS terms, count(DISTINCT row_no) AS docs,
           count(*) AS tokens
    FROM {token_buckets("fits", "feature_width")} GROUP BY ALL)
SELECT feature_width, feature_width = {_WIDTH} AS is_automatic, sum(terms)::BIGINT AS n_terms,
       count(*) AS n_used, count(*) FILTER (terms > 1) AS n_shared,
       count(*) FILTER (docs < 5) AS n_muted, max(terms) AS max_terms,
       sum(if(terms > 1, tokens, 0)) / sum(tokens) AS colliding_share
FROM buckets GROUP BY feature_width
"""

TOP_TERMS_PER_BUCKET = f"""
WITH {_TRAIN}
SELECT bucket, (row_number() OVER (PARTITION BY bucket ORDER BY n DESC, term))::INT AS rank_no, term,
       n AS n_occurrences, n / sum(n) OVER (PARTITION BY bucket) AS share_of_bucket,
       count(*) OVER (PARTITION BY bucket) AS n_terms
FROM (SELECT bucket, term, count(*) AS n FROM {token_buckets("train", _WIDTH)} GROUP BY ALL)
QUALIFY rank_no <= 3
"""

INDICATIVE_TERMS = f"""
WITH {_TRAIN},
pairs AS (
    SELECT stars, term, count(*) AS a
    FROM (SELECT stars, unnest(list_distinct(words)) AS term FROM train) GROUP BY ALL),
ratings AS (SELECT stars, count(*) AS n_rating, sum(count(*)) OVER () AS n FROM train GROUP BY stars),
tables AS (
    SELECT *, sum(a) OVER (PARTITION BY term) - a AS b, n_rating - a AS c, n - a - b - c AS d
    FROM pairs JOIN ratings USING (stars)),
tested AS (
    SELECT *, n * pow(a * d - b * c, 2) / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square
    FROM tables WHERE a + b >= 5 AND a * d > b * c)
SELECT stars,
       (row_number() OVER (PARTITION BY stars ORDER BY round(chi_square, 4) DESC, term))::INT AS rank_no,
       term, a AS n_with_rating, (a + b)::BIGINT AS n_with_term, chi_square
FROM tested QUALIFY rank_no <= 20
"""

RATING_BY_STOP_WORD = f"""
WITH rated AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, stars::INT AS rating, {split_words()} AS words,
           count(*) OVER () AS n_all, sum(stars::INT) OVER () AS sum_all
    FROM reviews_train WHERE language = 'en' AND {IS_RATED} AND review_body IS NOT NULL),
uses AS (
    SELECT * EXCLUDE (words), count(*) AS n FROM (SELECT *, unnest(words) AS word FROM rated)
    WHERE word IN (SELECT word FROM stop_words WHERE language = 'en') GROUP BY ALL)
SELECT word, sum(n)::BIGINT AS n_occurrences, count(*) AS n_reviews, avg(rating) AS mean_stars_with,
       (sum_all - sum(rating)) / nullif(n_all - count(*), 0) AS mean_stars_without
FROM uses GROUP BY word, n_all, sum_all
"""

UNSEEN_TERMS_BY_WEEK = f"""
WITH {_TRAIN},
tokens AS (
    SELECT *, term NOT IN (SELECT unnest(words) FROM train) AS unseen
    FROM (SELECT message_id, {WRITTEN_WEEK} AS week_start, unnest(words) AS term
          FROM {kept(MESSAGES)} WHERE written_at IS NOT NULL))
SELECT week_start, count(DISTINCT message_id) AS n_messages, count(*) AS n_tokens,
       count(*) FILTER (unseen) AS n_unseen_tokens,
       count(DISTINCT term) FILTER (unseen) AS n_unseen_terms,
       n_unseen_tokens / n_tokens AS unseen_share
FROM tokens GROUP BY week_start
"""

FREQUENT_TERMS = f"""
WITH {_TRAIN}
SELECT term, count(*) AS n_occurrences, (sum(count(*)) OVER ())::BIGINT AS total_tokens
FROM (SELECT unnest(words) AS term FROM train) GROUP BY term
QUALIFY n_occurrences >= 0.0015 * total_tokens
"""
