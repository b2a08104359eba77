"""DuckDB reference SQL for the label and feature queries."""

from stargauge.plans.shared_sql import (
    POOLED_REVIEWS,
    RECORDS,
    TEST_REVIEWS,
    examples,
    idf,
    kept,
    longest,
    token_buckets,
)

_TRAIN = f"train AS MATERIALIZED {examples('reviews_train')}"
_WIDTH = longest("train")
_N_TRAIN = "(SELECT count(*) FROM train)"


def _frequency_rank(count_expr: str) -> str:
    return f"if({count_expr} > 0, row_number() OVER (ORDER BY {count_expr} DESC, stars) - 1, NULL)::DOUBLE"


NETWORK_SIZES = f"""
WITH {_TRAIN},
shapes AS (
    SELECT unnest(['deep', 'compact', 'two_hidden']) AS preset, n AS feature_width,
           unnest([[n, n // 2, n // 4, n // 10, n // 4, n // 2, n // 10, 5],
                   [n, 7, 6, 5], [n, 10, 10, 5]]) AS layers
    FROM (SELECT coalesce({_WIDTH}, 0) AS n))
SELECT *, list_sum(list_transform(range(1, len(layers)),
              lambda k: (layers[k] + 1)::BIGINT * layers[k + 1]))::BIGINT AS n_weights,
       list_min(layers) >= 1 AS usable
FROM shapes
"""

LABEL_INDEX = f"""
SELECT stars, {_frequency_rank("count(*)")} AS label, count(*) AS n_examples
FROM {examples("reviews_train")} GROUP BY stars
"""

ENCODED_LABELS = f"""
SELECT review_id, stars, label,
       CASE WHEN stars IS NULL THEN 'missing' WHEN label IS NULL THEN 'unseen' ELSE 'ok' END AS status
FROM {kept(TEST_REVIEWS)} LEFT JOIN ({LABEL_INDEX}) USING (stars)
"""

LABEL_ORDERS = f"""
SELECT *, coalesce(train_label = test_label, false) AS agrees
FROM (
    SELECT *, {_frequency_rank("n_train")} AS train_label, {_frequency_rank("n_test")} AS test_label,
           {_frequency_rank("n_train + n_test")} AS pooled_label
    FROM (SELECT stars, count(*) FILTER (model_set = 'train') AS n_train,
                 count(*) FILTER (model_set = 'test') AS n_test
          FROM {examples(POOLED_REVIEWS)} GROUP BY stars))
"""

TERM_FREQUENCIES = f"""
WITH {_TRAIN}
SELECT review_id, bucket, count(*)::INT AS tf, {_WIDTH} AS feature_width
FROM {token_buckets("train", _WIDTH)} GROUP BY row_no, review_id, bucket
"""

IDF_TABLES = f"""
WITH {_TRAIN},
widths AS (SELECT unnest([0, 4096]) AS requested_width, unnest([{_WIDTH}, 4096]) AS width),
fits AS (SELECT requested_width, width, row_no, words FROM train, widths)
SELECT *, {idf("n_docs", "doc_freq")} AS idf
FROM (
    SELECT requested_width, bucket, {_N_TRAIN} AS n_docs, count(DISTINCT row_no) AS doc_freq
    FROM (SELECT requested_width, unnest(range(width))::INT AS bucket FROM widths)
    LEFT JOIN {token_buckets("fits", "width")} USING (requested_width, bucket)
    GROUP BY requested_width, bucket)
"""

IDF_PER_SPLIT = f"""
WITH pool AS MATERIALIZED {examples(POOLED_REVIEWS)},
train AS (SELECT * FROM pool WHERE model_set = 'train'),
frequencies AS (
    SELECT bucket, {_N_TRAIN} AS n_train, (SELECT count(*) FROM pool) AS n_pool,
           count(DISTINCT row_no) FILTER (model_set = 'train') AS in_train,
           count(DISTINCT row_no) AS in_pool
    FROM (SELECT unnest(range({_WIDTH}))::INT AS bucket)
    LEFT JOIN {token_buckets("pool", _WIDTH)} USING (bucket)
    GROUP BY bucket)
SELECT bucket, {idf("n_train", "in_train")} AS idf_train,
       {idf("n_pool - n_train", "in_pool - in_train")} AS idf_test,
       {idf("n_pool", "in_pool")} AS idf_pooled,
       idf_test / nullif(idf_train, 0) AS ratio, idf_train > 0 AND idf_test = 0 AS lost
FROM frequencies
"""

TEST_FEATURES = f"""
WITH {_TRAIN}, test AS MATERIALIZED {kept(TEST_REVIEWS)},
weights AS (
    SELECT bucket, {idf(_N_TRAIN, "count(DISTINCT row_no)")} AS idf
    FROM {token_buckets("train", _WIDTH)} GROUP BY bucket)
SELECT review_id, bucket, count(*)::INT AS tf, count(*) * coalesce(idf, 0) AS tfidf
FROM {token_buckets("test", _WIDTH)} LEFT JOIN weights USING (bucket)
WHERE bucket IS NOT NULL
GROUP BY review_id, bucket, idf
"""

_IDF_OF_CELL = idf("n_docs", "count(*) OVER (PARTITION BY corpus, bucket)")

DOCUMENT_FEATURES = f"""
WITH docs AS MATERIALIZED (
    SELECT doc_id, words, language AS corpus, count(*) OVER () AS n_docs
    FROM {kept("(SELECT *, lang AS language FROM documents)", "text")})
SELECT doc_id, bucket, tf * {_IDF_OF_CELL} AS tfidf, {longest("docs")} AS feature_width
FROM (SELECT doc_id, corpus, n_docs, bucket, count(*) AS tf
      FROM {token_buckets("docs", longest("docs"))} GROUP BY ALL)
QUALIFY tfidf > 0
"""

SPLIT_FEATURES = f"""
WITH pool AS MATERIALIZED (
    SELECT line_id, folder AS corpus, stars, words, count(*) OVER (PARTITION BY folder) AS n_docs
    FROM {examples(RECORDS)} WHERE folder IN ('train', 'test')),
train AS (SELECT * FROM pool WHERE corpus = 'train'),
ranks AS (
    SELECT corpus, stars,
           (row_number() OVER (PARTITION BY corpus ORDER BY count(*) DESC, stars) - 1)::DOUBLE AS label
    FROM pool GROUP BY corpus, stars)
SELECT line_id, bucket, corpus AS model_set, label, tf * {_IDF_OF_CELL} AS tfidf
FROM (SELECT line_id, corpus, stars, n_docs, bucket, count(*) AS tf
      FROM {token_buckets("pool", _WIDTH)} WHERE bucket IS NOT NULL GROUP BY ALL)
JOIN ranks USING (corpus, stars)
"""
