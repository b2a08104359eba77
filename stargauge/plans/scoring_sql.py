"""DuckDB reference SQL for the scoring queries, with neural network inference implemented in SQL."""

from stargauge.plans.shared_sql import (
    CURRENT_VERSIONS,
    IS_RATED,
    MESSAGES,
    PRODUCTION_MODEL,
    TEST_REVIEWS,
    WRITTEN_WEEK,
    split_words,
    examples,
    forward_pass,
    idf,
    kept,
    scored,
    token_buckets,
)

_SCORED_REVIEWS = scored(kept(TEST_REVIEWS), "review_id")
_SCORED_EXAMPLES = scored(examples(TEST_REVIEWS), "review_id")
_STAR_ERROR = "abs(predicted_stars::INT - stars::INT)"
_ACCURACY_METRICS = f"""count(*) AS n_examples, count(*) FILTER (predicted_stars = stars) AS n_correct,
    n_correct / n_examples AS accuracy, avg({_STAR_ERROR}) AS mean_abs_error"""

MODEL_VALIDATION = """
WITH sized AS (
    SELECT *, len(layers) < 2 OR len(list_filter(layers, lambda n: n >= 1)) < len(layers) AS bad_layers,
           list_sum(list_transform(range(1, len(layers)),
               lambda k: (layers[k]::BIGINT + 1) * layers[k + 1]))::BIGINT AS expected
    FROM saved_models)
SELECT model_name,
       CASE WHEN bad_layers THEN 'bad_layers'
            WHEN layers[1] != len(idf) THEN 'width_mismatch'
            WHEN layers[-1] != 5 OR list_sort(labels) IS DISTINCT FROM ['1', '2', '3', '4', '5']
                THEN 'bad_labels'
            WHEN len(weights) != expected THEN 'weight_count'
            WHEN len(list_filter(idf || weights, lambda x: isfinite(x))) < len(idf || weights)
                THEN 'not_finite'
            ELSE 'sound' END AS verdict,
       len(idf)::INT AS feature_width, len(weights) AS n_weights,
       if(bad_layers, NULL, expected) AS expected_weights
FROM sized
"""

CLASS_SCORES = f"""
SELECT review_id, class_no, labels[class_no + 1] AS class_stars, raw_scores[class_no + 1] AS raw_score,
       probability[class_no + 1] AS probability, class_no = prediction AS is_predicted
FROM (SELECT *, unnest(range(5))::INT AS class_no FROM {_SCORED_REVIEWS})
"""

FIRST_PREDICTION = f"""
SELECT review_id, stars, predicted_stars, confidence FROM {_SCORED_REVIEWS} ORDER BY review_id LIMIT 1
"""

CLASS_PROBABILITIES = (
    f"SELECT review_id, predicted_stars, probability FROM {_SCORED_REVIEWS}"
)

_VALID_MODELS = f"""(
    SELECT saved_models.* FROM saved_models JOIN ({MODEL_VALIDATION}) USING (model_name)
    WHERE verdict = 'sound')"""

MODEL_RANKING = f"""
SELECT model_name, {_ACCURACY_METRICS},
       avg(-ln(greatest(probability[list_position(labels, stars)], 1e-15))) AS log_loss,
       row_number() OVER (ORDER BY n_correct DESC, model_name) = 1 AS is_best
FROM {scored(examples(TEST_REVIEWS), "review_id", _VALID_MODELS)}
GROUP BY model_name
"""

_COMPARED_MODELS = (
    "(SELECT * FROM saved_models WHERE model_name IN ('production', 'candidate'))"
)

MODEL_COMPARISON = f"""
WITH answers AS (
    SELECT review_id, product_category, stars,
           max(predicted_stars) FILTER (model_name = 'production') AS production,
           max(predicted_stars) FILTER (model_name = 'candidate') AS candidate
    FROM {scored(examples(TEST_REVIEWS), "review_id", _COMPARED_MODELS)} GROUP BY ALL)
SELECT product_category,
       count(*) FILTER (production = stars AND candidate = stars) AS both_right,
       count(*) FILTER (production = stars AND candidate != stars) AS only_production,
       count(*) FILTER (production != stars AND candidate = stars) AS only_candidate,
       count(*) FILTER (production != stars AND candidate != stars) AS both_wrong,
       count(*) FILTER (production != candidate) AS n_disagree,
       pow(only_production - only_candidate, 2) / nullif(only_production + only_candidate, 0) AS mcnemar
FROM answers GROUP BY product_category
"""

SLICE_ACCURACY = f"""
SELECT dimension, slice, {_ACCURACY_METRICS}
FROM (
    SELECT stars, predicted_stars,
           unnest(['all', 'category', 'stars', 'length', 'negation']) AS dimension,
           unnest(['all', product_category, stars,
                   CASE WHEN len(words) <= 5 THEN '1-5' WHEN len(words) <= 15 THEN '6-15'
                        WHEN len(words) <= 50 THEN '16-50' ELSE '51+' END,
                   if(list_contains({split_words()}, 'not'), 'yes', 'no')]) AS slice
    FROM {_SCORED_EXAMPLES})
GROUP BY dimension, slice
"""

_PRODUCTION_WIDTH = f"(SELECT len(idf) FROM {PRODUCTION_MODEL})"

ACCURACY_AFTER_REFITS = f"""
WITH test AS MATERIALIZED (SELECT review_id, stars, words FROM {examples(TEST_REVIEWS)}),
test_idf AS (
    SELECT list({idf("(SELECT count(*) FROM test)", "doc_freq")} ORDER BY bucket) AS own_idf
    FROM (SELECT bucket, count(DISTINCT review_id) AS doc_freq
          FROM (SELECT unnest(range({_PRODUCTION_WIDTH})) AS bucket)
          LEFT JOIN {token_buckets("test", _PRODUCTION_WIDTH)} USING (bucket) GROUP BY bucket)),
test_labels AS (
    SELECT list(stars ORDER BY n DESC, stars) AS own_labels
    FROM (SELECT stars, count(*) AS n FROM test GROUP BY stars)),
variants AS MATERIALIZED (
    SELECT unnest(['saved', 'refitted']) AS model_name, unnest([idf, own_idf]) AS idf, labels, layers, weights
    FROM {PRODUCTION_MODEL}, test_idf),
outcomes AS (
    SELECT model_name = 'refitted' AS refits_idf, refits_labels, count(*) AS n_examples,
           avg((answer IS NOT DISTINCT FROM stars)::INT) AS accuracy
    FROM (SELECT model_name, stars, unnest([false, true]) AS refits_labels,
                 unnest([predicted_stars, own_labels[prediction + 1]]) AS answer
          FROM {scored("test", "review_id", "variants")}, test_labels)
    GROUP BY ALL)
SELECT *, accuracy - first(accuracy) OVER (ORDER BY refits_idf, refits_labels) AS gap FROM outcomes
"""

TOP_CONFIDENT_ERRORS = f"""
SELECT product_category,
       (row_number() OVER (
           PARTITION BY product_category ORDER BY round(confidence, 6) DESC, review_id))::INT AS rank_no,
       review_id, stars, predicted_stars, confidence, review_body
FROM {_SCORED_EXAMPLES} WHERE {_STAR_ERROR} >= 2
QUALIFY rank_no <= 10
"""

_PRODUCT_REVIEWS = "(SELECT DISTINCT * FROM reviews_train WHERE product_id IS NOT NULL)"

PRODUCT_RATINGS = f"""
SELECT product_id, count(*) AS n_reviews, avg(predicted_stars::INT) AS mean_predicted_stars,
       avg(list_dot_product(labels::DOUBLE[], probability)) AS mean_expected_stars,
       count(*) FILTER ({IS_RATED}) AS n_rated,
       avg(try_cast(stars AS INT)) FILTER ({IS_RATED}) AS mean_stars
FROM {scored(kept(_PRODUCT_REVIEWS), "review_id")} GROUP BY product_id
"""

TOP_CONTRIBUTING_TERMS = f"""
WITH whole AS MATERIALIZED (
    SELECT review_id, words, prediction AS chosen, predicted_stars, confidence FROM {_SCORED_REVIEWS}),
terms AS MATERIALIZED (
    SELECT review_id, term, bucket, count(*) AS n
    FROM {token_buckets("whole", _PRODUCTION_WIDTH)} GROUP BY ALL),
removals AS MATERIALIZED (SELECT review_id, term AS removed, row_number() OVER () AS row_key FROM terms),
remainders AS (
    SELECT 'production' AS model_name, row_key, bucket, sum(if(term = removed, 0, n)) AS tf
    FROM removals JOIN terms USING (review_id) GROUP BY ALL),
effects AS (
    SELECT whole.*, removed AS term, probability[chosen + 1] AS probability_without
    FROM {forward_pass("remainders", PRODUCTION_MODEL)}
    JOIN removals USING (row_key) JOIN whole USING (review_id))
SELECT review_id,
       (row_number() OVER (
           PARTITION BY review_id ORDER BY round(probability_without, 6), term))::INT AS rank_no,
       term, predicted_stars, confidence, probability_without
FROM effects QUALIFY rank_no <= 3
"""

_SMOOTHED_PROPORTIONS = "list_transform(range(1, 6), lambda r: (coalesce(counts[r::VARCHAR], 0) + 1) / (n + 5))"

WEEKLY_DRIFT = f"""
WITH baseline AS (
    SELECT {_SMOOTHED_PROPORTIONS} AS b
    FROM (SELECT count(*) AS n, histogram(predicted_stars) AS counts FROM {_SCORED_REVIEWS})),
weeks AS (
    SELECT *, {_SMOOTHED_PROPORTIONS} AS w
    FROM (SELECT {WRITTEN_WEEK} AS week_start, count(*) AS n, histogram(predicted_stars) AS counts,
                 avg(predicted_stars::INT) AS mean_predicted_stars
          FROM {scored(kept(MESSAGES), "message_id")} WHERE written_at IS NOT NULL GROUP BY ALL))
SELECT week_start, n AS n_messages, mean_predicted_stars,
       list_sum(list_transform(range(1, 6), lambda r: (w[r] - b[r]) * ln(w[r] / b[r]))) AS psi
FROM weeks, baseline
"""

CURRENT_PREDICTIONS = f"""
SELECT review_id, message_id, product_id, written_at, predicted_stars, confidence
FROM {scored(kept(CURRENT_VERSIONS), "review_id")}
"""
