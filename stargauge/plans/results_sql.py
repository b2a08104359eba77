"""DuckDB reference SQL for the result file queries."""

_IS_SCORED = (
    "coalesce(prediction IN (0, 1, 2, 3, 4) AND label IN (0, 1, 2, 3, 4), false)"
)
_SCORED = f"(SELECT run_tag, label AS truth, prediction AS guess FROM past_results WHERE {_IS_SCORED})"
_NUMBER = "[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"

RUN_ACCURACY = f"""
SELECT run_tag, count(*) AS n_rows, count(*) FILTER (scored) AS n_scored,
       count(*) FILTER (scored AND prediction = label) AS n_correct,
       n_correct / nullif(n_scored, 0) AS accuracy,
       list_max(map_values(histogram(label) FILTER (scored))) / nullif(n_scored, 0) AS majority_share
FROM (SELECT *, {_IS_SCORED} AS scored FROM past_results) GROUP BY run_tag
"""

PARSED_RESULTS = f"""
SELECT run_tag, prediction, label, probabilities,
       CASE WHEN probabilities IS NULL THEN 'bad_text'
            WHEN abs(list_reduce(probabilities, lambda a, b: a + b) - 1) > 0.000001 THEN 'bad_sum'
            WHEN NOT {_IS_SCORED} THEN 'bad_class' ELSE 'ok' END AS verdict
FROM (
    SELECT *, CASE WHEN regexp_full_match(probability, '\\[{_NUMBER}(,{_NUMBER}){{4}}\\]')
                   THEN try_cast(probability AS DOUBLE[]) END AS probabilities
    FROM past_results)
"""

_VALID_RESULTS = f"""(
    SELECT run_tag, label::INT AS label, probabilities, prediction = label AS correct,
           probabilities[prediction::INT + 1] AS confidence, probabilities[label::INT + 1] AS p_true
    FROM ({PARSED_RESULTS}) WHERE verdict = 'ok')"""

CONFUSION_MATRIX = f"""
SELECT run_tag, (cell // 5)::INT AS label, (cell % 5)::INT AS prediction,
       count(*) FILTER (5 * truth + guess = cell) AS n_rows,
       n_rows / nullif(count(*) FILTER (truth = cell // 5), 0) AS share_of_label
FROM (SELECT *, unnest(range(25)) AS cell FROM {_SCORED}) GROUP BY run_tag, cell
"""

CLASS_METRICS = f"""
WITH counts AS (
    SELECT run_tag, class_no, count(*) FILTER (truth = class_no) AS n_true,
           count(*) FILTER (guess = class_no) AS n_predicted,
           count(*) FILTER (truth = class_no AND guess = class_no) AS hits
    FROM (SELECT *, unnest(range(5))::INT AS class_no FROM {_SCORED}) GROUP BY ALL)
SELECT *, avg(f1) OVER run AS macro_f1, sum(f1 * n_true) OVER run / sum(n_true) OVER run AS weighted_f1
FROM (
    SELECT * EXCLUDE (hits), hits / greatest(n_predicted, 1) AS class_precision,
           hits / greatest(n_true, 1) AS class_recall,
           2 * hits / greatest(n_true + n_predicted, 1) AS f1
    FROM counts)
WINDOW run AS (PARTITION BY run_tag)
"""

SCORING_RULES = f"""
SELECT run_tag, count(*) AS n_rows, avg(-ln(greatest(p_true, 1e-15))) AS log_loss,
       avg(list_sum(list_transform(probabilities, lambda p: p * p)) - 2 * p_true + 1) AS brier,
       avg((len(list_filter(probabilities,
           lambda p, k: p > p_true OR (p = p_true AND k <= label))) < 2)::INT) AS top2_accuracy
FROM {_VALID_RESULTS} GROUP BY run_tag
"""

RELIABILITY_BINS = f"""
SELECT *, sum(n_rows * abs(accuracy - mean_confidence)) OVER run / sum(n_rows) OVER run
          AS calibration_error
FROM (
    SELECT run_tag, least(floor(10 * confidence), 9)::INT AS bin_no, count(*) AS n_rows,
           avg(confidence) AS mean_confidence, avg(correct::INT) AS accuracy
    FROM {_VALID_RESULTS} GROUP BY ALL)
WINDOW run AS (PARTITION BY run_tag)
"""

AREAS_UNDER_CURVE = f"""
WITH ranked AS (
    SELECT run_tag, class_no, label = class_no AS positive,
           rank() OVER (PARTITION BY run_tag, class_no ORDER BY score)
           + (count(*) OVER (PARTITION BY run_tag, class_no, score) - 1) / 2 AS mid_rank
    FROM (SELECT *, unnest(range(5))::INT AS class_no, unnest(probabilities) AS score FROM {_VALID_RESULTS}))
SELECT run_tag, class_no, count(*) FILTER (positive) AS n_positive,
       count(*) FILTER (NOT positive) AS n_negative,
       (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
       / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY run_tag, class_no
"""

ACCURACY_THRESHOLDS = f"""
WITH cuts AS (
    SELECT run_tag, confidence, count(*) OVER above AS accepted, sum(correct::INT) OVER above AS hits
    FROM {_VALID_RESULTS} WINDOW above AS (PARTITION BY run_tag ORDER BY confidence DESC)),
chosen AS (
    SELECT run_tag, target_percent, count(*) AS n_rows,
           min({{'confidence': confidence, 'accepted': accepted, 'hits': hits}})
               FILTER (100 * hits >= target_percent * accepted) AS cut
    FROM (SELECT *, unnest([60, 70, 80, 90]) AS target_percent FROM cuts) GROUP BY ALL)
SELECT run_tag, target_percent, cut.confidence AS threshold, coalesce(cut.accepted, 0) AS n_accepted,
       n_accepted / n_rows AS coverage, cut.hits / cut.accepted AS accuracy
FROM chosen
"""
