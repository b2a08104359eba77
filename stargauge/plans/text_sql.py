"""DuckDB reference SQL for the text preprocessing queries."""

from stargauge.plans.shared_sql import (
    ENGLISH_STOP_LIST,
    IS_RATED,
    POOLED_REVIEWS,
    kept,
    tokenized,
)

_CLEANED = "array_to_string(words, ' ') AS feat_review_body"

COMBINED_SPLITS = f"SELECT * FROM {POOLED_REVIEWS}"

FILTER_ROW_COUNTS = f"""
SELECT model_set, language, count(*) AS n_rows,
       count(*) FILTER (review_body IS NULL) AS n_null_body,
       count(*) FILTER (len(words) = 0) AS n_no_tokens,
       count(*) FILTER (language = 'en' AND len(words) > 0) AS n_kept,
       count(*) FILTER (language = 'en' AND len(words) > 0 AND {IS_RATED}) AS n_examples
FROM {tokenized(POOLED_REVIEWS)}
GROUP BY model_set, language
"""

CLEANED_REVIEWS = f"SELECT * EXCLUDE (words), {_CLEANED} FROM {kept('reviews_train')}"

CLEANED_POOL = f"SELECT * EXCLUDE (words), {_CLEANED}, true AS from_cache FROM {kept(POOLED_REVIEWS)}"

CLEANING_STEPS = f"""
SELECT *, regexp_replace(stop_words_removed, ' +', ' ', 'g') AS collapsed,
       trim(collapsed) AS feat_review_body
FROM (
    SELECT review_id,
           replace(review_body, 'n''t ', ' not ') AS negation_expanded,
           regexp_replace(negation_expanded, '[^A-Za-z]', ' ', 'g') AS letters_only,
           lower(letters_only) AS lowered,
           array_to_string(list_transform(string_split(lowered, ' '),
               lambda w: if(list_contains(stop_list, w), '', w)), ' ') AS stop_words_removed
    FROM reviews_test, {ENGLISH_STOP_LIST})
"""

CLEANED_WITH_NEGATION = f"""
SELECT review_id, {_CLEANED}, len(list_filter(words, lambda w: w = 'not'))::INT AS n_not,
       list_has_all(stop_list, words) AS rescued
FROM {kept("reviews_train", exempt="not")}, {ENGLISH_STOP_LIST}
"""

_WITH_TITLE_AND_BODY = "(SELECT *, concat_ws(' ', review_title, review_body) AS joined_text FROM reviews_train)"

CLEANED_WITH_TITLE = f"SELECT review_id, joined_text, {_CLEANED} FROM {kept(_WITH_TITLE_AND_BODY, 'joined_text')}"

TOKENS = f"SELECT review_id, words, len(words)::INT AS words_count FROM {kept('reviews_train')}"
