"""Check every query with an exact result against an independent DuckDB SQL reference."""

import pytest

from stargauge.plans import (
    features,
    features_sql,
    raw_files,
    raw_files_sql,
    results,
    results_sql,
    scoring,
    scoring_sql,
    searches,
    searches_sql,
    streams,
    streams_sql,
    text,
    text_sql,
    vocabulary,
    vocabulary_sql,
)
from tests.comparison import assert_same_table, run_sql

BATCH_QUERIES = [
    (raw_files.jsonl_ingest, raw_files_sql.TYPED_RECORDS),
    (raw_files.jsonl_load_check, raw_files_sql.FILE_CHECKS),
    (raw_files.jsonl_schema_profile, raw_files_sql.KEY_TYPES),
    (raw_files.head_rows, raw_files_sql.FIRST_RECORDS),
    (text.union_splits, text_sql.COMBINED_SPLITS),
    (text.split_row_counts, text_sql.FILTER_ROW_COUNTS),
    (text.clean_text, text_sql.CLEANED_REVIEWS),
    (text.cleaning_trace, text_sql.CLEANING_STEPS),
    (text.keep_negation, text_sql.CLEANED_WITH_NEGATION),
    (text.concat_title_body, text_sql.CLEANED_WITH_TITLE),
    (text.tokenize, text_sql.TOKENS),
    (text.cleaned_stage_cache, text_sql.CLEANED_POOL),
    (features.auto_feature_width, features_sql.NETWORK_SIZES),
    (features.label_index_fit, features_sql.LABEL_INDEX),
    (features.label_encode, features_sql.ENCODED_LABELS),
    (features.label_order_mismatch, features_sql.LABEL_ORDERS),
    (features.hashing_tf, features_sql.TERM_FREQUENCIES),
    (features.idf_fit, features_sql.IDF_TABLES),
    (features.idf_refit_drift, features_sql.IDF_PER_SPLIT),
    (features.tfidf_transform, features_sql.TEST_FEATURES),
    (features.vectorize_documents, features_sql.DOCUMENT_FEATURES),
    (features.prepare_split_features, features_sql.SPLIT_FEATURES),
    (vocabulary.hash_collision_sweep, vocabulary_sql.HASH_COLLISIONS),
    (vocabulary.bucket_top_terms, vocabulary_sql.TOP_TERMS_PER_BUCKET),
    (vocabulary.rating_terms, vocabulary_sql.INDICATIVE_TERMS),
    (vocabulary.stop_word_signal, vocabulary_sql.RATING_BY_STOP_WORD),
    (vocabulary.unseen_term_rate, vocabulary_sql.UNSEEN_TERMS_BY_WEEK),
    (vocabulary.approx_frequent_terms, vocabulary_sql.FREQUENT_TERMS),
    (scoring.saved_model_check, scoring_sql.MODEL_VALIDATION),
    (scoring.mlp_predict, scoring_sql.CLASS_SCORES),
    (scoring.score_sample, scoring_sql.FIRST_PREDICTION),
    (scoring.model_save, scoring_sql.CLASS_PROBABILITIES),
    (scoring.evaluate_saved_models, scoring_sql.MODEL_RANKING),
    (scoring.compare_saved_models, scoring_sql.MODEL_COMPARISON),
    (scoring.accuracy_by_slice, scoring_sql.SLICE_ACCURACY),
    (scoring.refit_accuracy_gap, scoring_sql.ACCURACY_AFTER_REFITS),
    (scoring.confident_errors, scoring_sql.TOP_CONFIDENT_ERRORS),
    (scoring.product_rating_rollup, scoring_sql.PRODUCT_RATINGS),
    (scoring.explain_predictions, scoring_sql.TOP_CONTRIBUTING_TERMS),
    (scoring.prediction_drift, scoring_sql.WEEKLY_DRIFT),
    (scoring.prediction_upsert, scoring_sql.CURRENT_PREDICTIONS),
    (results.accuracy, results_sql.RUN_ACCURACY),
    (results.probability_parse, results_sql.PARSED_RESULTS),
    (results.confusion_matrix, results_sql.CONFUSION_MATRIX),
    (results.class_metrics, results_sql.CLASS_METRICS),
    (results.probability_scores, results_sql.SCORING_RULES),
    (results.calibration_bins, results_sql.RELIABILITY_BINS),
    (results.class_auc, results_sql.AREAS_UNDER_CURVE),
    (results.confidence_threshold, results_sql.ACCURACY_THRESHOLDS),
    (searches.search_space, searches_sql.SIZE_PAIRS),
    (searches.trial_history, searches_sql.TRIAL_STATES),
    (searches.best_trial, searches_sql.BEST_TRIALS),
    (searches.search_progress, searches_sql.RUNNING_BEST_TRIALS),
    (searches.pending_trials, searches_sql.UNFINISHED_TRIALS),
]
STREAMING_QUERIES = [
    (streams.stream_ingest_clean, streams_sql.CLEANED_RECORDS),
    (streams.stream_score_reviews, streams_sql.SCORED_MESSAGES),
    (streams.stream_daily_accuracy, streams_sql.DAILY_ACCURACY),
    (streams.stream_idf_refresh, streams_sql.REFRESHED_IDF),
    (streams.stream_late_rating_join, streams_sql.LATE_RATING_MATCHES),
    (streams.stream_product_rating, streams_sql.LIVE_PRODUCT_RATINGS),
]


def make_query_params(pairs, marks=()):
    return [
        pytest.param(query, sql, id=query.__name__, marks=marks) for query, sql in pairs
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    make_query_params(BATCH_QUERIES)
    + make_query_params(STREAMING_QUERIES, pytest.mark.slow),
)
def test_query_matches_reference_sql(spark, odd_dir, capsys, query, sql):
    result_df = query(spark, odd_dir)
    actual = result_df.toArrow()
    assert actual.num_rows
    assert_same_table(actual, run_sql(sql, odd_dir))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
