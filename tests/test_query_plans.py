"""Test the physical plan properties that determine query scalability."""

import re

import pytest

from stargauge.plans import results, scoring, searches, text, vocabulary
from stargauge.session import default_settings
from tests import made_up


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def get_final_plan(query) -> str:
        result_df = query(spark, odd_dir)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


def test_tokenize_pushes_down_filter_and_runs_once_without_shuffle_or_python_udf(
    plan_of,
):
    plan = plan_of(text.tokenize)
    assert "EqualTo(language,en)" in plan
    assert (
        "ReadSchema: struct<review_id:bigint,review_body:string,language:string>"
        in plan
    )
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_scoring_uses_one_arrow_pass_without_shuffle(plan_of):
    plan = plan_of(scoring.mlp_predict)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [scoring.evaluate_saved_models, scoring.compare_saved_models]
)
def test_multiple_models_share_one_scan_and_one_arrow_pass(plan_of, query):
    plan = plan_of(query)
    assert (
        plan.count("ArrowEvalPython")
        == plan.count("FileScan")
        == plan.count("regexp_extract_all")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [scoring.confident_errors, vocabulary.rating_terms, vocabulary.bucket_top_terms],
)
def test_top_k_queries_apply_partial_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


def test_explain_predictions_shuffles_once(plan_of):
    assert plan_of(scoring.explain_predictions).count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [results.class_auc, results.confidence_threshold, searches.search_progress]
)
def test_running_totals_scan_once_and_partition_windows_by_block(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1
    assert all("block" in line for line in plan.splitlines() if " Window " in line)


def test_trial_history_uses_skew_join_when_broadcast_is_disabled(
    spark, tmp_path, capsys
):
    entries = [
        made_up.make_trial_log_entry(k, max(k - 4000, 0), k, "running")
        for k in range(6000)
    ]
    data_dir = made_up.write_tables(
        tmp_path, trial_log=entries, search_runs=[{"run_id": 0, "run_name": "hot"}]
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with default_settings(spark, skew_join_conf):
        history_df = searches.trial_history(spark, data_dir)
        assert sum(row.run_name == "hot" for row in history_df.collect()) == 4001
    history_df.explain()
    assert "skew=true" in capsys.readouterr().out
