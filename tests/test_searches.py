import math
from collections import Counter

import pytest
from stargauge.plans import searches
from tests import made_up
from tests.made_up import timestamp_at, make_trial_log_entry


def runs(spark, *run_configs):
    rows = [
        {"run_id": run_id, "feature_width": width, "max_evals": max_evals}
        for run_id, (width, max_evals) in enumerate(run_configs)
    ]
    return made_up.table(spark, "search_runs", rows)


def test_sample_frequencies_match_search_space_probabilities(spark, tmp_path):
    n_draws = 60_000
    run = {"run_id": 5, "feature_width": 38, "max_evals": n_draws}
    data_dir = made_up.write_tables(
        tmp_path, search_runs=[run, {**run, "run_id": 6, "feature_width": 9}]
    )
    draws = searches.search_draws(spark, data_dir).toArrow().to_pydict()
    assert sorted(draws["trial_no"]) == list(range(n_draws))
    counts = Counter(zip(draws["layer_left"], draws["layer_right"]))
    for pair in searches.search_space(spark, data_dir).collect():
        expected = n_draws * pair.probability
        assert abs(
            counts.pop((pair.layer_left, pair.layer_right), 0) - expected
        ) < 4.5 * math.sqrt(expected)
    assert not counts
