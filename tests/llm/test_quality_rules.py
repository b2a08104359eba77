import math
from collections import Counter

import numpy as np
import pytest

from stargauge.execution import create_local_df
from stargauge.llm import queries
from stargauge.llm.quality_rules import evaluate_quality_rules, compute_text_counts
from stargauge.llm.robust_covariance import chi_square_quantile, fit_mcd, with_distances
from tests.llm import made_up


def reference_quality_metrics(text: str | None) -> tuple:
    words = made_up.words(text)
    lines = [line for line in (text or "").split("\n") if made_up.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_reference_and_verdicts_match_labels(
    spark, data_root, corpus, corpus_dir
):
    actual = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = Counter(
        (row["doc_id"], *reference_quality_metrics(row["text"])) for row in corpus
    )
    assert Counter(row[:7] for row in actual) == expected
    assert not any(row.kept for row in actual if row.base_failed)
    labels = {
        row["doc_id"]: row["quality"]
        for row in made_up.read_table_rows(data_root / "sf0.001", "labels")
    }
    scored_rows = [
        row for row in actual if row.distance is not None and row.doc_id in labels
    ]
    assert len(scored_rows) > 30 and all(
        row.kept == labels[row.doc_id] for row in scored_rows
    )


def test_outliers_are_detected_per_stratum(spark):
    def make_table_text(seed):
        return made_up.prose(seed).replace(" ", " | ")

    rows = made_up.make_rows(
        [*map(made_up.prose, range(30)), *map(make_table_text, range(10))], source=None
    )
    rows += made_up.make_rows(
        [*map(make_table_text, range(30)), made_up.prose(0)], 100, source="tables"
    )
    rows += made_up.make_rows([made_up.prose(1), make_table_text(1)], 200, lang="rare")
    actual = evaluate_quality_rules(made_up.make_documents_df(spark, rows)).collect()
    assert sorted(row.doc_id for row in actual if not row.kept) == [*range(30, 40), 130]
    assert sorted(row.doc_id for row in actual if row.distance is None) == [200, 201]


def test_mcd_is_robust_to_clustered_multivariate_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([5, 5, 0], covariance, 4000)
    matrix = (
        np.round(np.vstack([inliers, rng.normal([6.5, 3.5, 0], 0.3, (1000, 3))]) * 1024)
        / 1024
    )
    points_df = create_local_df(
        spark, [{"stratum": 0, "x": x} for x in matrix], "stratum long, x array<double>"
    )
    estimates_df = fit_mcd(points_df, floors=[0.001] * 3)
    [estimate] = estimates_df.collect()
    precision = np.reshape(estimate.precision, (3, 3))
    assert estimate.centre == pytest.approx([5, 5, 0], abs=0.1)
    assert np.linalg.inv(precision) == pytest.approx(covariance, rel=0.1, abs=0.1)
    assert estimate.log_det == pytest.approx(-np.linalg.slogdet(precision)[1])
    row = with_distances(points_df, estimates_df, n_estimates=1, width=3).first()
    offset = np.subtract(row.x, estimate.centre)
    assert row.distance == pytest.approx(math.sqrt(offset @ precision @ offset))


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert chi_square_quantile(1 - 1e-6, 2) == pytest.approx(-2 * math.log(1e-6))


def test_text_counts_plan_has_no_python_udf_or_shuffle(spark, corpus_dir, capsys):
    compute_text_counts(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "text", "doc_id"
    ).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )


def test_empty_input_returns_no_verdicts(no_docs):
    assert evaluate_quality_rules(no_docs).collect() == []
