from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stargauge.execution import create_local_df
from stargauge.llm import queries
from stargauge.llm.mixing import (
    assign_cyclic_weights,
    allocate_budget,
    apply_mixture_plan,
    plan_mixture,
)
from tests.llm import made_up


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        remaining_budget, uncapped = (
            sizes.total() - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: Fraction(
                remaining_budget * weights[source], sum(map(weights.get, uncapped))
            )
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def make_multi_source_docs() -> list[dict]:
    counts = {"": 3, "Z": 300, "a": 30, "é": 25, "￿": 60, "🙂": 80, None: 70}
    rows = made_up.make_rows([None, " "], first_id=-2, source="wordless")
    for source, count in counts.items():
        texts = (made_up.prose(len(rows) + n, 1 + n * 7 % 40) for n in range(count))
        rows += made_up.make_rows(texts, len(rows), source=source)
    return rows


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 3000), st.integers(1, 5), min_size=1, max_size=6),
    st.floats(0, 1),
)
def test_allocation_matches_closest_subset_sum(histogram, budget_share):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget, subset_sums = int(budget_share * (lengths @ counts)), {0}
    for length, count in histogram.items():
        subset_sums = {
            total + n * length for total in subset_sums for n in range(count + 1)
        }
    allocation = allocate_budget(lengths, counts, budget)
    assert ((allocation >= 0) & (allocation <= counts)).all()
    assert abs(allocation @ lengths - budget) == min(
        abs(total - budget) for total in subset_sums
    )


def test_large_budget_is_allocated_exactly_and_evenly():
    lengths = np.arange(5, 20_000, 3)
    counts = np.full(6665, 10**5)
    allocation = allocate_budget(lengths, counts, 2 * 10**12 + 1)
    assert allocation @ lengths == 2 * 10**12 + 1 and np.ptp(allocation[10:]) < 20


def test_source_targets_are_capped_redistributed_and_met(spark, tmp_path):
    rows = make_multi_source_docs()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(made_up.words(row["text"]))
    targets = reference_targets(sizes)
    actual = queries.source_mixture(
        spark, made_up.write_documents(spark, tmp_path, rows)
    ).collect()
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.taken == row.size * row.copies and 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.taken
    assert len(actual) == len(rows) and all(
        abs(sampled_sizes[source] - targets[source]) <= 0.5 for source in sizes
    )


def test_mixture_resamples_edge_case_rows_as_planned_regardless_of_partitioning(spark):
    rows = make_multi_source_docs() + made_up.make_edge_case_rows()
    docs = made_up.make_documents_df(spark, rows)
    weights = [
        {"source": source, "weight": weight}
        for source, weight in (("web", 30), ("Z", 1), (None, 9))
    ]
    weights = create_local_df(spark, weights, "source string, weight int")
    plan = plan_mixture(docs, weights, budget_share=2.0)
    plan_rows = plan.collect()
    expected_sizes = Counter(
        (row["doc_id"], len(made_up.words(row["text"]))) for row in rows
    )
    assert Counter((row.doc_id, row.size) for row in plan_rows) == expected_sizes
    assert {row.source for row in plan_rows if row.copies} == {"web", "Z", None}
    assert Counter(plan_rows) == Counter(
        plan_mixture(docs.repartition(7), weights, 2.0).collect()
    )
    assert Counter(plan_rows) != Counter(
        plan_mixture(docs, weights, 2.0, seed=1).collect()
    )
    mixed_docs = apply_mixture_plan(docs, plan)
    assert mixed_docs.columns == docs.columns
    expected = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_docs.collect()) == expected


@pytest.mark.parametrize(("budget_share", "n_rows"), [(0.3, 3), (1.7, 17)])
def test_budget_cutoff_can_split_duplicate_rows(spark, budget_share, n_rows):
    docs = made_up.make_documents_df(spark, made_up.make_rows(["the same three"]) * 10)
    assert (
        apply_mixture_plan(
            docs, plan_mixture(docs, assign_cyclic_weights(docs, [1]), budget_share)
        ).count()
        == n_rows
    )


def test_texts_are_not_shuffled_when_documents_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr("stargauge.llm.rows.BROADCAST_BYTES", 1024)
    docs = made_up.make_documents_df(
        spark, made_up.make_rows(made_up.prose(n, 5 + n % 4) for n in range(400))
    )
    plan = plan_mixture(docs, assign_cyclic_weights(docs, [1]), budget_share=0.5)
    mixed_docs = apply_mixture_plan(docs, plan)
    assert sorted(row.doc_id for row in mixed_docs.collect()) == sorted(
        row.doc_id for row in plan.filter("copies = 1").collect()
    )
    assert (
        "hashpartitioning"
        not in mixed_docs._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_empty_plan(no_docs):
    assert plan_mixture(no_docs, assign_cyclic_weights(no_docs, [1])).collect() == []
