import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from stargauge.llm.secret_ledger import DEFAULT_RULES
from stargauge.sources.storage import materialize
from tests.llm import made_up
from tests.llm.test_near_duplicates import brute_force_duplicate_groups

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def stages(spark, data_root, corpus) -> list[list[dict]]:
    """Return each stage's output for the sample and edge-case rows, with extra columns added."""
    docs, results = made_up.make_documents_df(spark, corpus), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(data_root / "sf0.01")))
        results.append([row.asDict() for row in docs.collect()])
    return results


def has_secret(row: dict) -> bool:
    return any(rule.spans(row["text"] or "") for rule in DEFAULT_RULES)


def test_all_stages_except_last_preserve_columns(stages, no_docs):
    assert [list(rows[0]) for rows in stages[:-1]] == [no_docs.columns] * 4


def test_quality_filter_drops_junk_and_retains_good_documents(stages, data_root):
    retained_ids = {row["doc_id"] for row in stages[0]}
    labels = made_up.read_table_rows(data_root / "sf0.001", "labels")
    assert sum(
        (row["doc_id"] in retained_ids) == row["quality"] for row in labels
    ) >= 0.95 * len(labels)


def test_deduplication_retains_one_document_per_group(stages):
    expected = Counter(
        doc_id
        for doc_id, *_, is_retained in brute_force_duplicate_groups(stages[0], 5)
        if is_retained
    )
    assert Counter(row["doc_id"] for row in stages[1]) == expected and len(
        stages[1]
    ) < len(stages[0])


def test_secrets_are_masked_and_other_documents_unchanged(stages):
    before, after = stages[1:3]
    assert (
        any(map(has_secret, before))
        and not any(map(has_secret, after))
        and len(before) == len(after)
    )
    assert all(row in after for row in before if not has_secret(row))


def test_mixture_resamples_documents_and_all_output_rows_are_encoded(stages):
    redacted, mixed, encoded = stages[2:]
    copy_counts = Counter((row["doc_id"], row["text"]) for row in mixed)
    assert {copy_counts[row["doc_id"], row["text"]] for row in redacted} == {0, 1, 2, 3}
    digests = [
        (row["doc_id"], hashlib.sha256((row["text"] or "").encode()).hexdigest())
        for row in mixed
    ]
    assert Counter(
        (row["doc_id"], row["decoded_sha256"]) for row in encoded
    ) == Counter(digests)


def test_deduplication_retains_blank_texts_and_drops_duplicate_rows(spark):
    deduplicated = corpus_pipeline.deduplicate(
        spark, made_up.make_documents_df(spark, made_up.make_edge_case_rows()), ""
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [None, *range(9000, 9011)]
    )
    assert "ONE " not in {row.text for row in deduplicated}


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_folders(
    spark, tmp_path, new_work_folders
):
    made_up.labels(spark, "quality", {}).write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        corpus_pipeline.run(
            spark, made_up.write_documents(spark, tmp_path, [])
        ).collect()
        == []
    )
    assert len(new_work_folders()) == 1
