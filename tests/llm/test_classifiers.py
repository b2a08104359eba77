"""Tests for the quality and toxicity classifiers. The junk and abusive texts are synthetic test data."""

import random
import zlib

import numpy as np
import pytest

from stargauge.llm import queries
from stargauge.llm.compression_quality import CompressionClassifier
from stargauge.llm.label_model import LabelModel
from stargauge.llm.learning import sample_labelled_texts
from stargauge.llm.toxicity import ToxicityClassifier
from stargauge.llm.voters import ENGLISH_VOTERS, vote_patterns
from tests.llm import made_up


def score_texts(spark, classifier, texts) -> list[float]:
    docs = made_up.make_documents_df(spark, made_up.make_rows(texts))
    return [
        score
        for _, score in sorted(
            docs.select("doc_id", classifier.score("text")).collect()
        )
    ]


def make_junk_text(seed: int, n_words: int = 120) -> str:
    return made_up.prose(seed, n_words).upper().replace(" ", "### ")


@pytest.mark.parametrize(
    ("query", "column", "n_folds", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.7),
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
    ],
)
def test_predicts_held_out_labels_for_both_classes(
    spark, data_root, query, column, n_folds, fold, threshold
):
    rows = {row.doc_id: row for row in query(spark, str(data_root / "sf0.1")).collect()}
    assert rows.keys() == {
        row["doc_id"] for row in made_up.read_table_rows(data_root / "sf0.1")
    }
    for row in rows.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    labels = made_up.read_table_rows(data_root / "sf0.1", "labels")
    holdout = [
        (rows[label["doc_id"]], label[column])
        for label in labels
        if rows[label["doc_id"]].held_out
    ]
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row, label in holdout
                    if label == target_class
                ]
            )
            > 0.88
        )
    assert np.mean([(row.score - label) ** 2 for row, label in holdout]) < 0.02


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    near_duplicates = [f"{made_up.prose(0, 300)} {n}" for n in range(100)]
    docs = made_up.make_documents_df(
        spark, made_up.make_rows([*map(made_up.prose, range(1, 101)), *near_duplicates])
    )
    labels = made_up.labels(
        spark, "good", dict.fromkeys(range(500), 1) | {0: None, 1: 7, None: 0}
    )

    def collect_sample(df, size):
        return sorted(
            sample_labelled_texts(df, labels, size, "doc_id", "text", "good").collect()
        )

    assert len(collect_sample(docs, 1000)) == 98 + 1
    small_sample = collect_sample(docs, 40)
    assert 10 < len(small_sample) <= 40 and small_sample == collect_sample(
        docs.repartition(5), 40
    )


def test_quality_score_uses_full_text_and_handles_edge_cases(spark):
    texts = [made_up.prose(n) if n % 3 else make_junk_text(n) for n in range(240)]
    docs = made_up.make_documents_df(
        spark, made_up.make_rows(texts) + made_up.make_edge_case_rows()
    )
    labels = made_up.labels(
        spark,
        "quality",
        {n: int(n % 3 > 0) for n in range(240)} | {9000: 0, 9001: None},
    )
    classifier = CompressionClassifier.fit(docs, labels)
    junk_suffix_text = f"{made_up.prose(500, 1000)} {make_junk_text(501, 5000)}"
    test_texts = [
        made_up.prose(502),
        make_junk_text(503),
        junk_suffix_text,
        *made_up.EDGE_CASE_TEXTS,
    ]
    good_score, junk_score, junk_suffix_score, *edge_case_scores = score_texts(
        spark, classifier, test_texts
    )
    assert (
        min(good_score, edge_case_scores[-1]) > 0.9
        and max(junk_score, junk_suffix_score) < 0.1
    )
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score <= 1 for score in edge_case_scores
    )


def test_footer_shared_by_both_classes_does_not_misclassify_short_text(spark):
    footer = "Subscribe by 14 July & get our weekly quiz, maps or crossword: www.example.org/join?ref=2731"
    texts = [made_up.prose(n) if n % 3 else make_junk_text(n) for n in range(600)]
    texts = [
        f"{text}\n{footer}" if n % 3 == 0 or n % 40 == 1 else text
        for n, text in enumerate(texts)
    ]
    labels = made_up.labels(spark, "quality", {n: int(n % 3 > 0) for n in range(600)})
    docs = made_up.make_documents_df(spark, made_up.make_rows(texts))
    classifier = CompressionClassifier.fit(docs, labels, dictionary_bytes=4 << 10)
    test_texts = [
        f"{made_up.prose(700, 25)}\n{footer}",
        f"{make_junk_text(701, 25)}\n{footer}",
    ]
    good_score, junk_score = score_texts(spark, classifier, test_texts)
    assert good_score > 0.9 and junk_score < 0.1


def test_quality_classifier_fit_on_single_class_predicts_that_class(spark):
    docs = made_up.make_documents_df(
        spark, made_up.make_rows(map(made_up.prose, range(5)))
    )
    classifier = CompressionClassifier.fit(
        docs, made_up.labels(spark, "quality", dict.fromkeys(range(5), 1))
    )
    assert min(score_texts(spark, classifier, [made_up.prose(9), None])) > 0.7


@pytest.mark.parametrize(
    ("kind", "column"),
    [(CompressionClassifier, "quality"), (ToxicityClassifier, "toxic")],
)
def test_classifier_fit_on_empty_input_returns_neutral_scores(
    spark, no_docs, kind, column
):
    classifier = kind.fit(no_docs, made_up.labels(spark, column, {}))
    assert score_texts(spark, classifier, [None, "text"]) == [0.5, 0.5]
    assert no_docs.select(classifier.score("text")).collect() == []


def test_toxicity_classifier_trains_without_labels_and_learns_terms_unknown_to_voters(
    spark,
):
    rng = random.Random(0)
    cues = [
        "idiot",
        "moron",
        "stupid",
        "pathetic",
        "trash",
        "scum",
        "crap",
        "shut up",
        "zorbag",
    ]
    texts = [
        " ".join([made_up.prose(n, 40), *rng.sample(cues, 0 if n % 5 else 4)])
        for n in range(500)
    ]
    classifier = ToxicityClassifier.fit(
        made_up.make_documents_df(
            spark, made_up.make_rows(texts) + made_up.make_edge_case_rows()
        )
    )
    toxic_suffix_text = made_up.prose(901, 3000) + " Stupid moron, pathetic trash!" * 15
    test_texts = [
        "What a STUPID,pathetic moron",
        toxic_suffix_text,
        "zorbag",
        *made_up.EDGE_CASE_TEXTS,
    ]
    short_score, long_score, learned_term_score, *edge_case_scores = score_texts(
        spark, classifier, test_texts
    )
    assert (
        min(short_score, long_score) > 0.9
        and max(edge_case_scores) < 0.1
        and learned_term_score > edge_case_scores[0] == edge_case_scores[1]
    )


def test_each_voter_matches_only_its_own_cue():
    cues = [
        "morons",
        "ugly",
        "vermin",
        "crap",
        "Thanks",
        "you're a joke",
        "hope you die",
        "get lost",
        "sh*t",
    ]
    texts = made_up.texts_array(
        [*cues, "GET OUT NOW!!", "a classic scumble assessment", ""]
    )
    assert vote_patterns(ENGLISH_VOTERS, texts).tolist() == [
        1 << bit for bit in range(10)
    ] + [0, 0]


def test_label_model_recovers_accuracies_and_detects_correlated_voters():
    rng, n_rows = np.random.default_rng(0), 100_000
    true_labels = rng.random(n_rows) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.01, 0.3, 0.03, 0.05, 0.1], [0.8, 0.7, 0.6, 0.3, 0.7, 0.8, 0.5]]
    )
    votes = rng.random((n_rows, 7)) < vote_rates[true_labels.astype(int)]
    votes = np.column_stack([votes, votes[:, 6] ^ (rng.random(n_rows) < 0.02)]).astype(
        int
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), np.ones(8, int)
    )
    assert model.positive_share == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.02
    )
    assert model.correlations[6, 7] > 0.8 and abs(model.correlations[0, 1]) < 0.05
    correlated_pair_pattern = np.array([[0] * 6 + [1, 1]])
    empirical_posterior = true_labels[
        (votes == correlated_pair_pattern).all(axis=1)
    ].mean()
    assert model.posterior(correlated_pair_pattern)[0] == pytest.approx(
        empirical_posterior, abs=0.01
    )
