import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from stargauge.llm import queries
from stargauge.llm.class_ngrams import ClassBigramModel
from stargauge.llm.exchange import aggregate_class_bigrams, cluster
from tests.comparison import assert_same_rows
from tests.llm import made_up

END = " end "
N_CLASSES = 32

# A synthetic language with three word classes that share a suffix, so only context distinguishes them.
GRAMMAR = [
    [f"{word_class}{n}ish" for n in range(400)]
    for word_class in ("noun", "verb", "place")
]


def tokens(text: str | None) -> list[str]:
    return [*made_up.lower_words(text), END]


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(vocab) for _ in range(count) for vocab in GRAMMAR)


def class_bigram_log_likelihood(
    bigram_counts: np.ndarray, classes: np.ndarray
) -> float:
    class_bigrams = aggregate_class_bigrams(bigram_counts, classes, 4)
    counts = class_bigrams[class_bigrams > 0]
    totals = class_bigrams.sum(axis=1)
    return counts @ np.log(counts) - 2 * totals[totals > 0] @ np.log(totals[totals > 0])


def test_counts_and_unigram_scores_match_reference(spark, corpus, corpus_dir):
    def is_held_out(row):
        return (
            row["doc_id"] is not None
            and zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0
        )

    counts = Counter(
        token for row in corpus if not is_held_out(row) for token in tokens(row["text"])
    )
    n_train, expected = counts.total(), []
    for row in corpus:
        freqs = [counts[token] for token in tokens(row["text"])]
        base_score = math.fsum(
            math.log10((freq + 0.1) / (n_train + 0.1 * (len(counts) + 1)))
            for freq in freqs
        )
        expected.append(
            (
                row["doc_id"],
                is_held_out(row),
                len(freqs),
                sum(map(bool, freqs)),
                n_train,
                base_score,
            )
        )
    actual = queries.language_model_scores(spark, corpus_dir).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_classes_match_grammar_and_scores_match_reference(spark):
    texts = [generate_sentences(seed, 50) for seed in range(100)] + ["rare words", None]
    docs = made_up.make_documents_df(spark, made_up.make_rows(texts))
    model = ClassBigramModel.fit(docs, n_classes=N_CLASSES, min_count=2)
    vocabs_per_class = Counter(
        class_id for vocab in GRAMMAR for class_id in set(model.class_of(vocab))
    )
    assert set(vocabs_per_class.values()) == {1}

    test_texts = [
        generate_sentences(999, 20),
        " ".join(reversed(generate_sentences(999, 20).split())),
        "rare unseen",
        None,
    ]
    counts = Counter(token for text in texts for token in tokens(text))
    words = [*(counts.keys() - {END}), "unseen"]
    class_of = dict(zip(words, model.class_of(words))) | {END: 0}
    class_totals = Counter(map(class_of.get, counts.elements()))
    vocab_sizes = Counter(map(class_of.get, words[:-1]))

    def get_transitions(text):
        return [
            (class_of[a], class_of[b], b)
            for a, b in zip([END, *tokens(text)], tokens(text))
        ]

    bigram_counts = Counter(
        (a, b) for text in texts for a, b, _ in get_transitions(text)
    )

    def compute_probability(prev_class, word_class, word):
        emission = (counts[word] + 0.1) / (
            class_totals[word_class] + 0.1 * (vocab_sizes[word_class] + 1)
        )
        return (
            (bigram_counts[prev_class, word_class] + 0.1)
            / (class_totals[prev_class] + 0.1 * N_CLASSES)
            * emission
        )

    actual = sorted(
        model.score(
            made_up.make_documents_df(spark, made_up.make_rows(test_texts))
        ).collect()
    )
    expected = [
        sum(math.log10(compute_probability(*step)) for step in get_transitions(text))
        for text in test_texts
    ]
    assert [row.score for row in actual] == pytest.approx(expected)
    assert actual[0].perplexity < len(counts) / 2 and actual[1].perplexity > 10 * len(
        counts
    )


def test_small_lexicon_does_not_change_counts(spark):
    docs = made_up.make_documents_df(
        spark, made_up.make_rows(["a a a a b b b c c d", "a b e"])
    )
    model = ClassBigramModel.fit(docs, min_count=1, lexicon_words=2, sweeps=0)
    assert len(model.lexicon.hashes) == 2
    _, row = sorted(model.score(docs).collect())
    assert row.n_known == 4
    assert row.unigram_score == pytest.approx(
        math.log10(5.1 * 4.1 * 1.1 * 2.1 / 15.7**4)
    )


def test_exchange_clustering_converges_to_local_optimum():
    sequence = np.random.default_rng(3).zipf(1.5, 3000) % 15
    bigram_counts = np.zeros((15, 15))
    np.add.at(bigram_counts, (np.roll(sequence, 1), sequence), 1)
    classes = cluster(bigram_counts, 4, max_sweeps=100)
    candidates = (
        np.where(np.arange(15) == word_id, class_id, classes)
        for word_id in range(1, 15)
        for class_id in (1, 2, 3)
    )
    assert (
        max(
            class_bigram_log_likelihood(bigram_counts, candidate)
            for candidate in candidates
        )
        <= class_bigram_log_likelihood(bigram_counts, classes) + 1e-5
    )


def test_model_fit_on_empty_input_treats_all_tokens_as_unknown(spark, no_docs):
    model = ClassBigramModel.fit(no_docs)
    row = model.score(
        made_up.make_documents_df(spark, made_up.make_rows(["some words"]))
    ).first()
    assert (model.n_tokens, row.n_tokens, row.n_known) == (0, 3, 0)
    assert row.perplexity == pytest.approx(N_CLASSES)
    assert model.score(no_docs).collect() == []
