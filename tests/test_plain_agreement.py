"""Compare queries with pure-Python reference implementations on sample data plus ties, duplicates and nulls."""

import json
import math
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from stargauge.cli import get_builtin_queries
from stargauge.functions.text import ENGLISH_STOP_WORDS
from stargauge.operators.classifier import TextClassifier
from stargauge.operators.network import Network
from stargauge.sources.tables import SCHEMAS
from tests import brute_force
from tests.brute_force import bucket, predicted
from tests.comparison import assert_same_rows

CLASSES = range(5)
NUMBER_PATTERN = r"[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
REFERENCE_IMPLEMENTATIONS = {}


def plain(function):
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(key(row) if callable(key) else row[key] for key in keys)].append(
            row
        )
    return [(*key, group) for key, group in groups.items()]


def safe_divide(numerator, denominator, default=None):
    return numerator / denominator if denominator else default


def mean(values):
    values = list(values)
    return fmean(values) if values else None


def sort_keys_by_count(counts: Counter) -> list:
    return sorted(counts, key=lambda key: (-counts[key], key))


def idf(examples, width):
    doc_freq = Counter(
        idx
        for row in examples
        for idx in {bucket(word, width) for word in row["words"]}
    )
    return [
        math.log((len(examples) + 1) / (doc_freq[n] + 1)) if doc_freq[n] >= 5 else 0.0
        for n in range(width)
    ]


class Tables(dict):
    def __init__(self, folder: str):
        super().__init__(
            {
                name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
                for name in SCHEMAS
            }
        )
        self.train, self.test = (
            brute_force.examples(self[f"reviews_{name}"]) for name in ("train", "test")
        )
        self.terms = Counter(word for row in self.train for word in row["words"])
        self.width = max(len(row["words"]) for row in self.train)

    def model(self, name="production") -> TextClassifier:
        [row] = [row for row in self["saved_models"] if row["model_name"] == name]
        network = Network(row["layers"], np.array(row["weights"]))
        return TextClassifier(None, row["labels"], np.array(row["idf"]), network)

    def scored_runs(self):
        """Yield each run's tag, rows and ``(label, prediction, probability_text)`` where both classes are valid."""
        for tag, rows in group_rows(self["past_results"], "run_tag"):
            triples = [
                (row["label"], row["prediction"], row["probability"] or "")
                for row in rows
            ]
            yield tag, rows, [
                (int(label), int(pred), text)
                for label, pred, text in triples
                if {label, pred} <= set(CLASSES)
            ]

    def usable_runs(self):
        for tag, _, scored in self.scored_runs():
            well_formed = [
                row
                for row in scored
                if re.fullmatch(
                    rf"\[{NUMBER_PATTERN}(,{NUMBER_PATTERN}){{4}}\]", row[2]
                )
            ]
            parsed = [
                (label, pred, list(map(float, text[1:-1].split(","))))
                for label, pred, text in well_formed
            ]
            if valid_rows := [row for row in parsed if abs(sum(row[2]) - 1) <= 1e-6]:
                yield tag, valid_rows

    def weeks(self):
        def get_week_start(row):
            return row["written_at"].date() - timedelta(row["written_at"].weekday())

        messages_by_id = {
            row["message_id"]: row
            for row in brute_force.kept(self["review_feed"])
            if row["written_at"]
        }
        return group_rows(messages_by_id.values(), get_week_start)

    def trials(self) -> dict:
        entries = sorted(
            self["trial_log"], key=lambda row: (row["logged_at"], row["entry_id"])
        )
        return {(row["run_id"], row["trial_no"]): row for row in entries}


def is_successful_trial(trial) -> bool:
    return (
        trial["status"] == "ok"
        and trial["loss"] is not None
        and math.isfinite(trial["loss"])
    )


@plain
def accuracy(tables):
    for tag, rows, scored in tables.scored_runs():
        n_correct, label_counts = sum(
            label == pred for label, pred, _ in scored
        ), Counter(label for label, _, _ in scored)
        accuracies = (
            safe_divide(count, len(scored))
            for count in (n_correct, max(label_counts.values(), default=0))
        )
        yield tag, len(rows), len(scored), n_correct, *accuracies


@plain
def confusion_matrix(tables):
    for tag, _, scored in tables.scored_runs():
        counts = Counter(row[:2] for row in scored)
        for label, pred in product(CLASSES, CLASSES) if scored else ():
            yield tag, label, pred, counts[label, pred], safe_divide(
                counts[label, pred], sum(counts[label, n] for n in CLASSES)
            )


@plain
def class_metrics(tables):
    for tag, _, scored in tables.scored_runs():
        support, pred_counts = Counter(row[0] for row in scored), Counter(
            row[1] for row in scored
        )
        true_positives = Counter(label for label, pred, _ in scored if label == pred)
        f1 = [
            safe_divide(2 * true_positives[n], support[n] + pred_counts[n], 0.0)
            for n in CLASSES
        ]
        for n in CLASSES if scored else ():
            metrics = (
                safe_divide(true_positives[n], pred_counts[n], 0.0),
                safe_divide(true_positives[n], support[n], 0.0),
                f1[n],
            )
            yield tag, n, support[n], pred_counts[n], *metrics, mean(f1), mean(
                f1[row[0]] for row in scored
            )


@plain
def probability_scores(tables):
    for tag, rows in tables.usable_runs():
        log_loss = mean(-math.log(max(p[label], 1e-15)) for label, _, p in rows)
        brier = mean(
            sum((p[n] - (n == label)) ** 2 for n in CLASSES) for label, _, p in rows
        )
        top2_accuracy = mean(
            label in sorted(CLASSES, key=lambda n: -p[n])[:2] for label, _, p in rows
        )
        yield tag, len(rows), log_loss, brier, top2_accuracy


@plain
def calibration_bins(tables):
    for tag, rows in tables.usable_runs():
        bins = group_rows(
            [(p[pred], label == pred) for label, pred, p in rows],
            lambda row: min(int(10 * row[0]), 9),
        )
        bin_stats = [
            (bin_id, len(group), *map(mean, zip(*group))) for bin_id, group in bins
        ]
        calibration_error = sum(
            count * abs(confidence - bin_accuracy)
            for _, count, confidence, bin_accuracy in bin_stats
        ) / len(rows)
        yield from ((tag, *row, calibration_error) for row in bin_stats)


@plain
def class_auc(tables):
    for (tag, rows), n in product(tables.usable_runs(), CLASSES):
        pos_scores, neg_scores = [p[n] for label, _, p in rows if label == n], [
            p[n] for label, _, p in rows if label != n
        ]
        yield tag, n, len(pos_scores), len(neg_scores), mean(
            (a > b) + (a == b) / 2 for a, b in product(pos_scores, neg_scores)
        )


@plain
def confidence_threshold(tables):
    for (tag, rows), target in product(tables.usable_runs(), (60, 70, 80, 90)):
        for threshold in sorted(p[pred] for _, pred, p in rows):
            is_correct = [
                label == pred for label, pred, p in rows if p[pred] >= threshold
            ]
            if 100 * sum(is_correct) >= target * len(is_correct):
                yield tag, target, threshold, len(is_correct), len(is_correct) / len(
                    rows
                ), mean(is_correct)
                break
        else:
            yield tag, target, None, 0, 0.0, None


@plain
def rating_terms(tables):
    doc_freq = Counter(word for row in tables.train for word in set(row["words"]))
    n = len(tables.train)
    for stars, rows in group_rows(tables.train, "stars"):
        candidates = []
        for term, a in Counter(
            word for row in rows for word in set(row["words"])
        ).items():
            b = doc_freq[term] - a
            c = len(rows) - a
            d = n - doc_freq[term] - len(rows) + a
            if a + b >= 5 and a * d > b * c:
                chi_square = (
                    n * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
                )
                candidates.append((-round(chi_square, 4), term, a, a + b, chi_square))
        yield from (
            (stars, rank, *row[1:])
            for rank, row in enumerate(sorted(candidates)[:20], 1)
        )


@plain
def stop_word_signal(tables):
    rows = [
        (int(row["stars"]), Counter(brute_force.tokens(row["review_body"], ())))
        for row in tables["reviews_train"]
        if row["language"] == "en"
        and row["stars"] in set("12345")
        and row["review_body"] is not None
    ]
    for word in ENGLISH_STOP_WORDS:
        if stars_with_word := [stars for stars, counts in rows if word in counts]:
            stars_without_word = [stars for stars, counts in rows if word not in counts]
            yield word, sum(counts[word] for _, counts in rows), len(
                stars_with_word
            ), mean(stars_with_word), mean(stars_without_word)


@plain
def hash_collision_sweep(tables):
    for width in {256, 1024, 4096, 65536, 262144, tables.width}:
        buckets = [
            terms
            for _, terms in group_rows(tables.terms, lambda term: bucket(term, width))
        ]
        doc_freq = Counter(
            idx
            for row in tables.train
            for idx in {bucket(word, width) for word in row["words"]}
        )
        collisions = [terms for terms in buckets if len(terms) > 1]
        collision_rate = (
            sum(tables.terms[term] for terms in collisions for term in terms)
            / tables.terms.total()
        )
        counts = (
            len(tables.terms),
            len(buckets),
            len(collisions),
            sum(n < 5 for n in doc_freq.values()),
        )
        yield width, width == tables.width, *counts, max(
            map(len, buckets)
        ), collision_rate


@plain
def bucket_top_terms(tables):
    for bucket_id, terms in group_rows(
        sort_keys_by_count(tables.terms), lambda term: bucket(term, tables.width)
    ):
        total = sum(map(tables.terms.get, terms))
        for rank, term in enumerate(terms[:3], 1):
            yield bucket_id, rank, term, tables.terms[term], tables.terms[
                term
            ] / total, len(terms)


@plain
def unseen_term_rate(tables):
    for week_start, messages in tables.weeks():
        words = [word for row in messages for word in row["words"]]
        unseen = [word for word in words if word not in tables.terms]
        yield week_start, len(messages), len(words), len(unseen), len(set(unseen)), len(
            unseen
        ) / len(words)


@plain
def approx_frequent_terms(tables):
    total = tables.terms.total()
    return [
        (term, count, total)
        for term, count in tables.terms.items()
        if count >= 0.0015 * total
    ]


@plain
def idf_refit_drift(tables):
    idf_vectors = (
        idf(rows, tables.width)
        for rows in (tables.train, tables.test, tables.train + tables.test)
    )
    for bucket_id, (train, test, pooled) in enumerate(zip(*idf_vectors)):
        yield bucket_id, train, test, pooled, safe_divide(
            test, train
        ), train > 0 and test == 0


@plain
def label_order_mismatch(tables):
    train, test = (
        Counter(row["stars"] for row in rows) for rows in (tables.train, tables.test)
    )
    for stars in train + test:
        ranks = [
            sort_keys_by_count(counts).index(stars) if counts[stars] else None
            for counts in (train, test, train + test)
        ]
        yield stars, train[stars], test[stars], *ranks, ranks[0] == ranks[1]


@plain
def split_row_counts(tables):
    for split in ("train", "test"):
        for language, rows in group_rows(tables[f"reviews_{split}"], "language"):
            bodies = [
                row["review_body"] for row in rows if row["review_body"] is not None
            ]
            dropped_counts = len(rows) - len(bodies), sum(
                not brute_force.tokens(body) for body in bodies
            )
            retained_counts = len(brute_force.kept(rows)), len(
                brute_force.examples(rows)
            )
            yield split, language, len(rows), *dropped_counts, *retained_counts


@plain
def union_splits(tables):
    for split in ("train", "test"):
        for row in tables[f"reviews_{split}"]:
            row = row | {"stars": None if row["stars"] is None else str(row["stars"])}
            yield split, *map(row.get, tables["reviews_train"][0])


@plain
def jsonl_load_check(tables):
    for file_name, rows in group_rows(tables["review_lines"], "file_name"):
        rows_by_kind = defaultdict(
            list, group_rows(rows, lambda row: brute_force.line_kind(row["line"]))
        )
        records = [json.loads(row["line"]) for row in rows_by_kind["record"]]
        first_bad_line = min(
            (
                row["line_no"]
                for row in rows_by_kind["blank"] + rows_by_kind["malformed"]
            ),
            default=None,
        )
        n_incomplete = sum(
            None in map(row.get, ("review_body", "language", "stars"))
            for row in records
        )
        n_invalid_stars = sum(
            row.get("stars") is not None and str(row["stars"]) not in set("12345")
            for row in records
        )
        counts = (
            len(rows),
            len(records),
            len(rows_by_kind["blank"]),
            len(rows_by_kind["malformed"]),
        )
        yield file_name, *counts, first_bad_line, first_bad_line is None, n_incomplete, n_invalid_stars


@plain
def compare_saved_models(tables):
    models = tables.model(), tables.model("candidate")
    for category, rows in group_rows(tables.test, "product_category"):
        predictions = [
            (row["stars"], *(predicted(model, row["words"]) for model in models))
            for row in rows
        ]
        contingency = Counter((a == stars, b == stars) for stars, a, b in predictions)
        both, production_only, candidate_only, neither = (
            contingency[case] for case in product((True, False), repeat=2)
        )
        mcnemar = safe_divide(
            (production_only - candidate_only) ** 2, production_only + candidate_only
        )
        yield category, both, production_only, candidate_only, neither, sum(
            a != b for _, a, b in predictions
        ), mcnemar


@plain
def confident_errors(tables):
    model = tables.model()
    for category, rows in group_rows(tables.test, "product_category"):
        errors = []
        for row in rows:
            pred = predicted(model, row["words"])
            confidence = brute_force.probabilities(model, row["words"]).max()
            if abs(int(pred) - int(row["stars"])) >= 2:
                errors.append(
                    (
                        row["review_id"],
                        row["stars"],
                        pred,
                        confidence,
                        row["review_body"],
                    )
                )
        errors.sort(key=lambda error: (-round(error[3], 6), error[0]))
        yield from (
            (category, rank, *error) for rank, error in enumerate(errors[:10], 1)
        )


@plain
def product_rating_rollup(tables):
    model = tables.model()
    cleaned = brute_force.kept(tables["reviews_train"])
    reviews_by_id = {
        row["review_id"]: row for row in cleaned if row["product_id"] is not None
    }
    for product_id, rows in group_rows(reviews_by_id.values(), "product_id"):
        mean_pred = mean(int(predicted(model, row["words"])) for row in rows)
        mean_probs = np.mean(
            [brute_force.probabilities(model, row["words"]) for row in rows], axis=0
        )
        ratings = [int(row["stars"]) for row in brute_force.examples(rows)]
        yield product_id, len(rows), mean_pred, mean_probs @ np.array(
            model.labels, int
        ), len(ratings), mean(ratings)


@plain
def prediction_drift(tables):
    model = tables.model()

    def predict_stars(rows):
        return [int(predicted(model, row["words"])) for row in rows]

    def estimate_distribution(rows):
        return (np.bincount(predict_stars(rows), minlength=6)[1:] + 1) / (len(rows) + 5)

    baseline = estimate_distribution(brute_force.kept(tables["reviews_test"]))
    for week_start, rows in tables.weeks():
        yield week_start, len(rows), mean(predict_stars(rows)), (
            estimate_distribution(rows) - baseline
        ) @ np.log(estimate_distribution(rows) / baseline)


@plain
def refit_accuracy_gap(tables):
    model, rows = tables.model(), tables.test
    test_idf = np.array(idf(rows, model.width))
    test_labels = sort_keys_by_count(Counter(row["stars"] for row in rows))
    for refit_idf, refit_labels in product((False, True), repeat=2):
        refitted = replace(model, idf=test_idf) if refit_idf else model
        refit_accuracy = brute_force.accuracy(
            replace(refitted, labels=test_labels) if refit_labels else refitted, rows
        )
        yield refit_idf, refit_labels, len(
            rows
        ), refit_accuracy, refit_accuracy - brute_force.accuracy(model, rows)


@plain
def search_progress(tables):
    trials = [
        trial
        for _, trial in sorted(tables.trials().items())
        if is_successful_trial(trial)
    ]
    for run_id, rows in group_rows(trials, "run_id"):
        for idx, row in enumerate(rows):
            best_idx = min(range(idx + 1), key=lambda i: rows[i]["loss"])
            running_stats = (
                rows[best_idx]["loss"],
                rows[best_idx]["trial_no"],
                best_idx == idx,
                idx - best_idx,
            )
            yield run_id, row["trial_no"], row["loss"], *running_stats


@plain
def pending_trials(tables):
    trials = tables.trials()
    for run in tables["search_runs"]:
        for trial_no in range(
            run["max_evals"] if (run["feature_width"] or 0) >= 10 else 0
        ):
            trial = trials.get((run["run_id"], trial_no))
            if trial is None:
                yield run["run_id"], trial_no, "not_started", None, None
            elif not is_successful_trial(trial):
                reason = "interrupted" if trial["status"] == "running" else "failed"
                yield run["run_id"], trial_no, reason, trial["layer_left"], trial[
                    "layer_right"
                ]


@pytest.fixture(scope="module")
def tables(odd_dir):
    return Tables(odd_dir)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(spark, odd_dir, tables, name):
    assert_same_rows(
        get_builtin_queries()[name](spark, odd_dir).collect(),
        REFERENCE_IMPLEMENTATIONS[name](tables),
    )
