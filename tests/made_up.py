"""Test data builders. All reviews, names, models and malformed lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stargauge.execution import create_local_df
from stargauge.functions.text import ENGLISH_STOP_WORDS
from stargauge.operators.architectures import Architecture
from stargauge.operators.classifier import TextClassifier
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.network import Network
from stargauge.sources.tables import SCHEMAS

# Six days before the daylight saving time transition in the test session's time zone.
BASE_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)

RATING_KEYWORDS = {
    "1": "awful broken junk",
    "2": "flimsy poor weak",
    "3": "average fair plain",
    "4": "good solid handy",
    "5": "superb perfect lovely",
}
CATEGORY_KEYWORDS = {
    "home": "lamp pillow",
    "toys/games": "robot kite",
    "": "thing gadget",
    None: "parcel",
}
FILLER_WORDS = "box arrived monday green small bought brother colour price used".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "not",
    "It is what it is",
    "isn't ",
    "DON'T don’t don't\ndon't. can't go",
    "café Kelvin İstanbul ſharp snake_case 4you",
    "🙂good🙂 a b c \x00zero",
    "quote ' back\\slash `tick`",
    "spam " * 300,
]


def timestamp_at(hours: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours)


def table(spark, name: str, rows: list[dict]):
    return create_local_df(spark, rows, SCHEMAS[name])


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table in the dataset as Parquet. Omitted tables are written with no rows."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_review(review_id: int, body: str | None, stars="5", **overrides) -> dict:
    return {
        "review_id": review_id,
        "stars": stars,
        "review_body": body,
        "language": "en",
        **overrides,
    }


def make_message(
    message_id: int,
    review_id: int,
    body: str | None,
    written=0,
    arrived=None,
    **overrides,
) -> dict:
    timestamps = {
        "written_at": None if written is None else timestamp_at(written),
        "arrived_at": timestamp_at((written or 0) if arrived is None else arrived),
    }
    return {
        "message_id": message_id,
        "product_id": 1,
        **timestamps,
        **make_review(review_id, body, **overrides),
    }


def make_rating(
    rating_id: int, review_id: int, stars: int | None, rated: float, arrived=None
) -> dict:
    timestamps = {
        "rated_at": timestamp_at(rated),
        "arrived_at": timestamp_at(rated if arrived is None else arrived),
    }
    return {
        "rating_id": rating_id,
        "review_id": review_id,
        "stars": stars,
        **timestamps,
    }


def make_trial_log_entry(
    entry_id: int, run_id: int, trial_no: int, status: str, loss=None, logged=0
) -> dict:
    layer_sizes = {"layer_left": entry_id % 7, "layer_right": entry_id % 11}
    keys = {"entry_id": entry_id, "run_id": run_id, "trial_no": trial_no}
    return {
        **keys,
        **layer_sizes,
        "loss": loss,
        "status": status,
        "logged_at": timestamp_at(logged),
    }


def lines(
    texts: list[str], folder="train", first_id=0, file_name="a.json"
) -> list[dict]:
    file_metadata = {"file_name": f"{folder}/{file_name}", "folder": folder}
    return [
        {
            "line_id": first_id + len(texts) - k,
            **file_metadata,
            "line_no": k + 1,
            "line": text,
        }
        for k, text in enumerate(texts)
    ]


def classifier(layers=(32, 4, 3, 5), seed: int = 0) -> TextClassifier:
    rng = np.random.default_rng(seed)
    network = Network(layers, 2 * rng.normal(size=Architecture(layers, 0).n_weights))
    return TextClassifier(
        TextCleaner(), tuple("41523"), rng.uniform(0, 2, layers[0]), network
    )


def make_production_model() -> TextClassifier:
    return classifier((128, 4, 3, 5))


def make_model_row(name: str, model: TextClassifier | None = None, **overrides) -> dict:
    model = model or classifier()
    model_fields = {
        "labels": list(model.labels),
        "idf": list(model.idf),
        "layers": list(model.network.layers),
        "weights": list(model.network.weights),
    }
    return {"model_name": name, **model_fields, "saved_at": BASE_TIME, **overrides}


def make_learnable_tables() -> dict[str, list[dict]]:
    """Build tables whose review text predicts the rating and category.

    Label frequency order differs between the train and test splits, and both
    include rows that are invalid for training.
    """
    rng = random.Random(7)

    def make_reviews(first_id: int, label_counts: dict[str, int]) -> list[dict]:
        rows = []
        for stars, count in label_counts.items():
            for _ in range(count):
                category = rng.choices(list(CATEGORY_KEYWORDS), [12, 4, 3, 1])[0]
                words = [
                    RATING_KEYWORDS[stars],
                    CATEGORY_KEYWORDS[category],
                    *rng.sample(FILLER_WORDS, 3),
                ]
                body = "It isn't " + ", ".join(words)
                rows.append(
                    make_review(
                        first_id + len(rows), body, stars, product_category=category
                    )
                )
        rng.shuffle(rows)
        return [
            *rows,
            make_review(first_id + 900, "superb " * 47),
            make_review(first_id + 901, None, review_title="Superb perfect lovely"),
            make_review(first_id + 902, "Not for me"),
            make_review(first_id + 903, "sehr gut", language="de"),
            make_review(first_id + 904, "good solid handy", None),
            make_review(first_id + 905, "good solid handy", "6"),
        ]

    train = make_reviews(0, {"5": 130, "4": 100, "1": 80, "3": 60, "2": 50})
    train += train[:5]
    test = make_reviews(1000, {"5": 30, "1": 25, "4": 20, "3": 15, "2": 10})
    return {
        "reviews_train": train,
        "reviews_test": [
            {**row, "stars": row["stars"] and int(row["stars"])} for row in test
        ],
        "review_lines": [
            *lines([*map(json.dumps, train), "", '{"cut": '], "train"),
            *lines([*map(json.dumps, test), "[]"], "test", 1000),
            *lines([json.dumps(make_review(2000, "superb " * 90))], "dev", 2000),
        ],
        "review_feed": [
            make_message(1, 5001, "awful broken junk", stars="1"),
            make_message(2, 5002, "good solid handy", stars=None),
            make_message(3, 5003, "good solid handy", stars=None),
            make_message(4, 5004, "superb", written=1),
            make_message(5, 5004, "", written=2),
        ],
        "late_ratings": [
            make_rating(1, 5002, 4, 5),
            make_rating(2, 5002, 0, 9),
            make_rating(3, 9999, 3, 5),
        ],
        "stop_words": [{"word": word, "language": "en"} for word in ENGLISH_STOP_WORDS],
        "saved_models": [make_model_row("production", make_production_model())],
    }


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Build edge-case rows for every rule, with IDs that do not collide with the supplied tables."""
    rng = random.Random(3)
    titles = [None, "", "Works, it doesn't"]
    text_cases = [
        make_review(
            k,
            text,
            "4",
            review_title=titles[k % 3],
            product_id=k % 2 or None,
            product_category="",
        )
        for k, text in enumerate(EDGE_CASE_TEXTS)
    ]
    language_cases = [
        make_review(20 + k, "good", language=tag)
        for k, tag in enumerate([None, "", "EN", "en "])
    ]
    rating_cases = [
        make_review(30 + k, "good", stars, product_id=2)
        for k, stars in enumerate([None, "", "0", "05", "4.0", " 5", "five", "9" * 30])
    ]
    duplicates = [
        make_review(
            40, "Broken junk, do not buy", "1", product_id=1, product_category="Home"
        )
    ] * 200
    malformed_lines = [
        "",
        " \t",
        "null",
        "[]",
        "7",
        '"text"',
        "{}",
        '{"stars": 4} x',
        "{}{}",
        "{},{}",
        "{'a': 1}",
    ]
    mixed_type_lines = [
        '{"stars": 4.0, "review_body": "good", "language": "en", "Stars": "x", "": null}',
        ' {"st\\u0061rs": 3, "review_body": "fair \\"q\\" \\\\", "language": "en", "n": {"stars": [1]}}\t',
        '{"stars": true, "review_id": 9223372036854775807, "helpful": 1e2, "tags": "[]"}',
    ]
    mostly_blank_lines = [
        "" if k % 3 else json.dumps({"review_id": k}) for k in range(3300)
    ]
    hot_key_messages = [
        make_message(
            100 + k,
            9,
            rng.choice([*RATING_KEYWORDS.values(), ""]),
            rng.randrange(400),
            rng.randrange(900),
        )
        for k in range(90)
    ]
    results = [
        {"run_tag": tag, "prediction": prediction, "label": label, "probability": text}
        for tag, prediction, label, text in [
            ("", 0.0, 0.0, "[1,0,0,0,0]"),
            ("", 0.0, 4.0, "[1e0,0E-3,0.0,0,0]"),
            ("Run_A/=%", 1.0, 2.0, "[0.2,0.2,0.2,0.2,0.2]"),
            ("007", 4.0, 4.0, "[0.1,0.1,0.1,0.1,0.6]"),
            ("unscored", math.nan, 1.0, "[0.2,0.2,0.2,0.2,0.2]"),
            ("unscored", 0.5, None, "[1e999,0,0,0,0]"),
            ("unscored", math.inf, 1e30, None),
            *(
                ("unparsed", 1.0, 1.0, text)
                for text in [
                    "[1,0,0,0,0]\n",
                    "[1, 0,0,0,0]",
                    "[.5,.5,0,0,0]",
                    "[1.,0,0,0,0]",
                    "[2,-1,0,0,0]",
                ]
            ),
        ]
    ]
    weights = make_model_row("")["weights"]
    return {
        "reviews_train": text_cases + language_cases + rating_cases + duplicates,
        "reviews_test": [{**row, "stars": 4} for row in text_cases + language_cases]
        + [make_review(50, "bad " * 900, -1)],
        "review_lines": [
            *lines(
                malformed_lines
                + mixed_type_lines
                + [json.dumps(row) for row in text_cases + rating_cases],
                "train",
                0,
                "odd.json",
            ),
            *lines(mixed_type_lines, "", 100),
            *lines(malformed_lines[:4], "007", 200),
            *lines(mostly_blank_lines, "dev", 1000, "sparse.json"),
        ],
        "review_feed": [
            make_message(1, 1, "good solid", written=None, arrived=700),
            make_message(2, 1, "awful junk", written=1, product_id=2),
            make_message(3, 2, "good", written=5),
            make_message(4, 2, "", written=5, arrived=-900),
            make_message(5, 3, "superb", written=9, arrived=600),
            make_message(6, 3, "superb", written=10, arrived=-800, language="de"),
            make_message(7, 4, "lovely", written=140, arrived=164, product_id=None),
            make_message(8, 5, "lovely", written=140, arrived=164.001),
            make_message(9, 6, "ancient", written=-500_000, arrived=0),
            *[make_message(10, 7, "flimsy", written=24)] * 60,
            *hot_key_messages,
        ],
        "late_ratings": [
            make_rating(1, 4, 5, 140),
            *[make_rating(2, 4, 1, 308, arrived=-900)] * 3,
            make_rating(3, 4, 2, 308.001),
            make_rating(4, 4, 3, 139.999),
            make_rating(5, 4, 0, 150),
            make_rating(6, 1, None, 150),
            *(
                make_rating(10 + k, 9, 1 + k % 5, 50 * k, 900 - 90 * k)
                for k in range(10)
            ),
        ],
        "stop_words": [
            {"word": word, "language": "en"}
            for word in ["", "Good", "a b", "x')--", "go.d", "\\"]
        ],
        "saved_models": [
            make_model_row("no hidden layer", classifier((7, 5))),
            make_model_row("Tied", classifier((7, 5))),
            make_model_row("no layers", layers=[]),
            make_model_row("null layer", layers=[32, None, 5]),
            make_model_row("null label", labels=["1", "2", "3", "4", None]),
            make_model_row("label twice", labels=["1", "2", "3", "4", "4"]),
            make_model_row("null weight", weights=[None, *weights[1:]]),
            make_model_row("infinite idf", idf=[-math.inf] * 32),
        ],
        "past_results": results + results[2:3] * 100,
        "search_runs": [
            {
                "run_id": k,
                "feature_width": width,
                "max_evals": max_evals,
                "started_at": BASE_TIME,
            }
            for k, (width, max_evals) in enumerate(
                [
                    (38, 12),
                    (19, 0),
                    (10, -3),
                    (9, 5),
                    (0, 5),
                    (None, 5),
                    (105, 10_003),
                    (2_000_000, 1),
                ]
            )
        ],
        "trial_log": [
            make_trial_log_entry(1, 0, 0, "ok", -0.5, logged=2),
            make_trial_log_entry(2, 0, 0, "running", logged=1),
            make_trial_log_entry(3, 0, 1, "ok", -0.9),
            make_trial_log_entry(4, 0, 1, "fail"),
            *(
                make_trial_log_entry(5 + k, 0, 2 + k, "ok", loss)
                for k, loss in enumerate([None, math.nan, -math.inf])
            ),
            make_trial_log_entry(8, 0, 5, "OK", -0.8),
            make_trial_log_entry(9, 0, 6, "running"),
            *[make_trial_log_entry(10, 0, 7, "ok", -0.5)] * 3,
            *(
                make_trial_log_entry(
                    20 + k, 77, 30_000 * (k - 3), "ok", -rng.randrange(k + 1) / 99
                )
                for k in range(90)
            ),
        ],
        "documents": [
            {"doc_id": -1 - k, "text": text, "lang": "en"}
            for k, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
    }
