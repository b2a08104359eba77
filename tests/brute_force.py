"""Unoptimised reference implementations used to verify the library's results."""

import json
import re
from itertools import pairwise

import numpy as np

from stargauge.functions.text import ENGLISH_STOP_WORDS


def tokens(text: str | None, stop_words=ENGLISH_STOP_WORDS) -> list[str]:
    words = (
        word.lower()
        for word in re.findall("[A-Za-z]+", (text or "").replace("n't ", " not "))
    )
    return [word for word in words if word not in stop_words]


def kept(rows: list[dict]) -> list[dict]:
    tokenized = (
        {**row, "words": tokens(row["review_body"])}
        for row in rows
        if row["language"] == "en"
    )
    return [row for row in tokenized if row["words"]]


def examples(rows: list[dict]) -> list[dict]:
    labelled_rows = ({**row, "stars": str(row["stars"])} for row in kept(rows))
    return [row for row in labelled_rows if row["stars"] in set("12345")]


def line_kind(line: str) -> str:
    def reject_constant(constant: str):
        raise ValueError(constant)

    if not line.strip(" \t\r\n"):
        return "blank"
    try:
        return (
            "record"
            if isinstance(json.loads(line, parse_constant=reject_constant), dict)
            else "malformed"
        )
    except ValueError:
        return "malformed"


def bucket(term: str, n_buckets: int) -> int:
    """Return the term's signed MurmurHash3 (x86, 32 bits, seed 42) modulo ``n_buckets``."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return (state - 2**32 * (state >> 31)) % n_buckets


def probabilities(model, words: list[str]) -> np.ndarray:
    activations = np.zeros(model.width)
    for word in words:
        activations[bucket(word, model.width)] += 1
    activations *= model.idf
    weights = model.network.weights
    for n_inputs, n_outputs in pairwise(model.network.layers):
        matrix, bias, weights = np.split(
            weights, [n_inputs * n_outputs, (n_inputs + 1) * n_outputs]
        )
        logits = activations @ matrix.reshape(n_inputs, n_outputs) + bias
        activations = (1 + np.tanh(logits / 2)) / 2
    return np.exp(logits - np.logaddexp.reduce(logits))


def predicted(model, words: list[str]) -> str:
    return model.labels[probabilities(model, words).argmax()]


def accuracy(model, rows: list[dict]) -> float:
    return np.mean([predicted(model, row["words"]) == row["stars"] for row in rows])


def loss(model, rows: list[dict]) -> float:
    true_class_probs = [
        probabilities(model, row["words"])[model.labels.index(row["stars"])]
        for row in rows
    ]
    return -np.log(true_class_probs).mean()


def gradient(model, rows: list[dict], step: float = 1e-6) -> np.ndarray:
    weights = model.network.weights
    return np.array(
        [
            loss(model.with_weights(weights + delta), rows)
            - loss(model.with_weights(weights - delta), rows)
            for delta in step * np.eye(len(weights))
        ]
    ) / (2 * step)
