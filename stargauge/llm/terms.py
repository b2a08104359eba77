"""Term extraction for lexicons and the toxicity classifier. Terms are words or stems written as ``stem*``."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    Words,
    flatten_string_array,
    offsets_to_parent_indices,
    to_string_array,
    iter_text_slices,
)
from stargauge.operators.grouping import top_per_group

STEM_LENGTHS = (4, 5, 6, 7)

# ASCII punctuation separates words; Unicode punctuation is only trimmed from their ends.
_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION)), np.uint8
)
_UNICODE_PUNCTUATION = "“”„‘’«»¡¿…–—"

# Smoothing prior on each term's weight in non-toxic texts, so a few chance matches cannot inflate precision.
_PRIOR_STRENGTH = 0.5

# Statistics are summed in fixed point (millionths), so results do not depend on task completion order.
_STAT_COLUMNS = ("strength", "toxic", "n_toxic")
_FIXED_POINT_SCALE = 1_000_000


class DocumentTermMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, sorted by text and then by term."""

    texts: np.ndarray
    terms: np.ndarray
    strengths: np.ndarray


@dataclass(frozen=True)
class Terms:
    """The terms in a batch of texts. Each array in ``forms`` holds one term, or null, per distinct word."""

    words: Words
    forms: list[pa.Array]

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Tokenize on whitespace and punctuation, and extract lowercase words and their stems."""
        offsets, data = flatten_string_array(texts)
        words = Words.of(to_string_array(offsets, _PUNCTUATION_TO_SPACE[data]))
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.distinct), _UNICODE_PUNCTUATION
        ).cast(pa.string())
        lengths = pc.utf8_length(normalized)
        stems = (
            pc.if_else(pc.greater_equal(lengths, n), normalized, None)
            for n in STEM_LENGTHS
        )
        stems = (
            pc.utf8_slice_codeunits(stem, 0, n) for stem, n in zip(stems, STEM_LENGTHS)
        )
        return cls(
            words,
            [
                normalized,
                *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
            ],
        )

    def vocabulary(self) -> pa.Array:
        """Return all distinct terms."""
        return pa.chunked_array(self.forms).unique().drop_null()

    def mentions(self, vocabulary: pa.Array) -> DocumentTermMatrix:
        """Build the document-term matrix for ``vocabulary``, with weights from 0 to 1.

        The weight is the term frequency divided by ``sqrt(1 + n_words / 16)``, so one occurrence in a very
        short text is close to 1. Capping at 1 keeps a heavily repeated word from dominating.
        """
        term_ids_by_word = np.asarray(
            pc.index_in(pa.chunked_array(self.forms), vocabulary).fill_null(-1)
        )
        term_ids_by_word = term_ids_by_word.reshape(
            len(self.forms), len(self.words.distinct)
        )
        match_positions = np.flatnonzero(
            (term_ids_by_word >= 0).any(axis=0)[self.words.codes]
        )
        term_ids = term_ids_by_word[:, self.words.codes[match_positions]]
        doc_term_keys = (
            offsets_to_parent_indices(self.words.offsets)[match_positions] << 32
            | term_ids
        )
        doc_term_keys, counts = np.unique(
            doc_term_keys[term_ids >= 0], return_counts=True
        )
        weights = np.minimum(
            1, counts / np.sqrt(1 + self.words.lengths[doc_term_keys >> 32] / 16)
        )
        return DocumentTermMatrix(
            doc_term_keys >> 32, doc_term_keys.astype(np.int32), weights
        )


def select_discriminative_terms(
    sample: DataFrame, bags: Sequence[Sequence[int]], min_precision: float, limit: int
) -> list[list[str]]:
    """Select the terms most predictive of toxicity for each bag of folds in a labelled sample.

    A term's precision is the smoothed fraction of its total weight that comes from toxic texts. A term must
    occur in at least two toxic texts to be selected.
    """

    def compute_score(folds: Sequence[int]) -> Column:
        total_weight, toxic_weight, n_toxic = (
            sum(F.col(f"{name}_{n}") for n in folds) / _FIXED_POINT_SCALE
            for name in _STAT_COLUMNS
        )
        precision = toxic_weight / (total_weight + _PRIOR_STRENGTH)
        return F.when(
            (precision >= min_precision) & (n_toxic > 1.5), precision * toxic_weight
        )

    term_stats = _aggregate_term_stats(sample, n_folds=max(map(max, bags)) + 1)
    scores = term_stats.select(
        "term", F.posexplode(F.array(*map(compute_score, bags))).alias("bag", "merit")
    )
    top_terms = top_per_group(
        scores.filter("merit > 0"), ["bag"], [F.desc("merit"), "term"], limit
    ).collect()
    return [
        sorted(row.term for row in top_terms if row.bag == bag)
        for bag in range(len(bags))
    ]


def _aggregate_term_stats(sample: DataFrame, n_folds: int) -> DataFrame:
    """Aggregate the total weight, weight in toxic texts and toxic text count for each term and fold."""
    columns = [f"{name}_{fold}" for name in _STAT_COLUMNS for fold in range(n_folds)]

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            terms = Terms.of(batch["text"])
            vocabulary = terms.vocabulary()
            matrix = terms.mentions(vocabulary)
            labels, keys = (
                np.asarray(batch[name])[matrix.texts] for name in ("label", "key")
            )
            fold_term_indices = keys % n_folds * len(vocabulary) + matrix.terms
            sums = [
                np.bincount(
                    fold_term_indices,
                    np.rint(values * _FIXED_POINT_SCALE),
                    n_folds * len(vocabulary),
                ).astype(np.int64)
                for values in (matrix.strengths, matrix.strengths * labels, labels)
            ]
            sums = np.reshape(sums, (len(columns), len(vocabulary)))
            yield pa.record_batch([vocabulary, *sums], ["term", *columns])

    partial_stats = sample.mapInArrow(
        compute_partial_stats,
        ", ".join(["term string", *(f"{name} long" for name in columns)]),
    )
    return partial_stats.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
