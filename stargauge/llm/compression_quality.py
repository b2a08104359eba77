"""A quality classifier based on which of two Zstandard dictionaries compresses a text better."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import matrix_to_list_array, apply_text_udf, iter_text_slices
from stargauge.llm.learning import (
    LogisticModel,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)
from stargauge.sources.storage import Scratch

# In a long text, back-references to the text itself soon outweigh the dictionary. Texts are therefore
# compressed in blocks of about this size, so every part has equal weight regardless of text length.
BLOCK_BYTES = 512

_COMPRESSION_LEVEL = 3
_FRAME_BYTES = 9

# Additive smoothing for the ratios, so that very short texts give only a weak signal.
_PRIOR_BYTES = 64

# Minimum length of a boilerplate line, and the size limit for boilerplate in each dictionary.
_MIN_LINE_BYTES = 16
_BOILERPLATE_BYTES = 16 << 10


@dataclass(frozen=True)
class CompressionDictionaries:
    """A pair of Zstandard dictionaries, trained on good and bad text respectively."""

    good: bytes
    bad: bytes

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Compute two features per text: normalised compressed size difference (%) and log compression ratio.

        The difference is positive if the good dictionary compresses better. It is near zero both for texts
        that resemble neither class and for highly repetitive texts. The ratio distinguishes these cases. It
        is computed without a dictionary, so quoting a common line is not mistaken for repetition.
        """
        text_blocks = [_blocks(text) for text in texts.cast(pa.binary()).to_pylist()]
        raw_sizes = np.array([sum(map(len, blocks)) for blocks in text_blocks])
        good_sizes, bad_sizes, baseline_sizes = (
            _compressed_sizes(text_blocks, d) for d in (self.good, self.bad, b"")
        )
        difference = (bad_sizes - good_sizes) / (bad_sizes + good_sizes + _PRIOR_BYTES)
        ratio = (baseline_sizes + _PRIOR_BYTES / 2) / (raw_sizes + _PRIOR_BYTES)
        return np.column_stack([100 * difference, np.log(2 * ratio)])


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries trained on two folds of a sample, with a model that maps their features to probabilities."""

    dictionaries: tuple[CompressionDictionaries, ...]
    calibration: LogisticModel

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        id_col: str = "doc_id",
        text_col: str = "text",
        sample_rows: int = 20_000,
        training_bytes: int = 8 << 20,
        dictionary_bytes: int = 110 << 10,
    ) -> "CompressionClassifier":
        """Fit on at most ``sample_rows`` of the documents that ``labels`` marks good (1) or bad (0).

        The sample is split into two folds. Each fold trains dictionaries on at most ``training_bytes`` of
        random blocks per class. Calibration uses out-of-fold features to avoid leakage. Null labels and IDs
        are ignored. With only one class, scores are close to that class; with no labels, all scores are 0.5.
        """
        with Scratch(docs_df.sparkSession):
            sample = sample_labelled_texts(
                docs_df, labels, sample_rows, id_col, text_col, label_col
            )
            folds = [sample.filter(F.pmod("key", F.lit(2)) == fold) for fold in (0, 1)]
            dictionaries = tuple(
                _train_dictionaries(fold, training_bytes, dictionary_bytes)
                for fold in folds
            )
            first_fold_df, second_fold_df = map(
                _with_compression_features, folds, reversed(dictionaries)
            )
            return cls(
                dictionaries,
                fit_logistic(
                    first_fold_df.union(second_fold_df), n_features=2, penalty=0.1
                ),
            )

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is good, based on its full content.

        The score depends only on the text and needs no shuffle. Null text is scored as empty text, which
        favours neither class.
        """
        dictionaries, (weights, intercept) = self.dictionaries, self.calibration

        def predict_proba(texts: pa.Array) -> np.ndarray:
            features = np.mean([pair.evidence(texts) for pair in dictionaries], axis=0)
            return sigmoid((features * weights).sum(axis=1) + intercept)

        return apply_text_udf(predict_proba, text, "double")


def _blocks(text: bytes) -> list[bytes]:
    """Split a text into evenly sized blocks of at most ``BLOCK_BYTES``."""
    n_blocks = -(-len(text) // BLOCK_BYTES)
    return [
        text[k * len(text) // n_blocks : (k + 1) * len(text) // n_blocks]
        for k in range(n_blocks)
    ]


def _compressed_sizes(text_blocks: list[list[bytes]], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [
            sum(len(compress(block)) - _FRAME_BYTES for block in blocks)
            for blocks in text_blocks
        ]
    )


def _with_compression_features(
    sample: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            features = matrix_to_list_array(dictionaries.evidence(batch["text"]))
            yield batch.select(["key", "label"]).append_column("features", features)

    features_df = sample.mapInArrow(
        extract_features, "key long, label double, features array<double>"
    )
    return features_df.withColumn("features", array_to_vector("features"))


def _train_dictionaries(
    sample: DataFrame, training_bytes: int, dictionary_bytes: int
) -> CompressionDictionaries:
    good_blocks, bad_blocks = (
        _sample_blocks(sample.filter(f"label {op} 0.5"), training_bytes) for op in "><"
    )
    boilerplate = _extract_boilerplate(good_blocks, bad_blocks)
    return CompressionDictionaries(
        *(
            _build_dictionary(blocks, dictionary_bytes) + boilerplate
            for blocks in (good_blocks, bad_blocks)
        )
    )


def _extract_boilerplate(good_blocks: list[bytes], bad_blocks: list[bytes]) -> bytes:
    """Return the most frequent lines that occur in blocks of both classes.

    Training may put such a line in only one dictionary, where it would dominate the score of any short
    text containing it. Appending it to both dictionaries removes this bias.
    """
    shared_counts = _count_lines(good_blocks) & _count_lines(bad_blocks)
    sorted_lines = sorted(shared_counts, key=lambda line: (shared_counts[line], line))
    return b"\n".join([b"", *sorted_lines, b""])[-_BOILERPLATE_BYTES:]


def _count_lines(blocks: list[bytes]) -> Counter[bytes]:
    lines = (line for block in blocks for line in set(block.split(b"\n")))
    return Counter(line for line in lines if len(line) >= _MIN_LINE_BYTES)


def _sample_blocks(sample: DataFrame, max_bytes: int) -> list[bytes]:
    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            blocks = [
                block
                for text in batch["text"].cast(pa.binary()).to_pylist()
                for block in _blocks(text)
            ]
            yield pa.record_batch({"block": pa.array(blocks, pa.binary())})

    blocks_df = sample.select("text").mapInArrow(split_into_blocks, "block binary")
    return (
        blocks_df.orderBy(F.xxhash64("block"))
        .limit(max_bytes // BLOCK_BYTES)
        .toArrow()["block"]
        .to_pylist()
    )


def _build_dictionary(blocks: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary, falling back to the raw content if there are too few blocks to train on."""
    try:
        return zstandard.train_dictionary(
            max_bytes, blocks, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b" ".join([b"", *blocks])[:max_bytes]
