"""Perplexity under a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Exact counts for all corpus words are stored in a table that is never collected to the driver. The exchange
algorithm assigns classes in two stages. It first clusters the most frequent words together with the
suffixes of all other words, using a fixed-size matrix. Executors then reassign each lexicon word
individually. Words that are unseen or too rare for the lexicon use the class of their suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    Words,
    flatten_list_array,
    hash_strings,
    to_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    iter_text_slices,
    sanitize_text,
)
from stargauge.llm.exchange import (
    find_best_classes,
    aggregate_class_bigrams,
    cluster,
    count_matrix,
)
from stargauge.llm.rows import field
from stargauge.sources.storage import materialize

_SUFFIX_LENGTH = 3
_N_SUFFIXES = 1023
_N_SEED_WORDS = 1024
_COUNTING_SLICE_BYTES = 8 << 20

# Symbol 0 is the end-of-text marker, and symbol 1 is the fallback for suffixes outside the lexicon.
_END, _OTHER_ENDING = 0, 1


class SymbolSequence(NamedTuple):
    """Texts flattened into one symbol sequence, each with a start offset and an end-of-text marker."""

    sequence: np.ndarray
    starts: np.ndarray
    words: Words

    @property
    def previous(self) -> np.ndarray:
        """The preceding symbol at each position, which is the end-of-text marker at the start of a text."""
        return np.roll(self.sequence, 1)


@dataclass(frozen=True, eq=False)
class Lexicon:
    """A size-limited subset of the vocabulary that every task holds in memory.

    Symbols are numbered in order: the end-of-text marker, the suffixes and, from ``first_word``, the
    frequent words sorted by hash. ``counts`` is zero for suffixes, and ``n_words`` is the number of
    distinct words mapped to each symbol.
    """

    endings: pa.Array
    hashes: np.ndarray
    ending_of: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(
        cls, vocab_df: DataFrame, n_texts: int, min_count: int, max_words: int
    ) -> "Lexicon":
        """Build a lexicon of the top suffixes and up to ``max_words`` words with count >= ``min_count``."""
        by_suffix = vocab_df.groupBy(
            F.right("word", F.lit(_SUFFIX_LENGTH)).alias("ending")
        )
        by_suffix = by_suffix.agg(
            F.sum("count").alias("count"), F.count("*").alias("n_words")
        )
        top_suffixes = (
            by_suffix.orderBy(F.desc("count"), "ending").limit(_N_SUFFIXES).toArrow()
        )
        suffixes = top_suffixes["ending"].combine_chunks()
        words_per_suffix = np.asarray(top_suffixes["n_words"])

        top_words = _get_most_frequent_words(
            vocab_df.filter(F.col("count") >= min_count), max_words
        ).toArrow()
        hashes = hash_strings(top_words["word"].combine_chunks())
        top_words = top_words.take(np.argsort(hashes))
        suffix_ids = _encode_suffixes(top_words["word"], suffixes)
        n_words = np.concatenate(
            [
                [min(n_texts, 1), vocab_df.count() - words_per_suffix.sum()],
                words_per_suffix,
            ]
        )
        n_words -= np.bincount(suffix_ids, minlength=len(n_words))
        counts = np.concatenate(
            [[n_texts], np.zeros(len(n_words) - 1, int), np.asarray(top_words["count"])]
        )
        return cls(
            suffixes,
            np.sort(hashes),
            suffix_ids,
            counts,
            np.append(n_words, np.ones(len(hashes), int)),
        )

    @property
    def first_word(self) -> int:
        """The symbol ID of the first word."""
        return len(self.counts) - len(self.hashes)

    def encode(self, texts: pa.Array) -> SymbolSequence:
        """Map each word to its symbol, falling back to its suffix if the word is not in the lexicon."""
        words = Words.of(texts)
        hashes = hash_strings(words.distinct)
        order = np.argsort(hashes)
        indices = np.empty_like(order)
        indices[order] = np.searchsorted(self.hashes, hashes[order])
        in_lexicon = indices < len(self.hashes)
        in_lexicon[in_lexicon] = self.hashes[indices[in_lexicon]] == hashes[in_lexicon]
        symbols = self.first_word + indices
        symbols[~in_lexicon] = _encode_suffixes(
            words.distinct.filter(~in_lexicon), self.endings
        )
        sequence = np.insert(symbols[words.codes], words.offsets[1:], _END)
        return SymbolSequence(
            sequence, lengths_to_offsets(words.lengths + 1)[:-1], words
        )


@dataclass(frozen=True, eq=False)
class ClassBigramModel:
    """A fitted model: the ``vocabulary`` table, the class of each symbol and the class bigram counts."""

    vocabulary: DataFrame
    lexicon: Lexicon
    classes: np.ndarray
    bigrams: np.ndarray
    smoothing: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        text_col: str = "text",
        n_classes: int = 32,
        smoothing: float = 0.1,
        min_count: int = 20,
        lexicon_words: int = 1_000_000,
        sweeps: int = 1,
    ) -> "ClassBigramModel":
        """Fit the model on the full text of every document.

        Null text is treated as empty, duplicate rows are all counted, and empty input gives a uniform model.
        Up to ``lexicon_words`` words seen at least ``min_count`` times are assigned classes individually, in
        ``sweeps`` passes over the corpus. ``smoothing`` is added to every word count and class bigram count.
        """
        texts_df = docs_df.select(sanitize_text(text_col).alias("text"))
        vocab_df = materialize(_count_words(texts_df))
        lexicon = Lexicon.of(vocab_df, texts_df.count(), min_count, lexicon_words)
        classes, bigrams = _initialize_classes(texts_df, lexicon, n_classes)
        for _ in range(sweeps):
            classes = _reassign_words(texts_df, lexicon, classes, bigrams)
            bigrams = _count_bigrams(texts_df, lexicon, classes, n_classes)
        return cls(vocab_df, lexicon, classes, bigrams, smoothing)

    @property
    def n_tokens(self) -> int:
        """The number of training tokens: all words plus one end-of-text marker per text."""
        return int(self.bigrams.sum())

    def class_of(self, words: list[str]) -> list[int]:
        """Return the class of each word, including out-of-vocabulary words."""
        symbols = self.lexicon.encode(pa.array(words, pa.string()))
        return self.classes[symbols.sequence[symbols.starts]].tolist()

    def score(
        self, docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` per row.

        Scores are log10 probabilities of the full text and its end-of-text marker: ``score`` under this
        model, and ``unigram_score`` under a unigram model. Null or empty text contains only the marker. Rows
        with null or duplicate IDs are preserved, empty input gives empty output, and other columns are ignored.
        """
        texts_df = docs_df.select(
            F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
        )
        partial_df = materialize(
            self._score_in_place(texts_df).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        # Sum as decimals so that identical texts get identical scores regardless of aggregation order.
        log_count = F.log10(F.coalesce("count", F.lit(0)) + self.smoothing).cast(
            "decimal(18,15)"
        )
        rare_scores_df = (
            partial_df.select("row", F.explode("rare_words").alias("word"))
            .join(self.vocabulary, "word", "left")
            .groupBy("row")
            .agg(
                F.count("count").alias("n_rare_known"),
                F.sum(log_count).cast("double").alias("rare_logs"),
            )
        )
        log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
        score = log_counts + F.col("log_classes")
        unigram_total = self.n_tokens + self.smoothing * (
            self.lexicon.n_words.sum() + 1
        )
        return partial_df.join(rare_scores_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("n_rare_known", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * float(np.log10(unigram_total))).alias(
                "unigram_score"
            ),
            score.alias("score"),
            F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def _score_in_place(self, texts_df: DataFrame) -> DataFrame:
        """Compute partial scores map-side, excluding the counts of ``rare_words``, which require a join."""
        lexicon = self.lexicon
        classes = self.classes
        smoothing = self.smoothing
        n_classes = len(self.bigrams)
        class_counts = self.bigrams.sum(axis=1)
        transitions = (self.bigrams + smoothing) / (
            class_counts[:, None] + smoothing * n_classes
        )
        # Each class emits its own words plus one unknown word. The boundary class emits only end-of-text.
        n_emitted = np.bincount(classes[1:], lexicon.n_words[1:], n_classes) + 1
        log_weights = np.log10(transitions / (class_counts + smoothing * n_emitted))

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            log_counts = np.log10(lexicon.counts + smoothing)
            log_counts[_OTHER_ENDING : lexicon.first_word] = 0
            for batch in iter_text_slices(batches):
                sequence, starts, words = symbols = lexicon.encode(batch["text"])
                rare_indices = np.flatnonzero(
                    sequence[sequence != _END] < lexicon.first_word
                )
                rare_words = words.distinct.take(words.codes[rare_indices])
                token_log_weights = log_weights[
                    classes[symbols.previous], classes[sequence]
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": words.lengths + 1,
                        "n_known": np.add.reduceat(
                            lexicon.counts[sequence] > 0, starts, dtype=np.int64
                        ),
                        "log_counts": np.add.reduceat(log_counts[sequence], starts),
                        "log_classes": np.add.reduceat(token_log_weights, starts),
                        "rare_words": to_list_array(
                            np.searchsorted(rare_indices, words.offsets), rare_words
                        ),
                    }
                )

        schema = f"""{field(texts_df, "doc_id")}, n_tokens long, n_known long,
            log_counts double, log_classes double, rare_words array<string>"""
        return texts_df.mapInArrow(score_partition, schema)


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _COUNTING_SLICE_BYTES):
            words = Words.of(batch["text"])
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )

    partial_counts_df = texts_df.mapInArrow(count_partition, "word string, count long")
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _get_most_frequent_words(vocab_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words, using a histogram threshold to avoid a sort."""
    count_bucket = F.floor(16 * F.log2("count"))
    cumulative_words = 0
    for bucket, n_words in sorted(
        vocab_df.groupBy(count_bucket).agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_words += n_words
        if cumulative_words > limit:
            return vocab_df.filter(count_bucket > bucket)
    return vocab_df


def _encode_suffixes(
    words: pa.Array | pa.ChunkedArray, suffixes: pa.Array
) -> np.ndarray:
    indices = pc.index_in(pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH), suffixes)
    return np.asarray(indices.fill_null(-1)) + _OTHER_ENDING + 1


def _initialize_classes(
    texts_df: DataFrame, lexicon: Lexicon, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the suffixes and most frequent words. Return each symbol's class and the class bigram counts."""
    first_word = lexicon.first_word
    seeds = (
        first_word
        + np.argsort(-lexicon.counts[first_word:], kind="stable")[:_N_SEED_WORDS]
    )
    symbol_to_unit = np.concatenate([np.arange(first_word), lexicon.ending_of])
    symbol_to_unit[seeds] = first_word + np.arange(len(seeds))
    unit_bigrams = _count_bigrams(
        texts_df, lexicon, symbol_to_unit, first_word + len(seeds)
    )
    classes = cluster(unit_bigrams, n_classes)
    return classes[symbol_to_unit], aggregate_class_bigrams(
        unit_bigrams, classes, n_classes
    )


def _count_bigrams(
    texts_df: DataFrame, lexicon: Lexicon, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count bigrams of symbol groups across the corpus."""

    def get_cell_indices(texts: pa.Array) -> np.ndarray:
        symbols = lexicon.encode(texts)
        return groups[symbols.previous] * n_groups + groups[symbols.sequence]

    def to_record_batch(row_indices: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"row": row_indices, "counts": matrix_to_list_array(counts)}
        )

    bigrams = np.zeros((n_groups, n_groups))
    count_table = count_matrix(
        texts_df,
        get_cell_indices,
        bigrams.shape,
        to_record_batch,
        "row long, counts array<double>",
    ).toArrow()
    bigrams[np.asarray(count_table["row"])] = flatten_list_array(count_table["counts"])[
        1
    ].reshape(-1, n_groups)
    return bigrams


def _reassign_words(
    texts_df: DataFrame, lexicon: Lexicon, classes: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    """Run one distributed exchange sweep: count each symbol's neighbours by class, then reassign it."""
    n_classes = len(bigrams)
    n_cols = 2 * n_classes + 1

    def get_cell_indices(texts: pa.Array) -> np.ndarray:
        symbols = lexicon.encode(texts)
        is_self_loop = symbols.previous == symbols.sequence
        first = symbols.previous[~is_self_loop]
        second = symbols.sequence[~is_self_loop]
        left_cells = second * n_cols + classes[first]
        right_cells = first * n_cols + n_classes + classes[second]
        return np.concatenate(
            [
                left_cells,
                right_cells,
                symbols.sequence[is_self_loop] * n_cols + 2 * n_classes,
            ]
        )

    def assign_classes(symbols: np.ndarray, contexts: np.ndarray) -> pa.RecordBatch:
        best_classes = find_best_classes(bigrams, contexts, classes[symbols])
        return pa.record_batch({"symbol": symbols, "class": best_classes}).filter(
            symbols != _END
        )

    assignments = count_matrix(
        texts_df,
        get_cell_indices,
        (len(classes), n_cols),
        assign_classes,
        "symbol long, class long",
    ).toArrow()
    new_classes = classes.copy()
    new_classes[np.asarray(assignments["symbol"])] = np.asarray(assignments["class"])
    return new_classes
