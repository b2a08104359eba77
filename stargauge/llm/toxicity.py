"""Toxicity scoring with weak supervision.

Lexicon and regex voters (labelling functions) are applied to every document. A generative label model
estimates their accuracies and correlations from the votes. Its posteriors are then used to train a
linear classifier, which also learns terms that no voter covers.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stargauge.errors import SizeLimitError
from stargauge.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    iter_text_slices,
)
from stargauge.llm.label_model import LabelModel
from stargauge.llm.learning import (
    LogisticModel,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)
from stargauge.llm.terms import Terms, select_discriminative_terms
from stargauge.llm.voters import ENGLISH_VOTERS, TOXIC, Voter, vote_patterns
from stargauge.sources.storage import Scratch, materialize

# The label model stores one count per vote pattern, so up to 2 ** MAX_VOTERS counts.
MAX_VOTERS = 22

# One lexicon is mined per pair of folds of the labelled texts. A spuriously correlated term appears in
# only some of the lexicons, which the label model can distinguish from a unanimous vote.
_N_FOLDS = 4
_LEXICON_TERMS = 500
_MIN_PRECISION = 0.7

# Long texts match one of several hundred mined terms by chance, so a single match must not trigger a vote.
_MINED_STRENGTH = 0.9

# Never matches any text. Ensures that the classifier has at least one feature.
_PLACEHOLDER_TERM = "*"


@dataclass(frozen=True, eq=False)
class ToxicityClassifier:
    """A linear classifier over ``terms``, with the voters and the label model used to train it."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    terms: pa.Array
    linear: LogisticModel

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels: DataFrame | None = None,
        voters: Sequence[Voter] = ENGLISH_VOTERS,
        label_col: str = "toxic",
        id_col: str = "doc_id",
        text_col: str = "text",
        sample_rows: int = 20_000,
        max_terms: int = 5_000,
    ) -> "ToxicityClassifier":
        """Weakly label all of ``docs_df`` with the voters, then train on at most ``sample_rows`` rows.

        Ground-truth ``labels`` are optional. At most ``sample_rows`` of them are used to mine additional
        lexicons and to anchor the label model; the classifier is trained only on posteriors. Null labels
        and ids are ignored, and an empty input produces a classifier that scores 0.5.
        """
        with Scratch(docs_df.sparkSession):
            labelled_df = None
            if labels is not None:
                labelled_df = sample_labelled_texts(
                    docs_df, labels, sample_rows, id_col, text_col, label_col
                )
                voters = (*voters, *mine_lexicons(labelled_df))
            if len(voters) > MAX_VOTERS:
                raise SizeLimitError(
                    f"more than {MAX_VOTERS} voters; merge lexicons that mean the same"
                )
            votes_df = materialize(
                docs_df.select(
                    F.col(id_col).alias("doc_id"),
                    _compute_vote_pattern(voters, text_col),
                )
            )
            label_model, posteriors_df = _fit_label_model(voters, votes_df, labelled_df)

            texts_df = docs_df.select(
                F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
            )
            weak_labels_df = votes_df.join(F.broadcast(posteriors_df), "pattern")
            sample_df = sample_labelled_texts(
                texts_df, weak_labels_df, sample_rows, "doc_id", "text", "posterior"
            )
            [mined_terms] = select_discriminative_terms(
                sample_df, [[0]], _MIN_PRECISION, max_terms
            )
            seed_terms = (
                term for voter in voters if voter.side == TOXIC for term in voter.terms
            )
            terms = pa.array(sorted({_PLACEHOLDER_TERM, *mined_terms, *seed_terms}))
            linear_model = fit_logistic(
                _with_features(sample_df, terms), len(terms), penalty=0.03
            )
        return cls(tuple(voters), label_model, terms, linear_model)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text as a whole is toxic.

        The score depends only on the text and requires no shuffle. A null or empty text gets the same
        score as any other text with no matching terms.
        """
        terms, linear_model = self.terms, self.linear

        def predict_probabilities(texts: pa.Array) -> np.ndarray:
            mentions = Terms.of(texts).mentions(terms)
            margins = np.bincount(
                mentions.texts,
                mentions.strengths * linear_model.weights[mentions.terms],
                len(texts),
            )
            return sigmoid(margins + linear_model.intercept)

        return apply_text_udf(predict_probabilities, text, "double")


def mine_lexicons(sample_df: DataFrame) -> list[Voter]:
    """Mine one lexicon of toxic terms for each pair of folds in a labelled sample."""
    fold_pairs = list(combinations(range(_N_FOLDS), 2))
    lexicons = select_discriminative_terms(
        sample_df, fold_pairs, _MIN_PRECISION, _LEXICON_TERMS
    )
    return [
        Voter(f"mined_{i}", tuple(terms), min_strength=_MINED_STRENGTH)
        for i, terms in enumerate(lexicons)
    ]


def _compute_vote_pattern(voters: Sequence[Voter], text_col: str) -> Column:
    return apply_text_udf(partial(vote_patterns, voters), text_col, "long").alias(
        "pattern"
    )


def _fit_label_model(
    voters: Sequence[Voter], votes_df: DataFrame, labelled_df: DataFrame | None
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``posterior`` of each vote ``pattern`` in the corpus."""
    training_df = votes_df.select("pattern", F.lit(float("nan")).alias("label"))
    if labelled_df is not None:
        training_df = training_df.union(
            labelled_df.select(_compute_vote_pattern(voters, "text"), F.round("label"))
        )
    pattern_counts = training_df.groupBy("pattern", "label").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (np.asarray(column) for column in pattern_counts.columns)
    unlabelled = np.isnan(labels)
    vote_matrix = patterns[:, None] >> np.arange(len(voters)) & 1
    # Give the labelled rows the same total weight as the corpus, so their influence is independent of size.
    weights = np.where(
        unlabelled,
        counts,
        counts * counts[unlabelled].sum() / max(counts[~unlabelled].sum(), 1),
    )
    model = LabelModel.fit(
        vote_matrix, weights, labels, np.array([voter.side for voter in voters])
    )
    posteriors = pa.table(
        {
            "pattern": patterns[unlabelled],
            "posterior": model.posterior(vote_matrix[unlabelled]),
        }
    )
    return model, votes_df.sparkSession.createDataFrame(posteriors)


def _with_features(sample_df: DataFrame, terms: pa.Array) -> DataFrame:
    vector_type = to_arrow_type(VectorUDT())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            mentions = Terms.of(batch["text"]).mentions(terms)
            offsets = lengths_to_offsets(
                np.bincount(mentions.texts, minlength=len(batch))
            )
            sparse_fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(terms), np.int32),
                "indices": to_list_array(offsets, mentions.terms),
                "values": to_list_array(offsets, mentions.strengths),
            }
            features = (
                pa.record_batch(sparse_fields).to_struct_array().cast(vector_type)
            )
            yield batch.select(["key", "label"]).append_column("features", features)

    return sample_df.mapInArrow(
        vectorize, sample_df.select("key", "label").schema.add("features", VectorUDT())
    )
