"""Leave-one-out term attribution for individual predictions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.classifier import TextClassifier
from stargauge.operators.features import with_term_bucket
from stargauge.operators.network import SparseRows, to_list_array, softmax


def top_contributing_terms(
    tokenized_df: DataFrame,
    model: TextClassifier,
    key_col: str = "review_id",
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` terms per row whose removal most reduces the predicted class's probability.

    ``key_col`` must be unique. Rows are shuffled by it once, so each group holds a single text's terms
    and the cost is linear in their number. Probabilities are rounded to six decimals for ranking, and
    ties are broken by term.
    """
    term_counts_df = (
        tokenized_df.select(key_col, "words")
        .repartition(key_col)
        .select(key_col, F.explode("words").alias("term"))
        .groupBy(key_col, "term")
        .count()
    )
    doc_terms_df = (
        with_term_bucket(term_counts_df, model.width)
        .groupBy(key_col)
        .agg(F.collect_list(F.struct("term", "bucket", "count")).alias("terms"))
    )
    scored_df = doc_terms_df.select(
        key_col, "terms", F.inline(F.array(_leave_one_out(model, F.col("terms"))))
    )
    effects = F.zip_with(
        "terms.term",
        "without",
        lambda term, p: F.struct(
            F.round(p, 6), term.alias("term"), p.alias("probability")
        ),
    )
    top_effects = F.posexplode(F.slice(F.sort_array(effects), 1, k)).alias(
        "place", "effect"
    )
    return scored_df.select(
        key_col, "predicted_stars", "confidence", top_effects
    ).select(
        key_col,
        (F.col("place") + 1).alias("rank_no"),
        "effect.term",
        "predicted_stars",
        "confidence",
        F.col("effect.probability").alias("probability_without"),
    )


def _leave_one_out(model: TextClassifier, terms: Column) -> Column:
    network = model.network
    idf = model.idf
    classes = model.output_classes

    @F.arrow_udf("predicted_stars string, confidence double, without array<double>")
    def leave_one_out(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        features = SparseRows.weigh(buckets, counts, idf)
        baseline_probs = softmax(network.raw_scores(features))
        prediction = baseline_probs.argmax(axis=1)
        ablated_probs = softmax(network.raw_scores_without_each_cell(features))
        prob_without_term = ablated_probs[
            np.arange(len(ablated_probs)), features.per_cell(prediction)
        ]
        columns = [
            pa.array(classes, pa.string()).take(prediction),
            pa.array(baseline_probs.max(axis=1)),
            to_list_array(prob_without_term, features.lengths),
        ]
        return pa.StructArray.from_arrays(
            columns, ["predicted_stars", "confidence", "without"]
        )

    return leave_one_out(terms["bucket"], terms["count"])
