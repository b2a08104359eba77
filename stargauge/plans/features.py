"""Queries on label indexing, feature widths and TF-IDF features."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.execution import create_local_df
from stargauge.jobs.prepare import clean_pool, encode_splits
from stargauge.operators import labels
from stargauge.operators.architectures import NETWORK_PRESETS
from stargauge.operators.features import (
    AUTO_WIDTH,
    CorpusProfile,
    FeatureSpace,
    compare_idf,
    hash_terms,
    idf_table,
    explode_sparse_vectors,
)
from stargauge.operators.splits import stage_examples
from stargauge.plans.dataset import Dataset
from stargauge.sources.storage import materialize, new_work_folder
from stargauge.sources.tables import read_text_table

FIXED_WIDTH = 4096

# A file with a few large rows often has a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def auto_feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the feature width from the longest training example and report each network's size.

    One row per network preset. A preset is not ``usable`` if the width leaves one of its layers empty.
    """
    width = CorpusProfile.of(Dataset(spark, data_dir).examples("train")).longest
    shapes = {name: preset(width) for name, preset in NETWORK_PRESETS.items()}
    rows = [
        {
            "preset": name,
            "feature_width": width,
            "layers": shape.layers,
            "n_weights": shape.n_weights,
            "usable": shape.usable,
        }
        for name, shape in shapes.items()
    ]
    schema = "preset string, feature_width int, layers array<int>, n_weights bigint, usable boolean"
    return create_local_df(spark, rows, schema)


def label_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating a label index based on its frequency in the training examples.

    The most frequent rating gets label 0. Network outputs follow this order.
    """
    return labels.label_index(Dataset(spark, data_dir).examples("train"))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the ratings of cleaned test reviews with the training label order and flag failures.

    ``status`` is ``missing`` for a null rating and ``unseen`` for one absent from the training examples.
    """
    dataset = Dataset(spark, data_dir)
    label_order = CorpusProfile.of(dataset.examples("train")).labels
    encoded = labels.encode_labels(
        dataset.cleaner.tokenize(dataset.reviews("test")), label_order
    )
    return encoded.select("review_id", "stars", "label", "status")


def label_order_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether indexing the splits separately assigns different labels to the same rating.

    One row per rating. Where ``agrees`` is false, accuracy measured on label indexes is wrong.
    """
    dataset = Dataset(spark, data_dir)
    return labels.compare_label_orders(dataset.cleaner.examples(dataset.pool()))


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed term frequencies for each training example at the automatic width.

    One row per example and active bucket. Counts of colliding terms are summed.
    """
    examples = Dataset(spark, data_dir).staged_examples("train", "review_id")
    width = CorpusProfile.of(examples).longest
    exploded = explode_sparse_vectors(hash_terms(examples, width), "review_id", tf="tf")
    return exploded.withColumns(
        {"tf": F.col("tf").cast("int"), "feature_width": F.lit(width)}
    )


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's document frequency and IDF at both the automatic and a fixed width.

    One row per width and bucket, including unused buckets. A ``requested_width`` of 0 means automatic.
    """
    examples = Dataset(spark, data_dir).staged_examples("train")
    profile = CorpusProfile.of(examples)
    idf_tables = (
        idf_table(examples, requested_width or profile.longest, profile.n_rows).select(
            F.lit(requested_width).alias("requested_width"), "*"
        )
        for requested_width in (AUTO_WIDTH, FIXED_WIDTH)
    )
    return reduce(DataFrame.unionByName, idf_tables)


def idf_refit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each bucket's IDF changes when refitted on the test split or on both splits.

    One row per bucket. ``lost`` is true if the training IDF is positive and the test IDF is zero.
    """
    dataset = Dataset(spark, data_dir)
    return compare_idf(stage_examples(dataset.pool(), dataset.cleaner, "model_set"))


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the cleaned test reviews with the training split's feature width and IDF.

    One row per review and active bucket. No test review affects another's features.
    """
    dataset = Dataset(spark, data_dir)
    feature_space = FeatureSpace.fit(dataset.staged_examples("train"))
    vectors = feature_space.vectorize(dataset.cleaner.tokenize(dataset.reviews("test")))
    exploded = explode_sparse_vectors(vectors, "review_id", tf="tf", tfidf="features")
    return exploded.withColumn("tf", F.col("tf").cast("int"))


def vectorize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and vectorize the unlabeled English documents and return their non-zero features.

    Applies the review vectorizer to a corpus with different column names, long texts and no labels.
    """
    cleaner = replace(
        Dataset(spark, data_dir).cleaner, text_col="text", language_col="lang"
    )
    documents = read_text_table(spark, data_dir, "documents", _ROW_GROUP_BYTES)
    tokenized = materialize(cleaner.tokenize(documents).select("doc_id", "words"))
    feature_space = FeatureSpace.fit(tokenized, label_col=None)
    exploded = explode_sparse_vectors(
        feature_space.vectorize(tokenized), "doc_id", tfidf="features"
    )
    return exploded.filter(F.col("tfidf") > 0).withColumn(
        "feature_width", F.lit(feature_space.width)
    )


def prepare_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labeled features from both raw splits, fitting the label order and IDF per split.

    One row per example and active bucket. Both splits use the training split's automatic width.
    """
    dataset = Dataset(spark, data_dir)
    cleaned = clean_pool(
        dataset.lines(), dataset.cleaner, new_work_folder(spark, "cleaned")
    )
    features = encode_splits(cleaned).features()
    exploded = explode_sparse_vectors(
        features, "line_id", "model_set", "label", tfidf="features"
    )
    return exploded.select("line_id", "bucket", "model_set", "label", "tfidf")
