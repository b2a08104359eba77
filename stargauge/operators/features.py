"""Hashed TF-IDF features. Input tokens are read from the ``words`` column; vectors stay sparse."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.execution import collect_bounded
from stargauge.operators.labels import label_column
from stargauge.settings import MAX_WIDTH

# Sentinel width: use the token count of the longest document as the number of buckets.
AUTO_WIDTH = 0
# Buckets with a lower document frequency get an IDF weight of 0.
MIN_DOC_FREQ = 5


@dataclass(frozen=True)
class CorpusProfile:
    """Class counts and maximum document length of a corpus, computed in a single pass."""

    class_counts: Mapping[str, int]
    longest: int

    @classmethod
    def of(
        cls, df: DataFrame, label_col: str | None = "stars", measure: bool = True
    ) -> "CorpusProfile":
        """Profile rows with non-null classes. If ``label_col`` is None, treat all rows as one class.

        If ``measure`` is False, the tokens are not read and ``longest`` is 0.
        """
        length = F.size("words") if measure else F.lit(0)
        class_stats_df = df.groupBy(
            (F.col(label_col) if label_col else F.lit("")).alias("name")
        ).agg(F.count("*").alias("n_rows"), F.max(length).alias("longest"))
        class_stats = collect_bounded(class_stats_df, "classes")
        max_length = max((row.longest for row in class_stats), default=0)
        return cls({row.name: row.n_rows for row in class_stats}, max_length)

    @property
    def n_rows(self) -> int:
        return sum(self.class_counts.values())

    @property
    def labels(self) -> tuple[str, ...]:
        """Classes sorted by descending count, with ties broken lexicographically."""
        return tuple(
            sorted(self.class_counts, key=lambda name: (-self.class_counts[name], name))
        )


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """Label order, feature width and IDF weights, fitted on a corpus before training a network.

    ``n_active`` is the number of buckets that meet the minimum document frequency.
    """

    labels: tuple[str, ...]
    idf: np.ndarray
    n_examples: int
    label_col: str | None = "stars"
    n_active: int = 0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        width: int = AUTO_WIDTH,
        label_col: str | None = "stars",
        min_doc_freq: int = MIN_DOC_FREQ,
    ) -> "FeatureSpace":
        """Fit the feature space. ``df`` is scanned twice, so it should be materialized or cached.

        With an explicit ``width``, counts from :func:`with_term_counts` can replace ``words``.
        """
        profile = CorpusProfile.of(df, label_col, measure=not width)
        width = width or profile.longest
        MAX_WIDTH.check(df.sparkSession, width, "feature width")
        if not profile.n_rows:
            return cls(profile.labels, np.zeros(width), 0, label_col)
        estimator = IDF(minDocFreq=min_doc_freq, inputCol="tf", outputCol="features")
        idf_model = estimator.fit(_with_tf(df, width))
        n_active = int(np.count_nonzero(idf_model.docFreq))
        return cls(
            profile.labels, idf_model.idf.toArray(), profile.n_rows, label_col, n_active
        )

    @property
    def width(self) -> int:
        return len(self.idf)

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Add the term frequency vector ``tf`` and the unnormalized TF-IDF vector ``features``."""
        hashed = _with_tf(df, self.width)
        if not self.width:
            return hashed.withColumn("features", F.col("tf"))
        return idf_stage(self.idf).transform(hashed)

    def encode(self, df: DataFrame) -> DataFrame:
        """Vectorize the rows and add the ``label`` column."""
        return self.vectorize(df).withColumn(
            "label", label_column(self.labels, self.label_col)
        )


def idf_stage(idf: np.ndarray) -> ElementwiseProduct:
    """Build the Spark ML stage that scales ``tf`` by the IDF weights to produce ``features``."""
    return ElementwiseProduct(
        scalingVec=Vectors.dense(idf), inputCol="tf", outputCol="features"
    )


def hash_terms(
    df: DataFrame, width: int, input_col: str = "words", output_col: str = "tf"
) -> DataFrame:
    """Add a sparse vector of token counts per hash bucket.

    An empty corpus has width 0, which ``HashingTF`` does not support, so the result has no rows.
    """
    hasher = HashingTF(
        numFeatures=max(width, 1), inputCol=input_col, outputCol=output_col
    )
    return hasher.transform(df if width else df.limit(0))


def with_term_counts(tokenized: DataFrame, width: int) -> DataFrame:
    """Add term counts for ``width`` if missing, so fitting and scoring at that width don't need ``words``."""
    tf_col = f"tf_{width}"
    return (
        tokenized
        if tf_col in tokenized.columns
        else hash_terms(tokenized, width, output_col=tf_col)
    )


def _with_tf(df: DataFrame, width: int) -> DataFrame:
    tf_col = f"tf_{width}"
    return (
        df.withColumn("tf", F.col(tf_col))
        if tf_col in df.columns
        else hash_terms(df, width)
    )


def active_buckets(vector_col: str = "tf") -> Column:
    """Return the distinct bucket indices of a sparse count vector as an array."""
    return F.unwrap_udt(vector_col)["indices"]


def with_term_bucket(
    terms: DataFrame, width: int, output_col: str = "bucket"
) -> DataFrame:
    """Add the hash bucket of each row's ``term``."""
    hashed = hash_terms(
        terms.withColumn("alone", F.array("term")), width, "alone", output_col
    )
    return hashed.withColumn(output_col, active_buckets(output_col)[0]).drop("alone")


def explode_sparse_vectors(
    df: DataFrame, *columns: Column | str, **vectors: str
) -> DataFrame:
    """Explode sparse vectors into one row per active ``bucket``, keeping the given columns.

    ``vectors`` maps an output column to a sparse vector column; all must have the same buckets.
    """
    buckets = active_buckets(next(iter(vectors.values()))).alias("bucket")
    values = [
        F.unwrap_udt(vector_col)["values"].alias(name)
        for name, vector_col in vectors.items()
    ]
    return df.select(*columns, F.inline(F.arrays_zip(buckets, *values)))


def document_frequencies(df: DataFrame, width: int, **subsets: Column) -> DataFrame:
    """Compute the document frequency of every bucket, including unused ones.

    ``subsets`` maps an output column to a predicate selecting the rows to count. By default
    ``doc_freq`` counts all rows.
    """
    subsets = subsets or {"doc_freq": F.lit(True)}
    occurrences = hash_terms(df, width).select(
        F.explode(active_buckets()).alias("bucket"),
        *(condition.alias(name) for name, condition in subsets.items()),
    )
    all_buckets = df.sparkSession.range(width).select(
        F.col("id").cast("int").alias("bucket")
    )
    return (
        occurrences.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(*(F.count_if(name).alias(name) for name in subsets))
    )


def idf_weight(n_docs: Column | int, doc_freq: Column) -> Column:
    """Return a bucket's smoothed IDF, or 0 if its document frequency is below ``MIN_DOC_FREQ``."""
    return F.when(
        doc_freq >= MIN_DOC_FREQ, F.log((n_docs + 1) / (doc_freq + 1))
    ).otherwise(0.0)


def idf_table(df: DataFrame, width: int, n_docs: int) -> DataFrame:
    """Build the IDF table for ``n_docs`` rows, with actual document frequencies even for rare buckets."""
    return document_frequencies(df, width).select(
        "bucket",
        F.lit(n_docs).cast("bigint").alias("n_docs"),
        "doc_freq",
        idf_weight(n_docs, F.col("doc_freq")).alias("idf"),
    )


def compare_idf(pooled_examples: DataFrame) -> DataFrame:
    """Compare each bucket's IDF across the training, test and pooled data, at the training width."""
    in_train = F.col("model_set") == "train"
    in_test = F.col("model_set") == "test"
    n_train, n_test, width = pooled_examples.agg(
        F.count_if(in_train),
        F.count_if(in_test),
        F.max(F.when(in_train, F.size("words"))),
    ).first()
    train_freq = F.col("train")
    test_freq = F.col("test")
    return (
        document_frequencies(pooled_examples, width or 0, train=in_train, test=in_test)
        .select(
            "bucket",
            idf_weight(n_train, train_freq).alias("idf_train"),
            idf_weight(n_test, test_freq).alias("idf_test"),
            idf_weight(n_train + n_test, train_freq + test_freq).alias("idf_pooled"),
        )
        .withColumn("ratio", F.try_divide("idf_test", "idf_train"))
        .withColumn("lost", F.expr("idf_train > 0 AND idf_test = 0"))
    )
