"""Cleaners and classifiers as Spark ML stages, for use with other stages and with serving tools."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators.classifier import TextClassifier
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.features import idf_stage


class CleaningStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A persistable transformer that filters rows with a :class:`TextCleaner` and adds ``words``."""

    settings = Param(
        Params._dummy(), "settings", "the cleaner's columns, language and stop list"
    )

    def __init__(self, cleaner: TextCleaner | None = None) -> None:
        super().__init__()
        self.set(self.settings, (cleaner or TextCleaner()).settings())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return TextCleaner.from_settings(self.getOrDefault(self.settings)).tokenize(
            dataset
        )


def initialize_network(
    spark: SparkSession, layers: tuple[int, ...], **init_params: object
) -> MultilayerPerceptronClassificationModel:
    """Create a Spark ML network from a ``seed`` or ``initialWeights``, without training it."""
    # Spark ML creates a model only by fitting. Zero iterations leave the initial weights unchanged.
    placeholder_df = spark.range(1, numPartitions=1).select(
        F.lit(0.0).alias("label"),
        array_to_vector(F.array_repeat(F.lit(0.0), layers[0])).alias("features"),
    )
    estimator = MultilayerPerceptronClassifier(
        layers=list(layers), solver="gd", maxIter=0, **init_params
    )
    return estimator.fit(placeholder_df)


def to_spark_ml(spark: SparkSession, model: TextClassifier) -> PipelineModel:
    """Convert the classifier to a Spark ML pipeline that runs entirely in the JVM.

    The pipeline adds ``rawPrediction``, ``probability``, ``prediction`` and ``predicted_stars``, which is
    empty when the predicted output unit has no class.
    """
    weights = Vectors.dense(model.network.weights)
    network = initialize_network(spark, model.network.layers, initialWeights=weights)
    class_labels = [name or "" for name in model.output_classes]
    return PipelineModel(
        [
            CleaningStage(model.cleaner),
            HashingTF(numFeatures=model.width, inputCol="words", outputCol="tf"),
            idf_stage(model.idf),
            network,
            IndexToString(
                inputCol="prediction", outputCol="predicted_stars", labels=class_labels
            ),
        ]
    )
