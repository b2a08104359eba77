"""Model catalogues: tables with one fitted classifier per row.

Each row contains ``labels``, ``idf``, ``layers`` and ``weights``. Catalogues written by this module also
store the cleaning settings and stop words, so the saved folder is all that is needed to score raw text.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stargauge.errors import ModelError
from stargauge.execution import create_local_df
from stargauge.functions.ratings import RATINGS
from stargauge.operators.classifier import TextClassifier
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.network import Network
from stargauge.settings import MAX_WEIGHTS
from stargauge.sources.storage import list_paths
from stargauge.sources.tables import SCHEMAS
from stargauge.sources.versioned import VersionedFolder

VALID = "sound"
DEFAULT_NAME = "model"

CATALOGUE_SCHEMA = f"""{SCHEMAS["saved_models"]}, training_partitions int,
    cleaner struct<stop_words: array<string>, text_col: string, title_col: string,
                   language_col: string, language: string, full_contractions: boolean>"""


def validate_models(
    catalogue_df: DataFrame, classes: Sequence[str] | None = RATINGS
) -> DataFrame:
    """Add each model's ``verdict``, ``feature_width``, ``n_weights`` and ``expected_weights``.

    The verdict names the first failed check. A model must have one output for each of ``classes``;
    with ``None``, labels must be distinct and not outnumber the outputs. Failed checks never raise.
    """
    layers, labels = F.col("layers"), F.col("labels")
    layers_invalid = (F.size(layers) < 2) | F.exists(
        layers, lambda size: size.isNull() | (size < 1)
    )
    n_outputs = F.try_element_at(layers, F.lit(-1))
    if classes is None:
        labels_distinct = labels == F.array_distinct(F.array_compact(labels))
        labels_valid = labels_distinct & (F.size(labels) <= n_outputs)
    else:
        labels_valid = (n_outputs == len(classes)) & (
            F.sort_array(labels) == F.lit(sorted(classes))
        )
    verdict = (
        F.when(layers_invalid, "bad_layers")
        .when(F.get(layers, 0) != F.col("feature_width"), "width_mismatch")
        .when(~labels_valid, "bad_labels")
        .when(~F.col("n_weights").eqNullSafe(F.col("expected_weights")), "weight_count")
        .when(F.exists(F.concat("idf", "weights"), _is_not_finite), "not_finite")
        .otherwise(VALID)
    )
    return catalogue_df.withColumns(
        {
            "feature_width": F.size("idf"),
            "n_weights": F.size("weights").cast("bigint"),
            "expected_weights": F.when(~layers_invalid, _weight_count(layers)),
        }
    ).withColumn("verdict", verdict)


def get_model(
    catalogue_df: DataFrame,
    name: str,
    cleaner: TextCleaner | None = None,
    classes: Sequence[str] | None = RATINGS,
) -> TextClassifier:
    """Return the named model from a catalogue, raising ``ModelError`` if it is missing or invalid.

    ``cleaner`` is the fallback for models saved without their own cleaning settings.
    """
    model_df = validate_models(
        catalogue_df.filter(F.col("model_name") == name), classes
    )
    within_limit = F.col("n_weights") <= MAX_WEIGHTS.of(catalogue_df.sparkSession)
    row = model_df.withColumn("weights", F.when(within_limit, F.col("weights"))).first()
    if row is None:
        raise ModelError(f"model {name!r} is missing")
    if row.verdict != VALID:
        raise ModelError(f"model {name!r} is unsound: {row.verdict}")
    MAX_WEIGHTS.check(
        catalogue_df.sparkSession, row.n_weights, f"weights of model {name!r}"
    )
    return _classifier_from_row(row, cleaner)


def iter_valid_model_groups(
    catalogue_df: DataFrame, cleaner: TextCleaner | None = None, max_models: int = 32
) -> Iterator[dict[str, TextClassifier]]:
    """Yield a catalogue's valid rating models, keyed by name and loaded one group at a time.

    Each group stays within the session's weight limit, except that an oversized model is yielded alone.
    """
    valid_df = validate_models(catalogue_df).filter(F.col("verdict") == VALID)

    def load_group(names: list[str]) -> dict[str, TextClassifier]:
        rows = valid_df.filter(F.col("model_name").isin(names)).collect()
        return {row.model_name: _classifier_from_row(row, cleaner) for row in rows}

    max_weights, names, n_group_weights = (
        MAX_WEIGHTS.of(catalogue_df.sparkSession),
        [],
        0,
    )
    for name, n_weights in sorted(valid_df.select("model_name", "n_weights").collect()):
        if names and (
            n_group_weights + n_weights > max_weights or len(names) == max_models
        ):
            yield load_group(names)
            names, n_group_weights = [], 0
        names.append(name)
        n_group_weights += n_weights
    if names:
        yield load_group(names)


def to_catalogue(
    spark: SparkSession, models: Mapping[str, TextClassifier]
) -> DataFrame:
    """Build a catalogue DataFrame with one row per model."""
    return create_local_df(
        spark, [_catalogue_row(*item) for item in models.items()], CATALOGUE_SCHEMA
    )


def save_catalogue(
    catalogue_df: DataFrame, location: str, overwrite: bool = False
) -> DataFrame:
    """Write a catalogue if all its models are valid, then read it back and return it.

    An existing catalogue is replaced only if ``overwrite`` is set, and only once the write completes.
    """
    folder = VersionedFolder(catalogue_df.sparkSession, location)
    if not overwrite and folder.latest():
        raise ModelError(f"{location} already holds a model")
    validation_df = validate_models(catalogue_df, classes=None).select(
        "model_name", "verdict"
    )
    if invalid_row := validation_df.filter(F.col("verdict") != VALID).first():
        raise ModelError(
            f"model {invalid_row.model_name!r} is unsound: {invalid_row.verdict}"
        )
    return folder.publish(catalogue_df)


def save_models(
    spark: SparkSession,
    models: Mapping[str, TextClassifier],
    location: str,
    overwrite: bool = False,
) -> None:
    """Save named classifiers as a single catalogue."""
    save_catalogue(to_catalogue(spark, models), location, overwrite)


def save_model(
    spark: SparkSession, model: TextClassifier, location: str, overwrite: bool = False
) -> None:
    """Save a single classifier, including its cleaning settings, to a folder."""
    save_models(spark, {DEFAULT_NAME: model}, location, overwrite)


def read_catalogue(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalogue from a folder written by :func:`save_models` or from a plain Parquet table."""
    folder = VersionedFolder(spark, location, CATALOGUE_SCHEMA)
    if folder.latest() is None and list_paths(spark, location):
        return spark.read.schema(CATALOGUE_SCHEMA).parquet(location)
    return folder.current()


def load_model(
    spark: SparkSession,
    location: str,
    name: str = DEFAULT_NAME,
    classes: Sequence[str] | None = None,
) -> TextClassifier:
    """Load and validate a saved classifier. If ``classes`` is given, it must predict exactly those."""
    return get_model(read_catalogue(spark, location), name, classes=classes)


def _is_not_finite(value: Column) -> Column:
    return value.isNull() | F.isnan(value) | (F.abs(value) == float("inf"))


def _weight_count(layers: Column) -> Column:
    """Count a network's weights and biases; null if extreme layer sizes overflow the count."""
    layer_counts = F.transform(
        layers, lambda size, i: (F.get(layers, i - 1).cast("bigint") + 1) * size
    )
    return F.aggregate(
        F.array_compact(layer_counts), F.lit(0).cast("bigint"), F.try_add
    )


def _catalogue_row(name: str, model: TextClassifier) -> dict:
    return {
        "model_name": name,
        "labels": model.labels,
        "idf": model.idf,
        "layers": model.network.layers,
        "weights": model.network.weights,
        "saved_at": datetime.now(timezone.utc),
        "training_partitions": model.training_partitions,
        "cleaner": model.cleaner.settings(),
    }


def _classifier_from_row(row: Row, cleaner: TextCleaner | None) -> TextClassifier:
    cleaner_settings = row.asDict().get("cleaner")
    if cleaner_settings is not None:
        cleaner = TextCleaner.from_settings(cleaner_settings.asDict())
    network = Network(tuple(row.layers), np.array(row.weights))
    n_partitions = row.asDict().get("training_partitions")
    return TextClassifier(
        cleaner or TextCleaner(),
        tuple(row.labels),
        np.array(row.idf),
        network,
        n_partitions,
    )
