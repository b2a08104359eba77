"""Label encoding. A label is a class's zero-based rank by descending frequency, not its rating."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.errors import LabelError


def class_index(labels: Sequence[str], column: str = "stars") -> Column:
    """Return the index of each row's class in ``labels``, or null if it is not found."""
    position = F.array_position(
        F.lit(list(labels)).cast("array<string>"), F.col(column)
    )
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def label_column(labels: Sequence[str], column: str = "stars") -> Column:
    """Return the class index as the ``label`` column that Spark ML trains on."""
    return class_index(labels, column).cast("double").alias("label")


def label_index(examples: DataFrame) -> DataFrame:
    """Return one row per rating with its ``label`` and ``n_examples``, breaking ties lexicographically."""
    counts = examples.groupBy("stars").agg(F.count("*").alias("n_examples"))
    return counts.select(
        "stars", _frequency_rank(F.col("n_examples")).alias("label"), "n_examples"
    )


def encode_labels(
    df: DataFrame, labels: Sequence[str], strict: bool = False
) -> DataFrame:
    """Add ``label`` and a ``status`` of ok, missing or unseen. If ``strict``, raise unless all rows are ok."""
    status = (
        F.when(F.col("stars").isNull(), "missing")
        .when(F.col("label").isNull(), "unseen")
        .otherwise("ok")
    )
    encoded = df.withColumn("label", label_column(labels)).withColumn("status", status)
    if strict and (
        invalid_row := encoded.filter("status != 'ok'")
        .select("stars", "status")
        .first()
    ):
        raise LabelError(
            f"cannot encode {invalid_row.status} rating {invalid_row.stars!r}"
        )
    return encoded


def compare_label_orders(pooled_examples: DataFrame) -> DataFrame:
    """Compare each rating's label across the training, test and pooled data."""
    n_train = F.col("n_train")
    n_test = F.col("n_test")
    return (
        pooled_examples.groupBy("stars")
        .agg(
            F.count_if(F.col("model_set") == "train").alias("n_train"),
            F.count_if(F.col("model_set") == "test").alias("n_test"),
        )
        .withColumns(
            {
                "train_label": _frequency_rank(n_train),
                "test_label": _frequency_rank(n_test),
                "pooled_label": _frequency_rank(n_train + n_test),
            }
        )
        .withColumn("agrees", F.expr("coalesce(train_label = test_label, false)"))
    )


def _frequency_rank(count: Column) -> Column:
    """Rank ratings by descending count. The unpartitioned window holds at most five rows, one per rating."""
    rank = F.row_number().over(Window.orderBy(count.desc(), "stars")) - 1
    return F.when(count > 0, rank.cast("double"))
