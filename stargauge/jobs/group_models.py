"""Compare per-group rating classifiers, such as one per product category, with a global classifier.

Each group's classifier is trained as a distributed fit on its own partition of a staged table, so a large
group never runs in a single task. Models are persisted as they finish and then evaluated in one pass, so
their number is not limited. All classifiers share the label order, feature width and IDF of all examples.
"""

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stargauge.execution import run_concurrently
from stargauge.operators.cleaning import TextCleaner
from stargauge.operators.evaluation import accuracy_agg
from stargauge.operators.features import CorpusProfile, hash_terms
from stargauge.operators.labels import class_index
from stargauge.operators.network import Network, SparseRows
from stargauge.operators.splits import stage_term_counts
from stargauge.operators.training import TrainingSet
from stargauge.sources.models import (
    CATALOGUE_SCHEMA,
    to_catalogue,
    save_catalogue,
    save_model,
)
from stargauge.sources.storage import materialize, new_work_folder
from stargauge.sources.versioned import VersionedFolder

MIN_GROUP_EXAMPLES = 200

# Groups are disjoint, so concurrent fits use no more memory than a single fit on all examples.
_CONCURRENT_FITS = 16
_GROUPS_PER_PAGE = 1024
_TEXTS_PER_TASK = 100_000


def compare_group_models(
    train: DataFrame,
    test: DataFrame,
    cleaner: TextCleaner,
    output_path: str,
    group_col: str = "product_category",
    min_examples: int = MIN_GROUP_EXAMPLES,
) -> DataFrame:
    """Return the accuracy of the group model and the global model for each group of staged test examples.

    Groups with at least ``min_examples`` in ``train`` get a classifier, saved in ``<output_path>/groups``
    under the group's name. The classifier fitted on all examples is saved in ``<output_path>/global``.
    """
    spark = train.sparkSession
    width = CorpusProfile.of(train).longest
    group_sizes = train.groupBy(F.col(group_col).alias("trained_group")).agg(
        F.count("*").alias("n_train")
    )
    eligible = (
        group_sizes.dropna()
        .filter(F.col("n_train") >= min_examples)
        .orderBy(F.desc("n_train"))
    )
    # Partition by group number, because a group's name may not be a valid directory name.
    groups = materialize(
        eligible.withColumn("group_no", F.monotonically_increasing_id())
    )
    numbered = train.join(groups, F.col(group_col) == F.col("trained_group"), "left")
    examples = stage_term_counts(
        numbered.select("stars", "words", "group_no"), width, ["group_no"]
    )
    training = TrainingSet.prepare(examples, cleaner, width)

    fit_fns = [
        training.fit_compact,
        lambda: _fit_group_models(training, examples, groups),
    ]
    global_model, group_models = run_concurrently(
        spark, lambda fit_fn: fit_fn(), fit_fns
    )
    save_model(spark, global_model, f"{output_path}/global", overwrite=True)
    catalogue = save_catalogue(group_models, f"{output_path}/groups", overwrite=True)

    group_accuracies = _evaluate_group_models(
        test.withColumn("model_name", F.col(group_col)), catalogue, training
    )
    return (
        global_model.score(test)
        .groupBy(group_col)
        .agg(F.count("*").alias("n_test"), accuracy_agg().alias("global_accuracy"))
        .join(group_sizes, F.col(group_col).eqNullSafe(F.col("trained_group")), "left")
        .join(group_accuracies, F.col(group_col) == F.col("model_name"), "left")
        .select(
            group_col,
            F.zeroifnull("n_train").alias("n_train"),
            "n_test",
            F.col("model_name").isNotNull().alias("has_own_model"),
            "own_accuracy",
            "global_accuracy",
        )
    )


def _fit_group_models(
    training: TrainingSet, examples: DataFrame, groups: DataFrame
) -> DataFrame:
    """Fit one model per group on the examples with its ``group_no``, and return the staged catalogue."""
    spark = examples.sparkSession
    folder = VersionedFolder(spark, new_work_folder(spark, "models"), CATALOGUE_SCHEMA)

    def fit_group(group: Row) -> None:
        model = training.subset(
            examples.filter(F.col("group_no") == group.group_no), group.n_train
        ).fit_compact()
        folder.write(group.group_no, to_catalogue(spark, {group.trained_group: model}))

    for page in batched(groups.toLocalIterator(), _GROUPS_PER_PAGE):
        run_concurrently(spark, fit_group, page, _CONCURRENT_FITS)
    return folder.history()


def _evaluate_group_models(
    examples: DataFrame, catalogue: DataFrame, training: TrainingSet
) -> DataFrame:
    """Compute each model's accuracy on the examples with its ``model_name``, cogrouped in bounded blocks."""
    idf = training.space.idf

    def score_block(texts: pa.Table, model: pa.Table) -> pa.Table:
        network = Network(
            tuple(model["layers"][0].as_py()), model["weights"][0].values.to_numpy()
        )
        features = SparseRows.weigh(
            texts["indices"].combine_chunks(), texts["values"].combine_chunks(), idf
        )
        correct = network.raw_scores(features).argmax(axis=1) == np.asarray(
            texts["class_no"]
        )
        return texts.select(["model_name", "count"]).append_column(
            "correct", pa.array(correct)
        )

    hashed = hash_terms(examples, training.width).withColumn("tf", F.unwrap_udt("tf"))
    class_no = class_index(training.space.labels).alias("class_no")
    texts = hashed.select("model_name", class_no, "tf.indices", "tf.values")
    texts = materialize(texts.groupBy(*texts.columns).count())
    block_counts = texts.groupBy("model_name").agg(
        F.ceil(F.count("*") / _TEXTS_PER_TASK).alias("n_blocks")
    )
    block_counts = materialize(block_counts.join(catalogue, "model_name", "left_semi"))
    texts = texts.join(block_counts, "model_name").withColumn(
        "block", F.pmod(F.xxhash64("indices"), "n_blocks")
    )
    models = catalogue.join(block_counts, "model_name").select(
        "model_name",
        "layers",
        "weights",
        F.explode(F.expr("sequence(0, n_blocks - 1)")).alias("block"),
    )
    return (
        texts.groupBy("model_name", "block")
        .cogroup(models.groupBy("model_name", "block"))
        .applyInArrow(score_block, "model_name string, count bigint, correct boolean")
        .groupBy("model_name")
        .agg(F.expr("sum(if(correct, count, 0)) / sum(count)").alias("own_accuracy"))
    )
