"""Corpus pipeline from raw documents to token ids: quality filter, deduplicate, redact, mix and tokenize.

Every stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input columns,
including any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from stargauge.llm import queries
from stargauge.llm.mixing import assign_cyclic_weights, apply_mixture_plan, plan_mixture
from stargauge.llm.near_duplicates import drop_near_duplicates
from stargauge.llm.secret_ledger import BlobLedger
from stargauge.sources.storage import Scratch, materialize, new_work_folder
from stargauge.sources.tables import read_text_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the dataset's quality classifier.

    Identical texts get the same score. Null text is treated as empty.
    """
    return docs.filter(
        queries.fit_quality_classifier(spark, sf_dir).score("text")
        >= queries.QUALITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the lowest id in each group.

    Documents with no words are kept.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    return BlobLedger(spark, new_work_folder(spark, "ledger")).redact(
        docs, length_col="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights of 5, 2 and 1, assigned cyclically.

    Null counts as a source. Repeated documents keep their id.
    """
    return apply_mixture_plan(
        docs, plan_mixture(docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE ``ids``, token count and round-trip digests. Null text is treated as empty."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", deduplicate),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents.

    Each stage's output is materialized to shared storage and deleted once the next stage completes.
    """
    docs = read_text_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            scratch.clear(but=docs)
        return scratch.keep(docs)
