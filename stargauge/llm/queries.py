"""Queries that apply each operator to a full dataset table, as functions of ``(spark, data_dir)``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.byte_pairs import BytePairCodec, encode_texts
from stargauge.llm.class_ngrams import ClassBigramModel
from stargauge.llm.compression_quality import CompressionClassifier
from stargauge.llm.mixing import assign_cyclic_weights, plan_mixture
from stargauge.llm.near_duplicates import find_near_duplicate_groups
from stargauge.llm.permutation_index import PermutationIndex
from stargauge.llm.quality_rules import evaluate_quality_rules
from stargauge.llm.secret_ledger import BASE_RULES, BlobLedger
from stargauge.llm.sharding import assign_shards
from stargauge.llm.signatures import MinHash
from stargauge.llm.toxicity import ToxicityClassifier
from stargauge.sources.storage import new_work_folder
from stargauge.sources.tables import read_table, read_text_table

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates at 80% Jaccard similarity of four-word shingles, keeping the lowest id."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Fit a compression classifier on the dataset, holding out a quarter of the labels."""
    labels = _read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return CompressionClassifier.fit(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, with a holdout flag."""
    score = fit_quality_classifier(spark, data_dir).score("text")
    return _predict_holdout(
        _read_documents(spark, data_dir),
        _is_quality_holdout(),
        score,
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, with a holdout flag."""
    docs = _read_documents(spark, data_dir)
    is_holdout = _assign_fold(5) == 0
    classifier = ToxicityClassifier.fit(
        docs, _read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _predict_holdout(
        docs, is_holdout, classifier.score("text"), TOXICITY_THRESHOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram (``base_score``) and class bigram models.

    The models are trained on 90% of the documents.
    """
    docs = _read_documents(spark, data_dir)
    is_holdout = _assign_fold(10) == 0
    model = ClassBigramModel.fit(docs.filter(~is_holdout))
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each embedding whose id is a multiple of 100."""
    embeddings = _read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with cyclic source weights 5, 2, 1 and at most three epochs."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    n_sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and fits its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality_rules(_read_documents(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of base rule findings."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    ledger = BlobLedger(spark, new_work_folder(spark, "ledger"))
    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def load_byte_pair_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50,000-token byte-level BPE codec from a directory, defaulting to ``$TOKENIZER_DIR``."""
    return BytePairCodec.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's BPE ``ids``, token count, and digests of the ids and the decoded text."""
    return encode_texts(docs, load_byte_pair_codec(), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE ids and decoded text."""
    return encode_with_digests(_read_documents(spark, data_dir)).drop("ids")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 24 shuffled shards balanced by row count."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(records, N_SHARDS, order=records.columns)
    return sharded.select(*records.columns, strategy, "shard", "slot", grown_shard)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id`` as a string. Null ids get -1 and are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(-1))


def _is_quality_holdout() -> Column:
    return _assign_fold(4) == 2


def _predict_holdout(
    docs: DataFrame, is_holdout: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
