"""Resample whole documents to target source weights, meeting each word budget exactly where possible.

Each source is repeated in full as many times as its target allows. The remaining budget is solved as a
subset-sum problem over the source's document length histogram, and the required number of documents of
each length is selected in seeded hash order. One hash threshold per (source, length) stratum therefore
describes the whole mixture, so texts can be replicated or dropped map-side.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.randomness import SEED
from stargauge.llm.arrays import flatten_string_array, apply_text_udf
from stargauge.llm.rows import (
    with_join_hint,
    field,
    packed,
    repeat_rows,
    with_row_numbers,
)
from stargauge.sources.storage import materialize

# Initial and maximum word budget reserved for the knapsack solver. The maximum bounds its DP table size.
_FIRST_WINDOW = 1 << 12
MAX_KNAPSACK_WORDS = 1 << 22


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = SEED,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``seed`` and ``draw``
    (the seeded hash that determines sampling order) for each input row.

    The budget is ``budget_share`` of the total word count, split across sources by their ``weight`` in
    ``weights``. Each target is capped at ``max_repeats`` times the source size, and the excess is
    redistributed to the other sources. Null is treated as its own source, and sources without a positive
    weight get no budget. Null and empty texts have size 0 and are only included in full repeats of their
    source. Duplicate rows count as separate documents, empty input returns no rows, and other columns are
    ignored.
    """
    doc_sizes = docs.select(
        F.col(id_col).alias("doc_id"),
        _source_key(source_col).alias("key"),
        apply_text_udf(_count_words, text_col, "long").alias("size"),
        _sampling_hash(
            F.lit(seed), F.col(id_col), F.col(source_col), F.col(text_col)
        ).alias("draw"),
    )
    numbered_docs, _ = with_row_numbers(
        materialize(doc_sizes), ["key", "size", "draw", "doc_id"], "row"
    )
    histogram = numbered_docs.groupBy("key", "size")
    histogram = materialize(
        histogram.agg(F.count("*").alias("n_docs"), F.min("row").alias("first_row"))
    )

    weights = weights.groupBy(_source_key(source_col).alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = histogram.groupBy("key").agg(
        F.sum(F.col("size") * F.col("n_docs")).alias("source_size")
    )
    sources = materialize(
        sources.join(weights.filter("weight > 0"), "key", "left").fillna({"weight": 0})
    )
    quotas = histogram.join(_with_targets(sources, budget_share, max_repeats), "key")
    quota_fields = (
        "size long, source_size long, target double, repeats long, end_row long"
    )
    quotas = quotas.groupBy("key").applyInArrow(
        _allocate_source_quota, f"{field(histogram, 'key')}, {quota_fields}"
    )

    copies = F.col("repeats") + (F.col("row") < F.col("end_row")).cast("long")
    plan = numbered_docs.join(materialize(quotas), ["key", "size"])
    plan = plan.withColumns({"copies": copies, "seed": F.lit(seed)})
    return plan.select(
        "doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        "copies",
        "seed",
        "draw",
    )


def apply_mixture_plan(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Replicate or drop rows of ``docs`` according to their ``plan_mixture`` plan, preserving all columns.

    Texts are joined only to the plan's sampling thresholds, a table that scales with the number of sources
    and distinct lengths rather than the number of documents.
    """
    thresholds = materialize(_compute_sampling_thresholds(plan))
    n_thresholds, n_tied_strata = thresholds.agg(
        F.count("*"), F.count("n_tied")
    ).first()
    df = packed(
        docs,
        cell=_stratum_key(source_col, apply_text_udf(_count_words, text_col, "long")),
    )
    df = df.join(with_join_hint(thresholds, n_thresholds), "cell")
    row_hash = _sampling_hash(
        F.col("seed"), *(F.col("row")[name] for name in (id_col, source_col, text_col))
    )
    mixture = repeat_rows(df, F.col("repeats") + (row_hash < F.col("cut")).cast("long"))
    if n_tied_strata:
        tied_rows = df.filter(F.isnotnull("n_tied") & (row_hash == F.col("cut")))
        mixture = mixture.union(
            repeat_rows(tied_rows.dropDuplicates(["cell"]), F.col("n_tied"))
        )
    return mixture


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    sources = docs.select(source_col).distinct()
    numbered_sources, _ = with_row_numbers(
        sources, [F.asc_nulls_last(source_col)], "weight"
    )
    return numbered_sources.withColumn(
        "weight", F.lit(list(weights))[(F.col("weight") % len(weights)).cast("int")]
    )


def allocate_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return document counts per length (ascending) whose total word count is closest to ``budget``.

    Most of a large budget is allocated proportionally to preserve the length distribution, and the
    remainder is solved as a bounded knapsack. If the result misses the budget, the portion reserved for the
    knapsack grows on each retry, up to ``MAX_KNAPSACK_WORDS``.
    """
    length_gcd = max(int(np.gcd.reduce(lengths)), 1)
    min_error = min(budget % length_gcd, -budget % length_gcd)
    knapsack_words = _FIRST_WINDOW
    while True:
        allocation = _allocate_proportionally(
            lengths, counts, max(budget - knapsack_words, 0)
        )
        allocation += _solve_bounded_knapsack(
            lengths, counts - allocation, budget - int(allocation @ lengths)
        )
        if abs(budget - allocation @ lengths) <= min_error or knapsack_words >= min(
            budget, MAX_KNAPSACK_WORDS
        ):
            return allocation
        knapsack_words *= 4


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the same fraction of each length within ``budget``, carrying remainders to shorter lengths."""
    allocation = np.zeros_like(counts)
    total_words = int(counts @ lengths)
    cumulative_words = allocated_words = 0
    for index in np.flatnonzero(lengths)[::-1]:
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_words += length * count
        allocation[index] = min(
            count,
            (budget * cumulative_words // total_words - allocated_words) // length,
        )
        allocated_words += length * int(allocation[index])
    return allocation


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the allocation within ``counts`` whose total is closest to ``budget``, preferring the lower on ties."""
    max_words = budget + min(budget, int(lengths.max()))
    items = list(_binary_split_counts(lengths, counts, max_words))
    reachable = np.arange(max_words + 1) == 0
    last_item = np.zeros(max_words + 1, np.int32)
    for item_index, (length_index, n_docs) in enumerate(items):
        if reachable[budget]:
            break
        n_words = lengths[length_index] * n_docs
        new_sums = n_words + np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:])
        reachable[new_sums], last_item[new_sums] = True, item_index
    sums = np.flatnonzero(reachable)
    total_words = sums[np.abs(sums - budget).argmin()]
    allocation = np.zeros_like(counts)
    while total_words:
        length_index, n_docs = items[last_item[total_words]]
        allocation[length_index] += n_docs
        total_words -= lengths[length_index] * n_docs
    return allocation


def _binary_split_counts(
    lengths: np.ndarray, counts: np.ndarray, max_words: int
) -> Iterator[tuple[int, int]]:
    """Split each length's count into knapsack items of 1, 2, 4, ... documents, which can sum to any count."""
    for index in np.flatnonzero(lengths)[::-1]:
        remaining = min(counts[index], max_words // lengths[index])
        item_size = 1
        while remaining > 0:
            yield index, min(item_size, remaining)
            remaining = remaining - item_size
            item_size = 2 * item_size


def _allocate_source_quota(histogram: pa.Table) -> pa.Table:
    """Compute one source's quota for each document length.

    A source with ``n`` words has at most ``sqrt(2n)`` distinct lengths, so the group is small.
    """
    histogram = histogram.sort_by("size")
    lengths, counts, first_rows = (
        np.asarray(histogram[name]) for name in ("size", "n_docs", "first_row")
    )
    repeats, remainder = divmod(
        round(histogram["target"][0].as_py()),
        max(histogram["source_size"][0].as_py(), 1),
    )
    quotas = histogram.select(["key", "size", "source_size", "target"])
    quotas = quotas.append_column("repeats", pa.array(np.full(len(quotas), repeats)))
    return quotas.append_column(
        "end_row", pa.array(first_rows + allocate_budget(lengths, counts, remainder))
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by splitting the budget by weight, redistributing until no more sources reach their cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget_share
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight.cast("double"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _compute_sampling_thresholds(plan: DataFrame) -> DataFrame:
    """Compute the base copy count (``repeats``) and hash threshold (``cut``) for each stratum (``cell``).

    Rows that hash below the threshold get an extra copy. Duplicate rows share a hash, so if the threshold
    splits a set of duplicates, ``n_tied`` records how many of them also get an extra copy.
    """
    df = plan.select(
        _stratum_key("source", F.col("size")).alias("cell"), "seed", "copies", "draw"
    )
    first_unsampled = F.min(
        F.struct(F.col("copies").alias("repeats"), F.col("draw").alias("cut"))
    )
    thresholds = df.groupBy("cell", "seed").agg(first_unsampled.alias("first"))
    thresholds = materialize(thresholds.select("cell", "seed", "first.*"))
    tied_rows = (
        df.withColumnRenamed("draw", "cut")
        .join(thresholds, ["cell", "cut"])
        .filter("copies > repeats")
    )
    return thresholds.join(
        tied_rows.groupBy("cell").agg(F.count("*").alias("n_tied")), "cell", "left"
    )


def _source_key(source_col: str) -> Column:
    """Build a null-safe join key for the source."""
    return F.struct(F.col(source_col).alias("source"))


def _stratum_key(source_col: str, size: Column) -> Column:
    """Hash a source and document length into a fixed-width key."""
    return F.xxhash64(source_col, F.isnull(source_col), size)


def _sampling_hash(
    seed: Column, doc_id: Column, source: Column, text: Column
) -> Column:
    return F.xxhash64(seed, doc_id, F.xxhash64(source, F.isnull(source), text))


def _count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    offsets, data = flatten_string_array(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    can_start_word = np.append(True, ~in_word)
    can_start_word[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(in_word & can_start_word[:-1]), offsets)
    )
