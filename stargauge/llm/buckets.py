"""Bucket near-duplicate candidates and cover their pairs with bounded tiles, without enumerating the pairs.

A *members* table has ``bucket``, ``band``, ``node``, the node's ``weight`` and the bucket's ``hub``.
A *tiles* table has ``tile``, ``band``, ``node``, the ``root`` of the node's current connected component, and
``is_left`` and ``is_right`` flags. A tile's candidate pairs are left and right nodes with different roots.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_text_slices,
)
from stargauge.llm.components import with_roots
from stargauge.llm.signatures import MinHash
from stargauge.sources.storage import materialize

# A pair that collides in several bands is compared only in the first. This marks tiles exempt from that rule.
ANY_BAND = -1

# Fixed weight added to each node's shingle count, to bound the number of pairs in a block of short texts.
_NODE_WEIGHT = 1_000


def build_band_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each non-singleton MinHash LSH bucket, with the minimum node as its hub."""
    band_hashes = (
        F.xxhash64(
            F.lit(band),
            F.substring("signature", band * minhash.band_rows + 1, minhash.band_rows),
        )
        for band in range(minhash.n_bands)
    )
    members = nodes.select(
        "node",
        _node_weight(),
        F.posexplode(F.array(*band_hashes)).alias("band", "bucket"),
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("n_members")
    )
    return members.join(
        materialize(buckets.filter("n_members > 1").drop("n_members")), "bucket"
    )


def build_rare_shingle_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Bucket nodes by their rarest shingles using prefix filtering (Xiao et al., WWW 2008).

    Every matching pair shares a bucket. Each text's shingles are ordered rarest first. Those before the
    first shared shingle belong to only one of the two texts, which bounds their similarity. This prunes
    texts that share only boilerplate, however many there are. The hub is the member with the fewest
    shingles ranked before the bucket's shingle.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingle_sets = minhash.hashed_sets(batch["text"])
            parent_rows = batch.select(["node", "n_shingles"]).take(
                offsets_to_parent_indices(
                    lengths_to_offsets(list(map(len, shingle_sets)))
                )
            )
            yield parent_rows.append_column(
                "bucket", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    shingles = materialize(
        nodes.mapInArrow(explode_shingles, "node long, n_shingles long, bucket long")
    )
    ranked = shingles.join(
        materialize(shingles.groupBy("bucket").count()), "bucket"
    ).withColumn(
        "n_rarer",
        F.row_number().over(Window.partitionBy("node").orderBy("count", "bucket")) - 1,
    )
    size = F.col("n_shingles")
    max_overlap = F.col("n_shingles") - F.col("n_rarer")
    members = materialize(
        ranked.filter((F.col("count") > 1) & minhash.similar(max_overlap, size))
    )
    hubs = materialize(
        members.groupBy("bucket").agg(F.min(F.struct("n_rarer", "node")).alias("hub"))
    )
    members = members.join(hubs, "bucket").filter(
        minhash.similar(max_overlap, size + F.col("hub.n_rarer"))
    )
    hub = F.col("hub.node").alias("hub")
    band = F.lit(ANY_BAND).alias("band")
    return members.select("bucket", band, "node", _node_weight(), hub)


def build_hub_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that pair each hub with the members of its buckets, one block of members per tile."""
    hub_edges = members.filter("node != hub").select("hub", "node", "weight").distinct()
    hubs = materialize(
        hub_edges.groupBy("hub").agg(
            F.ceil(F.sum("weight") / block_weight).alias("n_blocks")
        )
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    assignments = hub_edges.join(hubs, "hub").select(
        "hub", "node", _assign_block("n_blocks").alias("block")
    )
    return assignments.union(hubs.select("hub", "hub", all_blocks)).select(
        F.concat_ws(":", "hub", "block").alias("tile"),
        F.lit(ANY_BAND).alias("band"),
        "node",
        F.col("node").alias("root"),
        (F.col("node") == F.col("hub")).alias("is_left"),
        (F.col("node") != F.col("hub")).alias("is_right"),
    )


def find_unresolved_buckets(
    members: DataFrame, roots: DataFrame, block_weight: int
) -> DataFrame:
    """Return the buckets whose non-hub members span more than one connected component.

    The largest component by weight is ``main_root`` and needs ``n_main`` blocks; the rest need ``n_other``.
    """
    largest_component = F.max(F.struct("weight", "root"))
    return (
        with_roots(members.filter("node != hub"), roots)
        .groupBy("bucket", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            largest_component["root"].alias("main_root"),
            F.ceil(largest_component["weight"] / block_weight).alias("n_main"),
            F.ceil(
                (F.sum("weight") - largest_component["weight"]) / block_weight
            ).alias("n_other"),
        )
        .filter("n_other > 0")
    )


def build_remaining_tiles(
    members: DataFrame, roots: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Build tiles that cover the cross-component pairs in the buckets from ``find_unresolved_buckets``.

    Blocks of a bucket's largest component are numbered last and paired only with other components' blocks.
    """
    in_main = F.col("root") == F.col("main_root")
    n_other = F.col("n_other")
    block = F.when(in_main, n_other + _assign_block("n_main")).otherwise(
        _assign_block("n_other")
    )
    n_paired_blocks = F.when(in_main, n_other).otherwise(n_other + F.col("n_main"))
    assignments = with_roots(
        members.filter("node != hub").join(buckets, "bucket"), roots
    ).withColumn("block", block)
    return assignments.withColumn(
        "met", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    ).select(
        F.concat_ws(
            ":", "bucket", F.least("block", "met"), F.greatest("block", "met")
        ).alias("tile"),
        "band",
        "node",
        "root",
        (F.col("block") <= F.col("met")).alias("is_left"),
        (F.col("block") >= F.col("met")).alias("is_right"),
    )


def _node_weight() -> Column:
    return (F.col("n_shingles") + _NODE_WEIGHT).alias("weight")


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_blocks_col))
