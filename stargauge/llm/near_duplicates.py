"""Near-duplicate detection using MinHash LSH, Bayesian candidate pruning and exact set verification.

A bucket of ``m`` texts implies ``m * (m - 1) / 2`` candidate pairs, which are never fully materialized:

1. Texts with identical shingle sets are deduplicated into one node.
2. Each node is compared with the hub of each of its buckets. This connects most of a component in linear
   time.
3. Hot buckets that still hold many unlinked texts (e.g. because of a widely quoted passage) are rebucketed
   by each node's rarest shingles. This separates most nodes without separating any matching pair.
4. Buckets that still span multiple components are split into tiles, which compare all remaining
   cross-component pairs. Bucket sizes are not capped, so no edge that would change a component is lost.

A tile holds two blocks of bounded size. It compares signatures first, loads texts only for nodes with a
remaining candidate pair, and returns at most one edge per node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import (
    flatten_string_array,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
    sanitize_text,
)
from stargauge.llm.buckets import (
    ANY_BAND,
    build_band_buckets,
    build_hub_tiles,
    find_unresolved_buckets,
    build_rare_shingle_buckets,
    build_remaining_tiles,
)
from stargauge.llm.components import connected_components, with_roots
from stargauge.llm.rows import with_join_hint, field, replicate_documents
from stargauge.llm.signatures import MinHash
from stargauge.sources.storage import Scratch, materialize

# Limits a block to roughly 500 nodes or 500,000 shingles.
BLOCK_WEIGHT = 500_000

# Above this many blocks of unlinked nodes, rebucketing is cheaper than an all-pairs comparison.
HOT_BUCKET_BLOCKS = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_weight: int = BLOCK_WEIGHT,
    crowded_blocks: int = HOT_BUCKET_BLOCKS,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` for each row.

    Texts are compared without truncation. A text shorter than the shingle size has one shingle; a text that
    is null or has no words has none and matches nothing. Duplicate rows each produce an output row, and rows
    that share only an id are grouped by their own texts. Null ids sort last. Empty input returns no rows,
    and other columns are ignored. ``block_weight`` and ``crowded_blocks`` only affect performance.
    """
    with Scratch(docs.sparkSession) as scratch:
        groups = _assign_components(
            docs, minhash, id_col, text_col, block_weight, crowded_blocks
        )
        return scratch.keep(groups.drop("content"))


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups`` with all columns. Duplicate rows appear once."""
    with Scratch(docs.sparkSession) as scratch:
        groups = scratch.keep(
            _assign_components(
                docs, minhash, id_col, text_col, BLOCK_WEIGHT, HOT_BUCKET_BLOCKS
            )
        )
    copy_counts = groups.groupBy("doc_id", "content").agg(
        F.count("*").alias("n_rows"), F.max("kept").cast("int").alias("copies")
    )
    return replicate_documents(
        docs, F.col(id_col), F.xxhash64(sanitize_text(text_col)), copy_counts
    )


def _assign_components(
    docs: DataFrame,
    minhash: MinHash,
    id_col: str,
    text_col: str,
    block_weight: int,
    crowded_blocks: int,
) -> DataFrame:
    texts = docs.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    texts = texts.withColumn("content", F.xxhash64("text"))
    sketches = materialize(_compute_sketches(texts, minhash))
    nodes = materialize(_deduplicate_shingle_sets(sketches))
    members = materialize(build_band_buckets(nodes, minhash))
    candidates = materialize(
        _with_texts(nodes.join(members.select("node").distinct(), "node"), texts)
    )
    roots = _link_components(members, candidates, minhash, block_weight, crowded_blocks)

    components = with_roots(nodes.select("node", "digest", "doc_id"), roots)
    min_ids = materialize(
        components.groupBy("root").agg(F.min("doc_id").alias("least_id"))
    )
    min_ids = components.join(min_ids, "root").select("digest", "least_id")
    component_id = F.when(F.col("n_shingles") > 0, F.col("least_id")).otherwise(
        F.col("doc_id")
    )
    return sketches.join(min_ids, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "content",
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingle_sets = minhash.hashed_sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "content": batch["content"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": [
                        signature.tobytes()
                        for signature in minhash.signatures(shingle_sets)
                    ],
                }
            )

    schema = f"{field(texts, 'doc_id')}, content long, n_shingles long, digest binary, signature binary"
    return texts.mapInArrow(sketch_batches, schema)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Keep the row with the minimum id for each non-empty shingle set and assign it a node id."""
    min_id_row = F.min(
        F.struct(F.isnull("doc_id"), "doc_id", "content", "n_shingles", "signature")
    )
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(min_id_row.alias("first"))
        .select(
            "digest",
            "first.doc_id",
            "first.content",
            "first.n_shingles",
            "first.signature",
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join one text to each node, avoiding a shuffle of texts that share no bucket."""
    nodes = materialize(nodes)
    join_keys = nodes.select("node", F.col("doc_id").alias("node_id"), "content")
    node_texts = texts.join(
        with_join_hint(join_keys, join_keys.count()), "content"
    ).filter("doc_id <=> node_id")
    node_texts = node_texts.select("node", "text").dropDuplicates(["node"])
    return node_texts.join(nodes.select("node", "n_shingles", "signature"), "node")


def _link_components(
    members: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    block_weight: int,
    crowded_blocks: int,
) -> DataFrame:
    """Return the ``root`` of each linked ``node`` after checking all pairs that could merge two components."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _verify_candidate_pairs(tiles, candidates, minhash)

    roots = connected_components(find_edges(build_hub_tiles(members, block_weight)))
    buckets = materialize(find_unresolved_buckets(members, roots, block_weight))
    hot_buckets = buckets.filter(F.col("n_other") > crowded_blocks).select("bucket")
    if hot_buckets.count():
        hot_nodes = candidates.join(
            members.join(hot_buckets, "bucket").select("node").distinct(), "node"
        )
        rebucketed = materialize(build_rare_shingle_buckets(hot_nodes, minhash))
        roots = connected_components(
            roots.unionByName(find_edges(build_hub_tiles(rebucketed, block_weight)))
        )
        members = members.join(hot_buckets, "bucket", "left_anti").unionByName(
            rebucketed
        )
        buckets = materialize(find_unresolved_buckets(members, roots, block_weight))
    return connected_components(
        roots.unionByName(find_edges(build_remaining_tiles(members, roots, buckets)))
    )


def _verify_candidate_pairs(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Prune each tile's candidate pairs by signature, then verify the remaining pairs on their full texts."""
    pruned_schema = "tile string, node long, root long, partners array<int>"
    return (
        tiles.join(candidates.drop("text"), "node")
        .groupBy("tile")
        .applyInArrow(lambda tile: _prune_tile(tile, minhash), pruned_schema)
        .join(candidates.select("node", "text"), "node")
        .groupBy("tile")
        .applyInArrow(lambda tile: _verify_tile(tile, minhash), "node long, root long")
    )


def _prune_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return nodes with a candidate pair after pruning. ``partners`` indexes the result, sorted by node."""
    tile = tile.sort_by("node")
    roots = np.asarray(tile["root"])
    sizes = np.asarray(tile["n_shingles"])
    signatures = flatten_string_array(tile["signature"].combine_chunks())[1].reshape(
        len(tile), -1
    )
    pair_mask = np.asarray(tile["is_left"])[:, None] & np.asarray(tile["is_right"])
    left, right = np.nonzero(
        np.triu(pair_mask | pair_mask.T) & (roots[:, None] != roots)
    )

    size_mask = minhash.similar(
        np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
    )
    left, right = left[size_mask], right[size_mask]
    pair_idx = minhash.survivors(signatures, left, right)
    if (band := tile["band"][0].as_py()) != ANY_BAND:
        pair_idx = pair_idx[
            minhash.first_shared_band(signatures, left[pair_idx], right[pair_idx])
            == band
        ]

    node_idx, positions = np.unique(
        [left[pair_idx], right[pair_idx]], return_inverse=True
    )
    left, right = positions.reshape(2, -1)
    partners = to_list_array(
        lengths_to_offsets(np.bincount(left, minlength=len(node_idx))),
        right.astype(np.int32),
    )
    return (
        tile.select(["tile", "node", "root"])
        .take(node_idx)
        .append_column("partners", partners)
    )


def _verify_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return edges between a tile's components by exact Jaccard similarity, skipping already connected pairs."""
    tile = tile.sort_by("node")
    shingle_sets = minhash.exact_sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets, partners = flatten_list_array(tile["partners"])
    initial_roots = np.asarray(tile["root"])
    roots = initial_roots.copy()
    in_current_set = np.zeros(sizes.sum(), bool)
    for current in np.flatnonzero(np.diff(offsets)):
        candidates = partners[offsets[current] : offsets[current + 1]]
        candidates = candidates[roots[candidates] != roots[current]]
        if not len(candidates):
            continue
        in_current_set[shingle_sets[current]] = True
        is_shared = in_current_set[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        in_current_set[shingle_sets[current]] = False
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            minhash.similar(n_shared, sizes[current] + sizes[candidates] - n_shared)
        ]
        roots_to_merge = roots[np.append(matches, current)]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table(
        {
            "node": initial_roots[roots != initial_roots],
            "root": roots[roots != initial_roots],
        }
    )
