"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.sources.storage import Scratch, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges_df`` has two integer columns. Every step is an aggregation and a join, so adjacency lists are
    never built, and the edge count never grows. Each iteration is checkpointed to shared storage,
    replacing the previous checkpoint.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    with Scratch(edges_df.sparkSession) as scratch:
        edges_df = materialize(edges_df.filter("node != root").distinct())
        while not _is_star_forest(edges_df):
            edges_df = materialize(_small_star(_large_star(edges_df)))
            scratch.clear(but=edges_df)
        return scratch.keep(edges_df)


def with_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself if it is not in ``roots_df``."""
    return df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _get_min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    """Return the minimum neighbour of each ``node``.

    The result is materialized because Spark only splits a skewed join if no aggregation shares its shuffle.
    """
    return materialize(
        edges_df.groupBy(F.col("node").alias(join_key)).agg(
            F.min("root").alias("lowest")
        )
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = edges_df.join(_get_min_neighbours(edges_df, "root"), "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_get_min_neighbours(edges_df, "node"), "node")
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n_links")
    )
    return degrees_df.filter("has_root = 1 AND n_links > 1").count() == 0
