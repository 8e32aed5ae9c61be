"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint()


def components(edges: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """(node, root) for every node of ``edges`` (long columns u and v) that is not a root.

    The root is the smallest node of the component. Each round links a node's neighbours to
    the smallest of them: first the larger ones, then the smaller ones. The number of rounds
    grows with the logarithm of the longest path. Only minima are gathered per node, so a
    node with very many neighbours needs no large group. ``store`` writes the edges of each
    round to shared storage, which cuts lineage.
    """
    edges, before = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v"), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.join(least, F.col("u") == F.col("node"))
        large = large.select(F.when(F.col("v") > F.col("u"), F.col("v")).otherwise(F.col("u")).alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
        small = (large.join(least, F.col("u") == F.col("node"))
                 .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
                 .select(F.col("e.v").alias("u"), F.col("e.m").alias("v")))
        edges = store(small.where("u <> v").distinct())
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after
