"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawnstorm.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) of every node of ``links``, which has two integer columns, ``a`` and ``b``.

    The component is named by its least node. Every round hangs each node's
    neighbours on the least of them, first the greater ones, then the smaller
    (alternating stars), so the number of rounds grows with the logarithm of
    the longest path. No node's neighbours are ever gathered in one row.
    """
    edges = scratch.save(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    size = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = scratch.save(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        new = scratch.save(small.filter("u <> v").distinct())
        now = new.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).head()
        scratch.drop(large)
        scratch.drop(edges)
        edges = new
        if now == size:
            break
        size = now
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
