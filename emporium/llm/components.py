"""Connected components of a graph that only exists as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.sources.files import SMALL_BATCH, scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: node, component. ``links`` has columns a and b.

    Alternates two steps until nothing changes: larger neighbours of a node, then smaller
    ones, are linked to its smallest neighbour instead. Each step is an aggregation, so a node
    with very many links is merged before it is shuffled.
    """
    links = scratch_table(_toward_smaller(links.select("a", "b")), "links", SMALL_BATCH)  # links may come from comparing long sets
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = _toward_smaller(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        met = links.join(least, "a")
        joined = met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
        links = scratch_table(_toward_smaller(joined), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def _toward_smaller(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
