"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(``item``, ``component``) for every item of the links (``a``, ``b``); ids are longs.

    The component is its smallest item. Each round links the larger neighbours of every
    item, then the smaller ones, to the smallest neighbour, until only stars are left; that
    takes a number of rounds that grows with the logarithm of the longest chain. Minima
    are aggregated before the shuffle, so an item with very many links does no harm.
    """
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = staged(edges, "links"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("item"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(small.union(least.select("u", "m")).distinct(), "links")
