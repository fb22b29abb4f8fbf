"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links``.

    ``links`` has two columns of one comparable type; their order does not matter, and
    links with a null end are passed over. Each pass ties larger neighbours to the
    smallest neighbour (large star), then smaller ones too (small star). Passes grow with
    the logarithm of the longest chain and go on until nothing changes. A node's
    smallest neighbour is found by aggregation before anything is joined, so a node with
    very many links is no single task's burden.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    down = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull())
    nodes = down.distinct().checkpoint()
    down, before = nodes.where("u <> v"), None
    while True:
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", "m")).distinct())
        down = small.checkpoint()
        now = tuple(down.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                             F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    found = down.select(F.col("u").alias("node"), F.col("v").alias("component"))
    ends = nodes.select("u").union(nodes.select("v")).distinct().select(F.col("u").alias("node"))
    return ends.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
