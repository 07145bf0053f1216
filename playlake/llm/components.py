"""Connected components of a graph by alternating star contraction, all as Spark aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes of `links` (a, b); a component is named by its smallest node.

    Large-star and small-star steps by turns (Kiveris et al., 2014): the number
    of rounds grows with the logarithm of the size, and each round's links are
    stored, so it starts from there again if executors are lost.
    """
    tidy = lambda df: df.where("big > small").distinct()
    sign = lambda df: tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("big", "small"))).first())
    found = stored(tidy(links.select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small"))))
    before = sign(found)
    while True:
        both = found.select(F.col("big").alias("x"), F.col("small").alias("y")).union(found.select("small", "big"))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select(F.col("x").alias("centre"), F.least("x", "m").alias("m"))
        larger = tidy(both.join(least, F.col("x") == F.col("centre")).where("y > x").select(F.col("y").alias("big"), F.col("m").alias("small")))
        least = larger.groupBy(F.col("big").alias("centre")).agg(F.min("small").alias("m"))
        smaller = larger.join(least, F.col("big") == F.col("centre")).select(F.col("small").alias("big"), F.col("m").alias("small"))
        found = stored(tidy(smaller.union(least.select("centre", "m"))))
        after = sign(found)
        if after == before:
            return found.select(F.col("big").alias("node"), F.col("small").alias("component")).union(
                found.select("small", "small").distinct())
        before = after
