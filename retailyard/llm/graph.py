"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailyard.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every linked node but the roots.

    ``links`` has columns ``a`` and ``b``.  Alternates large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond"): each points a node's neighbours at the smallest of them, which
    never adds links and ends in one star per component after a number of
    steps that grows with the logarithm of its size.  Every step is written
    to the shared folder.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = _state(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", "low")))
        edges = stored(small.distinct(), "links")
        before, seen = seen, _state(edges)
        if seen == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
