"""Connected components of a table of links, by Spark joins alone.

Large-star and small-star steps in turn (Kiveris et al., 2014): each links the
neighbours of a node to the smallest of them, until every component is a star
around its smallest member.  No step needs a component, or the neighbours of a
node, in one place; the number of rounds grows with the logarithm of the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.store import stored


def _toward_least(links: DataFrame) -> DataFrame:
    """Add ``least``: the smallest of each ``u`` and its neighbours ``v``."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least, "u").withColumn("least", F.least("u", "least"))


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every node of ``links`` (a, b) that is not the smallest of its component."""
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("u != v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_toward_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .filter("u != v").distinct())
        small = _toward_least(large)
        edges = stored(small.select("u", F.col("least").alias("v"))
                       .union(small.select(F.col("v").alias("u"), F.col("least").alias("v")))
                       .filter("u != v").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        before = state
