"""Connected components of a table of links, by alternating large-star and small-star steps.

Every step only hangs nodes on the smallest neighbour they know, so it needs one minimum and one join. A node with
very many links is summed up before the shuffle, and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.llm.common import staged


def _hang(links: DataFrame) -> DataFrame:
    """Links ``a`` > ``b`` as stars: ``a`` and its smaller neighbours point to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least.select("a", F.col("m").alias("b"))).distinct()


def _gather(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours point to the smallest node that it knows, itself included."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (the smallest node reachable) for all nodes but these smallest ones.

    ``links`` has two columns of integer nodes; their order, repeats and links of a node to itself do not matter.
    """
    first, second = (F.col(c) for c in links.columns[:2])
    links = links.where(first != second)
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct()
    state = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = staged(links, "components")
    before = state(links)
    while True:
        links = staged(_hang(_gather(links)), "components")
        after = state(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
