"""Connected components of links that are too many for one machine.

Links are rewired towards the smallest id around them, in two alternating
steps that never make more links than there were, until every id points
straight at the smallest one of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.store import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of an id at the smallest id among it and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .filter("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point an id and its smaller neighbours at the smallest of them. ``b < a`` in all links."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    rewired = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
    return rewired.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller id."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def partial_components(links: DataFrame) -> DataFrame:
    """``id, component`` after one pass, for callers who go on adding links.

    Ids with the same component are connected; connected ids may still have
    different ones.
    """
    once = stored(_small_star(_large_star(_oriented(links))), "links")
    return once.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``); the component is its smallest id.

    Links may repeat, point either way or point at themselves. Ids that are the
    smallest of their component, or have no link but to themselves, are left out.
    """
    now = _oriented(links)
    while True:
        now = stored(_small_star(_large_star(now)), "links")
        # Settled when every id points at one other, which itself points nowhere.
        ends = now.groupBy("a").agg(F.count("*").alias("n"))
        loose = now.select(F.col("b").alias("a")).join(ends, "a", "left_semi").limit(1).unionByName(ends.filter("n > 1").select("a").limit(1))
        if loose.isEmpty():
            return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
