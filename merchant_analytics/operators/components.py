"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchant_analytics.operators.common import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that is not itself the smallest: ``node`` and ``root``.

    ``links`` has the linked nodes in columns ``a`` and ``b``.

    Works in rounds until nothing changes.  In a round every node's larger
    neighbours are linked to its smallest neighbour, then its smaller
    neighbours are, which turns each component into a star around its smallest
    node in a number of rounds that grows with the logarithm of its size.
    Each round's links are stored, so no round depends on the tasks of others.
    A node with very many links is summed up by partial minima and joined in
    pieces, never gathered.
    """
    links = stored(_oriented(links), "links")
    while True:
        nearest = _both_ways(links).groupBy("a").agg(F.min("b").alias("least"))
        larger = (
            _both_ways(links).where("b > a").join(nearest, "a").select("b", F.least("a", "least").alias("a"))
        )
        large_star = _oriented(larger)
        least = large_star.groupBy("b").agg(F.min("a").alias("least"))
        joined = large_star.join(least, "b")
        small_star = joined.select("b", F.col("least").alias("a")).union(joined.where("a <> least").select(F.col("a").alias("b"), F.col("least").alias("a")))
        after = stored(_oriented(small_star), "links")
        if _summary(after) == _summary(links):
            return after.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        links = after


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from the smaller node ``a`` to the larger ``b``."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _summary(links: DataFrame) -> tuple[int, int]:
    """Number of links and a sum of their hashes: equal for equal sets of links."""
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b") % (1 << 31)).alias("hash")).first()
    return row["n"], row["hash"]
