"""Connected components of a large graph, one row per node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academica.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternates "large star" (hang larger neighbours on the smallest neighbour)
    and "small star" (hang smaller neighbours on it) until the links are stars.
    The number of rounds grows with the logarithm of the graph, each round is
    joins and aggregations on one node, and no round adds links.  Rounds are
    checkpointed.  Self links and repeated links are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                    .first())
        if now == state or now[0] == 0:
            break
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = (large.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
