"""Following "points to one other row" references: prerequisite chains, wait chains.

Each node has at most one successor (a course names one prerequisite, a
session waits on one other session), so the graph is a set of chains that may
end in a cycle.  ``follow_chains`` finds each node's end and ``cycle_members`` the
nodes on cycles, both with one row per node; ``chain_closure`` lists every (node,
reached node, fewest steps) pair.  All use pointer doubling: round k reaches 2^k
steps far, so the rounds grow with the logarithm of the longest chain.
Each round's tables are checkpointed into ``spark.checkpoint.dir`` so lineage
stays short and a lost executor only repeats one round.

Group columns (for example one database snapshot) keep separate graphs apart;
all joins are on (group, node), so work spreads over every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academica.session import checkpoint_root


def chain_closure(edges: DataFrame, src: str, dst: str, group: list[str] | None = None
                  ) -> DataFrame:
    """All (group..., node, reached, depth) pairs with depth the fewest steps (>= 1).

    ``edges`` holds one row per (group, src) with a non-NULL ``dst``.  On a
    cycle a node reaches itself, at depth equal to the cycle length.
    """
    g = list(group or [])
    checkpoint_root(edges.sparkSession)
    step_edges = (edges.filter(F.col(dst).isNotNull())
                  .select(*g, F.col(src).alias("node"), F.col(dst).alias("via")))
    pairs = step_edges.select(*g, "node", F.col("via").alias("reached"),
                              F.lit(1).alias("depth")).checkpoint()
    jump = step_edges.checkpoint()          # node -> its 2^k-th successor
    known = pairs.count()
    step = 1
    while known:
        # Pairs at depth step+1 .. 2*step: walk 2^k steps, then up to 2^k more.
        further = (jump.join(pairs.withColumnRenamed("node", "via")
                             .withColumnRenamed("depth", "d2"), [*g, "via"])
                   .select(*g, "node", "reached", (F.col("d2") + step).alias("depth")))
        grown = (pairs.unionByName(further)
                 .groupBy(*g, "node", "reached").agg(F.min("depth").alias("depth"))
                 .checkpoint())
        count = grown.count()
        pairs = grown
        if count == known:
            break
        known = count
        jump = _double(jump, g)
        step *= 2
    return pairs


def _double(jump: DataFrame, g: list[str]) -> DataFrame:
    """node -> successor of its successor, within each group."""
    ahead = jump.select(*g, F.col("node").alias("via"), F.col("via").alias("next"))
    return jump.join(ahead, [*g, "via"]).select(*g, "node", F.col("next").alias("via")).checkpoint()


def follow_chains(edges: DataFrame, src: str, dst: str, group: list[str] | None = None) -> DataFrame:
    """One row per edge's node: (group..., node, at, steps, low, open).

    ``at`` is the end of the node's chain, the first node without a successor, and
    ``steps`` the way to it.  ``open`` marks nodes whose chain runs into a cycle;
    they have come ``steps`` far, the same for all of them.  ``low`` is the smallest
    node passed.  Each round doubles the way walked, and holds one row per node.
    """
    g = list(group or [])
    checkpoint_root(edges.sparkSession)
    paths = (edges.filter(F.col(dst).isNotNull())
             .select(*g, F.col(src).alias("node"), F.col(dst).alias("at"), F.lit(1).cast("long").alias("steps"),
                     F.col(dst).alias("low"), F.lit(True).alias("open")).checkpoint())
    walking = paths.count()
    while walking:
        paths = _walk_on(paths, g)
        # A chain of some length has nodes at every distance below it, so a round in
        # which no node reaches its end is the last one: the others never will.
        still = paths.filter("open").count()
        if still == walking:
            break
        walking = still
    return paths


def _walk_on(paths: DataFrame, g: list[str]) -> DataFrame:
    """Each path extended by the path of the node that it has come to."""
    ahead = paths.select(*g, F.col("node").alias("at"), F.col("at").alias("_at"),
                         F.col("steps").alias("_steps"), F.col("low").alias("_low"))
    return (paths.join(ahead, [*g, "at"], "left")
            .select(*g, "node", F.coalesce("_at", "at").alias("at"),
                    (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
                    F.least("low", "_low").alias("low"), F.col("_at").isNotNull().alias("open"))
            .checkpoint())


def cycle_members(edges: DataFrame, src: str, dst: str, group: list[str] | None = None) -> DataFrame:
    """(group..., node, cycle_size, cycle_min) for every node lying on a cycle.

    Nodes that never reach an end walk as many steps as their group has such nodes.
    By then all of them stand on a cycle, every node of a cycle is stood on, and a
    cycle's nodes have passed the whole of it.
    """
    g = list(group or [])
    paths = follow_chains(edges, src, dst, g).filter("open")
    walked = paths.agg(F.max("steps")).first()[0] or 0
    needed = paths.groupBy(*g).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    while walked < needed:
        paths = _walk_on(paths, g)
        walked *= 2
    on_cycle = paths.select(*g, F.col("at").alias("node")).distinct()
    members = paths.join(on_cycle, [*g, "node"], "left_semi").select(*g, "node", F.col("low").alias("cycle_min"))
    sizes = members.groupBy(*g, "cycle_min").agg(F.count("*").alias("cycle_size"))
    return members.join(sizes, [*g, "cycle_min"]).select(*g, "node", "cycle_size", "cycle_min")
