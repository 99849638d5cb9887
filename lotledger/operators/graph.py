"""Connected components of a graph held in a DataFrame, and the join they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.session import stored_table


def spread_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on columns of the same name, whose values may be NULL and may be very frequent on one side.

    Both sides are shuffled for this join alone, even if they are partitioned by
    ``on`` already: only then can adaptive execution split the tasks of a hot key.
    Each ``on`` column comes from the left side.
    """
    keys = [f"_on_{i}" for i in range(len(on))]
    right = right.withColumnsRenamed(dict(zip(on, keys))).withColumn("_right_spread", F.xxhash64(*keys))
    left = left.withColumn("_left_spread", F.xxhash64(*on))
    same = F.col("_left_spread") == F.col("_right_spread")
    for name, key in zip(on, keys):
        same = same & F.col(name).eqNullSafe(F.col(key))
    return left.join(right, same, how).drop("_left_spread", "_right_spread", *keys)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); nodes share a root if and only if edges connect them.

    The graph is contracted in rounds: every node joins the neighbour (or itself)
    that a hash of the round ranks first, and edges are redrawn between the nodes
    joined. A fixed share of the nodes vanishes each round whatever the graph's
    shape, so the rounds grow with the logarithm of the largest component. Nodes
    with many edges are reduced where the edges lie, before any shuffle. Edges
    from a node to itself and repeated edges change nothing.
    """
    def stored(df: DataFrame) -> DataFrame:
        return stored_table(df, "connected_components")

    loops = edges.where(F.col("a") == F.col("b")).select(F.col("a").alias("node"))
    edges = stored(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct())
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        turn = F.lit(len(joined))

        def rank(node: str):
            return F.struct(F.xxhash64(turn, node).alias("rank"), F.col(node).alias("node"))

        ways = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.a", "e.b")
        parents = stored(ways.groupBy("a").agg(F.min(rank("b")).alias("best"))
                         .select("a", F.least("best", rank("a"))["node"].alias("to")))
        joined.append(parents)
        half = spread_join(edges, parents, ["a"]).select(F.col("b").alias("a"), F.col("to").alias("other"))
        whole = spread_join(half, parents, ["a"]).where(F.col("to") != F.col("other"))
        edges = stored(whole.select(F.least("to", "other").alias("a"), F.greatest("to", "other").alias("b")).distinct())

    if not joined:
        return loops.distinct().select("node", F.col("node").alias("root"))
    # From the last round back, so that each round's join has only the nodes it still had.
    roots = joined.pop().select(F.col("a").alias("node"), F.col("to").alias("root"))
    while joined:
        step = joined.pop().select(F.col("a").alias("node"), F.col("to").alias("a"))
        roots = spread_join(step, roots.withColumnRenamed("node", "a"), ["a"], "left").select("node", F.coalesce("root", "a").alias("root"))
    return roots
