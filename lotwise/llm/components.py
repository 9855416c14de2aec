"""Connected components of a large graph, with DataFrame operations only.

Alternating star contraction: every pass rewires each node to the smallest
node it can see, so long chains shrink by a constant factor and the number
of passes grows with the logarithm of the longest chain. Nothing but a
count and a checksum of the edges reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.session import checkpoint_root


def _rewire(edges: DataFrame, to_larger: bool) -> DataFrame:
    """One star pass over edges (a > b): neighbours of each node move to its smallest neighbour.

    ``to_larger`` moves the larger neighbours (large star), else the smaller
    ones and the node itself (small star).
    """
    seen = edges if not to_larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Written out, so that the join below shuffles both sides itself and
    # adaptive execution can split the partition of a hub node.
    lowest = seen.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
    joined = seen.join(lowest, "a")
    if to_larger:
        moved = joined.filter(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.least("a", "low").alias("b"))
    else:
        moved = joined.filter(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of an undirected graph with the smallest node it reaches.

    Returns ``node, component`` for nodes that have an edge to another node;
    isolated nodes, self loops and edges with a NULL end give no row (their
    component is the node itself). Repeated edges are harmless.
    """
    checkpoint_root(edges.sparkSession)
    current = (edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
               .select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
               .distinct().checkpoint())
    state = None
    while True:
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        current = _rewire(_rewire(current, to_larger=True), to_larger=False).checkpoint()
