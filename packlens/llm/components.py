"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.session import stage


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: nodes share a root exactly when links join them.

    In each round every node moves to the neighbour (or itself) that comes
    first in an order drawn anew for the round, and the links follow.  The
    graph shrinks by a constant factor a round, whatever its shape, so the
    number of rounds grows with the logarithm of its size.  Links are
    tables throughout, and each round is written to the shared work folder.
    """
    spark = links.sparkSession
    edges = stage(links.select("a", "b").where("a <> b").distinct(), "components")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        if len(moves) >= max_rounds:
            raise RuntimeError("the links did not contract; is the input changing between reads?")
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(moves)), c).alias("r"), c.alias("n"))
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        moved = stage(
            both.groupBy("node")
            .agg(F.min(rank(F.col("other"))).alias("first"))
            .select("node", F.least(F.col("first"), rank(F.col("node")))["n"].alias("root")),
            "components",
        )
        moves.append(moved)
        a, b = moved.toDF("a", "ra"), moved.toDF("b", "rb")
        edges = stage(
            edges.join(a, "a").join(b, "b").where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(),
            "components",
        )
    if not moves:
        return spark.createDataFrame([], "node bigint, root bigint")
    out = moves[0]
    for later in moves[1:]:
        step = later.toDF("root", "next")
        out = out.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return out
