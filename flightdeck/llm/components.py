"""Connected components of a graph that lies in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (longs ``a, b``); nodes share a root if links join them.

    Each round, every node follows its neighbour of least rank, ranks being drawn anew, and
    links are redrawn between the nodes followed.  That leaves a fraction of the nodes, so
    rounds grow with the logarithm of the longest chain.
    """
    followed = []
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        rank = F.xxhash64("node", F.lit(len(followed)))
        nodes = links.selectExpr("a node", "b other").union(links.selectExpr("b node", "a other"))
        best = F.min(F.struct(F.xxhash64("other", F.lit(len(followed))).alias("rank"), "other"))
        parents = stored(
            nodes.groupBy("node").agg(best.alias("best"))
            .select("node", F.when(F.col("best.rank") < rank, F.col("best.other")).otherwise(F.col("node")).alias("root")),
            "followed",
        )
        followed.append(parents)
        a, b = parents.selectExpr("node a", "root ra"), parents.selectExpr("node b", "root rb")
        links = stored(
            links.join(a, "a").join(b, "b").where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(),
            "links",
        )
    if not followed:
        return links.selectExpr("a node", "b root")
    roots = followed.pop()
    while followed:
        last = roots.selectExpr("node root", "root last")
        roots = followed.pop().join(last, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
