"""Connected components of a link table, as rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.texts import saved


def _towards_lowest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours at the lowest node around each node.

    With ``larger_only`` each node passes its lowest neighbour to the larger
    ones; otherwise each node and its smaller neighbours move to the lowest.
    The lowest node comes from an aggregate and a join, so a node with very
    many links is combined before the shuffle and split by the join.
    """
    if larger_only:
        around = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
    else:
        around = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    lowest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = around.join(lowest, "u")
    if larger_only:
        found = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        found = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(lowest)
    return found.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every linked node except the roots themselves.

    ``links`` has two bigint columns ``a`` and ``b``.  The root is the smallest
    node of the component.  The links shrink towards one star per component in
    a number of rounds that grows with the logarithm of its length.
    """
    links = saved(links.where("a <> b").distinct())
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        links = saved(_towards_lowest(_towards_lowest(links, True), False))
