"""Influence in a graph of references: a score that flows along its links.

A reader follows a link with probability ``DAMPING``, chosen by weight, and
otherwise, or where no link leads on, goes to any node.  The score is the share
of time spent at each node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
PRECISION = 1e-12


def influence_scores(nodes: DataFrame, links: DataFrame, workspace: str) -> DataFrame:
    """Scores of all ``nodes`` (distinct ``node``) over ``links`` (``source, target, weight``); they add up to 1.

    Links join distinct pairs of different nodes with weights above 0.  Every
    step writes its scores under ``workspace``, so plans stay short and a lost
    executor repeats one step at most.  A step moves ``received``, what links
    bring to a node; the rest of the score is the same for all nodes.
    """
    spark = nodes.sparkSession
    total = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = links.join(total, "source").select("source", "target", (DAMPING * F.col("weight") / F.col("total")).alias("share"))
    shares.write.parquet(f"{workspace}/shares")
    shares = spark.read.parquet(f"{workspace}/shares")

    start = nodes.select("node", F.lit(0.0).alias("received"), F.lit(0.0).alias("before"))
    start.write.parquet(f"{workspace}/step-0")
    scores = spark.read.parquet(f"{workspace}/step-0")
    count = scores.count()
    base, change, step = 1 / max(1, count), 1.0, 0
    while change > PRECISION:
        step += 1
        passed = scores.join(shares, scores.node == shares.source).groupBy("target").agg(
            F.sum((F.col("received") + base) * F.col("share")).alias("now")
        )
        moved = scores.join(passed, scores.node == passed.target, "left").select(
            "node", F.coalesce("now", F.lit(0.0)).alias("received"), F.col("received").alias("before")
        )
        moved.write.parquet(f"{workspace}/step-{step}")
        scores = spark.read.parquet(f"{workspace}/step-{step}")
        received, change = scores.agg(
            F.coalesce(F.sum("received"), F.lit(0.0)), F.coalesce(F.sum(F.abs(F.col("received") - F.col("before"))), F.lit(0.0))
        ).first()
        base = (1 - received) / max(1, count)
    return scores.select("node", (F.col("received") + base).alias("score"))
