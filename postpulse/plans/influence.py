"""Which communities the forum's posts lead readers to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import community_mentions
from postpulse.operators.influence import influence_scores
from postpulse.plans import sqlparts as q
from postpulse.session import new_workspace
from postpulse.sources import tables


def community_references(posts: DataFrame) -> DataFrame:
    """Distinct posts of each community that reference each other one: ``source, target, weight``.

    Names are compared in lower case.  Repeated landings of a post count once.
    """
    referenced = F.array_distinct(F.transform(community_mentions("selftext"), F.lower))
    found = posts.select(F.lower("community").alias("source"), F.explode(referenced).alias("target"), "post_id").distinct()
    return found.groupBy("source", "target").agg(F.count("*").alias("weight"))


def community_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities with the posts that reference them and their influence.

    References from influential communities count for more; those of a
    community to itself count for nothing, but make it appear in the result.
    """
    workspace = new_workspace(spark, "community_influence")
    posts = tables.feed_posts(spark, tables_dir)
    community_references(posts).write.parquet(f"{workspace}/references")
    found = spark.read.parquet(f"{workspace}/references")
    links = found.where("source <> target")
    nodes = posts.select(F.lower("community").alias("node")).union(found.select("target")).distinct()
    scores = influence_scores(nodes, links, workspace)
    counts = links.groupBy("target").agg(F.sum("weight").alias("references"))
    return scores.join(counts, scores.node == counts.target, "left").select(
        F.col("node").alias("community"), F.coalesce("references", F.lit(0)).cast("long").alias("references"), "score"
    )


# Reference SQL (DuckDB) of the weighted links between communities.
COMMUNITY_REFERENCES_SQL = f"""
SELECT source, target, count(DISTINCT post_id)::BIGINT AS weight
FROM (SELECT lower(community) AS source, unnest({q.communities('selftext')}) AS name, post_id FROM feed_posts),
     LATERAL (SELECT lower(name) AS target)
GROUP BY source, target
"""
