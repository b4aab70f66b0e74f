"""What the forum talks about, and how each topic grows or fades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import word_tokens
from postpulse.operators.dedup import latest_per_key
from postpulse.operators.topics import typical_words, with_topics
from postpulse.operators.words import remove_stop_words
from postpulse.session import new_workspace
from postpulse.sources import tables


def post_words(feed: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per post id the UTC ``day`` of its first landing and the ``words`` of its latest body, stop words left out."""
    first = F.min_by("fetched_at", "fetch_seq").alias("first_landed")
    latest = latest_per_key(feed, "post_id", "fetch_seq", ["post_id", "selftext"], [first])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("first_landed") / 86_400).cast("int"))
    # A null beside the words keeps posts without any; the list leaves it out again.
    words = F.explode(F.concat(F.array(F.lit(None).cast("string")), word_tokens("selftext"))).alias("word")
    kept = remove_stop_words(latest.select("post_id", day.alias("day"), words), stop_words)
    return kept.groupBy("post_id", "day").agg(F.collect_list("word").alias("words"))


def run_topic_trends(spark: SparkSession, feed: DataFrame, stop_words: DataFrame, out_dir: str) -> DataFrame:
    """Find topics and write three tables under ``out_dir``.

    ``posts`` holds the topic of each post, ``typical_words`` what a topic is
    about, and ``days`` its posts per day of first landing.  Returns ``post_id, topic``.
    """
    post_words(feed, stop_words).write.parquet(f"{out_dir}/words")
    with_topics(spark.read.parquet(f"{out_dir}/words")).write.parquet(f"{out_dir}/posts")
    posts = spark.read.parquet(f"{out_dir}/posts")
    typical_words(posts).write.parquet(f"{out_dir}/typical_words")
    posts.where("topic is not null").groupBy("topic", "day").agg(F.count("*").alias("posts")).write.parquet(f"{out_dir}/days")
    return posts.select("post_id", "topic")


def topic_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic of every post in the landed feed; null for posts without words."""
    feed, stop_words = tables.feed_posts(spark, tables_dir), tables.stop_words(spark, tables_dir)
    return run_topic_trends(spark, feed, stop_words, new_workspace(spark, "topics"))
