"""Topics on made-up posts whose groups are known, and on the landed feed."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from postpulse.operators import topics as operator
from postpulse.plans import topics
from postpulse.session import new_workspace
from postpulse.sources import tables
from postpulse.sources.schemas import FEED_POSTS


def landed(spark, posts):
    """Feed rows of ``(post_id, fetch_seq, day, selftext)``."""
    start = dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, "c", None, None, t, start + dt.timedelta(days=d), s) for p, s, d, t in posts], FEED_POSTS)


def test_groups_with_words_of_their_own_are_told_apart(spark):
    """Ten groups of 500 posts, each of 20 random words out of 200 that only its group uses."""
    chosen = random.Random(7)
    posts = [(f"{g}-{i}", g * 500 + i, g % 3, " ".join(f"w{g}x{chosen.randrange(200)}" for _ in range(20))) for g in range(10) for i in range(500)]
    out = new_workspace(spark, "topics")
    found = topics.run_topic_trends(spark, landed(spark, posts), spark.createDataFrame([("the",)], "word string"), out)
    sizes = found.groupBy("topic", F.split("post_id", "-")[0].alias("g")).count().groupBy("topic").agg(F.max("count").alias("n"))
    assert sizes.agg(F.sum("n")).first()[0] >= 0.9 * len(posts) and sizes.count() <= 50
    assert spark.read.parquet(f"{out}/days").agg(F.sum("posts")).first()[0] == len(posts)
    words = spark.read.parquet(f"{out}/typical_words").where("rank = 1").collect()
    assert len(words) == sizes.count() and all(w.word.startswith("w") for w in words)


def test_latest_body_counts_and_wordless_posts_have_no_topic(spark):
    feed = landed(spark, [("a", 1, 0, "the"), ("a", 2, 1, "gme"), ("b", 3, 1, "gme"), ("b", 4, 2, "The x"), ("c", 5, 0, None), ("a", 2, 1, "gme")])
    stop = spark.createDataFrame([("the",)], "word string")
    words = {r.post_id: (r.day.day, r.words) for r in topics.post_words(feed, stop).collect()}
    assert words == {"a": (1, ["gme"]), "b": (2, []), "c": (1, [])}
    found = {r.post_id: r.topic for r in topics.run_topic_trends(spark, feed, stop, new_workspace(spark, "topics")).collect()}
    assert found["a"] is not None and found["b"] is found["c"] is None
    for none in (feed.limit(0), feed.where("post_id = 'c'")):
        assert topics.run_topic_trends(spark, none, stop, new_workspace(spark, "topics")).where("topic is not null").count() == 0


def test_no_task_holds_more_than_its_share_of_words(spark, monkeypatch):
    """Posts made up for the test, all in one partition: 2,000 of 1 to 20 words."""
    monkeypatch.setattr(operator, "WORDS_PER_TASK", 500)
    words = F.transform(F.sequence(F.lit(1), (F.col("id") % 20 + 1).cast("int")), lambda i: F.concat(F.lit("w"), i))
    posts = spark.range(0, 2000, 1, 1).select(F.col("id").alias("post_id"), words.alias("words"))
    parts = operator.in_even_parts(posts).groupBy(F.spark_partition_id()).agg(F.sum(F.size("words")).alias("n"), F.count("*").alias("posts"))
    largest, kept = parts.agg(F.max("n"), F.sum("posts")).first()
    assert largest < 1000 and kept == 2000
    assert operator.with_topics(posts).where("topic is not null").count() == 2000


def test_every_post_of_the_feed_once(spark, tables_dir):
    found = topics.topic_trends(spark, tables_dir)
    ids = tables.feed_posts(spark, tables_dir).select("post_id").distinct()
    assert found.count() == ids.count() == found.join(ids, "post_id").count()
