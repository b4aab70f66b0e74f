"""The sentiment model on labels it has not seen."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from support import data_dir

from postpulse.operators.sentiment import best_cutoffs, train_sentiment
from postpulse.plans import sentiment


def test_shares_per_ticker_on_withheld_labels(spark, scratch):
    """A fifth of the labels is withheld; their posts stand in for the raw store."""
    source, target = data_dir("sf0.1"), f"{scratch}/tables"
    labels = spark.read.parquet(f"{source}/post_labels.parquet")
    feed = spark.read.parquet(f"{source}/feed_posts.parquet")
    withheld = F.pmod(F.xxhash64("fetch_seq"), F.lit(5)) == 0
    labels.where(~withheld).write.parquet(f"{target}/post_labels.parquet")
    feed.write.parquet(f"{target}/feed_posts.parquet")
    truth = labels.where(withheld).join(feed.dropDuplicates(["fetch_seq"]), "fetch_seq")
    truth.select(F.col("selftext").alias("text"), "sentiment").write.parquet(f"{target}/raw_posts.parquet")

    found = {r.ticker: r for r in sentiment.ticker_sentiment(spark, target).collect()}
    posts = spark.read.parquet(f"{target}/raw_posts.parquet")
    compared = 0
    for ticker, row in found.items():
        held = posts.where(F.array_contains(sentiment.ticker_mentions("text"), ticker))
        true = {r.sentiment: r["count"] for r in held.groupBy("sentiment").count().collect()}
        assert row.posts == sum(true.values()) == row.positive + row.negative + row.neutral
        if row.posts >= 200:
            compared += 1
            assert all(abs(row[s] - true.get(s, 0)) / row.posts < 0.05 for s in ("positive", "negative", "neutral"))
    assert compared


def test_joined_texts_are_judged_like_their_posts(spark):
    """Posts of one label are joined into texts of 1 to 300 posts; the share judged right does not fall."""
    tables_dir = data_dir("sf0.1")
    labels, feed = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("post_labels", "feed_posts"))
    posts = labels.join(feed.dropDuplicates(["fetch_seq"]), "fetch_seq").select("fetch_seq", "sentiment", F.col("selftext").alias("text"))
    learned = F.pmod(F.xxhash64("fetch_seq"), F.lit(2)) == 0
    model = train_sentiment(posts.where(learned))
    for size in (1, 10, 300):
        texts = F.floor(F.rank().over(Window.partitionBy("sentiment").orderBy("fetch_seq")) / size)
        joined = posts.where(~learned).withColumn("n", texts).groupBy("sentiment", "n").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
        judged = joined.groupBy("sentiment").agg(F.avg((model.label("text") == F.col("sentiment")).cast("int")).alias("right"))
        shares = {r.sentiment: r.right for r in judged.collect()}
        assert len(shares) == 3 and min(shares.values()) > 0.85, (size, shares)


def test_without_labels_all_texts_are_neutral(spark):
    labelled = spark.createDataFrame([("up", "unsure"), (None, None)], "text string, sentiment string")
    model = train_sentiment(labelled)
    assert [r[0] for r in labelled.select(model.label("text")).collect()] == ["neutral", "neutral"]


def test_cutoffs_follow_the_labels():
    counts = {(-3, "negative"): 5, (-1, "neutral"): 4, (0, "neutral"): 9, (1, "neutral"): 4, (1, "positive"): 1, (2, "positive"): 7}
    assert best_cutoffs(counts) == (-2, 2)
