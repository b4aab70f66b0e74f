"""Sentiment reports by a model trained on readers' labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.patterns import SENTIMENT_LABELS
from postpulse.functions.text import ticker_mentions
from postpulse.operators.sentiment import PRIOR_PER_WORD, SentimentModel, train_sentiment
from postpulse.sources import tables


def readers_model(spark: SparkSession, tables_dir: str, prior_per_word: float = PRIOR_PER_WORD) -> SentimentModel:
    """The model learned from all labelled landings; exact repeats of a landing count once."""
    labels = tables.read_table(spark, tables_dir, "post_labels")
    bodies = tables.feed_posts(spark, tables_dir).select("fetch_seq", F.col("selftext").alias("text"))
    return train_sentiment(labels.join(bodies, "fetch_seq").dropDuplicates(["fetch_seq"]), prior_per_word)


def ticker_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts per ticker by the sentiment of their text; a post counts once for each ticker it holds."""
    sentiment = readers_model(spark, tables_dir, prior_per_word=0).label("text")
    held = tables.raw_posts(spark, tables_dir).select("text", F.array_distinct(ticker_mentions("text")).alias("tickers"))
    posts = held.where(F.size("tickers") > 0).select(sentiment.alias("sentiment"), "tickers")
    return posts.select(F.explode("tickers").alias("ticker"), "sentiment").groupBy("ticker").agg(
        F.count("*").alias("posts"), *[F.count(F.when(F.col("sentiment") == s, 1)).alias(s) for s in SENTIMENT_LABELS]
    )


def sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment of each stored metrics row's joined post text."""
    sentiment = readers_model(spark, tables_dir).label("post_text")
    return tables.poll_metrics(spark, tables_dir).select("row_id", sentiment.alias("sentiment"))
