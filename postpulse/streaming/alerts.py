"""Alerts for watched stocks and names that are suddenly mentioned far more than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.operators.watch import term_posts
from postpulse.plans import sqlparts as q
from postpulse.session import new_workspace
from postpulse.sources import running, stores, tables
from postpulse.streaming.common import read_batches, run_until_drained, write_batch

USUAL_HOURS = 24
LEAST_POSTS = 5
TIMES_USUAL = 3
# The day comes first, so that only days that matter for an alert are read.
COUNT_KEYS = ["day", "hour", "term_id", "term"]
COUNTS_SCHEMA = "day bigint, hour bigint, term_id bigint, term string, posts bigint"
ALERT_SCHEMA = "term_id bigint, term string, landed_hour timestamp, posts bigint, usual double"
HOURS_SCHEMA = "first bigint, newest bigint"


def unusual_hours(counts: DataFrame, start: int, end: int) -> DataFrame:
    """Alerts for the hours from ``start`` up to ``end`` (excluded), given posts per term and hour."""
    before = Window.partitionBy("term_id", "term").orderBy("hour").rangeBetween(-USUAL_HOURS, -1)
    near = counts.where(F.col("day").between((start - USUAL_HOURS) // 24, end // 24))
    usual = F.coalesce(F.sum("posts").over(before), F.lit(0)) / USUAL_HOURS
    judged = near.withColumn("usual", usual).where((F.col("hour") >= start) & (F.col("hour") < end))
    return judged.where((F.col("posts") >= LEAST_POSTS) & (F.col("posts") > TIMES_USUAL * F.col("usual"))).select(
        "term_id", "term", F.timestamp_seconds(F.col("hour") * 3600).alias("landed_hour"), "posts", "usual"
    )


def run_watchlist_alerts(
    spark: SparkSession, raw_stream: DataFrame, terms: DataFrame, out_dir: str, feed_ended: bool = False, **run
) -> DataFrame:
    """Count watched terms as posts arrive in landing order, and raise an alert when an unusual hour is over.

    An hour is over when a later one arrives, so it can come in several
    deliveries; ``feed_ended`` says that the newest one is over too.  The first
    ``USUAL_HOURS`` hours only serve to learn what is usual.  Counts and alerts are
    stored per micro-batch: a restart goes on from them and raises nothing twice.
    """
    counts, hours, alerts = f"{out_dir}/counts", f"{out_dir}/hours", f"{out_dir}/alerts"

    def known_hours(batch_id: int | None = None):
        stored = read_batches(spark, hours, HOURS_SCHEMA, below=batch_id)
        return stored.agg(F.min("first"), F.max("newest")).first()

    def raised(batch_id: int, first: int, start: int, end: int) -> DataFrame:
        return unusual_hours(running.read(spark, counts, batch_id, COUNT_KEYS, COUNTS_SCHEMA), max(start, first + USUAL_HOURS), end)

    def sink(batch: DataFrame, batch_id: int) -> None:
        found = term_posts(batch.withColumn("hour", F.expr("unix_seconds(landed_at) div 3600")), terms, "hour")
        per_hour = found.groupBy(F.expr("hour div 24").alias("day"), "hour", "term_id", "term").agg(F.count("*").alias("posts"))
        running.add(counts, batch_id, per_hour, COUNT_KEYS, COUNTS_SCHEMA)
        landed = F.expr("unix_seconds(landed_at) div 3600")
        write_batch(batch.agg(F.min(landed).alias("first"), F.max(landed).alias("newest")), hours, batch_id)
        (_, open_hour), (first, newest) = known_hours(batch_id), known_hours(batch_id + 1)
        if newest is not None:
            write_batch(raised(batch_id, first, first if open_hour is None else open_hour, newest), alerts, batch_id)

    run_until_drained(raw_stream, f"{out_dir}/checkpoint", foreach_batch=sink, **run)
    over = read_batches(spark, alerts, ALERT_SCHEMA).drop("batch_id")
    first, newest = known_hours()
    if feed_ended and newest is not None:
        last = read_batches(spark, hours, HOURS_SCHEMA).agg(F.max("batch_id")).first()[0]
        stores.publish(spark, f"{out_dir}/last-alerts", lambda tmp: raised(last, first, newest, newest + 1).write.parquet(tmp))
        over = over.unionByName(spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/last-alerts"))
    return over


def watchlist_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for all watched terms over the raw store read as a stream, then a restart that raises none again."""
    out, terms = new_workspace(spark, "watchlist"), tables.watch_terms(spark, tables_dir)
    for _ in range(2):
        result = run_watchlist_alerts(spark, tables.read_stream(spark, tables_dir, "raw_posts"), terms, out, feed_ended=True)
    return result


# Reference SQL (DuckDB), for terms of a single word.
WATCHLIST_ALERTS_SQL = f"""
WITH h AS (SELECT epoch_us(landed_at) // 3600000000 AS hour, {q.WORD_RUNS.format(t='text')} AS words FROM raw_posts),
c AS (SELECT term_id, term, hour, count(*) AS posts FROM h JOIN watch_terms ON CASE kind
        WHEN 'ticker' THEN list_contains(words, term)
        WHEN 'keyword' THEN list_contains(list_transform(words, lambda x: lower(x)), lower(term)) ELSE false END
      GROUP BY term_id, term, hour)
SELECT c.term_id, c.term, to_timestamp(c.hour * 3600) AS landed_hour, c.posts::BIGINT AS posts,
       coalesce(sum(p.posts), 0) / 24 AS usual
FROM c LEFT JOIN c p ON p.term_id = c.term_id AND p.hour BETWEEN c.hour - 24 AND c.hour - 1
WHERE c.hour >= (SELECT min(hour) + 24 FROM h) AND c.posts >= 5
GROUP BY c.term_id, c.term, c.hour, c.posts HAVING c.posts > 3 * coalesce(sum(p.posts), 0) / 24
"""
