"""Properties that hold whatever the data: partitioning, distinct sums, joined text."""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators.words import term_frequencies
from postpulse.plans import polling
from postpulse.sources import tables


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_ignore_shuffle_partitions(spark, tables_dir):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(collect_sorted(polling.batch_metrics(spark, tables_dir)))
            results.append(collect_sorted(polling.high_water_mark(spark, tables_dir)))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_summed_per_poll_distincts_cover_global(spark, tables_dir):
    rows = polling.global_distinct_entities(spark, tables_dir).collect()
    assert len(rows) == 3
    for r in rows:
        assert r["summed_per_poll"] >= r["global_distinct"]


def test_counts_on_posts_equal_counts_on_joined_text(spark, tables_dir):
    seen = polling.seen_posts(spark, tables_dir)
    joined = polling.batch_text(spark, tables_dir)
    stop = tables.stop_words(spark, tables_dir)

    def tickers(df, col):
        return collect_sorted(df.select(F.explode(T.ticker_mentions(col)).alias("t")).groupBy("t").count())

    assert tickers(seen, "text") == tickers(joined, "post_text")
    assert collect_sorted(term_frequencies(seen, "text", stop)) == collect_sorted(term_frequencies(joined, "post_text", stop))
