"""Streaming dashboard figures: running totals, ticker counts and top words.

Each query keeps its running aggregation in the state store and, after every
trigger, replaces the report with a new version written under the trigger's
micro-batch id; readers take the newest version.

Ticker and word counts run in update mode: a trigger only sees the counts
that changed.  Counts never decrease, so the new top ten is the top ten of
the previous top ten and the changed counts -- no trigger rescans the whole
vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators.words import remove_stop_words
from postpulse.plans.dashboard import COUNT_KEYS, COUNTS_SCHEMA, report_counts, write_reports
from postpulse.session import new_workspace
from postpulse.sources import running, stores, tables
from postpulse.streaming.common import batch_folder, run_until_drained, write_batch

TOTALS_SCHEMA = "urls_referenced bigint, posts_referenced bigint, users_mentioned bigint, total_reactions bigint"
TICKERS_SCHEMA = "ticker string, mentions bigint"
TOP_WORDS_SCHEMA = "rank int, word string, frequency bigint"


def latest_version(spark: SparkSession, root: str, schema: str, below: int | None = None) -> DataFrame:
    """The newest report version under ``root`` (optionally older than ``below``)."""
    ids = [int(n.split("=")[1]) for n in stores.list_children(spark, root) if n.startswith("batch_id=")]
    if below is not None:
        ids = [i for i in ids if i < below]
    if not ids:
        return stores.empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(batch_folder(root, max(ids)))


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def running_totals(metrics_stream: DataFrame) -> DataFrame:
    """Summed URL, community and user counts over every stored row read so far."""
    return metrics_stream.agg(
        _sum0("urls_shared").alias("urls_referenced"),
        _sum0("referenced_posts").alias("posts_referenced"),
        _sum0("mentioned_users").alias("users_mentioned"),
    ).select("*", (F.col("urls_referenced") + F.col("posts_referenced") + F.col("users_mentioned")).alias("total_reactions"))


def run_stream_dashboard(spark: SparkSession, metrics_stream: DataFrame, out_dir: str, **run) -> DataFrame:
    """Keep running headline totals over the metrics stream; return the newest totals row."""
    root = f"{out_dir}/totals"
    run_until_drained(
        running_totals(metrics_stream), f"{out_dir}/checkpoint", output_mode="complete",
        foreach_batch=lambda df, i: write_batch(df, root, i), **run,
    )
    return latest_version(spark, root, TOTALS_SCHEMA)


def stream_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals over the stored metrics rows as a stream, then a restart that adds nothing."""
    out = new_workspace(spark, "stream_dashboard")
    for _ in range(2):
        result = run_stream_dashboard(spark, tables.read_stream(spark, tables_dir, "poll_metrics"), out)
    return result


def run_stream_ticker_counts(spark: SparkSession, raw_stream: DataFrame, out_dir: str, **run) -> DataFrame:
    """Keep running ticker counts over the raw stream; return the newest counts."""
    root = f"{out_dir}/tickers"
    counts = raw_stream.select(F.explode(T.ticker_mentions("text")).alias("ticker")).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("mentions")
    )

    def sink(changed: DataFrame, batch_id: int) -> None:
        previous = latest_version(spark, root, TICKERS_SCHEMA, below=batch_id)
        merged = previous.unionByName(changed).groupBy("ticker").agg(F.max("mentions").alias("mentions"))
        write_batch(merged, root, batch_id)

    run_until_drained(counts, f"{out_dir}/checkpoint", output_mode="update", foreach_batch=sink, **run)
    return latest_version(spark, root, TICKERS_SCHEMA)


def stream_ticker_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running ticker counts over the raw store as a stream, then a restart that adds nothing."""
    out = new_workspace(spark, "stream_ticker_counts")
    for _ in range(2):
        result = run_stream_ticker_counts(spark, tables.read_stream(spark, tables_dir, "raw_posts"), out)
    return result


def run_stream_top_words(
    spark: SparkSession, raw_stream: DataFrame, stop_words: DataFrame, out_dir: str, k: int = 10, **run
) -> DataFrame:
    """Keep a running top ``k`` of words over the raw stream; return the newest top ``k``."""
    root = f"{out_dir}/top_words"
    tokens = raw_stream.select(F.explode(T.word_tokens("text")).alias("word"))
    counts = remove_stop_words(tokens, stop_words).groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))

    def sink(changed: DataFrame, batch_id: int) -> None:
        previous = latest_version(spark, root, TOP_WORDS_SCHEMA, below=batch_id).select("word", "frequency")
        merged = previous.unionByName(changed).groupBy("word").agg(F.max("frequency").alias("frequency"))
        top = merged.orderBy(F.col("frequency").desc(), F.col("word").asc()).limit(k)
        order = Window.orderBy(F.col("frequency").desc(), F.col("word").asc())
        write_batch(top.select(F.row_number().over(order).alias("rank"), "word", "frequency"), root, batch_id)

    run_until_drained(counts, f"{out_dir}/checkpoint", output_mode="update", foreach_batch=sink, **run)
    return latest_version(spark, root, TOP_WORDS_SCHEMA)


def stream_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running top ten words over the raw store as a stream, then a restart that adds nothing."""
    out = new_workspace(spark, "stream_top_words")
    stop = tables.stop_words(spark, tables_dir)
    for _ in range(2):
        result = run_stream_top_words(spark, tables.read_stream(spark, tables_dir, "raw_posts"), stop, out)
    return result


HEADLINE_SCHEMA = TOTALS_SCHEMA + ", most_mentioned_stock string"


def run_dashboard_on_arrival(
    spark: SparkSession, metrics_stream: DataFrame, stop_words: DataFrame, out_dir: str, **run
) -> DataFrame:
    """Refresh every dashboard report whenever new metrics rows arrive.

    Each micro-batch adds the counts of its own rows to those under
    ``out_dir/counts``; the reports in ``out_dir/reports/batch_id=N`` and the
    headline row in ``out_dir/headline`` are made from these alone, so no stored
    metrics row is read again.  A trigger with no new rows writes no report, and
    a restart resumes from the checkpoint.  Returns the newest headline.
    """
    root, counts = f"{out_dir}/headline", f"{out_dir}/counts"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        running.add(counts, batch_id, report_counts(batch), COUNT_KEYS, COUNTS_SCHEMA)
        if batch.isEmpty():
            return
        known = running.read(spark, counts, batch_id, COUNT_KEYS, COUNTS_SCHEMA)
        reports = batch_folder(f"{out_dir}/reports", batch_id)
        stores.publish(spark, reports, lambda tmp: write_reports(spark, known, stop_words, tmp))
        write_batch(spark.read.parquet(f"{reports}/headline"), root, batch_id)

    run_until_drained(metrics_stream, f"{out_dir}/checkpoint", foreach_batch=refresh, **run)
    return latest_version(spark, root, HEADLINE_SCHEMA)
