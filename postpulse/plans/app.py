"""The whole system end to end, as one Spark application.

Each stage is a Spark job that reads the previous stage's output, so the
pipeline needs no separate processes, sockets or fixed sleeps between
stages:

1. relay the landed feed as JSON lines (first landing per post id);
2. decode received wire lines into raw posts, quarantining bad lines;
3. poll the raw store, earlier posts and ingested ones alike, past the
   high-water mark into the metrics table;
4. add the new metrics rows to the dashboard's counts and refresh its reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans.feed import run_feed_relay
from postpulse.plans.polling import METRICS_STORE_SCHEMA, run_poll_metrics_etl
from postpulse.plans.wire import ingested_posts, run_wire_ingest
from postpulse.session import new_workspace
from postpulse.sources import stores, tables
from postpulse.streaming.dashboard import run_dashboard_on_arrival


def run_app(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run every stage into ``out_dir`` and return the dashboard's headline row.

    A second run in the same folder takes up what has arrived since the first.
    """
    run_feed_relay(spark, tables.feed_posts(spark, tables_dir), f"{out_dir}/relay")
    run_wire_ingest(spark, tables.wire_lines(spark, tables_dir), f"{out_dir}/ingest")
    raw = tables.raw_posts(spark, tables_dir).unionByName(ingested_posts(spark, f"{out_dir}/ingest"))
    run_poll_metrics_etl(spark, raw, tables.poll_times(spark, tables_dir), f"{out_dir}/metrics")
    arriving = stores.stream_runs(spark, f"{out_dir}/metrics", METRICS_STORE_SCHEMA)
    return run_dashboard_on_arrival(spark, arriving, tables.stop_words(spark, tables_dir), f"{out_dir}/dashboard")


def app_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole system into a fresh folder and return the dashboard's headline row."""
    return run_app(spark, tables_dir, new_workspace(spark, "app"))
