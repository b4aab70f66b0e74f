"""Streaming relay dedup over the landed feed.

Two flavors:

* :func:`run_first_landing` emits each post id once, from its first landing
  (smallest ``fetch_seq``), and never forgets an id.  Its memory is the state
  store, which holds a few numbers per id and no post.
* :func:`bounded_dedup_stream` uses ``dropDuplicatesWithinWatermark`` on
  the landing time, so state for an id is dropped once the watermark has
  passed it; a repeat landing after that is emitted again.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.jsonlines import post_line
from postpulse.operators.dedup import first_per_key
from postpulse.plans.feed import RELAY_SCHEMA, in_community
from postpulse.session import new_workspace
from postpulse.sources import stores, tables
from postpulse.sources.schemas import FEED_POSTS
from postpulse.streaming.common import batch_folder, read_batches, run_until_drained, write_batch

DEDUP_COLUMNS = ("post_id", "fetch_seq", "community", "title", "created_utc", "selftext")
DEDUP_SCHEMA = (
    "post_id string, fetch_seq bigint, community string, title string, created_utc double, selftext string"
)


def on_new_posts(
    spark: SparkSession, feed_stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], **run
) -> None:
    """Call ``write(posts, batch_id)`` with the first landings of post ids never seen before.

    ``feed_stream`` reads the landed files, filtered or not.  Per id, the state
    holds its first landing's number and file, and the first and last micro-batch
    it came in; in both at once, it is new.  Only files of new posts are then read
    for the posts themselves, so neither the state nor a micro-batch carries
    earlier ones.
    """
    landed = feed_stream.select(
        "post_id", F.struct("fetch_seq", F.col("_metadata.file_path").alias("file")).alias("landing"),
        F.current_timestamp().alias("arrival"),  # one time per micro-batch, kept if it is run again
    )
    seen = landed.groupBy("post_id").agg(
        F.min("landing").alias("first"), F.min("arrival").alias("since"), F.max("arrival").alias("latest")
    )

    def sink(changed: DataFrame, batch_id: int) -> None:
        new = changed.where("since = latest").select("post_id", "first.*").persist()
        files = [unquote(r.file) for r in new.select("file").distinct().collect()]
        rows = spark.read.schema(FEED_POSTS).parquet(*files) if files else stores.empty_frame(spark, FEED_POSTS)
        firsts = rows.join(new.drop("file"), ["post_id", "fetch_seq"], "left_semi")
        write(first_per_key(firsts, "post_id", "fetch_seq", DEDUP_COLUMNS), batch_id)
        new.unpersist()

    run_until_drained(seen, checkpoint, foreach_batch=sink, output_mode="update", **run)


def run_first_landing(spark: SparkSession, feed_stream: DataFrame, out_dir: str, **run) -> DataFrame:
    """Append first landings to ``out_dir/sink``; rerunning resumes from ``out_dir/checkpoint``."""
    root = f"{out_dir}/sink"
    on_new_posts(spark, feed_stream, f"{out_dir}/checkpoint", lambda posts, i: write_batch(posts, root, i), **run)
    return read_batches(spark, root, DEDUP_SCHEMA).drop("batch_id")


def stream_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed through first-landing dedup, then restart once from the checkpoint."""
    out = new_workspace(spark, "stream_feed_dedup")
    for _ in range(2):
        result = run_first_landing(spark, tables.read_stream(spark, tables_dir, "feed_posts"), out)
    return result


def bounded_dedup_stream(feed_stream: DataFrame, delay: str = "1 day") -> DataFrame:
    """Each post id once within ``delay`` of event time (landing time); older ids are forgotten."""
    return (
        feed_stream.withWatermark("fetched_at", delay)
        .dropDuplicatesWithinWatermark(["post_id"])
        .select(*DEDUP_COLUMNS, "fetched_at")
    )


def stream_feed_dedup_bounded(spark: SparkSession, tables_dir: str, delay: str = "1 day") -> DataFrame:
    """Stream the feed through watermark-bounded dedup on landing time."""
    out = new_workspace(spark, "stream_feed_dedup_bounded")
    stream = bounded_dedup_stream(tables.read_stream(spark, tables_dir, "feed_posts"), delay)
    run_until_drained(stream, f"{out}/checkpoint", sink_path=f"{out}/sink")
    return spark.read.schema(DEDUP_SCHEMA + ", fetched_at timestamp").parquet(f"{out}/sink")


def run_stream_relay(
    spark: SparkSession, feed_stream: DataFrame, out_dir: str, community: str = "wallstreetbets", **run
) -> DataFrame:
    """Relay one community's landed feed as a stream of JSON lines.

    First landings per post id (sent ids never expire) are encoded and each
    micro-batch is published twice, as rows under ``out_dir/sent`` and as
    wire text under ``out_dir/lines``, both keyed by the micro-batch id, so a
    restart neither repeats nor loses a line.  Returns every relayed row.
    """
    def send(posts: DataFrame, batch_id: int) -> None:
        relayed = posts.select(
            "post_id", "fetch_seq", "title", "created_utc", F.col("selftext").alias("text"),
            post_line("title", "created_utc", "selftext").alias("line"),
        )
        write_batch(relayed, f"{out_dir}/sent", batch_id)
        rows = read_batches(spark, f"{out_dir}/sent", RELAY_SCHEMA).where(F.col("batch_id") == batch_id)
        stores.publish(spark, batch_folder(f"{out_dir}/lines", batch_id), lambda tmp: rows.select("line").write.text(tmp))

    on_new_posts(spark, in_community(feed_stream, community), f"{out_dir}/checkpoint", send, **run)
    return read_batches(spark, f"{out_dir}/sent", RELAY_SCHEMA).drop("batch_id")


def stream_feed_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay the wallstreetbets feed as a stream, then restart once: no line twice."""
    out = new_workspace(spark, "stream_feed_relay")
    for _ in range(2):
        result = run_stream_relay(spark, tables.read_stream(spark, tables_dir, "feed_posts"), out)
    return result
